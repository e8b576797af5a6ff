"""Point-in-time movie and user rating statistics for backtesting.

A cumulative window sum needs all ratings of a key in one task. Ratings of hot keys are therefore
split into time buckets, and each bucket starts with an extra offset row that holds the totals of
all earlier buckets. The ratings are shuffled once per entity type, regardless of skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.functions.dates import SECONDS_PER_DAY
from starloom.functions.numbers import coalesce_zero, safe_divide
from starloom.functions.ratings import is_valid_with_timestamp
from starloom.operators.skew import (
    HotKeys,
    detect_hot_keys,
    replicate_for_salts,
    add_salt,
)
from starloom.operators.votes import aggregate_rating_totals

# A bucket that is still hot is split at the next granularity, down to one second.
_TIME_BUCKET_SECONDS = (SECONDS_PER_DAY, 300, 1)
_TOTAL_COLUMNS = ("n_ratings", "rating_sum")


def averages_as_of(ratings: DataFrame) -> DataFrame:
    """Return valid, timestamped ratings with the count and mean of prior ratings by movie and user.

    Ratings with the same timestamp exclude each other, so the result does not depend on row order.
    """
    valid_ratings = ratings.where(is_valid_with_timestamp())
    timelines = map_concurrently(
        ratings.sparkSession,
        lambda kind: _BucketedTimelines(valid_ratings, kind),
        ["movie", "user"],
    )
    result = valid_ratings
    for timeline in timelines:
        result = timeline.with_earlier_mean(result)
    return result


class _BucketedTimelines:
    """Per-movie or per-user rating histories, split into time buckets that each fit in one task."""

    def __init__(self, ratings: DataFrame, kind: str):
        self._ratings = ratings
        self._kind = kind
        self._key = f"{kind}_id"
        self._cuts: dict[int, HotKeys] = {}
        for bucket_seconds in _TIME_BUCKET_SECONDS:
            hot_keys = detect_hot_keys(self._in_stretches(ratings), self._key, "since")
            if hot_keys is None:
                break
            self._cuts[bucket_seconds] = hot_keys

    def with_earlier_mean(self, df: DataFrame) -> DataFrame:
        """Add ``{kind}_count`` and ``{kind}_mean`` of prior ratings, keeping all input columns."""
        bucketed = self._in_stretches(df).withColumns(
            {"n_ratings": F.lit(1), "rating_sum": F.col("rating")}
        )
        partition_cols = [self._key]
        if self._cuts:
            offsets = replicate_for_salts(self._opening_balances())
            bucketed = add_salt(bucketed).unionByName(offsets, allowMissingColumns=True)
            partition_cols += ["since", "_salt"]
        window = Window.partitionBy(*partition_cols).orderBy("rated_at")
        prior_window = window.rangeBetween(Window.unboundedPreceding, -1)
        count, total = (F.sum(name).over(prior_window) for name in _TOTAL_COLUMNS)
        return bucketed.select(
            *df.columns,
            coalesce_zero(count).alias(f"{self._kind}_count"),
            safe_divide(total, count).alias(f"{self._kind}_mean"),
        ).where(F.isnotnull("rating"))

    def _in_stretches(self, df: DataFrame) -> DataFrame:
        """Add the bucket start ``since`` (null for unbucketed keys) and the salt count ``_ways``.

        Only one-second buckets are salted across tasks, as their rows do not depend on each other.
        """
        df = df.withColumns({"since": F.lit(None).cast("bigint"), "_ways": F.lit(1)})
        for bucket_seconds, hot_keys in self._cuts.items():
            bucket_start = F.col("rated_at") - F.col("rated_at") % bucket_seconds
            df = hot_keys.with_ways(df.drop("_ways")).withColumns(
                {
                    "since": F.when(F.col("_ways") > 1, bucket_start).otherwise(
                        F.col("since")
                    ),
                    "_ways": F.col("_ways") if bucket_seconds == 1 else F.lit(1),
                }
            )
        return df

    def _opening_balances(self) -> DataFrame:
        """Return one offset row per bucket, timestamped just before it, with all prior totals."""
        bucketed = self._in_stretches(self._ratings).where(F.isnotnull("since"))
        window = Window.partitionBy(self._key).orderBy("since")
        prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return aggregate_rating_totals(
            bucketed, self._key, "since", "_ways"
        ).withColumns(
            {"rated_at": F.col("since") - 1}
            | {name: F.sum(name).over(prior_window) for name in _TOTAL_COLUMNS}
        )
