"""Deduplicated archive of valid, timestamped ratings, partitioned by month."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import settings
from starloom.functions.dates import to_month_start
from starloom.functions.numbers import coalesce_zero
from starloom.functions.ratings import is_valid_with_timestamp
from starloom.operators.skew import SORTED_ROWS_PER_ENTRY, LookupTable, detect_hot_keys
from starloom.operators.tiles import count_blocks
from starloom.operators.votes import USER_MOVIE_KEY, aggregate_rating_totals
from starloom.sources import files, schemas
from starloom.sources.scratch import checkpoint
from starloom.sources.tables import create_local_df

MONTH_COLUMN = "month_start"
_SCHEMA = f"{schemas.RATINGS}, {MONTH_COLUMN} date"
_DEDUP_KEYS = [*USER_MOVIE_KEY, "rating", "rated_at"]


class MonthlyArchive:
    """Append-only ratings archive. Late-arriving ratings go to the partition of their event month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def create(self, ratings: DataFrame) -> None:
        """Create the archive from ``ratings``, overwriting any existing archive."""
        self._write(_deduplicate_and_partition_by_time(ratings), "overwrite")

    def add(self, ratings: DataFrame) -> DataFrame:
        """Append and return the ratings that are not yet archived.

        Idempotent: a rerun after a complete or interrupted write appends only the missing rows.
        """
        if not self._folders():
            self._write(_deduplicate_and_partition_by_time(ratings), "append")
            return self.read()
        added_df = checkpoint(self.missing(ratings))
        # Rebalance to write one file for a small month partition and several for a large one.
        self._write(added_df.hint("rebalance", MONTH_COLUMN), "append")
        return added_df

    def missing(self, ratings: DataFrame) -> DataFrame:
        """Return the distinct valid, timestamped ratings that are not yet archived.

        Prunes the scan to the affected month partitions and, within their sorted files, to the
        incoming time range. Stored rows are filtered without a shuffle unless the incoming rows are
        too large to broadcast.
        """
        incoming = LookupTable(
            _deduplicate_with_month(ratings),
            *_DEDUP_KEYS,
            months=F.collect_set(F.col(MONTH_COLUMN).cast("string")),
            first=F.min("rated_at"),
            last=F.max("rated_at"),
        )
        months, min_ts, max_ts = (
            incoming.measured[name] for name in ("months", "first", "last")
        )
        stored_df = self._scan(
            [path for month, path in self._folders() if month in months]
        )
        in_range_df = stored_df.where(F.col("rated_at").between(min_ts, max_ts))
        matched_df = in_range_df.join(incoming.hinted, _DEDUP_KEYS, "left_semi").select(
            *_DEDUP_KEYS
        )
        return incoming.table.join(matched_df, _DEDUP_KEYS, "left_anti")

    def read(self) -> DataFrame:
        """Return all archived ratings, including the ``month_start`` partition column."""
        return self._scan([path for _, path in self._folders()])

    def growth(self, added_df: DataFrame) -> DataFrame:
        """Return each month's row count before and after the load that returned ``added_df``."""
        added_counts_df = added_df.groupBy(MONTH_COLUMN).agg(
            F.count("*").alias("n_added")
        )
        return (
            aggregate_rating_totals(self.read(), MONTH_COLUMN)
            .join(added_counts_df, MONTH_COLUMN, "left")
            .select(
                MONTH_COLUMN,
                (F.col("n_ratings") - coalesce_zero("n_added")).alias("rows_before"),
                F.col("n_ratings").alias("rows_after"),
                "rating_sum",
                F.isnotnull("n_added").alias("changed"),
            )
        )

    def _folders(self) -> list[tuple[str, str]]:
        """List the month partitions as (month start string, path) pairs."""
        paths = files.glob_paths(
            self.spark, files.join(self.folder, f"{MONTH_COLUMN}=*")
        )
        return [(path.rpartition("=")[2], path) for path in paths]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], _SCHEMA)
        return (
            self.spark.read.schema(_SCHEMA)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        sorted_df = df.sortWithinPartitions(MONTH_COLUMN, "rated_at")
        writer = sorted_df.write.option("partitionOverwriteMode", "static")
        # A killed application leaves its completed task output in a staging directory named after
        # this attempt id. With the default id, the next append would also commit those stale files.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        )
        writer.parquet(self.folder, mode, partitionBy=MONTH_COLUMN)


def _deduplicate_with_month(ratings: DataFrame) -> DataFrame:
    valid_df = ratings.where(is_valid_with_timestamp()).select(*_DEDUP_KEYS)
    return valid_df.distinct().withColumn(MONTH_COLUMN, to_month_start("rated_at"))


def _deduplicate_and_partition_by_time(ratings: DataFrame) -> DataFrame:
    """Like ``_deduplicate_with_month``, but one shuffle deduplicates and range-partitions by time."""
    valid_df = ratings.where(is_valid_with_timestamp()).select(*_DEDUP_KEYS)
    if (hot_keys := detect_hot_keys(valid_df, *_DEDUP_KEYS)) is not None:
        valid_df = hot_keys.outside(valid_df).union(
            hot_keys.inside(valid_df).distinct()
        )
    weighted_row_count = SORTED_ROWS_PER_ENTRY * ratings.count()
    num_partitions = count_blocks(
        weighted_row_count, settings.MAX_ROWS_PER_TASK.of(ratings.sparkSession)
    )
    partitioned_df = valid_df.repartitionByRange(
        num_partitions, "rated_at", *USER_MOVIE_KEY
    )
    return partitioned_df.distinct().withColumn(
        MONTH_COLUMN, to_month_start("rated_at")
    )
