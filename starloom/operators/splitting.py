"""Strategies for splitting ratings into training and validation sets."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.ratings import is_complete, is_valid_with_timestamp, is_held_out
from starloom.operators.ordering import exact_quantile, with_prefix_sums
from starloom.operators.skew import (
    detect_hot_keys,
    join_lookup,
    repartition_by_row_count,
)
from starloom.operators.votes import current_votes
from starloom.settings import SEED
from starloom.sources.scratch import stage

# Default split ratios.
TRAIN_RATIO = 0.8
VALIDATION_RATIO = 0.2

_HASH_BUCKETS = 100


class Split(NamedTuple):
    """Disjoint training and validation DataFrames with the same schema."""

    train: DataFrame
    validation: DataFrame

    @classmethod
    def where(cls, df: DataFrame, held_out: Column) -> "Split":
        """Split ``df`` on the ``held_out`` condition, which must never be null."""
        return cls(df.where(~held_out), df.where(held_out))

    def labelled(self) -> DataFrame:
        """Union both sets, labeling each row ``train`` or ``validation`` in column ``subset``."""
        return self.train.withColumn("subset", F.lit("train")).unionByName(
            self.validation.withColumn("subset", F.lit("validation"))
        )


def get_canonical_split(ratings: DataFrame) -> Split:
    """Split the complete ratings with the fixed holdout rule used to compare all models."""
    return Split.where(ratings.where(is_complete()), is_held_out())


def random_split(
    ratings: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    validation_ratio: float = VALIDATION_RATIO,
    seed: int = SEED,
) -> Split:
    """Split rows at random. Reproducible only with the same input files and settings."""
    train_fraction = _compute_train_fraction(train_ratio, validation_ratio)
    return Split(
        *ratings.randomSplit([float(train_fraction), float(1 - train_fraction)], seed)
    )


def hash_split(
    ratings: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    validation_ratio: float = VALIDATION_RATIO,
    seed: int = SEED,
) -> Split:
    """Split rows by a hash of their user and movie ids, stored in column ``bucket`` (0 to 99).

    A user-movie pair stays in the same set on any cluster and as the data grows, so repeated
    ratings of a pair cannot leak from training into validation.
    """
    ids = [
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("user_id", "movie_id")
    ]
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *ids))
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    bucket = (hash_value % _HASH_BUCKETS).cast("int")
    # explode() blocks pushdown of the bucket filter, which would compute the digest twice.
    bucketed = ratings.withColumn("bucket", F.explode(F.array(bucket)))
    train_buckets = round(
        _HASH_BUCKETS * _compute_train_fraction(train_ratio, validation_ratio)
    )
    return Split.where(bucketed, F.col("bucket") >= train_buckets)


def time_split(
    ratings: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    validation_ratio: float = VALIDATION_RATIO,
) -> Split:
    """Split timestamped ratings at a global cutoff, so a model is validated only on later data."""
    timestamped = ratings.where(is_valid_with_timestamp())
    cutoff = exact_quantile(
        timestamped, "rated_at", _compute_train_fraction(train_ratio, validation_ratio)
    )
    return Split.where(timestamped, F.col("rated_at") > (cutoff or 0))


def per_user_time_split(
    ratings: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    validation_ratio: float = VALIDATION_RATIO,
) -> Split:
    """Hold out each user's most recent votes; ``recency`` ranks a user's votes, latest first.

    The holdout count is rounded down, so every user in the validation set also has training rows.
    """
    validation_fraction = 1 - _compute_train_fraction(train_ratio, validation_ratio)
    ranked = _with_recency_rank(stage(current_votes(ratings)))
    held_out = (
        F.col("recency") * validation_fraction.denominator
        <= F.col("n_votes") * validation_fraction.numerator
    )
    return Split(*[df.drop("n_votes") for df in Split.where(stage(ranked), held_out)])


def _with_recency_rank(votes: DataFrame) -> DataFrame:
    latest_first = [F.desc_nulls_last("rated_at"), F.asc("movie_id")]
    user_window = Window.partitionBy("user_id")
    window_cols = {
        "recency": F.row_number()
        .over(user_window.orderBy(*latest_first))
        .cast("bigint"),
        "n_votes": F.count("*").over(user_window),
    }
    hot_keys = detect_hot_keys(votes, "user_id")
    unskewed_votes = repartition_by_row_count(
        votes if hot_keys is None else hot_keys.outside(votes), votes.count(), "user_id"
    )
    if hot_keys is None:
        return unskewed_votes.withColumns(window_cols)

    skewed_votes = hot_keys.inside(votes)
    vote_counts = skewed_votes.groupBy("user_id").agg(F.count("*").alias("n_votes"))
    ranked = with_prefix_sums(skewed_votes, ["user_id"], latest_first, recency=F.lit(1))
    ranked_with_counts = join_lookup(
        ranked.withColumn("recency", F.col("recency") + 1), vote_counts, "user_id"
    )
    return unskewed_votes.withColumns(window_cols).unionByName(ranked_with_counts)


def _compute_train_fraction(train_ratio: float, validation_ratio: float) -> Fraction:
    """Normalize the two ratios to an exact training fraction, free of floating-point error."""
    if train_ratio <= 0 or validation_ratio < 0:
        raise ValueError(
            "train_ratio must be positive and validation_ratio must not be negative"
        )
    train = Fraction(train_ratio)
    validation = Fraction(validation_ratio)
    return (train / (train + validation)).limit_denominator(1_000_000)
