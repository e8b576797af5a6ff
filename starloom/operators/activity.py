"""User activity metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import to_epoch_day
from starloom.functions.numbers import coalesce_zero
from starloom.functions.ratings import has_valid_timestamp, is_valid
from starloom.operators.catalog import get_distinct_ids
from starloom.operators.quality import EXPECTED_MOVIES
from starloom.operators.skew import aggregate_high_cardinality


def compute_user_activity(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return counts, mean rating and active period for each user in ``users`` or with a valid rating."""
    valid_ratings = ratings.where(is_valid()).withColumn(
        "rated_at", F.when(has_valid_timestamp(), F.col("rated_at"))
    )
    # collect_set is safe here: per-user sets are bounded by the number of movies and days. Two
    # distinct counts would instead shuffle three copies of every rating.
    user_stats = aggregate_high_cardinality(
        valid_ratings,
        ["user_id"],
        F.count("*").alias("n_ratings"),
        F.size(F.collect_set("movie_id")).cast("bigint").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
        F.size(F.collect_set(to_epoch_day("rated_at")))
        .cast("bigint")
        .alias("active_days"),
    )
    listed_users = get_distinct_ids(users, "user_id").withColumn("listed", F.lit(True))
    return user_stats.join(listed_users, "user_id", "full").select(
        "user_id",
        F.isnotnull("listed").alias("listed"),
        coalesce_zero("n_ratings").alias("n_ratings"),
        coalesce_zero("n_movies").alias("n_movies"),
        (coalesce_zero("n_movies") >= EXPECTED_MOVIES).alias(
            f"has_{EXPECTED_MOVIES}_movies"
        ),
        "mean_rating",
        "first_at",
        "last_at",
        coalesce_zero("active_days").alias("active_days"),
    )
