"""Upsert table of the current vote per user and movie, shared by batch loads and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.skew import LookupTable
from starloom.operators.votes import USER_MOVIE_KEY, current_votes, supersedes
from starloom.sources.batches import UpsertTable


def get_current_votes_table(
    spark: SparkSession, folder: str, *extra_columns: str
) -> UpsertTable:
    """Return the votes table in ``folder``, with any extra columns such as ``"source string"``."""
    value_schema = ", ".join(["rating int", "rated_at bigint", *extra_columns])
    return UpsertTable(spark, folder, "user_id bigint, movie_id bigint", value_schema)


def join_current_votes(
    table: UpsertTable, ratings_df: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate a batch of ratings by user and movie, and left-join the stored votes.

    Each row includes ``n_rows``, the batch's row count for that key, and the stored ``old_rating``.
    ``wins`` is true unless the stored vote is newer, or has the same timestamp and an equal or
    higher rating.
    """
    incoming = LookupTable(
        current_votes(ratings_df, F.count("*").alias("n_rows")), *USER_MOVIE_KEY
    )
    stored_df = table.read(before=batch_id, only=incoming.hinted)
    old_df = stored_df.selectExpr(
        *USER_MOVIE_KEY, "rating AS old_rating", "rated_at AS old_rated_at"
    )
    should_upsert = supersedes("rated_at", "rating", "old_rated_at", "old_rating")
    return incoming.table.join(old_df, USER_MOVIE_KEY, "left").withColumn(
        "wins", should_upsert
    )
