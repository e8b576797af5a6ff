"""Streaming per-movie totals that count only each user's latest rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.numbers import coalesce_zero, safe_divide
from starloom.functions.ratings import is_valid
from starloom.jobs.standing_votes import join_current_votes, get_current_votes_table
from starloom.operators.votes import USER_MOVIE_KEY
from starloom.sources.batches import RunningTotalsTable
from starloom.sources.scratch import checkpoint
from starloom.streaming.job import StreamJob


class LatestRatings(StreamJob):
    """Upsert the current vote per user and movie, and apply each change to the totals as a delta."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.votes = get_current_votes_table(spark, self.path("votes"))
        self.totals = RunningTotalsTable(
            spark,
            self.path("totals"),
            keys="movie_id bigint",
            amounts="n_users bigint, rating_sum bigint, n_rows bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_valid()).select(*USER_MOVIE_KEY, "rating", "rated_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        joined_votes = checkpoint(join_current_votes(self.votes, batch, batch_id))
        is_latest = F.col("wins")
        deltas = joined_votes.select(
            "movie_id",
            F.isnull("old_rating").cast("int").alias("n_users"),
            F.when(is_latest, F.col("rating") - coalesce_zero("old_rating"))
            .otherwise(0)
            .alias("rating_sum"),
            "n_rows",
        )
        run_concurrently(
            self.spark,
            lambda: self.votes.upsert(joined_votes.where(is_latest), batch_id),
            lambda: self.totals.add(deltas, batch_id),
        )

    def result(self) -> DataFrame:
        return self.totals.read().select(
            "movie_id",
            "n_users",
            "rating_sum",
            safe_divide("rating_sum", "n_users").alias("mean_rating"),
            (F.col("n_rows") - F.col("n_users")).alias("n_replaced"),
        )
