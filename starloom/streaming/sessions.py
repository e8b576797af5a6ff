"""Sessionization: group each user's ratings into sessions separated by an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import safe_divide
from starloom.functions.ratings import is_valid_with_timestamp
from starloom.operators.skew import LookupTable
from starloom.operators.votes import USER_MOVIE_KEY
from starloom.sources.batches import UpsertTable
from starloom.sources.scratch import checkpoint
from starloom.streaming.job import StreamJob


class RatingSessions(StreamJob):
    """Maintain a sessions table. A late-arriving rating can extend a session or merge two.

    Ratings are pre-aggregated into time slots of ``gap`` seconds, since a user's ratings in one
    slot always belong to the same session. This bounds the rows per user by the time range, even
    for the most active accounts. Each session stores its set of movies, so sessions can be merged
    without rereading their ratings, and a batch rewrites only the sessions it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = 1800):
        super().__init__(spark, folder)
        self.gap = gap
        self.sessions = UpsertTable(
            spark,
            self.path("sessions"),
            keys="user_id bigint, started_at bigint",
            values="ended_at bigint, n_ratings bigint, rating_sum bigint, movies array<bigint>",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_valid_with_timestamp()).select(
            *USER_MOVIE_KEY, "rating", "rated_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_spans = batch.groupBy(
            "user_id", F.floor(F.col("rated_at") / self.gap).alias("slot")
        ).agg(
            F.min("rated_at").alias("started_at"),
            F.max("rated_at").alias("ended_at"),
            F.count("*").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
            F.collect_set("movie_id").alias("movies"),
        )
        active_users = LookupTable(batch.select("user_id").distinct(), "user_id")
        existing_sessions = self.sessions.read(
            before=batch_id, only=active_users.hinted
        )
        spans = checkpoint(
            self._changed(
                new_spans.unionByName(existing_sessions, allowMissingColumns=True)
            )
        )
        superseded_sessions = spans.where("slot IS NULL AND started_at > session")
        self.sessions.upsert(
            _aggregate_sessions(spans), batch_id, deleted=superseded_sessions
        )

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "user_id",
            "started_at",
            "ended_at",
            "n_ratings",
            F.size("movies").cast("bigint").alias("n_movies"),
            safe_divide("rating_sum", "n_ratings").alias("mean_rating"),
        )

    def _changed(self, spans: DataFrame) -> DataFrame:
        """Return new spans (non-null ``slot``) and stored spans that share their ``session``."""
        user_window = Window.partitionBy("user_id").orderBy("started_at", "slot")
        previous_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.col("started_at") - previous_end <= self.gap
        return (
            spans.withColumn(
                "opens_at", F.when(is_within_gap, None).otherwise(F.col("started_at"))
            )
            .withColumn("session", F.max("opens_at").over(user_window))
            .withColumn(
                "n_fresh",
                F.count("slot").over(Window.partitionBy("user_id", "session")),
            )
            .where("n_fresh > 0")
        )


def _aggregate_sessions(spans: DataFrame) -> DataFrame:
    exploded = spans.select("*", F.posexplode("movies").alias("position", "movie_id"))
    is_first_in_span = F.col("position") == 0
    return exploded.groupBy("user_id", F.col("session").alias("started_at")).agg(
        F.max("ended_at").alias("ended_at"),
        *[
            F.sum(F.when(is_first_in_span, F.col(name))).alias(name)
            for name in ("n_ratings", "rating_sum")
        ],
        F.collect_set("movie_id").alias("movies"),
    )
