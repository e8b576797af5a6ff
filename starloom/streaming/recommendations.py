"""Streaming refresh of stored recommendations to exclude movies that users have just rated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.ratings import has_ids
from starloom.operators.factors import FactorModel
from starloom.operators.recommend import LIST_LENGTH, recommend
from starloom.operators.skew import LookupTable
from starloom.operators.votes import USER_MOVIE_KEY
from starloom.sources.batches import UpsertTable
from starloom.sources.delimited import RATING_FIELDS, with_parsed_fields
from starloom.sources.scratch import checkpoint
from starloom.streaming.job import StreamJob


class RecommendationRefresher(StreamJob):
    """Recomputes recommendations for only the users in each batch of raw rating lines.

    ``ratings`` holds the historical ratings that predate the stream. The first batch reads them
    once to seed the table of seen movies. Movies rated in either source are never recommended.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: FactorModel,
        ratings: DataFrame,
        k: int = LIST_LENGTH,
    ):
        super().__init__(spark, output_dir)
        self.model = model
        self.ratings = ratings
        self.k = k
        self.seen = UpsertTable(
            spark, self.path("seen"), "user_id bigint", "movies array<bigint>"
        )
        self.lists = UpsertTable(
            spark,
            self.path("lists"),
            keys="user_id bigint",
            values="entries array<struct<place: int, movie_id: bigint, score: double>>",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        id_fields = [field for field in RATING_FIELDS if field.name in USER_MOVIE_KEY]
        return (
            with_parsed_fields(stream_df, id_fields)
            .where(has_ids())
            .select(*USER_MOVIE_KEY)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        active_users = LookupTable(batch_df.select("user_id").distinct(), "user_id")
        history_df = (
            self._seen(active_users, batch_id)
            if batch_id
            else self.ratings.where(has_ids())
        )
        by_user = batch_df.union(history_df.select(*USER_MOVIE_KEY)).groupBy("user_id")
        self.seen.upsert(
            by_user.agg(F.collect_set("movie_id").alias("movies")), batch_id
        )
        user_factors_df = checkpoint(active_users.join(self.model.users, "left_semi"))
        seen_df = self._seen(active_users, batch_id + 1)

        entry = F.struct("place", "movie_id", "score")
        recommendations_df = (
            recommend(FactorModel(user_factors_df, self.model.movies), self.k, seen_df)
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        )
        # The left join also clears stale recommendations for users with no unseen movies left.
        self.lists.upsert(
            user_factors_df.join(recommendations_df, "user_id", "left"), batch_id
        )

    def result(self) -> DataFrame:
        return self.lists.read().select("user_id", F.inline("entries"))

    def _seen(self, users: LookupTable, before: int) -> DataFrame:
        seen_df = self.seen.read(before, only=users.hinted)
        return seen_df.select("user_id", F.explode("movies").alias("movie_id"))
