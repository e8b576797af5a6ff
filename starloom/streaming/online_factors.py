"""Online updates to a factor model from incoming ratings, between full training runs."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.functions.numbers import coalesce_zero
from starloom.functions.ratings import is_valid
from starloom.functions.vectors import add, dot, mean_vector, norm, subtract
from starloom.jobs.standing_votes import join_current_votes, get_current_votes_table
from starloom.operators.factors import FactorModel, union_by_kind, get_vector_length
from starloom.operators.least_squares import solve_vectors
from starloom.operators.skew import LookupTable
from starloom.operators.votes import USER_MOVIE_KEY
from starloom.sources.batches import UpsertTable
from starloom.sources.delimited import RATING_FIELDS, with_parsed_fields
from starloom.sources.scratch import checkpoint
from starloom.streaming.job import StreamJob

# Additional regularization for each rating that has already been applied to a vector.
_REGULARIZATION_PER_RATING = 0.25


class OnlineFactorUpdater(StreamJob):
    """Updates the user factors and then the movie factors for each batch of raw rating lines.

    Each update minimizes the batch's squared error plus an L2 penalty on the step, weighted by the
    vector's regularization strength (inertia). Unlike gradient descent, this cannot overshoot on a
    movie with millions of ratings and does not depend on their order. Only a user's first vote for
    a movie and later changes to its rating count, so redelivered lines and repeat-vote spam have no
    effect. Unknown ids are initialized to the mean vector. The saved model is not modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: FactorModel,
        user_inertia: float = 4.0,
        movie_inertia: float = 20.0,
    ):
        super().__init__(spark, output_dir)
        self.rank = get_vector_length(model.movies) or get_vector_length(model.users)
        self.users = _FactorStore(
            "user_id", model.users, self.rank, user_inertia, self.path("users")
        )
        self.movies = _FactorStore(
            "movie_id", model.movies, self.rank, movie_inertia, self.path("movies")
        )
        self.votes = get_current_votes_table(spark, self.path("votes"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_parsed_fields(stream_df, RATING_FIELDS).where(is_valid())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upserts_df = checkpoint(
            join_current_votes(self.votes, batch_df, batch_id).where("wins")
        )
        self.votes.upsert(upserts_df, batch_id)
        votes_df = upserts_df.where(~F.equal_null("rating", "old_rating")).select(
            *USER_MOVIE_KEY, "rating"
        )
        user_factors, movie_factors = map_concurrently(
            self.spark,
            lambda store: store.before(batch_id, votes_df),
            [self.users, self.movies],
        )
        user_factors = self.users.move(user_factors, movie_factors, votes_df, batch_id)
        self.movies.move(movie_factors, user_factors, votes_df, batch_id)

    def model(self) -> FactorModel:
        """Return the updated model, ready for scoring or saving."""
        stores = (self.users, self.movies)
        return FactorModel(
            *[store.current().select(store.key, "features") for store in stores]
        )

    def result(self) -> DataFrame:
        """Return each vector with the ``n_ratings`` applied and its ``drift`` (null if ``is_new``)."""
        return union_by_kind(self.users.current(), self.movies.current())


class _FactorStore:
    """The saved user or movie factors, overlaid with an upsert table of updated vectors."""

    def __init__(
        self, key: str, saved_df: DataFrame, rank: int, inertia: float, table_dir: str
    ):
        self.key = key
        self.rank = rank
        self.inertia = inertia
        self.saved = saved_df.withColumnRenamed("features", "saved")
        self.moved = UpsertTable(
            saved_df.sparkSession,
            table_dir,
            keys=f"{key} bigint",
            values="n_ratings bigint, features array<float>",
        )

    def before(self, batch_id: int, votes_df: DataFrame) -> LookupTable:
        """Return the vectors for the ids in ``votes_df`` as of the start of the batch."""
        ids = LookupTable(votes_df.select(self.key).distinct(), self.key)
        vectors_df = (
            ids.table.join(ids.join(self.saved, "left_semi"), self.key, "left")
            .join(self.moved.read(before=batch_id, only=ids.hinted), self.key, "left")
            .select(
                self.key,
                coalesce_zero("n_ratings").alias("n_ratings"),
                F.coalesce("features", "saved", self._mean).alias("features"),
            )
        )
        return LookupTable(vectors_df, self.key)

    def move(
        self,
        factors: LookupTable,
        fixed_factors: LookupTable,
        votes_df: DataFrame,
        batch_id: int,
    ) -> LookupTable:
        """Fit ``factors`` to the votes, holding ``fixed_factors`` constant; upsert and return them."""
        training_df = factors.join(
            fixed_factors.join(votes_df).drop("n_ratings"),
            features="start",
            n_ratings="n_before",
        )
        training_df = training_df.withColumn(
            "target", F.col("rating") - dot("start", "features", self.rank)
        )
        regularization = self.inertia + _REGULARIZATION_PER_RATING * F.col("n_before")
        steps_df = solve_vectors(training_df, self.key, self.rank, regularization)
        updated_df = factors.join(
            steps_df, features="start", n_ratings="n_before"
        ).select(
            self.key,
            (F.col("n_before") + F.col("n_ratings")).alias("n_ratings"),
            add("start", "features").cast("array<float>").alias("features"),
        )
        updated_factors = LookupTable(updated_df, self.key)
        self.moved.upsert(updated_factors.table, batch_id)
        return updated_factors

    def current(self) -> DataFrame:
        return (
            self.saved.join(self.moved.read(), self.key, "full")
            .withColumn("features", F.coalesce("features", "saved"))
            .withColumn("offset", subtract("features", "saved"))
            .select(
                self.key,
                F.isnull("saved").alias("is_new"),
                coalesce_zero("n_ratings").alias("n_ratings"),
                norm("offset", self.rank).alias("drift"),
                "features",
            )
        )

    @cached_property
    def _mean(self) -> Column:
        mean = self.saved.agg(mean_vector("saved", self.rank)).first()[0]
        return F.lit([value or 0.0 for value in mean]).cast("array<float>")
