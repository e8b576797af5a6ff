"""Latent factor models, which predict a rating as the dot product of user and movie vectors."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.functions.vectors import dot, max_vector_length
from starloom.operators.skew import LookupTable, salted_join
from starloom.sources.scratch import checkpoint


def get_vector_length(vectors: DataFrame) -> int:
    """Return the length of the ``features`` vectors (assumed uniform), or 0 if there are none."""
    row = vectors.select(F.size("features")).first()
    return row[0] if row else 0


@dataclass(frozen=True, eq=False)
class FactorModel:
    """Latent factors for ``users`` (``user_id, features``) and ``movies`` (``movie_id, features``)."""

    users: DataFrame
    movies: DataFrame

    @cached_property
    def user_lookup(self) -> LookupTable:
        return LookupTable(self.users, "user_id", rank=max_vector_length("features"))

    @cached_property
    def movie_lookup(self) -> LookupTable:
        return LookupTable(self.movies, "movie_id", rank=max_vector_length("features"))

    @property
    def rank(self) -> int:
        """The length of the factor vectors, or 0 if there are none."""
        return self.movie_lookup.measured["rank"]

    def stored(self) -> "FactorModel":
        """Return the model checkpointed to shared storage, so failures do not trigger retraining."""
        spark = self.users.sparkSession
        return FactorModel(
            *map_concurrently(spark, checkpoint, [self.users, self.movies])
        )

    def for_users(self, users: DataFrame) -> "FactorModel":
        """Return the model filtered to the ``user_id`` values in ``users``."""
        # The hint keeps Spark from broadcasting all users because their ids compress well on disk.
        user_ids = users.select("user_id").distinct().hint("merge")
        return FactorModel(
            self.users.join(user_ids, "user_id", "left_semi"), self.movies
        )

    def for_movies(self, movies: DataFrame) -> "FactorModel":
        """Return the model filtered to the ``movie_id`` values in ``movies``."""
        movie_ids = movies.select("movie_id").distinct()
        return FactorModel(
            self.users, self.movies.join(movie_ids, "movie_id", "left_semi")
        )

    def score(
        self, pairs: DataFrame, keep_unknown: bool = False, shuffle_users: bool = False
    ) -> DataFrame:
        """Add the unclipped ``score`` to rows with a ``user_id`` and a ``movie_id``.

        Rows whose user or movie is not in the model are dropped. With ``keep_unknown`` they are
        kept with a null score, and ``knows_user`` and ``knows_movie`` indicate which is missing.
        With ``shuffle_users`` the user vectors are not broadcast even if they are small enough.
        """
        how = "left" if keep_unknown else "inner"
        # Join users first: that join may shuffle, and the rows are still narrow at this point.
        if shuffle_users:
            users = self.users.withColumnRenamed("features", "user_features")
            joined = salted_join(pairs, users, ["user_id"], how)
        else:
            joined = self.user_lookup.join(pairs, how, features="user_features")
        joined = self.movie_lookup.join(joined, how, features="movie_features")
        score_cols = [dot("user_features", "movie_features", self.rank).alias("score")]
        if keep_unknown:
            score_cols += [
                F.isnotnull(f"{kind}_features").alias(f"knows_{kind}")
                for kind in ("user", "movie")
            ]
        return joined.select(*pairs.columns, *score_cols)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the score as a float ``prediction``, dropping rows with an unknown user or movie."""
        prediction = F.col("score").cast("float").alias("prediction")
        return self.score(pairs).select(*pairs.columns, prediction)


def union_by_kind(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie tables with matching value columns, keyed by ``kind, entity_id``."""

    def add_entity_key(df: DataFrame, kind: str) -> DataFrame:
        key = f"{kind}_id"
        value_cols = [name for name in df.columns if name != key]
        return df.select(
            F.lit(kind).alias("kind"), F.col(key).alias("entity_id"), *value_cols
        )

    return add_entity_key(users, "user").unionByName(add_entity_key(movies, "movie"))
