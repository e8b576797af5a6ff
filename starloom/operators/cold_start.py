"""Cold-start rating prediction from user profile and movie features."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_or_zero
from starloom.functions.ratings import MAX_STARS, MIN_STARS
from starloom.operators.catalog import get_movie_details, get_user_profiles
from starloom.operators.skew import LookupTable, join_lookup
from starloom.sources.scratch import checkpoint_measured

_PROFILE_COLUMNS = ("gender", "age", "occupation")
_PROFILE_MOVIE_KEYS = (*_PROFILE_COLUMNS, "movie_id")

# Features are hashed to weight indices. The hash space is oversized to keep collisions rare.
_SHARED_WEIGHTS = 1 << 15
_WEIGHTS_PER_MOVIE = 16


class ColdStartModel:
    """Ridge regression on profile features, movie features and their interactions.

    The movie features are id, genres and decade. Predictions do not depend on the user id, so the
    model is fitted and applied on one row per profile and movie, which bounds the table size
    regardless of the number of users.
    """

    def __init__(
        self,
        ratings: DataFrame,
        users: DataFrame,
        movies: DataFrame,
        damping: float = 10.0,
        iterations: int = 15,
    ):
        """Fit on ``ratings``. ``damping`` is a pseudo-count that shrinks weights toward zero."""
        self._profiles = LookupTable(get_user_profiles(users), "user_id")
        self._movies = LookupTable(_build_movie_features(movies), "movie_id")
        n_features = _SHARED_WEIGHTS + _WEIGHTS_PER_MOVIE * self._movies.n_rows
        self._hasher = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=n_features
        )
        mean_ratings = (
            self._with_profile(ratings)
            .groupBy(*_PROFILE_MOVIE_KEYS)
            .agg(F.count("*").alias("weight"), F.avg("rating").alias("label"))
        )
        train_df, metrics = checkpoint_measured(
            self._with_features(mean_ratings).select("features", "label", "weight"),
            n_votes=sum_or_zero("weight"),
        )
        self._regression = None
        if metrics["n_votes"]:
            self._regression = LinearRegression(
                weightCol="weight",
                regParam=damping / metrics["n_votes"],
                standardization=False,
                solver="l-bfgs",
                maxIter=iterations,
            ).fit(train_df)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating range to every pair, even for unknown ids."""
        if self._regression is None:
            return pairs.withColumn("prediction", F.lit((MIN_STARS + MAX_STARS) / 2))
        with_profiles = self._with_profile(pairs)
        features_df = self._with_features(
            with_profiles.select(*_PROFILE_MOVIE_KEYS).distinct()
        )
        clipped = F.least(F.greatest("prediction", F.lit(MIN_STARS)), F.lit(MAX_STARS))
        predictions = self._regression.transform(features_df).select(
            *_PROFILE_MOVIE_KEYS, clipped.alias("prediction")
        )
        return join_lookup(
            with_profiles, predictions, *_PROFILE_MOVIE_KEYS, how="left"
        ).select(*pairs.columns, "prediction")

    def _with_profile(self, df: DataFrame) -> DataFrame:
        """Add the user's attributes as hashed features, which unlike raw values are never null."""
        profile_features = {
            name: _hash_feature(name, F.col(name)) for name in _PROFILE_COLUMNS
        }
        return self._profiles.join(df, "left").withColumns(profile_features)

    def _with_features(self, df: DataFrame) -> DataFrame:
        movie_features = F.coalesce("movie_traits", F.array())

        def cross_with_movie(profile_col: str) -> Column:
            return F.transform(
                movie_features, lambda feature: F.xxhash64(profile_col, feature)
            )

        base_features = F.array(
            _hash_feature("movie", F.col("movie_id")), *_PROFILE_COLUMNS
        )
        features = F.concat(
            base_features, movie_features, *map(cross_with_movie, _PROFILE_COLUMNS)
        )
        return self._hasher.transform(
            self._movies.join(df, "left").withColumn("traits", features)
        )


def _build_movie_features(movies: DataFrame) -> DataFrame:
    genres = F.transform("genre_list", lambda genre: _hash_feature("genre", genre))
    decade = _hash_feature("decade", F.floor(F.col("release_year") / 10))
    features = F.array_append(genres, decade).alias("movie_traits")
    return get_movie_details(movies).select("movie_id", features)


def _hash_feature(name: str, value: Column) -> Column:
    """Hash a feature name and value, such as age=25. Null is treated as its own category."""
    return F.xxhash64(F.lit(name), value)
