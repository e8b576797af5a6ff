"""Rating metrics segmented by rating value, genre, gender and age.

Each report has one row per ``dimension`` and ``segment``. A null segment means the value is
unknown. A rating is counted once for each genre of its movie.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import safe_divide
from starloom.functions.ratings import is_valid
from starloom.operators.catalog import movie_genres, get_user_profiles
from starloom.operators.factors import FactorModel
from starloom.operators.skew import join_lookup
from starloom.operators.votes import USER_MOVIE_KEY
from starloom.sources.scratch import checkpoint

# Lower bound on a share, which keeps the drift finite when a segment is missing from one dataset.
MIN_SEGMENT_SHARE = 1e-6


def error_by_segment(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each segment's mean rating, mean prediction and RMSE over the scorable ratings."""
    sums = _sum_by_segment(
        model.score(ratings.select(*USER_MOVIE_KEY, "rating")),
        movies,
        users,
        n_scored=F.lit(1),
        rating_sum=F.col("rating"),
        score_sum=F.col("score"),
        squared_error=(F.col("score") - F.col("rating")) ** 2,
    )
    return sums.select(
        "dimension",
        "segment",
        "n_scored",
        safe_divide("rating_sum", "n_scored").alias("mean_rating"),
        safe_divide("score_sum", "n_scored").alias("mean_prediction"),
        F.sqrt(safe_divide("squared_error", "n_scored")).alias("rmse"),
    )


def drift_by_segment(
    stored_ratings: DataFrame,
    new_ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Return each segment's share of the stored and the new valid ratings, and its ``drift``.

    The drift values of a dimension sum to its population stability index (PSI). A common rule of
    thumb is to retrain when the PSI exceeds 0.1. ``movies`` and ``users`` must include the newly
    delivered records, or every new movie and user would count as drift toward the null segment.
    """
    combined = stored_ratings.select(
        *USER_MOVIE_KEY, "rating", F.lit(0).alias("is_new")
    ).union(new_ratings.select(*USER_MOVIE_KEY, "rating", F.lit(1)))
    indicators = {"n_stored": 1 - F.col("is_new"), "n_delivered": F.col("is_new")}
    counts = checkpoint(
        _sum_by_segment(combined.where(is_valid()), movies, users, **indicators)
    )
    totals = counts.groupBy("dimension").agg(
        F.sum("n_stored").alias("all_stored"),
        F.sum("n_delivered").alias("all_delivered"),
    )
    stored_share = safe_divide("n_stored", "all_stored")
    new_share = safe_divide("n_delivered", "all_delivered")
    log_stored, log_new = (
        F.ln(F.greatest(s, F.lit(MIN_SEGMENT_SHARE))) for s in (stored_share, new_share)
    )
    return join_lookup(counts, totals, "dimension").select(
        *counts.columns,
        stored_share.alias("stored_share"),
        new_share.alias("delivered_share"),
        ((new_share - stored_share) * (log_new - log_stored)).alias("drift"),
    )


def _sum_by_segment(
    ratings: DataFrame, movies: DataFrame, users: DataFrame, **amounts: Column
) -> DataFrame:
    """Sum each expression in ``amounts`` by ``dimension`` and ``segment``.

    Ratings are pre-aggregated by movie, rating value, gender and age. Only that result, whose size
    is bounded regardless of the number of ratings, is unpivoted into segments.
    """
    scalar_dimensions = ["rating", "gender", "age"]
    partial_sums = checkpoint(
        join_lookup(
            ratings, get_user_profiles(users).drop("occupation"), "user_id", how="left"
        )
        .groupBy("movie_id", *scalar_dimensions)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
    )

    def unpivot_dimensions(df: DataFrame, *dimensions: str) -> DataFrame:
        string_cols = [F.col(name).cast("string").alias(name) for name in dimensions]
        return df.unpivot(list(amounts), string_cols, "dimension", "segment")

    with_genres = join_lookup(
        partial_sums, movie_genres(movies), "movie_id", how="left"
    )
    return (
        unpivot_dimensions(partial_sums, *scalar_dimensions)
        .union(unpivot_dimensions(with_genres, "genre"))
        .groupBy("dimension", "segment")
        .agg(*[F.sum(name).alias(name) for name in amounts])
    )
