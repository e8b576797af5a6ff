"""Reports with one row per movie or per release year. Only valid ratings are counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import coalesce_zero, safe_divide, sum_or_zero
from starloom.functions.ratings import STAR_VALUES, is_valid
from starloom.operators.catalog import get_movie_details
from starloom.operators.skew import LookupTable, aggregate_high_cardinality
from starloom.operators.votes import (
    USER_MOVIE_KEY,
    aggregate_rating_totals,
    build_rollup_aggregates,
)
from starloom.sources.scratch import stage


def build_movie_catalog(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per movie with its release year, genre list, rating count and mean rating."""
    details = get_movie_details(movies)
    totals = aggregate_rating_totals(ratings.where(is_valid()), "movie_id")
    return details.join(totals, "movie_id", "left").select(
        *details.columns,
        coalesce_zero("n_ratings").alias("n_ratings"),
        safe_divide("rating_sum", "n_ratings").alias("mean_rating"),
    )


def compute_movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute user count, mean, standard deviation, exact median and star counts per rated movie.

    Everything except the user count is derived from five counts per movie, which avoids sorting
    the ratings.
    """
    count_names = {stars: f"n_{stars}" for stars in STAR_VALUES}
    count_exprs = [
        F.count_if(F.col("rating") == stars).alias(name)
        for stars, name in count_names.items()
    ]
    per_user = aggregate_high_cardinality(
        ratings.where(is_valid()), USER_MOVIE_KEY, *count_exprs
    )
    per_movie = per_user.groupBy("movie_id").agg(
        F.count("*").alias("n_users"),
        *[F.sum(name).alias(name) for name in count_names.values()],
    )

    counts = {stars: F.col(name) for stars, name in count_names.items()}
    n, mean = F.col("n_ratings"), F.col("mean_rating")
    sum_of_squares = sum(count * (stars - mean) ** 2 for stars, count in counts.items())
    midpoint = (n + 1) / 2
    median = (
        _rating_at_position(F.floor(midpoint), counts)
        + _rating_at_position(F.ceil(midpoint), counts)
    ) / 2
    return (
        per_movie.withColumn("n_ratings", sum(counts.values()))
        .withColumn(
            "mean_rating", sum(stars * count for stars, count in counts.items()) / n
        )
        .select(
            "movie_id",
            "n_ratings",
            "n_users",
            "mean_rating",
            F.sqrt(safe_divide(sum_of_squares, n - 1)).alias("stddev_rating"),
            median.alias("median_rating"),
            F.array(*counts.values()).alias("star_counts"),
        )
    )


def _rating_at_position(position: Column, counts: dict[int, Column]) -> Column:
    """Return the rating at a 1-based position among the ratings in ascending order."""
    cumulative_count, cases = F.lit(0), []
    for stars, count in counts.items():
        cumulative_count = cumulative_count + count
        cases.append(F.when(position <= cumulative_count, stars))
    return F.coalesce(*cases)


def aggregate_by_release_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize movies, ratings, raters and the movie with the most raters per release year."""
    year_lookup = LookupTable(
        get_movie_details(movies).select("movie_id", "release_year"), "movie_id"
    )
    pair_totals = stage(
        year_lookup.join(
            aggregate_rating_totals(ratings.where(is_valid()), *USER_MOVIE_KEY)
        )
    )
    per_movie = pair_totals.groupBy("movie_id").agg(
        F.count("*").alias("n_raters"), *build_rollup_aggregates()
    )
    sort_key = F.when(F.col("n_raters") > 0, F.struct(-F.col("n_raters"), "movie_id"))
    per_year = (
        year_lookup.table.join(per_movie, "movie_id", "left")
        .groupBy("release_year")
        .agg(
            F.count("*").alias("n_movies"),
            sum_or_zero("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
            F.min(sort_key)["movie_id"].alias("top_movie_id"),
        )
    )
    rater_counts = pair_totals.groupBy(F.col("release_year").alias("rated_year")).agg(
        F.count_distinct("user_id").alias("n_users")
    )
    return per_year.join(
        rater_counts, F.equal_null("release_year", "rated_year"), "left"
    ).select(
        "release_year",
        "n_movies",
        "n_ratings",
        coalesce_zero("n_users").alias("n_users"),
        safe_divide("rating_sum", "n_ratings").alias("mean_rating"),
        "top_movie_id",
    )
