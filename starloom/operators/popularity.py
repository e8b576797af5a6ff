"""The denormalized movie ratings table, and the movie average and genre popularity reports.

Each report has two equivalent implementations. One reads the denormalized table, for callers who
already maintain it. The direct one pre-aggregates the ratings per movie and never builds it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import rounded_mean
from starloom.operators.catalog import get_distinct_ids
from starloom.operators.skew import LookupTable


def join_movies_with_ratings(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left join the cleaned catalog to the ratings, leaving nulls for unrated movies.

    Spark cannot broadcast the preserved side of an outer join and would shuffle all ratings by
    movie. An inner join unioned with the unrated rows gives the same result without that shuffle.
    """
    movie_lookup = LookupTable(catalog, "movie_id")
    unrated = movie_lookup.table.join(
        get_distinct_ids(ratings, "movie_id"), "movie_id", "left_anti"
    )
    columns = [
        *catalog.columns,
        *[name for name in ratings.columns if name != "movie_id"],
    ]
    return (
        movie_lookup.join(ratings)
        .unionByName(unrated, allowMissingColumns=True)
        .select(*columns)
    )


def movie_averages(movie_ratings: DataFrame, digits: int = 0) -> DataFrame:
    """``movie_id, title, rating_average`` from the wide table, by default in whole stars."""
    return _aggregate_movie_averages(_to_row_totals(movie_ratings), digits)


def compute_movie_averages_direct(
    catalog: DataFrame, ratings: DataFrame, digits: int = 0
) -> DataFrame:
    """Compute ``movie_averages`` directly from the cleaned catalog and the ratings."""
    return _aggregate_movie_averages(_join_rating_totals(catalog, ratings), digits)


def genre_popularity(movie_ratings: DataFrame, digits: int = 2) -> DataFrame:
    """Compute ``genres, total_movies, average_for_genre`` from the denormalized table.

    ``total_movies`` is the genre's row count in that table: its ratings plus its unrated movies.
    Use ``genres.compute_genre_volume`` for separate movie, rating and rater counts.
    """
    return _aggregate_genre_popularity(_to_row_totals(movie_ratings), digits)


def compute_genre_popularity_direct(
    catalog: DataFrame, ratings: DataFrame, digits: int = 2
) -> DataFrame:
    """Compute ``genre_popularity`` directly from the cleaned catalog and the ratings."""
    return _aggregate_genre_popularity(_join_rating_totals(catalog, ratings), digits)


def _to_row_totals(movie_ratings: DataFrame) -> DataFrame:
    rating = F.col("rating")
    return movie_ratings.withColumns(
        {
            "n_rows": F.lit(1),
            "n_ratings": rating.isNotNull().cast("int"),
            "rating_sum": rating,
        }
    )


def _join_rating_totals(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    totals = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
    )
    return catalog.join(totals, "movie_id", "left").fillna({"n_rows": 1})


def _aggregate_movie_averages(totals: DataFrame, digits: int) -> DataFrame:
    mean = rounded_mean(F.sum("rating_sum"), F.sum("n_ratings"), digits)
    return totals.groupBy("movie_id", "title").agg(mean.alias("rating_average"))


def _aggregate_genre_popularity(totals: DataFrame, digits: int) -> DataFrame:
    mean = rounded_mean(F.sum("rating_sum"), F.sum("n_ratings"), digits)
    return totals.groupBy("genres").agg(
        F.sum("n_rows").alias("total_movies"), mean.alias("average_for_genre")
    )
