"""Cleaned views of the manually maintained movies and users tables.

Both tables may contain duplicate ids with conflicting values. Views with one row per id
deduplicate by taking the minimum value, which does not depend on row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.titles import (
    split_raw_genres,
    strip_year,
    year_number,
    year_text,
)


def clean_movies(
    movies: DataFrame, *, keep_missing: bool = False, year_as_int: bool = False
) -> DataFrame:
    """Return the cleaned catalog as ``movie_id, title, genres, year``, with genres exploded.

    The year is extracted from the title as a string ('' if absent), or as an integer if
    ``year_as_int`` is set. Movies with null genres are dropped unless ``keep_missing`` is set.
    """
    explode_fn = F.explode_outer if keep_missing else F.explode
    extract_year = year_number if year_as_int else year_text
    parsed_movies = movies.select(
        "movie_id",
        strip_year("title").alias("title"),
        "genres",
        extract_year("title").alias("year"),
    )
    return parsed_movies.select(
        "movie_id",
        "title",
        explode_fn(split_raw_genres("genres")).alias("genres"),
        "year",
    )


def get_movie_titles(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, title``, one row per movie."""
    return (
        _drop_null_movie_ids(movies)
        .groupBy("movie_id")
        .agg(F.min("title").alias("title"))
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, genre``, one row per distinct, non-empty genre of each movie."""
    genre = F.explode(split_raw_genres("genres")).alias("genre")
    return (
        _drop_null_movie_ids(movies)
        .select("movie_id", genre)
        .where(F.col("genre") != "")
        .distinct()
    )


def get_movie_details(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, title, release_year, genre_list`` per movie, even if it has no genres."""
    exploded = _drop_null_movie_ids(movies).withColumn(
        "genre", F.explode_outer(split_raw_genres("genres"))
    )
    title = F.min("title")
    return exploded.groupBy("movie_id").agg(
        F.trim(strip_year(title)).alias("title"),
        year_number(title).alias("release_year"),
        F.sort_array(F.collect_set(F.nullif("genre", F.lit("")))).alias("genre_list"),
    )


def get_genre_lists(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, genre_list``, one row per movie."""
    return get_movie_details(movies).select("movie_id", "genre_list")


def get_user_profiles(users: DataFrame) -> DataFrame:
    """Return ``user_id, gender, age, occupation``, one row per user."""
    attributes = [F.min(name).alias(name) for name in ("gender", "age", "occupation")]
    return users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*attributes)


def get_distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of an id column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def _drop_null_movie_ids(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("movie_id").isNotNull())
