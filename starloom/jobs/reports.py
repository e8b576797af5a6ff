"""The join job and the two report jobs that read its output."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import popularity
from starloom.sources import schemas
from starloom.sources.dataset import table_path
from starloom.sources.tables import publish, read_input

# Name of the denormalized table in the join job's output folder.
JOINED_TABLE = "ratings_and_movies"

# Columns that each report reads from that table. No other columns are required.
AVERAGES_INPUT_SCHEMA = "movie_id bigint, title string, rating int"
POPULARITY_INPUT_SCHEMA = "genres string, rating int"


def join(
    spark: SparkSession,
    cleaned_folder: str,
    output_folder: str,
    ratings_path: str | None = None,
) -> DataFrame:
    """Join the cleaned movies with their ratings and write the denormalized table.

    Ratings are read from ``ratings_path`` if given, otherwise from the cleaned folder.
    """
    catalog_df = read_input(
        spark, table_path(cleaned_folder, "movies"), schemas.CLEAN_MOVIES
    )
    ratings_path = ratings_path or table_path(cleaned_folder, "ratings")
    ratings_df = read_input(spark, ratings_path, schemas.RATINGS)
    joined_df = popularity.join_movies_with_ratings(catalog_df, ratings_df)
    return publish(joined_df, table_path(output_folder, JOINED_TABLE), "parquet")


def movie_averages(
    spark: SparkSession,
    joined_folder: str,
    output_path: str,
    digits: int = 0,
    file_format: str = "csv",
    header: bool = False,
) -> DataFrame:
    """Write each movie's mean rating."""
    joined_df = read_input(
        spark, table_path(joined_folder, JOINED_TABLE), AVERAGES_INPUT_SCHEMA
    )
    return publish(
        popularity.movie_averages(joined_df, digits), output_path, file_format, header
    )


def genre_popularity(
    spark: SparkSession,
    joined_folder: str,
    output_path: str,
    digits: int = 2,
    file_format: str = "csv",
    header: bool = False,
) -> DataFrame:
    """Write each genre's rating count and mean rating."""
    joined_df = read_input(
        spark, table_path(joined_folder, JOINED_TABLE), POPULARITY_INPUT_SCHEMA
    )
    return publish(
        popularity.genre_popularity(joined_df, digits), output_path, file_format, header
    )
