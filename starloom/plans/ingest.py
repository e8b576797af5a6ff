"""Queries that ingest an incoming batch and run data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.ingest import RAW_FILE_SPECS, ingest, quarantine_ratings
from starloom.operators import quality
from starloom.plans.common import stage_raw_files
from starloom.sources import schemas
from starloom.sources.dataset import Dataset, table_path
from starloom.sources.scratch import create_scratch_dir
from starloom.sources.tables import read_parquet, create_local_df

_COUNTS = "table_name string, lines_read bigint, rows_valid bigint, rows_written bigint"


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three raw files and report lines read, valid rows and rows written per table."""
    counts = ingest(
        spark,
        stage_raw_files(spark, data_dir, *RAW_FILE_SPECS),
        create_scratch_dir(spark, "cleaned"),
    )
    return create_local_df(spark, counts, _COUNTS)


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw ratings into a typed table, keeping lines with at least one parsable field."""
    return _ingest_table(spark, data_dir, "ratings", schemas.RATINGS)


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw movies, splitting the year from the title and exploding the genres into rows."""
    return _ingest_table(spark, data_dir, "movies", schemas.CLEAN_MOVIES)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw user profiles into a typed table with both string and numeric zip codes."""
    return _ingest_table(spark, data_dir, "users", schemas.CLEAN_USERS)


def quarantine_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw ratings with strict validation and return each rejected line with its reason."""
    output_dir = create_scratch_dir(spark, "quarantine")
    raw_lines = Dataset(spark, data_dir).rating_lines
    return quarantine_ratings(
        raw_lines,
        table_path(output_dir, "accepted"),
        table_path(output_dir, "rejected"),
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the stored tables: row, null and distinct counts, and value range."""
    dataset = Dataset(spark, data_dir)
    tables = {
        "ratings": dataset.ratings,
        "movies": dataset.movies,
        "users": dataset.users,
    }
    return quality.profile_tables(tables)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations in the stored tables that downstream jobs would silently ignore."""
    dataset = Dataset(spark, data_dir)
    return quality.audit(dataset.ratings, dataset.movies, dataset.users)


def duplicate_movie_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies listed under multiple IDs and the canonical ID to merge each into."""
    dataset = Dataset(spark, data_dir)
    return quality.duplicate_entries(dataset.movies, dataset.ratings)


def _ingest_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    output_dir = create_scratch_dir(spark, "cleaned")
    ingest(spark, stage_raw_files(spark, data_dir, name), output_dir, names=[name])
    return read_parquet(spark, table_path(output_dir, name), schema)
