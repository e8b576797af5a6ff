"""Queries for the joined movie-ratings table and the movie average and genre popularity reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.jobs import reports, workflow
from starloom.operators import popularity
from starloom.operators.catalog import clean_movies
from starloom.plans.common import stage_cleaned_movies, stage_raw_files
from starloom.sources import schemas
from starloom.sources.dataset import Dataset, table_path
from starloom.sources.scratch import create_scratch_dir
from starloom.sources.tables import read_csv


def join_movies_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the cleaned catalog (one row per movie and genre) with the ratings."""
    cleaned_dir = stage_cleaned_movies(spark, data_dir)
    outputs = _create_outputs(spark)
    return reports.join(
        spark, cleaned_dir, outputs.joined, table_path(data_dir, "ratings")
    )


def movie_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating in whole stars from the joined table and write it as CSV."""
    outputs = _create_outputs_with_joined(
        spark, data_dir, reports.AVERAGES_INPUT_SCHEMA
    )
    return reports.movie_averages(spark, outputs.joined, outputs.movie_averages)


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's row count and mean rating from the joined table and write as CSV."""
    outputs = _create_outputs_with_joined(
        spark, data_dir, reports.POPULARITY_INPUT_SCHEMA
    )
    return reports.genre_popularity(spark, outputs.joined, outputs.genre_popularity)


def movie_average_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``movie_average_rating`` in one pass over the ratings, without the joined table."""
    dataset = Dataset(spark, data_dir)
    return popularity.compute_movie_averages_direct(
        clean_movies(dataset.movies), dataset.ratings
    )


def genre_popularity_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``genre_popularity`` in one pass over the ratings, without the joined table."""
    dataset = Dataset(spark, data_dir)
    return popularity.compute_genre_popularity_direct(
        clean_movies(dataset.movies), dataset.ratings
    )


def resume_reports_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre report from raw files, stopping the workflow after the join and resuming."""
    raw_dir = stage_raw_files(spark, data_dir, "ratings", "movies")
    output_dir = create_scratch_dir(spark, "reports")
    workflow.run_reports(spark, raw_dir, output_dir, stop_after="join")
    workflow.run_reports(spark, raw_dir, output_dir, resume=True)
    report_path = workflow.Outputs.under(output_dir).genre_popularity
    return read_csv(spark, report_path, schemas.GENRE_POPULARITY)


def _create_outputs(spark: SparkSession) -> workflow.Outputs:
    return workflow.Outputs.under(create_scratch_dir(spark, "reports"))


def _create_outputs_with_joined(
    spark: SparkSession, data_dir: str, schema: str
) -> workflow.Outputs:
    """Create output paths and write the joined table, projected to the columns in ``schema``."""
    dataset = Dataset(spark, data_dir)
    outputs = _create_outputs(spark)
    joined = popularity.join_movies_with_ratings(
        clean_movies(dataset.movies), dataset.ratings
    )
    projected = joined.select(*StructType.fromDDL(schema).names)
    projected.write.parquet(table_path(outputs.joined, reports.JOINED_TABLE))
    return outputs
