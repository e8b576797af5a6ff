"""Incremental loads that merge the incoming batch into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import loads
from starloom.jobs.archive import MonthlyArchive
from starloom.jobs.refresh import refresh_recommendations
from starloom.plans.common import SERVING_RUN_ID, stage_raw_files
from starloom.sources.dataset import Dataset, table_path
from starloom.sources.delimited import RATING_FIELDS, parse_lines
from starloom.sources.scratch import create_scratch_dir
from starloom.streaming.replay import split_by_quantiles

_LOAD_ID = "delivery"


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming ratings and return the latest per user and movie, with its merge outcome."""
    dataset = Dataset(spark, data_dir)
    table = loads.CurrentRatingsTable(
        spark, create_scratch_dir(spark, "current-ratings")
    )
    table.create(dataset.ratings)
    table.merge(dataset.rating_lines, _LOAD_ID)
    return table.read()


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming movies into the cleaned catalog, replacing their existing genre rows."""
    dataset = Dataset(spark, data_dir)
    table = loads.CatalogTable(spark, create_scratch_dir(spark, "catalog"))
    table.create(dataset.movies)
    table.merge(dataset.movie_lines, _LOAD_ID)
    return table.read()


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming user profiles, distinguishing updates from records resent unchanged."""
    dataset = Dataset(spark, data_dir)
    table = loads.ProfilesTable(spark, create_scratch_dir(spark, "profiles"))
    table.create(dataset.users)
    table.merge(dataset.user_lines, _LOAD_ID)
    return table.read()


def refresh_movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming ratings into the movie totals in batches and return the old and new averages."""
    dataset = Dataset(spark, data_dir)
    totals_table = loads.MovieTotalsTable(
        spark, create_scratch_dir(spark, "movie-totals")
    )
    totals_table.create(dataset.ratings)
    for batch_number, batch_lines in enumerate(
        split_by_quantiles(dataset.rating_lines, "received_at", 2), start=1
    ):
        totals_table.merge(batch_lines, f"{_LOAD_ID}-{batch_number}")
    return totals_table.averages()


def backfill_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ratings by month, add incoming and late-arriving rows, and report growth per month."""
    dataset = Dataset(spark, data_dir)
    archive = MonthlyArchive(
        spark, table_path(create_scratch_dir(spark, "archive"), "ratings")
    )
    archive.create(dataset.ratings)
    return archive.growth(archive.add(parse_lines(dataset.rating_lines, RATING_FIELDS)))


def delivery_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming batch, fold new IDs into the serving model and refresh each user's top 10."""
    raw_dir = stage_raw_files(spark, data_dir, "ratings", "movies", "users")
    warehouse_dir, models_dir, recommendations_dir = (
        create_scratch_dir(spark, name) for name in ("warehouse", "models", "lists")
    )
    loads.create_warehouse(spark, data_dir, warehouse_dir)
    return refresh_recommendations(
        spark,
        raw_dir,
        warehouse_dir,
        _LOAD_ID,
        data_dir,
        SERVING_RUN_ID,
        recommendations_dir,
        new_model_folder=models_dir,
    )
