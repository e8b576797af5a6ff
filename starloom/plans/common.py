"""Constants and helpers shared by the query modules."""

from pyspark.sql import SparkSession

from starloom.concurrency import map_concurrently
from starloom.jobs.ingest import get_raw_file_path
from starloom.jobs.model_store import ModelStore
from starloom.operators.catalog import clean_movies
from starloom.operators.factors import FactorModel
from starloom.sources.dataset import Dataset, table_path
from starloom.sources.delimited import write_lines
from starloom.sources.scratch import create_scratch_dir
from starloom.sources.tables import write_parquet

# Run IDs of the serving model and its candidate replacement.
SERVING_RUN_ID = "run2"
CANDIDATE_RUN_ID = "run4"


def load_serving_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the serving model from the dataset's model store."""
    return ModelStore(spark, data_dir).load(SERVING_RUN_ID)


def stage_raw_files(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Write the tables' incoming lines as raw text files to a scratch directory and return its path."""
    dataset = Dataset(spark, data_dir)
    lines_by_table = {
        "ratings": dataset.rating_lines,
        "movies": dataset.movie_lines,
        "users": dataset.user_lines,
    }
    staging_dir = create_scratch_dir(spark, "raw")

    def write_file(table_name: str) -> None:
        write_lines(
            lines_by_table[table_name], get_raw_file_path(staging_dir, table_name)
        )

    map_concurrently(spark, write_file, table_names)
    return staging_dir


def stage_cleaned_movies(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned movie catalog to a scratch directory and return its path."""
    staging_dir = create_scratch_dir(spark, "cleaned")
    write_parquet(
        clean_movies(Dataset(spark, data_dir).movies), table_path(staging_dir, "movies")
    )
    return staging_dir
