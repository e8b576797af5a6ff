"""Queries that split ratings into training and validation sets."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.split import split_ratings
from starloom.operators import evaluation
from starloom.operators.splitting import Split, get_canonical_split
from starloom.sources.dataset import Dataset, table_path
from starloom.sources.scratch import create_scratch_dir


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each rating to the training (80%) or validation set."""
    return _write_split(spark, data_dir, "random").labelled()


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings 80/20 by a hash of the user and movie IDs, so assignments are stable."""
    return _write_split(spark, data_dir, "hash").labelled()


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings chronologically, with the earliest 80% for training, and summarize each set."""
    return evaluation.split_summary(_write_split(spark, data_dir, "time"))


def per_user_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings by user and movie, then hold out each user's most recent 20%."""
    return _write_split(spark, data_dir, "per-user-time").labelled()


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of the canonical validation set a factor model cannot score, by cause."""
    return evaluation.cold_start_report(
        get_canonical_split(Dataset(spark, data_dir).ratings)
    )


def _write_split(spark: SparkSession, data_dir: str, method: str) -> Split:
    output_dir = create_scratch_dir(spark, "split")
    output_paths = [table_path(output_dir, subset) for subset in Split._fields]
    return split_ratings(
        spark, table_path(data_dir, "ratings"), *output_paths, method=method
    ).tables
