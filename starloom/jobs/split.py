"""Job that splits a ratings table into training and validation tables."""

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession

from starloom.concurrency import map_concurrently
from starloom.operators import splitting
from starloom.operators.splitting import Split
from starloom.sources import schemas
from starloom.sources.tables import read_input, read_parquet, write_parquet

log = logging.getLogger(__name__)

_SEEDED_METHODS = {"random": splitting.random_split, "hash": splitting.hash_split}
_TIME_BASED_METHODS = {
    "time": splitting.time_split,
    "per-user-time": splitting.per_user_time_split,
}
METHODS = (*_SEEDED_METHODS, *_TIME_BASED_METHODS)


class StoredSplit(NamedTuple):
    """The written training and validation tables, with their row counts."""

    tables: Split
    n_train: int
    n_validation: int


def split_ratings(
    spark: SparkSession,
    ratings_path: str,
    train_path: str,
    validation_path: str,
    seed: int = splitting.SEED,
    train_ratio: float = splitting.TRAIN_RATIO,
    validation_ratio: float = splitting.VALIDATION_RATIO,
    method: str = "random",
) -> StoredSplit:
    """Split the ratings into training and validation tables.

    The ``random`` and ``hash`` methods keep every row. ``time`` keeps only timestamped ratings, and
    ``per-user-time`` keeps only each user's current votes.
    """
    ratings_df = read_input(spark, ratings_path, schemas.RATINGS)
    if method in _SEEDED_METHODS:
        split = _SEEDED_METHODS[method](ratings_df, train_ratio, validation_ratio, seed)
    elif method in _TIME_BASED_METHODS:
        split = _TIME_BASED_METHODS[method](ratings_df, train_ratio, validation_ratio)
    else:
        raise ValueError(
            f"unknown split method {method!r}; use one of {', '.join(METHODS)}"
        )

    paths = (train_path, validation_path)
    counts = map_concurrently(
        spark, lambda args: write_parquet(*args), zip(split, paths)
    )
    log.info("%d training rows, %d validation rows", *counts)
    if method in _SEEDED_METHODS and sum(counts) != (n_rows := ratings_df.count()):
        raise RuntimeError(
            f"the two parts hold {sum(counts)} rows, but the input {n_rows}"
        )
    tables = Split(*[read_parquet(spark, path, split.train.schema) for path in paths])
    return StoredSplit(tables, *counts)
