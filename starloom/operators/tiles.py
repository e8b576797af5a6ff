"""Utilities for splitting matrix operations into bounded tiles, each processed by one task with NumPy."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import settings
from starloom.functions.numbers import hash_bucket

# Rows replicated to more tiles than this are repartitioned across all tasks first.
_REPLICATION_THRESHOLD = 16


def count_blocks(size: int, block_size: int) -> int:
    """Return the number of blocks needed to hold ``size`` items, with a minimum of one."""
    return max(1, -(-size // block_size))


def repartition_for_replication(
    df: DataFrame, replication_factor: int, key: str
) -> DataFrame:
    """Repartition ahead of a large fan-out so that a single task does not replicate every row."""
    if replication_factor <= _REPLICATION_THRESHOLD:
        return df
    return df.repartition(settings.get_shuffle_partitions(df.sparkSession), key)


def apply_to_tiles(
    df: DataFrame,
    n_tiles: int,
    kernel: Callable,
    schema: str,
    group_cols: Sequence[str] = (),
    large: bool = False,
) -> DataFrame:
    """Apply an Arrow function to the rows grouped by ``group_cols`` and ``tile``.

    Tiles are assigned to tasks round-robin. They are small but compute-intensive, so hash
    partitioning would leave tasks idle and Spark would coalesce their partitions. Set ``large``
    for tiles that are also large in bytes, to give each tile its own task.
    """
    spark = df.sparkSession
    target_tasks = (
        n_tiles if large else min(n_tiles, settings.get_shuffle_partitions(spark))
    )
    n_tasks = max(target_tasks, settings.get_total_cores(spark))
    task_offset = hash_bucket(n_tasks, *group_cols) if group_cols else F.lit(0)
    task_id = F.pmod(task_offset + F.col("tile"), n_tasks).cast("int")
    partitioned_df = df.withColumn("task", task_id).repartitionById(n_tasks, "task")
    return partitioned_df.groupBy("task", *group_cols, "tile").applyInArrow(
        kernel, schema
    )


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix."""
    values = pc.list_flatten(arrays).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(arrays), -1)


def factorize_ids(ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique IDs and each row's index into them. Cheaper than ``np.unique``."""
    unique_ids = pc.unique(ids).sort()
    return unique_ids.to_numpy(), pc.index_in(ids, unique_ids).to_numpy()


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def split_into_batches(lengths: np.ndarray, batch_size: int) -> list[slice]:
    """Split a sequence of ranges into slices that exceed ``batch_size`` by at most one range."""
    split_points = np.flatnonzero(np.diff(np.cumsum(lengths) // batch_size)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(lengths)])
    ]
