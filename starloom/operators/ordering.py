"""Top-k ranking, prefix sums and quantiles that avoid sorting a large group in a single task."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import coalesce_zero
from starloom.operators.skew import join_lookup
from starloom.sources.scratch import checkpoint

_RADIX_BITS = 16


def top_k_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the window group limit both before and after the shuffle, so each task shuffles
    at most ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def with_prefix_sums(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **exprs: Column,
) -> DataFrame:
    """Add a column per named expression with its sum over the group's preceding rows.

    ``order_by`` must have no ties within a group. An empty ``group_by`` treats the table as one
    group. Groups may be of any size: the rows are range-partitioned, each partition is summed
    independently, and only one total per partition and group is carried across partitions.
    """
    partitioned = rows.repartitionByRange(*group_by, *order_by)
    # Range bounds are sampled, so checkpoint to make both reads below see the same partitions.
    checkpointed = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    range_keys = [*group_by, "_range"]
    preceding_frame = (Window.unboundedPreceding, -1)

    # This window sees one row per range, so it stays small even without partition columns.
    offset_window = (
        Window.partitionBy(*group_by).orderBy("_range").rowsBetween(*preceding_frame)
    )
    offsets = checkpointed.groupBy(*range_keys).agg(
        *[
            F.sum(F.sum(expr)).over(offset_window).alias(f"_{name}")
            for name, expr in exprs.items()
        ]
    )
    local_window = (
        Window.partitionBy(*range_keys).orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    prefix_sums = [
        (
            coalesce_zero(f"_{name}") + coalesce_zero(F.sum(expr).over(local_window))
        ).alias(name)
        for name, expr in exprs.items()
    ]
    return join_lookup(checkpointed, offsets, *range_keys).select(
        *rows.columns, *prefix_sums
    )


def exact_quantile(rows: DataFrame, column: str, share: Fraction) -> int | None:
    """Return the smallest value with at least ``share`` of the rows at or below it.

    Returns None for empty input. The column must hold integers from 0 to 2**32 - 1. This is a
    two-pass radix select: the first pass counts rows by the upper 16 bits, the second by the lower
    16 bits within the selected bucket. Only two histograms of at most 65,536 entries are sorted or
    shuffled.
    """
    upper_bits = F.shiftright(column, _RADIX_BITS)
    coarse_histogram = _collect_histogram(rows, upper_bits)
    if not coarse_histogram:
        return None
    rank = max(1, math.ceil(share * sum(count for _, count in coarse_histogram)))
    bucket, rank = _find_rank(coarse_histogram, rank)
    value, _ = _find_rank(
        _collect_histogram(rows.where(upper_bits == bucket), F.col(column)), rank
    )
    return value


def _collect_histogram(rows: DataFrame, value: Column) -> list[tuple[int, int]]:
    return sorted(tuple(entry) for entry in rows.groupBy(value).count().collect())


def _find_rank(histogram: list[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the value of the histogram bucket containing ``rank``, and the rank within it."""
    for value, count in histogram:
        if rank <= count:
            return value, rank
        rank -= count
    raise ValueError("the rank lies beyond the last row")
