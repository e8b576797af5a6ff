"""Skew-resistant joins for data in which one key holds a large share of the rows.

Vote campaigns, shared accounts and null ids can cause such hot keys in any ratings table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from starloom import settings
from starloom.functions.numbers import (
    hash_bucket,
    explode_range,
    coalesce_zero,
    sum_or_zero,
)
from starloom.sources.scratch import checkpoint, checkpoint_measured, observe_metrics

_SLOT_BYTES = 8
_ROW_OVERHEAD_BYTES = 24

# Use several splits per shuffle partition so that hash partitioning distributes the work evenly.
_SPLITS_PER_PARTITION = 8
_MAX_SALT_BUCKETS = 1_000_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 200

# One hash aggregation entry uses as much memory as this many rows in a sort.
SORTED_ROWS_PER_ENTRY = 4


class LookupTable:
    """A checkpointed table with few rows per key, for joining to large DataFrames.

    The table is computed and sized once, and broadcast if it fits the broadcast threshold.
    Otherwise both sides are shuffled and the hot keys of the large side are salted. Additional
    ``metrics`` are aggregated in the same pass and exposed in ``measured``.
    """

    def __init__(self, table: DataFrame, *keys: str, **metrics: Column):
        self.keys = list(keys)
        self.table, self.measured = checkpoint_measured(
            table,
            n_rows=F.count("*"),
            n_bytes=sum_or_zero(_estimate_row_bytes(table.schema)),
            **metrics,
        )
        self.n_rows: int = self.measured["n_rows"]
        broadcast_threshold = settings.BROADCAST_BYTES.of(table.sparkSession)
        self.is_small: bool = self.measured["n_bytes"] <= broadcast_threshold

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast hint if small, else a merge hint, for unskewed joins."""
        return F.broadcast(self.table) if self.is_small else self.table.hint("merge")

    def join(self, df: DataFrame, how: str = "inner", **aliases: str) -> DataFrame:
        """Join ``df`` to the table with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

        ``aliases`` renames columns of the table, including join keys, for this join only.
        """
        table = self.table.toDF(
            *[aliases.get(name, name) for name in self.table.columns]
        )
        keys = [aliases.get(key, key) for key in self.keys]
        if self.is_small:
            return df.join(F.broadcast(table), keys, how)
        return salted_join(df, table, keys, how)


def join_lookup(
    df: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use lookup table. See ``LookupTable``."""
    return LookupTable(table, *keys).join(df, how)


@dataclass(frozen=True)
class HotKeys:
    """The keys with too much work for one task, and the number of salt buckets each needs.

    Keys are stored as hashes so that null keys also match in joins.
    """

    keys: tuple[str, ...]
    ways_by_hash: DataFrame

    def with_ways(self, df: DataFrame) -> DataFrame:
        """Add ``_ways``, the number of salt buckets for the row's key (1 if it is not hot)."""
        hashed = df.withColumn("_hash", F.xxhash64(*self.keys))
        # Safe to broadcast: each hot key holds over 1 / _MAX_SALT_BUCKETS of the total work,
        # which bounds the number of hot keys.
        joined = hashed.join(F.broadcast(self.ways_by_hash), "_hash", "left")
        return joined.select(*df.columns, F.coalesce("_ways", F.lit(1)).alias("_ways"))

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self.with_ways(df).where(F.col("_ways") > 1).drop("_ways")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self.with_ways(df).where(F.col("_ways") == 1).drop("_ways")


def detect_hot_keys(
    df: DataFrame, *keys: str, pairwise: bool = False
) -> HotKeys | None:
    """Find the keys that exceed both ``HOT_KEY_ROWS`` rows and the target work per split.

    Returns None if there are none. With ``pairwise``, a key's work is its row count squared.

    Row counts are estimated from a sample to avoid shuffling all keys. The estimates only affect
    partitioning: every row is processed, and results do not depend on them.
    """
    return _estimate_key_skew(df, keys, pairwise)[0]


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per key, for keys whose cardinality grows with the row count.

    Map-side partial aggregation saves little for such keys and needs a hash table as large as the
    task's input, so it is used only for hot keys. The remaining rows are shuffled first, into a
    number of partitions based on the row count.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(*keys).agg(*aggregates)
            if aggregates
            else subset.select(*keys).distinct()
        )

    hot_keys, n_rows = _estimate_key_skew(df, tuple(keys))
    effective_rows = SORTED_ROWS_PER_ENTRY * n_rows
    if hot_keys is None:
        return aggregate(repartition_by_row_count(df, effective_rows, *keys))
    return aggregate(
        repartition_by_row_count(hot_keys.outside(df), effective_rows, *keys)
    ).union(aggregate(hot_keys.inside(df)))


def repartition_by_row_count(df: DataFrame, n_rows: float, *keys: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys``, targeting at most ``MAX_ROWS_PER_TASK`` each.

    Spark sizes partitions by compressed bytes and never exceeds the session's partition count.
    """
    spark = df.sparkSession
    min_partitions = n_rows / settings.MAX_ROWS_PER_TASK.of(spark)
    n_partitions = settings.get_total_cores(spark)
    if min_partitions <= 1:
        return df
    # Doubling maps similar estimates to the same count, so steps on the same keys share a shuffle.
    while n_partitions < min_partitions:
        n_partitions *= 2
    return df.repartition(n_partitions, *keys)


def _estimate_key_skew(
    df: DataFrame, keys: tuple[str, ...], pairwise: bool = False
) -> tuple[HotKeys | None, float]:
    """Return the hot keys (see ``detect_hot_keys``) and the estimated total work of all keys."""
    spark = df.sparkSession
    exponent = 1
    row_threshold = settings.HOT_KEY_ROWS.of(spark)
    if pairwise:
        exponent = 2
        row_threshold = math.isqrt(settings.MAX_ROWS_PER_TASK.of(spark))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / row_threshold)
    work_by_key, observation = observe_metrics(
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("_hash"))
        .agg(F.pow(F.count("*") / fraction, exponent).alias("work")),
        total=sum_or_zero("work"),
        heaviest=coalesce_zero(F.max("work")),
    )
    candidate_keys = checkpoint(
        work_by_key.where(F.col("work") > row_threshold**exponent)
    )

    n_splits = min(
        _SPLITS_PER_PARTITION * settings.get_shuffle_partitions(spark),
        _MAX_SALT_BUCKETS,
    )
    total_work = observation.get["total"]
    work_per_split = max(float(row_threshold**exponent), total_work / n_splits)
    if observation.get["heaviest"] <= work_per_split:
        return None, total_work
    bucket_counts = candidate_keys.select(
        "_hash", F.ceil(F.col("work") / work_per_split).alias("_ways")
    )
    return HotKeys(keys, bucket_counts.where(F.col("_ways") > 1)), total_work


def add_salt(df: DataFrame) -> DataFrame:
    """Replace ``_ways`` with a ``_salt`` in ``[0, _ways)`` that spreads a key's rows over buckets.

    The salt must be deterministic across task retries, or rows could be lost or duplicated. It is
    therefore not random and ignores row order and floating-point values. Hashing the partition id
    spreads even exact duplicates, as long as they are stored in different partitions.
    """
    integral_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    salt = hash_bucket(F.col("_ways"), F.spark_partition_id(), *integral_cols)
    return df.withColumn("_salt", salt).drop("_ways")


def replicate_for_salts(df: DataFrame) -> DataFrame:
    """Replicate each row for every ``_salt`` in ``[0, _ways)``; the counterpart of ``add_salt``."""
    return df.withColumn("_salt", explode_range(F.col("_ways"))).drop("_ways")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    pairwise: bool = False,
) -> DataFrame:
    """Sort-merge join, salting the hot keys of ``df`` and replicating their rows in ``table``.

    Set ``pairwise`` when ``table`` has about as many rows per key as ``df``.
    """
    hot_keys, total_work = _estimate_key_skew(df, tuple(keys), pairwise)
    if hot_keys is not None:
        df = add_salt(hot_keys.with_ways(df))
        table = replicate_for_salts(hot_keys.with_ways(table))
        keys = [*keys, "_salt"]
    if not pairwise:
        df = repartition_by_row_count(df, total_work, *keys)
        table = repartition_by_row_count(table, total_work, *keys)
    # The hint stops Spark from broadcasting a potentially large table based on a size estimate.
    return df.join(table.hint("merge"), keys, how).drop("_salt")


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a row in a join's hash table."""
    sizes = [
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in schema
    ]
    return F.lit(_ROW_OVERHEAD_BYTES + sum(sizes))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size in bytes of a value, as a plain int for fixed-width types."""
    if isinstance(data_type, StringType | BinaryType):
        return _SLOT_BYTES + coalesce_zero(F.octet_length(value))
    if isinstance(data_type, StructType):
        return _SLOT_BYTES + sum(
            _estimate_value_bytes(value[f.name], f.dataType) for f in data_type
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        return key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        if isinstance(
            element_bytes := _estimate_value_bytes(value[0], element_type), int
        ):
            return (
                _SLOT_BYTES
                + coalesce_zero(F.array_size(value)).cast("bigint") * element_bytes
            )
        zero = F.lit(0).cast("bigint")
        total = F.aggregate(
            value,
            zero,
            lambda acc, element: acc + _estimate_value_bytes(element, element_type),
        )
        return _SLOT_BYTES + coalesce_zero(total)
    return _SLOT_BYTES
