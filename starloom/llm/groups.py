"""Skew-tolerant grouping for corpus-sized tables, where one key may hold a third of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import salted_join
from starloom.sources.scratch import stage

_WHILE_STORING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Just under 8 MB, so that a batch splits into 2 or 4 MB blocks without a tiny remainder.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7680k",
}


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory and have Spark delete its upstream shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so a multi-step job would need
    disk space for all of its shuffles at once.

    The Arrow batch size is also reduced during the write, because each task holds several off-heap
    copies of a text batch, which can be up to 64 MB by default.
    """
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _WHILE_STORING}
    try:
        for key, value in _WHILE_STORING.items():
            conf.set(key, value)
        return stage(df)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def find_duplicate_rows(df: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Return the rows with duplicate keys, adding ``group_size`` and the named aggregates.

    ``df`` is scanned several times and should be materialized. Groups are partially aggregated
    before the shuffle, and hot keys are salted when the aggregates are joined back to the rows.
    """
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = df.groupBy(*keys).agg(F.count("*").alias("group_size"), *agg_columns)
    return salted_join(df, store(groups.where("group_size > 1")), list(keys))
