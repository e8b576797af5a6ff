"""Default random seed and size thresholds for partitioning, batching and join strategy.

The thresholds are read from the Spark configuration. They affect how a result is computed, but
never the output of an exact operator.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

# Default seed for all random operations; callers can override it.
SEED = 42


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast threshold, compared against a table's measured, uncompressed size.
BROADCAST_BYTES = Setting("spark.starloom.broadcastBytes", 64 * 1024 * 1024)

# Skew threshold: a key with more rows than this may be split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.starloom.hotKeyRows", 100_000)

# Number of user or movie IDs per block dimension in block matrix multiplication.
IDS_PER_BLOCK = Setting("spark.starloom.blockIds", 16_384)

# Maximum number of ratings that a task holds in memory at a time.
MAX_ROWS_PER_TASK = Setting("spark.starloom.taskRows", 4_000_000)

# Target rows per bucket of a keyed table, roughly the number scanned by a point lookup.
ROWS_PER_BUCKET = Setting("spark.starloom.bucketRows", 100_000)

# Maximum bytes of input files per streaming micro-batch.
BATCH_BYTES = Setting("spark.starloom.batchBytes", 8 * 1024**3)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, preferring the AQE setting if present."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism
