"""Incrementally updated Parquet tables, with one ``batch=N`` partition per micro-batch.

A batch reads only earlier partitions and overwrites its own, so retrying it after a failure is
idempotent. Every batch must write to each of its job's tables, even if it has no rows for that
table.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import settings
from starloom.functions.numbers import hash_bucket
from starloom.sources import files
from starloom.sources.scratch import checkpoint_measured
from starloom.sources.tables import create_local_df


class _BatchPartitionedTable:
    def __init__(self, spark: SparkSession, table_dir: str, schema: str):
        self.spark = spark
        self.folder = table_dir
        self._schema = StructType.fromDDL(schema)
        self._schema_with_batch = f"{schema}, batch bigint"

    def _end(self, before: int | None) -> int:
        """Return the exclusive upper bound for reads: ``before``, or the first uncommitted batch."""
        if before is not None:
            return before
        committed_paths = files.list_committed_tables(self.spark, self._path("*"))
        return 1 + max(
            (int(path.rpartition("=")[2]) for path in committed_paths), default=-1
        )

    def _scan(self, batch_ids: Iterable[int]) -> DataFrame:
        paths = [self._path(batch_id) for batch_id in batch_ids if batch_id >= 0]
        if not paths:
            return create_local_df(self.spark, [], self._schema_with_batch)
        reader = self.spark.read.schema(self._schema_with_batch).option(
            "basePath", self.folder
        )
        return reader.parquet(*paths)

    def _write(self, df: DataFrame, batch_id: int) -> None:
        df.to(self._schema).write.mode("overwrite").parquet(self._path(batch_id))

    def _path(self, batch_id: int | str) -> str:
        return files.join(self.folder, f"batch={batch_id}")


class AppendTable(_BatchPartitionedTable):
    """An append-only table with one partition per batch."""

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those from batches earlier than ``before``."""
        return self._scan(range(self._end(before))).drop("batch")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows of a batch and return them read back from storage."""
        self._write(df, batch_id)
        return self._scan([batch_id]).drop("batch")


class RunningTotalsTable(_BatchPartitionedTable):
    """Running sums by keys whose cardinality does not grow with the ratings, e.g. movies or days.

    Each batch rewrites the whole table, so the latest partition is a complete snapshot.
    """

    def __init__(self, spark: SparkSession, table_dir: str, keys: str, amounts: str):
        """``keys`` and ``amounts`` are DDL strings, e.g. ``"genre string, day date"``."""
        super().__init__(spark, table_dir, f"{keys}, {amounts}")
        self.keys = StructType.fromDDL(keys).names
        self.amounts = StructType.fromDDL(amounts).names

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current totals, or the totals as of the start of batch ``before``."""
        return self._scan([self._end(before) - 1]).drop("batch")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add the amounts in ``df`` to the totals. ``df`` may contain duplicate keys."""
        combined_df = self.read(before=batch_id).union(
            df.select(*self.keys, *self.amounts)
        )
        sum_exprs = [F.sum(name).alias(name) for name in self.amounts]
        self._write(combined_df.groupBy(*self.keys).agg(*sum_exprs), batch_id)


class UpsertTable(_BatchPartitionedTable):
    """A large merge-on-read table with one row per key, where a batch's cost scales with its changes.

    A batch writes only its changes, and readers take the latest row per key. Compaction is tiered:
    every ``compact_every``-th batch merges the partitions written since the previous compaction,
    every ``compact_every``-th compaction also merges the larger partitions before it, and so on.
    Both read and write amplification are therefore logarithmic in the number of batches.

    Each batch partition is bucketed by a hash of the first key. The bucket count grows with the row
    count, so looking up a few keys scans only a few buckets. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: str,
        values: str,
        compact_every: int = 8,
    ):
        """``keys`` and ``values`` are DDL strings, e.g. ``"user_id bigint, day date"``."""
        super().__init__(
            spark, table_dir, f"{keys}, {values}, is_deleted boolean, bucket bigint"
        )
        self.keys = StructType.fromDDL(keys).names
        self.values = StructType.fromDDL(values).names
        self.compact_every = compact_every

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``.

        ``only`` is a materialized DataFrame of the keys to look up. It may hold a subset of the key
        columns, provided that includes the first one.
        """
        batch_ids = self._folders(self._end(before))
        if only is None:
            # Most rows are in the oldest partition, so deduplicate only the newer partitions.
            base_df = self._scan(batch_ids[-1:])
            delta_df = self._newest(batch_ids[:-1])
            df = base_df.join(
                delta_df.select(*self.keys), self.keys, "left_anti"
            ).unionByName(delta_df)
        else:
            df = self._newest(batch_ids, only)
        return df.where(~F.col("is_deleted")).select(*self.keys, *self.values)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        deleted: DataFrame | None = None,
        at_most: int | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``. Keys must be unique across both.

        Pass ``at_most``, an upper bound on their combined row count, to skip checkpointing and
        counting the changes.
        """
        changes_df = df.select(
            *self.keys, *self.values, F.lit(False).alias("is_deleted")
        )
        if deleted is not None:
            tombstones_df = deleted.select(*self.keys, F.lit(True).alias("is_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if at_most is None:
            changes_df, metrics = checkpoint_measured(changes_df, n_rows=F.count("*"))
            at_most = metrics["n_rows"]
        start_id = self._first_covered(batch_id)
        if ids_to_compact := [
            prior_id for prior_id in self._folders(batch_id) if prior_id >= start_id
        ]:
            prior_df = self._scan(ids_to_compact)
            batch_df = changes_df.withColumn("batch", F.lit(batch_id))
            changes_df = self._latest(
                prior_df.unionByName(batch_df, allowMissingColumns=True)
            )
            at_most += prior_df.count()
        if start_id == 0:
            changes_df = changes_df.where(~F.col("is_deleted"))

        n_buckets = (
            2 ** (at_most // settings.ROWS_PER_BUCKET.of(self.spark)).bit_length()
        )
        files.write_text(self.spark, self._layout_file(batch_id), str(n_buckets))
        bucketed_df = changes_df.withColumn(
            "bucket", n_buckets + self._bucket(n_buckets)
        )
        writer = bucketed_df.to(self._schema).repartition(n_buckets, "bucket").write
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(self._path(batch_id), "overwrite", partitionBy="bucket")

    def _first_covered(self, batch_id: int) -> int:
        """Return the earliest batch whose rows are included in the partition of ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self.compact_every) == 0:
            span *= self.compact_every
        return batch_id + 1 - span

    def _folders(self, end_id: int) -> list[int]:
        """Return the ids of the partitions that cover all batches before ``end_id``, newest first."""
        return (
            [end_id - 1, *self._folders(self._first_covered(end_id - 1))]
            if end_id
            else []
        )

    def _newest(self, batch_ids: list[int], only: DataFrame | None = None) -> DataFrame:
        df = self._scan(batch_ids)
        if only is not None and batch_ids:
            # With n buckets, ids range from n to 2n - 1, so one filter works for any bucket count.
            bucket_counts = {
                int(files.read_text(self.spark, self._layout_file(n)))
                for n in batch_ids
            }
            key_buckets = only.agg(
                F.collect_set(self._bucket(max(bucket_counts)))
            ).first()[0]
            bucket_ids = ", ".join(
                {str(n + bucket % n) for n in bucket_counts for bucket in key_buckets}
            )
            join_keys = [key for key in self.keys if key in only.columns]
            df = df.where(f"bucket IN ({bucket_ids or 0})").join(
                only, join_keys, "left_semi"
            )
        return self._latest(df) if len(batch_ids) > 1 else df

    def _latest(self, df: DataFrame) -> DataFrame:
        non_key_cols = [name for name in df.columns if name not in self.keys]
        latest_exprs = [F.max_by(name, "batch").alias(name) for name in non_key_cols]
        return df.groupBy(*self.keys).agg(*latest_exprs)

    def _bucket(self, n_buckets: int) -> Column:
        return hash_bucket(
            n_buckets, F.col(self.keys[0]).cast(self._schema[0].dataType)
        )

    def _layout_file(self, batch_id: int) -> str:
        return files.join(self.folder, "_buckets", str(batch_id))
