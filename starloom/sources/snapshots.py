"""A versioned Parquet table that updates atomically by writing each change as a new snapshot."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources import files
from starloom.sources.tables import read_parquet, create_local_df


class Snapshot(NamedTuple):
    """A committed version of a table and the id of the change that produced it."""

    number: int
    change_id: str
    path: str


class SnapshotTable:
    """A table whose latest committed snapshot holds all rows as plain Parquet.

    An interrupted write leaves the table unchanged, and the retry overwrites the uncommitted
    directory. Concurrent writers are not supported. Old snapshots are never deleted; retention is
    up to the table's owner.
    """

    def __init__(self, spark: SparkSession, table_dir: str, schema: str):
        self.spark = spark
        self.folder = table_dir
        self.schema = StructType.fromDDL(schema)

    def snapshots(self) -> list[Snapshot]:
        """Return the committed snapshots, oldest first."""
        committed = []
        for path in files.list_committed_tables(
            self.spark, files.join(self.folder, "v*-*")
        ):
            version, change_id = files.name_of(path).removeprefix("v").split("-", 1)
            committed.append(Snapshot(int(version), change_id, path))
        return sorted(committed)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding version ``before``; empty if there is none."""
        snapshots = self.snapshots()[:before]
        if not snapshots:
            return create_local_df(self.spark, [], self.schema)
        return read_parquet(self.spark, snapshots[-1].path, self.schema)

    def apply(
        self, change_id: str, transform: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Apply ``transform`` to the current rows, unless ``change_id`` was already applied.

        Returns whether a new snapshot was written.
        """
        snapshots = self.snapshots()
        if any(snapshot.change_id == change_id for snapshot in snapshots):
            return False
        version = snapshots[-1].number + 1 if snapshots else 0
        path = files.join(
            self.folder, f"v{version:08d}-{files.validate_path_segment(change_id)}"
        )
        transform(self.read()).to(self.schema).write.mode("overwrite").parquet(path)
        return True
