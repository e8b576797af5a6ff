"""Test helpers for comparing tables and running SQL against a dataset directory."""

import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom import settings
from starloom.plans.common_sql import build_query
from starloom.sources.tables import create_local_df
from tests.datasets import SCHEMAS

# Low thresholds force small tables through the large-scale code paths: broadcasts are disabled, hot
# keys are salted and every matrix is split into many tiles. The time zone is far from UTC.
CLUSTER_LIKE_CONF = {
    settings.BROADCAST_BYTES.key: "0",
    settings.HOT_KEY_ROWS.key: "25",
    settings.IDS_PER_BLOCK.key: "16",
    settings.MAX_ROWS_PER_TASK.key: "400",
    settings.ROWS_PER_BUCKET.key: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}

# Prevents AQE from coalescing a test's small partitions into one.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the stages run in the block."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    context.addJobTag(tag)
    try:
        yield stages
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += [
        jvm_context.statusStore().lastStageAttempt(sid)
        for sid in stage_ids
        if tracker.getStageInfo(sid)
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB statement against the tables of a dataset and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir: str, *parts: str) -> list[tuple]:
    """Run a SELECT, optionally preceded by CTEs, and return its rows."""
    return collect_rows(
        run_sql(data_dir, build_query(*parts) if len(parts) > 1 else parts[0])
    )


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting nested arrays and structs to tuples as well."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return [
        _to_hashable(row)
        for row in zip(*[column.to_pylist() for column in table.columns])
    ]


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual_rows = Counter(collect_rows(actual))
    expected_rows = Counter(map(_to_hashable, expected))
    unexpected = sorted((actual_rows - expected_rows).elements(), key=_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"
    mismatches = [pair for pair in zip(unexpected, missing) if not _close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ (actual, expected): {mismatches[:5]}"


def create_vector_df(spark: SparkSession, key: str, matrix: Iterable) -> DataFrame:
    """Create a DataFrame with one ``features`` vector per matrix row, keyed by row index."""
    rows = list(enumerate(np.asarray(matrix, np.float64).tolist()))
    return create_local_df(spark, rows, f"{key} bigint, features array<float>")


def collect_vectors_by_id(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Collect ``id, features`` rows into a dict of double-precision vectors."""
    return {
        key: np.array(features, np.float64) for key, features in collect_rows(vectors)
    }


def collect_lists_by_id(ranked_df: DataFrame) -> dict[int, list[tuple]]:
    """Collect ``id, place, ...`` rows into a list per id. Ranks must be consecutive from 1."""
    entries = defaultdict(list)
    for key, rank, *entry in sorted(collect_rows(ranked_df)):
        entries[key].append(tuple(entry))
        assert rank == len(entries[key])
    return dict(entries)


def root_mean_square(errors: Iterable[float]) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def get_data_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of every data file under a directory."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def read_csv_lines(folder: Path | str) -> list[str]:
    """Return the sorted lines of all data files under a directory."""
    return sorted(
        line
        for path in get_data_file_mtimes(folder)
        for line in path.read_text().splitlines()
    )


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _close(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
