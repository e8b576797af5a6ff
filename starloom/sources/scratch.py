"""Materialize intermediate results on shared storage so that they survive executor loss.

The scratch directory is configured with ``spark.checkpoint.dir``.
"""

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if scratch_root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        scratch_root = files.join(tempfile.gettempdir(), f"starloom-{uuid.uuid4().hex}")
        files.create_session_dir(spark, scratch_root)
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique directory under the scratch root. It is deleted when the application exits."""
    path = files.join(get_scratch_root(spark), f"starloom-{purpose}-{uuid.uuid4().hex}")
    files.create_session_dir(spark, path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The cheapest option for moderate data sizes."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back.

    Prefer this for tables as large as the ratings: Parquet is compact, supports column pruning,
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "stage")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpoint``, but also return aggregate metrics collected in the same pass."""
    observed_df, observation = observe_metrics(rows, **measures)
    return checkpoint(observed_df), observation.get


def stage_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``stage``, but also return aggregate metrics collected in the same pass."""
    observed_df, observation = observe_metrics(rows, **measures)
    return stage(observed_df), observation.get


def observe_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` to ``rows`` that collects the named aggregates on the first action."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    return rows.observe(observation, *metric_exprs), observation
