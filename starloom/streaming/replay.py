"""Replay historical rows through a streaming job to backfill its tables."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import create_scratch_dir
from starloom.streaming.job import StreamJob

_QUANTILE_ERROR = 0.01


def split_by_quantiles(df: DataFrame, order_col: str, n_splits: int) -> list[DataFrame]:
    """Split ``df`` into consecutive, roughly equal-sized ranges of a non-null numeric column."""
    if n_splits <= 1:
        return [df]
    probabilities = [i / n_splits for i in range(1, n_splits)]
    quantiles = sorted(
        set(df.approxQuantile(order_col, probabilities, _QUANTILE_ERROR))
    )
    bounds = itertools.pairwise([-float("inf"), *quantiles, float("inf")])
    return [
        df.where((F.col(order_col) > low) & (F.col(order_col) <= high))
        for low, high in bounds
    ]


def replay(
    job: StreamJob, df: DataFrame, order_col: str, batches: int = 3
) -> DataFrame:
    """Run a new job over ``df`` in batches ordered by ``order_col``, and return its result.

    Each split is written to an input directory, and the job runs until it has consumed the new
    files, as it would under a scheduler. Every batch after the first therefore follows a restart.
    """
    input_dir = create_scratch_dir(job.spark, "inbox")
    for split_df in split_by_quantiles(df, order_col, batches):
        split_df.write.mode("append").parquet(input_dir)
        job.start(
            job.spark.readStream.schema(df.schema).parquet(input_dir)
        ).awaitTermination()
    return job.result()
