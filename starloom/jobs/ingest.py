"""Ingestion of raw text files into cleaned, typed Parquet tables."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.operators.catalog import clean_movies
from starloom.operators.quality import accepted_lines, rejected_lines
from starloom.sources import delimited, files
from starloom.sources.dataset import table_path
from starloom.sources.scratch import observe_metrics
from starloom.sources.tables import read_parquet, write_parquet

log = logging.getLogger(__name__)


class RawFileSpec(NamedTuple):
    """Field definitions and cleaning function for one type of raw file."""

    fields: Sequence[delimited.Field]
    clean: Callable[[DataFrame], DataFrame] = lambda df: df


RAW_FILE_SPECS = {
    "ratings": RawFileSpec(delimited.RATING_FIELDS),
    "movies": RawFileSpec(delimited.MOVIE_FIELDS, clean_movies),
    "users": RawFileSpec((*delimited.USER_FIELDS, delimited.ZIP_NUMBER_FIELD)),
}


class IngestCounts(NamedTuple):
    """Line and row counts from ingesting one file."""

    table_name: str
    lines_read: int
    rows_valid: int
    rows_written: int


def get_raw_file_path(raw_folder: str, table_name: str) -> str:
    """Return the path of the raw file, or folder of files, for ``table_name``."""
    return files.join(raw_folder, f"{table_name}.dat")


def ingest(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    encoding: str = "UTF-8",
    separator: str = delimited.SEPARATOR,
    names: Sequence[str] = tuple(RAW_FILE_SPECS),
) -> list[IngestCounts]:
    """Convert each ``NAME.dat`` in the raw folder to ``NAME.parquet`` in the output folder.

    Each file is read once with no shuffle; counts are collected as observed metrics in that pass.
    """

    def ingest_file(name: str) -> IngestCounts:
        fields, clean = RAW_FILE_SPECS[name]
        lines = delimited.read_lines(
            spark, get_raw_file_path(raw_folder, name), encoding
        )
        lines, read_metrics = observe_metrics(lines, n=F.count("*"))
        parsed_df, valid_metrics = observe_metrics(
            delimited.parse_lines(lines, fields, separator), n=F.count("*")
        )
        rows_written = write_parquet(clean(parsed_df), table_path(output_folder, name))
        counts = IngestCounts(
            name, read_metrics.get["n"], valid_metrics.get["n"], rows_written
        )
        log.info("%s: %d lines read, %d valid rows, %d rows written", *counts)
        return counts

    return map_concurrently(spark, ingest_file, names)


def ingest_strictly(
    spark: SparkSession,
    raw_path: str,
    accepted_path: str,
    rejected_path: str,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load the valid lines of a ratings file and quarantine the rest with a rejection reason."""
    lines = delimited.read_numbered_lines(spark, raw_path, encoding)
    return quarantine_ratings(lines, accepted_path, rejected_path)


def quarantine_ratings(
    lines: DataFrame, accepted_path: str, rejected_path: str
) -> DataFrame:
    """Validate raw rating lines, write the accepted and rejected tables, and return the latter.

    Raises if the accepted and rejected counts do not add up to the input line count.
    """
    spark = lines.sparkSession
    accepted_df = accepted_lines(lines)
    n_accepted = write_parquet(accepted_df, accepted_path)
    rejected_df = rejected_lines(
        lines, read_parquet(spark, accepted_path, accepted_df.schema)
    )
    n_rejected = write_parquet(rejected_df, rejected_path)

    n_lines = lines.count()
    if n_accepted + n_rejected != n_lines:
        raise RuntimeError(
            f"{n_accepted} accepted and {n_rejected} rejected of {n_lines} lines"
        )
    log.info("%d lines accepted, %d rejected", n_accepted, n_rejected)
    return read_parquet(spark, rejected_path, rejected_df.schema)
