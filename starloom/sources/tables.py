"""Parquet and CSV readers and writers. Every write overwrites the existing output at its path."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources import schemas
from starloom.sources.scratch import observe_metrics

FILE_FORMATS = ("csv", "parquet")

# Use RFC 4180 quoting and disable trimming so that titles and genres round-trip exactly.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is read as null regardless of nullValue. Setting it to a sentinel that
# never occurs in the data stops quoted empty strings from being read as null too.
_UNUSED_NULL_MARKER = chr(0xFFFF)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_input(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a user-supplied Parquet table, mapping legacy column names to the current ones.

    Raises ``ValueError`` if a column is missing, since Spark would silently read it as null.
    """
    actual = spark.read.parquet(path).schema
    expected = StructType.fromDDL(schema)
    legacy_fields = {
        name: actual[old]
        for name, old in schemas.LEGACY_COLUMN_NAMES.items()
        if old in actual.names
    }
    source_fields = [
        field if field.name in actual.names else legacy_fields.get(field.name)
        for field in expected
    ]
    if missing_cols := [
        name for name, field in zip(expected.names, source_fields) if field is None
    ]:
        raise ValueError(
            f"the table at {path} lacks the columns {', '.join(missing_cols)}"
        )
    return (
        read_parquet(spark, path, StructType(source_fields))
        .toDF(*expected.names)
        .to(expected)
    )


def write_parquet(df: DataFrame, path: str) -> int:
    """Write a Parquet table and return its row count, collected during the write."""
    observed_df, observation = observe_metrics(df, rows_written=F.count("*"))
    observed_df.write.mode("overwrite").parquet(path)
    return observation.get["rows_written"]


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write a CSV table, encoding null as an empty field and the empty string as ``""``."""
    df.write.mode("overwrite").options(header=header, **_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """Read a CSV table written by ``write_csv``."""
    options = {"header": header, "multiLine": True, "nullValue": _UNUSED_NULL_MARKER}
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **options, **_CSV_OPTIONS)
        .csv(path)
    )


def publish(
    df: DataFrame, path: str, file_format: str, header: bool = False
) -> DataFrame:
    """Write a job's result as ``csv`` or ``parquet`` and return it read back from storage."""
    if file_format == "csv":
        write_csv(df, path, header)
        return read_csv(df.sparkSession, path, df.schema, header)
    if file_format == "parquet":
        df.write.mode("overwrite").parquet(path)
        return read_parquet(df.sparkSession, path, df.schema)
    raise ValueError(f"unknown file format {file_format!r}; use 'csv' or 'parquet'")
