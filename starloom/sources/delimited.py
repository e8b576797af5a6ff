"""The raw file format: one record per line, fields separated by ``::``, no header, no quoting."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import settings
from starloom.functions.fields import parse_integer_field, parse_text_field
from starloom.sources import files
from starloom.sources.scratch import stage

SEPARATOR = "::"


@dataclass(frozen=True)
class Field:
    """A typed column and its zero-based position in a delimited line."""

    name: str
    data_type: str
    position: int

    def read(self, tokens: Column) -> Column:
        raw_value = F.get(tokens, self.position)
        if self.data_type == "string":
            return parse_text_field(raw_value)
        return parse_integer_field(raw_value, self.data_type)


# Field layouts of the three raw files.
RATING_FIELDS = (
    Field("user_id", "bigint", 0),
    Field("movie_id", "bigint", 1),
    Field("rating", "int", 2),
    Field("rated_at", "bigint", 3),
)
MOVIE_FIELDS = (
    Field("movie_id", "bigint", 0),
    Field("title", "string", 1),
    Field("genres", "string", 2),
)
USER_FIELDS = (
    Field("user_id", "bigint", 0),
    Field("gender", "string", 1),
    Field("age", "int", 2),
    Field("occupation", "int", 3),
    Field("zip_code", "string", 4),
)

# The zip code as an integer, for consumers that expect a number. Loses leading zeros and suffixes.
ZIP_NUMBER_FIELD = Field("zip_number", "int", 4)


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read every line of a text file or directory, including blank ones, into column ``raw_line``.

    ``encoding`` must use ASCII-compatible line breaks, as ISO-8859-1 does.
    """
    line = F.col("value")
    if encoding.upper() != "UTF-8":
        line = F.decode(line.cast("binary"), encoding)
    return spark.read.text(path).select(line.alias("raw_line"))


def read_numbered_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Like ``read_lines``, with a monotonically increasing, non-consecutive ``line_id`` in file order.

    ``path`` must be a single file or a directory of numbered Spark part files. The ids depend on
    input partitioning, so the result is materialized to keep them stable.
    """
    lines_df = read_lines(spark, path, encoding)
    file_names = [files.name_of(file) for file in lines_df.inputFiles()]
    if len(file_names) > 1 and not all(
        re.match(r"part-\d{5}-", name) for name in file_names
    ):
        raise ValueError(f"the order of lines matters, so {path} must be a single file")
    line_id = F.monotonically_increasing_id().alias("line_id")
    indexed_df = lines_df.select(
        "_metadata.file_name", "_metadata.file_block_start", line_id, "raw_line"
    )
    sorted_df = indexed_df.orderBy("file_name", "file_block_start", "line_id")
    return stage(
        (sorted_df if len(file_names) > 1 else lines_df).select(line_id, "raw_line")
    )


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of UTF-8 files as they arrive in a directory.

    ``received_at`` is the file's modification time. A backlog is processed in size-limited
    micro-batches.
    """
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.BATCH_BYTES.of(spark)
    )
    received_at = F.unix_seconds("_metadata.file_modification_time").alias(
        "received_at"
    )
    return reader.text(input_dir).select(received_at, F.col("value").alias("raw_line"))


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write column ``raw_line`` as UTF-8 text, overwriting existing output."""
    lines_df.select("raw_line").write.mode("overwrite").text(path)


def split_raw_line(separator: str = SEPARATOR) -> Column:
    """Split ``raw_line`` from left to right into an array of untyped fields."""
    return F.split("raw_line", re.escape(separator))


def with_parsed_fields(
    lines_df: DataFrame, fields: Sequence[Field], separator: str = SEPARATOR
) -> DataFrame:
    """Add the typed fields parsed from ``raw_line`` to a batch or streaming DataFrame.

    Extra fields are ignored. A missing or malformed field becomes null without affecting the others.
    """
    record = F.struct(
        *[field.read(F.col("_pieces")).alias(field.name) for field in fields]
    )
    # Use a generator to block predicate pushdown. With a plain projection, every filter on a
    # field would be pushed down and would split and validate the line again.
    return lines_df.withColumn("_pieces", split_raw_line(separator)).select(
        *lines_df.columns, F.inline(F.array(record))
    )


def parse_lines(
    lines_df: DataFrame, fields: Sequence[Field], separator: str = SEPARATOR
) -> DataFrame:
    """Parse ``raw_line`` into typed records, dropping those in which every field is null."""
    parsed_df = with_parsed_fields(lines_df.select("raw_line"), fields, separator)
    return parsed_df.drop("raw_line").dropna(how="all")
