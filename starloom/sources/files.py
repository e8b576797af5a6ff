"""Directory and small-file helpers for Hadoop-compatible storage: HDFS, object stores, local disk."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Commit marker that Spark writes to a table's directory after all of its data files.
_SUCCESS = "_SUCCESS"


def join(base_dir: str, *names: str) -> str:
    """Join the path segments ``names`` onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *names])


def name_of(path: str) -> str:
    """Return the last segment of a path."""
    return path.rstrip("/").rpartition("/")[2]


def validate_path_segment(segment: str) -> str:
    """Return ``segment`` if it is safe as a single path segment; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"\w[\w.-]*", segment):
        raise ValueError(f"{segment!r} cannot be part of a folder name")
    return segment


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def is_committed_table(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker."""
    return is_file(spark, join(path, _SUCCESS))


def list_committed_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Return the directories that match a glob pattern and have a ``_SUCCESS`` marker."""
    return [
        path.removesuffix(f"/{_SUCCESS}")
        for path in glob_paths(spark, join(pattern, _SUCCESS))
    ]


def create_session_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the Spark application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file atomically, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()

    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop_path, rename_options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write one record as a line of JSON, which ``spark.read.json`` can also read."""
    write_text(spark, path, json.dumps(record) + "\n")


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the record written by ``write_json_record``, or None if the file does not exist."""
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
