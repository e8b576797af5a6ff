"""Corpus table readers, and helpers to deduplicate and filter documents by ID."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import settings
from starloom.llm.groups import store
from starloom.operators.ordering import top_k_per_group
from starloom.operators.skew import LookupTable
from starloom.sources import files
from starloom.sources.dataset import table_path

# Below this size per core, a table has too few row groups to use all cores, so it is repartitioned.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Corpus:
    """A folder of text tables, each stored as ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents with ``doc_id``, ``text`` and any extra columns."""
        return self._spread("documents", "doc_id")

    @property
    def pages(self) -> DataFrame:
        """Web pages with ``page_id``, ``url`` and ``html``."""
        return self._spread("pages", "page_id")

    @property
    def labels(self) -> DataFrame:
        """``quality`` and ``toxic`` labels by ``doc_id``, for a subset of the documents."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (``item_id``, ``text``) that must be excluded from training data."""
        return self._read("benchmark")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    def _spread(self, name: str, partition_key: str) -> DataFrame:
        df = self._read(name)
        cores = settings.get_total_cores(self.spark)
        size_bytes = files.get_size_bytes(self.spark, table_path(self.folder, name))
        return (
            df.repartition(cores, partition_key)
            if size_bytes < cores * _MIN_SPLIT_BYTES
            else df
        )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs_df.select(F.col("doc_id").cast("bigint"), text.alias("text"))


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ID are dropped. Among rows that share an ID, the one whose text sorts last is
    kept. IDs are checked first, so that text is shuffled only if there are duplicates.
    """
    valid_df = docs_df.where(F.col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_df
    nested_df = valid_df.select("doc_id", "text", F.struct("*").alias("row"))
    order_by = [F.desc("text"), F.to_json("row")]
    return top_k_per_group(nested_df, ["doc_id"], order_by, 1).select("row.*")


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with ``excluded_df`` on ``doc_id``, preserving all columns.

    Text is shuffled only if the excluded IDs are measured to be too large to broadcast.
    """
    ids_df = LookupTable(
        store(excluded_df.select(F.col("doc_id").alias("unwanted_id")))
    ).hinted
    return docs_df.join(ids_df, F.col("doc_id") == ids_df["unwanted_id"], "left_anti")
