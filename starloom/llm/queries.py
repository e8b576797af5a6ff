"""Named queries over a corpus directory, each applying one operator with its production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import Corpus
from starloom.llm.extraction import extract_main_text
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.secret_scan import TAGGER_SPAN_KIND, scan_secrets
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.toxicity import score_toxicity
from starloom.sources import files

TOKENIZER_FILE = "word_bpe_49k.json"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, without site boilerplate."""
    texts = extract_main_text(Corpus(spark, data_dir).pages)
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or within one word edit."""
    return remove_repeated_lines(Corpus(spark, data_dir).documents)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur earlier in the corpus and report the removed spans."""
    return remove_repeated_passages(Corpus(spark, data_dir).documents)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is more likely toxic than not."""
    corpus = Corpus(spark, data_dir)
    return score_toxicity(corpus.documents, corpus.labels)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
