"""Tests for exact deduplication and for selecting one document per id."""

import hashlib

import pytest

from starloom.llm.corpus import deduplicate_by_doc_id
from tests.helpers import assert_rows_equal
from tests.llm.samples import documents, get_texts_by_id, make_edge_case_rows


def test_deduplicates_by_doc_id_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated = deduplicate_by_doc_id(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text").fillna(""),
        get_texts_by_id(make_edge_case_rows()).items(),
    )


def _sha256(text):
    return hashlib.sha256(text.encode()).digest()
