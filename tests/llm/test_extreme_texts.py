"""Tests on pathological inputs: one very long word, one repeated word, and very many lines."""

import pytest

from starloom.llm import queries
from starloom.llm.groups import store
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.secret_scan import scan_secrets
from starloom.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.samples import documents

N_REPEATS = 150_000
ONE_WORD = "ab" * N_REPEATS
ECHO = "ha " * N_REPEATS
MULTILINE_TEXT = "\n".join(f"line {n}" for n in range(N_REPEATS))


@pytest.fixture(scope="module")
def extremes(spark):
    return store(
        documents(
            spark, [(1, ONE_WORD), (2, ECHO), (3, MULTILINE_TEXT), (4, MULTILINE_TEXT)]
        )
    )


def test_line_dedup_handles_extreme_texts(extremes):
    result = remove_repeated_lines(extremes).select("doc_id", "text", "n_removed")
    assert_rows_equal(
        result,
        [(1, ONE_WORD, 0), (2, ECHO, 0), (3, MULTILINE_TEXT, 0), (4, "", N_REPEATS)],
    )


def test_substring_dedup_handles_extreme_texts(extremes):
    result = remove_repeated_passages(extremes).select("doc_id", "text")
    assert_rows_equal(result, [(1, ONE_WORD), (2, "ha "), (3, MULTILINE_TEXT), (4, "")])


def test_secret_scan_handles_extreme_texts(extremes):
    spans = dict(collect_rows(scan_secrets(extremes)))
    assert len(spans) == 4 and list(map(tuple, spans[1])) == [("hex", 0, 2 * N_REPEATS)]
