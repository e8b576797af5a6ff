"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

import random

import pytest

from starloom.llm.line_dedup import remove_repeated_lines, find_duplicate_lines
from tests.helpers import assert_rows_equal
from tests.llm.samples import (
    documents,
    get_texts_by_id,
    make_edge_case_rows,
    generate_text,
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_token != target_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_duplicates_brute_force(texts, max_edits, min_words):
    lines = [
        ((doc_id, line_no), line.split())
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
        if line.split()
    ]
    for i, (line_key, line) in enumerate(lines):
        matches = [
            (distance > 0, *source_key, distance)
            for source_key, source_line in lines[:i]
            if (distance := edit_distance(line, source_line))
            <= (max_edits if min(len(line), len(source_line)) >= min_words else 0)
        ]
        if matches:
            yield *line_key, *min(matches)[1:]


@pytest.mark.parametrize(("max_edits", "min_words"), [(0, 1), (1, 2), (1, 5), (2, 4)])
def test_duplicate_lines_match_brute_force(spark, max_edits, min_words):
    rng = random.Random(max_edits)
    lines = [" ".join(rng.choices("aabcd", k=rng.randint(0, 9))) for _ in range(240)]
    texts = {n - 20: "\n".join(lines[n::60]) for n in range(60)}
    expected = list(find_duplicates_brute_force(texts, max_edits, min_words))
    assert_rows_equal(
        find_duplicate_lines(documents(spark, texts.items()), max_edits, min_words),
        expected,
    )
    assert {row[-1] for row in expected} == set(range(max_edits + 1))


def test_handles_edge_cases_and_many_near_duplicates(spark, cluster_like):
    near_duplicates = [
        (n, f"own{n}\n\nposted by user{n % 70} on  a  monday\r\nend")
        for n in range(100)
    ]
    rows = [
        *make_edge_case_rows(),
        *near_duplicates,
        (200, generate_text(120_000, 99) + " more"),
    ]
    expected = {
        n: (text, text.count("\n") + 1, 0, [])
        for n, text in get_texts_by_id(rows).items()
    }
    for n in range(1, 100):
        source = (0, 2, 1) if n < 70 else (n - 70, 2, 0)
        expected[n] = (f"own{n}\n", 4, 2, [(2, *source), (3, 0, 3, 0)])
    expected[200] = ("", 1, 1, [(0, -5, 0, 1)])
    result = remove_repeated_lines(documents(spark, rows))
    assert_rows_equal(result, [(n, *row) for n, row in expected.items()])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_lines(documents(spark, [])), [])
