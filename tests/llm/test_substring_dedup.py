"""Tests for deduplication of whole units and embedded passages against a brute-force n-gram search."""

import random
import re

import pytest

from starloom.llm.queries import deduplicated_passages
from starloom.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.samples import (
    documents,
    get_texts_by_id,
    make_edge_case_rows,
    generate_text,
    stored,
)


def cut(text, spans):
    for start, end, _ in reversed(spans):
        text = text[:start] + text[end:]
    return text


def find_repeated_word_indices(texts, ngram_size):
    """Return, for each document, the indices of words covered by a previously seen n-gram."""
    seen, repeated = set(), {}
    for doc_id, text in texts.items():
        words, repeated[doc_id] = text.encode().lower().split(), set()
        for i in range(len(words) - ngram_size + 1):
            if (key := hash(tuple(words[i : i + ngram_size]))) in seen:
                repeated[doc_id].update(range(i, i + ngram_size))
            seen.add(key)
    return repeated


def get_word_indices_in_spans(text, spans):
    """Return the indices of words that start inside any of the spans."""
    indexed_words = enumerate(re.finditer(r"\S+", text, re.ASCII))
    return {
        i
        for i, word in indexed_words
        if any(start <= word.start() < end for start, end, _ in spans)
    }


@pytest.mark.parametrize(
    ("unit", "separator"), [("line", "\n"), ("paragraph", "\n \n")]
)
def test_keeps_first_occurrence_of_duplicate_units(
    spark, cluster_like, unit, separator
):
    rng = random.Random(3)
    word_separator = " " if unit == "line" else "\n"
    pool = [f"é{n}{word_separator}word" for n in range(60)] + [
        "Same  THING",
        "same\tthing",
    ] * 15
    texts = {
        n: separator.join(rng.choices(pool, k=rng.randint(1, 6))) for n in range(50)
    }
    result = remove_repeated_passages(documents(spark, texts.items()), unit, 1, None)
    first_doc_ids = {}
    for doc_id, text, n_removed, spans in sorted(collect_rows(result)):
        units = [tuple(part.lower().split()) for part in texts[doc_id].split(separator)]
        new_units = [
            key
            for key in dict.fromkeys(units)
            if first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        assert text.lower().split() == [word for key in new_units for word in key]
        assert text == cut(texts[doc_id], spans) and n_removed == len(
            texts[doc_id]
        ) - len(text)
        for start, _, source_id in spans:
            assert (
                first_doc_ids[tuple(texts[doc_id][start:].lower().split()[:2])]
                == source_id
            )


def test_removes_duplicate_passages_at_any_offset_and_keeps_short_ones(spark):
    def embed_passage(n, passage):
        return f"{generate_text(n % 23, 1000 + n)} own{n} {passage} own{n} {generate_text(30, 2000 + n)}\nThe end."

    rows = [
        (n, embed_passage(n, generate_text(50 if n < 120 else 31, n // 2)))
        for n in range(200)
    ]
    result = remove_repeated_passages(documents(spark, rows))
    for doc_id, text, _, spans in collect_rows(result):
        assert text == cut(rows[doc_id][1], spans)
        if doc_id < 120 and doc_id % 2:
            ((start, end, source_id),) = spans
            removed = rows[doc_id][1][start:end].strip()
            assert source_id == doc_id - 1
            assert removed == generate_text(50, doc_id // 2)
        else:
            assert not spans


def test_removes_whole_passage_when_its_middle_has_an_earlier_source(spark):
    passage = generate_text(90, 1)
    middle = " ".join(passage.split()[3:-3])
    rows = [(1, f"a {middle} b"), (2, f"c {passage} d"), (3, f"e {passage} f")]
    result = remove_repeated_passages(documents(spark, rows)).where("doc_id != 2")
    assert_rows_equal(result.select("doc_id", "text"), [rows[0], (3, "e f")])


def test_removes_overlapping_excerpts_of_frequent_text_with_word_precision(
    spark, cluster_like
):
    rng = random.Random(5)
    source_words = generate_text(400, 5).split()

    def sample_excerpt():
        start = rng.choice([0, rng.randrange(len(source_words))])
        return source_words[start : start + rng.randint(1, 30)] + [
            "again"
        ] * rng.choice([0, 0, 1, 14])

    texts = {
        n: " ".join(sum([sample_excerpt() for _ in range(1 + n % 4)], []))
        for n in range(120)
    }
    must_remove = find_repeated_word_indices(texts, 12)
    may_remove = find_repeated_word_indices(texts, 5)
    result = remove_repeated_passages(
        documents(spark, texts.items()), min_words=5, sure_words=12
    )
    for doc_id, text, _, spans in collect_rows(result):
        assert text == cut(texts[doc_id], spans)
        assert (
            must_remove[doc_id]
            <= get_word_indices_in_spans(texts[doc_id], spans)
            <= may_remove[doc_id]
        )


def test_query_removes_all_long_duplicates_and_keeps_unique_text(spark, medium_data):
    texts = get_texts_by_id(stored(medium_data, "documents", "doc_id", "text"))
    must_remove = find_repeated_word_indices(texts, 50)
    may_remove = find_repeated_word_indices(texts, 32)
    lines = [
        tuple(line.encode().lower().split())
        for line in "\n".join(texts.values()).split("\n")
    ]
    result = collect_rows(deduplicated_passages(spark, medium_data))
    assert len(result) == len(texts) and any(must_remove.values())
    for doc_id, text, _, spans in result:
        original = texts[doc_id]
        assert text == cut(original, spans) and must_remove[
            doc_id
        ] <= get_word_indices_in_spans(original, spans)
        for i, word in enumerate(re.finditer(r"\S+", original, re.ASCII)):
            if i not in may_remove[doc_id] and any(
                start <= word.start() < end for start, end, _ in spans
            ):
                line = original.split("\n")[original.count("\n", 0, word.start())]
                assert lines.count(tuple(line.encode().lower().split())) > 1


def test_handles_edge_case_rows(spark):
    long_text = generate_text(120_000, 99)
    result = remove_repeated_passages(
        documents(spark, [*make_edge_case_rows(), (1, long_text)])
    )
    unchanged_rows = [
        (n, text, 0, []) for n, text in get_texts_by_id(make_edge_case_rows()).items()
    ]
    assert_rows_equal(
        result, [*unchanged_rows, (1, "", len(long_text), [(0, len(long_text), -5)])]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_passages(documents(spark, [])), [])
