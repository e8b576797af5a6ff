"""Tests for the secret scanner and its CRF tagger. All credentials in this file are fake."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from starloom.llm.corpus import Corpus
from starloom.llm.crf import BEGIN, INSIDE, OUTSIDE, TAGS, fit_crf, viterbi
from starloom.llm.secret_examples import inject_synthetic_secrets
from starloom.llm.secret_scan import TAGGER_SPAN_KIND, fit_tagger, scan_secrets
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.samples import documents, make_edge_case_rows, generate_text

REFERENCE_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


@pytest.fixture(scope="module")
def tagger(spark, medium_data):
    return fit_tagger(Corpus(spark, medium_data).documents)


def by_plain_rules(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rules_use_code_point_offsets_and_drop_short_matches(spark, tagger):
    texts = [
        "é\U0001f600 API_KEY' :  \"abc+/_.=-1 tail",
        "token: token: abcdefgh, secret=12345, paſſword=abcdefg",
        f'Token = "{"0f" * 12}" {"0f" * 11}a',
        f"xAKIA{'Z' * 16} AKIA{'Z' * 15}",
    ]
    spans_by_id = dict(collect_rows(tagger.scan(documents(spark, enumerate(texts)))))
    rule_spans = [
        [span for span in spans_by_id[n] if span[0] != TAGGER_SPAN_KIND]
        for n in range(len(texts))
    ]
    assert rule_spans == list(map(by_plain_rules, texts))
    overlapping_spans = [("assign", 0, 33), ("hex", 9, 33)]
    assert rule_spans == [
        [("assign", 3, 26)],
        [],
        overlapping_spans,
        [("access", 1, 21)],
    ]


def test_assignment_span_starts_at_key_name(spark, tagger):
    text = f"use secret = AKIA{'Z' * 16} here"
    expected = [("assign", 4, 33), ("access", 13, 33)]
    assert_rows_equal(tagger.scan(documents(spark, [(1, text)])), [(1, expected)])


def test_tagger_detects_secrets_missed_by_rules(spark, tagger):
    cases = [
        ("Authorization: Bearer ", "q7Lm2XvB9rTz4KpW8sNd3HyC", ""),
        ("clone it with ", "ghp_Zk3Vb8Qw1Rt6Yx9Lp2Mn5Hs7Jd4Gf0Ca1Ue2", " today"),
        ("mysql://admin:", "Tr0ub4dor3x", "@store.example/main"),
        ("pwd = '", "k9Xw2mQz7Lp4", "'"),
        ("released on 2021-03-04 as v2.10.3 at 10.0.0.1, order 4418452524", "", ""),
        ("the secret of a good password is length", "", ""),
    ]
    texts = [
        f"{generate_text(40, n)} {''.join(case)} {generate_text(9, n)}"
        for n, case in enumerate(cases)
    ]
    for doc_id, spans in collect_rows(tagger.scan(documents(spark, enumerate(texts)))):
        expected = [(TAGGER_SPAN_KIND, cases[doc_id][1])] if cases[doc_id][1] else []
        assert [
            (kind, texts[doc_id][start:end]) for kind, start, end in spans
        ] == expected


def test_detects_held_out_secrets_with_exact_offsets(spark, tagger):
    examples = [
        inject_synthetic_secrets(generate_text(300, n), 10**9 + n, 6)
        for n in range(200)
    ]
    expected, (pattern, min_length) = set(), REFERENCE_RULES["assign"]
    for n, (text, spans) in enumerate(examples):
        matches = re.finditer(pattern, text, re.ASCII)
        assignments = {
            match.span(1): match.span()
            for match in matches
            if len(match[1]) >= min_length
        }
        expected |= {(n, *assignments.get(span[1:], span[1:])) for span in spans}
    result = collect_rows(
        tagger.scan(documents(spark, enumerate(text for text, _ in examples)))
    )
    detected = {(n, *span[1:]) for n, spans in result for span in spans}
    tagged = {
        (n, *span[1:])
        for n, spans in result
        for span in spans
        if span[0] == TAGGER_SPAN_KIND
    }
    assert len(expected & detected) > 0.9 * len(expected)
    assert len(expected & tagged) > 0.9 * len(tagged) > 0.4 * len(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "passwd=abcdef"),
        (1, generate_text(120_000, 99) + " passwd=abcdef"),
    ]
    result = collect_rows(scan_secrets(documents(spark, rows)))
    rule_spans = [
        (n, [span for span in spans if span[0] != TAGGER_SPAN_KIND])
        for n, spans in result
    ]
    assert sorted(rule_spans, key=str) == sorted(
        ((n, by_plain_rules(text)) for n, text in rows), key=str
    )


def test_empty_input_returns_no_rows_and_untrained_tagger_adds_no_spans(spark):
    assert_rows_equal(scan_secrets(documents(spark, [])), [])
    assert_rows_equal(
        scan_secrets(documents(spark, [(None, "plain words 123")])), [(None, [])]
    )


@pytest.mark.parametrize("length", range(9))
def test_viterbi_matches_brute_force(length):
    for seed in range(5):
        rng = np.random.default_rng(seed)
        emissions, transitions = rng.normal(size=(length, 3)), 2 * rng.normal(
            size=(3, 3)
        )

        def score_path(path):
            padded = (OUTSIDE, *path, OUTSIDE)
            return (
                emissions[range(length), list(path)].sum()
                + transitions[padded[:-1], padded[1:]].sum()
            )

        best_path = max(itertools.product(TAGS, repeat=length), key=score_path)
        assert tuple(viterbi(emissions, transitions)) == best_path


def test_transitions_extend_span_over_unmarked_tokens():
    """Each span is a marked token plus the next one, which only the learned transitions can identify."""
    features = np.eye(8, dtype=np.int64)[np.arange(70) % 7]
    tags = BEGIN * features + INSIDE * np.roll(features, 1, axis=1)
    crf = fit_crf(features[:, :, None], tags, n_features=2)
    assert crf.tag([np.array([0, 0, 1, 0, 0, 0])], np.arange(6)).tolist() == [
        0,
        0,
        1,
        2,
        0,
        0,
    ]
