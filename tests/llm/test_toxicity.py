"""Tests for the ordinal regression model of toxicity severity, evaluated on held-out texts."""

import os
import random
from pathlib import Path

import numpy as np
import pytest

from starloom.llm.corpus import Corpus
from starloom.llm.toxicity import fit_severity, score_toxicity
from starloom.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.samples import documents, make_edge_case_rows, stored, words

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults for three severity levels; level 0 is non-toxic.
TOXIC_WORDS_BY_LEVEL = {0: [], 1: ["blorg"], 2: ["snarfle"], 5: ["zxkrat"]}


def make_toxic_text(seed, level, suffix=""):
    tokens = words(60, seed) + [
        insult + suffix for insult in TOXIC_WORDS_BY_LEVEL[level]
    ]
    random.Random(seed).shuffle(tokens)
    return " ".join(tokens)


def test_classifies_held_out_corpus_documents(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    corpus = Corpus(spark, data_dir)
    true_labels = stored(data_dir, "labels", "doc_id", "toxic")
    result = score_toxicity(corpus.documents, corpus.labels.where("doc_id % 3 != 0"))
    toxic_by_id = dict(collect_rows(result.select("doc_id", "toxic")))
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        predictions = [
            toxic_by_id[n] for n, toxic in true_labels if n % 3 == 0 and toxic == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_fits_four_severity_levels_with_shared_weights(spark):
    levels = [0, 0, 0, 1, 2, 5] * 100
    docs = documents(
        spark, [(n, make_toxic_text(n, level)) for n, level in enumerate(levels)]
    )
    model = fit_severity(
        docs, create_local_df(spark, list(enumerate(levels[:480])), LABEL_SCHEMA)
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    predictions = collect_rows(model.predict(docs.where("doc_id >= 480")))
    assert np.mean([level == levels[n] for n, _, _, level, _ in predictions]) > 0.97
    assert (
        np.mean([abs(severity - levels[n]) for n, severity, *_ in predictions]) < 0.15
    )
    for _, severity, toxic, level, probabilities in predictions:
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)
        assert severity == pytest.approx(
            np.dot(probabilities, [0, 1, 2, 5])
        ) and toxic == (level > 0)
    inflected_df = model.predict(
        documents(spark, [(1, make_toxic_text(9999, 5, "ish"))])
    )
    assert inflected_df.first().toxic


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows() + [(n, make_toxic_text(n, n % 2)) for n in range(60)]
    labels = [(n, n % 2) for n in range(50)] + [
        (1, 0),
        (-4, 0),
        (2, None),
        (None, 1),
        (4, -1),
    ]
    result = collect_rows(
        score_toxicity(
            documents(spark, rows), create_local_df(spark, labels, LABEL_SCHEMA)
        )
    )
    assert len(result) == len(rows)
    assert {row[0] for row in result if row[2]} == set(range(1, 60, 2))


def test_handles_empty_tables(spark):
    empty_labels = create_local_df(spark, [], LABEL_SCHEMA)
    assert_rows_equal(score_toxicity(documents(spark, []), empty_labels), [])
    assert_rows_equal(
        score_toxicity(documents(spark, [(1, "text")]), empty_labels),
        [(1, 0.0, False, 0, [1.0])],
    )
