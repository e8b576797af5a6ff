"""Tests for the Bradley-Terry ranker on held-out labels, and for its quantile."""

import zlib

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.fitting import sample_by_hash, minimize
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.samples import documents, words

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_corrupted_text(seed, percent):
    """Generate a 100-word text with symbols appended to the first ``percent`` words."""
    return " ".join(
        word + "##" * (i < percent) for i, word in enumerate(words(100, seed))
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        sample_by_hash(spark.range(0, 5000, 1, n), 50, "id") for n in (1, 7)
    )
    assert single_partition.count() == 50
    assert_rows_equal(single_partition, collect_rows(multi_partition))


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, gradient

    assert minimize(rosenbrock, np.zeros(2)) == pytest.approx([1, 1], abs=1e-4)
