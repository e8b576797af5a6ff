"""Tests that the generic operators match brute-force results regardless of partitioning and skew."""

import itertools
import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.functions.numbers import rounded_mean
from starloom.functions.vectors import dot
from starloom.operators.as_of import averages_as_of
from starloom.operators.components import find_connected_components
from starloom.operators.graph import find_k_core, compute_personalized_pagerank
from starloom.operators.matching import find_top_k_matches
from starloom.operators.ordering import exact_quantile, with_prefix_sums
from starloom.operators.skew import join_lookup
from starloom.sources import schemas
from starloom.sources.tables import create_local_df
from tests.helpers import (
    NO_COALESCE_CONF,
    assert_rows_equal,
    configured,
    collect_rows,
    create_vector_df,
)


@pytest.mark.parametrize("digits", [0, 2])
def test_rounded_mean_rounds_half_away_from_zero(spark, digits):
    totals = [
        (201, 200),
        (-201, 200),
        (5, 2),
        (-5, 2),
        (7, 3),
        (0, 4),
        (2**62, 2**61 + 1),
    ]
    step = Decimal(10) ** -digits
    expected = [
        (float((Decimal(t) / n).quantize(step, ROUND_HALF_UP)),) for t, n in totals
    ]
    df = create_local_df(spark, [*totals, (None, 0)], "total bigint, n bigint")
    means = df.select(rounded_mean(F.col("total"), F.col("n"), digits))
    assert_rows_equal(means, [*expected, (None,)])


@pytest.mark.parametrize("length", [1, 10, 64])
def test_dot_products_of_short_and_long_vectors(spark, length):
    left, right = np.random.default_rng(0).normal(size=(2, length))
    rows = [(left.tolist(), right.tolist()), (left.tolist(), None)]
    df = create_local_df(spark, rows, "a array<double>, b array<double>")
    assert_rows_equal(df.select(dot("a", "b", length)), [(left @ right,), (None,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_standard_join(spark, any_layout, how):
    keys = [1] * 300 + [None] * 200 + [2] * 100 + list(range(50))
    df = create_local_df(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "key int, n int"
    )
    lookup_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key int, tag string"
    )
    assert_rows_equal(
        join_lookup(df, lookup_df, "key", how=how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("group", [["grp"], []])
def test_prefix_sums_carry_across_range_partitions(spark, any_layout, group):
    rows = [(i % 5 if group and i % 3 == 0 else 0, i, i % 11) for i in range(400)]
    df = create_local_df(spark, rows, "grp int, at int, amount int")
    expected = [
        (*row, sum(n for g, i, n in rows if g == row[0] and i < row[1])) for row in rows
    ]
    with configured(spark, NO_COALESCE_CONF):
        assert_rows_equal(
            with_prefix_sums(df, group, ["at"], before=F.col("amount")), expected
        )


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 3), Fraction(4, 5), Fraction(1)]
)
def test_exact_quantile_matches_nearest_rank(spark, share):
    rng = random.Random(1)
    values = sorted([0, 2**32 - 1, *[2**16] * 100, *rng.choices(range(2**18), k=198)])
    df = create_local_df(spark, [(value,) for value in values], "value bigint")
    assert (
        exact_quantile(df, "value", share) == values[max(1, math.ceil(share * 300)) - 1]
    )


@pytest.mark.parametrize("k", [1, 3, 500])
def test_top_k_matches_with_ties_and_exclusions(spark, any_layout, k):
    rng = np.random.default_rng(2)
    queries = np.vstack([np.zeros(3), rng.integers(-3, 4, (20, 3))])
    items = rng.permutation(
        np.vstack([rng.integers(-3, 4, (200, 3)), [[3, 3, 3]] * 100])
    )
    excluded_pairs = {
        (q, i) for q in range(21) for i in range(300) if rng.random() < (q % 5) / 4
    }
    expected = []
    for q, vector in enumerate(queries):
        ranked = sorted((-float(vector @ item), i) for i, item in enumerate(items))
        allowed = [(i, -score) for score, i in ranked if (q, i) not in excluded_pairs]
        expected += [
            (q, rank, *match) for rank, match in enumerate(allowed[:k], start=1)
        ]

    result = find_top_k_matches(
        create_vector_df(spark, "q", queries),
        create_vector_df(spark, "i", items),
        k,
        query="q",
        item="i",
        excluded=create_local_df(
            spark, [*excluded_pairs, (1, None), (1, 999)] * 2, "q bigint, i bigint"
        ),
    )
    assert_rows_equal(result, expected)


def test_averages_as_of_handles_skew_at_year_day_minute_and_second_scale(
    spark, any_layout
):
    rng = random.Random(4)
    start = 86_400 * 19_000
    ratings = [
        (
            rng.choice([1, rng.randrange(50)]),
            7,
            rng.randint(1, 5),
            start + rng.randrange(span),
        )
        for span in (86_400 * 365, 86_400, 60, 1)
        for _ in range(150)
    ]

    def compute_prior_stats(row, key_index):
        values = [
            other[2]
            for other in ratings
            if other[key_index] == row[key_index] and other[3] < row[3]
        ]
        return len(values), sum(values) / len(values) if values else None

    assert_rows_equal(
        averages_as_of(create_local_df(spark, ratings, schemas.RATINGS)),
        [
            (*row, *compute_prior_stats(row, 1), *compute_prior_stats(row, 0))
            for row in ratings
        ],
    )


def test_each_long_chain_is_one_connected_component(spark, any_layout):
    movies = random.Random(5).sample(range(10**6), 1001)
    users = [user for user in range(1000) if user != 600]
    edges = [
        (user, movies[user + step], None, None) for user in users for step in (0, 1)
    ]
    members = defaultdict(set)
    for node_type, node_id, *component in collect_rows(
        find_connected_components(create_local_df(spark, edges, schemas.RATINGS))
    ):
        members[node_type, *component].add(node_id)
    assert members == {
        ("user", 0, 600, 601): set(range(600)),
        ("movie", 0, 600, 601): set(movies[:601]),
        ("user", 601, 399, 400): set(range(601, 1000)),
        ("movie", 601, 399, 400): set(movies[601:]),
    }


def test_k_core_iteratively_prunes_tail_and_is_idempotent(spark):
    core = [(user, movie, 3, 1) for user in (100, 101) for movie in (0, 100)]
    tail = [(user, user + step, 3, 1) for user in range(8) for step in (0, 1)]
    result = find_k_core(
        create_local_df(spark, core + tail, schemas.RATINGS), min_movies=2, min_users=2
    )
    assert_rows_equal(result, core)
    assert_rows_equal(find_k_core(result, min_movies=2, min_users=2), core)


def test_personalized_pagerank_with_more_age_groups_than_fit_in_one_batch(spark):
    likes = np.random.default_rng(6).random((40, 12)) < 0.2
    likes[np.arange(40), np.arange(40) % 12] = True
    restart_mass = user_mass = np.eye(40)
    for _ in range(3):
        movie_mass = user_mass @ (likes / likes.sum(axis=1, keepdims=True))
        user_mass = (
            0.85 * movie_mass @ (likes / likes.sum(axis=0)).T + 0.15 * restart_mass
        )

    ratings = [(user, movie, 5, 1) for user, movie in np.argwhere(likes).tolist()]
    users = [(user, "F", user, 0, None) for user in range(40)]
    result = compute_personalized_pagerank(
        create_local_df(spark, ratings, schemas.RATINGS),
        create_local_df(spark, users, schemas.USERS),
        3,
    )
    assert_rows_equal(
        result,
        [(*index, movie_mass[*index]) for index in np.argwhere(movie_mass).tolist()],
    )
