"""Tests that approximate queries stay within their stated error bounds of brute-force results."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.operators.factors import FactorModel
from starloom.operators.recommend import recommend
from starloom.operators.shortlist import (
    DEFAULT_RADIUS_FACTOR,
    MovieClusterIndex,
    approx_recommend,
)
from starloom.operators.similarity import similar_users
from starloom.plans import evaluation, recommendations, reports, splits
from starloom.plans.common import load_serving_model
from starloom.plans.evaluation_sql import ABSOLUTE_ERRORS
from starloom.plans.reports_sql import EXACT_GENRE_AUDIENCE
from starloom.sources.dataset import Dataset
from tests.helpers import (
    assert_rows_equal,
    collect_lists_by_id,
    collect_rows,
    fetch_sql_rows,
    create_vector_df,
    collect_vectors_by_id,
)


def assert_top_ten_recall(recs_df, model):
    users = collect_vectors_by_id(model.users)
    movies = collect_vectors_by_id(model.movies)
    recs_by_user = collect_lists_by_id(recs_df)
    assert recs_by_user.keys() == users.keys()
    matrix, hits = np.array(list(movies.values())), []
    for user, recs in recs_by_user.items():
        assert len({movie for movie, _ in recs}) == len(recs) == min(10, len(movies))
        assert recs == sorted(recs, key=lambda entry: (-entry[1], entry[0]))
        scores = np.array([score for _, score in recs])
        assert np.allclose(scores, [users[user] @ movies[movie] for movie, _ in recs])
        hits.append(scores >= np.sort(matrix @ users[user])[-len(recs)] - 1e-9)
    assert np.sum(hits) >= 0.9 * np.size(hits)
    assert sum(map(any, hits)) >= 0.99 * len(hits)


def assert_neighbor_recall(neighbors_df, vectors):
    unit_vectors = {
        key: v / np.linalg.norm(v)
        for key, v in collect_vectors_by_id(vectors).items()
        if v.any()
    }
    neighbors_by_user = collect_lists_by_id(neighbors_df)
    assert neighbors_by_user.keys() == unit_vectors.keys()
    matrix = np.array(list(unit_vectors.values()))
    hits = []
    for user, neighbors in neighbors_by_user.items():
        neighbor_ids, cosines = zip(*neighbors)
        assert (
            len(set(neighbor_ids) - {user})
            == len(neighbors)
            == min(10, len(unit_vectors) - 1)
        )
        assert list(cosines) == sorted(cosines, reverse=True)
        assert np.allclose(
            cosines,
            [unit_vectors[user] @ unit_vectors[other] for other in neighbor_ids],
        )
        hits.append(
            np.array(cosines)
            >= np.sort(matrix @ unit_vectors[user])[-len(neighbors) - 1] - 1e-9
        )
    assert np.sum(hits) >= 0.8 * np.size(hits)


def test_random_split_preserves_rows_and_train_ratio_per_group(
    spark, any_data, result_of
):
    result = result_of(splits.split_train_validation)
    rows = collect_rows(result)
    assert_rows_equal(result.drop("subset"), fetch_sql_rows(any_data, "FROM ratings"))
    for columns in (slice(0), slice(0, 1), slice(1, 2), slice(2, 3)):
        train_counts = Counter(row[columns] for row in rows if row[-1] == "train")
        for group, size in Counter(row[columns] for row in rows).items():
            assert abs(train_counts[group] - 0.8 * size) <= 3 * math.sqrt(size)
    assert_rows_equal(splits.split_train_validation(spark, any_data), rows)


def test_approx_genre_audience_is_within_tolerance(any_data, result_of):
    exact = {row[:3]: row[3] for row in fetch_sql_rows(any_data, EXACT_GENRE_AUDIENCE)}
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(result_of(reports.approx_genre_audience))
    }
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[key] - n) <= max(2, 0.05 * n) for key, n in exact.items())


def test_approx_error_quantiles_are_observed_values_within_rank_tolerance(
    any_data, result_of
):
    errors = defaultdict(list)
    for run_id, error in sorted(fetch_sql_rows(any_data, ABSOLUTE_ERRORS)):
        errors[run_id].append(error)
    rows = sorted(collect_rows(result_of(evaluation.approx_error_quantiles)))
    assert [row[:2] for row in rows] == list(
        itertools.product(errors, [25, 50, 75, 90, 99])
    )
    for run_id, pct, n_scored, quantile in rows:
        assert n_scored == len(errors[run_id])
        n_below, n_at_most = np.searchsorted(
            errors[run_id], [quantile - 1e-9, quantile + 1e-9]
        )
        tolerance = 0.001 * n_scored + 1
        assert (
            n_below < n_at_most
            and n_below + 1 - tolerance <= pct / 100 * n_scored <= n_at_most + tolerance
        )


def test_approx_recommendations_meet_recall_target(spark, any_data, result_of):
    model = load_serving_model(spark, any_data).for_users(
        Dataset(spark, any_data).users
    )
    assert_top_ten_recall(result_of(recommendations.approx_recommendations), model)


def test_cluster_index_scores_small_fraction_of_catalog_per_user(spark, medium_data):
    model = load_serving_model(spark, medium_data)
    users, movies = (
        np.array([*collect_vectors_by_id(v).values()])
        for v in (model.users, model.movies)
    )
    index = MovieClusterIndex(movies, 10)
    *_, probe_mask = index.first_look(users, DEFAULT_RADIUS_FACTOR)
    mean_candidates = np.mean(probe_mask @ list(map(len, index.others)))
    assert len(index.centers) + len(index.scouts) + mean_candidates < len(movies) / 5


def test_approx_recommend_handles_unclustered_factors(spark):
    rng = np.random.default_rng(1)
    movies = rng.normal(size=(3000, 8))
    model = FactorModel(
        create_vector_df(spark, "user_id", rng.normal(size=(4000, 8))),
        create_vector_df(
            spark, "movie_id", movies / np.linalg.norm(movies, axis=1, keepdims=True)
        ),
    )
    assert_top_ten_recall(approx_recommend(model), model)
    assert_rows_equal(
        approx_recommend(model, optimism=1), collect_rows(recommend(model))
    )


@pytest.mark.parametrize(("seed", "n_niche"), [(0, 50), (1, 75), (2, 90), (3, 100)])
def test_approx_recommend_meets_recall_target_for_niche_users(spark, seed, n_niche):
    rng = np.random.default_rng(seed)
    users = 1 + 0.1 * rng.normal(size=(5000, 10))
    users[:n_niche] = rng.normal(size=(n_niche, 10)) - 1
    movies = create_vector_df(spark, "movie_id", rng.normal(size=(4000, 10)))
    model = FactorModel(create_vector_df(spark, "user_id", users), movies)
    recs_df = approx_recommend(model)
    is_niche = f"user_id < {n_niche}"
    assert_top_ten_recall(recs_df, model)
    assert_top_ten_recall(
        recs_df.where(is_niche), FactorModel(model.users.where(is_niche), movies)
    )


def test_similar_users_meets_recall_target_with_many_duplicate_vectors(spark):
    random_vectors = np.random.default_rng(2).normal(size=(6000, 6))
    vectors = create_vector_df(
        spark, "user_id", [*random_vectors, *[random_vectors[0]] * 3000, np.zeros(6)]
    )
    assert_neighbor_recall(similar_users(vectors, cell_size=24), vectors)


def test_similar_users_defaults_meet_recall_target_on_large_unclustered_input(spark):
    vectors = create_vector_df(
        spark, "user_id", np.random.default_rng(5).normal(size=(20_000, 10))
    )
    assert_neighbor_recall(similar_users(vectors), vectors)


def test_similar_users_returns_full_lists_for_sparse_cells(spark):
    vectors = create_vector_df(
        spark, "user_id", np.random.default_rng(3).normal(size=(200, 4))
    )
    assert_neighbor_recall(similar_users(vectors, cell_size=2, probes=2), vectors)
