"""Tests for user clustering, the cold-start model and the hybrid reranker."""

from collections import Counter

import numpy as np
import pytest
from starloom.operators.clusters import cluster_users
from starloom.operators.recommend import recommend
from starloom.plans import models
from starloom.plans.common import load_serving_model
from starloom.plans.common_sql import SEEN_PAIRS_CTE, LATEST_RATINGS_CTE
from starloom.sources.tables import create_local_df
from tests import datasets
from tests.helpers import (
    assert_rows_equal,
    collect_lists_by_id,
    root_mean_square,
    collect_rows,
    fetch_sql_rows,
    collect_vectors_by_id,
)


def assert_valid_clusters(clusters_df, user_vectors_df):
    vectors = collect_vectors_by_id(user_vectors_df)
    rows = collect_rows(clusters_df)
    assert sorted(row[0] for row in rows) == sorted(vectors)
    if not rows:
        return
    points = np.array([vectors[row[0]] for row in rows])
    labels = np.array([row[1] for row in rows])
    n_distinct = len(np.unique(points, axis=0))
    cluster_sizes = Counter(labels)
    assert set(cluster_sizes) <= set(range(8)) and len(cluster_sizes) == min(
        8, n_distinct
    )
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == n_distinct
    assert [row[2] for row in rows] == [cluster_sizes[label] for label in labels]

    centroids = {label: points[labels == label].mean(axis=0) for label in cluster_sizes}
    assigned_dists = np.linalg.norm(
        points - [centroids[label] for label in labels], axis=1
    )
    nearest_dists = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()],
        0,
    )
    assert np.allclose([row[3] for row in rows], assigned_dists)
    assert np.mean(assigned_dists <= nearest_dists + 1e-9) >= 0.95
    if len(rows) >= 1000:
        assert np.sum(assigned_dists**2) <= 0.6 * np.sum(
            (points - points.mean(axis=0)) ** 2
        )


def test_user_taste_clusters_are_valid(spark, any_data, result_of):
    clusters_df = result_of(models.user_taste_clusters)
    assert_valid_clusters(clusters_df, load_serving_model(spark, any_data).users)


@pytest.mark.parametrize("n_different", [1, 3, 8, 9])
def test_duplicate_vectors_do_not_cause_empty_clusters(spark, n_different):
    points = [[0.0, 0.0]] * 500 + [
        [10.0**-power, 0.0] for power in range(1, n_different)
    ]
    vectors_df = create_local_df(
        spark, list(enumerate(points)), "user_id bigint, features array<float>"
    )
    assert_valid_clusters(cluster_users(vectors_df), vectors_df)


def test_cold_start_model_beats_global_mean_baseline(any_data, result_of):
    latest_ratings = fetch_sql_rows(
        any_data, LATEST_RATINGS_CTE, "SELECT user_id, movie_id, rating FROM votes"
    )
    train_ratings = [rating for user_id, _, rating in latest_ratings if user_id % 5]
    predictions_df = result_of(models.cold_start_rating_model)
    rows = collect_rows(predictions_df)

    assert_rows_equal(
        predictions_df.drop("prediction"),
        [row for row in latest_ratings if row[0] % 5 == 0],
    )
    assert all(1 <= row[3] <= 5 for row in rows)
    if len(train_ratings) >= 50_000:
        global_mean = np.mean(train_ratings)
        rmse = root_mean_square(row[3] - row[2] for row in rows)
        assert rmse <= 0.95 * root_mean_square(global_mean - row[2] for row in rows)


def test_cold_start_model_has_no_label_leakage(spark, awkward_data, tmp_path):
    tables = datasets.generate_edge_case_tables()
    tables["ratings"] = [
        (
            user_id,
            movie_id,
            (
                6 - rating
                if rating and user_id is not None and user_id % 5 == 0
                else rating
            ),
            rated_at,
        )
        for user_id, movie_id, rating, rated_at in tables["ratings"]
    ]
    predictions_before, predictions_after = (
        {
            row[:2]: row[3]
            for row in collect_rows(models.cold_start_rating_model(spark, data_dir))
        }
        for data_dir in (awkward_data, datasets.write(tmp_path, tables))
    )
    assert predictions_after == pytest.approx(predictions_before)


def test_hybrid_reranker_sorts_by_score_and_excludes_seen_movies(
    spark, any_data, result_of
):
    seen_pairs = set(fetch_sql_rows(any_data, SEEN_PAIRS_CTE, "FROM seen"))
    model = load_serving_model(spark, any_data)
    movie_vectors = collect_vectors_by_id(model.movies)
    recs_by_user = collect_lists_by_id(result_of(models.hybrid_reranker))

    seen_counts = Counter(
        user_id for user_id, movie_id in seen_pairs if movie_id in movie_vectors
    )
    for user_id in collect_vectors_by_id(model.users):
        assert len(recs_by_user.get(user_id, [])) >= min(
            10, len(movie_vectors) - seen_counts[user_id]
        )
    for user_id, recs in recs_by_user.items():
        movie_ids, scores, *features = zip(*recs)
        assert len(set(movie_ids)) == len(movie_ids) <= 10
        assert not any((user_id, movie_id) in seen_pairs for movie_id in movie_ids)
        assert (
            list(scores) == sorted(scores, reverse=True)
            and 0 <= scores[-1] <= scores[0] <= 1
        )
        assert np.isfinite(features).all()
