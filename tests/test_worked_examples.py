"""Test named queries on small synthetic datasets against hand-computed results."""

import math
from collections import defaultdict
from datetime import UTC, date, datetime

import pytest

from starloom.plans import evaluation, graph, ingest, loads, recommendations, trends
from tests import datasets
from tests.datasets import SECONDS_PER_DAY
from tests.helpers import assert_rows_equal, collect_rows

MONDAY_TIMESTAMP = int(datetime(2023, 1, 2, tzinfo=UTC).timestamp())
TRAINING, VALIDATION = 11, 10


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(query, **tables):
        return query(spark, datasets.write(tmp_path_factory.mktemp("example"), tables))

    return run_query


def make_factor_rows(vectors):
    return [(entity_id, "run2", vector) for entity_id, vector in vectors.items()]


def make_user_row(user_id, age=25, gender="F"):
    return user_id, gender, age, 0, "00000"


def make_rating_rows(movie_id, user_ids, timestamp, rating=3):
    return [(user_id, movie_id, rating, timestamp) for user_id in user_ids]


def test_integrity_audit(run):
    ratings = [
        (1, 7, 6, 1),
        (1, 7, 6, 1),
        (1, 8, None, 1),
        (None, 9, 3, None),
        (None, 9, 3, None),
    ]
    ratings += [(5, None, 0, 1)] + [(2, movie_id, 3, 1) for movie_id in range(100, 120)]
    movies = [
        (7, "A", "Drama"),
        (7, "B", None),
        (8, "C", None),
        (None, "D", ""),
        (None, "E", ""),
    ]
    users = [make_user_row(user_id) for user_id in (1, 1, 2, 3, None, None)]
    expected = {
        "incomplete_rating": 4,
        "rating_out_of_range": 3,
        "repeated_row": 2,
        "repeated_pair": 1,
        "unknown_movie": 22,
        "unknown_user": 1,
        "lost_without_genres": 1,
        "repeated_movie_id": 1,
        "repeated_user_id": 1,
        "user_under_20": 2,
    }
    result = run(ingest.integrity_audit, ratings=ratings, movies=movies, users=users)
    assert_rows_equal(result, expected.items())


def test_duplicate_movie_entries_match_on_any_title_of_a_movie_id(run):
    titles = [
        (1, "Alpha"),
        (1, "Beta"),
        (2, " beta"),
        (3, "Gamma"),
        (4, "Gamma"),
        (4, "Delta"),
    ]
    titles += [(5, "DELTA"), (6, ""), (7, ""), (8, None), (None, "Alpha")]
    ratings = (
        make_rating_rows(2, [1], 1)
        + make_rating_rows(4, [1], 1)
        + make_rating_rows(5, [1, 2], 1)
        + make_rating_rows(3, [1], 1, 9)
    )
    result = run(ingest.duplicate_movie_entries, movies=titles, ratings=ratings)
    expected = [
        (1, "Beta", 0, 2, 2, 1),
        (2, " beta", 1, 2, 2, 1),
        (3, "Gamma", 0, 4, 2, 1),
        (4, "Delta", 1, 5, 2, 3),
        (5, "DELTA", 2, 5, 2, 3),
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    ("genders", "index"), [("FFMM", 0.0), ("FMMM", math.log(3) / 4)]
)
def test_new_users_cause_drift_only_if_their_distribution_differs(run, genders, index):
    result = run(
        evaluation.delivery_drift,
        ratings=make_rating_rows(7, [1, 2], 1),
        movies=[(7, "Old", "Drama")],
        users=[make_user_row(1, gender="F"), make_user_row(2, gender="M")],
        rating_lines=[(n, 1, f"{10 + n}::8::3::1") for n in range(4)],
        movie_lines=[(1, "8::New::Typo"), (2, "8::New::Drama")],
        user_lines=[
            (n, f"{10 + n}::{gender}::25::0::") for n, gender in enumerate(genders)
        ],
    )
    drift_by_dimension = defaultdict(float)
    for dimension, *_, drift in collect_rows(result):
        drift_by_dimension[dimension] += drift
    assert drift_by_dimension == pytest.approx(
        {"gender": index, "age": 0, "genre": 0, "rating": 0}
    )


def test_rating_bursts(run):
    burst_start = MONDAY_TIMESTAMP + 28 * SECONDS_PER_DAY
    ratings = make_rating_rows(1, [1] * 56, MONDAY_TIMESTAMP, 2) + make_rating_rows(
        1, range(10), burst_start + SECONDS_PER_DAY - 1, 5
    )
    ratings += make_rating_rows(2, [1] * 57, MONDAY_TIMESTAMP) + make_rating_rows(
        2, range(10), burst_start
    )
    ratings += make_rating_rows(
        2, range(10), burst_start + SECONDS_PER_DAY
    ) + make_rating_rows(3, [*range(9), None], burst_start)
    expected = [
        (1, date(2023, 1, 2), 56, 1, 2.0, 0, None),
        (1, date(2023, 1, 30), 10, 10, 5.0, 56, 2.0),
        (2, date(2023, 1, 2), 57, 1, 3.0, 0, None),
        (2, date(2023, 1, 31), 10, 10, 3.0, 10, 3.0),
    ]
    assert_rows_equal(run(trends.rating_bursts, ratings=ratings), expected)


def test_trending_movies(run):
    seconds_per_week = 7 * SECONDS_PER_DAY
    ratings = make_rating_rows(
        1, [1, 1, 2], MONDAY_TIMESTAMP + seconds_per_week - 1
    ) + make_rating_rows(2, [1], MONDAY_TIMESTAMP)
    ratings += make_rating_rows(
        1, [3, 4], MONDAY_TIMESTAMP + seconds_per_week
    ) + make_rating_rows(2, [1, 2, None], MONDAY_TIMESTAMP + seconds_per_week)
    ratings += [
        (1, movie_id, 3, MONDAY_TIMESTAMP + 3 * seconds_per_week)
        for movie_id in range(1, 12)
    ]
    expected = [
        (date(2023, 1, 2), 1, 1, 2, 0, 2),
        (date(2023, 1, 2), 2, 2, 1, 0, 1),
        (date(2023, 1, 9), 1, 2, 2, 1, 1),
        *[
            (date(2023, 1, 23), movie_id, movie_id, 1, 0, 1)
            for movie_id in range(1, 11)
        ],
    ]
    assert_rows_equal(run(trends.trending_movies, ratings=ratings), expected)


def test_bias_baseline(run):
    """For a single rating two stars from the mean, both biases converge to b = (2 - b) / 11 = 1/6."""
    ratings = [(1, 7, 5, 9), (1, 7, 4, 9), (1, 7, 1, 8)]
    ratings += [(2, 8, 1, -1), (2, 8, 5, None), (3, 7, 6, 1)]
    bias_signs = [("user", 1, 1), ("movie", 7, 1), ("user", 2, -1), ("movie", 8, -1)]
    expected = [
        (entity_type, entity_id, 1, sign / 6, 3.0)
        for entity_type, entity_id, sign in bias_signs
    ]
    assert_rows_equal(run(graph.bias_baseline, ratings=ratings), expected)


def test_ranking_metrics(run):
    ratings = [(1, 1, 2, None), (1, 1, 5, VALIDATION), (1, 2, 3, VALIDATION)]
    ratings += [(1, movie_id, 4, VALIDATION) for movie_id in (4, 4, 12, 99)]
    ratings += [(2, 1, 5, TRAINING), (3, 1, 5, VALIDATION)]
    result = run(
        evaluation.ranking_metrics,
        ratings=ratings,
        user_factors=make_factor_rows({1: [1], 2: [1]}),
        movie_factors=make_factor_rows(dict.fromkeys(range(1, 13), [1])),
    )
    assert_rows_equal(result, [(1, 3, 1, 0.1, 1 / 3, 0.5 / (1.5 + 1 / math.log2(3)))])


def test_recommend_with_fallback(run):
    result = run(
        recommendations.recommend_with_fallback,
        ratings=[
            (1, 8, 5, 1),
            (1, 8, 4, 2),
            (2, 6, None, 1),
            (3, 9, 4, 1),
            (None, 7, 5, 1),
        ],
        users=[
            make_user_row(1, 18),
            make_user_row(2, 18),
            make_user_row(2, 35),
            make_user_row(3, None),
            make_user_row(4, None),
        ],
        user_factors=make_factor_rows({1: [1], 5: [1]}),
        movie_factors=make_factor_rows({8: [9], 20: [2], 21: [2]}),
    )
    fallback_by_user = {2: [(8, 1), (7, 0), (9, 0)], 3: [(6, 0), (7, 0), (8, 0)]}
    fallback_by_user[4] = [(9, 1), (6, 0), (7, 0), (8, 0)]
    expected = [(1, 1, 20, 2.0, "model"), (1, 2, 21, 2.0, "model")] + [
        (user_id, rank, movie_id, float(score), "popular")
        for user_id, scored_movies in fallback_by_user.items()
        for rank, (movie_id, score) in enumerate(scored_movies, start=1)
    ]
    assert_rows_equal(result, expected)


def test_recommend_per_genre(run):
    genres_by_movie = {1: "War|War|b", 2: "War|Z|a|", 3: "Z|a", 4: "a", 5: "b", 6: "a"}
    result = run(
        recommendations.recommend_per_genre,
        ratings=[(1, 1, None, 1), (1, 1, 3, 2), (1, 2, 9, 1)],
        movies=[
            (movie_id, "Title", genres) for movie_id, genres in genres_by_movie.items()
        ],
        user_factors=make_factor_rows({1: [1], 2: [1]}),
        movie_factors=make_factor_rows(
            {1: [9], 2: [9], 3: [1], 4: [1], 5: [9], 6: [2]}
        ),
    )
    genre_a_rows = [
        (1, 3, "a", 1, 6, 2.0),
        (1, 3, "a", 2, 3, 1.0),
        (1, 3, "a", 3, 4, 1.0),
    ]
    assert_rows_equal(result, [(1, 2, "Z", 1, 3, 1.0), *genre_a_rows])


def test_diversify_recommendations(run):
    result = run(
        recommendations.diversify_recommendations,
        ratings=[(1, 9, None, 1)],
        movies=[(1, "", "A|B"), (3, "", "A|B"), (4, "", "B"), (5, "", None)],
        user_factors=make_factor_rows({1: [1]}),
        movie_factors=make_factor_rows(
            {1: [4], 2: [3.75], 3: [4], 4: [3.875], 5: [3.5], 9: [5]}
        ),
    )
    expected_items = [
        (1, 4.0, 0),
        (2, 3.75, 0),
        (3, 4.0, 1),
        (5, 3.5, 0),
        (4, 3.875, 2),
    ]
    assert_rows_equal(
        result, [(1, rank, *item) for rank, item in enumerate(expected_items, start=1)]
    )


def test_explain_recommendations(run):
    result = run(
        recommendations.explain_recommendations,
        ratings=[(1, 1, 4, 1), (1, 1, 1, 2), (1, 2, 5, 1), (1, 3, 3, 1), (1, 99, 5, 1)]
        + [(2, movie_id, 3, 1) for movie_id in (1, 2, 3, 5)],
        user_factors=make_factor_rows({1: [1, 0], 2: [1, 0]}),
        movie_factors=make_factor_rows(
            {1: [1, 0], 2: [2, 0], 3: [3, 4], 4: [3, 4], 5: [0, 0]}
        ),
    )
    expected = [(1, 1, 4, 1, 0.6), (1, 2, 5, None, None), (2, 1, 4, None, None)]
    assert_rows_equal(result, expected)


def test_delivery_to_recommendations_folds_in_new_users_before_new_movies(run):
    result = run(
        loads.delivery_to_recommendations,
        ratings=[(2, 7, 1, 5), (1, 7, 9, 5)],
        users=[make_user_row(1), make_user_row(3)],
        movies=[(7, "Old", None), (6, "Twin", "Drama")],
        rating_lines=[(1, 1, "2::7::4::6"), (2, 1, "2::8::5::6"), (3, 1, "2::7::2::1")],
        user_lines=[(1, "2::F")],
        movie_lines=[(1, "8::New")],
        user_factors=make_factor_rows({1: [1], 4: [1]}),
        movie_factors=make_factor_rows({6: [2], 7: [2], 5: [9]}),
    )
    new_user_factor = 2 * 4 / (2**2 + 0.1)
    new_movie_factor = new_user_factor * 5 / (new_user_factor**2 + 0.1)
    expected = [
        (1, 1, 8, new_movie_factor),
        (1, 2, 6, 2.0),
        (1, 3, 7, 2.0),
        (2, 1, 6, 2 * new_user_factor),
    ]
    assert_rows_equal(result, expected)
