"""Tests that rows per task stay bounded as ratings grow, even with a single shuffle partition."""

import pytest

from starloom import settings
from starloom.operators.activity import compute_user_activity
from starloom.operators.genres import get_top_movies_per_genre
from starloom.operators.graph import fit_bias_baseline, find_k_core
from starloom.operators.movie_reports import compute_movie_rating_stats
from starloom.operators.skew import salted_join
from starloom.operators.splitting import per_user_time_split
from starloom.operators.votes import current_votes
from starloom.sources import schemas
from starloom.sources.tables import create_local_df
from tests.helpers import configured, stages_run

TASK_ROWS = 20_000


@pytest.fixture
def ratings(spark):
    """Yield 6 * TASK_ROWS ratings in one partition, with shuffle partitions set to 1."""
    id_exprs = "id DIV 40 AS user_id", "id % 40 AS movie_id"
    df = spark.range(0, 6 * TASK_ROWS, numPartitions=1)
    conf = {
        settings.MAX_ROWS_PER_TASK.key: str(TASK_ROWS),
        "spark.sql.shuffle.partitions": "1",
    }
    with configured(spark, conf):
        yield df.selectExpr(
            *id_exprs, "int(id % 5 + 1) AS rating", "1700000000 + id AS rated_at"
        )


def assert_stages_parallelized(spark, build_df):
    """Assert that the ratings are shuffled and each stage has enough tasks for its shuffle read."""
    with stages_run(spark) as stages:
        build_df().write.format("noop").mode("append").save()
    stage_metrics = [(stage.shuffleReadRecords(), stage.numTasks()) for stage in stages]
    assert max(stage_metrics)[0] >= 6 * TASK_ROWS
    assert all(n_rows <= 1.1 * TASK_ROWS * n_tasks for n_rows, n_tasks in stage_metrics)


def test_salted_join_is_parallelized(spark, ratings):
    users_df = spark.range(3000).toDF("user_id")
    assert_stages_parallelized(
        spark, lambda: salted_join(ratings, users_df, ["user_id"])
    )


def test_current_votes_is_parallelized(spark, ratings):
    assert_stages_parallelized(spark, lambda: current_votes(ratings))


def test_per_user_time_split_is_parallelized(spark, ratings):
    assert_stages_parallelized(spark, lambda: per_user_time_split(ratings).train)


def test_top_movies_per_genre_is_parallelized(spark, ratings):
    movies_df = create_local_df(spark, [(1, "One (1999)", "Drama")], schemas.MOVIES)
    assert_stages_parallelized(
        spark, lambda: get_top_movies_per_genre(movies_df, ratings)
    )


def test_k_core_is_parallelized(spark, ratings):
    assert_stages_parallelized(spark, lambda: find_k_core(ratings))


def test_bias_baseline_is_parallelized(spark, ratings):
    assert_stages_parallelized(spark, lambda: fit_bias_baseline(ratings, sweeps=2))


def test_user_activity_is_parallelized(spark, ratings):
    assert_stages_parallelized(
        spark, lambda: compute_user_activity(ratings, spark.range(5).toDF("user_id"))
    )


def test_movie_rating_stats_is_parallelized(spark, ratings):
    assert_stages_parallelized(spark, lambda: compute_movie_rating_stats(ratings))
