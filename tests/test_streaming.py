"""Tests that streaming job output is unaffected by crashes and micro-batch boundaries."""

import os
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.ratings import is_valid
from starloom.jobs.model_store import ModelStore
from starloom.jobs.recommend import publish_lists
from starloom.operators.factors import FactorModel
from starloom.plans import streams
from starloom.plans.common import load_serving_model
from starloom.plans.common_sql import DELIVERED_RATINGS_CTE, IS_VALID
from starloom.sources import schemas
from starloom.sources.batches import UpsertTable, RunningTotalsTable
from starloom.sources.dataset import Dataset
from starloom.sources.delimited import RATING_FIELDS, parse_lines
from starloom.sources.tables import create_local_df
from starloom.streaming import service
from starloom.streaming.ingest import RatingIngest
from starloom.streaming.online_factors import OnlineFactorUpdater
from starloom.streaming.recommendations import RecommendationRefresher
from starloom.streaming.replay import replay
from starloom.streaming.sessions import RatingSessions
from starloom.streaming.totals import GenreDaily, ModelError, MovieAverages
from starloom.streaming.votes import LatestRatings
from tests.datasets import SECONDS_PER_DAY, START_TIMESTAMP
from tests.helpers import (
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
    create_vector_df,
    collect_vectors_by_id,
)


def run_batch(job, df):
    """Append rows to the job's input directory and run the job until they are processed."""
    input_dir = job.path("inbox")
    df.write.mode("append").parquet(input_dir)
    job.start(
        job.spark.readStream.schema(df.schema).parquet(input_dir)
    ).awaitTermination()


def run_batch_and_crash_before_commit(job, df):
    """Run a micro-batch that writes all its tables, then fails before Spark commits it."""
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise OSError("made-up crash")

    with patch.object(job, "process", process_and_crash):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_batch(job, df)


@pytest.mark.parametrize(
    ("job_class", "source", "inputs", "side_table"),
    [
        (RatingIngest, "rating_lines", [], "quarantine"),
        (MovieAverages, "ratings", ["movies"], None),
        (GenreDaily, "rating_lines", ["movies"], "late"),
        (LatestRatings, "ratings", [], "votes"),
        (RatingSessions, "ratings", [], None),
        (ModelError, "rating_lines", ["model"], None),
        (RecommendationRefresher, "rating_lines", ["model", "ratings"], None),
    ],
)
def test_out_of_order_batches_with_crash_match_single_batch(
    spark, awkward_data, tmp_path, job_class, source, inputs, side_table
):
    dataset = Dataset(spark, awkward_data)
    model = load_serving_model(spark, awkward_data)
    static_inputs = [
        model if name == "model" else getattr(dataset, name) for name in inputs
    ]
    baseline_job, crashing_job = (
        job_class(spark, str(tmp_path / name), *static_inputs) for name in "ab"
    )
    source_df = getattr(dataset, source)
    batches = [
        source_df.where(F.pmod(F.hash("_metadata.row_index"), 3) == n) for n in range(3)
    ]

    def run_with_crash_and_restart():
        run_batch(crashing_job, batches[0])
        run_batch_and_crash_before_commit(crashing_job, batches[1])
        run_batch(job_class(spark, crashing_job.folder, *static_inputs), batches[2])

    run_concurrently(
        spark, lambda: run_batch(baseline_job, source_df), run_with_crash_and_restart
    )

    assert_rows_equal(crashing_job.result(), collect_rows(baseline_job.result()))
    if side_table:
        expected = collect_rows(getattr(baseline_job, side_table).read())
        assert expected
        assert_rows_equal(getattr(crashing_job, side_table).read(), expected)


def test_late_rating_merges_two_sessions(spark, tmp_path):
    job = RatingSessions(spark, str(tmp_path))
    initial_ratings = [
        (1, 7, 2, START_TIMESTAMP),
        (1, 7, 4, START_TIMESTAMP + 3600),
        (1, 8, 5, START_TIMESTAMP + 5401),
    ]
    run_batch(job, create_local_df(spark, initial_ratings, schemas.RATINGS))
    assert job.result().count() == 3
    run_batch(
        job,
        create_local_df(spark, [(1, 9, 3, START_TIMESTAMP + 1800)], schemas.RATINGS),
    )
    last_session = (1, START_TIMESTAMP + 5401, START_TIMESTAMP + 5401, 1, 1, 5.0)
    assert_rows_equal(
        job.result(),
        [(1, START_TIMESTAMP, START_TIMESTAMP + 3600, 3, 2, 3.0), last_session],
    )


def test_upsert_table_compaction_preserves_rows_and_deletes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key int", "value int", compact_every=3)
    expected = {}
    for batch_id in range(8):
        updates, deleted_key = {batch_id % 5: batch_id, 9: None}, (batch_id + 3) % 5
        updates_df = create_local_df(spark, list(updates.items()), "key int, value int")
        table.upsert(
            updates_df,
            batch_id,
            deleted=create_local_df(spark, [(deleted_key,)], "key int"),
        )
        assert_rows_equal(table.read(before=batch_id), expected.items())
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key != deleted_key
        }
    assert_rows_equal(table.read(), expected.items())
    lookup_keys_df = create_local_df(spark, [(0,), (2,)], "key int")
    assert_rows_equal(table.read(only=lookup_keys_df), [(2, 7)])


def test_upsert_table_compaction_limits_directories_read(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key int", "value int", compact_every=2)
    for batch_id in range(6):
        table.upsert(
            create_local_df(spark, [(batch_id, 1)], "key int, value int"), batch_id
        )
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=5",
    }
    assert_rows_equal(table.read(), [(key, 1) for key in range(6)])


def test_replay_supports_single_batch(spark, tmp_path):
    ratings_df = create_local_df(
        spark,
        [(1, 7, 2, START_TIMESTAMP), (1, 7, 4, START_TIMESTAMP + 1)],
        schemas.RATINGS,
    )
    totals_df = replay(
        LatestRatings(spark, str(tmp_path)), ratings_df, "rated_at", batches=1
    )
    assert_rows_equal(totals_df, [(7, 1, 4, 4.0, 1)])


def test_read_ignores_uncommitted_batch(spark, tmp_path):
    table = RunningTotalsTable(spark, str(tmp_path), "key int", "n bigint")
    table.add(create_local_df(spark, [(1, 2), (1, 3)], "key int, n bigint"), 0)
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_bytes(b"made-up unfinished file")
    assert_rows_equal(table.read(), [(1, 5)])


def test_follow_processes_each_file_once_using_mtime_as_arrival_time(
    spark, awkward_data, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    # Synthetic input: the second file arrives three days after the rating's event time.
    for name, received_at in {
        "prompt": START_TIMESTAMP + 60,
        "late": START_TIMESTAMP + 3 * SECONDS_PER_DAY,
    }.items():
        (input_dir / name).write_text(f"1::2::4::{START_TIMESTAMP}\nnot a rating\n")
        os.utime(input_dir / name, (received_at, received_at))
        daily_df = service.follow(
            spark, "genre-daily", str(input_dir), f"{output_dir}/a", awkward_data
        )
    assert {row[2:] for row in collect_rows(daily_df)} == {(1, 4.0, 1)}
    assert_rows_equal(
        service.follow(spark, "ingest", str(input_dir), f"{output_dir}/b"),
        [(1, 2, 4, START_TIMESTAMP)],
    )
    totals_df = service.follow(
        spark, "current-votes", str(input_dir), f"{output_dir}/c"
    )
    assert_rows_equal(totals_df, [(2, 1, 4, 4.0, 1)])
    with pytest.raises(ValueError, match="model"):
        service.follow(spark, "model-error", str(input_dir), f"{output_dir}/d")


def test_online_updates_apply_only_to_rated_vectors(spark, any_data, result_of):
    model = load_serving_model(spark, any_data)
    base_vectors = {
        ("user", key): vector
        for key, vector in collect_vectors_by_id(model.users).items()
    }
    base_vectors |= {
        ("movie", key): vector
        for key, vector in collect_vectors_by_id(model.movies).items()
    }
    valid_pairs_sql = (
        f"SELECT user_id, movie_id FROM delivered_ratings WHERE {IS_VALID}"
    )
    valid_pairs = fetch_sql_rows(any_data, DELIVERED_RATINGS_CTE, valid_pairs_sql)
    rated_keys = {
        key
        for user_id, movie_id in valid_pairs
        for key in [("user", user_id), ("movie", movie_id)]
    }

    rows = collect_rows(result_of(streams.stream_online_factor_updates))

    assert sorted(row[:2] for row in rows) == sorted(base_vectors.keys() | rated_keys)
    for kind, key, is_new, n_ratings, drift, features in rows:
        assert is_new == ((kind, key) not in base_vectors) == (drift is None)
        assert (n_ratings > 0) == ((kind, key) in rated_keys) and np.isfinite(
            features
        ).all()
        if not is_new:
            assert drift == pytest.approx(
                np.linalg.norm(features - base_vectors[kind, key])
            )
            assert n_ratings > 0 or drift == 0


def test_online_updates_handle_empty_movie_factors(spark, tmp_path):
    users_df = create_vector_df(spark, "user_id", [[1.0]])
    movies_df = create_vector_df(spark, "movie_id", [])
    job = OnlineFactorUpdater(
        spark, str(tmp_path), FactorModel(users_df, movies_df), movie_inertia=2.0
    )
    run_batch(
        job,
        create_local_df(
            spark,
            [(1, START_TIMESTAMP, f"0::7::3::{START_TIMESTAMP}")],
            schemas.RATING_LINES,
        ),
    )
    assert_rows_equal(job.model().movies, [(7, [1.0])])


def test_online_updates_are_idempotent_on_batch_retry(spark, tmp_path):
    factor_dfs = [
        create_vector_df(spark, id_col, [[1.0]]) for id_col in ("user_id", "movie_id")
    ]
    job = OnlineFactorUpdater(spark, str(tmp_path), FactorModel(*factor_dfs), 1.0, 4.0)
    lines_df = create_local_df(
        spark,
        [(1, START_TIMESTAMP, f"0::0::3::{START_TIMESTAMP}")],
        schemas.RATING_LINES,
    )
    run_batch_and_crash_before_commit(job, lines_df)
    run_batch(job, lines_df.limit(0))
    expected = [("user", 0, False, 1, 1.0, [2.0]), ("movie", 0, False, 1, 0.25, [1.25])]
    assert_rows_equal(job.result(), expected)


def test_online_updates_skip_unchanged_or_stale_ratings_and_save_servable_model(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    models_dir = str(tmp_path / "models")
    users_path = str(tmp_path / "users")
    input_dir.mkdir()
    factor_dfs = [
        create_vector_df(spark, id_col, [[1.0]]) for id_col in ("user_id", "movie_id")
    ]
    ModelStore(spark, models_dir).save(
        FactorModel(*factor_dfs), "base"
    ).users.write.parquet(users_path)

    def run_update(run_id, lines):
        (input_dir / run_id).write_text("\n".join(lines))
        dirs = str(input_dir), str(tmp_path / "live"), None, models_dir
        return collect_rows(
            service.follow(spark, "online-factors", *dirs, "base", save_as=run_id)
        )

    first_rows = run_update("first", [f"0::0::5::{START_TIMESTAMP}"])
    second_rows = run_update(
        "again",
        [
            f"0::0::5::{START_TIMESTAMP}",
            f"0::0::5::{START_TIMESTAMP + 9}",
            f"0::0::1::{START_TIMESTAMP - 1}",
        ],
    )
    assert sorted(second_rows) == sorted(first_rows)
    assert {
        row[3] for row in run_update("changed", [f"0::0::2::{START_TIMESTAMP + 10}"])
    } == {2}
    recs_df = publish_lists(
        spark, models_dir, users_path, str(tmp_path / "lists"), run_id="first"
    )
    assert collect_rows(recs_df) == [
        (0, ((0, pytest.approx(1.8 * (1 + 1.8 * 3.2 / 23.24))),))
    ]
