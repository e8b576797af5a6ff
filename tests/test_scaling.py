"""Tests for behavior on a cluster: shuffles, broadcasts, data skew and task failures."""

import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starloom import settings
from starloom.jobs.archive import MonthlyArchive
from starloom.jobs.standing_votes import get_current_votes_table
from starloom.operators import popularity
from starloom.operators.as_of import averages_as_of
from starloom.operators.catalog import clean_movies
from starloom.operators.ordering import top_k_per_group
from starloom.operators.skew import (
    LookupTable,
    detect_hot_keys,
    join_lookup,
    salted_join,
)
from starloom.operators.votes import USER_MOVIE_KEY
from starloom.plans import recommendations
from starloom.plans.common import load_serving_model
from starloom.sources import delimited, schemas
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import checkpoint_measured, stage_measured
from starloom.sources.tables import create_local_df
from tests.helpers import NO_COALESCE_CONF, assert_rows_equal, configured, collect_rows


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def make_skewed_df(spark, hot_key):
    return spark.range(900_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 5000) AS key", "id"
    )


def test_parse_lines_splits_once_without_shuffle(spark, small_data, plan_of):
    lines_df = Dataset(spark, small_data).rating_lines
    plan = plan_of(
        delimited.parse_lines(lines_df, delimited.RATING_FIELDS).where("rating > 3")
    )
    assert plan.count("split(") == 1 and "Exchange" not in plan


def test_movie_ratings_join_shuffles_only_distinct_movie_ids(
    spark, small_data, plan_of
):
    dataset = Dataset(spark, small_data)
    plan = plan_of(
        popularity.join_movies_with_ratings(
            clean_movies(dataset.movies), dataset.ratings
        )
    )
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert shuffle_inputs and all(
        re.search(r"HashAggregate\(keys=\[movie_id#\w+]", node)
        for node in shuffle_inputs
    )


def test_direct_genre_popularity_prunes_columns_and_aggregates_before_join(
    spark, small_data, plan_of
):
    dataset = Dataset(spark, small_data)
    plan = plan_of(
        popularity.compute_genre_popularity_direct(
            clean_movies(dataset.movies), dataset.ratings
        )
    )
    scan_index = plan.index("ReadSchema: struct<movie_id:bigint,rating:int>")
    assert plan.index("Join") < plan.index("partial_sum(rating#") < scan_index


def test_model_run_id_filter_is_pushed_down(spark, small_data, plan_of):
    assert "EqualTo(run_id,run2)" in plan_of(
        load_serving_model(spark, small_data).users
    )


@pytest.mark.parametrize(
    "query", [recommendations.recommend_unseen, recommendations.audience_per_movie]
)
def test_recommendation_queries_avoid_cross_join(spark, small_data, plan_of, query):
    plan = plan_of(query(spark, small_data))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, plan_of):
    plan = plan_of(top_k_per_group(make_skewed_df(spark, 1), ["key"], ["id"], 10))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "content",
    [
        "repeat('x', 10000)",
        "sequence(1, 1250)",
        "array(repeat('x', 10000))",
        "array(struct(1, repeat('x', 10000)))",
        "map(repeat('x', 10000), 1)",
    ],
)
def test_lookup_table_is_broadcast_only_below_size_threshold(spark, plan_of, content):
    lookup_df = spark.range(100).selectExpr("id", f"{content} AS content")
    for threshold_bytes, expect_broadcast in [(900_000, False), (1_100_000, True)]:
        with configured(spark, {settings.BROADCAST_BYTES.key: str(threshold_bytes)}):
            plan = plan_of(LookupTable(lookup_df, "id").join(spark.range(1000)))
        assert ("BroadcastExchange" in plan) == expect_broadcast


def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        detect_hot_keys(spark.range(900_000).selectExpr("id % 5000 AS key"), "key")
        is None
    )


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_key):
    lookup_df = spark.range(5000).toDF("key")
    with configured(spark, {settings.HOT_KEY_ROWS.key: "5000", **NO_COALESCE_CONF}):
        joined_df = salted_join(
            make_skewed_df(spark, hot_key), lookup_df, ["key"], "left"
        )
        partition_sizes = [
            n
            for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 900_000 and max(partition_sizes) < 2 * sum(
        partition_sizes
    ) / len(partition_sizes)


def test_small_batch_does_not_shuffle_archive(spark, medium_data, tmp_path, plan_of):
    ratings_df = Dataset(spark, medium_data).ratings
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.create(ratings_df)
    existing_row = tuple(archive.read().first())[:4]
    batch_df = create_local_df(
        spark, [existing_row, (-1, *existing_row[1:])], schemas.RATINGS
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        missing_df = archive.missing(batch_df)
        plan_above_scan, scan_plan = plan_of(missing_df).split("FileScan")
    assert "BroadcastHashJoin" in plan_above_scan.rpartition("Exchange")[2]
    assert "GreaterThanOrEqual(rated_at" in scan_plan
    assert_rows_equal(missing_df.select("user_id"), [(-1,)])


def test_key_lookup_scan_does_not_grow_with_table_size(spark, tmp_path):
    def count_scanned_rows(n_rows):
        table = get_current_votes_table(spark, str(tmp_path / str(n_rows)))
        column_exprs = (
            "id DIV 20 AS user_id",
            "id AS movie_id",
            "3 AS rating",
            "60L AS rated_at",
        )
        with configured(spark, {settings.ROWS_PER_BUCKET.key: "2000"}):
            table.upsert(spark.range(n_rows).selectExpr(*column_exprs), 0)
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            matched_df = table.read(only=spark.range(3).toDF("user_id"))
            assert len(matched_df.collect()) == 60
        scan_node = (
            matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        return scan_node.metrics().apply("numOutputRows").value()

    assert 60 <= count_scanned_rows(200_000) < 2 * count_scanned_rows(20_000) < 20_000


@pytest.mark.parametrize("keep", [checkpoint_measured, stage_measured])
def test_task_retry_does_not_duplicate_rows_or_metrics(spark, keep):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    df = spark.range(0, 50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    materialized_df, metrics = keep(df, n_rows=F.count("*"))
    assert metrics == {"n_rows": 50_000}
    assert_rows_equal(
        materialized_df.agg(F.count("*"), F.count_distinct("id")), [(50_000, 50_000)]
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda ratings_df: join_lookup(
            ratings_df, ratings_df.select("movie_id").distinct(), "movie_id"
        ),
        averages_as_of,
    ],
    ids=["salted_join", "as_of"],
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, cluster_like, operator
):
    def randomize_row_order(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    id_exprs = [f"if(id % 3 = 0, 7, id) AS {key}" for key in USER_MOVIE_KEY]
    ratings_df = spark.range(3000).selectExpr(
        "id", *id_exprs, "4 AS rating", "60L AS rated_at"
    )
    ratings_df = ratings_df.mapInArrow(randomize_row_order, ratings_df.schema)
    with configured(spark, NO_COALESCE_CONF):
        result_rdd = operator(ratings_df).rdd
    partition_ids = list(range(result_rdd.getNumPartitions()))

    first_half = spark.sparkContext.runJob(result_rdd, list, partition_ids[::2])
    # Simulate executor loss by unregistering the executor's shuffle output, as Spark would.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    second_half = spark.sparkContext.runJob(result_rdd, list, partition_ids[1::2])

    assert all(
        any(row.movie_id == 7 for row in half) for half in (first_half, second_half)
    )
    assert sorted(row.id for row in first_half + second_half) == list(range(3000))
