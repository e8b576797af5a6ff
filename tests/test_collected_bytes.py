"""Tests that task results sent to the driver (for collect or broadcast) do not grow with a model's user count."""

import pytest
from pyspark.sql import functions as F
from starloom.operators.factors import FactorModel
from starloom.operators.recommend import recommend
from starloom.sources.scratch import stage
from tests.helpers import stages_run, create_vector_df


def assert_users_not_collected(spark, action):
    """Assert that ``action`` sends the driver less than one extra byte per additional user.

    ``action`` is called with a model that predicts 2 for movie 0, and the model's user count.
    """

    def measure_collected_bytes(n_users):
        columns = "xxhash64(id) AS user_id", "array(2F, float(id)) AS features"
        users = stage(spark.range(0, n_users, numPartitions=2).selectExpr(*columns))
        with stages_run(spark) as stages:
            action(
                FactorModel(users, create_vector_df(spark, "movie_id", [[1, 0]])),
                n_users,
            )
        return sum(stage_data.resultSize() for stage_data in stages)

    n_small, n_large = 1_000, 200_000
    assert (
        measure_collected_bytes(n_large) - measure_collected_bytes(n_small)
        < n_large - n_small
    )


def test_recommend_for_user_subset_does_not_collect_users(spark):
    def recommend_for_half_of_users(model, n_users):
        target_users = stage(
            model.users.where(F.col("features")[1] < n_users / 2).select("user_id")
        )
        assert recommend(model.for_users(target_users)).count() == n_users // 2

    assert_users_not_collected(spark, recommend_for_half_of_users)
