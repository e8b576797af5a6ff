"""Tests that fitting the blend weights does not reshuffle the candidates."""

from starloom import settings
from starloom.operators.reranking import RANKING_FEATURES, fit_blend_weights
from tests.helpers import configured, stages_run


def test_labelling_candidates_reuses_user_partitioning(spark):
    n_rows = 60_000
    id_exprs = ("id DIV 60 AS user_id", "id % 60 AS movie_id")
    feature_exprs = [
        f"pmod(hash(id, '{name}'), 100) / 100 AS {name}" for name in RANKING_FEATURES
    ]
    candidates_df = spark.range(n_rows).selectExpr(*id_exprs, *feature_exprs)
    positives_df = candidates_df.where("genre_match >= 0.95").select(
        "user_id", "movie_id"
    )
    no_broadcast_conf = {
        settings.BROADCAST_BYTES.key: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, no_broadcast_conf), stages_run(spark) as stages:
        weights = fit_blend_weights(
            candidates_df.join(spark.range(1000).toDF("user_id"), "user_id"),
            positives_df,
        )
    other_weights = [
        abs(weights[name]) for name in RANKING_FEATURES if name != "genre_match"
    ]
    assert weights["genre_match"] > 10 * max(other_weights)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.2 * n_rows
