"""Tests for the shuffle cost of backfilling the full rating history into an empty archive."""

import pytest

from starloom import settings
from starloom.jobs.archive import MonthlyArchive
from tests.helpers import assert_rows_equal, configured, collect_rows, stages_run


@pytest.mark.parametrize("copies", [10, 20_000])
def test_initial_load_shuffles_once_and_deduplicates_before_shuffle(
    spark, tmp_path, copies
):
    n_rows = 20_000
    conf = {settings.MAX_ROWS_PER_TASK.key: "20000", settings.HOT_KEY_ROWS.key: "5000"}
    ids_df = spark.range(n_rows + copies).selectExpr(f"if(id < {n_rows}, id, 7) AS id")
    key_exprs = "id DIV 40 AS user_id", "id % 40 AS movie_id"
    ratings = ids_df.selectExpr(
        *key_exprs, "3 AS rating", "1700000000 + 500 * id AS rated_at"
    )
    archive = MonthlyArchive(spark, str(tmp_path / "archive"))
    with configured(spark, conf), stages_run(spark) as stages:
        added = archive.add(ratings)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.2 * n_rows

    updated_ratings = ratings.where("user_id = 1").withColumn(
        "rating", ratings.rating + 1
    )
    assert archive.add(ratings.union(updated_ratings)).count() == 40
    assert_rows_equal(added.select(*ratings.columns), set(collect_rows(ratings)))
    assert archive.read().count() == n_rows + 40
