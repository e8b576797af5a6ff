"""Tests for legacy table migration and MLlib model export. All test data is synthetic."""

import pytest
from pyspark.ml.recommendation import ALSModel

from starloom.jobs import reports
from starloom.jobs.adoption import SCHEMA_VERSIONS, adopt_cleaned
from starloom.jobs.export import export_model
from starloom.jobs.split import split_ratings
from starloom.sources.tables import create_local_df
from tests import datasets
from tests.helpers import assert_rows_equal, get_data_file_mtimes, collect_rows

LEGACY_ROWS = {
    "ratings": [(1, 7, 4, 60), (1, 7, 4, 60)],
    "movies": [(7, "Tin Harbor", "Drama", "1995")],
    "users": [(1, "F", 25, 3, 417)],
}


@pytest.fixture
def older(spark, tmp_path):
    for table_name, rows in LEGACY_ROWS.items():
        df = create_local_df(spark, rows, SCHEMA_VERSIONS[table_name]["older"])
        df.write.parquet(f"{tmp_path}/older/{table_name}.parquet")
    return f"{tmp_path}/older"


def test_migrates_legacy_tables_without_modifying_source(spark, older, tmp_path):
    mtimes_before = get_data_file_mtimes(older)
    adopt_cleaned(spark, older, f"{tmp_path}/new")
    users_df = spark.read.parquet(f"{tmp_path}/new/users.parquet")
    assert (
        users_df.dtypes[0] == ("user_id", "bigint")
        and users_df.columns[3] == "occupation"
    )
    assert_rows_equal(users_df, [(1, "F", 25, 3, "417", 417)])

    combined_tables = adopt_cleaned(
        spark, older, f"{tmp_path}/both", current_folder=f"{tmp_path}/new"
    )
    assert_rows_equal(
        combined_tables["ratings"],
        [(1, 7, 4, 60, version) for version in ("older", "current")] * 2,
    )
    assert get_data_file_mtimes(older) == mtimes_before


def test_migration_rejects_in_place_output_and_unknown_schema(spark, older, tmp_path):
    with pytest.raises(ValueError, match="must differ"):
        adopt_cleaned(spark, older, f"{older}/")
    spark.range(1).toDF("user_id").write.parquet(f"{older}/users.parquet", "overwrite")
    with pytest.raises(ValueError, match="fits no layout"):
        adopt_cleaned(spark, older, f"{tmp_path}/new")


def test_jobs_read_legacy_tables_without_migration(spark, older, tmp_path):
    joined_df = reports.join(spark, older, f"{tmp_path}/joined")
    assert_rows_equal(joined_df, [(7, "Tin Harbor", "Drama", "1995", 1, 4, 60)] * 2)
    split = split_ratings(
        spark, f"{older}/ratings.parquet", f"{tmp_path}/a", f"{tmp_path}/b"
    )
    assert (
        split.n_train + split.n_validation == 2
        and "rated_at" in split.tables.train.columns
    )


def test_export_remaps_int64_ids_to_unused_int32_ids(spark, tmp_path):
    int32_min = -(2**31)
    user_ids = [-(2**40), int32_min + 1, 2**31, 2**40]
    tables = {
        "users": [(int32_min,), (int32_min + 3,), (2**50,)],
        "user_factors": [(user_id, "run2", [i]) for i, user_id in enumerate(user_ids)],
        "movie_factors": [(7, "run2", [2]), (2**40, "run2", [3]), (8, "run1", [1])],
    }
    data_dir = datasets.write(tmp_path, tables)
    exported_df = export_model(spark, data_dir, "run2", f"{tmp_path}/export", data_dir)
    expected = [
        ("user", -(2**40), int32_min + 2, [0.0]),
        ("user", int32_min + 1, int32_min + 1, [1.0]),
        ("user", 2**31, int32_min + 4, [2.0]),
        ("user", 2**40, int32_min + 5, [3.0]),
        ("movie", 7, 7, [2.0]),
        ("movie", 2**40, int32_min, [3.0]),
    ]
    assert_rows_equal(exported_df, expected)
    id_mapping_df = spark.read.parquet(f"{tmp_path}/export/ids.parquet")
    assert_rows_equal(
        id_mapping_df.select("kind", "entity_id", "export_id"),
        [row[:3] for row in expected],
    )
    top_recs_by_user = dict(
        collect_rows(ALSModel.load(f"{tmp_path}/export/model").recommendForAllUsers(1))
    )
    assert top_recs_by_user[int32_min + 5] == ((int32_min, 9.0),)
