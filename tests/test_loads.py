"""Tests for idempotency and failure recovery of incremental loads. All test data is synthetic."""

import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.jobs import loads
from starloom.jobs.archive import MONTH_COLUMN, MonthlyArchive
from starloom.sources import schemas
from starloom.sources.dataset import Dataset
from starloom.sources.tables import create_local_df
from tests import datasets
from tests.helpers import assert_rows_equal, get_data_file_mtimes, collect_rows

TABLES = [
    (loads.CurrentRatingsTable, "ratings", "rating_lines"),
    (loads.CatalogTable, "movies", "movie_lines"),
    (loads.ProfilesTable, "users", "user_lines"),
    (loads.MovieTotalsTable, "ratings", "rating_lines"),
]
JANUARY, FEBRUARY, MARCH = (
    int(datetime.datetime(2023, month, 1, tzinfo=datetime.UTC).timestamp())
    for month in (1, 2, 3)
)


def make_ratings_at_times(spark, *timestamps):
    return create_local_df(
        spark, [(1, 2, 3, rated_at) for rated_at in timestamps], schemas.RATINGS
    )


@pytest.mark.parametrize(("table_class", "stored", "delivered"), TABLES)
def test_merge_is_atomic_and_idempotent(
    spark, awkward_data, tmp_path, table_class, stored, delivered
):
    dataset = Dataset(spark, awkward_data)
    table = table_class(spark, str(tmp_path))
    table.create(getattr(dataset, stored))
    rows_before = collect_rows(table.read())
    lines_df = getattr(dataset, delivered)
    failing_col = F.when(F.col("line_id") < 20, F.col("raw_line")).otherwise(
        F.raise_error("stop")
    )

    with pytest.raises(Exception, match="stop"):
        table.merge(lines_df.withColumn("raw_line", failing_col), "monday")
    assert_rows_equal(table.read(), rows_before)

    assert table.merge(lines_df, "monday")
    mtimes_after_load = get_data_file_mtimes(tmp_path)
    assert set(collect_rows(table.read())) != set(rows_before)
    assert not table.merge(lines_df, "monday")
    table.create(getattr(dataset, stored))
    assert get_data_file_mtimes(tmp_path) == mtimes_after_load


@pytest.mark.parametrize(("table_class", "stored", "delivered"), TABLES[:3])
def test_duplicate_batch_with_new_load_id_leaves_rows_unchanged(
    spark, awkward_data, tmp_path, table_class, stored, delivered
):
    dataset = Dataset(spark, awkward_data)
    table = table_class(spark, str(tmp_path))
    table.create(getattr(dataset, stored))
    table.merge(getattr(dataset, delivered), "monday")
    merged_rows = collect_rows(table.read().drop("outcome"))

    table.merge(getattr(dataset, delivered), "tuesday")

    assert_rows_equal(table.read().drop("outcome"), merged_rows)
    assert table.read().where("outcome IN ('inserted', 'updated')").isEmpty()


@pytest.mark.parametrize(("table_class", "stored", "delivered"), TABLES)
def test_merge_raises_if_table_does_not_exist(
    spark, awkward_data, tmp_path, table_class, stored, delivered
):
    lines_df = getattr(Dataset(spark, awkward_data), delivered)
    with pytest.raises(LookupError, match="not been created"):
        table_class(spark, str(tmp_path)).merge(lines_df, "monday")
    assert not get_data_file_mtimes(tmp_path)


def test_merge_writes_only_changed_ratings(spark, small_data, tmp_path):
    table = loads.CurrentRatingsTable(spark, str(tmp_path))
    table.create(Dataset(spark, small_data).ratings)
    mtimes_before, (user_id, movie_id, *_) = (
        get_data_file_mtimes(tmp_path),
        table.read().first(),
    )
    lines = [f"{user_id}::{movie_id}::1::{2**62}", "-1::-1::5::1", "-1::-1::4::0"]

    table.merge(create_local_df(spark, list(enumerate(lines)), schemas.LINES), "monday")

    mtimes_after = get_data_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in mtimes_after.keys() - mtimes_before.keys()
        )
        == 2
    )
    expected_changes = [
        (user_id, movie_id, 1, 2**62, "updated"),
        (-1, -1, 5, 1, "inserted"),
    ]
    assert_rows_equal(table.read().where("outcome != 'kept'"), expected_changes)


def test_archive_writes_only_partitions_with_new_rows(spark, tmp_path):
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.create(make_ratings_at_times(spark, JANUARY, FEBRUARY, FEBRUARY))
    mtimes_before = get_data_file_mtimes(tmp_path)
    batch_df = make_ratings_at_times(spark, FEBRUARY - 1, FEBRUARY, MARCH, MARCH, None)

    assert archive.add(batch_df).count() == 2
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    written_partitions = {
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    }
    assert written_partitions == {
        f"{MONTH_COLUMN}=2023-01-01",
        f"{MONTH_COLUMN}=2023-03-01",
    }
    assert (
        archive.add(batch_df).isEmpty()
        and get_data_file_mtimes(tmp_path) == mtimes_after
    )


def test_archive_excludes_uncommitted_files_from_killed_append(spark, tmp_path):
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.create(make_ratings_at_times(spark, JANUARY))
    batch_df = make_ratings_at_times(spark, JANUARY + 1)
    # Simulate orphaned output from a task that finished just before its application was killed.
    task_output_dir = (
        tmp_path
        / "_temporary/0/task_202301010000_0001_m_000000"
        / f"{MONTH_COLUMN}=2023-01-01"
    )
    task_output_dir.mkdir(parents=True)
    pq.write_table(batch_df.toArrow(), task_output_dir / "part-00000.parquet")

    archive.add(batch_df)

    assert_rows_equal(archive.read().select("rated_at"), [(JANUARY,), (JANUARY + 1,)])


def test_load_updates_all_warehouse_tables(spark, tmp_path):
    initial_tables = {
        "ratings": [(1, 7, 2, JANUARY)],
        "movies": [(7, "Old (1999)", "Drama|War")],
        "users": [(1, "F", 25, 3, "00417")],
    }
    (tmp_path / "ratings.dat").write_text(f"1::7::5::{MARCH}\n2::7::4::{MARCH}\n")
    (tmp_path / "movies.dat").write_text("7::Typo (1999)::Noir\n7::New (1999)::Drama\n")
    (tmp_path / "users.dat").write_text("1::F::25::3::00417\n2::M::18::0::\n")
    warehouse_dir = str(tmp_path / "warehouse")

    loads.create_warehouse(
        spark, datasets.write(tmp_path, initial_tables), warehouse_dir
    )
    for _ in range(2):
        loads.load_delivery(spark, str(tmp_path), warehouse_dir, "2023-03-01")

    warehouse = loads.Warehouse(spark, warehouse_dir)
    expected_ratings = [(1, 7, 5, MARCH, "updated"), (2, 7, 4, MARCH, "inserted")]
    assert_rows_equal(warehouse.current_ratings.read(), expected_ratings)
    assert_rows_equal(warehouse.movie_totals.averages(), [(7, 2, 3, 11, 2.0, 4.0)])
    assert warehouse.archive.read().count() == 3
    assert_rows_equal(
        warehouse.catalog.read(), [(7, "New", "Drama", "1999", "replaced")]
    )
    expected_profiles = [
        (1, "F", 25, 3, "00417", "unchanged"),
        (2, "M", 18, 0, None, "inserted"),
    ]
    assert_rows_equal(warehouse.profiles.read(), expected_profiles)


def test_warehouse_load_is_atomic_and_skips_reused_load_id(spark, tmp_path, caplog):
    def run_load(entity_id, load_id):
        (tmp_path / "ratings.dat").write_text(f"{entity_id}::{entity_id}::5::{MARCH}\n")
        (tmp_path / "movies.dat").write_text(f"{entity_id}::New (1999)::Drama\n")
        (tmp_path / "users.dat").write_text(f"{entity_id}::F::25::3::00417\n")
        loads.load_delivery(spark, str(tmp_path), warehouse_dir, load_id)

    warehouse_dir = str(tmp_path / "warehouse")
    warehouse = loads.Warehouse(spark, warehouse_dir)
    loads.create_warehouse(spark, datasets.write(tmp_path, {}), warehouse_dir)
    with patch.object(
        loads.ProfilesTable, "merge", side_effect=OSError("made-up stop")
    ):
        with pytest.raises(OSError, match="made-up stop"):
            run_load(1, "monday")
    assert [df.count() for df in warehouse.view()] == [0, 0, 0]
    with pytest.raises(RuntimeError, match="monday"):
        run_load(2, "tuesday")

    run_load(1, "monday")
    assert [df.count() for df in warehouse.view()] == [1, 1, 1]
    mtimes_after_load = get_data_file_mtimes(warehouse_dir)
    run_load(2, "monday")
    assert (
        get_data_file_mtimes(warehouse_dir) == mtimes_after_load
        and "monday has been used" in caplog.text
    )
