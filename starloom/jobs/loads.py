"""Warehouse tables and their incremental loads.

Loads are idempotent by load id, and an interrupted load leaves the table unchanged, so a scheduler
can safely retry.
"""

import logging
from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.numbers import rounded_mean, sum_or_zero
from starloom.jobs.archive import MonthlyArchive
from starloom.jobs.ingest import get_raw_file_path
from starloom.jobs.standing_votes import join_current_votes, get_current_votes_table
from starloom.operators import merging
from starloom.operators.catalog import clean_movies
from starloom.operators.votes import (
    USER_MOVIE_KEY,
    current_votes,
    aggregate_rating_totals,
)
from starloom.sources import delimited, files, schemas
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import checkpoint
from starloom.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

_INITIAL_LOAD_NAME = "initial"


class _LoadLog:
    """JSON commit log of the completed loads, in order, and any load in progress."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._path = files.join(folder, "loads.json")

    def finished(self) -> list[str]:
        return self._read().get("finished", [])

    def since_creation(self) -> list[str]:
        if not (completed_loads := self.finished()):
            raise LookupError(f"{self._folder} has not been created")
        return completed_loads

    def begin(self, load_name: str) -> None:
        record = self._read()
        if (pending_load := record.get("begun", load_name)) != load_name:
            raise RuntimeError(
                f"{pending_load} was stopped halfway and must be run again first"
            )
        files.write_json_record(self._spark, self._path, record | {"begun": load_name})

    def finish(self, load_name: str) -> None:
        files.write_json_record(
            self._spark, self._path, {"finished": [*self.finished(), load_name]}
        )

    def _read(self) -> dict:
        return files.read_json_record(self._spark, self._path) or {}


class _LoadedTable(ABC):
    """Base class for tables initialized from typed rows and updated by merging raw lines."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SnapshotTable(spark, folder, self.schema)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self.table.snapshots():
            self.table.apply(_INITIAL_LOAD_NAME, lambda _: self._initial(df))

    def merge(self, lines: DataFrame, load_id: str) -> bool:
        """Merge the raw lines unless ``load_id`` was already applied; return whether they were merged."""
        if not self.table.snapshots():
            raise LookupError(f"the table in {self.table.folder} has not been created")
        return self.table.apply(
            f"load-{load_id}", lambda stored_df: self._merged(stored_df, lines)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot prior to load ``before`` (the initial load is 0)."""
        return self.table.read(before)

    @abstractmethod
    def _initial(self, df: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _merged(self, stored_df: DataFrame, lines: DataFrame) -> DataFrame: ...


class CurrentRatingsTable:
    """The current rating per user and movie, with each row's ``outcome`` from the last merge.

    Has the same interface as the other tables, but because it is large, loads write only changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = get_current_votes_table(
            spark, folder, "load_number int", "was_inserted boolean"
        )
        self._log = _LoadLog(spark, folder)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self._log.finished():
            self._write(
                current_votes(df), F.lit(False), _INITIAL_LOAD_NAME, at_most=df.count()
            )

    def merge(self, lines: DataFrame, load_id: str) -> bool:
        """Merge the raw lines unless ``load_id`` was already applied; return whether they were merged."""
        completed_loads = self._log.since_creation()
        if f"load-{load_id}" in completed_loads:
            return False
        incoming_df = delimited.parse_lines(lines, delimited.RATING_FIELDS)
        upserts_df = join_current_votes(
            self.table, incoming_df, len(completed_loads)
        ).where("wins")
        self._write(upserts_df, F.isnull("old_rating"), f"load-{load_id}")
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot prior to load ``before`` (the initial load is 0)."""
        n_loads = len(self._log.finished()[:before])
        outcome = (
            F.when(F.col("load_number") < max(1, n_loads - 1), "kept")
            .when(F.col("was_inserted"), "inserted")
            .otherwise("updated")
        )
        return self.table.read(n_loads).select(
            *USER_MOVIE_KEY, "rating", "rated_at", outcome.alias("outcome")
        )

    def _write(
        self,
        upserts_df: DataFrame,
        was_inserted: Column,
        load_name: str,
        at_most: int | None = None,
    ) -> None:
        load_number = len(self._log.finished())
        audit_columns = {
            "load_number": F.lit(load_number),
            "was_inserted": was_inserted,
        }
        self.table.upsert(
            upserts_df.withColumns(audit_columns), load_number, at_most=at_most
        )
        self._log.finish(load_name)


class CatalogTable(_LoadedTable):
    """The cleaned catalog, with each row's ``outcome`` from the last merge."""

    schema = f"{schemas.CLEAN_MOVIES}, outcome string"

    def read(self, before: int | None = None) -> DataFrame:
        """Return the rows with non-null genres. The underlying table also stores movies without any."""
        return self.table.read(before).where(F.isnotnull("genres"))

    def _initial(self, df: DataFrame) -> DataFrame:
        return merging.mark_unchanged(clean_movies(df, keep_missing=True))

    def _merged(self, stored_df: DataFrame, lines: DataFrame) -> DataFrame:
        incoming_df = checkpoint(
            merging.parse_latest_records(lines, delimited.MOVIE_FIELDS)
        )
        return merging.merge_catalog(stored_df.drop("outcome"), incoming_df)


class ProfilesTable(_LoadedTable):
    """The users table, with each row's ``outcome`` from the last merge."""

    schema = f"{schemas.USERS}, outcome string"

    def _initial(self, df: DataFrame) -> DataFrame:
        return merging.mark_unchanged(df)

    def _merged(self, stored_df: DataFrame, lines: DataFrame) -> DataFrame:
        incoming_df = merging.parse_latest_records(lines, delimited.USER_FIELDS)
        return merging.merge_profiles(stored_df.drop("outcome"), incoming_df)


class MovieTotalsTable(_LoadedTable):
    """Rating count and sum per movie, updated incrementally without rereading earlier ratings."""

    schema = "movie_id bigint, n_initial bigint, initial_sum bigint, n_ratings bigint, rating_sum bigint"

    def averages(self) -> DataFrame:
        """Return each movie's totals, and its initial and current mean rounded to whole stars."""
        return self.read().select(
            "movie_id",
            (F.col("n_ratings") - F.col("n_initial")).alias("n_added"),
            "n_ratings",
            "rating_sum",
            rounded_mean(F.col("initial_sum"), F.col("n_initial")).alias(
                "previous_average"
            ),
            rounded_mean(F.col("rating_sum"), F.col("n_ratings")).alias(
                "rating_average"
            ),
        )

    def _initial(self, df: DataFrame) -> DataFrame:
        initial_columns = {
            "n_initial": F.col("n_ratings"),
            "initial_sum": F.col("rating_sum"),
        }
        return self._totals(df).withColumns(initial_columns)

    def _merged(self, stored_df: DataFrame, lines: DataFrame) -> DataFrame:
        delta_df = self._totals(delimited.parse_lines(lines, delimited.RATING_FIELDS))
        sum_exprs = [
            sum_or_zero(name).alias(name)
            for name in stored_df.columns
            if name != "movie_id"
        ]
        return (
            stored_df.unionByName(delta_df, allowMissingColumns=True)
            .groupBy("movie_id")
            .agg(*sum_exprs)
        )

    @staticmethod
    def _totals(ratings: DataFrame) -> DataFrame:
        return aggregate_rating_totals(
            ratings.dropna(subset=["movie_id", "rating"]), "movie_id"
        )


class WarehouseSnapshot(NamedTuple):
    """A consistent snapshot of the tables after one load. ``catalog`` includes movies without genres."""

    ratings: DataFrame
    catalog: DataFrame
    users: DataFrame


class Warehouse:
    """The tables updated by each load, each stored in a subfolder of the warehouse folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.current_ratings = CurrentRatingsTable(
            spark, files.join(folder, "current_ratings")
        )
        self.movie_totals = MovieTotalsTable(spark, files.join(folder, "movie_totals"))
        self.archive = MonthlyArchive(spark, files.join(folder, "archive"))
        self.catalog = CatalogTable(spark, files.join(folder, "catalog"))
        self.profiles = ProfilesTable(spark, files.join(folder, "profiles"))
        self.log = _LoadLog(spark, folder)

    def view(self) -> WarehouseSnapshot:
        """Return a snapshot as of the last load committed to all tables."""
        n_loads = len(self.log.since_creation())
        tables = (self.current_ratings, self.catalog.table, self.profiles)
        return WarehouseSnapshot(*[table.read(n_loads) for table in tables])


def create_warehouse(spark: SparkSession, data_dir: str, warehouse_folder: str) -> None:
    """Initialize the warehouse from a dataset's stored tables if it does not already exist."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_folder)
    if warehouse.log.finished():
        log.info("%s has been created before and stays as it is", warehouse_folder)
        return
    run_concurrently(
        spark,
        lambda: warehouse.current_ratings.create(dataset.ratings),
        lambda: warehouse.movie_totals.create(dataset.ratings),
        lambda: warehouse.archive.add(dataset.ratings),
        lambda: warehouse.catalog.create(dataset.movies),
        lambda: warehouse.profiles.create(dataset.users),
    )
    warehouse.log.finish(_INITIAL_LOAD_NAME)


def load_delivery(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str,
    load_id: str,
    encoding: str = "UTF-8",
) -> None:
    """Merge a batch of raw ratings, movies and users into the warehouse. Retries are idempotent."""
    warehouse = Warehouse(spark, warehouse_folder)
    load_name = f"load-{files.validate_path_segment(load_id)}"
    if load_name in warehouse.log.since_creation():
        log.warning(
            "load id %s has been used, so %s is not loaded", load_id, raw_folder
        )
        return
    rating_lines = delimited.read_lines(
        spark, get_raw_file_path(raw_folder, "ratings"), encoding
    )
    movie_lines = delimited.read_numbered_lines(
        spark, get_raw_file_path(raw_folder, "movies"), encoding
    )
    user_lines = delimited.read_numbered_lines(
        spark, get_raw_file_path(raw_folder, "users"), encoding
    )
    warehouse.log.begin(load_name)
    run_concurrently(
        spark,
        lambda: warehouse.current_ratings.merge(rating_lines, load_id),
        lambda: warehouse.movie_totals.merge(rating_lines, load_id),
        lambda: warehouse.archive.add(
            delimited.parse_lines(rating_lines, delimited.RATING_FIELDS)
        ),
        lambda: warehouse.catalog.merge(movie_lines, load_id),
        lambda: warehouse.profiles.merge(user_lines, load_id),
    )
    warehouse.log.finish(load_name)
