"""Upserts of incoming records into stored tables. ``outcome`` holds each row's merge result."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.catalog import clean_movies, get_distinct_ids
from starloom.operators.skew import LookupTable, join_lookup
from starloom.sources.delimited import Field, with_parsed_fields


def mark_unchanged(df: DataFrame) -> DataFrame:
    """Set ``outcome`` to ``kept``, marking the rows as unaffected by a merge."""
    return df.withColumn("outcome", F.lit("kept"))


def parse_latest_records(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse lines into typed records and keep the last one per id. The id is the first field."""
    key, *value_cols = [field.name for field in fields]
    return (
        with_parsed_fields(lines, fields)
        .where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.max_by(F.struct(*value_cols), "line_id").alias("record"))
        .select(key, "record.*")
    )


def upsert_records(
    existing: DataFrame, lines: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Upsert users or movies, replacing each id's existing rows with its latest incoming record."""
    incoming = parse_latest_records(lines, fields)
    key = fields[0].name
    return join_lookup(
        existing, incoming.select(key), key, how="left_anti"
    ).unionByName(incoming)


def merge_catalog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace all genre rows of each incoming movie. ``incoming`` has one raw row per id.

    ``existing`` and the result are cleaned catalogs in which a movie without genres keeps one row,
    so that it is still recognized when a later batch adds its genres.
    """
    existing_ids = get_distinct_ids(existing, "movie_id").withColumn(
        "outcome", F.lit("replaced")
    )
    upserts = clean_movies(incoming, keep_missing=True).join(
        existing_ids, "movie_id", "left"
    )
    unchanged = join_lookup(
        existing, incoming.select("movie_id"), "movie_id", how="left_anti"
    )
    return mark_unchanged(unchanged).unionByName(
        upserts.fillna({"outcome": "inserted"})
    )


def merge_profiles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert profiles, replacing all rows of each incoming user. ``incoming`` has one row per id."""
    incoming_lookup = LookupTable(incoming, "user_id")
    new_names = {name: f"new_{name}" for name in incoming.columns if name != "user_id"}
    is_unchanged = reduce(
        operator.and_, [F.equal_null(old, new) for old, new in new_names.items()]
    )
    outcomes = (
        incoming_lookup.join(existing, **new_names)
        .groupBy("user_id")
        .agg(
            F.when(F.bool_and(is_unchanged), "unchanged")
            .otherwise("updated")
            .alias("outcome")
        )
    )
    upserts = incoming_lookup.table.join(outcomes, "user_id", "left").fillna(
        {"outcome": "inserted"}
    )
    return mark_unchanged(incoming_lookup.join(existing, "left_anti")).unionByName(
        upserts
    )
