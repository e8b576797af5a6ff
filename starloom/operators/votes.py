"""Deduplicate and aggregate ratings to one row per user-movie pair or per movie."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.ratings import STAR_VALUES, has_ids, is_like, is_valid
from starloom.operators.skew import aggregate_high_cardinality

USER_MOVIE_KEY = ["user_id", "movie_id"]


def current_votes(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking ties by the higher rating.

    Null timestamps are treated as oldest. ``extra_aggs`` are additional aggregates to compute
    for each pair.
    """
    # The max timestamp per star value is a primitive, so Spark can use hash aggregation. Taking
    # the max of a (timestamp, rating) struct would force a sort on both sides of the shuffle.
    latest_ts_by_stars = {
        stars: F.expr(f"max(if(rating = {stars}, rated_at, null))")
        for stars in STAR_VALUES
    }
    latest_ts = F.greatest(*latest_ts_by_stars.values())
    rating_candidates = [
        F.when(latest_ts_by_stars[stars] == latest_ts, stars)
        for stars in reversed(STAR_VALUES)
    ]
    latest_rating = F.coalesce(*rating_candidates, F.max("rating"))
    latest_aggs = latest_rating.alias("rating"), latest_ts.alias("rated_at")
    return aggregate_high_cardinality(
        ratings.where(is_valid()), USER_MOVIE_KEY, *latest_aggs, *extra_aggs
    )


def supersedes(
    new_ts_col: str, new_rating_col: str, old_ts_col: str, old_rating_col: str
) -> Column:
    """Check whether a new rating replaces an existing one under the ``current_votes`` ordering."""

    def build_sort_key(*columns: str) -> Column:
        return F.struct(*[F.col(name).alias(f"_{i}") for i, name in enumerate(columns)])

    return build_sort_key(new_ts_col, new_rating_col) > build_sort_key(
        old_ts_col, old_rating_col
    )


def get_seen_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs, regardless of rating value."""
    return aggregate_high_cardinality(ratings.where(has_ids()), USER_MOVIE_KEY)


def liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs with at least one four- or five-star rating."""
    return aggregate_high_cardinality(ratings.where(is_like()), USER_MOVIE_KEY)


def get_viewing_history(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs with a ``liked`` flag."""
    is_liked = F.count_if(is_like()) > 0
    return aggregate_high_cardinality(
        ratings.where(has_ids()), USER_MOVIE_KEY, is_liked.alias("liked")
    )


def aggregate_rating_totals(ratings: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per group. Unlike means, these can be rolled up."""
    return ratings.groupBy(*group_cols).agg(
        F.count("rating").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def build_rollup_aggregates() -> list[Column]:
    """Build the aggregates that roll ``aggregate_rating_totals`` output up to a coarser grain."""
    return [
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    ]
