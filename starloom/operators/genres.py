"""Genre-level reports. Each valid rating counts once toward every genre of its movie.

Genres are few and each has many rows, so rows are always pre-aggregated before a shuffle by genre.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import to_month_start
from starloom.functions.numbers import coalesce_zero, safe_divide, sum_or_zero
from starloom.functions.ratings import is_valid_with_timestamp, is_valid
from starloom.operators.catalog import (
    get_genre_lists,
    movie_genres,
    get_movie_titles,
    get_user_profiles,
)
from starloom.operators.ordering import top_k_per_group
from starloom.operators.skew import LookupTable, join_lookup
from starloom.operators.votes import (
    current_votes,
    aggregate_rating_totals,
    build_rollup_aggregates,
)
from starloom.sources.scratch import stage_measured

# Grouping sets: each demographic breakdown and the profile columns it groups by.
BREAKDOWNS = {
    "total": (),
    "gender": ("gender",),
    "age": ("age",),
    "gender_age": ("gender", "age"),
    "occupation": ("occupation",),
}
_DEMOGRAPHIC_COLUMNS = ("gender", "age", "occupation")


def compute_genre_volume(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count movies, ratings and distinct users per genre, with means over ratings and movies."""
    genres = LookupTable(movie_genres(movies), "movie_id")
    valid_ratings = ratings.where(is_valid())
    per_genre = (
        genres.table.join(
            aggregate_rating_totals(valid_ratings, "movie_id"), "movie_id", "left"
        )
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_movies"),
            F.count("n_ratings").alias("n_rated_movies"),
            *build_rollup_aggregates(),
            F.avg(safe_divide("rating_sum", "n_ratings")).alias("mean_of_movies"),
        )
    )
    user_counts = (
        genres.join(valid_ratings.select("movie_id", "user_id"))
        .groupBy("genre")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    return per_genre.join(user_counts, "genre", "left").select(
        "genre",
        "n_movies",
        "n_rated_movies",
        coalesce_zero("n_ratings").alias("n_ratings"),
        coalesce_zero("n_users").alias("n_users"),
        safe_divide("rating_sum", "n_ratings").alias("mean_rating"),
        "mean_of_movies",
    )


def get_top_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, k: int = 10, min_users: int = 20
) -> DataFrame:
    """Return the top ``k`` movies per genre by mean rating, counting one rating per user.

    Movies rated by fewer than ``min_users`` users are excluded.
    """
    candidates = (
        current_votes(ratings)
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_users"), F.avg("rating").alias("mean_rating"))
        .where(F.col("n_users") >= min_users)
        .join(get_movie_titles(movies), "movie_id")
        .join(movie_genres(movies), "movie_id")
    )
    order_by = [F.desc("mean_rating"), F.desc("n_users"), "movie_id"]
    return top_k_per_group(candidates, ["genre"], order_by, k).select(
        "genre", "place", "movie_id", "title", "n_users", "mean_rating"
    )


def compute_user_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the movie count, mean rating, share and lift for each user and genre.

    ``share`` is the fraction of the user's ratings in the genre, and ``lift`` is its ratio to the
    same fraction across all users. Ratings of movies without genres are excluded.
    """
    # Append a null genre to every movie so the same aggregation also yields per-user totals.
    genres = (
        get_genre_lists(movies)
        .where(F.size("genre_list") > 0)
        .select(
            "movie_id",
            F.explode(F.array_append("genre_list", F.lit(None))).alias("genre"),
        )
    )
    genre_ratings = join_lookup(
        current_votes(ratings).drop("rated_at"), genres, "movie_id"
    )
    is_user_total = F.isnull("genre")
    totals, metrics = stage_measured(
        aggregate_rating_totals(genre_ratings, "user_id", "genre"),
        n_votes=sum_or_zero(F.when(is_user_total, F.col("n_ratings"))),
    )
    user_genre_totals = totals.where(~is_user_total)
    user_totals = totals.where(is_user_total).select(
        "user_id", F.col("n_ratings").alias("user_votes")
    )
    genre_shares = user_genre_totals.groupBy("genre").agg(
        safe_divide(F.sum("n_ratings"), F.lit(metrics["n_votes"])).alias("genre_share")
    )
    share = safe_divide("n_ratings", "user_votes")
    return join_lookup(
        user_genre_totals.join(user_totals, "user_id"), genre_shares, "genre"
    ).select(
        "user_id",
        "genre",
        F.col("n_ratings").alias("n_movies"),
        safe_divide("rating_sum", "n_ratings").alias("mean_rating"),
        share.alias("share"),
        safe_divide(share, "genre_share").alias("lift"),
    )


def aggregate_genres_by_demographics(
    movies: DataFrame, ratings: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the rating count, distinct users and mean rating per genre for all ``BREAKDOWNS``.

    Each user has one profile, so distinct counts are additive after aggregating by genre and user.
    The breakdowns are then expanded from a table whose size is independent of the number of users.
    """
    valid_ratings = ratings.where(is_valid()).drop("rated_at")
    per_user = aggregate_rating_totals(
        join_lookup(valid_ratings, movie_genres(movies), "movie_id"), "genre", "user_id"
    )
    per_profile = (
        per_user.join(get_user_profiles(users), "user_id", "left")
        .groupBy("genre", *_DEMOGRAPHIC_COLUMNS)
        .agg(F.count("*").alias("n_users"), *build_rollup_aggregates())
    )
    grouping_sets = [
        F.struct(
            F.lit(breakdown).alias("breakdown"),
            *[
                F.when(F.lit(name in group_cols), F.col(name)).alias(name)
                for name in _DEMOGRAPHIC_COLUMNS
            ],
        )
        for breakdown, group_cols in BREAKDOWNS.items()
    ]
    measure_cols = ["n_users", "n_ratings", "rating_sum"]
    return (
        per_profile.select("genre", F.inline(F.array(*grouping_sets)), *measure_cols)
        .groupBy("genre", "breakdown", *_DEMOGRAPHIC_COLUMNS)
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("n_users").alias("n_users"),
            safe_divide(F.sum("rating_sum"), F.sum("n_ratings")).alias("mean_rating"),
        )
    )


def estimate_genre_audience(
    movies: DataFrame, ratings: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct users per genre by month ('YYYY-MM'), by year and overall ('all').

    HyperLogLog sketches are built once per month and merged for longer periods. With the default
    of 2**14 registers the standard error is about 0.8%.
    """
    valid_ratings = ratings.where(is_valid_with_timestamp()).withColumn(
        "month", to_month_start("rated_at")
    )
    monthly_sketches = (
        join_lookup(valid_ratings, movie_genres(movies), "movie_id")
        .groupBy("genre", "month")
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", sketch_bits).alias("audience"),
        )
    )
    date_str = F.col("month").cast("string")
    periods = F.array(
        date_str.substr(1, len("YYYY-MM")),
        date_str.substr(1, len("YYYY")),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("genre", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("approx_users"),
        )
    )
