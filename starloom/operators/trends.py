"""Time series reports over valid ratings with a plausible timestamp.

The calendar reports aggregate before applying window functions, so a window partition holds one
row per day, week or month, regardless of how many ratings the movie or genre has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import to_epoch_day, to_month_start, to_week_start
from starloom.functions.numbers import coalesce_zero, safe_divide
from starloom.functions.ratings import is_valid_with_timestamp
from starloom.operators.catalog import movie_genres
from starloom.operators.ordering import top_k_per_group
from starloom.operators.skew import LookupTable
from starloom.operators.votes import aggregate_rating_totals, build_rollup_aggregates


def genre_monthly_trend(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each genre's monthly rating count, count change, mean and three-month rolling mean.

    Every month between a genre's first and last rating is included.
    """
    monthly_totals = (
        aggregate_rating_totals(
            ratings.where(is_valid_with_timestamp()),
            "movie_id",
            to_month_start("rated_at").alias("month"),
        )
        .join(movie_genres(movies), "movie_id")
        .groupBy("genre", "month")
        .agg(*build_rollup_aggregates())
    )

    # Fill gaps by exploding each rated month into itself and the empty months before the next one.
    next_month = F.lead("month").over(Window.partitionBy("genre").orderBy("month"))
    month_span = F.coalesce(F.months_between(next_month, "month").cast("int"), F.lit(1))
    has_ratings = F.col("offset") == 0
    gap_filled_totals = (
        monthly_totals.withColumn("span", month_span)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "genre",
            F.add_months("month", "offset").alias("month_start"),
            F.when(has_ratings, F.col("n_ratings")).otherwise(0).alias("n_ratings"),
            F.when(has_ratings, F.col("rating_sum")).otherwise(0).alias("rating_sum"),
        )
    )

    genre_window = Window.partitionBy("genre").orderBy("month_start")
    rolling_window = genre_window.rowsBetween(-2, 0)
    return gap_filled_totals.select(
        "genre",
        "month_start",
        "n_ratings",
        (F.col("n_ratings") - F.lag("n_ratings").over(genre_window)).alias("n_change"),
        safe_divide("rating_sum", "n_ratings").alias("mean_rating"),
        safe_divide(
            F.sum("rating_sum").over(rolling_window),
            F.sum("n_ratings").over(rolling_window),
        ).alias("mean_3_months"),
    )


def trending_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` movies by week-over-week increase in distinct raters."""
    weekly_counts = (
        ratings.where(is_valid_with_timestamp())
        .groupBy("movie_id", to_week_start("rated_at").alias("week_start"))
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    movie_window = Window.partitionBy("movie_id").orderBy(F.unix_date("week_start"))
    previous_week_window = movie_window.rangeBetween(-7, -7)
    weekly_gains = (
        weekly_counts.withColumn(
            "previous_users", coalesce_zero(F.sum("n_users").over(previous_week_window))
        )
        .withColumn("gain", F.col("n_users") - F.col("previous_users"))
        .where(F.col("gain") > 0)
    )
    return top_k_per_group(
        weekly_gains, ["week_start"], [F.desc("gain"), "movie_id"], k
    ).select("week_start", "place", "movie_id", "n_users", "previous_users", "gain")


def rating_bursts(
    ratings: DataFrame, prior_days: int = 28, factor: int = 5, min_ratings: int = 10
) -> DataFrame:
    """Find days when a movie's rating count is at least ``factor`` times its trailing daily average.

    Bursts are detected from additive totals, so the expensive distinct count of raters only runs
    on burst days.
    """
    dated_ratings = ratings.where(is_valid_with_timestamp()).withColumn(
        "day", to_epoch_day("rated_at")
    )
    trailing_window = (
        Window.partitionBy("movie_id").orderBy("day").rangeBetween(-prior_days, -1)
    )
    daily_count = F.col("n_ratings")
    prior_count = F.col("prior_ratings")
    bursts = LookupTable(
        aggregate_rating_totals(dated_ratings, "movie_id", "day")
        .withColumn(
            "prior_ratings", coalesce_zero(F.sum("n_ratings").over(trailing_window))
        )
        .withColumn("prior_sum", F.sum("rating_sum").over(trailing_window))
        .where(
            (daily_count >= min_ratings)
            & (prior_days * daily_count >= factor * prior_count)
        ),
        "movie_id",
        "day",
    )
    return (
        bursts.join(dated_ratings)
        .groupBy(*bursts.table.columns)
        .agg(F.count_distinct("user_id").alias("n_users"))
        .select(
            "movie_id",
            F.date_from_unix_date("day").alias("rating_day"),
            "n_ratings",
            "n_users",
            safe_divide("rating_sum", "n_ratings").alias("mean_rating"),
            "prior_ratings",
            safe_divide("prior_sum", "prior_ratings").alias("prior_mean"),
        )
    )
