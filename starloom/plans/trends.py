"""Time-series reports on ratings."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import trends
from starloom.operators.as_of import averages_as_of
from starloom.sources.dataset import Dataset


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a gap-filled monthly series of rating count and mean rating for each genre."""
    dataset = Dataset(spark, data_dir)
    return trends.genre_monthly_trend(dataset.movies, dataset.ratings)


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten movies by week-over-week gain in distinct users."""
    return trends.trending_movies(Dataset(spark, data_dir).ratings)


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a movie's daily rating count that suggest review bombing or a campaign."""
    return trends.rating_bursts(Dataset(spark, data_dir).ratings)


def movie_average_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add point-in-time movie and user counts and averages to each rating, for backtesting."""
    return averages_as_of(Dataset(spark, data_dir).ratings)
