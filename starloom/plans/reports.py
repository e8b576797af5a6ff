"""Reports on movies, genres and users."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import activity, genres, movie_reports
from starloom.sources.dataset import Dataset


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalog movie with its title, release year, genres and rating stats."""
    dataset = Dataset(spark, data_dir)
    return movie_reports.build_movie_catalog(dataset.movies, dataset.ratings)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating stats per movie: distinct users, mean, stddev, median and star counts."""
    return movie_reports.compute_movie_rating_stats(Dataset(spark, data_dir).ratings)


def release_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count, rating stats and movie with the most raters per release year."""
    dataset = Dataset(spark, data_dir)
    return movie_reports.aggregate_by_release_year(dataset.movies, dataset.ratings)


def genre_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies, ratings and distinct users separately for each genre."""
    dataset = Dataset(spark, data_dir)
    return genres.compute_genre_volume(dataset.movies, dataset.ratings)


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre, counting only each user's latest rating of a movie."""
    dataset = Dataset(spark, data_dir)
    return genres.get_top_movies_per_genre(dataset.movies, dataset.ratings)


def genre_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each genre's ratings overall and by gender, age and occupation."""
    dataset = Dataset(spark, data_dir)
    return genres.aggregate_genres_by_demographics(
        dataset.movies, dataset.ratings, dataset.users
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per genre with sketches, by month, by year and for all time."""
    dataset = Dataset(spark, data_dir)
    return genres.estimate_genre_audience(dataset.movies, dataset.ratings)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, mean rating and active period."""
    dataset = Dataset(spark, data_dir)
    return activity.compute_user_activity(dataset.ratings, dataset.users)


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating, share of ratings and lift over all users, per genre."""
    dataset = Dataset(spark, data_dir)
    return genres.compute_user_genre_affinity(dataset.movies, dataset.ratings)
