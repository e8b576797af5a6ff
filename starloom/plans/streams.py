"""Queries that replay the dataset through streaming jobs in micro-batches, with a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.common import load_serving_model
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import create_scratch_dir
from starloom.streaming.ingest import RatingIngest
from starloom.streaming.job import StreamJob
from starloom.streaming.online_factors import OnlineFactorUpdater
from starloom.streaming.recommendations import RecommendationRefresher
from starloom.streaming.replay import replay
from starloom.streaming.sessions import RatingSessions
from starloom.streaming.totals import GenreDaily, ModelError, MovieAverages
from starloom.streaming.votes import LatestRatings


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw ratings as they arrive, deduplicating redelivered records."""
    return _replay_lines(RatingIngest(spark, _folder(spark)), data_dir)


def stream_movie_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean rating of each catalog movie, joined with its title."""
    job = MovieAverages(spark, _folder(spark), Dataset(spark, data_dir).movies)
    return _replay_ratings(job, data_dir)


def stream_genre_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rating count and mean per genre, counting those over a day late separately."""
    job = GenreDaily(spark, _folder(spark), Dataset(spark, data_dir).movies)
    return _replay_lines(job, data_dir)


def stream_current_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per movie, counting only each user's latest rating."""
    return _replay_ratings(LatestRatings(spark, _folder(spark)), data_dir)


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings with a 30-minute inactivity gap."""
    return _replay_ratings(RatingSessions(spark, _folder(spark)), data_dir)


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the serving model's daily RMSE on incoming ratings and count those it cannot score."""
    job = ModelError(spark, _folder(spark), load_serving_model(spark, data_dir))
    return _replay_lines(job, data_dir)


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a user's top ten recommendations whenever one of their ratings arrives."""
    model = load_serving_model(spark, data_dir)
    ratings = Dataset(spark, data_dir).ratings
    return _replay_lines(
        RecommendationRefresher(spark, _folder(spark), model, ratings), data_dir
    )


def stream_online_factor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the serving model's factors from incoming ratings and return them with their drift."""
    job = OnlineFactorUpdater(
        spark, _folder(spark), load_serving_model(spark, data_dir)
    )
    return _replay_lines(job, data_dir)


def _folder(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "stream")


def _replay_lines(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, Dataset(job.spark, data_dir).rating_lines, "received_at")


def _replay_ratings(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay stored ratings by row index: they lack ``received_at``, but files keep arrival order."""
    ratings = Dataset(job.spark, data_dir).ratings
    return replay(
        job, ratings.withColumn("arrival", F.col("_metadata.row_index")), "arrival"
    )
