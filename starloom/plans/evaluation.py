"""Evaluation queries for the saved models."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.ratings import is_valid
from starloom.jobs.model_store import ModelStore
from starloom.jobs.promotion import select_best_run
from starloom.operators import evaluation, list_quality, segments
from starloom.operators.merging import upsert_records
from starloom.operators.splitting import get_canonical_split
from starloom.plans.common import CANDIDATE_RUN_ID, SERVING_RUN_ID, load_serving_model
from starloom.sources.dataset import Dataset
from starloom.sources.delimited import (
    MOVIE_FIELDS,
    RATING_FIELDS,
    USER_FIELDS,
    parse_lines,
)
from starloom.sources.scratch import create_scratch_dir


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's prediction for each validation rating it can score."""
    split = get_canonical_split(Dataset(spark, data_dir).ratings)
    return load_serving_model(spark, data_dir).predict(split.validation)


def select_best_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved runs on the current validation set, log the metrics and promote the best."""
    split = get_canonical_split(Dataset(spark, data_dir).ratings)
    output_store = ModelStore(spark, create_scratch_dir(spark, "models"))
    return select_best_run(ModelStore(spark, data_dir), split.validation, output_store)


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of the global, movie and user mean baselines, which any model should beat."""
    return evaluation.baseline_errors(
        get_canonical_split(Dataset(spark, data_dir).ratings)
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the serving model's error by rating value, genre, gender and age."""
    dataset = Dataset(spark, data_dir)
    validation = get_canonical_split(dataset.ratings.where(is_valid())).validation
    model = load_serving_model(spark, data_dir)
    return segments.error_by_segment(model, validation, dataset.movies, dataset.users)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the incoming batch's rating, genre and demographic drift from the training data."""
    dataset = Dataset(spark, data_dir)
    incoming_ratings = parse_lines(dataset.rating_lines, RATING_FIELDS)
    movies = upsert_records(dataset.movies, dataset.movie_lines, MOVIE_FIELDS)
    users = upsert_records(dataset.users, dataset.user_lines, USER_FIELDS)
    return segments.drift_by_segment(dataset.ratings, incoming_ratings, movies, users)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each saved run's absolute error over all valid ratings."""
    store = ModelStore(spark, data_dir)
    ratings = Dataset(spark, data_dir).ratings.where(is_valid())
    return evaluation.error_quantiles(store.user_factors, store.movie_factors, ratings)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's per-user precision, recall and NDCG at 10 on held-out likes."""
    split = get_canonical_split(Dataset(spark, data_dir).ratings.where(is_valid()))
    return list_quality.compute_ranking_metrics(
        load_serving_model(spark, data_dir), split
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the serving model recommends each movie and how many users rated it."""
    return list_quality.compute_exposure(
        load_serving_model(spark, data_dir), Dataset(spark, data_dir).ratings
    )


def compare_model_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's top 10 recommendations between the serving and candidate models."""
    store = ModelStore(spark, data_dir)
    return list_quality.compare_recommendations(
        store.load(SERVING_RUN_ID), store.load(CANDIDATE_RUN_ID)
    )
