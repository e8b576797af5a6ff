"""Queries for user clustering, cold-start rating prediction and hybrid reranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.ratings import HOLDOUT_MODULUS
from starloom.operators.clusters import cluster_users
from starloom.operators.cold_start import ColdStartModel
from starloom.operators.reranking import blended_recommendations
from starloom.operators.splitting import Split
from starloom.operators.votes import current_votes
from starloom.plans.common import load_serving_model
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import stage


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the serving model's users into eight clusters by their latent factors."""
    return cluster_users(load_serving_model(spark, data_dir).users)


def cold_start_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out every fifth user and predict their ratings with a model trained on the rest."""
    dataset = Dataset(spark, data_dir)
    latest_ratings = stage(current_votes(dataset.ratings).drop("rated_at"))
    train, holdout = Split.where(
        latest_ratings, F.col("user_id") % HOLDOUT_MODULUS == 0
    )
    return ColdStartModel(train, dataset.users, dataset.movies).predict(holdout)


def hybrid_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per user, ranked by a blend of signals learned from likes."""
    dataset = Dataset(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    return blended_recommendations(
        model, dataset.ratings, dataset.users, dataset.movies
    )
