"""Queries that generate recommendations from the serving model."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.recommend import publish_lists, recommend_movies
from starloom.operators import presentation, recommend
from starloom.operators.shortlist import approx_recommend
from starloom.plans.common import (
    SERVING_RUN_ID,
    stage_cleaned_movies,
    load_serving_model,
)
from starloom.sources import files
from starloom.sources.dataset import Dataset, table_path
from starloom.sources.scratch import create_scratch_dir

# Number of candidates per user to consider for diversity reranking.
_DIVERSITY_POOL = 50


def recommend_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top ten movies for each user in ``users`` as CSV, one row per movie and genre."""
    return recommend_movies(
        spark,
        model_folder=data_dir,
        run_id=SERVING_RUN_ID,
        users_path=table_path(data_dir, "users"),
        movies_path=table_path(stage_cleaned_movies(spark, data_dir), "movies"),
        output_path=files.join(
            create_scratch_dir(spark, "recommendations"), "recommendations.csv"
        ),
        fan_out=True,
        allow_empty=True,
    )


def recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a lookup table with an array of the top ten movies for each user in ``users``."""
    return publish_lists(
        spark,
        model_folder=data_dir,
        run_id=SERVING_RUN_ID,
        users_path=table_path(data_dir, "users"),
        output_path=table_path(create_scratch_dir(spark, "recommendations"), "lists"),
        allow_empty=True,
    )


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten catalog movies that each user in ``users`` has not rated."""
    dataset = Dataset(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    return recommend.recommend_unseen(
        model, dataset.ratings, dataset.users, dataset.movies
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per user, using age-group popularity for cold-start users."""
    dataset = Dataset(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    return recommend.recommend_with_fallback(model, dataset.ratings, dataset.users)


def recommend_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unseen movies in each of a user's three most-watched genres."""
    dataset = Dataset(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    return recommend.recommend_per_genre(model, dataset.ratings, dataset.movies)


def audience_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, return the ten highest-scoring users in ``users`` who have not rated it."""
    dataset = Dataset(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    return recommend.recommend_users_for_movies(
        model.for_users(dataset.users), seen=dataset.ratings
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each of a user's top ten unseen movies with the most similar movie they liked."""
    dataset = Dataset(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    recommendations = recommend.recommend(model, seen=dataset.ratings)
    return presentation.explain(recommendations, dataset.ratings, model.movies)


def diversify_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each user's top 50 unseen movies for genre diversity and keep ten."""
    dataset = Dataset(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    candidates = recommend.recommend(model, _DIVERSITY_POOL, seen=dataset.ratings)
    return presentation.diversify(candidates, dataset.movies)


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top ten for each user in ``users`` by scoring a small candidate set."""
    model = load_serving_model(spark, data_dir)
    return approx_recommend(model.for_users(Dataset(spark, data_dir).users))
