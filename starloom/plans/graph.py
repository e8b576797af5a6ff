"""Queries on the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import components, graph
from starloom.sources.dataset import Dataset


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the latest ratings: at least 20 movies per user and 5 users per movie."""
    return graph.find_k_core(Dataset(spark, data_dir).ratings)


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's and each user's bias relative to the global mean rating."""
    return graph.fit_bias_baseline(Dataset(spark, data_dir).ratings)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user and movie with its connected component.

    A model has no training signal for pairs that span different components.
    """
    return components.find_connected_components(Dataset(spark, data_dir).ratings)


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies for cold-start users by personalized PageRank on likes, seeded per age group."""
    dataset = Dataset(spark, data_dir)
    return graph.compute_personalized_pagerank(dataset.ratings, dataset.users)
