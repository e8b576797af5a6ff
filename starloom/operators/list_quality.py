"""Ranking quality, exposure concentration and stability metrics for recommendation lists."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import safe_divide, sum_or_zero
from starloom.operators.factors import FactorModel
from starloom.operators.ordering import with_prefix_sums
from starloom.operators.recommend import LIST_LENGTH, nest_recommendations, recommend
from starloom.operators.splitting import Split
from starloom.operators.votes import USER_MOVIE_KEY, liked_pairs, get_seen_pairs
from starloom.sources.scratch import checkpoint_measured, stage


def compute_ranking_metrics(
    model: FactorModel, split: Split, k: int = LIST_LENGTH
) -> DataFrame:
    """Evaluate each user's top ``k`` against movies liked in validation and unseen in training."""
    train_pairs = stage(get_seen_pairs(split.train))
    relevant = stage(
        liked_pairs(split.validation).join(train_pairs, USER_MOVIE_KEY, "left_anti")
    )
    recommendations = recommend(model.for_users(relevant), k, train_pairs)
    return compute_list_metrics(recommendations, relevant, k).join(
        model.users, "user_id", "left_semi"
    )


def compute_list_metrics(
    recommendations: DataFrame, relevant: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for each user with a ``relevant`` pair."""
    ideal_dcgs = list(
        itertools.accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    )
    ideal_dcg = F.element_at(
        F.lit(ideal_dcgs), F.least("n_relevant", F.lit(k)).cast("int")
    )
    return (
        relevant.join(
            recommendations.where(F.col("place") <= k), USER_MOVIE_KEY, "left"
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_relevant"),
            F.count("place").alias("hits"),
            sum_or_zero(1 / F.log2(F.col("place") + 1)).alias("gain"),
        )
        .select(
            "user_id",
            "n_relevant",
            "hits",
            (F.col("hits") / k).alias(f"precision_at_{k}"),
            safe_divide("hits", "n_relevant").alias(f"recall_at_{k}"),
            safe_divide("gain", ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def compute_exposure(
    model: FactorModel, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Count list appearances, first-place rankings and raters for every movie in the model.

    ``cumulative_share`` is the fraction of all recommendation slots taken by this movie and those
    with more exposure, which shows how concentrated the recommendations are.
    """
    exposure_counts = (
        recommend(model, k)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_lists"),
            F.count_if(F.col("place") == 1).alias("n_first"),
        )
    )
    rater_counts = ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("n_raters")
    )
    counts, metrics = checkpoint_measured(
        model.movies.select("movie_id")
        .join(exposure_counts, "movie_id", "left")
        .join(rater_counts, "movie_id", "left")
        .fillna({"n_lists": 0, "n_first": 0, "n_raters": 0}),
        places=sum_or_zero("n_lists"),
    )
    ranked = with_prefix_sums(
        counts, [], [F.desc("n_lists"), "movie_id"], ahead=F.col("n_lists")
    )
    share = safe_divide(F.col("ahead") + F.col("n_lists"), F.lit(metrics["places"]))
    return ranked.select(*counts.columns, share.alias("cumulative_share"))


def compare_recommendations(
    old_model: FactorModel, new_model: FactorModel, k: int = LIST_LENGTH
) -> DataFrame:
    """Diff the top ``k`` recommendations of two models for each user present in both."""

    def get_recommended_ids(model: FactorModel, alias: str) -> DataFrame:
        nested = nest_recommendations(recommend(model, k))
        return nested.select("user_id", F.col("recommendations.movie_id").alias(alias))

    return (
        get_recommended_ids(old_model, "old")
        .join(get_recommended_ids(new_model, "new"), "user_id")
        .select(
            "user_id",
            F.size(F.array_intersect("old", "new")).alias("n_shared"),
            (F.get("old", 0) == F.get("new", 0)).alias("same_first"),
            F.array_except("new", "old").alias("added"),
            F.array_except("old", "new").alias("dropped"),
        )
    )
