"""Model selection, promotion and incremental updates between hyperparameter searches."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import rmse
from starloom.functions.ratings import is_complete
from starloom.jobs.model_store import ModelStore, generate_run_id
from starloom.operators.als import AlsParams, fit_als
from starloom.operators.evaluation import compare_runs
from starloom.operators.factors import FactorModel
from starloom.operators.least_squares import fold_in
from starloom.operators.splitting import Split, get_canonical_split
from starloom.sources import files, schemas
from starloom.sources.scratch import checkpoint
from starloom.sources.tables import publish, read_input

log = logging.getLogger(__name__)


class PromotionResult(NamedTuple):
    """Comparison of a challenger with the serving model, on the rows that both can score."""

    n_scorable: int
    n_compared: int
    stored_rmse: float | None
    new_rmse: float | None
    promoted: bool


PROMOTION_RESULT_SCHEMA = "n_scorable bigint, n_compared bigint, stored_rmse double, new_rmse double, promoted boolean"


def select_best(
    spark: SparkSession, validation_path: str, model_folder: str
) -> DataFrame:
    """Evaluate every saved run on a validation table and promote the one with the lowest RMSE."""
    store = ModelStore(spark, model_folder)
    validation_df = read_input(spark, validation_path, schemas.RATINGS).where(
        is_complete()
    )
    return select_best_run(store, validation_df, store)


def retrain(
    spark: SparkSession,
    ratings_path: str,
    model_folder: str,
    rank: int = AlsParams.rank,
    reg_param: float = AlsParams.reg_param,
    blocks: int | None = None,
) -> PromotionResult:
    """Train a model and promote it if it beats the serving model on the canonical validation set.

    A serving model trained on a different split has seen part of that set, so data leakage biases
    the comparison in its favor.
    """
    store = ModelStore(spark, model_folder)
    split = get_canonical_split(read_input(spark, ratings_path, schemas.RATINGS))
    params = AlsParams(rank, reg_param, blocks=blocks)
    return retrain_and_promote(split, store, store.best_run_id(), store, params)


def select_best_run(
    source: ModelStore, validation_df: DataFrame, target: ModelStore
) -> DataFrame:
    """Evaluate all runs in ``source``, then log the metrics and promote the best in ``target``.

    The two stores may be the same. Returns the logged metrics with an ``is_best`` column.
    """
    metrics_df = checkpoint(
        compare_runs(source.user_factors, source.movie_factors, validation_df)
    )
    best = metrics_df.where(F.isnotnull("rmse")).orderBy("rmse", "run_id").first()
    flagged_df = metrics_df.withColumn(
        "is_best", F.col("run_id").eqNullSafe(best and best.run_id)
    )
    log_df = publish(
        flagged_df,
        files.join(target.folder, "selections", generate_run_id("log")),
        "parquet",
    )
    if best is not None:
        target.hand_on(best.run_id)
    log.info("best: %s", best)
    return log_df


def retrain_and_promote(
    split: Split,
    source: ModelStore,
    serving_run_id: str,
    target: ModelStore,
    params: AlsParams = AlsParams(),
) -> PromotionResult:
    """Train a challenger, save it in ``target`` and promote it if it beats the serving model.

    Otherwise ``target`` is pointed at the serving run. The challenger covers more users and movies,
    so RMSE is compared only on the rows that both models can score.
    """
    run_id = generate_run_id("retrain")
    challenger = target.save(fit_als(split.train, params), run_id)
    scorable_df = challenger.score(split.validation).withColumnRenamed(
        "score", "new_score"
    )
    comparison_df = source.load(serving_run_id).score(scorable_df, keep_unknown=True)
    n_scorable, n_compared, stored_rmse, new_rmse = comparison_df.agg(
        F.count("*"),
        F.count("score"),
        rmse(F.col("score") - F.col("rating")),
        rmse(F.when(F.isnotnull("score"), F.col("new_score") - F.col("rating"))),
    ).first()
    promoted = n_compared > 0 and new_rmse < stored_rmse
    result = PromotionResult(n_scorable, n_compared, stored_rmse, new_rmse, promoted)

    record = {"run_id": run_id, "serving_run_id": serving_run_id, **result._asdict()}
    record_path = files.join(target.folder, "challenges", f"{run_id}.json")
    files.write_json_record(target.spark, record_path, record)
    target.hand_on(run_id if promoted else serving_run_id)
    log.info("%s", record)
    return result


def add_new_users(
    model: FactorModel, ratings_df: DataFrame, store: ModelStore, run_id: str
) -> DataFrame:
    """Fold in new users, save the extended model as ``run_id`` and return the new factors."""
    new_df = checkpoint(fold_in(model.users, model.movie_lookup, ratings_df))
    store.save(
        FactorModel(model.users.unionByName(new_df.drop("n_ratings")), model.movies),
        run_id,
    )
    return new_df


def add_new_movies(
    model: FactorModel, ratings_df: DataFrame, store: ModelStore, run_id: str
) -> DataFrame:
    """Fold in new movies, save the extended model as ``run_id`` and return the new factors."""
    new_df = checkpoint(fold_in(model.movies, model.user_lookup, ratings_df))
    store.save(
        FactorModel(model.users, model.movies.unionByName(new_df.drop("n_ratings"))),
        run_id,
    )
    return new_df
