"""Model decay backtesting: train up to historical cutoffs and evaluate on later ratings."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.functions.numbers import rmse
from starloom.functions.ratings import is_valid_with_timestamp
from starloom.jobs.model_store import ModelStore, generate_run_id
from starloom.operators.als import AlsParams, TrainingSet
from starloom.operators.ordering import exact_quantile
from starloom.sources import files
from starloom.sources.tables import publish

DEFAULT_TRAIN_FRACTIONS = (Fraction(1, 4), Fraction(2, 4), Fraction(3, 4))


def backtest_model_decay(
    ratings: DataFrame,
    store: ModelStore,
    train_fractions: Sequence[Fraction] = DEFAULT_TRAIN_FRACTIONS,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Train models on expanding time windows and evaluate each on every later period.

    ``train_fractions`` are the ascending timestamp quantiles used as training cutoffs. Models are
    saved in ``store``, and the returned metrics are written to its ``backtests`` folder. They
    include each model's ``run_id``, its ``trained_until`` cutoff, its ``rmse``, and the RMSE of a
    baseline that predicts the training mean.
    """
    spark = ratings.sparkSession
    valid_df = ratings.where(is_valid_with_timestamp())
    backtest_id = generate_run_id("aging")
    cutoff_timestamps = map_concurrently(
        spark, partial(exact_quantile, valid_df, "rated_at"), train_fractions
    )
    cutoffs = [F.lit(timestamp).cast("bigint") for timestamp in cutoff_timestamps]
    period = sum(
        ((F.col("rated_at") > cutoff).cast("int") for cutoff in cutoffs), F.lit(1)
    )

    def train_and_evaluate(model_no: int) -> DataFrame:
        run_id = f"{backtest_id}-{model_no}"
        cutoff = cutoffs[model_no - 1]
        train_df = valid_df.where(F.col("rated_at") <= cutoff)
        n_train, train_mean = train_df.agg(F.count("*"), F.avg("rating")).first()
        model = store.save(TrainingSet(train_df).fit(params), run_id)
        store.describe(
            run_id, trained_until=cutoff_timestamps[model_no - 1], n_train=n_train
        )
        scored_df = model.score(
            valid_df.where(F.col("rated_at") > cutoff), keep_unknown=True
        )
        baseline = F.when(F.isnotnull("score"), F.lit(train_mean).cast("double"))
        with_period_df = scored_df.withColumns(
            {"model_no": F.lit(model_no), "period": period}
        )
        return with_period_df.groupBy("model_no", "period").agg(
            cutoff.alias("trained_until"),
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.count("*").alias("n_ratings"),
            F.count("score").alias("n_scored"),
            rmse(F.col("score") - F.col("rating")).alias("rmse"),
            rmse(baseline - F.col("rating")).alias("baseline_rmse"),
            F.lit(run_id).alias("run_id"),
        )

    metrics_df = reduce(
        DataFrame.union,
        map_concurrently(spark, train_and_evaluate, range(1, len(train_fractions) + 1)),
    )
    return publish(
        metrics_df, files.join(store.folder, "backtests", backtest_id), "parquet"
    )
