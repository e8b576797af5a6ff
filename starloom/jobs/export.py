"""Export of saved models to the Spark MLlib ``ALSModel`` format."""

import time

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.vectors import dot, norm
from starloom.jobs.model_store import ModelStore
from starloom.operators.catalog import get_distinct_ids
from starloom.operators.factors import FactorModel, union_by_kind, get_vector_length
from starloom.operators.ordering import with_prefix_sums
from starloom.sources import files
from starloom.sources.dataset import table_path
from starloom.sources.tables import (
    read_input,
    read_parquet,
    create_local_df,
    write_parquet,
)

# MLlib's folder names for the user and item factors.
_FACTOR_FOLDERS = {"user": "userFactors", "movie": "itemFactors"}
_LEAST_ID, _GREATEST_ID = -(2**31), 2**31 - 1

_NUM_VALIDATION_PAIRS = 1000
_FLOAT_TOLERANCE = 1e-5


def export_model(
    spark: SparkSession,
    model_folder: str,
    run_id: str,
    output_folder: str,
    tables_folder: str,
) -> DataFrame:
    """Export a run as an MLlib model under ``model``, with its id mapping under ``ids.parquet``.

    MLlib requires 32-bit ids. Ids in that range are unchanged. The rest are remapped to ids unused
    by both the run and the users or movies table in ``tables_folder``, so that no entity resolves
    to another entity's factors. The export is reloaded and validated. Returns its
    ``kind, entity_id, export_id, features``.
    """
    model = ModelStore(spark, model_folder).load(run_id)
    export_path = files.join(output_folder, "model")

    def export_factors(kind: str, vectors_df: DataFrame) -> DataFrame:
        id_col = f"{kind}_id"
        mapping_path = files.join(table_path(output_folder, "ids"), f"kind={kind}")
        reserved_ids = read_input(
            spark, table_path(tables_folder, f"{kind}s"), f"{id_col} bigint"
        )
        write_parquet(
            _assign_export_ids(vectors_df.select(id_col), reserved_ids), mapping_path
        )
        mapping_df = read_parquet(
            spark, mapping_path, "entity_id bigint, export_id int"
        ).toDF(id_col, "id")
        factors_df = vectors_df.join(mapping_df, id_col).select("id", "features")
        write_parquet(factors_df, files.join(export_path, _FACTOR_FOLDERS[kind]))
        return mapping_df

    user_ids, movie_ids = run_concurrently(
        spark,
        lambda: export_factors("user", model.users),
        lambda: export_factors("movie", model.movies),
    )
    metadata = {
        "class": "org.apache.spark.ml.recommendation.ALSModel",
        "uid": run_id,
        "timestamp": int(1000 * time.time()),
        "sparkVersion": spark.version,
        "rank": get_vector_length(model.movies) or get_vector_length(model.users),
        "paramMap": {
            "userCol": "user_id",
            "itemCol": "movie_id",
            "coldStartStrategy": "drop",
        },
        "defaultParamMap": {},
    }
    files.write_json_record(
        spark, files.join(export_path, "metadata", "part-00000"), metadata
    )

    mllib_model = ALSModel.load(export_path)
    users = model.users.join(user_ids, "user_id")
    movies = model.movies.join(movie_ids, "movie_id")
    _validate_predictions(mllib_model, FactorModel(users, movies))
    exported_factors = user_ids.join(mllib_model.userFactors, "id"), movie_ids.join(
        mllib_model.itemFactors, "id"
    )
    return union_by_kind(*exported_factors).withColumnRenamed("id", "export_id")


def _assign_export_ids(ids: DataFrame, reserved_ids: DataFrame) -> DataFrame:
    """Return ``entity_id, export_id``, mapping the n-th out-of-range id to the n-th unused 32-bit id."""
    fits_int32 = F.col("entity_id").between(_LEAST_ID, _GREATEST_ID)
    ids = ids.toDF("entity_id")
    reserved_ids = reserved_ids.toDF("entity_id").where(fits_int32)
    all_ids = get_distinct_ids(ids.union(reserved_ids), "entity_id").withColumn(
        "fits", fits_int32
    )
    ranked_df = with_prefix_sums(all_ids, ["fits"], ["entity_id"], rank=F.lit(1))
    n_unused_below = F.when(fits_int32, F.col("entity_id") - _LEAST_ID - F.col("rank"))
    positioned_df = ranked_df.withColumn("place", F.coalesce(n_unused_below, "rank"))
    order_by = ["place", F.desc("fits"), "rank"]
    cumulative_df = with_prefix_sums(
        positioned_df, [], order_by, n_taken=F.col("fits").cast("int")
    )
    remapped_df = cumulative_df.where(~fits_int32).select(
        "entity_id", _LEAST_ID + F.col("place") + F.col("n_taken")
    )
    mapping_df = (
        ids.where(fits_int32)
        .withColumn("export_id", F.col("entity_id"))
        .union(remapped_df)
    )
    return mapping_df.withColumn("export_id", F.col("export_id").cast("int"))


def _validate_predictions(mllib_model: ALSModel, source_model: FactorModel) -> None:
    """Raise if the models' predictions differ beyond tolerance on a sample of user-movie pairs.

    The factors in ``source_model`` must include their exported ``id``.
    """
    users, movies = (
        factors_df.select("id", "features")
        .orderBy(F.xxhash64("id"))
        .take(_NUM_VALIDATION_PAIRS)
        for factors_df in (source_model.users, source_model.movies)
    )
    pairs = [(*user, *movie) for user, movie in zip(users, movies)]
    schema = "user_id int, u array<float>, movie_id int, m array<float>"
    scored_df = mllib_model.transform(
        create_local_df(source_model.users.sparkSession, pairs, schema)
    )
    error = F.abs(F.col("prediction") - dot("u", "m", mllib_model.rank))
    tolerance = _FLOAT_TOLERANCE * (
        1 + norm("u", mllib_model.rank) * norm("m", mllib_model.rank)
    )
    if scored_df.where(error <= tolerance).count() < len(pairs):
        raise RuntimeError("the exported model does not predict as the saved one does")
