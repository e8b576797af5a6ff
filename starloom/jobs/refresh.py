"""Incremental refresh of all users' recommendations between full training runs."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.loads import Warehouse, load_delivery
from starloom.jobs.model_store import ModelStore
from starloom.operators.least_squares import extend_model
from starloom.operators.matching import find_top_k_matches
from starloom.operators.recommend import LIST_LENGTH
from starloom.sources import files
from starloom.sources.scratch import stage
from starloom.sources.tables import publish


def refresh_recommendations(
    spark: SparkSession,
    raw_folder: str,
    warehouse_folder: str,
    load_id: str,
    model_folder: str,
    run_id: str,
    output_path: str,
    new_model_folder: str | None = None,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Load a delivery, fold new users and movies into a saved model, and publish recommendations.

    Movies that a user has already rated are excluded. The extended model is saved as
    ``RUN_ID-LOAD_ID``, by default in the same store as the base model. The job is idempotent: an
    interrupted run can be retried, and rerunning a completed one is a no-op.
    """
    output_store = ModelStore(spark, new_model_folder or model_folder)
    new_run_id = files.validate_path_segment(f"{run_id}-{load_id}")
    marker_path = files.join(output_store.folder, "refreshes", f"{new_run_id}.json")
    marker = {
        "warehouse": warehouse_folder,
        "output": output_path,
        "list_length": list_length,
    }
    if files.read_json_record(spark, marker_path) == marker:
        return spark.read.parquet(output_path)

    load_delivery(spark, raw_folder, warehouse_folder, load_id)
    tables = Warehouse(spark, warehouse_folder).view()
    votes_df = stage(tables.ratings.drop("rated_at", "outcome"))
    model = extend_model(ModelStore(spark, model_folder).load(run_id), votes_df)
    output_store.save(model, new_run_id)

    filtered_model = model.for_users(tables.users).for_movies(tables.catalog)
    options = {
        "query": "user_id",
        "item": "movie_id",
        "excluded": votes_df,
        "rounded": True,
    }
    recs_df = find_top_k_matches(
        filtered_model.users, filtered_model.movies, list_length, **options
    )
    published_df = publish(recs_df, output_path, "parquet")
    files.write_json_record(spark, marker_path, marker)
    return published_df
