"""Jobs that generate and publish recommendations from a saved model.

``run_id`` defaults to the most recently promoted run. Movies that a user has already rated are
excluded only if ``seen_ratings_path`` is given. A run with no movie factors is rejected unless
``allow_empty`` is set, so that a mistyped ID cannot wipe out the published recommendations.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.model_store import ModelStore
from starloom.operators.factors import FactorModel
from starloom.operators.recommend import (
    LIST_LENGTH,
    nest_recommendations,
    recommend,
    join_movie_titles,
)
from starloom.sources.tables import publish, read_input


def recommend_movies(
    spark: SparkSession,
    model_folder: str,
    users_path: str,
    movies_path: str,
    output_path: str,
    run_id: str | None = None,
    list_length: int = LIST_LENGTH,
    seen_ratings_path: str | None = None,
    fan_out: bool = False,
    file_format: str = "csv",
    header: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Write the top movies, with titles, for each input user known to the model.

    With ``fan_out``, each recommendation is written once per matching row in the cleaned catalog,
    i.e. once per genre.
    """
    model = _load_model(ModelStore(spark, model_folder), run_id, allow_empty)
    catalog_df = read_input(spark, movies_path, "movie_id bigint, title string")
    recs_df = _build_recommendations(
        spark, model, users_path, list_length, seen_ratings_path
    )
    return publish(
        join_movie_titles(recs_df, catalog_df, fan_out),
        output_path,
        file_format,
        header,
    )


def publish_lists(
    spark: SparkSession,
    model_folder: str,
    users_path: str,
    output_path: str,
    run_id: str | None = None,
    list_length: int = LIST_LENGTH,
    seen_ratings_path: str | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Write one row per input user with a ranked array of recommendations, for serving."""
    model = _load_model(ModelStore(spark, model_folder), run_id, allow_empty)
    recs_df = _build_recommendations(
        spark, model, users_path, list_length, seen_ratings_path
    )
    return publish(nest_recommendations(recs_df), output_path, "parquet")


def _load_model(
    store: ModelStore, run_id: str | None, allow_empty: bool
) -> FactorModel:
    run_id = run_id or store.best_run_id()
    model = store.load(run_id)
    if not allow_empty and model.movies.isEmpty():
        raise LookupError(f"{store.folder} holds no movie vectors of run {run_id!r}")
    return model


def _build_recommendations(
    spark: SparkSession,
    model: FactorModel,
    users_path: str,
    list_length: int,
    seen_ratings_path: str | None,
) -> DataFrame:
    seen_df = None
    if seen_ratings_path is not None:
        seen_df = read_input(
            spark, seen_ratings_path, "user_id bigint, movie_id bigint"
        )
    users_df = read_input(spark, users_path, "user_id bigint")
    return recommend(model.for_users(users_df), list_length, seen_df)
