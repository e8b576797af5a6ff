"""End-to-end pipeline of the seven batch jobs, from raw files to reports and recommendations.

ingest -+- join -+- movie-averages
        |        +- genre-popularity
        +- split -- train -- recommend
"""

from typing import NamedTuple

from pyspark.sql import SparkSession

from starloom.jobs import reports
from starloom.jobs.ingest import ingest
from starloom.jobs.recommend import recommend_movies
from starloom.jobs.split import split_ratings
from starloom.jobs.stages import Stage, run_stages
from starloom.jobs.tuning import train
from starloom.operators.recommend import LIST_LENGTH
from starloom.sources import files
from starloom.sources.dataset import table_path


class Outputs(NamedTuple):
    """Output paths for a pipeline run."""

    cleaned: str
    joined: str
    movie_averages: str
    genre_popularity: str
    train: str
    validation: str
    models: str
    recommendations: str
    receipts: str

    @classmethod
    def under(cls, folder: str) -> "Outputs":
        """Build the output paths as subfolders of ``folder``, named after the fields."""
        return cls(*[files.join(folder, name) for name in cls._fields])


def run_all(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    encoding: str = "UTF-8",
    list_length: int = LIST_LENGTH,
    fan_out: bool = False,
    resume: bool = False,
    stop_after: str | None = None,
    blocks: int | None = None,
) -> list[str]:
    """Run all seven jobs, or with ``resume`` only those that an earlier run did not complete.

    Returns the names of the jobs that ran. Resuming assumes that the raw files have not changed.
    """
    paths = Outputs.under(output_folder)
    root = Stage(
        "ingest",
        ingest,
        dict(raw_folder=raw_folder, output_folder=paths.cleaned, encoding=encoding),
        then=[
            _build_report_stages(paths),
            _build_model_stages(paths, list_length, fan_out, blocks),
        ],
    )
    return run_stages(spark, root, paths.receipts, resume, stop_after)


def run_reports(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    encoding: str = "UTF-8",
    resume: bool = False,
    stop_after: str | None = None,
) -> list[str]:
    """Run only the two report jobs and their upstream jobs. No users file is required."""
    paths = Outputs.under(output_folder)
    tables = ["ratings", "movies"]
    root = Stage(
        "ingest",
        ingest,
        dict(
            raw_folder=raw_folder,
            output_folder=paths.cleaned,
            encoding=encoding,
            names=tables,
        ),
        then=[_build_report_stages(paths)],
    )
    return run_stages(spark, root, paths.receipts, resume, stop_after)


def _build_report_stages(paths: Outputs) -> Stage:
    averages_stage = Stage(
        "movie-averages",
        reports.movie_averages,
        dict(joined_folder=paths.joined, output_path=paths.movie_averages),
    )
    popularity_stage = Stage(
        "genre-popularity",
        reports.genre_popularity,
        dict(joined_folder=paths.joined, output_path=paths.genre_popularity),
    )
    join_args = dict(cleaned_folder=paths.cleaned, output_folder=paths.joined)
    return Stage(
        "join", reports.join, join_args, then=[averages_stage, popularity_stage]
    )


def _build_model_stages(
    paths: Outputs, list_length: int, fan_out: bool, blocks: int | None
) -> Stage:
    recommend_stage = Stage(
        "recommend",
        recommend_movies,
        dict(
            model_folder=paths.models,
            users_path=table_path(paths.cleaned, "users"),
            movies_path=table_path(paths.cleaned, "movies"),
            output_path=paths.recommendations,
            list_length=list_length,
            fan_out=fan_out,
        ),
    )
    split_paths = dict(train_path=paths.train, validation_path=paths.validation)
    train_args = dict(model_folder=paths.models, blocks=blocks, **split_paths)
    train_stage = Stage(
        "train", train, train_args, then=[recommend_stage], resume_argument="search_id"
    )
    split_args = dict(ratings_path=table_path(paths.cleaned, "ratings"), **split_paths)
    return Stage("split", split_ratings, split_args, then=[train_stage])
