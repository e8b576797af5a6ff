"""Command-line interface: one subcommand per job, plus ``query`` for the named queries.

Options are generated from each job's function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starloom.jobs import (
    adoption,
    export,
    ingest,
    loads,
    model_store,
    promotion,
    recommend,
    refresh,
    reports,
    split,
    tuning,
    workflow,
)
from starloom.plans.registry import get_named_queries
from starloom.session import build_session
from starloom.sources.tables import FILE_FORMATS, publish
from starloom.streaming import service


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
    header: bool = False,
) -> None:
    """Run a named query on a dataset folder, and write its result or show the first rows."""
    result_df = get_named_queries()[name](spark, data_dir)
    if output_path is None:
        result_df.show(truncate=False)
    else:
        publish(result_df, output_path, file_format, header)


COMMANDS: dict[str, Callable] = {
    "ingest": ingest.ingest,
    "join": reports.join,
    "movie-averages": reports.movie_averages,
    "genre-popularity": reports.genre_popularity,
    "split": split.split_ratings,
    "train": tuning.train,
    "recommend": recommend.recommend_movies,
    "run-all": workflow.run_all,
    "run-reports": workflow.run_reports,
    "ingest-strictly": ingest.ingest_strictly,
    "select-best": promotion.select_best,
    "retrain": promotion.retrain,
    "publish-lists": recommend.publish_lists,
    "import-model": model_store.import_model,
    "export-model": export.export_model,
    "adopt-cleaned": adoption.adopt_cleaned,
    "create-warehouse": loads.create_warehouse,
    "load": loads.load_delivery,
    "refresh": refresh.refresh_recommendations,
    "follow": service.follow,
    "query": run_query,
}

_OPTION_TYPES = {str: str, str | None: str, int: int, int | None: int, float: float}
_OPTION_CHOICES = {
    "name": get_named_queries(),
    "job": service.STREAM_JOBS,
    "method": split.METHODS,
    "file_format": FILE_FORMATS,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name}: {_get_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    COMMANDS[command](build_session(f"starloom {command}"), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(
        "starloom", description="Rating analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_summary(job), description=_get_description(job)
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a command-line option for a job parameter if its type is supported."""
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    if parameter.annotation is bool:
        subparser.add_argument(flag, action="store_true")
    elif parameter.annotation in _OPTION_TYPES:
        subparser.add_argument(
            flag,
            type=_OPTION_TYPES[parameter.annotation],
            required=required,
            default=parameter.default,
            choices=_OPTION_CHOICES.get(parameter.name),
            metavar="QUERY" if parameter.name == "name" else None,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )


def _get_description(func: Callable) -> str:
    return inspect.getdoc(func).replace("``", "")


def _get_summary(func: Callable) -> str:
    return _get_description(func).splitlines()[0]
