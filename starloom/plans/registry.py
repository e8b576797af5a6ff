"""Registry of the named queries available from the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import (
    evaluation,
    graph,
    ingest,
    loads,
    models,
    popularity,
    recommendations,
    reports,
    splits,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    loads,
    popularity,
    reports,
    trends,
    splits,
    evaluation,
    recommendations,
    graph,
    models,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
