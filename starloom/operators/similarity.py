"""Nearest-neighbor search over the vectors of a factor model."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import hash_fraction
from starloom.functions.vectors import is_nonzero_vector, norm
from starloom.operators.factors import get_vector_length
from starloom.operators.matching import find_top_k_matches
from starloom.operators.ordering import top_k_per_group
from starloom.operators.recommend import LIST_LENGTH
from starloom.sources.scratch import checkpoint, checkpoint_measured

# Multiplier applied to the probe count when retrying users with too few neighbors.
_SEARCH_EXPANSION_FACTOR = 4


def similar_movies(movie_vectors: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the exact cosine top ``k`` as ``movie_id, place, similar_movie_id, similarity``."""
    candidates = movie_vectors.withColumnRenamed("movie_id", "similar_movie_id")
    neighbors = find_top_k_matches(
        movie_vectors,
        candidates,
        k,
        query="movie_id",
        item="similar_movie_id",
        cosine=True,
        skip_own_id=True,
    )
    return neighbors.withColumnRenamed("score", "similarity")


def similar_users(
    user_vectors: DataFrame,
    k: int = LIST_LENGTH,
    cell_size: int = 128,
    probes: int = 12,
) -> DataFrame:
    """Return the approximate cosine top ``k`` as ``user_id, place, similar_user_id, similarity``.

    Uses a two-level inverted file (IVF) index. About one in ``cell_size`` users is sampled as a
    pivot. Each user is indexed in the cell of their nearest pivot and searches the cells of their
    ``probes`` nearest pivots. Those pivots are found the same way through a few top-level pivots,
    so the cost per user grows with the square root of the user count. More probes improve recall;
    users with too few neighbors are retried with more probes.
    """
    sample_key = F.when(F.col("copy") == 1, hash_fraction("user_id"))
    users, metrics = checkpoint_measured(
        _with_duplicate_rank(user_vectors, k + 1),
        n=F.count("*"),
        least_lot=F.min(sample_key),
    )
    n_pending = metrics["n"]
    n_neighbors = min(k, metrics["n"] - 1)
    top_level_fraction = min(
        1 / cell_size, math.sqrt(probes / cell_size / max(1, n_pending))
    )

    pivot_levels, queries = [], users
    for fraction in (top_level_fraction, 1 / cell_size):
        pivot_levels.append(
            _get_indexed_users(queries).where(
                sample_key <= max(fraction, metrics["least_lot"] or 0)
            )
        )
        queries = _assign_probe_cells(users, queries, pivot_levels[-1], probes)
    indexed_users = _get_indexed_users(queries)
    pending_users = users
    results = []

    while True:
        neighbors, metrics = checkpoint_measured(
            _find_nearest_neighbors(queries, indexed_users, k), n=F.count("*")
        )
        if metrics["n"] == n_neighbors * n_pending:
            return reduce(DataFrame.unionByName, results, neighbors)
        completed_users = neighbors.where(F.col("place") == n_neighbors).select(
            "user_id"
        )
        results.append(neighbors.join(completed_users, "user_id", "left_semi"))
        queries = pending_users = checkpoint(
            pending_users.join(completed_users, "user_id", "left_anti")
        )
        n_pending = pending_users.count()
        probes = _SEARCH_EXPANSION_FACTOR * probes
        for pivots in pivot_levels:
            queries = _assign_probe_cells(pending_users, queries, pivots, probes)


def _assign_probe_cells(
    users: DataFrame, queries: DataFrame, pivots: DataFrame, probes: int
) -> DataFrame:
    """Return one row per user and ``cell`` to probe, from the pivots nearest to ``queries``."""
    cells = _find_nearest_neighbors(queries, pivots, probes, skip_own_id=False).select(
        "user_id", F.col("similar_user_id").alias("cell"), F.col("place").alias("probe")
    )
    return checkpoint(users.join(cells, "user_id"))


def _with_duplicate_rank(user_vectors: DataFrame, max_duplicates: int) -> DataFrame:
    """Drop zero vectors and rank up to ``max_duplicates`` vectors per direction in ``copy``.

    Further duplicates get a null rank. They cannot be closer to any query, so they are used as
    queries but not indexed. This keeps many identical vectors from creating one oversized cell.
    """
    nonzero_vectors = user_vectors.where(is_nonzero_vector("features"))
    with_norm = nonzero_vectors.withColumn(
        "norm", norm("features", get_vector_length(user_vectors))
    )
    unit_vector = F.transform(
        "features", lambda value: (value / F.col("norm")).cast("float")
    )
    directions = with_norm.select("user_id", F.xxhash64(unit_vector).alias("direction"))
    ranked = top_k_per_group(
        directions, ["direction"], ["user_id"], max_duplicates, "copy"
    )
    return nonzero_vectors.join(ranked.drop("direction"), "user_id", "left")


def _get_indexed_users(queries: DataFrame) -> DataFrame:
    """Return the users eligible as neighbors, each in their nearest cell if cells are assigned."""
    eligible = queries.where(F.isnotnull("copy"))
    return (
        eligible.where(F.col("probe") == 1) if "probe" in queries.columns else eligible
    )


def _find_nearest_neighbors(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return each query's ``k`` nearest candidates in its probed cells, or overall if no cells."""
    per_cell = find_top_k_matches(
        queries,
        candidates.withColumnRenamed("user_id", "similar_user_id"),
        k,
        query="user_id",
        item="similar_user_id",
        within=["cell"] if "cell" in queries.columns else [],
        cosine=True,
        skip_own_id=skip_own_id,
    )
    return top_k_per_group(
        per_cell, ["user_id"], [F.desc("score"), "similar_user_id"], k
    ).select("user_id", "place", "similar_user_id", F.col("score").alias("similarity"))
