"""Connected components of the bipartite user-movie rating graph."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.catalog import get_distinct_ids
from starloom.operators.factors import union_by_kind
from starloom.operators.skew import LookupTable, join_lookup
from starloom.operators.votes import get_seen_pairs
from starloom.sources.scratch import checkpoint, checkpoint_measured, stage


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return each user and movie in the graph with ``component``, ``n_users`` and ``n_movies``.

    A component is identified by its smallest user id. Each user is first contracted into one of
    their movies, so the search runs on a movie-only graph.
    """
    seen_pairs = stage(get_seen_pairs(ratings))
    anchor_movie = _min_by_hash("movie_id", seed=0).alias("other_id")
    user_anchors = LookupTable(
        seen_pairs.groupBy("user_id").agg(anchor_movie), "user_id"
    )
    movies = get_distinct_ids(seen_pairs, "movie_id").withColumn(
        "root", F.col("movie_id")
    )
    for leader_lookup in _iter_contractions(user_anchors.join(seen_pairs)):
        movies = _replace_with_leaders(movies, "root", leader_lookup)
        if not leader_lookup.is_small:
            movies = checkpoint(movies)
    movie_roots = LookupTable(movies, "movie_id")
    users = movie_roots.join(user_anchors.table, movie_id="other_id").drop("other_id")

    nodes = union_by_kind(users, movie_roots.table)
    is_user = F.col("kind") == "user"
    component_stats = nodes.groupBy("root").agg(
        F.min(F.when(is_user, F.col("entity_id"))).alias("component"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_movies"),
    )
    return join_lookup(nodes, component_stats, "root").drop("root")


def _iter_contractions(edges: DataFrame) -> Iterator[LookupTable]:
    """Yield ``member`` to ``leader`` lookups that, applied in order, leave one node per component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the
    lowest-hash node reachable within a batch of edges. Each pass removes at least a constant
    fraction of the nodes, so even a long chain takes O(log n) passes over shrinking data.
    """
    endpoints = F.least("movie_id", "other_id"), F.greatest("movie_id", "other_id")
    for seed in itertools.count():
        non_loop_edges = (
            edges.where("movie_id != other_id")
            .select(*endpoints)
            .toDF("movie_id", "other_id")
        )
        edges, metrics = checkpoint_measured(
            non_loop_edges.distinct(), n_links=F.count("*")
        )
        if not metrics["n_links"]:
            return
        hashes = {
            f"{name}_hash": F.xxhash64(F.lit(seed), name) for name in edges.columns
        }
        local_leaders = edges.withColumns(hashes).mapInArrow(
            _select_local_leaders, "member bigint, choice bigint"
        )
        leader = _min_by_hash("choice", seed).alias("leader")
        leader_lookup = LookupTable(
            local_leaders.groupBy("member").agg(leader), "member"
        )
        yield leader_lookup
        edges = _replace_with_leaders(
            _replace_with_leaders(edges, "movie_id", leader_lookup),
            "other_id",
            leader_lookup,
        )


def _select_local_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node it is connected to within each batch of edges."""
    for batch in filter(len, batches):
        nodes, hashes = np.array(
            [column.to_numpy() for column in batch.columns]
        ).reshape(2, -1)
        _, first_indices, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        unique_nodes = nodes[first_indices]
        labels = np.arange(len(first_indices))
        while not np.array_equal(
            *(endpoint_labels := labels[endpoints].reshape(2, -1))
        ):
            np.minimum.at(
                labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0)
            )
            labels = labels[labels]
        yield pa.record_batch({"member": unique_nodes, "choice": unique_nodes[labels]})


def _min_by_hash(column: str, seed: int) -> Column:
    return F.min_by(column, F.xxhash64(F.lit(seed), column))


def _replace_with_leaders(
    df: DataFrame, column: str, leader_lookup: LookupTable
) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmatched nodes unchanged."""
    joined = leader_lookup.join(df, "left", member=column, leader="_leader")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)
