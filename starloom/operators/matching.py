"""Exact top-k similarity search between two tables of vectors, by dot product or cosine.

Queries and items are hash-partitioned into blocks, and a tile pairs one block of each. A task
multiplies the two blocks of a tile and keeps only the top ``k`` items per query, so the full score
matrix is never materialized as rows. No vectors are collected or broadcast, either table may be
the large one, and tile size does not grow with the data. If the catalog fits in one block, each
user is scored in a single tile and no partial results need to be merged.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import settings
from starloom.functions.numbers import (
    TIE_DECIMALS,
    hash_bucket,
    explode_range,
    coalesce_zero,
    rounded_sort_key,
    sum_or_zero,
)
from starloom.functions.vectors import is_nonzero_vector
from starloom.operators import tiles
from starloom.operators.ordering import top_k_per_group
from starloom.operators.skew import LookupTable, join_lookup
from starloom.sources.scratch import checkpoint_measured

_MATCH_SPARK_SCHEMA = "query bigint, place int, item bigint, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {"query": "int64", "place": "int32", "item": "int64", "score": "double"}
)

# Query blocks smaller than this do not justify the overhead of a separate task.
_MIN_BLOCK_IDS = 256

# Number of scores computed per batch, sized to fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 19

# Candidate selection splits a query's scores into this many buckets for each of the k ranks.
_BUCKETS_PER_RANK = 16

# Conservative bound on the relative error of a dot product caused by summation order.
_SUMMATION_TOLERANCE = 1e-12

# Takes queries, items and k. Yields slices of the queries, each with the sorted flat indices of
# the candidate cells in that slice's score matrix.
SearchFunction = Callable[
    [np.ndarray, np.ndarray, int], Iterator[tuple[slice, np.ndarray]]
]


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    query: str,
    item: str,
    excluded: DataFrame | None = None,
    within: Sequence[str] = (),
    cosine: bool = False,
    rounded: bool = False,
    skip_own_id: bool = False,
    search: SearchFunction | None = None,
) -> DataFrame:
    """Return each query's top ``k`` items as ``query, place, item, score``.

    Ties are broken in favor of the smaller item id.

    :param queries: the id column named by ``query`` and ``features``, one row per id and group
    :param items: the id column named by ``item`` and ``features``, one row per id and group
    :param excluded: query and item id pairs that must not match; duplicates and nulls are allowed
    :param within: non-null grouping columns of both tables, also included in the result; a query
        is matched separately against the items of each group it belongs to
    :param cosine: score by cosine similarity; implies ``rounded`` and skips all-zero vectors
    :param rounded: compare scores rounded to ``TIE_DECIMALS``
    :param skip_own_id: never match a query to the item with the same id
    :param search: generates a tile's candidates instead of brute-force search; ignores exclusions
    """
    if k < 1:
        raise ValueError("a list needs at least one place")
    if cosine:
        queries, items = (
            df.where(is_nonzero_vector("features")) for df in (queries, items)
        )
    blocks = _partition_into_blocks(
        queries.select(*within, F.col(query).alias("query"), "features"),
        items.select(*within, F.col(item).alias("item"), "features"),
        within,
    )
    if excluded is not None:
        excluded = excluded.select(
            F.col(query).alias("query"), F.col(item).alias("item")
        )

    def match_tile(tile: pa.Table) -> pa.Table:
        matches = _match_tile(tile, k, cosine, cosine or rounded, search)
        for name in within:
            matches = matches.append_column(
                name, pa.repeat(tile[name][0], len(matches))
            )
        return matches

    group_fields = [
        f"{name} {queries.schema[name].dataType.simpleString()}" for name in within
    ]
    matches = tiles.apply_to_tiles(
        _replicate_to_tiles(blocks, within, excluded, skip_own_id),
        blocks.n_tiles,
        match_tile,
        ", ".join([_MATCH_SPARK_SCHEMA, *group_fields]),
        within,
    )
    if blocks.most_item_blocks > 1:
        score = (
            rounded_sort_key(F.col("score")) if cosine or rounded else F.col("score")
        )
        matches = top_k_per_group(
            matches, [*within, "query"], [score.desc(), "item"], k
        )
    return matches.select(
        F.col("query").alias(query),
        *within,
        "place",
        F.col("item").alias(item),
        "score",
    )


class _BlockedVectors(NamedTuple):
    """Queries and items with per-group ``query_blocks`` and ``item_blocks``, and their maxima."""

    queries: DataFrame
    items: DataFrame
    most_query_blocks: int
    most_item_blocks: int
    n_tiles: int


def _partition_into_blocks(
    queries: DataFrame, items: DataFrame, within: Sequence[str]
) -> _BlockedVectors:
    spark = queries.sparkSession
    vectors, row_counts = checkpoint_measured(
        queries.unionByName(items, allowMissingColumns=True),
        queries=F.count("query"),
        items=F.count("item"),
    )
    items_per_block = settings.IDS_PER_BLOCK.of(spark)
    item_blocks = tiles.count_blocks(row_counts["items"], items_per_block)
    # Items are replicated once per query block, so only shrink the blocks to use idle cores.
    target_query_blocks = tiles.count_blocks(
        settings.get_total_cores(spark), item_blocks
    )
    target_block_size = tiles.count_blocks(row_counts["queries"], target_query_blocks)
    queries_per_block = min(items_per_block, max(_MIN_BLOCK_IDS, target_block_size))
    query_blocks = tiles.count_blocks(row_counts["queries"], queries_per_block)

    if within:
        per_group = vectors.groupBy(*within).agg(
            F.ceil(F.count("query") / queries_per_block).alias("query_blocks"),
            F.ceil(F.count("item") / items_per_block).alias("item_blocks"),
        )
        n_tiles = F.col("query_blocks") * F.col("item_blocks")
        metrics = {
            "most_query_blocks": coalesce_zero(F.max("query_blocks")),
            "most_item_blocks": coalesce_zero(F.max("item_blocks")),
            "n_tiles": sum_or_zero(n_tiles),
        }
        group_lookup = LookupTable(per_group.where(n_tiles > 0), *within, **metrics)
        vectors = group_lookup.join(vectors)
        shape = [group_lookup.measured[name] for name in metrics]
    else:
        block_counts = {
            "query_blocks": F.lit(query_blocks),
            "item_blocks": F.lit(item_blocks),
        }
        vectors = vectors.withColumns(block_counts)
        shape = [query_blocks, item_blocks, query_blocks * item_blocks]
    return _BlockedVectors(
        vectors.where(F.isnotnull("query")), vectors.where(F.isnotnull("item")), *shape
    )


def _replicate_to_tiles(
    blocks: _BlockedVectors,
    within: Sequence[str],
    excluded: DataFrame | None,
    skip_own_id: bool,
) -> DataFrame:
    """Replicate each query across its row of tiles and each item across its column.

    Query rows carry their excluded item ids in ``barred``.
    """
    items = blocks.items.withColumn(
        "item_block", hash_bucket(F.col("item_blocks"), "item")
    )
    queries = (
        tiles.repartition_for_replication(
            blocks.queries, blocks.most_item_blocks, "query"
        )
        .withColumn("query_block", hash_bucket(F.col("query_blocks"), "query"))
        .withColumn("item_block", explode_range(F.col("item_blocks")))
    )
    # Use empty arrays instead of nulls, because Arrow is much slower at writing null lists.
    excluded_ids = empty_ids = F.array().cast("array<bigint>")
    if excluded is not None:
        queries = _with_excluded(
            queries, items, excluded, within, blocks.most_item_blocks
        )
        excluded_ids = F.coalesce("excluded", empty_ids)
    if skip_own_id:
        excluded_ids = F.array_append(excluded_ids, F.col("query"))

    items = (
        tiles.repartition_for_replication(items, blocks.most_query_blocks, "item")
        .withColumn("query_block", explode_range(F.col("query_blocks")))
        .withColumn("barred", empty_ids)
    )
    tile_id = F.col("query_block") * F.col("item_blocks") + F.col("item_block")
    columns = [*within, tile_id.alias("tile"), "query", "item", "features", "barred"]
    return (
        queries.withColumn("barred", excluded_ids)
        .select(*columns)
        .union(items.select(*columns))
    )


def _with_excluded(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    within: Sequence[str],
    max_item_blocks: int,
) -> DataFrame:
    """Add an ``excluded`` array of item ids to each replica of a query.

    The array never exceeds one block of ids, even for a user who has seen every item. If all
    distinct items fit in one block, it is aggregated once per query and reused across groups.
    """
    excluded_ids = F.collect_set("item").alias("excluded")
    if within and max_item_blocks == 1:
        item_lookup = LookupTable(items.select("item").distinct(), "item")
        if item_lookup.n_rows <= settings.IDS_PER_BLOCK.of(items.sparkSession):
            per_query = item_lookup.join(excluded).groupBy("query").agg(excluded_ids)
            return queries.join(per_query, "query", "left")
    join_keys = [*within, "query", "item_block"]
    excluded_with_blocks = join_lookup(
        excluded, items.select(*within, "item", "item_block"), "item"
    )
    return queries.join(
        excluded_with_blocks.groupBy(*join_keys).agg(excluded_ids), join_keys, "left"
    )


def _match_tile(
    tile: pa.Table, k: int, cosine: bool, rounded: bool, search: SearchFunction | None
) -> pa.Table:
    query_rows = tile.filter(pc.is_valid(tile["query"]))
    item_rows = tile.filter(pc.is_valid(tile["item"])).sort_by("item")
    if not len(query_rows) or not len(item_rows):
        return _MATCH_ARROW_SCHEMA.empty_table()
    query_ids = query_rows["query"].to_numpy()
    item_ids = item_rows["item"].to_numpy()
    queries = tiles.to_matrix(query_rows["features"])
    items = tiles.to_matrix(item_rows["features"])
    if cosine:
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)
        items /= np.linalg.norm(items, axis=1, keepdims=True)
    if search is None:
        candidates = _brute_force_search(
            queries, items, k, rounded, query_rows["barred"], item_ids
        )
    else:
        candidates = search(queries, items, k)

    results = []
    for batch, flat_indices in candidates:
        rows, ranks, columns, top_scores = _rank_candidates(
            queries[batch], items, flat_indices, k, rounded
        )
        results.append((query_ids[batch][rows], ranks, item_ids[columns], top_scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), schema=_MATCH_ARROW_SCHEMA
    )


def _brute_force_search(
    queries: np.ndarray,
    items: np.ndarray,
    k: int,
    rounded: bool,
    excluded_ids: pa.ChunkedArray,
    item_ids: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    score_bounds = np.linalg.norm(queries, axis=1) * np.linalg.norm(items, axis=1).max()
    margins = score_bounds * _SUMMATION_TOLERANCE + (
        10.0**-TIE_DECIMALS if rounded else 0
    )
    preceding_duplicates = count_preceding_duplicates(items)
    duplicate_limits = k + pc.list_value_length(excluded_ids).to_numpy()

    batch_size = max(1, _SCORES_PER_BATCH // len(items))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        scores = queries[batch] @ items.T
        # An all-zero query ties on every item, and duplicate item vectors tie for every query.
        # Breaking those ties by id here keeps the candidate sets small.
        scores[~queries[batch].any(axis=1)] = -np.arange(len(items))
        if preceding_duplicates.max() > _BUCKETS_PER_RANK * k:
            scores[preceding_duplicates >= duplicate_limits[batch, None]] = -np.inf
        scores[_get_excluded_cells(excluded_ids[batch], item_ids)] = -np.inf
        yield batch, _select_candidates(scores, margins[batch], k)


def count_preceding_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count, for each row, the identical rows that precede it."""
    group_ids = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(group_ids, kind="stable")
    counts = np.empty_like(order)
    counts[order] = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return counts


def _get_excluded_cells(
    excluded_ids: pa.ChunkedArray, item_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the score matrix row and column indices of each query's excluded items."""
    flat_ids = pc.list_flatten(excluded_ids).to_numpy()
    rows = np.repeat(
        np.arange(len(excluded_ids)), pc.list_value_length(excluded_ids).to_numpy()
    )
    columns = np.minimum(np.searchsorted(item_ids, flat_ids), len(item_ids) - 1)
    is_present = item_ids[columns] == flat_ids
    return rows[is_present], columns[is_present]


def _select_candidates(scores: np.ndarray, margins: np.ndarray, k: int) -> np.ndarray:
    """Return the flat indices of a small set of finite candidate scores per row.

    The set includes every finite score that reaches the row's ``k``-th best, less its margin.
    Columns are assigned to buckets round-robin. At least ``k`` scores reach the ``k``-th largest
    bucket maximum, and that threshold is much cheaper to find than the ``k``-th best score itself.
    """
    n_rows, n_columns = scores.shape
    n_buckets = min(n_columns, _BUCKETS_PER_RANK * k)
    maxima = (
        scores[:, : n_columns - n_columns % n_buckets]
        .reshape(n_rows, -1, n_buckets)
        .max(axis=1)
    )
    kth = max(0, n_buckets - k)
    thresholds = np.maximum(
        np.partition(maxima, kth, axis=1)[:, kth] - margins, np.finfo(float).min
    )
    return np.flatnonzero(scores >= thresholds[:, None])


def _rank_candidates(
    queries: np.ndarray,
    items: np.ndarray,
    flat_indices: np.ndarray,
    k: int,
    rounded: bool,
) -> tuple[np.ndarray, ...]:
    """Return the row, rank, column and score of each row's top ``k`` candidates.

    The summation order of a matrix product depends on the position in the matrix. Scores are
    recomputed from left to right so that identical vectors get identical scores in every tile.
    """
    rows, columns = np.divmod(flat_indices, len(items))
    scores = sum(
        queries[rows, dim] * items[columns, dim] for dim in range(items.shape[1])
    )
    sort_keys = np.rint(scores * 10.0**TIE_DECIMALS) if rounded else scores
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    top_indices = np.lexsort((columns, -sort_keys, rows))[ranks <= k]
    return (
        rows[top_indices],
        ranks[ranks <= k],
        columns[top_indices],
        scores[top_indices],
    )
