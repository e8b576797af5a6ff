"""Movie co-occurrence counts, computed without materializing per-user movie pairs.

A user with ``n`` movies produces ``n * n`` pairs, so a self-join on the user is skewed by a few
heavy users. Instead, the rating matrix is partitioned into chunks of users and blocks of movies.
Each task multiplies two blocks of one chunk and emits one partial sum per movie pair, and Spark
aggregates across chunks. No user's ratings are sampled or capped.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import settings
from starloom.functions.numbers import hash_bucket, explode_range
from starloom.operators import tiles
from starloom.operators.matrix import RatingMatrix
from starloom.sources.scratch import checkpoint_measured

_PAIR_COLUMNS = ["movie_id", "other_id", "n_common", "product"]

# Cells sent to several tiles are packed into arrays ("parcels"), which are much cheaper to
# replicate than individual rows.
_PARCELS_PER_CHUNK = 32

# Approximate batch size, in rows or machine words, in which a task produces its result.
_SLICE_SIZE = 1 << 18

# Users per chunk for itemset counting, which limits each movie's user bitmap to 8 kB.
_USERS_PER_BITMAP = 1 << 16


def count_common_users(
    matrix: RatingMatrix, weight: str | None = None, min_common: int = 1
) -> DataFrame:
    """Return ``movie_id, other_id, n_common, product`` for pairs sharing ``min_common``+ users.

    Each pair appears once, with the smaller id first. ``product`` is the dot product of the two
    movies' integer weights over their common users. Weights are 1 unless ``weight`` names a column.
    """
    n_chunks, n_blocks = _plan_tile_layout(matrix)
    cell = F.struct(
        "user_id", "movie_id", (F.col(weight) if weight else F.lit(1)).alias("weight")
    )
    user_bucket = hash_bucket(n_chunks * _PARCELS_PER_CHUNK, "user_id").alias("parcel")
    block = hash_bucket(n_blocks, "movie_id").alias("block")
    if n_blocks == 1:
        packed_cells = matrix.cells.select(
            user_bucket, block, F.array(cell).alias("cells")
        )
    else:
        packed_cells = matrix.cells.groupBy(user_bucket, block).agg(
            F.collect_list(cell).alias("cells")
        )

    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    triangular_index = F.shiftright(high * (high + 1), 1) + low
    tiles_per_chunk = math.comb(n_blocks + 1, 2)
    tile = F.col("parcel") % n_chunks * tiles_per_chunk + triangular_index
    tiled = packed_cells.withColumn("partner", explode_range(n_blocks)).withColumn(
        "tile", tile
    )

    # The threshold can be pushed down into a tile only if no other chunk adds to its counts.
    tile_min_common = min_common if n_chunks == 1 else 1

    def multiply_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _multiply_blocks(
            _read_blocks(batches), tile_min_common, weight is not None
        )

    schema = ", ".join(f"{name} bigint" for name in _PAIR_COLUMNS)
    pairs = tiles.apply_to_tiles(
        tiled, n_chunks * tiles_per_chunk, multiply_tile, schema, large=True
    )
    if n_chunks == 1:
        return pairs
    return (
        pairs.groupBy("movie_id", "other_id")
        .agg(F.sum("n_common").alias("n_common"), F.sum("product").alias("product"))
        .where(F.col("n_common") >= min_common)
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row along with a copy that has ``movie_id`` and ``other_id`` swapped."""
    swapped = F.struct(
        F.col("other_id").alias("movie_id"), F.col("movie_id").alias("other_id")
    )
    value_cols = [
        name for name in pairs.columns if name not in ("movie_id", "other_id")
    ]
    return pairs.select(
        F.inline(F.array(F.struct("movie_id", "other_id"), swapped)), *value_cols
    )


def count_itemset_support(
    matrix: RatingMatrix, itemsets: DataFrame, n_users: int
) -> DataFrame:
    """Return ``movies, n_users``, counting the users who have every movie in each itemset.

    All itemsets must have the same length. Each task builds one bitmap per movie for a chunk of
    users and intersects the bitmaps of each itemset. The ``n_users`` argument is the number of
    users in the matrix. Itemsets with zero support are omitted.
    """
    spark = matrix.cells.sparkSession
    max_rows_per_task = settings.MAX_ROWS_PER_TASK.of(spark)
    itemsets, metrics = checkpoint_measured(
        itemsets.select("movies"), n_sets=F.count("*")
    )
    n_chunks = max(
        tiles.count_blocks(matrix.n_cells, max_rows_per_task),
        tiles.count_blocks(n_users, _USERS_PER_BITMAP),
    )
    n_blocks = max(
        tiles.count_blocks(metrics["n_sets"], max_rows_per_task),
        settings.get_total_cores(spark) // n_chunks,
    )

    # Column ``ids`` holds a movie's user ids, or an itemset's movie ids if ``movie_id`` is null.
    movie_users = (
        matrix.cells.groupBy(
            hash_bucket(n_chunks, "user_id").alias("chunk"), "movie_id"
        )
        .agg(F.collect_list("user_id").alias("ids"))
        .withColumn("block", explode_range(n_blocks))
    )
    candidates = tiles.repartition_for_replication(itemsets, n_chunks, "movies").select(
        F.col("movies").alias("ids"),
        hash_bucket(n_blocks, "movies").alias("block"),
        explode_range(n_chunks).alias("chunk"),
    )
    tiled = movie_users.unionByName(candidates, allowMissingColumns=True).select(
        "movie_id", "ids", (F.col("chunk") * n_blocks + F.col("block")).alias("tile")
    )
    schema = "movies array<bigint>, n_users bigint"
    partial_counts = tiles.apply_to_tiles(
        tiled, n_chunks * n_blocks, _intersect_bitmaps, schema
    )
    return partial_counts.groupBy("movies").agg(F.sum("n_users").alias("n_users"))


def _plan_tile_layout(matrix: RatingMatrix) -> tuple[int, int]:
    """Return user chunk and movie block counts such that two blocks of a chunk fit in one task."""
    spark = matrix.cells.sparkSession
    max_rows_per_task = settings.MAX_ROWS_PER_TASK.of(spark)
    n_blocks = tiles.count_blocks(
        matrix.approx_movies, settings.IDS_PER_BLOCK.of(spark)
    )
    # More blocks mean more cell replication, so add them only while cores would otherwise be idle.
    tiles_per_chunk = settings.get_total_cores(spark) // tiles.count_blocks(
        matrix.n_cells, max_rows_per_task
    )
    while math.comb(n_blocks + 2, 2) <= tiles_per_chunk:
        n_blocks += 1
    return (
        tiles.count_blocks(
            min(2, n_blocks) * matrix.n_cells // n_blocks, max_rows_per_task
        ),
        n_blocks,
    )


class _Block(NamedTuple):
    """The cells of one block, sorted by user. ``users`` and ``columns`` index the sorted ids."""

    movie_ids: np.ndarray
    columns: np.ndarray
    users: np.ndarray
    weights: np.ndarray


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> list[_Block]:
    """Read a tile's one or two blocks, keeping only the cells of each batch, in compact dtypes."""
    cells_by_block: dict[int, list[pa.RecordBatch]] = {}
    for batch in batches:
        for block_id in {batch["block"][0].as_py(), batch["partner"][0].as_py()}:
            block_cells = pc.list_flatten(
                batch["cells"].filter(pc.equal(batch["block"], block_id))
            )
            cells_by_block.setdefault(block_id, []).append(
                pa.RecordBatch.from_struct_array(block_cells)
            )
    tables = [
        pa.Table.from_batches(cells_by_block.pop(block_id))
        for block_id in sorted(cells_by_block)
    ]
    user_indices = tiles.factorize_ids(pa.concat_tables(tables)["user_id"])[1]
    blocks = [
        _Block(
            *tiles.factorize_ids(table["movie_id"]),
            block_users,
            table["weight"].to_numpy(),
        )
        for table, block_users in zip(tables, np.split(user_indices, [len(tables[0])]))
    ]
    del tables
    # Arrow's memory pool retains freed memory, so release it for NumPy to use.
    pa.default_memory_pool().release_unused()

    def sort_by_user(block: _Block) -> _Block:
        order = np.argsort(block.users * np.int64(len(block.movie_ids)) + block.columns)
        return _Block(block.movie_ids, *[values[order] for values in block[1:]])

    return list(map(sort_by_user, blocks))


def _multiply_blocks(
    blocks: list[_Block], min_common: int, weighted: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the sparse product of two blocks, or of one with itself, one left movie at a time."""
    left, right = blocks[0], blocks[-1]
    if not len(left.users) or not len(right.users):
        return
    user_offsets = np.searchsorted(
        right.users, np.arange(left.users[-1] + 2, dtype=np.int32)
    )
    cells_by_movie = np.split(
        np.argsort(left.columns), np.cumsum(np.bincount(left.columns))[:-1]
    )

    buffer, n_buffered = [], 0
    for movie_id, cells in zip(left.movie_ids, cells_by_movie):
        # Each left cell matches the contiguous range of right cells with the same user. In a
        # self-product, only the cells after it match.
        starts = cells + 1 if right is left else user_offsets[left.users[cells]]
        lengths = user_offsets[left.users[cells] + 1] - starts
        n_common = np.zeros(len(right.movie_ids), np.int64)
        product = np.zeros_like(n_common) if weighted else n_common
        for batch in tiles.split_into_batches(lengths, _SLICE_SIZE):
            right_indices = tiles.expand_ranges(starts[batch], lengths[batch])
            columns = right.columns[right_indices].astype(np.intp)
            n_common += np.bincount(columns, minlength=len(n_common))
            if weighted:
                left_weights = np.repeat(
                    left.weights[cells[batch]].astype(np.float64), lengths[batch]
                )
                sums = np.bincount(
                    columns, left_weights * right.weights[right_indices], len(n_common)
                )
                product += sums.astype(np.int64)
        frequent_cols = np.flatnonzero(n_common >= min_common)
        other_ids = right.movie_ids[frequent_cols]
        pair_ids = np.minimum(movie_id, other_ids), np.maximum(movie_id, other_ids)
        buffer.append((*pair_ids, n_common[frequent_cols], product[frequent_cols]))
        n_buffered += len(frequent_cols)
        if n_buffered >= _SLICE_SIZE or movie_id == left.movie_ids[-1]:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*buffer))), names=_PAIR_COLUMNS
            )
            buffer, n_buffered = [], 0


def _intersect_bitmaps(tile: pa.Table) -> pa.Table:
    movie_users = tile.filter(pc.is_valid(tile["movie_id"]))
    itemsets = tile.filter(pc.is_null(tile["movie_id"]))["ids"].combine_chunks()
    counts = np.zeros(len(itemsets), np.int64)
    if len(movie_users) and len(itemsets):
        bitmaps = _build_bitmaps(movie_users["ids"])
        positions = pc.index_in(itemsets.flatten(), movie_users["movie_id"])
        bitmap_indices = (
            positions.fill_null(len(movie_users)).to_numpy().reshape(len(itemsets), -1)
        )
        step = max(1, _SLICE_SIZE // (bitmaps.shape[1] * bitmap_indices.shape[1]))
        for start in range(0, len(bitmap_indices), step):
            intersection = np.bitwise_and.reduce(
                bitmaps[bitmap_indices[start : start + step]], axis=1
            )
            counts[start : start + step] = np.bitwise_count(intersection).sum(axis=1)
    return pa.table({"movies": itemsets, "n_users": counts}).filter(
        pa.array(counts > 0)
    )


def _build_bitmaps(user_lists: pa.ChunkedArray) -> np.ndarray:
    """Build one bitmap row per user list, plus a final all-zero row for movies with no users."""
    user_ids, user_indices = tiles.factorize_ids(pc.list_flatten(user_lists))
    end_offsets = np.cumsum(pc.list_value_length(user_lists).to_numpy())
    bitmaps = np.zeros(
        (len(user_lists) + 1, tiles.count_blocks(len(user_ids), 64)), np.uint64
    )
    for bitmap, indices in zip(bitmaps, np.split(user_indices, end_offsets)):
        words, bits = np.divmod(indices, 64)
        np.bitwise_or.at(bitmap, words, np.uint64(1) << bits.astype(np.uint64))
    return bitmaps
