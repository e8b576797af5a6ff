"""Post-processing of recommendations: genre diversity re-ranking and explanations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.numbers import rounded_sort_key
from starloom.functions.vectors import dot, is_nonzero_vector, norm
from starloom.operators.catalog import get_genre_lists
from starloom.operators.factors import get_vector_length
from starloom.operators.matrix import RatingMatrix
from starloom.operators.ordering import with_prefix_sums
from starloom.operators.recommend import LIST_LENGTH
from starloom.operators.skew import LookupTable, join_lookup
from starloom.operators.votes import USER_MOVIE_KEY, liked_pairs
from starloom.sources.scratch import checkpoint

_SELECTION_SCHEMA = (
    "user_id bigint, place int, movie_id bigint, score double, n_alike int"
)


def diversify(
    candidates: DataFrame,
    movies: DataFrame,
    k: int = LIST_LENGTH,
    penalty: float = 0.25,
) -> DataFrame:
    """Greedily re-rank each user's candidates for genre diversity, keeping ``k`` movies.

    Each iteration selects the candidate with the highest score after subtracting ``penalty`` for
    every already selected movie that shares a genre with it; ``n_alike`` counts those movies. A
    user's candidates are collected into one row, and each iteration is vectorized across thousands
    of users.
    """
    candidate = F.struct(
        "movie_id", "score", F.coalesce("genre_list", F.array()).alias("genres")
    )
    candidate_pools = (
        join_lookup(candidates, get_genre_lists(movies), "movie_id", how="left")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(candidate)).alias("pool"))
    )

    def rerank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _select_greedily(batch, k, penalty)

    return candidate_pools.mapInArrow(rerank_batches, _SELECTION_SCHEMA)


def _select_greedily(
    batch: pa.RecordBatch, k: int, penalty: float
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of selected movies per rank.

    Candidates are held in flat arrays, ordered by user and then by movie id.
    """
    movie_ids, scores, genres = batch["pool"].flatten().flatten()
    scores = scores.to_numpy()
    pool_sizes = pc.list_value_length(batch["pool"]).to_numpy()
    pool_offsets = np.cumsum(pool_sizes) - pool_sizes
    user_indices = np.repeat(np.arange(len(batch)), pool_sizes)

    # Explode to one entry per (candidate, genre) and give each (user, genre) pair a dense id.
    candidate_indices = np.repeat(
        np.arange(len(genres)), pc.list_value_length(genres).to_numpy()
    )
    encoded_genres = genres.flatten().dictionary_encode()
    user_genre_keys = (
        user_indices[candidate_indices] * len(encoded_genres.dictionary)
        + encoded_genres.indices.to_numpy()
    )
    user_genre_ids = np.unique(user_genre_keys, return_inverse=True)[1]

    overlap_counts = np.zeros(len(scores), np.int32)
    is_available = np.ones(len(scores), bool)
    for rank in range(1, k + 1):
        adjusted_scores = np.where(
            is_available, scores - penalty * overlap_counts, -np.inf
        )
        max_scores = np.maximum.reduceat(adjusted_scores, pool_offsets)[user_indices]
        tied = np.flatnonzero(is_available & (adjusted_scores == max_scores))
        selected = tied[np.unique(user_indices[tied], return_index=True)[1]]
        yield pa.record_batch(
            {
                "user_id": batch["user_id"].take(user_indices[selected]),
                "place": np.full(len(selected), rank, np.int32),
                "movie_id": movie_ids.take(selected),
                "score": scores[selected],
                "n_alike": overlap_counts[selected],
            }
        )
        is_available[selected] = False
        selected_genres = user_genre_ids[np.isin(candidate_indices, selected)]
        overlap_counts += (
            np.bincount(
                candidate_indices[np.isin(user_genre_ids, selected_genres)],
                minlength=len(scores),
            )
            > 0
        )


def explain(
    recommendations: DataFrame, ratings: DataFrame, movie_vectors: DataFrame
) -> DataFrame:
    """Explain each recommendation by the user's most similar liked movie.

    Adds ``because_movie_id`` and ``similarity``. Both are null if none of the user's liked movies
    has a defined cosine similarity with the recommended movie. Each like is compared only with
    that user's few recommendations, so the cost is linear in the number of likes.
    """
    rank = get_vector_length(movie_vectors)
    entries, likes, vector_lookup = run_concurrently(
        recommendations.sparkSession,
        lambda: checkpoint(recommendations.select("user_id", "place", "movie_id")),
        lambda: RatingMatrix.of(liked_pairs(ratings)).by_user(),
        lambda: LookupTable(_index_nonzero_vectors(movie_vectors, rank), "movie_id"),
    )
    recommended_ids = entries.groupBy("user_id").agg(
        F.collect_list("movie_id").alias("listed")
    )
    liked_aliases = {name: f"liked_{name}" for name in ("features", "norm", "number")}
    pairs = vector_lookup.join(
        vector_lookup.join(
            join_lookup(likes, recommended_ids, "user_id"), **liked_aliases
        )
        .withColumnRenamed("movie_id", "because_movie_id")
        .withColumn("movie_id", F.explode("listed"))
    )
    cosine = dot("features", "liked_features", rank) / (
        F.col("norm") * F.col("liked_norm")
    )
    # Pack the cosine and tie-breaker into one integer; a struct key would force a sort aggregate.
    sort_key = rounded_sort_key(F.col("similarity")).cast("bigint") * 2**32 - F.col(
        "liked_number"
    )
    best_match = [
        F.max_by(name, sort_key).alias(name)
        for name in ("because_movie_id", "similarity")
    ]
    explanations = (
        pairs.withColumn("similarity", cosine).groupBy(*USER_MOVIE_KEY).agg(*best_match)
    )
    return entries.join(explanations, USER_MOVIE_KEY, "left").select(
        *entries.columns, "because_movie_id", "similarity"
    )


def _index_nonzero_vectors(movie_vectors: DataFrame, rank: int) -> DataFrame:
    """Return the nonzero vectors with their ``norm`` and an index, ``number``, in id order."""
    nonzero_vectors = movie_vectors.where(is_nonzero_vector("features"))
    indexed = with_prefix_sums(nonzero_vectors, [], ["movie_id"], number=F.lit(1))
    return indexed.withColumn("norm", norm("features", rank))
