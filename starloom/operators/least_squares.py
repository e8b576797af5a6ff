"""Per-user or per-movie ridge regression, the half-step of alternating least squares (ALS)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.ratings import is_valid
from starloom.operators.factors import FactorModel
from starloom.operators.skew import LookupTable, join_lookup
from starloom.operators.tiles import to_matrix
from starloom.operators.votes import USER_MOVIE_KEY
from starloom.sources.scratch import checkpoint


def solve_vectors(
    df: DataFrame,
    key: str,
    rank: int,
    ridge: Column | float = 0.0,
    ridge_per_row: float = 0.0,
) -> DataFrame:
    """Fit a ridge regression of ``target`` on ``features`` for each key.

    Returns ``key, n_ratings, features``. The fitted vector ``x`` minimizes the squared errors of
    the key's rows plus ``(ridge + ridge_per_row * n_ratings) * |x|**2``. The normal equations are
    additive, so each task pre-aggregates them and shuffles one small system per key, however many
    rows the key has.
    """
    triu_rows, triu_cols = np.triu_indices(rank + 1)

    def compute_terms(batch: pa.RecordBatch) -> np.ndarray:
        values = np.vstack([to_matrix(batch["features"]).T, batch["target"]])
        terms = np.empty((2 + len(triu_rows), len(batch)))
        terms[0], terms[1] = 1, batch["ridge"].to_numpy()
        for i, start in enumerate(2 + np.flatnonzero(triu_rows == triu_cols)):
            np.multiply(values[i:], values[i], out=terms[start:][: rank + 1 - i])
        return terms

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, sums in _sum_by_key(batches, compute_terms):
            yield pa.record_batch({key: keys, "sums": [row.tobytes() for row in sums]})

    def deserialize_sums(batch: pa.RecordBatch) -> np.ndarray:
        return (
            np.frombuffer(b"".join(batch["sums"].to_pylist())).reshape(len(batch), -1).T
        )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sums in _sum_by_key(batches, deserialize_sums):
            counts = sums[:, 0]
            moments = _triangles_to_symmetric(sums[:, 2:], rank + 1)[:, :rank]
            penalties = (sums[:, 1] / counts + ridge_per_row * counts)[
                :, None, None
            ] * np.eye(rank)
            vectors = np.linalg.solve(moments[..., :-1] + penalties, moments[..., -1:])
            features = pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * rank, vectors.ravel()
            )
            yield pa.record_batch(
                {key: keys, "n_ratings": np.int64(counts), "features": features}
            )

    penalty = F.lit(ridge).alias("ridge")
    examples = df.select(key, "features", "target", penalty).sortWithinPartitions(key)
    partial_sums = examples.mapInArrow(
        compute_partial_sums, f"{key} bigint, sums binary"
    ).repartition(key)
    schema = f"{key} bigint, n_ratings bigint, features array<double>"
    return partial_sums.sortWithinPartitions(key).mapInArrow(solve, schema)


def fold_in(
    existing_factors: DataFrame,
    fixed_factors: LookupTable,
    ratings: DataFrame,
    reg_param: float = 0.1,
) -> DataFrame:
    """Return id, ``n_ratings`` and ``features`` for users or movies not in ``existing_factors``.

    The vectors are fitted to the valid ratings, holding the model's other side
    (``fixed_factors``) constant.
    """
    (key,) = set(USER_MOVIE_KEY) - set(fixed_factors.keys)
    valid_ratings = ratings.where(is_valid()).select(
        *USER_MOVIE_KEY, F.col("rating").alias("target")
    )
    unmatched = join_lookup(
        valid_ratings, existing_factors.select(key), key, how="left_anti"
    )
    return solve_vectors(
        fixed_factors.join(unmatched),
        key,
        fixed_factors.measured["rank"],
        ridge_per_row=reg_param,
    )


def extend_model(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Extend the model by folding in new users first, then new movies."""

    def extend_factors(
        existing_factors: DataFrame, fixed_factors: LookupTable
    ) -> DataFrame:
        return checkpoint(
            existing_factors.unionByName(
                fold_in(existing_factors, fixed_factors, ratings).drop("n_ratings")
            )
        )

    model = FactorModel(extend_factors(model.users, model.movie_lookup), model.movies)
    return FactorModel(model.users, extend_factors(model.movies, model.user_lookup))


def _sum_by_key(
    batches: Iterator[pa.RecordBatch], terms_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield keys and their summed terms, combining keys that span batches.

    Rows must be sorted by their first column, the key. ``terms_fn`` returns one column of terms
    per input row.
    """
    keys = sums = None
    for batch in filter(len, batches):
        new_keys, starts = np.unique(batch.column(0).to_numpy(), return_index=True)
        new_sums = np.add.reduceat(terms_fn(batch), starts, axis=1).T
        if keys is not None and keys[-1] == new_keys[0]:
            new_sums[0] += sums[-1]
            keys, sums = keys[:-1], sums[:-1]
        if keys is not None and len(keys):
            yield keys, sums
        keys, sums = new_keys, new_sums
    if keys is not None:
        yield keys, sums


def _triangles_to_symmetric(triangles: np.ndarray, rank: int) -> np.ndarray:
    matrices = np.empty((len(triangles), rank, rank))
    rows, columns = np.triu_indices(rank)
    matrices[:, rows, columns] = matrices[:, columns, rows] = triangles
    return matrices
