"""Size-limited training samples and an L-BFGS optimizer for fitting small models on them."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import hash_fraction
from starloom.llm.corpus import select_texts
from starloom.llm.groups import store

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 50


def sample_by_hash(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hash of ``keys``, which must be unique.

    Rows whose hash is too high to be likely to qualify are filtered out first, so that no single
    task has to collect them.
    """
    key_hash = hash_fraction(*keys)
    threshold = (2 * max_rows + 100) / max(1, df.count())
    return store(
        df.where(key_hash < threshold).orderBy(key_hash, *keys).limit(max_rows)
    )


def get_document_labels(docs: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and the highest label, as ``grade``, for each labeled document.

    Null and negative labels are ignored.
    """
    valid_labels = labels.select(
        "doc_id", F.col(column).cast("int").alias("grade")
    ).where("grade >= 0")
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return store(matched_labels.groupBy("doc_id").agg(F.max("grade").alias("grade")))


def join_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Add the document ``text`` to each row of a ``sample_by_hash`` result, joining on ``doc_id``."""
    joined = select_texts(docs).join(F.broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS starting from ``point``; ``objective`` must return a value and its gradient."""
    value, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            trial = objective(point + step)
            if -np.inf < trial[0] <= value + 1e-4 * (step @ gradient):
                break
            step /= 2
        else:
            return point
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        improvement, point, (value, gradient) = value - trial[0], point + step, trial
        if improvement <= tolerance * abs(value):
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        gradient = (
            gradient + (alphas.pop() - grad_diff @ gradient / (step @ grad_diff)) * step
        )
    return gradient
