"""Score toxicity severity with cumulative-link ordinal regression on sparse term features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_list_array,
    matrix_column,
    splitmix64,
    lengths_to_parent_indices,
)
from starloom.llm.corpus import select_texts
from starloom.llm.fitting import (
    sample_by_hash,
    get_document_labels,
    minimize,
    join_sample_texts,
    sigmoid,
)
from starloom.llm.groups import store
from starloom.llm.text import ALPHANUMERIC, Texts, map_blocks

# Terms are whole words plus prefixes of these byte lengths, which generalize to unseen inflections.
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_TERM_BITS = 40
_FILTER_BITS = 20

# Minimum G statistic for a term to count as associated with toxic texts (p of about 0.001).
_MIN_G_STATISTIC = 11.0

# Smoothing of the L1 penalty; smaller values approximate the absolute value more closely.
_PENALTY_SMOOTHING = 0.01


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model where the odds of exceeding ``grades[k]`` are ``exp(score - thresholds[k])``."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, expected ``severity`` and grade probabilities (``chances``) per row.

        ``grade`` is the median of that distribution, and ``toxic`` is true if it is above 0.
        """

        def predict_block(block: pa.RecordBatch) -> tuple:
            text_idx, term_idx, values = _build_sparse_features(
                block["text"], self.terms
            )
            scores = np.bincount(text_idx, self.weights[term_idx] * values, len(block))
            exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
            grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
            grade = self.grades[(exceedance_probs > 0.5).sum(axis=1)]
            return (
                block["doc_id"],
                grade_probs @ self.grades,
                grade > 0,
                grade,
                matrix_column(grade_probs),
            )

        schema = "doc_id bigint, severity double, toxic boolean, grade int, chances array<double>"
        return map_blocks(select_texts(docs), predict_block, schema)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> DataFrame:
    """Fit a model on the labelled documents and run ``SeverityModel.predict`` on every row.

    Null and empty texts score the same as a text with none of the model's terms. Rows with a
    duplicate or null id are each scored, and identical texts get identical scores. Without labels,
    every severity is 0.
    """
    return fit_severity(docs, labels, max_documents).predict(docs)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_terms: int = 2_048,
    penalty: float = 0.5,
) -> SeverityModel:
    """Fit shared weights and ordered thresholds on at most ``max_documents`` labelled texts.

    ``labels`` maps ``doc_id`` to a grade in the ``toxic`` column: 0 for non-toxic, with any number
    of higher grades. The model uses the ``max_terms`` terms most strongly associated with grades
    above 0. ``penalty`` is the L1 regularization strength, which shrinks unneeded weights to 0.
    """
    sample = sample_by_hash(
        get_document_labels(docs, labels, "toxic"), max_documents, "doc_id"
    )
    examples = store(join_sample_texts(docs, sample))
    terms = _select_informative_terms(examples, max_terms)

    def featurize_block(block: pa.RecordBatch) -> tuple:
        text_idx, *features = _build_sparse_features(block["text"], terms)
        counts = np.bincount(text_idx, minlength=len(block))
        return (
            block["doc_id"],
            block["grade"],
            *(to_list_array(array, counts) for array in features),
        )

    schema = "doc_id bigint, grade int, term array<smallint>, value array<float>"
    table = map_blocks(examples, featurize_block, schema).toArrow().sort_by("doc_id")
    term_lists, value_lists = (
        table[name].combine_chunks() for name in ("term", "value")
    )
    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            terms, np.zeros(len(terms)), np.append(grades, 0)[:1], np.zeros(0)
        )
    text_idx = lengths_to_parent_indices(term_lists.value_lengths().to_numpy())
    features = (
        text_idx,
        term_lists.flatten().to_numpy(),
        value_lists.flatten().to_numpy(),
    )
    weights, thresholds = _fit_cumulative_link(*features, levels, len(terms), penalty)
    return SeverityModel(terms, weights, grades, thresholds)


def _hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem."""
    words = Texts.of(column).lower().words(ALPHANUMERIC)
    text_idx = words.owners
    lengths = words.lengths
    prefixes = words.heads()
    text_idx_chunks = [text_idx]
    hash_chunks = [words.hashes()]
    for n_bytes in _STEM_LENGTHS:
        long_words = np.flatnonzero(lengths >= n_bytes)
        text_idx_chunks.append(text_idx[long_words])
        hash_chunks.append(splitmix64(prefixes[long_words] & (256**n_bytes - 1)))
    return np.concatenate(text_idx_chunks), (
        np.concatenate(hash_chunks) >> (64 - _TERM_BITS)
    ).view(np.int64)


def _build_sparse_features(
    column: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return COO features: text index, index into the sorted ``terms`` and log-scaled count."""
    text_idx, hashes = _hash_terms(column)
    prefilter = np.zeros(2**_FILTER_BITS, bool)
    prefilter[terms >> (_TERM_BITS - _FILTER_BITS)] = True
    candidates = np.flatnonzero(prefilter[hashes >> (_TERM_BITS - _FILTER_BITS)])
    matches = candidates[np.isin(hashes[candidates], terms)]
    packed_keys = text_idx[matches] << 32 | np.searchsorted(terms, hashes[matches])
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    return (
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        np.log2(1 + counts, dtype=np.float32),
    )


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most significantly overrepresented in toxic texts, using a G-test."""

    def count_doc_frequencies(block: pa.RecordBatch) -> tuple:
        text_idx, hashes = _hash_terms(block["text"])
        packed_keys = np.sort(hashes * len(block) + text_idx)
        term_hashes, text_idx = np.divmod(
            packed_keys[np.diff(packed_keys, prepend=-1) > 0], len(block)
        )
        group_starts = np.flatnonzero(np.diff(term_hashes, prepend=-1))
        is_toxic = (block["grade"].to_numpy() > 0).astype(np.int64)
        n_texts = np.diff(group_starts, append=len(term_hashes))
        return (
            term_hashes[group_starts],
            n_texts,
            np.add.reduceat(is_toxic[text_idx], group_starts),
        )

    n_all, n_all_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("grade") > 0)
    ).first()
    partial_counts = map_blocks(
        examples, count_doc_frequencies, "term bigint, n bigint, n_toxic bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    n, n_toxic = F.col("n"), F.col("n_toxic")
    alt_log_likelihood = _log_likelihood(n_toxic, n) + _log_likelihood(
        n_all_toxic - n_toxic, n_all - n
    )
    g_statistic = 2 * (
        alt_log_likelihood - _log_likelihood(F.lit(n_all_toxic), F.lit(n_all))
    )
    significant_terms = totals.where(
        (n_toxic * n_all > n * n_all_toxic) & (g_statistic >= _MIN_G_STATISTIC)
    )
    return np.sort(
        significant_terms.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
    )


def _log_likelihood(successes: Column, n: Column) -> Column:
    return sum(
        F.when(count > 0, count * F.log(count / n)).otherwise(0)
        for count in (successes, n - successes)
    )


def _fit_cumulative_link(
    text_idx: np.ndarray,
    term_idx: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    n_terms: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds. Threshold gaps are fitted in log space to preserve ordering."""

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.exp(np.clip(params[n_terms + 1 :], -20, 20))
        return params[:n_terms], np.cumsum([params[n_terms], *gaps])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = np.bincount(text_idx, weights[term_idx] * values, len(levels))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = bounds[levels] - scores
        upper = bounds[levels + 1] - scores
        gap_factor = -np.expm1(lower - upper)
        smooth_abs = np.hypot(weights, _PENALTY_SMOOTHING)
        losses = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        grad_lower = sigmoid(lower) + 1 / gap_factor - 1
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)

        grad_weights = np.bincount(
            term_idx, -(grad_lower + grad_upper)[text_idx] * values, n_terms
        )
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        gradient = np.concatenate(
            [grad_weights + penalty * weights / smooth_abs, grad_gaps]
        )
        return losses.sum() + penalty * smooth_abs.sum(), gradient

    return unpack_params(
        minimize(objective, np.zeros(n_terms + levels.max()), max_steps=400)
    )
