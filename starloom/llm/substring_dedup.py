"""Deduplicate passages across a corpus by hashing lines or paragraphs."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from starloom.llm.corpus import deduplicate_by_doc_id, select_texts
from starloom.llm.groups import find_duplicate_rows, store
from starloom.llm.text import (
    Texts,
    Words,
    hash_ngrams,
    hash128,
    map_blocks,
    slice_bytes,
)
from starloom.operators.skew import LookupTable, salted_join

UNITS = ("line", "paragraph")

_OCCURRENCE_SCHEMA = (
    "doc_id bigint, first int, n_words int, ends_text boolean, high bigint, low bigint"
)
_SOURCE_COLUMNS = ["source_id", "source_first"]
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_removed_chars bigint, "
    "removed array<struct<start: bigint, end: bigint, source_id: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 32,
    sure_words: int | None = 50,
) -> DataFrame:
    """Keep the first occurrence of each ``line`` or ``paragraph`` and remove later duplicates.

    Units are compared by their words after ASCII lowercasing; paragraphs end at blank lines.
    Occurrences are ordered by ``doc_id``, then by position. Adjacent or overlapping duplicates are
    merged into one passage, which is removed only if it has at least ``min_words`` words, so that
    short common phrases do not fragment a text.

    A passage pasted into the middle of a line duplicates no whole line. To catch it, n-grams of
    ``min_words`` words selected by winnowing are also units, as are the windows of ``sure_words``
    words around the boundaries of the passages they find. This guarantees that any sequence of
    ``sure_words`` words that occurs earlier is fully removed. Pass ``sure_words=None`` to match
    only whole lines or paragraphs.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_removed_chars`` and
    ``removed``: each passage's ``start`` and ``end`` in code points of the original text, and the
    ``source_id`` of the document that retains its beginning. Trailing whitespace is removed along
    with a passage.

    Null and fully duplicated texts become empty. Duplicate and null ids are handled as described
    in ``deduplicate_by_doc_id``.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; use 'line' or 'paragraph'")
    if not 1 <= min_words <= (sure_words or min_words):
        raise ValueError("min_words must be from 1 to sure_words")
    texts = deduplicate_by_doc_id(select_texts(docs))
    unit_hashes = map_blocks(
        texts, partial(_hash_units, unit, min_words, sure_words), _OCCURRENCE_SCHEMA
    )
    duplicates = _find_duplicate_units(unit_hashes)
    if sure_words is not None and sure_words > min_words:
        anchors = LookupTable(
            _find_anchors(duplicates, min_words, sure_words - min_words)
        ).hinted
        hash_windows = partial(_hash_anchor_windows, min_words, sure_words)
        window_hashes = map_blocks(
            texts.join(anchors, "doc_id"), hash_windows, _OCCURRENCE_SCHEMA
        )
        duplicates = duplicates.union(_find_duplicate_units(window_hashes))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("first", "n_words", "source_id"))
    )
    spans_by_doc = (
        duplicates.where("is_repeat")
        .groupBy("doc_id")
        .agg(sorted_spans.alias("repeats"))
    )
    texts_with_spans = texts.join(store(spans_by_doc).hint("merge"), "doc_id", "left")
    return map_blocks(
        texts_with_spans, partial(_remove_passages, min_words), _RESULT_SCHEMA
    )


def _find_duplicate_units(unit_hashes: DataFrame) -> DataFrame:
    """Return all occurrences of duplicated units, each with the location of the first one."""
    location = F.struct("doc_id", "first")
    duplicates = find_duplicate_rows(
        store(unit_hashes), "high", "low", kept=F.min(location)
    )
    source_cols = [
        F.col("kept")[field].alias(name)
        for field, name in zip(("doc_id", "first"), _SOURCE_COLUMNS)
    ]
    is_repeat = (location != F.col("kept")).alias("is_repeat")
    return store(
        duplicates.select(
            "doc_id", "first", "n_words", "ends_text", *source_cols, is_repeat
        )
    )


def _find_anchors(duplicates: DataFrame, run: int, margin: int) -> DataFrame:
    """Return ``anchors`` per ``doc_id``: start positions of n-grams that may extend a passage.

    An n-gram qualifies if one of its duplicates lies less than ``margin`` words from a passage
    boundary with more text beyond it. A fully duplicated text has none, so needs no second pass.
    """
    first = F.col("first")
    end = F.col("first") + F.col("n_words")
    doc_window = Window.partitionBy("doc_id").orderBy("first")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    passage_window = Window.partitionBy("doc_id", "start")
    can_extend_left = (F.col("start") > 0) & (first - margin < F.col("start"))
    can_extend_right = ~F.max("ends_text").over(passage_window) & (
        end + margin > F.max(end).over(passage_window)
    )
    boundary_ngrams = (
        duplicates.where("is_repeat")
        .withColumn("start", F.when(first > F.coalesce(prev_max_end, F.lit(-1)), first))
        .withColumn("start", F.max("start").over(doc_window))
        .withColumn("is_open", can_extend_left | can_extend_right)
        .where(F.col("is_open") & (F.col("n_words") == run))
    )
    ngrams = duplicates.where(F.col("n_words") == run).select(
        "doc_id", "first", *_SOURCE_COLUMNS
    )
    anchor_ngrams = salted_join(
        ngrams, boundary_ngrams.select(*_SOURCE_COLUMNS).distinct(), _SOURCE_COLUMNS
    )
    return anchor_ngrams.groupBy("doc_id").agg(F.collect_list("first").alias("anchors"))


def _hash_units(
    unit: str, min_words: int, sure_words: int | None, block: pa.RecordBatch
) -> tuple:
    words = Texts.of(block["text"]).lower().words()
    boundaries = words.lines()
    if unit == "paragraph":
        boundaries = np.concatenate(
            [boundaries[1:][np.diff(boundaries) == 0], words.first]
        )
    boundaries = np.unique(boundaries)
    starts, ends = boundaries[:-1], boundaries[1:]
    if sure_words is not None:
        ngram_starts = _winnow(words, min_words, sure_words)
        starts = np.concatenate([starts, ngram_starts])
        ends = np.concatenate([ends, ngram_starts + min_words])
    return _build_occurrences(block, words, starts, ends)


def _hash_anchor_windows(run: int, stretch: int, block: pa.RecordBatch) -> tuple:
    """Hash every window of ``stretch`` words that contains the ``run``-word n-gram at an anchor."""
    words = Texts.of(block["text"]).lower().words()
    text_idx = lengths_to_parent_indices(block["anchors"].value_lengths().to_numpy())
    anchors = block["anchors"].flatten().to_numpy()
    min_start = np.maximum(anchors + run - stretch, 0)
    max_start = np.minimum(anchors, words.counts[text_idx] - stretch)
    starts = np.unique(
        concat_ranges(
            words.first[text_idx] + min_start, np.maximum(max_start - min_start + 1, 0)
        )
    )
    return _build_occurrences(block, words, starts, starts + stretch)


def _build_occurrences(
    block: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    text_idx = words.text_of(starts)
    position_cols = (
        starts - words.first[text_idx],
        ends - starts,
        ends == words.first[text_idx + 1],
    )
    return (
        block["doc_id"].take(text_idx),
        *position_cols,
        *hash128(words.phrases(starts, ends)),
    )


def _winnow(words: Words, run: int, stretch: int) -> np.ndarray:
    """Return the start of the minimum-hash ``run``-word n-gram in each ``stretch``-word window.

    This is winnowing (Schleimer, Wilkerson and Aiken, 2003): neighbouring windows usually select
    the same n-gram, and identical windows always do.
    """
    hashes = hash_ngrams(words.hashes(), run)
    min_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = run
    while width < stretch:
        step = min(width - run + 1, stretch - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    window_starts = concat_ranges(
        words.first[:-1], np.maximum(words.counts - stretch + 1, 0)
    )
    ngram_starts = (min_keys[window_starts] & 0xFFFFFFFF).astype(np.int64)
    return ngram_starts[np.diff(ngram_starts, prepend=-1) > 0]


def _remove_passages(min_words: int, block: pa.RecordBatch) -> tuple:
    texts = Texts.of(block["text"])
    words = texts.words()
    text_idx, start_word, end_word, source_ids = _merge_duplicate_spans(
        words, block["repeats"], min_words
    )
    start_byte = words.starts[start_word]
    text_ends = texts.offsets[1:] - 1
    end_byte = np.minimum(
        np.append(words.starts, len(texts.data))[end_word], text_ends[text_idx]
    )

    n_passages = np.bincount(text_idx, minlength=len(texts))
    segment_starts = np.sort(np.concatenate([texts.offsets[:-1], end_byte]))
    segments = list(
        slice_bytes(
            texts.data, segment_starts, np.sort(np.concatenate([start_byte, text_ends]))
        )
    )
    bounds = lengths_to_offsets(n_passages + 1).tolist()
    deduped_texts = pa.array(
        [b"".join(segments[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()
    )

    start_char = texts.code_points(text_idx, start_byte)
    end_char = texts.code_points(text_idx, end_byte)
    n_removed_chars = np.bincount(text_idx, end_char - start_char, len(texts)).astype(
        np.int64
    )
    spans = pa.StructArray.from_arrays(
        [start_char, end_char, source_ids], ["start", "end", "source_id"]
    )
    return (
        block["doc_id"],
        deduped_texts.view(pa.string()),
        n_removed_chars,
        to_list_array(spans, n_passages),
    )


def _merge_duplicate_spans(
    words: Words, spans: pa.ListArray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans and keep those with at least ``min_words`` words.

    Returns the text index, start word, end word and source id of each merged span.
    """
    text_idx = lengths_to_parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    starts, n_words, source_ids = (
        field.to_numpy() for field in spans.flatten().flatten()
    )
    starts = starts + words.first[text_idx]
    max_end = np.maximum.accumulate(starts + n_words)
    is_start = (np.diff(text_idx, prepend=-1) > 0) | (starts > np.roll(max_end, 1))
    ends = max_end[np.roll(is_start, -1)]
    is_long = ends - starts[is_start] >= min_words
    return (
        text_idx[is_start][is_long],
        starts[is_start][is_long],
        ends[is_long],
        source_ids[is_start][is_long],
    )
