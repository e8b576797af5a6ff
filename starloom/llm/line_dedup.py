"""Corpus-wide removal of exact and near-duplicate lines."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    iter_bounded_slices,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from starloom.llm.corpus import deduplicate_by_doc_id, select_texts
from starloom.llm.groups import find_duplicate_rows, store
from starloom.llm.text import Texts, Words, hash64, hash128, map_blocks
from starloom.operators.skew import LookupTable, salted_join

_LINE_SCHEMA = (
    "doc_id bigint, line_no int, high bigint, low bigint, part_keys array<bigint>"
)

# Placeholder in a variant for a word deleted from this line, from the matching line, or from both.
_GAP_HASH = np.uint64(0x9E3779B97F4A7C15)

_WORDS_PER_BATCH = 1_000_000


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines``, leaving all others unchanged.

    Returns one row per document with ``doc_id``, ``text``, ``n_lines`` (before removal),
    ``n_removed`` and ``removed``, an array of structs with ``line_no``, ``source_id``,
    ``source_line_no`` and ``distance``.

    A null text is treated as one empty line. A document whose lines are all removed is kept with an
    empty text. See ``deduplicate_by_doc_id`` for how duplicate and null ids are handled.
    """
    texts = deduplicate_by_doc_id(select_texts(docs))
    entry = F.struct("line_no", "source_id", "source_line_no", "distance")
    duplicates = _find_duplicate_lines(texts, max_edits, min_words)
    removed_by_doc = duplicates.groupBy("doc_id").agg(
        F.collect_list(entry).alias("removed")
    )
    annotated = texts.join(removed_by_doc.hint("merge"), "doc_id", "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce(F.sort_array("removed"), F.array()).alias("removed"),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed.line_no"
    )
    return annotated.select(
        "doc_id",
        F.array_join(
            F.transform(retained_line_nos, lambda i: F.get("lines", i)), "\n"
        ).alias("text"),
        F.size("lines").alias("n_lines"),
        F.size("removed").alias("n_removed"),
        "removed",
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Find every line that matches an earlier line exactly or within ``max_edits`` word edits.

    An edit inserts, deletes or replaces one word. Near-duplicate matching requires both lines to
    have at least ``min_words`` words. Whitespace only separates words, and blank lines are never
    duplicates. Lines are ordered by ``doc_id`` and the zero-based ``line_no``; the earlier line may
    itself be a duplicate.

    Returns ``doc_id``, ``line_no``, ``source_id``, ``source_line_no`` and ``distance``. The source
    is the first exact match or, if there is none, the first line within ``max_edits``.
    """
    return _find_duplicate_lines(
        deduplicate_by_doc_id(select_texts(docs)), max_edits, min_words
    )


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    lines = store(
        map_blocks(
            texts, partial(_fingerprint_lines, max_edits, min_words), _LINE_SCHEMA
        )
    )
    location = F.struct("doc_id", "line_no")
    exact_matches = find_duplicate_rows(
        lines.drop("part_keys"), "high", "low", source=F.min(location)
    )
    later_matches = exact_matches.where(location != F.col("source"))
    exact_duplicates = store(
        later_matches.select("doc_id", "line_no", "source", F.lit(0).alias("distance"))
    )

    # A line has two variants per word, so only expand candidates that share a segment key.
    distinct_lines = lines.join(exact_duplicates, ["doc_id", "line_no"], "left_anti")
    segment_keys = store(
        distinct_lines.select("doc_id", "line_no", F.explode("part_keys").alias("key"))
    )
    candidates = (
        find_duplicate_rows(segment_keys, "key")
        .groupBy("doc_id")
        .agg(F.collect_set("line_no"))
    )
    near_duplicates = _find_near_duplicates(
        _rank_lines(texts, store(candidates.toDF("doc_id", "line_nos"))), max_edits
    )
    duplicates = exact_duplicates.unionByName(near_duplicates).select(
        "doc_id", "line_no", "source.*", "distance"
    )
    return store(
        duplicates.toDF("doc_id", "line_no", "source_id", "source_line_no", "distance")
    )


def _rank_lines(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate line's ``text``, ``place`` and a ``rank`` increasing in corpus order."""
    split_texts = texts.join(LookupTable(candidates).hinted, "doc_id").withColumn(
        "text", F.split("text", "\n")
    )
    candidate_lines = split_texts.withColumn("line_no", F.explode("line_nos")).select(
        "doc_id", "line_no", F.get("text", "line_no").alias("text")
    )
    ordered = store(candidate_lines).orderBy("doc_id", "line_no")
    location = F.struct("doc_id", "line_no")
    rank = F.monotonically_increasing_id()
    return store(ordered.select(rank.alias("rank"), location.alias("place"), "text"))


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Join lines on their deletion neighborhoods and verify each candidate pair's edit distance.

    A variant's key encodes its gap positions, so all lines with the same key are within
    ``max_edits`` of each other. Each line is therefore paired only with the earliest line for that
    key, avoiding an all-pairs comparison.
    """

    def generate_variants(block: pa.RecordBatch) -> tuple:
        words = Texts.of(block["text"]).words()
        line_idx, keys = _compute_variant_keys(words.hashes(), words.counts, max_edits)
        return block["rank"].to_numpy()[line_idx], keys.view(np.int64)

    def compute_distances(block: pa.RecordBatch) -> tuple:
        text_columns = (
            block[name].cast(pa.binary()).to_pylist()
            for name in ("text", "source_text")
        )
        distances = [
            _bounded_edit_distance(left.split(), right.split(), max_edits)
            for left, right in zip(*text_columns)
        ]
        return block["place"], block["source"], distances

    variants = map_blocks(
        lines, generate_variants, "rank bigint, key bigint", block_bytes=256 * 1024
    )
    key_matches = find_duplicate_rows(
        store(variants), "key", first=F.min("rank")
    ).where("first < rank")
    pairs = store(lines.join(key_matches.select("rank", "first").distinct(), "rank"))
    text_pairs = salted_join(
        pairs, lines.toDF("first", "source", "source_text"), ["first"]
    )
    location_type = "struct<doc_id: bigint, line_no: int>"
    scored = map_blocks(
        text_pairs,
        compute_distances,
        f"place {location_type}, source {location_type}, distance int",
    )
    verified = scored.where(F.col("distance") <= max_edits)
    earliest = verified.groupBy("place").agg(
        F.min(F.struct("source", "distance")).alias("match")
    )
    return earliest.select("place.*", "match.*")


def _fingerprint_lines(max_edits: int, min_words: int, block: pa.RecordBatch) -> tuple:
    words = Texts.of(block["text"]).words()
    line_offsets = words.lines()
    non_blank = np.flatnonzero(np.diff(line_offsets))
    start = line_offsets[non_blank]
    end = line_offsets[non_blank + 1]
    doc_idx = words.text_of(start)
    line_feeds = np.flatnonzero(words.texts.classes() == ord("\n"))
    line_no = non_blank - np.searchsorted(line_feeds, words.texts.offsets)[doc_idx]
    keys = _compute_segment_keys(words, start, end - start, max_edits, min_words)
    return (
        block["doc_id"].take(doc_idx),
        line_no,
        *hash128(words.phrases(start, end)),
        keys,
    )


def _compute_segment_keys(
    words: Words,
    line_starts: np.ndarray,
    lengths: np.ndarray,
    max_edits: int,
    min_words: int,
) -> pa.Array:
    """Compute blocking keys per line, such that lines within ``max_edits`` share at least one.

    If the shorter of two such lines is split into ``max_edits + 1`` segments, at least one segment
    appears unchanged at nearly the same position in the longer (Li, Deng, Wang and Feng, 2011).
    """
    entries, n_segments = [], max_edits + 1
    for length_diff, segment in np.ndindex(n_segments, n_segments):
        line_idx = np.flatnonzero(lengths - length_diff >= min_words)
        shorter_length, edits_after = (
            lengths[line_idx] - length_diff,
            max_edits - segment,
        )
        start, end = (
            line_starts[line_idx] + shorter_length * boundary // n_segments
            for boundary in (segment, segment + 1)
        )
        for shift in range(
            max(-segment, length_diff - edits_after),
            min(segment, length_diff + edits_after) + 1,
        ):
            entries.append(
                (
                    line_idx,
                    shorter_length * n_segments + segment,
                    start + shift,
                    end + shift,
                )
            )
    line_idx, segment_id, start, end = np.hstack(entries)
    keys = (
        hash64(words.phrases(start, end)) + splitmix64(segment_id.astype(np.uint64))
    ).view(np.int64)
    line_order = np.argsort(line_idx, kind="stable")
    return to_list_array(
        keys[line_order], np.bincount(line_idx, minlength=len(lengths))
    )


def _compute_variant_keys(
    hashes: np.ndarray, lengths: np.ndarray, n_gaps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line index and key of every variant with ``n_gaps`` gaps, given word hashes.

    A gap either replaces a deleted word or is inserted where a word was deleted from the matching
    line. A key is a position-weighted sum of word hashes, so the last gap takes constant time per
    variant using two prefix sums.
    """
    offsets = lengths_to_offsets(lengths)
    positions = concat_ranges(0, lengths)
    weights = splitmix64(np.arange(1, lengths.max() + 3, dtype=np.uint64)) | 1
    prefix_sums, shifted_sums = (
        np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * weights[positions + shift])]
        )
        for shift in (0, 1)
    )
    if n_gaps == 0:
        return np.arange(len(lengths)), np.diff(prefix_sums[offsets])

    line_idx = lengths_to_parent_indices(2 * lengths + 1)
    gap_pos, is_deletion = np.divmod(concat_ranges(0, 2 * lengths + 1), 2)
    start = offsets[line_idx]
    end = offsets[line_idx + 1]
    if n_gaps == 1:
        suffix_start = start + gap_pos + is_deletion
        suffix_sum = np.where(
            is_deletion,
            prefix_sums[end] - prefix_sums[suffix_start],
            shifted_sums[end] - shifted_sums[suffix_start],
        )
        return (
            line_idx,
            prefix_sums[start + gap_pos]
            - prefix_sums[start]
            + _GAP_HASH * weights[gap_pos]
            + suffix_sum,
        )

    results = []
    sizes = lengths[line_idx] + 1 - is_deletion
    for chunk in iter_bounded_slices(sizes, _WORDS_PER_BATCH):
        variant_idx = chunk.start + lengths_to_parent_indices(sizes[chunk])
        word_pos = concat_ranges(0, sizes[chunk])
        source_idx = (
            start[variant_idx]
            + word_pos
            - (word_pos >= gap_pos[variant_idx]) * (1 - is_deletion[variant_idx])
        )
        variant_hashes = np.where(
            word_pos == gap_pos[variant_idx], _GAP_HASH, hashes[source_idx]
        )
        parent_idx, keys = _compute_variant_keys(
            variant_hashes, sizes[chunk], n_gaps - 1
        )
        results.append((line_idx[chunk][parent_idx], keys))
    return tuple(map(np.concatenate, zip(*results)))


def _bounded_edit_distance(left: Sequence, right: Sequence, bound: int) -> int:
    """Return the edit distance if it is at most ``bound``, otherwise some value above ``bound``."""
    prefix_len = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if prefix_len is None:
        return abs(len(left) - len(right))
    if bound == 0:
        return 1
    edit_steps = ((1, 1), (1, 0), (0, 1))
    return 1 + min(
        _bounded_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], bound - 1
        )
        for a, b in edit_steps
    )
