"""Detect credentials in text with pattern rules and a CRF tagger over token shape and context."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.arrays import matrix_column, lengths_to_offsets
from starloom.llm.corpus import select_texts
from starloom.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from starloom.llm.fitting import sample_by_hash, join_sample_texts
from starloom.llm.groups import store
from starloom.llm.secret_examples import inject_synthetic_secrets
from starloom.llm.secret_rules import RULES, Rule, Span, rule_spans
from starloom.llm.text import (
    ALPHANUMERIC,
    NOT_SPACE,
    Texts,
    Words,
    build_byte_table,
    map_blocks,
)

TAGGER_SPAN_KIND = "tagged"

# A token is a run of alphanumerics, or a run of any other single non-whitespace character.
_TOKEN_CLASSES = bytes(
    NOT_SPACE[byte] * (ALPHANUMERIC[byte] or byte + 2) for byte in range(256)
)

# A token's shape packs its character classes, adjacency to its neighbours and length bucket.
_CHAR_CLASSES = [
    build_byte_table(pattern)
    for pattern in (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[\x80-\xFF]")
]
_CHAR_CLASS_BITS = bytes(
    sum(table[byte] << bit for bit, table in enumerate(_CHAR_CLASSES))
    for byte in range(256)
)
_DIGIT_BIT = 4
_LENGTH_BUCKETS = np.searchsorted([1, 3, 5, 7, 11, 15, 19, 23, 31], np.arange(33))
_N_SHAPES = 64 * (_LENGTH_BUCKETS[-1] + 1)

# Documents are bucketed by code density: the fraction of tokens starting with these characters.
_IS_CODE_PUNCTUATION = np.frombuffer(build_byte_table(rb"""[=:;{}"'_/]"""), bool)
_CODE_DENSITY_THRESHOLDS = (0.01, 0.05, 0.15)

# Relative positions of the tokens that supply a token's word and shape features.
_WORD_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_CONTEXT_RADIUS = 4

_WINDOW_TOKENS = 16
_WINDOWS_PER_TEXT = 6
_MAX_VOCAB_SIZE = 1_000


@dataclass(frozen=True)
class SecretTagger:
    """A CRF tagger with its vocabulary of word hashes and the rules it supplements."""

    vocabulary: np.ndarray
    crf: Crf
    rules: tuple[Rule, ...]

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in code points) per row.

        All rule matches are included. Tagger spans have the kind ``tagged`` and are dropped if
        contained in a rule match. Spans are sorted by start, then by rule.
        """
        schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
        return map_blocks(
            select_texts(docs), self._scan_block, schema, block_bytes=1024 * 1024
        )

    def _scan_block(self, block: pa.RecordBatch) -> tuple:
        tokens = Texts.of(block["text"]).words(_TOKEN_CLASSES)
        positions, hashes, shapes, density_buckets = _extract_token_attributes(tokens)
        tags = self.crf.tag(
            _features(self.vocabulary, hashes, shapes, density_buckets),
            positions - _CONTEXT_RADIUS,
        )

        rule_matches = rule_spans(block["text"], self.rules)
        tagger_spans = [[] for _ in range(len(block))]
        for text_idx, start, end in _tags_to_spans(tokens, tags):
            tagger_spans[text_idx].append((TAGGER_SPAN_KIND, start, end))
        return block["doc_id"], list(map(_merged, rule_matches, tagger_spans))


def scan_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, max_documents: int = 1_000
) -> DataFrame:
    """Fit a tagger on this corpus and run ``SecretTagger.scan`` on every row.

    Null and empty texts have no spans. Rows with a duplicate or null id are each scanned.
    """
    return fit_tagger(docs, rules, max_documents).scan(docs)


def fit_tagger(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, max_documents: int = 1_000
) -> SecretTagger:
    """Train a tagger on at most ``max_documents`` unlabelled texts from the corpus.

    Positive labels come from rule matches and from synthetic credentials in other formats injected
    into the training copies of the texts. Only a few windows are sampled from each text.
    """
    doc_ids = store(select_texts(docs).select("doc_id").dropna().distinct())
    texts = join_sample_texts(docs, sample_by_hash(doc_ids, max_documents, "doc_id"))
    array_columns = ("hashes", "shapes", "kinds", "tags")
    schema = ", ".join(
        ["doc_id bigint", *(f"{name} array<bigint>" for name in array_columns)]
    )
    table = (
        map_blocks(texts, partial(_sample_training_windows, rules), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    hashes, shapes, density_buckets, tags = (
        table[name]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _WINDOW_TOKENS + 2 * _CONTEXT_RADIUS)
        for name in array_columns
    )
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    vocabulary = unique_hashes[np.argsort(-counts, kind="stable")[:_MAX_VOCAB_SIZE]]
    features = np.stack(
        list(_features(vocabulary, hashes, shapes, density_buckets)), axis=2
    )
    crf = fit_crf(
        features, tags[:, _CONTEXT_RADIUS:-_CONTEXT_RADIUS], _feature_offsets()[-1]
    )
    return SecretTagger(vocabulary, crf, rules)


def _extract_token_attributes(tokens: Words) -> tuple[np.ndarray, ...]:
    """Return token positions, hashes, shapes and code density buckets.

    The positions index into the other three arrays, which are zero-padded around each text.
    """
    texts, text_idx = tokens.texts, tokens.owners
    adjacent_to_prev = tokens.starts == np.roll(tokens.ends, 1)
    char_class_bits = np.bitwise_or.reduceat(
        texts.classes(_CHAR_CLASS_BITS), tokens.starts
    )
    length_buckets = _LENGTH_BUCKETS[
        np.minimum(tokens.lengths, len(_LENGTH_BUCKETS) - 1)
    ]
    shapes = (
        char_class_bits
        + 16 * adjacent_to_prev
        + 32 * np.roll(adjacent_to_prev, -1)
        + 64 * length_buckets
    )
    hashes = replace(tokens, texts=texts.lower()).hashes().view(np.int64)
    n_punctuation = np.bincount(
        text_idx[_IS_CODE_PUNCTUATION[texts.classes()[tokens.starts]]],
        minlength=len(texts),
    )
    density_buckets = np.searchsorted(
        _CODE_DENSITY_THRESHOLDS, n_punctuation / np.maximum(tokens.counts, 1)
    )

    positions = np.arange(len(tokens)) + _CONTEXT_RADIUS * (text_idx + 1)
    padded = np.zeros((3, len(tokens) + _CONTEXT_RADIUS * (len(texts) + 1)), np.int64)
    for attribute, values in zip(padded, (hashes, shapes, density_buckets[text_idx])):
        attribute[positions] = values
    return positions, *padded


def _feature_offsets() -> np.ndarray:
    sizes = [_MAX_VOCAB_SIZE + 1] * len(_WORD_OFFSETS) + [_N_SHAPES] * len(
        _SHAPE_OFFSETS
    )
    return lengths_to_offsets([*sizes, _N_SHAPES * (len(_CODE_DENSITY_THRESHOLDS) + 1)])


def _features(
    vocabulary: np.ndarray,
    hashes: np.ndarray,
    shapes: np.ndarray,
    density_buckets: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield one index array per feature, excluding ``_CONTEXT_RADIUS`` tokens at either end."""
    vocab_indices = pc.index_in(
        pa.array(hashes.ravel()), pa.array(vocabulary)
    ).fill_null(_MAX_VOCAB_SIZE)
    word_ids = vocab_indices.to_numpy().reshape(hashes.shape)
    feature_templates = [
        *((word_ids, shift) for shift in _WORD_OFFSETS),
        *((shapes, shift) for shift in _SHAPE_OFFSETS),
        (density_buckets * _N_SHAPES + shapes, 0),
    ]
    for (attribute, shift), offset in zip(feature_templates, _feature_offsets()):
        yield attribute[
            ..., _CONTEXT_RADIUS + shift : attribute.shape[-1] - _CONTEXT_RADIUS + shift
        ] + offset


def _sample_training_windows(rules: tuple[Rule, ...], block: pa.RecordBatch) -> tuple:
    """Sample a few windows per text around secrets or tokens with digits, plus one at random."""
    doc_ids = []
    windows = []
    encoded_texts = block["text"].cast(pa.binary()).to_pylist()
    for doc_id, raw_text in zip(block["doc_id"].to_pylist(), encoded_texts):
        rng = np.random.default_rng(doc_id % 2**64)
        text, spans = inject_synthetic_secrets(
            raw_text.decode(errors="replace"), doc_id, rng.choice([3, 6, 30])
        )
        column = pa.array([text])
        tokens = Texts.of(column).words(_TOKEN_CLASSES)
        _, *attributes = _extract_token_attributes(tokens)
        tags = np.pad(
            _spans_to_tags(tokens, rule_spans(column, rules, group=1)[0] + spans),
            _CONTEXT_RADIUS,
        )
        padded = np.pad([*attributes, tags], ((0, 0), (_WINDOW_TOKENS, _WINDOW_TOKENS)))

        candidates = np.flatnonzero((attributes[1] & _DIGIT_BIT > 0) | (tags == BEGIN))
        centers = rng.permutation(
            candidates[np.diff(candidates, prepend=-_CONTEXT_RADIUS) > _CONTEXT_RADIUS]
        )
        for center in [
            *centers[: _WINDOWS_PER_TEXT - 1],
            _CONTEXT_RADIUS + rng.integers(len(tokens)),
        ]:
            start = center + _WINDOW_TOKENS - _CONTEXT_RADIUS
            while padded[-1, start] == INSIDE:
                start -= 1
            doc_ids.append(doc_id)
            windows.append(
                padded[
                    :,
                    start - _CONTEXT_RADIUS : start + _WINDOW_TOKENS + _CONTEXT_RADIUS,
                ]
            )
    return doc_ids, *map(matrix_column, np.stack(windows, axis=1))


def _spans_to_tags(tokens: Words, spans: list[Span]) -> np.ndarray:
    """Convert the spans of one text to BIO token tags. Later spans overwrite earlier ones."""
    text_idx = np.zeros(len(tokens), np.int64)
    starts, ends = (
        tokens.texts.code_points(text_idx, offsets)
        for offsets in (tokens.starts, tokens.ends)
    )
    tags = np.full(len(tokens), OUTSIDE)
    for _, start, end in spans:
        first_token = np.searchsorted(ends, start, "right")
        tags[first_token : np.searchsorted(starts, end)] = INSIDE
        tags[first_token] = BEGIN
    return tags


def _tags_to_spans(tokens: Words, tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    first_tokens = np.flatnonzero(tags == BEGIN)
    last_tokens = np.flatnonzero((tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE))
    text_idx = tokens.text_of(first_tokens)
    starts = tokens.texts.code_points(text_idx, tokens.starts[first_tokens])
    ends = tokens.texts.code_points(text_idx, tokens.ends[last_tokens])
    return zip(text_idx.tolist(), starts.tolist(), ends.tolist())


def _merged(ruled: list[Span], tagged: list[Span]) -> list[Span]:
    merged, max_end = [], 0
    for kind, start, end in sorted(ruled + tagged, key=lambda span: span[1]):
        if kind != TAGGER_SPAN_KIND or end > max_end:
            merged.append((kind, start, end))
        max_end = max(max_end, end)
    return merged
