"""Vectorized tokenization and hashing for blocks of UTF-8 encoded texts."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

# Text processing uses tens of bytes of memory per input byte, so tasks work in blocks of this size.
BLOCK_BYTES = 2 * 1024 * 1024


def build_byte_table(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1, others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded blocks of rows. It must return the columns of ``schema``.

    Each block holds at most ``block_bytes`` bytes in ``column``, unless it is a single larger row.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            for row_slice in iter_bounded_slices(sizes, block_bytes):
                yield pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)
        # Workers are reused, and Arrow's pool retains freed memory that NumPy cannot use.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """Iterate over ``data[start:end]`` for each pair of offsets."""
    return map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, each newline-terminated so that no word or line spans two texts."""

    data: bytes
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> "Texts":
        encoded = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return Texts(
            b"\n".join([*encoded, b""]),
            lengths_to_offsets([len(text) + 1 for text in encoded]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, preserving byte offsets."""
        return replace(self, data=self.data.lower())

    def classes(self, table: bytes | None = None) -> np.ndarray:
        """Map each byte through ``table``, or return the raw bytes if no table is given."""
        return np.frombuffer(
            self.data.translate(table) if table else self.data, np.uint8
        )

    def eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        """Read a little-endian 64-bit integer at each byte position."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)[
            positions
        ]

    def words(self, table: bytes = NOT_SPACE) -> "Words":
        """Tokenize into maximal runs of bytes of one class in ``table``; class 0 is a delimiter."""
        classes = self.classes(table)
        boundaries = np.concatenate(
            [[0], np.flatnonzero(classes[1:] != classes[:-1]) + 1]
        )
        word_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return Words(
            self,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, self.offsets),
        )

    def code_points(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero((self.classes() & 0xC0) == 0x80)
        bounds = np.stack([self.offsets[text_idx], positions])
        return np.diff(bounds - np.searchsorted(continuations, bounds), axis=0)[0]


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges. Text ``i`` contains the words ``first[i]:first[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The text index of each word."""
        return lengths_to_parent_indices(self.counts)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the text index for each given word index."""
        return np.searchsorted(self.first, word_idx, "right") - 1

    def column(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.stack([self.starts, self.ends], axis=1).ravel()
        gaps_and_words = to_binary_array(
            self.texts.classes(), np.diff(boundaries, prepend=0)
        )
        return gaps_and_words.take(np.arange(1, len(boundaries), 2))

    def heads(self) -> np.ndarray:
        """Return each word's prefix of up to eight bytes as a little-endian integer."""
        masks = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
        return self.texts.eight_bytes(self.starts) & masks[np.minimum(self.lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. The first and last eight bytes fully cover most words."""
        lengths = self.lengths
        hashes = splitmix64(self.heads()) + lengths.view(np.uint64)
        over_8 = np.flatnonzero(lengths > 8)
        hashes[over_8] = splitmix64(
            splitmix64(hashes[over_8]) + self.texts.eight_bytes(self.ends[over_8] - 8)
        )
        over_16 = over_8[lengths[over_8] > 16]
        hashes[over_16] = hash64(
            slice_bytes(self.texts.data, self.starts[over_16], self.ends[over_16])
        )
        return hashes

    def lines(self) -> np.ndarray:
        """Return the index of each line's first word, followed by the total word count."""
        line_feeds = np.flatnonzero(self.texts.classes() == ord("\n"))
        return np.concatenate([[0], np.searchsorted(self.starts, line_feeds)])

    def phrases(
        self, start_words: np.ndarray, end_words: np.ndarray
    ) -> Iterator[bytes]:
        """Join the words in each range ``[start_words[i], end_words[i])`` with single spaces."""
        all_words = pa.LargeListArray.from_arrays([0, len(self)], self.column())
        joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        offsets = lengths_to_offsets(self.lengths + 1)
        return slice_bytes(
            joined, offsets[start_words], np.maximum(offsets[end_words] - 1, 0)
        )


def hash64(values: Iterator[bytes]) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def hash128(values: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 128-bit XXH3 hash of each value as two signed 64-bit halves."""
    halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values)), "<i8")
    return halves[0::2].copy(), halves[1::2].copy()


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one hash per complete sliding window of ``n`` words."""
    width = 1
    while width < n:
        step = min(width, n - width)
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
        width += step
    return splitmix64(hashes)
