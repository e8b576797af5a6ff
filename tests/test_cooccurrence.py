"""Tests for the per-task memory usage of co-occurrence counting and scoring."""

import tracemalloc

import numpy as np
import pyarrow as pa
from starloom.operators.cooccurrence import _build_bitmaps

N_CELLS = 1_000_000


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_build_bitmaps_does_not_copy_entire_input():
    audiences = pa.chunked_array(
        [pa.array(list(np.arange(N_CELLS).reshape(100, -1) % 20_000))]
    )
    bitmaps, peak_bytes = measure_peak_memory(lambda: _build_bitmaps(audiences))
    assert np.bitwise_count(bitmaps).sum(axis=1).tolist() == [10_000] * 100 + [0]
    assert peak_bytes < 8 * N_CELLS
