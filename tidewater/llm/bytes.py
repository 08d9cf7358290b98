"""Whole Arrow batches of texts as byte arrays, for NumPy work without a loop over texts."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; longer texts are slices of their own.
SLICE_BYTES = 1 << 18
MAX_KEPT_POWERS = 1 << 22

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = 0x9E3779B97F4A7C15
_BASE = 0x5851F42D4C957F2D


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` (or binary values) end to end, and the bounds of each; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about ``max_bytes``, one text at least."""
    if not len(texts):
        return
    _, bounds = utf8(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX[0]
    values = values ^ (values >> np.uint64(27))
    values = values * _MIX[1]
    return values ^ (values >> np.uint64(31))


def step(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The ``n``-th of a row of independent hashes of each value."""
    return mix(values + np.uint64(_STEP) * n.astype(np.uint64))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run, from prefix sums of a polynomial modulo 2**64."""
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse modulo 2**64, kept while a worker lives unless very many."""
    size = 1 << max(n - 1, SLICE_BYTES).bit_length()

    def make() -> tuple[np.ndarray, np.ndarray]:
        rows = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            rows.append(np.cumprod(row))
        return rows[0], rows[1]

    return worker_value(f"powers_{size}", make) if size <= MAX_KEPT_POWERS else make()


def worker_value(name: str, make: Callable):
    """A value that outlives a task: made once per Python worker process and name.

    Functions reach the workers by value, so their own module globals are new in each task.
    """
    home = sys.modules.setdefault("_tidewater_worker_values", types.ModuleType("_tidewater_worker_values"))
    if not hasattr(home, name):
        setattr(home, name, make())
    return getattr(home, name)
