"""Text columns as flat byte arrays, so that words are found and hashed with
array operations instead of a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
_powers: dict[str, np.ndarray] = {}


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and where each row begins (one
    more entry than rows).  A null row is empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return text[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_blocks(column: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """Slices of whole rows with at most ``most_bytes`` of text each (one row
    at least), which bounds the memory of the array operations."""
    _, bounds = flat_text(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield column.slice(start, end - start)
        start = end


def word_spans(text: np.ndarray, bounds: np.ndarray, classes: np.ndarray):
    """Every run of bytes of one class inside a row; class 0 separates runs.

    Returns the runs' starts and ends and, for each row, the number of its
    first run (one more entry than rows)."""
    kind = classes[text]
    edge = np.ones(len(text) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1]) if len(text) else None
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    real = kind[edges[:-1]] != 0
    starts, ends = edges[:-1][real], edges[1:][real]
    return starts, ends, np.searchsorted(starts, bounds)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _table(name: str, base: int, size: int) -> np.ndarray:
    if len(_powers.get(name, ())) < size:
        steps = np.full(max(size, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name]


class SpanHasher:
    """64-bit hashes of any spans of one byte array.

    A span's polynomial is the difference of two prefix sums, divided by the
    power at its start, so a span costs the same however long it is."""

    def __init__(self, text: np.ndarray, alphabet: np.ndarray):
        codes = scramble(alphabet.astype(np.uint64) + np.uint64(1))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes[text] * _table("up", _BASE, len(text))[: len(text)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _table("down", pow(_BASE, -1, 1 << 64), len(self.sums))
        return scramble((self.sums[ends] - self.sums[starts]) * down[starts])
