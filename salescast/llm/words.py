"""Vectorised splitting and hashing of text: numpy over whole batches instead of Python per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE, WORD, SYMBOL = 0, 1, 2

_KIND = np.full(256, SYMBOL, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = SPACE
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = WORD
_KIND[128:] = WORD
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Tokens(NamedTuple):
    """Tokens of a run of texts: 64-bit hash, kind (WORD or SYMBOL), owning text, first and end byte."""

    hash: np.ndarray
    kind: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


RUN_BYTES = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    return _usual_powers(base)[:n] if n <= RUN_BYTES + 1 else _new_powers(base, n)


def _new_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache
def _usual_powers(base: int) -> np.ndarray:
    return _new_powers(base, RUN_BYTES + 1)


def texts_of(column: pa.Array, max_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a binary Arrow column into runs of whole texts: `first row, bytes, text offsets`.

    A run holds at most `max_bytes` unless one text alone is longer, which bounds the working memory of
    everything computed per byte. Nulls are empty texts.
    """
    column = column.fill_null(b"").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Split texts into words (letters, digits, all non-ASCII) and runs of symbols, compared without ASCII case."""
    kinds = _KIND[data]
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = kinds[1:] != kinds[:-1]
    breaks[offsets] = True
    edges = np.flatnonzero(breaks)
    start, end = edges[:-1], edges[1:]
    solid = kinds[start] != SPACE if len(start) else np.zeros(0, bool)
    start, end = start[solid], end[solid]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    hashes = (sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    owner = np.searchsorted(offsets, start, "right") - 1
    return Tokens(hashes, kinds[start] if len(start) else np.zeros(0, np.uint8), owner, start, end)
