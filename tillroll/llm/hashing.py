"""Vectorised hashes of words, windows and sets for Arrow batches of texts.

All hashes have 64 bits and depend on content only, so every task, machine and
run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of each number over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 18), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def _sums(codes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _power(_BASE, len(codes)), dtype=np.uint64)])


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each ``size`` consecutive codes."""
    if len(codes) < size:
        return np.empty(0, np.uint64)
    sums = _sums(codes)
    return mix((sums[size:] - sums[:-size]) * _power(_INVERSE, len(codes) - size + 1))


BYTES = mix(np.arange(1, 257, dtype=np.uint64))
#: As BYTES, with A-Z as a-z.
LOWER_BYTES = BYTES.copy()
LOWER_BYTES[65:91] = BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


class Words(NamedTuple):
    """Words of several texts: their hashes, byte positions, and the first word of each text."""

    codes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: bytes


def read_words(texts: list[bytes], letters: np.ndarray = BYTES) -> Words:
    """Words are runs of characters other than space and \\t to \\r."""
    data = b" ".join([b"", *texts, b""])
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[raw].view(np.int8))) + 1
    begin, end = edges[::2], edges[1::2]
    sums = _sums(letters[raw])
    codes = mix((sums[end] - sums[begin]) * _power(_INVERSE, len(raw))[begin])
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(codes, begin, end, np.searchsorted(begin, starts), data)


def small_parts(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 18) -> Iterator[
        tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts batches into parts of about ``most`` bytes of text, one row at least; null is an empty text."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        start = total = 0
        for i, text in enumerate(texts):
            if i > start and total + len(text) > most:
                yield batch.slice(start, i - start), texts[start:i]
                start, total = i, 0
            total += len(text)
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 500) -> Iterator[pa.Table]:
    """Cuts sorted batches into tables of about ``rows`` rows; no value of ``key`` is spread over two."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        start = 0
        for cut in np.flatnonzero(np.concatenate([[last is not None and last != keys[0]], keys[1:] != keys[:-1]])).tolist():
            if sum(b.num_rows for b in held) + cut - start >= rows:
                yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
                held, start = [], cut
        held.append(batch.slice(start))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)
