"""Word and substring hashes of whole texts, computed on Arrow's byte buffers.

A text is its UTF-8 bytes; a word is a longest run of bytes other than space and
the controls 0x09 to 0x0D. Every substring has a 64-bit hash that depends on its
bytes alone, so equal substrings of different texts, tasks and runs agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Powers that a process keeps, so that one very long text doesn't leave large tables behind.
KEPT_POWERS = 1 << 21
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
#: Bytes of ASCII letters and digits and of all other scripts.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; up to KEPT_POWERS of them are kept."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
        if len(table) <= KEPT_POWERS:
            _powers[base] = table
    return table[:n]


def slices(column: pa.Array, target: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of whole texts of about `target` bytes.

    Yields (first row, bytes, offsets of the texts in these bytes). Null counts as empty.
    """
    column = pc.fill_null(pc.cast(column, pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + target, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hash of the bytes; `substring_hash` takes differences of it."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def substring_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; a word never crosses texts.

    `in_word` says for each byte value whether it belongs to words.
    """
    n = len(data)
    if not n:
        empty = np.empty(0, np.int64)
        return empty, empty, empty
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return start, np.flatnonzero(closes) + 1, np.searchsorted(offsets, start, "right") - 1


def text_hashes(column: pa.Array) -> np.ndarray:
    """Hash of each whole text."""
    parts = [np.empty(0, np.uint64)]
    for _, data, offsets in slices(column):
        parts.append(substring_hash(prefix_hashes(data), offsets[:-1], offsets[1:]))
    return np.concatenate(parts)
