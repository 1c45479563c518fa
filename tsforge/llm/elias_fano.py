"""Elias-Fano coding of increasing integer sequences, searched many values at a time."""

from __future__ import annotations

import numpy as np

#: For every so many bits of the unary part, the number of zeros before is stored.
BLOCK_BITS = 256
_U = np.uint64


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that hold the increasing 64-bit `values`: about 2 bits each more than log2(range / n)."""
    n = len(values)
    low_bits = min(57, int(np.log2(max(1.0, float(values[-1]) / n)))) if n else 0
    high = (values >> _U(low_bits)).astype(np.int64)
    marks = np.zeros(n + (int(high[-1]) if n else 0) + 2, bool)
    marks[high + np.arange(n)] = True
    zeros = np.concatenate([[0], np.cumsum(~marks)])[::BLOCK_BITS]
    low = [np.zeros(0, np.uint8)]
    for at in range(0, n, 1 << 16):  # multiples of eight values fill whole bytes
        part = values[at : at + (1 << 16), None] >> np.arange(low_bits, dtype=np.uint64) & _U(1)
        low.append(np.packbits(part.astype(np.uint8).ravel(), bitorder="little"))
    pad = np.zeros(16, np.uint8)
    return {
        "shape": np.array([n, low_bits, int(high[-1]) if n else -1], np.int64),
        "low": np.concatenate([*low, pad]),
        "high": np.concatenate([np.packbits(marks, bitorder="little"), pad]),
        "zeros": zeros.astype(np.uint32),
    }


def _words(data: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """At least 57 bits from each bit position on."""
    view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return view[bit >> 3] >> (bit & 7).astype(np.uint64)


def _bucket_end(arrays: dict[str, np.ndarray], bucket: np.ndarray) -> np.ndarray:
    """Place of the zero that closes each bucket in the unary part."""
    high = arrays["high"]
    block = np.searchsorted(arrays["zeros"], bucket.astype(np.uint32), "right") - 1
    place, rest = block * BLOCK_BITS, bucket - arrays["zeros"][block]
    active = np.arange(len(bucket))
    mask = _U((1 << 56) - 1)
    while len(active):
        zeros = ~_words(high, place[active]) & mask
        count = np.bitwise_count(zeros).astype(np.int64)
        beyond = rest[active] >= count
        far = active[beyond]
        rest[far] -= count[beyond]
        place[far] += 56
        here, zeros = active[~beyond], zeros[~beyond]
        left, at = rest[here], place[here]
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(zeros & _U((1 << step) - 1)).astype(np.int64)
            skip = left >= below
            left -= below * skip
            at += step * skip
            zeros = np.where(skip, zeros >> _U(step), zeros)
        place[here] = at
        active = far
    return place


def find(arrays: dict[str, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in the sequence, or -1.

    The upper bits lead to a bucket; a successor search over the lower bits ends there.
    """
    n, low_bits, last = (int(x) for x in arrays["shape"])
    out = np.full(len(wanted), -1, np.int64)
    bucket = (wanted >> _U(low_bits)).astype(np.int64)
    inside = np.flatnonzero((bucket <= last) & (bucket >= 0))
    if not n or not len(inside):
        return out
    bucket, target = bucket[inside], wanted[inside] & _U((1 << low_bits) - 1)
    start = np.where(bucket > 0, _bucket_end(arrays, np.maximum(bucket - 1, 0)) + 1 - bucket, 0)
    # A bucket's elements are a run of ones; only long runs need another search.
    ones = _words(arrays["high"], start + bucket)
    size = np.bitwise_count(ones & ~(ones + _U(1))).astype(np.int64)
    long = np.flatnonzero(size > 56)
    size[long] = _bucket_end(arrays, bucket[long]) - bucket[long] - start[long]
    stop = end = start + size
    mask, low = _U((1 << low_bits) - 1), arrays["low"]
    open_ = np.flatnonzero(start < stop)
    stop = stop.copy()
    while len(open_):
        middle = (start[open_] + stop[open_]) >> 1
        less = (_words(low, middle * low_bits) & mask) < target[open_]
        start[open_[less]] = middle[less] + 1
        stop[open_[~less]] = middle[~less]
        open_ = open_[start[open_] < stop[open_]]
    hit = np.flatnonzero(start < end)
    hit = hit[(_words(low, start[hit] * low_bits) & mask) == target[hit]]
    out[inside[hit]] = start[hit]
    return out
