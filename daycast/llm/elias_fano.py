"""Elias-Fano coding of rising integers, with vectorised search on the coded form."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Code strictly rising ``values`` below ``universe``.

    The low bits are stored as they are, in 8, 16 or 32 bits each; the high parts become a bit
    vector with a one per value and a zero per step of the high part.  ``zeros`` counts the zeros
    before each word of that vector.
    """
    share = max(universe // max(len(values), 1), 1).bit_length()
    bits = next(size for size in (8, 16, 32) if size >= min(share, 32))
    high = (values >> np.uint64(bits)).astype(np.int64)
    ones = np.zeros((((universe >> bits) + len(values) + 2) // 64 + 1) * 64, np.uint8)
    ones[high + np.arange(len(values))] = 1
    words = np.packbits(ones, bitorder="little").view(np.uint64)
    zeros = 64 - np.bitwise_count(words).astype(np.int64)
    low = values.astype({8: np.uint8, 16: np.uint16, 32: np.uint32}[bits])
    return {"low": low, "words": words, "zeros": np.concatenate([[0], np.cumsum(zeros)[:-1]])}


def _zero_place(coded: dict[str, np.ndarray], number: np.ndarray) -> np.ndarray:
    """Where the zero of each number (from 0) stands in the bit vector."""
    word = np.searchsorted(coded["zeros"], number, side="right") - 1
    left = (number - coded["zeros"][word]).astype(np.uint64)
    rest, place = ~coded["words"][word], np.zeros(len(number), np.uint64)
    for width in (32, 16, 8, 4, 2, 1):
        width = np.uint64(width)
        below = np.bitwise_count(rest & ((np.uint64(1) << width) - np.uint64(1))).astype(np.uint64)
        jump = (left >= below) * width
        left -= below * (jump > 0)
        rest >>= jump
        place += jump
    return word * 64 + place.astype(np.int64)


def find(coded: dict[str, np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The index of each query among the values, or -1."""
    low = coded["low"]
    if not len(low):
        return np.full(len(queries), -1)
    high = (queries >> np.uint64(8 * low.itemsize)).astype(np.int64)
    end = _zero_place(coded, high) - high
    start = np.where(high > 0, _zero_place(coded, np.maximum(high - 1, 0)) - high + 1, 0)
    wanted, last = queries.astype(low.dtype), end
    # Binary search for the first low part that is not smaller, inside the values of equal high part.
    for _ in range(int((end - start).max(initial=0)).bit_length()):
        middle = (start + end) >> 1
        smaller = (start < end) & (low[np.minimum(middle, len(low) - 1)] < wanted)
        start, end = np.where(smaller, middle + 1, start), np.where(smaller, end, np.maximum(middle, start))
    at = np.minimum(start, len(low) - 1)
    return np.where((start < last) & (low[at] == wanted), at, -1)
