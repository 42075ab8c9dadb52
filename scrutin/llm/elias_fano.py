"""Elias-Fano coding of sorted integers, with look-ups of whole arrays at once."""

from __future__ import annotations

import numpy as np

U = np.uint64


def set_bits(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """64-bit words with ``values`` or-ed in at sorted word numbers."""
    words = np.zeros(size, U)
    if len(places):
        first = np.flatnonzero(np.diff(places, prepend=-1))
        words[places[first]] = np.bitwise_or.reduceat(values, first)
    return words


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays for a non-decreasing sequence: fixed low bits side by side, and the high parts in unary."""
    n = len(values)
    width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
    at = np.arange(n, dtype=np.int64) * width
    low, shift = values & U((1 << width) - 1), (at & 63).astype(U)
    lows = set_bits(at >> 6, low << shift, n * width // 64 + 2)
    over = (at & 63) + width > 64
    lows |= set_bits((at[over] >> 6) + 1, low[over] >> (U(64) - shift[over]), len(lows))
    ones = (values >> U(width)).astype(np.int64) + np.arange(n)
    high = set_bits(ones >> 6, U(1) << (ones & 63).astype(U), (int(ones[-1]) >> 6) + 2 if n else 1)
    before = np.append(0, np.cumsum(np.bitwise_count(high), dtype=np.int64))[:-1]
    return {"lows": lows, "high": high, "before": before.astype(np.uint32), "size": np.array([n, width], np.int64)}


class EliasFano:
    """Reads the arrays of ``encode``; they may be memory-mapped."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.lows, self.high, self.before = arrays["lows"], arrays["high"], arrays["before"].astype(np.int64)
        self.n, self.width = (int(x) for x in arrays["size"])
        self.zeros_before = np.arange(len(self.high)) * 64 - self.before

    def select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """The place of the k-th (from 0) one or zero among the high bits."""
        before = self.before if ones else self.zeros_before
        word = np.searchsorted(before, k, "right") - 1
        rest, bits = k - before[word], self.high[word] if ones else ~self.high[word]
        place = word * 64
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & U((1 << half) - 1)).astype(np.int64)
            skip = rest >= count
            rest, place = rest - count * skip, place + half * skip
            bits = np.where(skip, bits >> U(half), bits)
        return place

    def low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.width
        word, shift = at >> 6, (at & 63).astype(U)
        bits = self.lows[word] >> shift | (self.lows[word + 1] << U(1)) << (U(63) - shift)
        return bits & U((1 << self.width) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at some places."""
        return (self.select(i, True) - i).astype(U) << U(self.width) | self.low(i)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, found) of values: a binary search for the successor among the values with the same high part."""
        if not self.n:
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        high, low = (values >> U(self.width)), values & U((1 << self.width) - 1)
        last = (len(self.high) * 64 - self.n) - 1
        inside = high <= U(last)
        high = np.where(inside, high, U(0)).astype(np.int64)
        end = self.select(high, False) - high
        at = np.where(high > 0, self.select(np.maximum(high - 1, 0), False) + 1 - high, 0)
        first, stop, active = at.copy(), np.where(inside, end, at), np.arange(len(values))
        while len(active := active[first[active] < stop[active]]):
            middle = (first[active] + stop[active]) >> 1
            below = self.low(middle) < low[active]
            first[active[below]] = middle[below] + 1
            stop[active[~below]] = middle[~below]
        found = np.zeros(len(values), bool)
        hit = np.flatnonzero(inside & (first < end))
        found[hit] = self.low(first[hit]) == low[hit]
        return first, found
