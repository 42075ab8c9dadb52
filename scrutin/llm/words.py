"""Word hashes of whole texts as NumPy arrays, without a Python object per word."""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 20  # bytes hashed at a time; a cut never splits a word
ODD = 0x9E3779B97F4A7C15
_lower = bytes(range(256)).lower()

# a byte's code in a word (its lower-case value plus 1, so that ASCII case doesn't count), or 0 where it separates words
SPACED = np.array([0 if b == 32 or 9 <= b <= 13 else _lower[b] + 1 for b in range(256)], np.uint16)
CASED = np.array([0 if b == 32 or 9 <= b <= 13 else b + 1 for b in range(256)], np.uint16)  # tells upper from lower case
ALNUM = np.array([_lower[b] + 1 if b > 127 or chr(b).isalnum() else 0 for b in range(256)], np.uint16)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 12), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def word_hashes(text: bytes | None, codes: np.ndarray = SPACED, first: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of every word of a text; words with equal ``codes`` have equal 64-bit hashes.

    A word's hash is a polynomial over its bytes, read off running sums over the text. With
    ``first``, only so many bytes from the word's beginning count.
    """
    if not text:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = codes[np.frombuffer(text, np.uint8)]
    if len(code) > CHUNK:
        gaps = np.append(np.flatnonzero(code == 0), len(code))
        parts, at = [], 0
        while at < len(code):
            end = len(code) if at + CHUNK >= len(code) else int(gaps[max(np.searchsorted(gaps, at + CHUNK), np.searchsorted(gaps, at)) - 1])
            if end <= at:  # one word fills the chunk
                end = int(gaps[np.searchsorted(gaps, at + 1)])
            parts.append([x + s for x, s in zip(_hashed(code[at:end], first), (np.uint64(0), at, at))])
            at = end
        return tuple(np.concatenate(x) for x in zip(*parts))
    return _hashed(code, first)


def _hashed(code: np.ndarray, first: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(code) + 2, bool)
    inside[1:-1] = code != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * powers(ODD, len(code)), out=sums[1:])
    last = ends if first is None else np.minimum(ends, starts + first)
    return mix((sums[last] - sums[starts]) * powers(pow(ODD, -1, 2**64), len(code))[starts]), starts, ends


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total *= np.uint64(ODD)
        total += hashes[i : i + n]
    return mix(total + np.uint64(size))
