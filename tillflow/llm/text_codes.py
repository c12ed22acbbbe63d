"""Texts as arrays of character codes, and hashed n-grams over them."""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SMALL = 0x3100
_LETTER = np.array([chr(i).isalnum() for i in range(_SMALL)])
_UPPER = np.array([chr(i).isupper() for i in range(_SMALL)])


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def lower_codes(text: str) -> np.ndarray:
    """Codes of the text in lower case, one for each of its characters."""
    lower = text.lower()
    return codes_of(lower if len(lower) == len(text) else
                    "".join(c.lower() if len(c.lower()) == 1 else c for c in text))


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Letters and digits; all characters past the tables count as letters."""
    return _LETTER[np.minimum(codes, _SMALL - 1)] | (codes >= _SMALL)


def is_upper(codes: np.ndarray) -> np.ndarray:
    return _UPPER[np.minimum(codes, _SMALL - 1)] & (codes < _SMALL)


def gram_buckets(codes: np.ndarray, size: int, bits: int) -> np.ndarray:
    """For each position where one fits, the bucket of the ``size`` characters from there."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = (h + codes[i:i + n] + np.uint64(1)) * MULTIPLIER
        h ^= h >> np.uint64(31)
    return (h >> np.uint64(64 - bits)).astype(np.int64)


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of every word, words being runs of characters other than ASCII white space."""
    inside = (codes > 32) | ((codes < 9) | ((codes > 13) & (codes < 32)))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    kept = codes[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(kept)) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), MULTIPLIER, np.uint64))
    return mix(np.add.reduceat(kept * powers[place], first))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
