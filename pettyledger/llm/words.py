"""Vectorised 64-bit hashes of words and of runs of words, for many texts at a time."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse for positions up to n."""
    if len(_powers[0]) <= n:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            values = np.full(max(n + 1, 1 << 20), factor, np.uint64)
            values[0] = 1
            _powers[i] = np.multiply.accumulate(values)
    return _powers


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, in order, where each text's words begin, and each word's first and end byte.

    Words are runs of bytes other than blank and U+0009 to U+000D. The second array has one more
    entry than there are texts; byte positions are those in the texts joined by a blank.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    gap = SPACE[joined]
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    if len(starts) > len(ends):  # only if no blank followed the last word
        ends = np.append(ends, len(joined))
    forward, inverse = _powers_up_to(len(joined))
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[joined] * forward[:len(joined)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    return hashes, np.searchsorted(starts, begins), starts, ends


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words; runs may span two texts, which callers leave out."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mixed(total)
