"""64-bit hashes of many words, windows or substrings at once, as numpy arrays.

A run of symbols hashes to the sum of symbol value times a power of an odd
base, modulo 2^64. Running sums give the hash of any run from its two ends:
the base is odd, so dividing out the position is a multiplication.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one, so that every bit depends on every bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.ones(1 << bits, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    return _powers(base, max(16, int(n - 1).bit_length() if n > 1 else 1))[:n]


class RunHashes:
    """Hashes of runs of one array of symbols (bytes or code points)."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        values = mix(symbols.astype(np.uint64) + np.uint64(1)) if n < 1024 else _symbol_values(symbols)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers(BASE, n), out=self.sums[1:])
        self.inverse = powers(INVERSE, n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One scrambled hash for each run [start, end)."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@lru_cache(maxsize=1)
def _table() -> np.ndarray:
    return mix(np.arange(1, 0x10000 + 1, dtype=np.uint64))


def _symbol_values(symbols: np.ndarray) -> np.ndarray:
    """mix(symbol + 1), by table for the common symbols."""
    table = _table()
    if symbols.dtype == np.uint8 or symbols.max(initial=0) < len(table):
        return table[symbols]
    return mix(symbols.astype(np.uint64) + np.uint64(1))
