"""Vectorised hashes of words and word sequences over UTF-8 bytes.

A sequence hash is a polynomial over 64-bit integers.  Prefix sums and powers
of the base's inverse give the hash of any slice in constant time, so every
window of a text costs a few numpy operations, whatever its length.
"""

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_tables = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base; the table grows to the longest text a worker meets."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = _tables[base] = np.multiply.accumulate(table)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SliceHasher:
    """Hashes of slices of one integer sequence."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.prefix = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values.astype(np.uint64, copy=False) * _powers(BASE, n), out=self.prefix[1:])
        self.inverse = _powers(INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` consecutive values."""
        count = len(self.prefix) - size
        return mix((self.prefix[size:] - self.prefix[:count]) * self.inverse[:count])


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word (run of bytes other than ASCII white space)."""
    raw = np.frombuffer(data, dtype=np.uint8)
    outside = np.ones(len(raw) + 2, dtype=bool)
    outside[1:-1] = _SEPARATOR[raw]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    return SliceHasher(raw.astype(np.uint64) + np.uint64(1))(edges[0::2], edges[1::2])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every run of ``size`` consecutive values."""
    count, span, low = len(values) - size + 1, 1, values
    while span * 2 <= size:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:count], low[size - span:size - span + count])
