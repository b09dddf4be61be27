"""Karp-Rabin hashes of all windows of a sequence at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread integers over 64 bits (the splitmix64 finaliser)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_tables: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from a table that grows with the longest sequence."""
    if base not in _tables or len(_tables[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _tables[base] = np.multiply.accumulate(steps)
    return _tables[base][:n]


class Windows:
    """Window hashes of ``values`` modulo 2**64: equal windows have equal hashes wherever they
    stand. Any window length costs one pass."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values) * powers(_BASE, n), dtype=np.uint64)])
        self.shift = powers(_INVERSE, n + 1)

    def of(self, length: int) -> np.ndarray:
        """The hash of the window that starts at each position and fits."""
        n = max(len(self.sums) - length, 0)
        return mixed((self.sums[length:] - self.sums[:n]) * self.shift[:n])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each window ``starts[i]:ends[i]``."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts])
