"""A fixed map from integers to integers with vectorised lookup."""

from __future__ import annotations

import numpy as np


class IntMap:
    """Two-table cuckoo hashing: each key lies in one of two places, so a lookup reads at most two."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self.missing = missing
        self.shift = np.uint64(64 - max(4, int(1.5 * len(keys)).bit_length()))
        rng = np.random.default_rng(1)
        while not self._build(keys, values, rng):
            pass

    def _place(self, keys: np.ndarray, table: int) -> np.ndarray:
        return ((keys.astype(np.uint64) * self.factors[table]) >> self.shift).astype(np.int64)

    def _build(self, keys: np.ndarray, values: np.ndarray, rng: np.random.Generator) -> bool:
        self.factors = rng.integers(1 << 62, 1 << 63, 2).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        slots = 1 << (64 - int(self.shift))
        homes = [self._place(keys, t).tolist() for t in (0, 1)]
        tables = [[-1] * slots, [-1] * slots]
        for item in range(len(keys)):
            table = 0
            for _ in range(500):
                home = homes[table][item]
                item, tables[table][home] = tables[table][home], item
                if item < 0:
                    break
                table = 1 - table
            else:
                return False
        rows = [np.array(t) for t in tables]
        self.keys = [np.where(r >= 0, keys[r], -1) for r in rows] if len(keys) else [np.full(slots, -1)] * 2
        self.values = [np.where(r >= 0, values[r], self.missing) for r in rows] if len(keys) else [np.full(slots, self.missing)] * 2
        return True

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key (not negative), ``missing`` for unknown keys."""
        at = self._place(keys, 0)
        hit = self.keys[0][at] == keys
        out = np.where(hit, self.values[0][at], self.missing)
        rest = np.flatnonzero(~hit)
        at = self._place(keys[rest], 1)
        out[rest] = np.where(self.keys[1][at] == keys[rest], self.values[1][at], self.missing)
        return out
