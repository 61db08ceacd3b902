"""Canonical Huffman codes of bounded length, coded and decoded with array operations.

A code is stored as one length per symbol.  Shorter codes come first and
symbols of equal length ascend, which fixes all code words.  The bit offset of
every ``STRIDE``-th symbol is kept beside the bits, so a reader can start
there, and all stretches are decoded side by side: each step looks up one
symbol of every stretch in a table.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
STRIDE = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths up to ``max_bits`` for the symbols with a count (others: 0), by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(max_bits):
        merged = np.concatenate((weights, packages))
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for leaf in reversed(levels):
        leaves = int(leaf[:take].sum())
        lengths[used[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


class Code:
    """Code words for the given lengths, and the table that decodes them."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        self.bits = int(self.lengths.max()) if len(used) else 1
        spans = np.int64(1) << (self.bits - self.lengths[order])
        self.words = np.zeros(len(lengths), np.uint64)
        self.words[order] = (np.cumsum(spans) - spans) >> (self.bits - self.lengths[order])
        table = np.repeat(order, spans)
        self.symbol = np.zeros(1 << self.bits, np.int32)
        self.symbol[: len(table)] = table

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of the symbols, and the bit offset of every ``STRIDE``-th of them."""
        sizes = self.lengths[symbols]
        ends = np.cumsum(sizes)
        at = ends - sizes
        # Each word lies in one or two 32-bit cells; the parts do not overlap, so their sum is their union.
        placed = self.words[symbols] << (64 - (at & 31) - sizes).astype(np.uint64)
        cells = (int(ends[-1]) + 31) // 32 if len(ends) else 0
        packed = np.bincount(at >> 5, (placed >> np.uint64(32)).astype(np.float64), cells + 1)[: cells + 1]
        packed += np.bincount((at >> 5) + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), cells + 1)[: cells + 1]
        return packed[:cells].astype(">u4").tobytes(), at[::STRIDE]

    def decode(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """All symbols of stretches that start at the given bit offsets of ``data`` and hold ``sizes`` symbols each."""
        data = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        first = np.cumsum(sizes) - sizes
        out = np.empty(int(sizes.sum()), np.int32)
        order = np.argsort(-sizes, kind="stable")  # stretches that end sooner drop off the end
        at, place = starts[order].astype(np.int64), first[order]
        for k in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes[order], -k, side="left"))
            at, place = at[:live], place[:live]
            peek = (window[at >> 3] >> (32 - self.bits - (at & 7)).astype(np.uint32)) & np.uint32((1 << self.bits) - 1)
            found = self.symbol[peek]
            out[place + k] = found
            at = at + self.lengths[found]
        return out
