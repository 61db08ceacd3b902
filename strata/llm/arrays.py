"""Texts of an Arrow batch as flat arrays: words, their distinct values and sizes.

A task receives documents as Arrow batches.  Handling them word by word in
Python would cost microseconds per word; here the bytes of a whole slice of
documents lie in one array, spaces are found by table lookup, and each
distinct word of the slice is looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text; a longer text is a batch of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(texts: pa.Array, ending: str = "") -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts or binary values (null: none), each followed by ``ending``, and the offsets of each."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if ending:
        texts = pc.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_binary()) for x in (ending.encode(), b"")))
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose value i is ``data[offsets[i]:offsets[i + 1]]``, without copying."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of one text starts and ends."""
    edges = np.diff(np.concatenate(([True], SPACE[np.frombuffer(data, np.uint8)], [True])).astype(np.int8))
    return np.flatnonzero(edges < 0), np.flatnonzero(edges > 0)


@dataclass
class Words:
    """Words of a slice: document i holds words ``bounds[i]`` to ``bounds[i + 1]``, word j is ``distinct[codes[j]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and return.

    ``lower`` lower-cases A to Z and leaves all other letters as they are.
    """
    data, offsets = flat_bytes(texts, "\n")
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = ~SPACE[data]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(before & ~inside)
    cuts = np.concatenate(([0], np.cumsum(ends - starts)))
    encoded = binary_array(data[inside], cuts).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False), np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit integers in which each input bit moves about half of the output bits."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hashes(values: pa.Array) -> np.ndarray:
    """A stable unsigned 64-bit hash of each binary value."""
    import xxhash

    return np.fromiter((xxhash.xxh3_64_intdigest(v) for v in values.to_pylist()), np.uint64, len(values))


def per_document(values: np.ndarray, bounds: np.ndarray, how: np.ufunc = np.add) -> np.ndarray:
    """``how`` over the values of each document, 0 for documents without values."""
    out = np.zeros(len(bounds) - 1, dtype=values.dtype)
    full = bounds[:-1] < bounds[1:]
    if full.any():
        out[full] = how.reduceat(values, bounds[:-1][full])
    return out
