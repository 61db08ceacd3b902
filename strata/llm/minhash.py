"""Near duplicates by fast similarity sketches, banding and exact verification.

A sketch has a fixed number of coordinates, and two sets agree in each with a
probability equal to their Jaccard similarity.  It is filled in rounds.  Each
round throws every n-gram into one hashed coordinate, where the smallest hash
stays; later rounds only fill coordinates that are still empty.  A large set
is done after one or two rounds, where classic min-hashing would hash each
n-gram once for every coordinate.  If as many rounds as there are coordinates
were not enough, each further round fills one coordinate for certain, so every
set ends up with a whole sketch, whatever its size.

Bands of coordinates are the keys under which similar documents meet; their
full sets decide (see ``linking``).
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from strata.llm.arrays import mix
from strata.llm.linking import linked_groups

BAND_ROWS = 6
# Odds that two sets of just the required similarity share no band.
MISSED = 1e-7
ROUND_BITS = 12


def sketches(gram: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each set of distinct 64-bit hashes; all ones for an empty set."""
    rows = len(bounds) - 1
    empty = np.uint64(2**64 - 1)
    out = np.full((rows, size), empty)
    doc = np.repeat(np.arange(rows), np.diff(bounds))
    for turn in range(2 * size):
        if not len(doc):
            break
        value = mix(gram + np.uint64((2 * turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        at = ((value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        # An earlier round counts as smaller, whatever the hash.
        ranked = np.uint64(turn << 64 - ROUND_BITS) | mix(value) >> np.uint64(ROUND_BITS)
        np.minimum.at(out.reshape(-1), doc * size + at, ranked)
        open_ = (out == empty).any(axis=1)[doc] if turn < 8 or turn % 8 == 0 else np.ones(len(doc), bool)
        doc, gram = doc[open_], gram[open_]
    return out


def bands(gram: np.ndarray, bounds: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and key of each of the ``count`` bands of every set that is not empty."""
    full = np.flatnonzero(np.diff(bounds))
    sketch = sketches(gram, bounds, count * BAND_ROWS)[full].reshape(-1, count, BAND_ROWS)
    key = np.broadcast_to(np.arange(count, dtype=np.uint64), sketch.shape[:2])
    for k in range(BAND_ROWS):
        key = mix(key + sketch[:, :, k])
    return np.repeat(full, count), key.reshape(-1)


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of word n-grams have a Jaccard
    similarity of ``percent`` or more.  ``component_id`` is the smallest id
    reachable by links, and the document of that id is the one to keep.  Links
    are confirmed on the full sets; a pair of just the required similarity is
    overlooked with odds of 1 to 10 million, a closer one with smaller ones.
    Null ids are linked with nothing and kept; rows that repeat an id are one
    document.
    """
    count = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))
    groups = linked_groups(docs, partial(bands, count=count), n, percent, id_col, text)
    return groups.withColumn("kept", groups["component_id"].eqNullSafe(groups[id_col]))
