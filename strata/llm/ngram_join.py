"""Joining documents whose sets of word n-grams are similar, by vertical partitioning.

All n-grams have one global order, that of their hashes.  Cutting this order
into fragments cuts every document's set at the same places.  Two sets with a
Jaccard similarity of at least ``percent`` differ in a bounded number of
n-grams; with more fragments than that, some fragment must be the same in
both.  So each document has one signature per fragment, and only documents
that share a signature are compared.  A common n-gram, line or passage makes no
candidates, because fragments mix n-grams from all over a text.

The overlap of a pair is counted fragment by fragment and summed, and the
groups of near duplicates are the components of the links (see ``linking``).
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from strata.llm.arrays import mix
from strata.llm.linking import linked_groups


def _size_classes(largest: int, percent: int) -> np.ndarray:
    """Smallest set size of each class, at least doubling; similar sets are in the same or in neighbouring classes."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(max(2 * lows[-1], lows[-1] * 100 // percent + 1))
    return np.array(lows)


def signatures(gram: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and signature of the fragments under which a similar text is sure to be found.

    Each differing n-gram spoils one fragment.  So among any fragments that are
    one more than the n-grams that may differ, one is the same in a similar
    text, and a text needs only its first ones in an order that all texts
    share: by size, then by signature.  Large ones hardly ever agree by chance.
    Of two similar texts, the one that goes further down this order also has
    what the other relies on.

    The size class of the smaller text of a pair says how the order of n-grams
    is cut.  Only texts near the lower end of their class can be similar to one
    of the class below, and need its fragments too.
    """
    sizes = np.diff(bounds)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    share, value = (gram >> np.uint64(11)) / 2.0**53, mix(gram)
    lows = _size_classes(int(sizes.max(initial=1)), percent)
    own = np.maximum(np.searchsorted(lows, sizes, side="right") - 1, 0)
    out_doc, out = [], []
    for lower in (0, 1):  # with texts whose smaller one is of the own class, then of the class below
        scheme = np.maximum(own - lower, 0)
        most = lows[scheme + 1] - 1
        joins = (sizes > 0) & (own >= lower) & (100 * most >= percent * sizes)
        differ = np.minimum(sizes, most) * (100 - percent) // percent
        # With half as many again as the largest texts of the class need, the first ones have about the average size.
        spoilt = most * (100 - percent) // percent
        pieces = np.where(spoilt > 0, spoilt + 2 + spoilt // 2, 1)
        used = joins[doc]
        d, piece = doc[used], (share[used] * pieces[doc[used]]).astype(np.int64)
        first = np.flatnonzero(np.append(True, (d[1:] != d[:-1]) | (piece[1:] != piece[:-1]))) if len(d) else np.zeros(0, np.int64)
        sums = np.add.reduceat(value[used], first) if len(first) else np.zeros(0, np.uint64)
        held = np.diff(np.append(first, len(d)))
        d, piece = d[first], piece[first]
        signature = mix(sums + mix(scheme[d].astype(np.uint64) << np.uint64(32) | piece.astype(np.uint64)))
        order = np.lexsort((signature, -held, d))
        needed = order[np.arange(len(d)) - np.searchsorted(d, d) <= differ[d]]
        out_doc.append(d[needed])
        out.append(signature[needed])
        # Where all fragments that must agree could be empty ones, these count as well.
        empty = pieces - np.bincount(d, minlength=len(sizes))
        for i in np.flatnonzero(joins & (empty >= pieces - differ)):
            gone = np.setdiff1d(np.arange(pieces[i]), piece[d == i]).astype(np.uint64)
            out_doc.append(np.full(len(gone), i))
            out.append(mix(mix(np.uint64(scheme[i]) << np.uint64(32) | gone)))
    return np.concatenate(out_doc), np.concatenate(out)


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``n_shingles`` (distinct n-grams) and ``component_id``.

    Two documents are linked when their sets of word n-grams have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id
    reachable by links, the own id included.  Ids are integers.  Rows that
    repeat an id are one document with several texts, any of which links it;
    rows with a null id are linked with nothing.
    """
    return linked_groups(docs, partial(signatures, percent=percent), n, percent, id_col, text)
