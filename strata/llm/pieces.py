"""Word-piece counts by a linear longest-match automaton.

A word's pieces are found greedily: the longest known first piece, then the
longest known continuations.  Only their number is wanted here, so no piece is
ever built.  The vocabulary is a trie with one root for first pieces and one
for continuations.  Where a walk through the trie gets stuck, its failure link
leads to the node from which to go on, and a number computed beforehand tells
how many pieces are complete by then.  Every byte is thus read once, however
long the pieces are.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.arrays import flat_bytes, per_document, slices, words
from strata.llm.bpe import encoder
from strata.llm.intmap import IntMap
from strata.llm.store import schema as schema_of

FIRST, REST, STUCK = 0, 1, -1


class PieceCounter:
    """Counts greedy pieces of words, given the byte strings that may start a word and those that may continue it."""

    def __init__(self, first: list[bytes], rest: list[bytes]):
        edges: list[dict[int, int]] = [{}, {}]
        is_piece = [False, False]
        for root, pieces in ((FIRST, first), (REST, rest)):
            for piece in pieces:
                node = root
                for byte in piece:
                    if byte not in edges[node]:
                        edges[node][byte] = len(edges)
                        edges.append({})
                        is_piece.append(False)
                    node = edges[node][byte]
                is_piece[node] = bool(piece) or is_piece[node]
        fail, popped = [STUCK] * len(edges), [0] * len(edges)
        queue = [FIRST, REST]
        for node in queue:
            for byte, child in edges[node].items():
                queue.append(child)
                if is_piece[child]:
                    fail[child], popped[child] = REST, 1
                    continue
                at, count = fail[node], popped[node]
                while at != STUCK and byte not in edges[at]:
                    at, count = fail[at], count + popped[at]
                if at != STUCK:
                    fail[child], popped[child] = edges[at][byte], count
        keys = np.array([n * 256 + b for n, out in enumerate(edges) for b in out], np.int64)
        self.next = IntMap(keys, np.array([c for out in edges for c in out.values()], np.int64), STUCK)
        self.fail, self.popped = np.array(fail), np.array(popped)

    def count(self, values: pa.Array) -> np.ndarray:
        """Pieces per word; 0 for a word that the vocabulary cannot spell and for an empty one."""
        data, offsets = flat_bytes(values)
        out = np.zeros(len(values), np.int64)
        word = np.flatnonzero(offsets[:-1] < offsets[1:])
        at, stop = offsets[:-1][word], offsets[1:][word]
        node, count = np.full(len(word), FIRST), np.zeros(len(word), np.int64)
        while len(word):
            inside = at < stop
            child = np.full(len(word), STUCK)
            child[inside] = self.next.get(node[inside] * 256 + data[at[inside]])
            moves = child != STUCK
            count = np.where(moves, count, count + self.popped[node])
            node = np.where(moves, child, self.fail[node])
            at = at + moves
            spelled = (at == stop) & (node == REST)
            out[word[spelled]] = count[spelled]
            go = ~spelled & (node != STUCK)
            word, at, stop, node, count = word[go], at[go], stop[go], node[go], count[go]
        return out


@functools.cache
def byte_bpe_pieces(path: str) -> PieceCounter:
    """Pieces from a byte-level vocabulary file: tokens with a leading space start words, all others continue them."""
    tokens = encoder(path).bytes_of
    return PieceCounter([t[1:] for t in tokens if t[:1] == b" " and len(t) > 1] + [bytes([b]) for b in range(256)],
                        [t for t in tokens if t and t[:1] != b" "])


def piece_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_pieces``, ``longest`` (most pieces in one word) and ``n_unknown`` words.

    Words are runs of anything but ASCII white space.  A null or empty text
    has no words.  Repeated rows are counted one by one.
    """
    schema = schema_of(docs, [id_col], "n_words long, n_pieces long, longest long, n_unknown long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = byte_bpe_pieces(vocabulary)
        for batch in slices(batches, text):
            found = words(batch[text])
            pieces = counter.count(found.distinct)[found.codes]
            columns = [found.counts, per_document(pieces, found.bounds), per_document(pieces, found.bounds, np.maximum),
                       per_document((pieces == 0).astype(np.int64), found.bounds)]
            yield pa.RecordBatch.from_arrays([batch[id_col], *(pa.array(c, pa.int64()) for c in columns)], schema.names)

    return docs.select(id_col, text).mapInArrow(run, schema)
