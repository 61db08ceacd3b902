"""Nearest neighbours by inner product, through a few stable projections.

For Gaussian projections, the squared distance of two projected vectors over
the squared distance of the vectors themselves follows a chi-square law.  So a
handful of projected coordinates, indexed by a kd-tree, give candidates in
order of projected distance; each is verified on the original vectors, and the
search stops when, by that law, an unseen vector is unlikely to be better than
the worst neighbour held.

Largest inner products become smallest distances by one more coordinate, which
gives all indexed vectors of a tree the same length.  That length must not be
far above their own, or all distances look alike; so each tree holds vectors
of similar length only.

Vectors are indexed in blocks of bounded size, with a tree and projections of
their own for each band of lengths, and queries meet every block in blocks of
their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.arrays import mix
from strata.llm.store import settled

BLOCK_ROWS = 1 << 15
QUERY_ROWS = 1 << 10
PROJECTIONS = 8
LEAF_ROWS = 32
STEP_LEAVES = 32
CERTAINTY = 0.999


def usable(vectors: DataFrame, id_col: str, vector: str) -> DataFrame:
    """``id`` and ``v`` of the rows whose vector has the table's usual length and only finite components, not all zero."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).filter(
        "id is not null and size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('infinity')) "
        "and exists(v, x -> x != 0)")
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (common["n"] if common else 0))


def chi_square(x: np.ndarray, freedom: int) -> np.ndarray:
    """The chi-square distribution function for an even number of degrees of freedom."""
    half = x / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def _quantile(p: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(np.float64(middle), freedom) < p else (low, middle)
    return high


def _tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the points in which the leaves of a kd-tree are contiguous, and where each leaf starts."""
    order, cuts, stack = np.arange(len(points)), [], [(0, len(points))]
    while stack:
        a, b = stack.pop()
        if b - a <= LEAF_ROWS:
            cuts.append(a)
            continue
        own = points[order[a:b]]
        axis = int(np.argmax(own.max(0) - own.min(0)))
        middle = (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(own[:, axis], middle)]
        stack += [(a, a + middle), (a + middle, b)]
    return order, np.append(np.sort(cuts), len(points)).astype(np.int64)


def _bands(vectors: np.ndarray) -> list[np.ndarray]:
    """Places of the vectors by length, longest first: each band holds those of more than half its greatest length."""
    lengths = np.sqrt((vectors**2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    bands, start = [], 0
    while start < len(order):
        stop = int(np.searchsorted(-lengths[order], -lengths[order[start]] / 2))
        stop = max(stop, start + 1)
        bands.append(order[start:stop])
        start = stop
    return bands


class Block:
    """Up to ``BLOCK_ROWS`` vectors of similar length; equal ones are kept once, with their ``copies`` smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int, seed: list[int]):
        by_id = np.argsort(ids, kind="stable")
        ids, vectors = ids[by_id], np.ascontiguousarray(vectors[by_id]) + 0.0
        # Equal vectors have equal 64-bit sums; different ones practically never do.
        odd = np.random.default_rng(1).integers(0, 1 << 63, vectors.shape[1], np.uint64) * np.uint64(2) + np.uint64(1)
        sums = (mix(vectors.view(np.uint64)) * odd).sum(1, dtype=np.uint64)
        _, first, group = np.unique(sums, return_index=True, return_inverse=True)
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.ids = np.full((len(first), min(copies, int(sizes.max()))), -1, np.int64)
        keep = place < copies
        self.ids[group[order[keep]], place[keep]] = ids[order[keep]]
        vectors = vectors[first]
        squares = (vectors**2).sum(1)
        longest = math.sqrt(squares.max())
        rest = np.sqrt(np.maximum(0, longest**2 - squares))
        self.axes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        projected = np.column_stack((vectors, rest)) @ self.axes
        order, self.cuts = _tree(projected)
        self.vectors, self.ids, projected = vectors[order], self.ids[order], projected[order]
        self.low = np.minimum.reduceat(projected, self.cuts[:-1])
        self.high = np.maximum.reduceat(projected, self.cuts[:-1])
        self.longest = longest

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, certainty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, vector id and score of the best k vectors of this block for each query but itself."""
        n, wide = len(queries), k + 1
        scaled = queries * (self.longest / np.sqrt((queries**2).sum(1)))[:, None]
        at = scaled @ self.axes[:-1]
        bound = sum(np.maximum(0, np.maximum(self.low[:, d] - at[:, d, None], at[:, d, None] - self.high[:, d]))**2
                    for d in range(PROJECTIONS))
        leaves = np.argsort(bound, axis=1)
        stop_at = _quantile(certainty, PROJECTIONS)
        smallest = self.ids[:, 0]
        asked, found, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        worst, live = np.full(n, -np.inf), np.arange(n)
        lengths = np.sqrt((queries**2).sum(1))
        for step in range(0, leaves.shape[1], STEP_LEAVES):
            # Squared distance at which a vector would only equal the worst neighbour held.
            far = 2 * self.longest**2 - 2 * worst[live] * self.longest / lengths[live]
            live = live[~(bound[live, leaves[live, step]] >= stop_at * far)]
            if not len(live):
                break
            wanted = leaves[live, step:step + STEP_LEAVES]
            order = np.argsort(wanted, axis=None, kind="stable")
            leaf, query = wanted.ravel()[order], np.repeat(live, wanted.shape[1])[order]
            first = np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1]))
            hits = [(asked, found, score)]
            for a, b in zip(first, np.append(first[1:], len(leaf))):
                start, own_queries = self.cuts[leaf[a]], query[a:b]
                products = queries[own_queries] @ self.vectors[start:self.cuts[leaf[a] + 1]].T
                row, column = np.nonzero(products >= worst[own_queries][:, None])
                hits.append((own_queries[row], start + column, products[row, column]))
            asked, found, score = map(np.concatenate, zip(*hits))
            # Equal scores: the vector with the smaller id first.
            order = np.lexsort((smallest[found], -score, asked))
            asked, found, score = asked[order], found[order], score[order]
            heads = np.searchsorted(asked, np.arange(n))
            place = np.arange(len(asked)) - heads[asked]
            full = place == wide - 1
            worst[asked[full]] = score[full]
            keep = place < wide
            asked, found, score = asked[keep], found[keep], score[keep]
        ids = self.ids[found]
        asked, score = np.repeat(asked, ids.shape[1]), np.repeat(score, ids.shape[1])
        ids = ids.ravel()
        real = (ids >= 0) & (ids != own[asked])
        asked, ids, score = asked[real], ids[real], score[real]
        order = np.lexsort((ids, -score, asked))
        asked, ids, score = asked[order], ids[order], score[order]
        keep = np.arange(len(asked)) - np.searchsorted(asked, np.arange(n))[asked] < k
        return own[asked[keep]], ids[keep], score[keep]


def _packed(rows: DataFrame, block_rows: int, name: str) -> tuple[DataFrame, int]:
    """Rows dealt by a hash of their id into blocks of about ``block_rows``: ``name``, ``ids`` and ``vectors`` as bytes."""
    blocks = max(1, -(-rows.count() // block_rows))

    def pack(group: pa.Table) -> pa.Table:
        vectors = group["v"].combine_chunks().flatten().to_numpy()
        return pa.table({name: group[name][:1], "ids": pa.array([group["id"].to_numpy().tobytes()], pa.binary()),
                         "vectors": pa.array([vectors.tobytes()], pa.binary())})

    dealt = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return settled(dealt.groupBy(name).applyInArrow(pack, f"{name} int, ids binary, vectors binary"), name), blocks


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector: str = "embedding",
            certainty: float = CERTAINTY, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k largest inner products found for each query.

    A query's own id is no neighbour of it; equal scores go by smaller id.
    Vectors that are null, zero, of unusual length or hold a null or
    non-finite component neither ask nor answer.  Scores are double precision
    products of the original vectors.
    """
    rows, asked = (settled(usable(t, id_col, vector), "vectors") for t in (vectors, queries))
    index, _ = _packed(rows, block_rows, "block")
    groups, parts = _packed(asked, QUERY_ROWS, "part")
    pairs = (index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
             .join(groups.select("part", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")), "part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, own = (np.frombuffer(batch[c][i].as_py(), np.int64) for c in ("ids", "query_ids"))
                data, queries = (np.frombuffer(batch[c][i].as_py()).reshape(len(n), -1)
                                 for c, n in (("vectors", ids), ("query_vectors", own)))
                for band, at in enumerate(_bands(data)):
                    best = Block(ids[at], data[at], k + 1, [batch["block"][i].as_py(), band]).search(queries, own, k, certainty)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, best)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.repartition(F.col("part"), F.col("block")).mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
