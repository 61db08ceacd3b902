"""Toxicity scores from a factorization machine over hashed terms.

An additive model weighs single terms.  A factorization machine also gives
each term a short vector, and the inner product of two vectors weighs the pair
of terms in one document: an insult beside the mention of a group can count
for more than both alone.

Terms are hashed to ``BUCKETS`` numbers.  Counts over all labelled documents
give each bucket that is not rare an expected weight, and tell how far a fit
may move it: little for terms as common in one class as in the other, so that
long documents are not judged by their many neutral words.  Gradient steps on
a sample then settle the weights, and the vectors of all these terms.  Pairs
are measured against how often their terms occur anyway, so two terms can
count together that say nothing alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import Words, hashes, slices, words
from strata.llm.store import schema as schema_of
from strata.llm.store import settled, small

BUCKETS = 1 << 20
# Gradient steps use about this many labelled documents at most, chosen by a hash of their ids.
MAX_TRAINING_DOCS = 20_000
# Documents that a term is in at least to have a weight.
MIN_DOCS = 3
FACTORS = 4
STEPS = 150
STEP_DOCS = 2000
# Variance of the weights of telling terms before any count, and the share of such terms.
TELLING_VARIANCE = 4.0
TELLING_SHARE = 0.01
# Penalties on leaving the expected weight, for telling and for neutral terms, and on vectors.
TELLING_PENALTY, NEUTRAL_PENALTY, VECTOR_PENALTY = 0.3, 400.0, 20.0


def _terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of the texts in lower case, without punctuation at their ends hashed to buckets."""
    found = words(texts, lower=True)
    bare = pa.array([w.strip(b".,;:!?\"'()[]{}<>|*#$%&-_") for w in found.distinct.to_pylist()], pa.large_binary())
    return found, (hashes(bare) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class FactorizationMachine:
    """Weights and vectors of the buckets that are not rare; ``place`` maps all buckets to them, or to -1."""

    place: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def margins(self, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        """Log odds of each row from its distinct terms, given as sorted (row, term) pairs."""
        out = np.full(rows, self.bias)
        if len(row):
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            vectors = self.factors[term]
            total, squares = np.add.reduceat(vectors, first), np.add.reduceat(vectors**2, first)
            out[row[first]] += np.add.reduceat(self.weight[term], first) + 0.5 * (total**2 - squares).sum(axis=1)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the positive class; a text without known terms is judged by the bias."""
        row, term = _pairs(texts, self.place)
        return 1 / (1 + np.exp(-np.clip(self.margins(row, term, len(texts)), -30, 30)))


def _pairs(texts: pa.Array, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct pairs of text number and known term."""
    found, bucket = _terms(texts)
    term = place[bucket][found.codes]
    hit = np.flatnonzero(term >= 0)
    row = np.searchsorted(found.bounds, hit, side="right") - 1
    pairs = np.unique(row * (1 << 32) + term[hit])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _expected(n0: np.ndarray, n1: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Expected weight of each term from its documents in both classes, and the probability that it is a telling one."""
    ratio = np.log((n1 + 0.5) / (sizes[1] + 1)) - np.log((n0 + 0.5) / (sizes[0] + 1))
    noise = 1 / (n1 + 0.5) + 1 / (n0 + 0.5)
    trust = TELLING_VARIANCE / (TELLING_VARIANCE + noise)
    odds = np.log(TELLING_SHARE) + 0.5 * np.log(1 - trust) + 0.5 * ratio**2 / noise * trust
    telling = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return trust * ratio * telling, telling


def _fit(bounds: np.ndarray, terms: np.ndarray, labels: np.ndarray, place: np.ndarray, expected: np.ndarray,
         telling: np.ndarray, share: np.ndarray) -> FactorizationMachine:
    """Gradient steps with momentum on the penalised logistic loss; document i has terms ``bounds[i]`` to ``bounds[i + 1]``.

    ``share`` is the part of all documents that each term is in.  Within the
    fit, a term counts 1 - share where it is and -share where it is not.
    """
    rng = np.random.default_rng(0)
    size, rate = len(expected), (labels.sum() + 0.5) / (len(labels) + 1)
    bias, weight, factors = values = [np.array(np.log(rate / (1 - rate))), expected.copy(), rng.normal(0, 0.02, (size, FACTORS))]
    penalty = 1 / (telling / TELLING_PENALTY + (1 - telling) / NEUTRAL_PENALTY)
    speed, power = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    parts = np.array_split(rng.permutation(len(labels)), max(1, len(labels) // STEP_DOCS))
    for step in range(1, STEPS + 1):
        own = parts[step % len(parts)]
        sizes = bounds[own + 1] - bounds[own]
        row = np.repeat(np.arange(len(own)), sizes)
        term = terms[np.arange(len(row)) + np.repeat(bounds[own] - np.cumsum(sizes) + sizes, sizes)]
        vectors, lengths = factors[term], (factors**2).sum(1)
        total = np.stack([np.bincount(row, vectors[:, k], len(own)) for k in range(FACTORS)], 1) - share @ factors
        squares = np.bincount(row, (lengths * (1 - 2 * share))[term], len(own)) + share**2 @ lengths
        margins = bias + np.bincount(row, weight[term], len(own)) + 0.5 * ((total**2).sum(1) - squares)
        error = 1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[own]
        pull = error[row]
        pulls = np.bincount(term, pull, size)
        slopes = np.stack([np.bincount(term, pull * total[row, k], size) for k in range(FACTORS)], 1)
        slopes -= np.outer(share, error @ total) + factors * (pulls * (1 - 2 * share) + share**2 * error.sum())[:, None]
        gradients = [error.sum(), pulls + penalty / len(parts) * (weight - expected), slopes + VECTOR_PENALTY / len(parts) * factors]
        for value, v, p, g in zip(values, speed, power, gradients):
            v += 0.1 * (g - v)
            p += 0.01 * (g**2 - p)
            value -= 0.05 * (1 - step / STEPS) * v / (1 - 0.9**step) / (np.sqrt(p / (1 - 0.99**step)) + 0.01)
    # The same margins, written with terms that count 1 or 0.
    lengths, centre = (factors**2).sum(1), share @ factors
    return FactorizationMachine(place, float(bias + 0.5 * (centre @ centre - share**2 @ lengths)),
                                weight + share * lengths - factors @ centre, factors)


def fit(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id", text: str = "text",
        max_docs: int = MAX_TRAINING_DOCS) -> FactorizationMachine:
    """Fits the model: term counts come from all labelled documents, gradient steps see about ``max_docs`` of them at most.

    Rows whose label is null or neither 0 nor 1 are left out.  Without any
    labelled document the model gives every text the score 0.5.
    """
    known = settled(labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("_id"))
                    .agg(F.max(F.col(label).cast("int")).alias("_y")), "labels")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            found, bucket = _terms(batch["_text"])
            pairs = np.unique(np.repeat(np.arange(batch.num_rows), found.counts) * BUCKETS + bucket[found.codes])
            cuts = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * BUCKETS)
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(pairs % BUCKETS, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["_hash"], batch["_y"], lists], ["hash", "y", "terms"])

    rows = settled(docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).join(small(known), "_id")
                   .select(F.xxhash64("_id").alias("_hash"), "_y", "_text")
                   .mapInArrow(listed, "hash long, y int, terms array<int>"), "labelled")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            y = np.repeat(batch["y"].to_numpy(), batch["terms"].value_lengths().to_numpy())
            terms = batch["terms"].flatten().to_numpy()
            for k in (0, 1):
                total[k] += np.bincount(terms[y == k], minlength=BUCKETS)
        used = np.flatnonzero(total.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["b", "n0", "n1"])

    sizes = [rows.filter(F.col("y") == k).count() for k in (0, 1)]
    place = np.full(BUCKETS, -1, np.int64)
    if not min(sizes):
        bias = 0.0 if not sum(sizes) else (30.0 if sizes[1] else -30.0)
        return FactorizationMachine(place, bias, np.zeros(1), np.zeros((1, FACTORS)))
    found = (rows.select("y", "terms").mapInArrow(counts, "b long, n0 long, n1 long").groupBy("b")
             .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).filter(F.col("n0") + F.col("n1") >= MIN_DOCS).toArrow().sort_by("b"))
    if not len(found):
        return FactorizationMachine(place, float(np.log(sizes[1] / sizes[0])), np.zeros(1), np.zeros((1, FACTORS)))
    bucket, n0, n1 = (found[c].to_numpy() for c in ("b", "n0", "n1"))
    place[bucket] = np.arange(len(bucket))
    part = min(1.0, max_docs / sum(sizes))
    sample = rows.filter(F.pmod("hash", F.lit(1 << 30)) < int(part * (1 << 30))).toArrow().sort_by("hash").combine_chunks()
    lists = sample["terms"].combine_chunks()
    term = place[lists.flatten().to_numpy()]
    bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    bounds = np.append(0, np.cumsum(term >= 0))[bounds]
    return _fit(bounds, term[term >= 0], sample["y"].to_numpy().astype(np.float64), place, *_expected(n0, n1, sizes),
                (n0 + n1) / sum(sizes))


def score(docs: DataFrame, model: FactorizationMachine, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``score`` (0 to 1) of every whole text; null counts as empty."""
    schema = schema_of(docs, keep, "score double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(model.score(batch[text]))], schema.names)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)
