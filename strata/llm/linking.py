"""Groups of documents whose sets of word n-grams are similar, given keys that similar sets share.

Finding candidates is left to the caller, who gives each set some keys.  What
follows is exact for all sets that share a key, and compares no more than it
must:

1. Equal sets are one from here on.  Keys that only one set has are dropped.
2. Each key has a *pivot*, the set that shares most with others: in a group of
   near copies the text they come from.  All sets of the key are compared with
   it; those that are similar to it belong together already.
3. The others are compared with all sets that have the same pivot.  A pair that
   shares many keys is so compared once, and a chain of loosely related
   documents is never compared all with all.

Overlaps are counted in one fragment of the n-grams' global order at a time, and
added up for each pair.  Comparisons are dealt over tasks in blocks of bounded
size, and a task returns only the links that join new documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import hashes, mix, per_document, slices, words
from strata.llm.components import components
from strata.llm.store import schema as schema_of
from strata.llm.store import settled, small

BLOCK_SETS = 512
FRAGMENT_GRAMS = 8192
# Keys and ids up to which a table of one or two numbers a row is broadcast; beyond it Spark joins by shuffling.
SMALL_KEYS = 500_000


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct n-grams of each text, end to end, and the offsets of each text.

    A to Z count as lower case.  A text of fewer than ``n`` words has one
    n-gram, all its words; one without words, or null, has none.
    """
    found = words(texts, lower=True)
    word = hashes(found.distinct)[found.codes]
    counts, starts = found.counts, found.bounds[:-1]
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    doc = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(len(doc)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    length = np.minimum(counts, n)[doc]
    gram = length.astype(np.uint64)
    for k in range(n):
        gram = np.where(k < length, mix(gram + word[np.minimum(at + k, len(word) - 1)]), gram) if len(word) else gram
    order = np.lexsort((gram, doc))
    doc, gram = doc[order], gram[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (gram[1:] != gram[:-1])) if len(doc) else np.zeros(0, bool)
    return gram[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))


def _content(gram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole set; that two of a billion sets share one by chance has odds of about 1 to 40."""
    return mix(per_document(mix(gram), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set on the left shares with each one on the right, summed over fragments of their order."""
    a, b = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(a, b)
    total = np.zeros((len(left), len(right)), np.float32)
    sides = []
    for sets, gram in ((left, a), (right, b)):
        owner, column = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.searchsorted(shared, gram)
        hit = np.flatnonzero(shared[np.minimum(column, len(shared) - 1)] == gram) if len(shared) else np.zeros(0, np.int64)
        hit = hit[np.argsort(column[hit], kind="stable")]
        sides.append((owner[hit], column[hit]))
    for start in range(0, len(shared), FRAGMENT_GRAMS):
        width = min(FRAGMENT_GRAMS, len(shared) - start)
        present = []
        for sets, (owner, column) in zip((left, right), sides):
            low, high = np.searchsorted(column, (start, start + width))
            side = np.zeros((len(sets), width), np.float32)
            side[owner[low:high], column[low:high] - start] = 1
            present.append(side)
        total += present[0] @ present[1].T
    return total


def _joined(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same sets as ``linked`` does, at most one for each set of either side."""
    names, node = np.unique(np.append(left, right), return_inverse=True)
    a, b = node[:len(left)], node[len(left):]
    label = np.arange(len(names))
    while True:
        new = label.copy()
        np.minimum.at(new, a, np.where(linked, label[b][None, :], len(names)).min(axis=1))
        np.minimum.at(new, b, np.where(linked, label[a][:, None], len(names)).min(axis=0))
        new = new[new]
        if (new == label).all():
            other = np.flatnonzero(label != np.arange(len(names)))
            return names[other], names[label[other]]
        label = new


def _compared(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b``, the links found in each block (block, content, left): sets on the left with those on the right.

    Where ``left`` is null, a set is on both sides.
    """
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            block = table["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)] if len(block) else []
            for start, stop in zip(cuts, cuts[1:]):
                if held and held[-1]["block"][0].as_py() != int(block[start]):
                    yield pa.concat_tables(held)
                    held = []
                held.append(table.slice(start, stop - start))
        if held:
            yield pa.concat_tables(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for group in groups(batches):
            side, content = group["left"].to_pylist(), group["content"].to_numpy()
            grams = [np.frombuffer(g, np.uint64) for g in group["grams"].to_pylist()]
            at = [np.array([i for i, s in enumerate(side) if s is not other], np.int64) for other in (False, True)]
            if len(at[0]) and len(at[1]):
                left, right = ([grams[i] for i in own] for own in at)
                both = overlaps(left, right)
                sizes = [np.array([len(g) for g in own], np.int64) for own in (left, right)]
                found.append(_joined(content[at[0]], content[at[1]],
                                     100 * both.astype(np.int64) >= percent * (sizes[0][:, None] + sizes[1] - both.astype(np.int64))))
        a, b = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    # The n-grams are moved once, to their blocks, while the list of blocks can be sent to where they are.
    rows = sets.join(small(settled(blocks, "blocks"), SMALL_KEYS), "content").repartition("block").sortWithinPartitions("block")
    return rows.select("block", "content", "left", "grams").mapInArrow(run, "a long, b long")


def _dealt(column: str, parts: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(1), column), F.col(parts))


def _range(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))


def candidates(held: DataFrame) -> DataFrame:
    """``pivot`` and ``content``: each set of ``held`` (content, keys) with the pivot of every key that it shares with others.

    Most shared keys have two uses, and counting them already tells whose; only the others are looked up again.
    """
    keyed = held.select("content", F.explode("keys").alias("key"))
    shared = settled(keyed.groupBy("key").agg(F.min("content").alias("a"), F.max("content").alias("b"), F.count(F.lit(1)).alias("uses"))
                     .filter("a < b"), "shared-keys")
    often = keyed.join(small(shared.filter("uses > 2").select("key", "uses"), SMALL_KEYS), "key").distinct()
    twice = shared.filter("uses = 2").select("key", F.explode(F.array("a", "b")).alias("content"), "uses")
    members = settled(often.select(twice.columns).union(twice), "members")
    weights = members.groupBy("content").agg(F.sum("uses").alias("weight"))
    pivots = settled(members.join(weights, "content").groupBy("key").agg(
        F.max(F.struct("weight", "content"))["content"].alias("pivot")), "pivots")
    return settled(members.join(small(pivots, SMALL_KEYS), "key").filter("content != pivot").select("pivot", "content").distinct(), "candidates")


def linked_groups(docs: DataFrame, keys_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                  n: int, percent: int, id_col: str, text: str) -> DataFrame:
    """Per row of ``docs``: the id, ``n_shingles`` (distinct n-grams) and ``component_id``.

    ``keys_of`` gets the n-gram sets of some texts, as ``gram_sets`` returns them,
    and returns the number of a text and a key for each of its keys.  Sets that
    share a key are linked when their Jaccard similarity is ``percent`` or more;
    ``component_id`` is the smallest id reachable by links, the own id included.

    Ids are integers.  Rows that repeat an id are one document with several
    texts, any of which links it; rows with a null id are linked with nothing.
    """
    schema = schema_of(docs, [id_col], "n_shingles long, content long, keys array<long>")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            gram, bounds = gram_sets(batch[text], n)
            doc, key = keys_of(gram, bounds)
            order = np.argsort(doc, kind="stable")
            cuts = np.searchsorted(doc[order], np.arange(batch.num_rows + 1))
            keys = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(key[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(np.diff(bounds)), pa.array(_content(gram, bounds)), keys], schema.names)

    sketches = settled(docs.select(id_col, text).mapInArrow(sketch, schema), "sketches")
    held = sketches.filter(F.col(id_col).isNotNull() & (F.col("n_shingles") > 0)).select(
        F.col(id_col).cast("long").alias("id"), "content", "keys")
    repeated = settled(held.groupBy("content").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head < last"), "repeated-sets")
    copies = held.join(small(repeated, SMALL_KEYS), "content").select(F.col("id").alias("a"), F.col("head").alias("b"))

    pairs = candidates(held)
    asked = pairs.select("content").union(pairs.select("pivot")).distinct()
    heads = settled(held.select("id", "content").join(small(settled(asked, "asked"), SMALL_KEYS), "content").groupBy("content")
                    .agg(F.min("id").alias("id")), "heads")
    sets_schema = "content long, grams binary"

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            gram, bounds = gram_sets(batch["_text"], n)
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [
                None, pa.py_buffer(np.ascontiguousarray(bounds * 8)), pa.py_buffer(gram)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(_content(gram, bounds)), data], ["content", "grams"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("_text")).join(
        small(heads.select("id").distinct(), SMALL_KEYS), "id").select("_text")
    sets = settled(texts.mapInArrow(sets_of, sets_schema), "gram-sets")
    # Only rows that repeat an id can give a set twice.
    if not sets.groupBy("content").count().filter("count > 1").isEmpty():
        sets = settled(sets.dropDuplicates(["content"]), "gram-sets")

    clusters = settled(pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("parts")), "clusters")
    dealt = pairs.join(small(clusters, SMALL_KEYS), "pivot")
    # A pivot whose sets fit one block meets them there, and they meet each other.
    alone, both_sides = dealt.filter("parts = 1"), F.lit(None).cast("boolean").alias("left")
    whole = alone.select(F.xxhash64("pivot").alias("block"), "content", both_sides).union(
        clusters.filter("parts = 1").select(F.xxhash64("pivot"), "pivot", both_sides))

    # A pivot with many sets first meets them in several blocks.
    wide = dealt.filter("parts > 1")
    first = wide.select(F.xxhash64("pivot", _dealt("content", "parts")).alias("block"), "content", F.lit(False).alias("left")).union(
        clusters.filter("parts > 1").select("pivot", _range("parts").alias("part")).select(F.xxhash64("pivot", "part"), "pivot", F.lit(True)))
    near = settled(_compared(first, sets, percent).distinct(), "pivot-links")
    # Then those unlike it meet all sets that have the same pivot.
    both = near.union(near.select("b", "a")).withColumn("like", F.lit(True)).toDF("pivot", "content", "like")
    tested = settled(wide.join(both.distinct(), ["pivot", "content"], "left").withColumn("like", F.coalesce("like", F.lit(False))), "tested")
    open_ = settled(tested.filter("not like").groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("rests")), "open-clusters")
    again = tested.join(small(open_, SMALL_KEYS), "pivot")
    rests = again.filter("not like").select("pivot", "content", _dealt("content", "rests").alias("i"), _range("parts").alias("j"), F.lit(True).alias("left"))
    others = again.select("pivot", "content", _range("rests").alias("i"), _dealt("content", "parts").alias("j"), F.lit(False).alias("left"))
    second = rests.union(others).select(F.xxhash64("pivot", "i", "j").alias("block"), "content", "left")
    far = _compared(whole.union(second), sets, percent)

    links = near.union(far).distinct()
    for side in ("a", "b"):
        links = links.join(heads.select(F.col("content").alias(side), F.col("id").alias(f"id_{side}")), side)
    groups = settled(components(links.select("id_a", "id_b").toDF("a", "b").union(copies)), "groups").withColumnRenamed("id", "_id")
    return sketches.select(id_col, "n_shingles").join(small(groups, SMALL_KEYS), F.col(id_col) == F.col("_id"), "left").select(
        id_col, "n_shingles", F.coalesce("component", F.col(id_col)).alias("component_id"))
