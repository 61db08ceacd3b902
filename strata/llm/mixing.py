"""Mixing sources to target weights, in blocks of a fixed number of words.

The words of a source, in order of document id, are cut into blocks.  A mix
is a list of *slots*, one block each, dealt over output shards:

* each source gets as many slots as its target needs;
* a multinomial draw decides how many of them go to each output shard;
* slots are numbered through the source, and a pseudorandom permutation of
  its block numbers says which block a slot holds; after all blocks were used
  once, the next pass uses another permutation;
* slots and documents meet by an equality join on (source, block number).

Nothing is shuffled but these numbers, and every step can be repeated with the
same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbering import dense_index, exclusive_running_totals
from strata.llm.arrays import mix, slices, word_spans, words
from strata.llm.store import schema as schema_of
from strata.llm.store import row_key, settled, small

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
SLOTS_A_STEP = 50_000
SLOTS_A_TASK = 200_000


def source_key(source: Column) -> Column:
    """A key that is never null and sorts by code point, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def word_counts(docs: DataFrame, id_col: str, source_col: str, text: str) -> DataFrame:
    """``doc``, ``key`` (see ``source_key``), ``size``, the words of the text (null: 0), and ``row``, a number for the row.

    The row numbers hold only once the result is settled.
    """
    narrow = docs.select(F.col(id_col).alias("doc"), source_key(F.col(source_col)).alias("key"), F.col(text).alias("_text"))
    schema = schema_of(narrow, ["doc", "key"], "size long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            sizes = words(batch["_text"]).counts
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["key"], pa.array(sizes, pa.int64())], schema.names)

    return narrow.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_passes: float = MOST_PASSES) -> DataFrame:
    """Per ``key``: ``source_size`` and ``target``, the words that the mix should take.

    The weights repeat over the sources in order of their keys and share the
    number of all words.  No target exceeds ``most_passes`` times its source;
    what is over goes to the other sources by weight.  Each round of sharing
    is one aggregate over the sources, and there are no more rounds than
    sources that reach their limit.
    """
    sources = settled(sizes.groupBy("key").agg(F.sum("size").alias("source_size")), "sources")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights) + 1)
    sources = settled(sources.join(dense_index(sources, ["key"], "place"), "key").withColumn("weight", weight), "weights")
    limit = F.col("source_size") * float(most_passes)
    share = 0.0
    while True:
        full = limit <= F.col("weight") * share
        free = F.when(~full, F.col("weight"))
        row = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, limit)).alias("given"),
                          F.sum(free).alias("free")).first()
        new = ((row["all"] or 0) - (row["given"] or 0.0)) / row["free"] if row["free"] else share
        if new <= share:
            break
        share = new
    return sources.select("key", "source_size", F.least(limit, F.col("weight") * share).alias("target"))


def _permuted(at: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to size - 1: a four-round Feistel network, repeated while out of range."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = at.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            scrambled = mix(right + np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % (1 << 64)))
            left, right = right, left ^ (scrambled & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix: ``shard``, ``key``, ``slot``, ``pass`` (0: first use), ``block`` and ``part``, the share of the block to take.

    ``part`` is 1 but for the last slot of a source, which makes up what its
    target leaves after whole blocks.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.col("target") * blocks / F.col("source_size")
    plan = targets.filter("source_size > 0").select("key", blocks.alias("blocks"), wanted.alias("wanted"))
    total = plan.agg(F.sum("wanted")).first()[0] or 0.0
    shards = max(1, round(total / SHARD_BLOCKS))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, n, want in zip(*(batch[c].to_pylist() for c in ("key", "blocks", "wanted"))):
                rng = np.random.default_rng([seed, *key.encode()])
                counts = rng.multinomial(int(np.ceil(want)), np.full(shards, 1 / shards))
                used = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(used), pa.string()), pa.array(np.full(len(used), n), pa.int64()),
                     pa.array(np.full(len(used), want)), pa.array(used), pa.array(starts), pa.array(counts[used])],
                    ["key", "blocks", "wanted", "shard", "first", "n"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                salt = int.from_bytes(np.random.default_rng([seed, *row["key"].encode()]).bytes(4), "little")
                for start in range(row["first"], row["first"] + row["n"], SLOTS_A_STEP):
                    slot = np.arange(start, min(start + SLOTS_A_STEP, row["first"] + row["n"]))
                    turn = slot // row["blocks"]
                    block = np.empty_like(slot)
                    for t in np.unique(turn):
                        own = turn == t
                        block[own] = _permuted(slot[own] % row["blocks"], row["blocks"], salt + int(t))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(slot), row["shard"])), pa.array([row["key"]] * len(slot), pa.string()),
                         pa.array(slot), pa.array(turn), pa.array(block), pa.array(np.minimum(1.0, row["wanted"] - slot))],
                        ["shard", "key", "slot", "pass", "block", "part"])

    counts = plan.mapInArrow(draw, "key string, blocks long, wanted double, shard long, first long, n long")
    return counts.repartition(1 + int(total) // SLOTS_A_TASK, "key", "shard").mapInArrow(
        deal, "shard long, key string, slot long, pass long, block long, part double")


def passages(sizes: DataFrame, mixed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What each slot takes from each document: the columns of ``slots``, ``doc``, ``row``, ``first`` word and ``n_words``.

    ``sizes`` comes settled from ``word_counts``.  Rows that repeat a document
    id count as documents of their own.
    """
    order = sizes.filter("size > 0").withColumn("_at", F.struct("doc", "row"))
    placed = exclusive_running_totals(order, ["key"], "_at", ["size"], suffix="_before")
    start, end = F.col("size_before"), F.col("size_before") + F.col("size")
    pieces = placed.select("doc", "row", "key", start.alias("start"), end.alias("end"), F.explode(F.sequence(
        F.floor(start / block_words), F.floor((end - 1) / block_words))).alias("block"))
    pieces = pieces.select(
        "doc", "row", "key", "block", "start", F.greatest("start", F.col("block") * block_words).alias("a"),
        F.least("end", (F.col("block") + 1) * block_words).alias("b"))
    bottom = F.col("block") * block_words
    cut = F.least("b", bottom + F.round(F.col("part") * block_words).cast("long"))
    return pieces.join(mixed, ["key", "block"]).withColumn("n_words", cut - F.col("a")).filter("n_words > 0").select(
        *mixed.columns, "doc", "row", (F.col("a") - F.col("start")).alias("first"), "n_words")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text: str = "text",
                weights: tuple[float, ...] = WEIGHTS, most_passes: float = MOST_PASSES, block_words: int = BLOCK_WORDS,
                seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Word counts per document, targets per source, and the passages of the mix.

    Null sources form a source of their own; documents without words take no
    part.  The same documents and seed give the same mix.
    """
    sizes = settled(word_counts(docs, id_col, source_col, text), "word-counts")
    targets = settled(source_targets(sizes, weights, most_passes), "targets")
    return sizes, targets, passages(sizes, settled(slots(targets, block_words, seed), "slots"), block_words)


def words_taken(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text: str = "text",
                **settings) -> DataFrame:
    """Per document: ``size``, ``source_size``, ``target`` of its source, and ``taken``, its words in the mix."""
    sizes, targets, taken = mix_sources(docs, id_col, source_col, text, **settings)
    sums = taken.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return (sizes.join(small(targets), "key").join(sums, "row", "left")
            .select(F.col("doc").alias(id_col), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text: str = "text",
                    **settings) -> DataFrame:
    """``docs`` as the mix takes them: each text holds the words taken from it, once for every pass, passes on lines of their own.

    A document of which nothing is taken is left out.  Rows with the same id,
    or none, are documents of their own if their texts differ; rows with the
    same id and text all get what was taken from any of them.
    """
    keyed = docs.withColumn("_doc", row_key(id_col, text))
    taken = mix_sources(keyed, "_doc", source_col, text, **settings)[2]
    pieces = taken.groupBy(F.col("doc").alias("_doc")).agg(F.sort_array(F.collect_list(F.struct("pass", "first", "n_words"))).alias("_pieces"))
    # The places are few beside the texts: hashing them spares sorting the texts on disk.
    joined, columns = keyed.join(pieces.hint("shuffle_hash"), "_doc"), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = []
            for value, parts in zip(batch[text].to_pylist(), batch["_pieces"].to_pylist()):
                data, runs = value.encode(), []
                for p in parts:
                    if runs and runs[-1][0] == p["pass"] and runs[-1][2] == p["first"]:
                        runs[-1][2] += p["n_words"]
                    else:
                        runs.append([p["pass"], p["first"], p["first"] + p["n_words"]])
                starts, ends = word_spans(data)
                texts.append(b"\n".join(data[starts[a]:ends[b - 1]] for _, a, b in runs).decode())
            yield pa.RecordBatch.from_arrays([pa.array(texts, batch[c].type) if c == text else batch[c] for c in columns],
                                             columns)

    return joined.mapInArrow(cut, docs.schema)
