"""Token files: Huffman-coded token ids of whole documents, in blocks that are read independently.

A token file set is a folder with two Parquet tables, so that Spark commits,
retries and lists its parts on any store:

* ``code``: ``id``, ``bits``: the canonical code, from the counts of all ids;
* ``blocks``: one row per block of whole documents: ``doc_ids``, ``sizes``
  (ids per document), ``marks`` (bit offset of every 128th id) and ``bits``.

Documents ascend by id within a block, and blocks and parts do not overlap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbering import exclusive_running_totals
from strata.llm.arrays import flat_bytes, slices
from strata.llm.bpe import encoder
from strata.llm.huffman import STRIDE, Code, code_lengths
from strata.llm.store import schema as schema_of
from strata.llm.store import settled, tidy_shuffles

BLOCK_IDS = 1 << 18


def _packed_ids(docs: DataFrame, vocabulary: str, end_id: int, id_col: str, text: str) -> DataFrame:
    """Per document, its ids and ``end_id`` as little-endian numbers of ``width`` bytes."""
    schema = schema_of(docs, [F.col(id_col).alias("doc_id")], "width int, ids binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(vocabulary)
        kind = np.dtype("<u2") if max(model.size, end_id + 1) <= 1 << 16 else np.dtype("<u4")
        for batch in slices(batches, text):
            ids, bounds = model.encode(batch[text])
            rows = batch.num_rows
            out = np.insert(ids.astype(kind), bounds[1:], end_id)
            cuts = (bounds + np.arange(rows + 1)) * kind.itemsize
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(cuts), pa.py_buffer(out)])
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(np.full(rows, kind.itemsize, np.int32)),
                                              data.cast(pa.binary())], ["doc_id", "width", "ids"])

    return docs.select(id_col, text).mapInArrow(run, schema)


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows end to end, and the offsets of each row."""
    width = batch["width"][0].as_py()
    data, offsets = flat_bytes(batch["ids"])
    return np.frombuffer(data, f"<u{width}"), offsets // width


def _id_counts(packed: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in slices(batches, "ids"):
            counts = np.bincount(_unpacked(batch)[0], minlength=len(total))
            counts[: len(total)] += total
            total = counts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return packed.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _blocks(packed: DataFrame, lengths: np.ndarray) -> DataFrame:
    schema = schema_of(packed, [F.array("doc_id").alias("doc_ids")],
                       "sizes array<long>, marks array<long>, bits binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in slices(batches, "ids"):
            ids, bounds = _unpacked(batch)
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + BLOCK_IDS, side="right")) - 1)
                bits, marks = code.encode(ids[bounds[start]:bounds[stop]])
                docs = pa.ListArray.from_arrays(pa.array([0, stop - start], pa.int32()), batch["doc_id"][start:stop])
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array([np.diff(bounds[start:stop + 1])], pa.list_(pa.int64())),
                     pa.array([marks], pa.list_(pa.int64())), pa.array([bits], pa.binary())], schema.names)
                start = stop

    return packed.mapInArrow(run, schema)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id",
                 text: str = "text") -> None:
    """Writes the ids of every text (null: none), each followed by ``end_id``, to a new folder ``path``.

    The texts are range-partitioned by document id once, and each is encoded
    once; the packed ids are kept in a shared folder, from which first the
    counts of all ids and then the blocks are made.  The code has one entry
    per vocabulary entry at most, the only thing that passes through the
    driver.
    """
    spark = docs.sparkSession
    ordered = docs.select(id_col, text).repartitionByRange(id_col).sortWithinPartitions(id_col)
    packed = settled(_packed_ids(ordered, vocabulary, end_id, id_col, text), "packed-ids")
    counts = _id_counts(packed).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["id"]] = counts["n"]
    lengths = code_lengths(total)
    rows = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(rows, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")
    with tidy_shuffles(spark):
        _blocks(packed, lengths).write.option("compression", "none").parquet(f"{path}/blocks")


def _decoded(spark: SparkSession, path: str, schema, give) -> DataFrame:
    """Applies ``give(doc_ids, ids, bounds)``, which returns columns, to all documents, some blocks at a time."""
    rows = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.uint8)
    lengths[rows["id"]] = rows["bits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in slices(batches, "bits"):
            data, offsets = flat_bytes(batch["bits"])
            sizes = batch["sizes"].flatten().to_numpy()
            per_block = np.array([sum(x) for x in batch["sizes"].to_pylist()])
            marks = batch["marks"].flatten().to_numpy()
            stretches = -(-per_block // STRIDE)
            full = np.full(len(marks), STRIDE)
            last = np.cumsum(stretches) - 1
            full[last] = per_block - (stretches - 1) * STRIDE
            ids = code.decode(data, marks + np.repeat(offsets[:-1] * 8, stretches), full)
            yield pa.RecordBatch.from_arrays(
                give(batch["doc_ids"].flatten(), ids, np.concatenate(([0], np.cumsum(sizes)))), schema.names)

    return spark.read.parquet(f"{path}/blocks").mapInArrow(run, schema)


def _per_document(spark: SparkSession, path: str, added: str):
    return schema_of(spark.read.parquet(f"{path}/blocks"), [F.col("doc_ids")[0].alias("doc_id")], added)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document of a token file set."""
    schema = _per_document(spark, path, "ids array<int>")

    def give(doc_ids, ids, bounds):
        return [doc_ids, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))]

    return _decoded(spark, path, schema, give)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file set: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit
    numbers.  Rows that repeat a document id stay apart and keep their order.
    """
    schema = _per_document(spark, path, "n_tokens long, ids_crc32 long")

    def give(doc_ids, ids, bounds):
        view, cuts = memoryview(ids.astype("<u4")), bounds.tolist()
        sums = [zlib.crc32(view[a:b]) for a, b in zip(cuts, cuts[1:])]
        return [doc_ids, pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())]

    read = settled(_decoded(spark, path, schema, give), "token-index")
    order = read.withColumn("_at", F.struct("doc_id", F.monotonically_increasing_id()))
    return exclusive_running_totals(order, [], "_at", ["n_tokens"]).select(
        "doc_id", F.col("n_tokens_before").alias("start"), "n_tokens", "ids_crc32")
