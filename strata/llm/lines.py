"""Removal of line runs that an earlier document, or an earlier part of the same one, already has.

A run of neighbouring lines counts as repeated when it has at least
``min_words`` words.  Its lines are all covered by *windows* inside it: the
shortest stretch with that many words from each line on, and the shortest one
up to each line.  The latter reach the short lines at the end of a run.  Equal
windows have the same smallest line hash.  So

1. each window is marked by its smallest line hash, the winnowed fingerprint;
2. fingerprints found in one place only are set aside, and their windows too;
3. the rest is compared by full content: every occurrence but the first, in
   order of document and line, is repeated;
4. repeated windows that overlap or touch make up the maximal repeated run,
   whichever earlier place has it.

No two documents are ever paired, so a line that a third of all documents
share costs one row for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import slices
from strata.llm.store import schema as schema_of
from strata.llm.store import row_key, settled, small

MIN_WORDS = 10


def _stretches(sizes: list[int], least: int) -> Iterator[tuple[int, int]]:
    """Start and end of the shortest stretches that add up to ``least``, from each place on and up to each place."""
    start = total = 0
    for stop, size in enumerate(sizes, 1):
        total += size
        if total < least and start:
            yield start - 1, stop  # the last start with enough before this end
        while total >= least:
            yield start, stop
            total -= sizes[start]
            start += 1


def _windows(texts: list[str | None], min_words: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Text number, first and last line, fingerprint and content digest of every window."""
    for row, text in enumerate(texts):
        lines = [(n, len(words), b" ".join(words)) for n, line in enumerate((text or "").encode().split(b"\n"))
                 if (words := line.split())]
        digests = [xxhash.xxh3_128_digest(line) for _, _, line in lines]
        for start, stop in _stretches([words for _, words, _ in lines], min_words):
            part = digests[start:stop]
            yield (row, lines[start][0], lines[stop - 1][0], int.from_bytes(min(part)[:8], "little", signed=True),
                   xxhash.xxh3_128_digest(b"".join(part)))


def line_windows(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``first``, ``last``, ``mark`` and ``content`` of every window; white space in lines is normalised."""
    schema = schema_of(docs, [F.col(id_col).alias("doc")], "first int, last int, mark long, content binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rows = [*_windows(batch[text].to_pylist(), min_words)]
            row, first, last, mark, content = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch[id_col].take(pa.array(row, pa.int64())), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                 pa.array(mark, pa.int64()), pa.array(content, pa.binary())], schema.names)

    return docs.select(id_col, text).mapInArrow(run, schema)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` and ``runs``, an array of (first, last) line numbers that repeat something earlier."""
    windows = settled(line_windows(docs, min_words, id_col, text), "line-windows")
    place = F.struct("doc", "first")
    marks = windows.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a != b").select("mark")
    marks = small(settled(marks, "shared-marks"))
    shared = windows.join(marks, "mark", "left_semi")
    original = shared.groupBy("content").agg(F.min(place).alias("origin"), F.max(place).alias("b")).filter("origin != b")
    original = small(settled(original.drop("b"), "first-places"))
    later = shared.join(original, "content").filter(place != F.col("origin"))
    return later.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """All columns of ``docs`` with the repeated lines taken out of the text, and ``lines_dropped``.

    The first occurrence of a run stays; white space within a line does not
    matter.  A text of which nothing is left is empty, null stays null.  Rows
    with the same id, or none, are documents of their own if their texts
    differ; rows with the same id and text are treated alike, as one document.
    """
    keyed = docs.withColumn("_doc", row_key(id_col, text))
    runs = repeated_runs(keyed, min_words, "_doc", text).select(F.col("doc").alias("_doc"), F.col("runs").alias("_runs"))
    joined = keyed.join(runs, "_doc", "left")
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda _, n: ~F.exists("_runs", lambda r: n.between(r["first"], r["last"])))
    changed = F.col("_runs").isNotNull()
    return joined.withColumn("_kept", F.when(changed, kept)).select(
        *(F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col(text)).alias(text) if c == text else F.col(c)
          for c in docs.columns if c != "lines_dropped"),
        F.when(changed, F.size(lines) - F.size("_kept")).otherwise(0).cast("long").alias("lines_dropped"))
