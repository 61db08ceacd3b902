"""From raw documents to token ids: quality rules, repeated lines, near duplicates, source mix, BPE.

Each stage takes the documents that the stage before it has kept and returns
documents again; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, jobs, lines, mixing, ngram_join, quality
from strata.llm.store import row_key, settled, small


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_key", row_key("doc_id", "text"))


def _measured(docs: DataFrame) -> DataFrame:
    """Documents with a word left, and their new length."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).filter(
        F.btrim("text", F.lit(quality.SPACES)) != "")


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that fail the quality rules.  Each travels with its verdict, so that no join has to find it again."""
    whole = docs.withColumn("_document", F.struct(*docs.columns))
    return quality.judged(whole, keep=("_document",)).filter("kept").select("_document.*")


def new_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deletes runs of lines that an earlier document has; a document with nothing else goes."""
    return _measured(lines.without_repeated_lines(docs).drop("lines_dropped"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and one of rows equal in id and text."""
    copies = ngram_join.similar_groups(docs).filter("doc_id != component_id").select("doc_id").distinct()
    left = _keyed(docs.join(small(settled(copies, "near-copies")), "doc_id", "left_anti"))
    repeated = small(settled(left.groupBy("_key").count().filter("count > 1").select("_key"), "repeated-rows"))
    once = left.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return left.join(repeated, "_key", "left_anti").unionByName(once).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes from each source as many words as its weight asks for."""
    return _measured(mixing.mixed_documents(docs))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode(docs, jobs.vocabulary(jobs.BYTE_BPE), ["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing sources to target weights", mixed_sources),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``, each written to the shared folder before the next one reads it."""
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
