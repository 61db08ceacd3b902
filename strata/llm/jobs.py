"""Whole jobs over a folder of tables, each ``job(spark, root) -> DataFrame``.

A folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, toxic) and ``embeddings.parquet`` (vec_id,
embedding).  Vocabulary files are found in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, lines, merkle, minhash, mixing, neighbours, ngram_join, pieces, pii, quality, token_files, toxicity, whitening
from strata.session import new_output_dir

BYTE_BPE = "byte_bpe_50k.json"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes every document; digests of ids and text tell whether two runs agree."""
    return bpe.round_trip(table(spark, root, "documents"), vocabulary(BYTE_BPE))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents to token files, each closed by id 2, and indexes them from what is read back."""
    path = new_output_dir(spark, "token-files")
    token_files.write_tokens(table(spark, root, "documents"), path, vocabulary(BYTE_BPE), end_id=2)
    return token_files.token_index(spark, path)


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document, to size it in tokens without tokenising it."""
    return pieces.piece_counts(table(spark, root, "documents"), vocabulary(BYTE_BPE))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the line runs that an earlier place in the corpus already has."""
    return lines.without_repeated_lines(table(spark, root, "documents")).select("doc_id", "lines_dropped", "text")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes from every document."""
    return mixing.words_taken(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labels of which a fifth, by a checksum of the id, is held out."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.filter(~held_out), "toxic")
    scored = toxicity.score(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours, by inner product, of every vector whose id is divisible by 20."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data: formatted entities, and identifiers found from their surroundings."""
    return pii.span_digest(pii.personal_data(table(spark, root, "documents")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep: simple limits first, then distance from what is usual in their language and source."""
    verdicts = quality.judged(table(spark, root, "documents"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                           "kept", "distance")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word sequences, directly or through others."""
    return ngram_join.similar_groups(table(spark, root, "documents"), n=3, percent=90)


def manifest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Checks every document against a Merkle manifest, where some were altered: their text was lower-cased on the way."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    return merkle.audited(table(spark, root, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                          {"text": F.when(altered, lowered).otherwise(F.col("text"))})


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four components of greatest variance, in standard deviations from the mean."""
    return whitening.whitened(table(spark, root, "embeddings"))


def documents_to_keep(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word sequences, and the one document of each to keep."""
    return minhash.near_duplicates(table(spark, root, "documents"), n=3, percent=85)
