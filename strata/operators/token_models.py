"""Token classifiers that live in tables: naive Bayes, and linear machines that vote.

A fitted model is a folder with one row per token, so scoring never needs the
vocabulary in one place, and whoever has the folder can score new texts:
``naive_bayes_predict`` and ``vote`` take nothing else.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import hinge
from strata.session import new_output_dir

# Weights up to which a model is broadcast to the texts; beyond it Spark joins by shuffling.
LIGHT_WEIGHTS = 4_000_000
# Rows of one pair that are packed together.
BLOCK_ROWS = 5_000


def token_scores(rows: DataFrame, key: list[str], terms: DataFrame, size: int) -> DataFrame:
    """Per row (named by ``key``) the ``scores``: sums of the ``weights`` (``size`` each) of its ``tokens``, unknown ones left out."""
    light = terms.count() * size <= LIGHT_WEIGHTS
    joined = rows.select(*key, F.explode("tokens").alias("token")).join(F.broadcast(terms) if light else terms, "token", "left")
    sums = [F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)).alias(f"_s{i}") for i in range(size)]
    return joined.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), *sums).select(*key, F.array(*[f"_s{i}" for i in range(size)]).alias("scores"))


# --- naive Bayes --------------------------------------------------------------------------------

def naive_bayes_save(train: DataFrame, vocabulary: DataFrame, path: str, smoothing: float = 1.0) -> None:
    """Fits multinomial naive Bayes on ``label`` and ``tokens`` and writes it to the new folder ``path``.

    ``vocabulary`` has every ``token`` that counts as known, in training rows or
    not.  ``classes`` gets a row per label with its log prior, ``terms`` one per
    token with its log probability in each class.
    """
    spark = train.sparkSession
    classes = train.groupBy("label").count().orderBy("label").collect()
    labels, n = [r["label"] for r in classes], sum(r["count"] for r in classes)
    priors = [float(np.log((r["count"] + smoothing) / (n + smoothing * len(classes)))) for r in classes]
    spark.createDataFrame(list(zip(labels, priors)), "label int, prior double").coalesce(1).write.parquet(f"{path}/classes")
    counts = train.select("label", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col("label") == c).alias(f"_n{i}") for i, c in enumerate(labels)])
    totals = counts.agg(F.sum("_all"), *[F.sum(f"_n{i}") for i in range(len(labels))]).first()[1:]
    size = vocabulary.count()
    logs = [F.log((F.coalesce(F.col(f"_n{i}"), F.lit(0)) + smoothing) / ((total or 0) + smoothing * size)) for i, total in enumerate(totals)]
    vocabulary.select("token").join(counts, "token", "left").select("token", F.array(*logs).cast("array<double>").alias("weights")) \
        .write.parquet(f"{path}/terms")


def naive_bayes_predict(spark: SparkSession, path: str, rows: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and ``prediction`` of every row with a token, from a saved model alone; ties go to the lowest label."""
    classes = spark.read.parquet(f"{path}/classes").orderBy("label").collect()
    scored = token_scores(rows, key, spark.read.parquet(f"{path}/terms"), len(classes))
    totals = F.array(*[F.col("scores")[i] + float(c["prior"]) for i, c in enumerate(classes)])
    labels = F.array(*[F.lit(c["label"]) for c in classes]).cast("array<int>")
    return scored.select(*key, F.get(labels, (F.array_position(totals, F.array_max(totals)) - 1).cast("int")).alias("prediction"))


# --- linear machines, one per pair of classes ------------------------------------------------------

def hinge_weights(rows: DataFrame, pair: list[str], reg: float, tolerance: float = 1e-7) -> DataFrame:
    """One linear machine without intercept per ``pair``: its ``token`` weights, as a table ``pair``, ``token``, ``weight``.

    ``rows`` has the ``pair``, a ``row`` number that is unique within it, ``sign`` (-1 or
    1) and ``tokens``.  Each machine minimises its rows' mean hinge loss plus
    ``reg / 2`` times the squared length of its weights, to within ``tolerance``.
    The vocabulary and the weights are on the driver while they are fitted.
    """
    spark, out = rows.sparkSession, new_output_dir(rows.sparkSession, "hinge_weights")
    pairs = rows.select(*pair).distinct().orderBy(*pair).collect()
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*pair).schema.fields)
    table = spark.createDataFrame([(*p, i) for i, p in enumerate(pairs)], f"{fields}, machine int")
    vocabulary = rows.select(F.explode("tokens").alias("token")).distinct().orderBy("token").toArrow()["token"].combine_chunks()
    numbered = rows.join(F.broadcast(table), pair).select("machine", "row", "sign", F.col("tokens").alias("terms"))
    fitted = hinge.fit(numbered, len(vocabulary), reg, tolerance, vocabulary=vocabulary, block_rows=BLOCK_ROWS)

    def lay_out(batches):
        for batch in batches:
            for i, machine in enumerate(batch["machine"].to_pylist()):
                used = np.flatnonzero(fitted[machine])
                own = [c.take(pa.array([i] * len(used), pa.int32())) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*own, vocabulary.take(pa.array(used)), pa.array(fitted[machine][used])], [*pair, "token", "weight"])

    table.mapInArrow(lay_out, f"{fields}, token string, weight double").write.parquet(f"{out}/weights")
    return spark.read.parquet(f"{out}/weights")


def vote(spark: SparkSession, path: str, rows: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and ``prediction`` of every row with a token, by the machines saved under ``path`` alone.

    ``path`` holds ``labels`` and, for each pair of them, a part of ``machines``
    (class_a, class_b, token, weight).  Each machine votes for its second class
    if the row's score is above zero, else for its first; the label with most
    votes wins, the lowest of several.  A single label always wins.
    """
    labels = sorted(r["label"] for r in spark.read.parquet(f"{path}/labels").collect())
    pairs = list(combinations(labels, 2))
    if not pairs:
        return rows.select(*key, F.lit(labels[0] if labels else None).cast("int").alias("prediction"))
    machines = spark.read.schema("token string, weight double, class_a int, class_b int").parquet(f"{path}/machines")
    own = [F.coalesce(F.sum(F.when((F.col("class_a") == a) & (F.col("class_b") == b), F.col("weight"))), F.lit(0.0)) for a, b in pairs]
    scored = token_scores(rows, key, machines.groupBy("token").agg(F.array(*own).alias("weights")), len(pairs))

    def votes(label: int) -> Column:
        won = [(F.col("scores")[i] > 0) == F.lit(label == b) for i, (a, b) in enumerate(pairs) if label in (a, b)]
        return sum((w.cast("int") for w in won), F.lit(0))

    counted = F.array(*map(votes, labels))
    winner = F.get(F.array(*map(F.lit, labels)), (F.array_position(counted, F.array_max(counted)) - 1).cast("int"))
    return scored.select(*key, winner.cast("int").alias("prediction"))
