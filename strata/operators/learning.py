"""Supervised learning: feature tables and classifiers on ``pyspark.ml``.

Feature construction stays relational (explode, join, aggregate), so term
and tag vocabularies are never capped.  Only model input turns the index
lists into sparse vectors, through a ``CountVectorizerModel`` whose
vocabulary is the index range ``0 .. V-1``: the model then holds one entry
per feature, which is what the fitted weights hold anyway.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.functions.numbering import dense_index
from strata.functions.splits import ROW_KEY, assign_split, hash_unit
from strata.functions.text import keyword_tags, split_nonempty, trimmed
from strata.operators import hinge
from strata.operators.engagement import article_keywords

# App categories in label order: a category's label is its 0-based position.
APP_CLASSES = [
    "news_reading", "shopping_deals", "maps_travel", "education", "finance", "games",
    "health_fitness", "photo_video", "social", "music_audio", "tools", "weather",
]

# Credit applicant attributes in feature order.
CREDIT_FEATURES = [
    "gender", "age", "years_married", "children", "house_number", "capital_level", "fa_car_number",
    "pa_car_number",
]


def index_vectors(indices: Column, counts: Column | None, size: int, input_name: str, output_name: str,
                  binary: bool = False):
    """Column of index strings (repeated ``count`` times) and the model that turns it into a sparse vector."""
    if counts is None:
        tokens = F.transform(indices, lambda i: i.cast("string"))
    else:
        tokens = F.flatten(F.transform(F.arrays_zip(indices.alias("i"), counts.alias("c")),
                                       lambda p: F.array_repeat(p["i"].cast("string"), p["c"].cast("int"))))
    model = CountVectorizerModel.from_vocabulary([str(i) for i in range(size)], inputCol=input_name,
                                                 outputCol=output_name, binary=binary)
    return tokens, model


# --- text features ----------------------------------------------------------------------------

def category_label(category: Column, classes: list[str] = APP_CLASSES) -> Column:
    """0-based position of the exact category in ``classes``, or -1."""
    return F.coalesce(F.array_position(F.array(*[F.lit(c) for c in classes]), category) - 1, F.lit(-1)).cast("int")


def app_tokens(catalog: DataFrame) -> DataFrame:
    return catalog.select("*", split_nonempty("description", ",").alias("tokens"))


def token_vocabulary(tokens_df: DataFrame, tokens: str = "tokens", name: str = "token") -> DataFrame:
    """Every distinct token, numbered from 0 in code point order (no frequency cut-off)."""
    return dense_index(tokens_df.select(F.explode(tokens).alias(name)), [name], "index", start=0)


def term_counts(df: DataFrame, vocab: DataFrame, keep: list[str], tokens: str = "tokens",
                token_name: str = "token") -> DataFrame:
    """Per row with at least one known token: ascending term indices and aligned counts.

    Rows are numbered, their tokens exploded (carrying the kept columns) and
    joined to the vocabulary, counted per (row, index) and gathered per row;
    a row's list is bounded by its own length, and the rows never need to be
    joined back.
    """
    rows = df.filter(F.size(tokens) > 0).select(*keep, tokens).withColumn("_rid", F.monotonically_increasing_id())
    exploded = rows.select("_rid", *keep, F.explode(tokens).alias(token_name))
    counted = exploded.join(vocab, token_name).groupBy("_rid", *keep, "index").agg(F.count(F.lit(1)).alias("n"))
    gathered = counted.groupBy("_rid", *keep).agg(
        F.sort_array(F.collect_list(F.struct("index", "n"))).alias("_terms"))
    return gathered.select(
        *keep,
        F.transform("_terms", lambda t: t["index"]).cast("array<int>").alias("term_index"),
        F.transform("_terms", lambda t: t["n"]).cast("array<bigint>").alias("term_count"),
    )


def app_training_rows(catalog: DataFrame, classes: list[str] = APP_CLASSES) -> tuple[DataFrame, DataFrame]:
    """(package, label, term_index, term_count) per app with tokens, and the token vocabulary."""
    tok = app_tokens(catalog).select("package", category_label(F.col("category"), classes).alias("label"), "tokens")
    vocab = token_vocabulary(tok)
    return term_counts(tok, vocab, ["package", "label"]), vocab


def finished(model, max_iter: int):
    """The fitted model; an error if its optimiser ran out of iterations before it converged."""
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the model has not converged after {max_iter} iterations")
    return model


# --- click model --------------------------------------------------------------------------------

def click_examples(actions: DataFrame, articles: DataFrame, seed: int = 7,
                   train_share: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """One example per action row (0 or 1) whose article has tags, and the tag vocabulary.

    Tags come from the greatest non-empty keywords per doc; the vocabulary
    numbers the tags of joined articles in code point order.  Index lists are
    built once per article, then joined to the actions.  The 70/30 split is
    drawn per row from the row key.
    """
    doc = trimmed(F.col("doc_id"))
    acts = actions.filter(F.col("action").isin(0, 1) & (doc != "")).select(
        trimmed(F.col("user_id")).alias("user_id"), doc.alias("doc_id"), F.col("action").cast("int").alias("label"),
        F.col(ROW_KEY),
    )
    doc_tags = article_keywords(articles).select("doc_id", keyword_tags("keywords").alias("tags")) \
        .filter(F.size("tags") > 0)
    joined_docs = doc_tags.join(acts.select("doc_id").distinct(), "doc_id", "left_semi")
    vocab = dense_index(joined_docs.select(F.explode("tags").alias("tag")), ["tag"], "index", start=0)
    doc_index = (
        joined_docs.select("doc_id", F.explode("tags").alias("tag"))
        .join(vocab, "tag")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("index")).cast("array<int>").alias("tag_index"))
    )
    split = assign_split(hash_unit(F.col(ROW_KEY), seed=seed), [("train", train_share), ("test", 1 - train_share)])
    examples = acts.join(doc_index, "doc_id").select("user_id", "doc_id", "label", "tag_index", split.alias("split"))
    return examples, vocab


def logistic_weights(examples: DataFrame, size: int, reg: float, max_iter: int = 300, tolerance: float = 1e-5) -> np.ndarray:
    """Weights without intercept that minimise the mean logistic loss plus ``reg / 2`` times their squared norm.

    ``examples`` has a ``label`` (0 or 1) and the distinct features present, ``tag_index``.  Equal
    examples are counted together.  Each L-BFGS step sums the gradient in tasks, and only vectors
    of the model's size reach the driver.  Features keep their scale: dividing them by their
    deviation would multiply the penalty of rare ones with the number of rows, and the steps
    needed with it.  The weights are within ``tolerance`` of the optimum, as the penalty ensures.
    """
    counted = examples.groupBy("tag_index").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones"))
    counted = counted.repartition(examples.sparkSession.sparkContext.defaultParallelism).persist()
    total = counted.agg(F.sum("n")).first()[0]
    if not total:
        counted.unpersist()
        return np.zeros(size)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def sums(batches):
            found = np.zeros(size + 1)
            for batch in batches:
                tags, n, ones = batch["tag_index"], batch["n"].to_numpy(), batch["ones"].to_numpy()
                tag, row = tags.flatten().to_numpy(), np.repeat(np.arange(len(n)), tags.value_lengths().to_numpy())
                margin = np.bincount(row, weights[tag], len(n))
                found[:size] += np.bincount(tag, (n / (1 + np.exp(-margin)) - ones)[row], size)
                found[size] += (n * np.logaddexp(0, margin) - ones * margin).sum()
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], ["sums"])

        found = sum(np.frombuffer(r["sums"]) for r in counted.mapInArrow(sums, "sums binary").collect()) / total
        return found[size] + reg / 2 * (weights @ weights), found[:size] + reg * weights

    weights, moves = np.zeros(size), []
    value, slope = objective(weights)
    try:
        for _ in range(max_iter):
            if np.linalg.norm(slope) <= tolerance * reg:
                return weights
            step, shares = slope.copy(), []
            for moved, bent in reversed(moves):
                shares.append((moved @ step) / (moved @ bent))
                step -= shares[-1] * bent
            if moves:
                step *= (moves[-1][0] @ moves[-1][1]) / (moves[-1][1] @ moves[-1][1])
            for (moved, bent), share in zip(moves, reversed(shares)):
                step += (share - (bent @ step) / (moved @ bent)) * moved
            length = 1.0
            while True:
                new_value, new_slope = objective(weights - length * step)
                if new_value <= value - 1e-4 * length * (step @ slope) + 1e-13:
                    break
                length /= 2
            moves = [*moves[-19:], (-length * step, new_slope - slope)]
            weights, value, slope = weights - length * step, new_value, new_slope
        raise RuntimeError(f"the model has not converged after {max_iter} iterations")
    finally:
        counted.unpersist()


def click_model_scores(examples: DataFrame, n_features: int, reg: float = 0.01, max_iter: int = 300,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Logistic model without intercept on binary tag vectors, fitted on train rows; scores every row.

    The objective is the mean logistic loss plus ``reg / 2`` times the
    squared weight norm on unscaled features.  ``keep`` names extra input
    columns to carry into the result.
    """
    weights = logistic_weights(examples.filter(F.col("split") == "train"), n_features, reg, max_iter)
    columns = ["user_id", "doc_id", "label", "split"]
    given = examples.select(*columns, *keep, F.col("tag_index").alias("_tags"))
    schema = StructType([*given.schema.fields[:-1], StructField("score", DoubleType())])

    def score(batches):
        for batch in batches:
            tags = batch["_tags"]
            row = np.repeat(np.arange(len(tags)), tags.value_lengths().to_numpy())
            scores = 1 / (1 + np.exp(-np.bincount(row, weights[tags.flatten().to_numpy()], len(tags))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], schema.names)

    return given.mapInArrow(score, schema).select(*columns, "score", *keep)


# --- credit scoring -------------------------------------------------------------------------------

def credit_vectors(applicants: DataFrame) -> DataFrame:
    """Applicant id, label and the eight attributes as one array, in order, nulls kept."""
    return applicants.select(
        "applicant_id", "label", F.array(*[F.col(c).cast("double") for c in CREDIT_FEATURES]).alias("features")
    )


def logistic_margin(coefficients: dict[str, float], intercept: float) -> Column:
    """``intercept + sum(weight * attribute)`` as a column expression (null if any attribute is null)."""
    expr = F.lit(float(intercept))
    for name in CREDIT_FEATURES:
        expr = expr + F.lit(float(coefficients.get(name, 0.0))) * F.col(name)
    return expr


def score_logistic(applicants: DataFrame, coefficients: dict[str, float], intercept: float,
                   threshold: float = 0.5) -> DataFrame:
    """Margin, probability and class (1 above the threshold) for given coefficients."""
    m = logistic_margin(coefficients, intercept)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    return applicants.select(
        "*", m.alias("margin"), p.alias("probability"),
        F.when(p.isNotNull(), F.when(p > threshold, 1).otherwise(0)).cast("int").alias("prediction"),
    )


def credit_model_fit(applicants: DataFrame, seed: int = 132, train_share: float = 0.7, max_iter: int = 1000):
    """Unpenalised logistic regression with intercept on the train split of the applicants.

    Returns ``(scored, model)``; ``scored`` has every row with its split,
    probability and prediction at 0.5.
    """
    split = assign_split(hash_unit(F.col(ROW_KEY), seed=seed), [("train", train_share), ("test", 1 - train_share)])
    rows = applicants.select("*", split.alias("split"))
    assembler = VectorAssembler(inputCols=CREDIT_FEATURES, outputCol="features", handleInvalid="keep")
    data = assembler.transform(rows)
    train = data.filter(F.col("split") == "train").dropna(subset=CREDIT_FEATURES + ["label"])
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, fitIntercept=True,
                            maxIter=max_iter, tol=1e-12)
    model = finished(lr.fit(train), max_iter)
    scored = model.transform(data).select(
        "applicant_id", "label", "split", vector_to_array("probability")[1].alias("probability"),
    )
    scored = scored.select("*", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("int").alias("prediction"))
    return scored, model


# --- pairwise linear SVMs ---------------------------------------------------------------------------

def class_pair_rows(labelled: DataFrame, key: list[str]) -> DataFrame:
    """For every pair of present labels a < b, the rows of a (binary 0) and b (binary 1).

    The present labels are a handful (at most the class list), so the pair
    table is built from them on the driver and broadcast; each row is repeated
    once per pair that contains its label, by an equi-join on the label.
    """
    spark = labelled.sparkSession
    present = [r[0] for r in labelled.select("label").distinct().orderBy("label").collect()]
    members = [(a, b, lab) for i, a in enumerate(present) for b in present[i + 1:] for lab in (a, b)]
    table = spark.createDataFrame(members, "class_a int, class_b int, label int")
    rest = [c for c in labelled.columns if c not in key and c != "label"]
    return labelled.join(F.broadcast(table), "label").select(
        "class_a", "class_b", *key, F.when(F.col("label") == F.col("class_b"), 1).otherwise(0).alias("binary_label"),
        *rest,
    )


def pairwise_svm(pair_rows: DataFrame, vocab_size: int, seed: int = 11, reg: float = 0.01) -> DataFrame:
    """One linear SVM per class pair on its own 70/30 split; held-out AUC of the raw margin per pair.

    Each machine (hinge loss, no intercept, no scaling, L2 penalty ``reg``) is
    fitted to its optimum, all of them in the same jobs.  Pairs need both
    classes among their training rows.
    """
    from strata.operators.evaluation import roc_auc

    spark, pair = pair_rows.sparkSession, ["class_a", "class_b"]
    split = assign_split(hash_unit(F.col(ROW_KEY), *pair, seed=seed), [("train", 0.7), ("test", 0.3)])
    terms = F.flatten(F.transform(F.arrays_zip(F.col("term_index").alias("i"), F.col("term_count").alias("c")),
                                  lambda t: F.array_repeat(t["i"], t["c"].cast("int"))))
    rows = pair_rows.select(*pair, F.col(ROW_KEY).alias("row"), "binary_label", terms.alias("terms"), split.alias("split"))
    train = rows.filter(F.col("split") == "train")
    # At most one row per pair of classes.
    both = train.groupBy(*pair).agg(F.countDistinct("binary_label").alias("k")).filter(F.col("k") == 2).orderBy(*pair).collect()
    table = F.broadcast(spark.createDataFrame([(r["class_a"], r["class_b"], i) for i, r in enumerate(both)], "class_a int, class_b int, machine int"))
    fitted = hinge.fit(train.join(table, pair).select("machine", "row", (2 * F.col("binary_label") - 1).alias("sign"), "terms"), vocab_size, reg)

    def score(batches):
        for batch in batches:
            margins = [float(fitted[m][t].sum()) for m, t in zip(batch["machine"].to_pylist(), batch["terms"].to_numpy(zero_copy_only=False))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(margins, pa.float64())], [*pair, "binary_label", "margin"])

    scored = rows.filter(F.col("split") == "test").join(table, pair).select(*pair, "binary_label", "machine", "terms").mapInArrow(
        score, "class_a int, class_b int, binary_label int, margin double")
    return roc_auc(scored, "margin", "binary_label", by=pair)
