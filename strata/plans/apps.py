"""App catalogue jobs: tokens, vocabulary, term counts, category labels and classifiers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.splits import ROW_KEY, assign_split, hash_unit
from strata.functions.text import tagged_words
from strata.operators import learning as ml
from strata.operators import token_models as tm
from strata.operators.evaluation import accuracy
from strata.session import new_output_dir
from strata.sources import parse_app_catalog, read_table
from strata.sources.sinks import write_libsvm, write_report, write_table

log = logging.getLogger(__name__)


def catalog_ingest(spark: SparkSession, root: str) -> DataFrame:
    return parse_app_catalog(read_table(spark, root, "app_catalog"))


def tagged_tokens(spark: SparkSession, root: str) -> DataFrame:
    cat = read_table(spark, root, "app_catalog").filter(F.col("tagged_text").isNotNull())
    return cat.select("package", tagged_words("tagged_text").alias("tokens"))


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return ml.token_vocabulary(ml.app_tokens(read_table(spark, root, "app_catalog")))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    tok = ml.app_tokens(read_table(spark, root, "app_catalog"))
    return ml.term_counts(tok, ml.token_vocabulary(tok), ["package"])


def category_labels(spark: SparkSession, root: str) -> DataFrame:
    cat = read_table(spark, root, "app_catalog")
    return cat.select("package", "category", ml.category_label(F.col("category")).alias("label"))


def training_data(spark: SparkSession, root: str) -> DataFrame:
    """Labelled term-count rows, the vocabulary, and LIBSVM text with 1-based indices."""
    out = new_output_dir(spark, "app_training_data")
    rows, vocab = ml.app_training_rows(read_table(spark, root, "app_catalog"))
    write_table(vocab, f"{out}/vocabulary")
    write_table(rows, f"{out}/rows")
    saved = spark.read.parquet(f"{out}/rows")
    write_libsvm(saved.select(F.col("label").cast("double").alias("label"), "term_index", "term_count"),
                 f"{out}/libsvm", "label", "term_index", "term_count")
    return saved


def _labelled_rows(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    cat = read_table(spark, root, "app_catalog", row_key=True)
    tok = ml.app_tokens(cat).select("package", ml.category_label(F.col("category")).alias("label"), "tokens", ROW_KEY)
    vocab = ml.token_vocabulary(tok)
    vocab_size = vocab.count()
    rows = ml.term_counts(tok, vocab, ["package", "label", ROW_KEY])
    return rows, vocab_size


def _token_rows(spark: SparkSession, root: str) -> DataFrame:
    """Apps with a token: package, label, tokens and a key for each row."""
    cat = ml.app_tokens(read_table(spark, root, "app_catalog", row_key=True))
    return cat.filter(F.size("tokens") > 0).select("package", ml.category_label(F.col("category")).alias("label"), "tokens", ROW_KEY)


def _tokens_of(rows: DataFrame) -> DataFrame:
    return rows.select(F.explode("tokens").alias("token")).distinct()


def _with_report(spark: SparkSession, preds: DataFrame, out: str) -> DataFrame:
    """Writes the predictions, reports their accuracy over test rows, and reads them back."""
    write_table(preds, f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    acc = accuracy(result.filter(F.col("split") == "test")).first()
    write_report(spark, f"{out}/report", {"test_rows": acc["n"], "test_accuracy": acc["accuracy"]})
    return result


def category_naive_bayes(spark: SparkSession, root: str, seed: int = 1234) -> DataFrame:
    """Naive Bayes on a 70/30 per-row split; saves the model and predicts every labelled app from it."""
    out = new_output_dir(spark, "app_category_naive_bayes")
    rows = _token_rows(spark, root)
    split = assign_split(hash_unit(F.col(ROW_KEY), seed=seed), [("train", 0.7), ("test", 0.3)])
    labelled = rows.filter(F.col("label") >= 0).withColumn("split", split)
    tm.naive_bayes_save(labelled.filter(F.col("split") == "train"), _tokens_of(rows), f"{out}/model")
    preds = tm.naive_bayes_predict(spark, f"{out}/model", labelled, ["package", "label", "split", ROW_KEY]).drop(ROW_KEY)
    return _with_report(spark, preds, out)


def category_vote(spark: SparkSession, root: str, seed: int = 17, reg: float = 0.01) -> DataFrame:
    """One linear machine per pair of categories, fitted on 70 % of the labelled apps and saved; all of them vote on every app."""
    out = new_output_dir(spark, "app_category_vote")
    split = assign_split(hash_unit(F.col(ROW_KEY), seed=seed), [("train", 0.7), ("test", 0.3)])
    labelled = _token_rows(spark, root).filter(F.col("label") >= 0).withColumn("split", split)
    train = labelled.filter(F.col("split") == "train")
    write_table(train.select("label").distinct(), f"{out}/model/labels")
    pairs = ml.class_pair_rows(train.select("label", "tokens", F.col(ROW_KEY).alias("row")), ["row"])
    machines = tm.hinge_weights(pairs.withColumn("sign", 2 * F.col("binary_label") - 1), ["class_a", "class_b"], reg)
    machines.repartition("class_a", "class_b").write.partitionBy("class_a", "class_b").parquet(f"{out}/model/machines")
    preds = tm.vote(spark, f"{out}/model", labelled, ["package", "label", "split", ROW_KEY]).drop(ROW_KEY)
    return _with_report(spark, preds, out)


def category_accuracy(spark: SparkSession, root: str, seed: int = 1234) -> DataFrame:
    """Held-out rows and accuracy of the naive Bayes category model, as a one-row table."""
    preds = category_naive_bayes(spark, root, seed=seed)
    return accuracy(preds.filter(F.col("split") == "test"), "label", "prediction")


def save_category_model(spark: SparkSession, root: str) -> str:
    """Fits naive Bayes on all labelled apps and returns the folder of the saved model."""
    path = new_output_dir(spark, "app_category_model")
    rows = _token_rows(spark, root)
    tm.naive_bayes_save(rows.filter(F.col("label") >= 0), _tokens_of(rows), path)
    return path


def score_with_saved_model(spark: SparkSession, root: str, model: str) -> DataFrame:
    """The category of every app with a token, by the model saved in the folder ``model``."""
    return tm.naive_bayes_predict(spark, model, _token_rows(spark, root), ["package", ROW_KEY]).drop(ROW_KEY)


def saved_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Fits and saves the category model; the scoring run starts anew from its folder."""
    return score_with_saved_model(spark, root, save_category_model(spark, root))


def class_pair_datasets(spark: SparkSession, root: str) -> DataFrame:
    labelled = _token_rows(spark, root).filter(F.col("label") >= 0).select("package", "label")
    return ml.class_pair_rows(labelled, ["package"])


def pairwise_svm(spark: SparkSession, root: str, seed: int = 11) -> DataFrame:
    """Held-out ROC AUC of one linear SVM per category pair."""
    out = new_output_dir(spark, "app_pairwise_svm")
    rows, vocab_size = _labelled_rows(spark, root)
    labelled = rows.filter(F.col("label") >= 0)
    write_table(ml.class_pair_rows(labelled, ["package", ROW_KEY]), f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    return ml.pairwise_svm(pairs, vocab_size, seed=seed)


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_CLASS_LIST = ", ".join(f"'{c}'" for c in ml.APP_CLASSES)

CATEGORY_LABELS_SQL = f"""
SELECT package, category,
       CAST(coalesce(list_position([{_CLASS_LIST}], category) - 1, -1) AS INTEGER) AS label
FROM app_catalog
"""

VOCABULARY_SQL = """
WITH t AS (SELECT DISTINCT unnest(string_split(description, ',')) AS token FROM app_catalog WHERE description IS NOT NULL)
SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS index FROM t WHERE token <> ''
"""

TERM_COUNTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, package, description FROM app_catalog),
t AS (SELECT rid, unnest(string_split(description, ',')) AS token FROM r WHERE description IS NOT NULL),
v AS ({VOCABULARY_SQL}),
c AS (SELECT rid, v.index, CAST(count(*) AS BIGINT) AS n FROM t JOIN v USING (token) GROUP BY rid, v.index)
SELECT r.package, list(c.index ORDER BY c.index) AS term_index, list(c.n ORDER BY c.index) AS term_count
FROM r JOIN c USING (rid) GROUP BY r.rid, r.package
"""

TRAINING_DATA_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, package, category, description FROM app_catalog),
t AS (SELECT rid, unnest(string_split(description, ',')) AS token FROM r WHERE description IS NOT NULL),
v AS ({VOCABULARY_SQL}),
c AS (SELECT rid, v.index, CAST(count(*) AS BIGINT) AS n FROM t JOIN v USING (token) GROUP BY rid, v.index)
SELECT r.package, CAST(coalesce(list_position([{_CLASS_LIST}], r.category) - 1, -1) AS INTEGER) AS label,
       list(c.index ORDER BY c.index) AS term_index, list(c.n ORDER BY c.index) AS term_count
FROM r JOIN c USING (rid) GROUP BY r.rid, r.package, r.category
"""

CLASS_PAIR_DATASETS_SQL = f"""
WITH l AS (
  SELECT package, CAST(coalesce(list_position([{_CLASS_LIST}], category) - 1, -1) AS INTEGER) AS label
  FROM app_catalog
  WHERE len(list_filter(string_split(coalesce(description, ''), ','), lambda x: x <> '')) > 0
),
k AS (SELECT * FROM l WHERE label >= 0),
p AS (SELECT DISTINCT a.label AS class_a, b.label AS class_b FROM k a, k b WHERE a.label < b.label)
SELECT p.class_a, p.class_b, k.package, CASE WHEN k.label = p.class_b THEN 1 ELSE 0 END AS binary_label
FROM p JOIN k ON k.label = p.class_a OR k.label = p.class_b
"""

CATALOG_INGEST_SQL = """
SELECT package, app_name, category,
       list_filter(string_split(coalesce(keywords, ''), '|'), lambda x: x <> '') AS keywords,
       list_filter(string_split(coalesce(description, ''), ','), lambda x: x <> '') AS tokens
FROM app_catalog
"""

TAGGED_TOKENS_SQL = """
WITH items AS (
  SELECT package,
         list_transform(list_filter(string_split(tagged_text, ' '), lambda x: x <> '' AND contains(x, '/')),
                        lambda x: {'w': regexp_extract(x, '^(.*)/[^/]*$', 1), 't': regexp_extract(x, '[^/]*$')})
           AS pairs
  FROM app_catalog WHERE tagged_text IS NOT NULL
)
SELECT package,
       list_transform(list_filter(pairs, lambda p: length(p.w) > 1 AND (p.t = 'v' OR contains(p.t, 'n'))),
                      lambda p: p.w) AS tokens
FROM items
"""
