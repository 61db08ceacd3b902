"""Credit scoring jobs over a folder holding ``credit_applicants``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import learning as ml
from strata.operators.evaluation import accuracy, roc_auc
from strata.operators.evaluation import score_bands as bands_of
from strata.session import new_output_dir
from strata.sources import read_table
from strata.sources.sinks import write_report, write_table

log = logging.getLogger(__name__)

# Given scoring coefficients: intercept and one weight per applicant attribute.
GIVEN_INTERCEPT = -2.0
GIVEN_WEIGHTS = {
    "gender": 0.3, "age": 0.02, "years_married": 0.0, "children": 0.25, "house_number": -0.5,
    "capital_level": -0.04, "fa_car_number": -0.2, "pa_car_number": 0.1,
}


def applicant_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest applicant ids, through a SQL view of the whole table."""
    return spark.sql(
        "SELECT * FROM {t} ORDER BY applicant_id LIMIT {n}", t=read_table(spark, root, "credit_applicants"), n=n
    )


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    return ml.credit_vectors(read_table(spark, root, "credit_applicants"))


def scoring(spark: SparkSession, root: str) -> DataFrame:
    scored = ml.score_logistic(read_table(spark, root, "credit_applicants"), GIVEN_WEIGHTS, GIVEN_INTERCEPT)
    return scored.select("applicant_id", "margin", "probability", "prediction")


def _complete(df: DataFrame) -> DataFrame:
    return df.dropna(subset=ml.CREDIT_FEATURES + ["label"])


def score_auc(spark: SparkSession, root: str) -> DataFrame:
    scored = ml.score_logistic(_complete(read_table(spark, root, "credit_applicants")), GIVEN_WEIGHTS, GIVEN_INTERCEPT)
    return roc_auc(scored, "margin", "label")


def score_accuracy(spark: SparkSession, root: str) -> DataFrame:
    scored = ml.score_logistic(_complete(read_table(spark, root, "credit_applicants")), GIVEN_WEIGHTS, GIVEN_INTERCEPT)
    return accuracy(scored, "label", "prediction")


def score_bands(spark: SparkSession, root: str) -> DataFrame:
    """Ten risk bands of the given-coefficient scores; the largest gap between bad and good shares is reported.

    Scores are rounded to six decimals, so that equal ones tie.
    """
    out = new_output_dir(spark, "credit_score_bands")
    rows = read_table(spark, root, "credit_applicants").filter(F.col("label").isin(0.0, 1.0))
    for name in ml.CREDIT_FEATURES:
        rows = rows.filter(F.abs(name) < float("inf"))
    margin = F.round(ml.logistic_margin(GIVEN_WEIGHTS, GIVEN_INTERCEPT), 6)
    bands, gap = bands_of(rows.select("label", margin.alias("margin")), "margin", "label")
    log.info("largest gap between the shares of bad and good applicants: %s", gap)
    write_report(spark, f"{out}/report", {"largest_gap": gap})
    return bands


def model(spark: SparkSession, root: str, seed: int = 132) -> DataFrame:
    """Fit on a 70/30 split, report coefficients and loss history, save the model, score every row."""
    out = new_output_dir(spark, "credit_model")
    scored, fitted = ml.credit_model_fit(read_table(spark, root, "credit_applicants", row_key=True), seed=seed)
    fitted.save(f"{out}/model")
    history = list(fitted.summary.objectiveHistory)
    report = {
        "intercept": fitted.intercept,
        "coefficients": dict(zip(ml.CREDIT_FEATURES, fitted.coefficients.toArray().tolist())),
        "objective_history": history,
    }
    log.info("credit model: %s", report)
    write_report(spark, f"{out}/report", report)
    write_table(scored, f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def training_history(spark: SparkSession, root: str, seed: int = 132) -> DataFrame:
    """Objective of the credit model after each optimiser iteration."""
    _, fitted = ml.credit_model_fit(read_table(spark, root, "credit_applicants", row_key=True), seed=seed)
    history = list(enumerate(fitted.summary.objectiveHistory))
    return spark.createDataFrame(history, "iteration int, objective double")


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_MARGIN = " + ".join([f"{GIVEN_INTERCEPT}"] + [f"({w}) * {c}" for c, w in GIVEN_WEIGHTS.items()])

APPLICANT_PREVIEW_SQL = "SELECT * FROM credit_applicants ORDER BY applicant_id LIMIT 20"

FEATURE_VECTORS_SQL = f"""
SELECT applicant_id, label, [{', '.join(ml.CREDIT_FEATURES)}] AS features FROM credit_applicants
"""

SCORING_SQL = f"""
WITH m AS (SELECT applicant_id, {_MARGIN} AS margin FROM credit_applicants)
SELECT applicant_id, margin, 1 / (1 + exp(-margin)) AS probability,
       CAST(CASE WHEN margin IS NULL THEN NULL WHEN 1 / (1 + exp(-margin)) > 0.5 THEN 1 ELSE 0 END AS INTEGER)
         AS prediction
FROM m
"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in ml.CREDIT_FEATURES + ["label"])

SCORE_ACCURACY_SQL = f"""
WITH m AS (SELECT label, CASE WHEN 1 / (1 + exp(-({_MARGIN}))) > 0.5 THEN 1 ELSE 0 END AS prediction
           FROM credit_applicants WHERE {_COMPLETE})
SELECT CAST(count(*) AS BIGINT) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM m
"""

SCORE_AUC_SQL = f"""
WITH m AS (SELECT label, {_MARGIN} AS s FROM credit_applicants WHERE {_COMPLETE} AND label IN (0, 1)),
p AS (SELECT s FROM m WHERE label = 1), n AS (SELECT s FROM m WHERE label = 0),
w AS (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS wins FROM p, n)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM p) AS n_pos, (SELECT CAST(count(*) AS BIGINT) FROM n) AS n_neg,
       CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0
            THEN (SELECT wins FROM w) / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc
"""

SCORE_BANDS_SQL = f"""
WITH m AS (SELECT label, round({_MARGIN}, 6) AS s FROM credit_applicants
           WHERE label IN (0, 1) AND {' AND '.join(f'isfinite({c})' for c in ml.CREDIT_FEATURES)}),
b AS (SELECT label, CAST(1 + 10 * (rank() OVER (ORDER BY s DESC) - 1) // count(*) OVER () AS INTEGER) AS band FROM m),
g AS (SELECT band, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_bad FROM b GROUP BY band)
SELECT band, n_rows, n_bad, n_bad / n_rows AS bad_rate,
       sum(n_bad) OVER (ORDER BY band) / nullif(sum(n_bad) OVER (), 0) AS cum_bad,
       sum(n_rows - n_bad) OVER (ORDER BY band) / nullif(sum(n_rows - n_bad) OVER (), 0) AS cum_good
FROM g
"""
