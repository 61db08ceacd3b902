"""Dress sales: attribute cleaning, the fixed 28-slot encoding and linear models.

Ridge and the penalised Gaussian GLM solve the same normal equations
``(C + (reg / sy) diag(C)) w = c`` with C the population covariance of the
features, c their covariance with the target and sy the target's population
deviation.  The moments are sparse aggregates (each row has five non-zero
slots, so the cross products are five-by-five per row) that reduce to a
28 x 28 table; the 28-unknown system is solved on the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_ATTRIBUTES = ["style", "price", "size", "season", "neckline", "sleeve_length", "waistline", "material",
                   "fabric_type", "decoration", "pattern_type"]

# Category levels in slot order; the 1-based slot of a level is its block start plus its position.
STYLE_LEVELS = ["brief", "casual", "vintage", "novelty", "ol", "cute", "work", "bohemian", "flare", "sexy", "party",
                "fashion"]
PRICE_LEVELS = ["high", "very-high", "medium", "low", "average"]
SIZE_LEVELS = ["free", "s", "m", "xl", "l"]
SEASON_LEVELS = ["autumn", "spring", "winter", "summer", "unknown"]

# 1-based slot of the numeric rating.
RATING_SLOT = 18
N_FEATURES = 28


def clean_attributes(df: DataFrame) -> DataFrame:
    """Lower-case the text attributes and repair the known bad values (idempotent)."""
    low = {c: F.lower(F.col(c)) for c in TEXT_ATTRIBUTES}
    low["price"] = F.when(low["price"] == "null", F.lit("medium")).otherwise(low["price"])
    low["size"] = F.when(low["size"] == "small", F.lit("s")).otherwise(low["size"])
    season = low["season"]
    low["season"] = (F.when(season == "automn", F.lit("autumn"))
                     .when(season.isin("null", ""), F.lit("unknown")).otherwise(season))
    cols = []
    for c in df.columns:
        cols.append(low[c].alias(c) if c in low else F.col(c))
    return df.select(*cols)


def _slot(col: str, levels: list[str], start: int) -> Column:
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col))
    bad = F.raise_error(F.concat(F.lit(f"{col} value outside the encoding: "), F.coalesce(F.col(col), F.lit("null"))))
    return F.when(pos > 0, (pos + F.lit(start - 1)).cast("int")).otherwise(bad.cast("int"))


def encode(cleaned: DataFrame) -> DataFrame:
    """Rows with positive sales: label ln(sales), ascending 1-based slots and their values.

    A category outside the layout fails the job.
    """
    rows = cleaned.filter(F.col("mean_sale") > 0)
    idx = F.array(_slot("style", STYLE_LEVELS, 1), _slot("price", PRICE_LEVELS, 13), F.lit(RATING_SLOT),
                  _slot("size", SIZE_LEVELS, 19), _slot("season", SEASON_LEVELS, 24))
    val = F.array(F.lit(1.0), F.lit(1.0), F.col("rating").cast("double"), F.lit(1.0), F.lit(1.0))
    return rows.select("dress_id", F.ln(F.col("mean_sale").cast("double")).alias("label"),
                       idx.alias("f_index"), val.alias("f_value"))


def dense_features(encoded: DataFrame) -> Column:
    """The 28 slots as a dense array (slot s at position s - 1)."""
    pairs = F.arrays_zip(F.col("f_index").alias("i"), F.col("f_value").alias("v"))
    return F.transform(
        F.sequence(F.lit(1), F.lit(N_FEATURES)),
        lambda s: F.aggregate(F.filter(pairs, lambda p: p["i"] == s), F.lit(0.0), lambda acc, p: acc + p["v"]),
    )


def moments(encoded: DataFrame) -> dict:
    """Counts, means and cross moments of the encoded rows, from sparse aggregates."""
    pairs = encoded.select("label", F.explode(F.arrays_zip(F.col("f_index").alias("i"), F.col("f_value").alias("v")))
                           .alias("a"), "f_index", "f_value")
    cross = (pairs.select(F.col("a.i").alias("i"), F.col("a.v").alias("vi"),
                          F.explode(F.arrays_zip(F.col("f_index").alias("j"), F.col("f_value").alias("vj"))).alias("b"))
             .groupBy("i", F.col("b.j").alias("j")).agg(F.sum(F.col("vi") * F.col("b.vj")).alias("s")).collect())
    single = pairs.groupBy(F.col("a.i").alias("i")).agg(
        F.sum("a.v").alias("sx"), F.sum(F.col("a.v") * F.col("label")).alias("sxy")).collect()
    glob = encoded.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("my"),
                       F.var_pop("label").alias("vy")).first()
    n = glob["n"]
    sxx = np.zeros((N_FEATURES, N_FEATURES))
    for r in cross:
        sxx[r["i"] - 1, r["j"] - 1] += r["s"]
    sx, sxy = np.zeros(N_FEATURES), np.zeros(N_FEATURES)
    for r in single:
        sx[r["i"] - 1] += r["sx"]
        sxy[r["i"] - 1] += r["sxy"]
    return {"n": n, "sxx": sxx, "sx": sx, "sxy": sxy, "mean_y": glob["my"], "var_y": glob["vy"]}


def penalised_fit(m: dict, reg: float) -> tuple[np.ndarray, float]:
    """Solves ``(C + (reg / sy) diag(C)) w = c``; constant features get 0. Returns (w, intercept)."""
    n = m["n"]
    if not n:
        return np.zeros(N_FEATURES), float("nan")
    mean_x = m["sx"] / n
    cov = m["sxx"] / n - np.outer(mean_x, mean_x)
    cxy = m["sxy"] / n - mean_x * m["mean_y"]
    sy = math.sqrt(m["var_y"]) if m["var_y"] and m["var_y"] > 0 else 0.0
    diag = np.diag(cov).copy()
    live = diag > 1e-12 * np.maximum(1.0, np.diag(m["sxx"]) / n)
    w = np.zeros(N_FEATURES)
    if live.any():
        sub = cov[np.ix_(live, live)]
        lam = (reg / sy) if sy > 0 else 0.0
        a = sub + lam * np.diag(diag[live])
        w[live] = np.linalg.lstsq(a, cxy[live], rcond=None)[0]
    intercept = float(m["mean_y"] - w @ mean_x)
    return w, intercept


def coefficient_table(spark, w: np.ndarray, intercept: float) -> DataFrame:
    rows = [(str(i + 1), float(v)) for i, v in enumerate(w)] + [("intercept", float(intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def predictions(encoded: DataFrame, w: np.ndarray, intercept: float) -> DataFrame:
    """Fitted value and residual per encoded row."""
    weights = F.array(*[F.lit(float(v)) for v in w])
    pred = F.lit(float(intercept)) + F.aggregate(
        F.arrays_zip(F.col("f_index").alias("i"), F.col("f_value").alias("v")), F.lit(0.0),
        lambda acc, p: acc + p["v"] * F.element_at(weights, p["i"]))
    return encoded.select("*", pred.alias("prediction"), (F.col("label") - pred).alias("residual"))


def fit_statistics(preds: DataFrame, n_params: int = N_FEATURES + 1) -> DataFrame:
    """Deviance, null deviance, degrees of freedom, dispersion and AIC of a Gaussian fit."""
    stats = preds.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("residual") * F.col("residual")).alias("d"),
                      F.var_pop("label").alias("vy"))
    n, d = F.col("n").cast("double"), F.col("d")
    return stats.select(
        (d / (n - n_params)).alias("dispersion"),
        (F.col("vy") * n).alias("null_deviance"),
        (F.col("n") - 1).cast("long").alias("null_df"),
        d.alias("deviance"),
        (F.col("n") - n_params).cast("long").alias("residual_df"),
        (n * (F.log(F.lit(2 * math.pi) * d / n) + 1) + 2 + 2 * n_params).alias("aic"),
    )


def glm_coefficient_tests(encoded: DataFrame, reg: float = 0.3) -> DataFrame:
    """Standard errors, t and p values from ``GeneralizedLinearRegression`` (Gaussian, identity)."""
    spark = encoded.sparkSession
    data = encoded.select("label", array_to_vector(dense_features(encoded)).alias("features"))
    model = GeneralizedLinearRegression(family="gaussian", link="identity", regParam=reg, maxIter=25).fit(data)
    s = model.summary
    terms = [str(i + 1) for i in range(N_FEATURES)] + ["intercept"]
    rows = list(zip(terms, map(float, s.coefficientStandardErrors), map(float, s.tValues), map(float, s.pValues)))
    return spark.createDataFrame(rows, "term string, std_error double, t_value double, p_value double")
