"""Model evaluation over tables of predictions.

These take scored tables rather than models, so they can be checked apart
from any training and reused for any model that writes its scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbering import exclusive_running_totals


def accuracy(preds: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows and the share predicted correctly (null without rows)."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return preds.agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(hit).alias("accuracy"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve, ties worth one half, optionally per group.

    Rows are first reduced to one per distinct score (per group); the count of
    negatives below each score comes from a range-partitioned running total,
    so no step sorts all scores in one task.
    """
    by = list(by or [])
    lab = F.col(label).cast("double")
    per_score = (
        scored.filter(lab.isin(0.0, 1.0) & F.col(score).isNotNull())
        .groupBy(*by, F.col(score).cast("double").alias("_score"))
        .agg(F.count_if(lab == 1.0).cast("long").alias("pos"), F.count_if(lab == 0.0).cast("long").alias("neg"))
    )
    ranked = exclusive_running_totals(per_score, by, "_score", ["neg"])
    wins = F.col("pos") * (F.col("neg_before") + F.col("neg") * F.lit(0.5))
    agg = ranked.groupBy(*by).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.sum(wins).alias("_wins"),
    )
    denom = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(*by, "n_pos", "n_neg", F.when(denom > 0, F.col("_wins") / denom).alias("auc"))


def score_bands(scored: DataFrame, score: str, label: str, n_bands: int = 10) -> tuple[DataFrame, float | None]:
    """Bands of equal size from the highest score down, and the largest gap between the cumulative shares.

    Per band: rows, rows with label 1, their rate, and the shares of all rows
    with label 1 and with label 0 up to this band.  Equal scores share a band.
    Rows are reduced to one per score before a range-partitioned running total.
    The gap, taken over all scores, is null if a label is missing.
    """
    bad = F.col(label) == 1
    per_score = scored.groupBy((-F.col(score)).alias("_order")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad"))
    ranked = exclusive_running_totals(per_score, [], "_order", ["rows", "bad"])
    total = ranked.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    n_bad, n_good = F.lit(total["bad"]), F.lit(total["rows"] - total["bad"])

    def shares(rows: Column, bads: Column) -> tuple[Column, Column]:
        return F.try_divide(bads, n_bad), F.try_divide(rows - bads, n_good)

    cum_bad, cum_good = shares(F.col("rows_before") + F.col("rows"), F.col("bad_before") + F.col("bad"))
    gap = ranked.agg(F.max(F.abs(cum_bad - cum_good))).first()[0]
    band = (F.floor(F.col("rows_before") * n_bands / F.lit(max(total["rows"], 1))) + 1).cast("int")
    bands = ranked.groupBy(band.alias("band")).agg(
        F.sum("rows").cast("long").alias("n_rows"), F.sum("bad").cast("long").alias("n_bad"),
        F.max(F.col("rows_before") + F.col("rows")).alias("_rows"), F.max(F.col("bad_before") + F.col("bad")).alias("_bad"))
    cum_bad, cum_good = shares(F.col("_rows"), F.col("_bad"))
    return bands.select("band", "n_rows", "n_bad", (F.col("n_bad") / F.col("n_rows")).alias("bad_rate"),
                        cum_bad.alias("cum_bad"), cum_good.alias("cum_good")), gap


def rating_rmse(preds: DataFrame, rating: str = "rating", prediction: str = "prediction") -> DataFrame:
    """Count and RMSE of rows whose prediction is a number (cold-start NaN rows left out)."""
    ok = preds.filter(F.col(prediction).isNotNull() & ~F.isnan(F.col(prediction)))
    err = F.col(rating).cast("double") - F.col(prediction).cast("double")
    return ok.agg(F.count(F.lit(1)).cast("long").alias("n_scored"), F.sqrt(F.avg(err * err)).alias("rmse"))


def regression_metrics(preds: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, RMSE and R squared about the mean label, in one pass."""
    y = F.col(label).cast("double")
    r = y - F.col(prediction).cast("double")
    stats = preds.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum(r * r).alias("rss"),
        F.var_pop(y).alias("var_y"),
    )
    tss = F.col("var_y") * F.col("n")
    return stats.select(
        "n",
        F.sqrt(F.col("rss") / F.col("n")).alias("rmse"),
        F.when(tss > 0, F.lit(1.0) - F.col("rss") / tss).alias("r2"),
    )
