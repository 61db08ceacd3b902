"""Dress sales jobs over a folder holding ``dress_attributes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import regression as rg
from strata.operators.evaluation import regression_metrics as metrics
from strata.session import new_output_dir
from strata.sources import read_table
from strata.sources.sinks import write_libsvm, write_table

GLM_PENALTY = 0.3
RIDGE_PENALTY = 10.0


def _encoded(spark: SparkSession, root: str) -> DataFrame:
    return rg.encode(rg.clean_attributes(read_table(spark, root, "dress_attributes")))


def cleaning(spark: SparkSession, root: str) -> DataFrame:
    return rg.clean_attributes(read_table(spark, root, "dress_attributes"))


def features(spark: SparkSession, root: str) -> DataFrame:
    """Encoded rows written as LIBSVM text (label and 1-based slot:value pairs)."""
    out = new_output_dir(spark, "dress_sales_features")
    write_table(_encoded(spark, root), f"{out}/encoded")
    saved = spark.read.parquet(f"{out}/encoded")
    zero_based = saved.withColumn("f_zero", F.transform("f_index", lambda i: i - 1))
    write_libsvm(zero_based, f"{out}/libsvm", "label", "f_zero", "f_value")
    return saved


def _fit(spark: SparkSession, root: str, reg: float):
    enc = _encoded(spark, root)
    w, b = rg.penalised_fit(rg.moments(enc), reg)
    return enc, w, b


def ridge(spark: SparkSession, root: str) -> DataFrame:
    _, w, b = _fit(spark, root, RIDGE_PENALTY)
    return rg.coefficient_table(spark, w, b)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    enc, w, b = _fit(spark, root, RIDGE_PENALTY)
    return metrics(rg.predictions(enc, w, b))


def glm(spark: SparkSession, root: str) -> DataFrame:
    _, w, b = _fit(spark, root, GLM_PENALTY)
    return rg.coefficient_table(spark, w, b)


def glm_fit_stats(spark: SparkSession, root: str) -> DataFrame:
    enc, w, b = _fit(spark, root, GLM_PENALTY)
    return rg.fit_statistics(rg.predictions(enc, w, b))


def glm_residuals(spark: SparkSession, root: str) -> DataFrame:
    enc, w, b = _fit(spark, root, GLM_PENALTY)
    return rg.predictions(enc, w, b).select("dress_id", "residual")


def glm_tests(spark: SparkSession, root: str) -> DataFrame:
    return rg.glm_coefficient_tests(_encoded(spark, root), GLM_PENALTY)


# --- reference SQL (DuckDB) ------------------------------------------------------------------

CLEANING_SQL = """
SELECT dress_id, lower(style) AS style,
       CASE WHEN lower(price) = 'null' THEN 'medium' ELSE lower(price) END AS price,
       rating,
       CASE WHEN lower(size) = 'small' THEN 's' ELSE lower(size) END AS size,
       CASE WHEN lower(season) = 'automn' THEN 'autumn'
            WHEN lower(season) IN ('null', '') THEN 'unknown' ELSE lower(season) END AS season,
       lower(neckline) AS neckline, lower(sleeve_length) AS sleeve_length, lower(waistline) AS waistline,
       lower(material) AS material, lower(fabric_type) AS fabric_type, lower(decoration) AS decoration,
       lower(pattern_type) AS pattern_type, recommendation, mean_sale
FROM dress_attributes
"""


def _levels_sql(levels: list[str]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in levels) + "]"


FEATURES_SQL = f"""
WITH c AS ({CLEANING_SQL})
SELECT dress_id, ln(mean_sale) AS label,
       [CAST(list_position({_levels_sql(rg.STYLE_LEVELS)}, style) AS INTEGER),
        CAST(list_position({_levels_sql(rg.PRICE_LEVELS)}, price) + 12 AS INTEGER),
        18,
        CAST(list_position({_levels_sql(rg.SIZE_LEVELS)}, size) + 18 AS INTEGER),
        CAST(list_position({_levels_sql(rg.SEASON_LEVELS)}, season) + 23 AS INTEGER)] AS f_index,
       [1.0, 1.0, CAST(rating AS DOUBLE), 1.0, 1.0] AS f_value
FROM c WHERE mean_sale > 0
"""
