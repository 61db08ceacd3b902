"""Line counting over text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import read_table


def count_lines_containing(lines: DataFrame, col: str, needles: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """Per needle, lines (non-null values) containing it at least once; case-sensitive, one pass."""
    aggs = [F.count_if(F.col(col).contains(n)).cast("long").alias(f"n{i}") for i, n in enumerate(needles)]
    wide = lines.filter(F.col(col).isNotNull()).agg(*aggs)
    pairs = ", ".join(f"'{n}', n{i}" for i, n in enumerate(needles))
    return wide.selectExpr(f"stack({len(needles)}, {pairs}) as (needle, n)").select(
        "needle", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def line_substring_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines are the app descriptions; counts lines containing ``a`` and ``b``."""
    return count_lines_containing(read_table(spark, root, "app_catalog"), "description")


LINE_SUBSTRING_COUNTS_SQL = """
SELECT 'a' AS needle, CAST(count(*) FILTER (WHERE contains(description, 'a')) AS BIGINT) AS n FROM app_catalog
UNION ALL
SELECT 'b', CAST(count(*) FILTER (WHERE contains(description, 'b')) AS BIGINT) FROM app_catalog
"""
