"""Digit bitmap jobs: parsing, scaling, PCA and clustering."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import vectors as vx
from strata.session import new_output_dir
from strata.sources import parse_digit_bitmaps, read_table
from strata.sources.sinks import write_report, write_table

log = logging.getLogger(__name__)

DIM = 64


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return parse_digit_bitmaps(read_table(spark, root, "digit_bitmaps")).rows


def bitmaps_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Labelled 64-value vectors; malformed bitmaps go unchanged to a quarantine table."""
    out = new_output_dir(spark, "digit_bitmaps_ingest")
    parsed = parse_digit_bitmaps(read_table(spark, root, "digit_bitmaps"))
    write_table(parsed.rows, f"{out}/bitmaps")
    write_table(parsed.quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/bitmaps")


def min_max_scale(spark: SparkSession, root: str) -> DataFrame:
    return vx.min_max_scale(_valid(spark, root), "features", DIM).select("sample_id", "scaled")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    return vx.standard_scale(_valid(spark, root), "features", DIM).select("sample_id", "scaled")


def pca(spark: SparkSession, root: str, k: int = 3, max_label: int = 2) -> DataFrame:
    """Digits 0 to ``max_label`` projected on their top ``k`` principal components (not centred)."""
    rows = _valid(spark, root).filter(F.col("label").between(0, max_label))
    comps = vx.principal_components(rows, "features", k)
    return vx.project(rows, "features", comps).select("sample_id", "label", *[f"pc{j + 1}" for j in range(k)])


def scaled_pca(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    scaled = vx.standard_scale(_valid(spark, root), "features", DIM)
    comps = vx.principal_components(scaled, "scaled", k)
    return vx.project(scaled, "scaled", comps).select("sample_id", "label", *[f"pc{j + 1}" for j in range(k)])


def _given_centres(rows: DataFrame, n: int = 3) -> list[list[float]]:
    """Vectors of the ``n`` valid rows with the smallest sample ids, in that order."""
    return [list(r["features"]) for r in rows.orderBy("sample_id").select("features").limit(n).collect()]


def cluster_assignment(spark: SparkSession, root: str) -> DataFrame:
    rows = _valid(spark, root)
    return vx.assign_nearest(rows, "features", _given_centres(rows)).select(
        "sample_id", "label", "cluster", "sq_distance")


def cluster_contingency(spark: SparkSession, root: str) -> DataFrame:
    rows = _valid(spark, root)
    assigned = vx.assign_nearest(rows, "features", _given_centres(rows))
    return assigned.groupBy("label", "cluster").agg(F.count(F.lit(1)).cast("long").alias("n"))


def clustering_cost(spark: SparkSession, root: str) -> DataFrame:
    rows = _valid(spark, root)
    assigned = vx.assign_nearest(rows, "features", _given_centres(rows))
    return assigned.agg(F.count(F.lit(1)).cast("long").alias("n"),
                        F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("wssse"))


def kmeans(spark: SparkSession, root: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Min-max scale, k-means with k clusters, report cost and label-by-cluster counts, save the model."""
    out = new_output_dir(spark, "digit_kmeans")
    scaled = vx.min_max_scale(_valid(spark, root), "features", DIM)
    write_table(scaled.select("sample_id", "label", "scaled"), f"{out}/scaled")
    scaled = spark.read.parquet(f"{out}/scaled")
    vx.save_centres(spark, vx.kmeans_fit(scaled, "scaled", DIM, k=k, seed=seed), f"{out}/model")
    centres = vx.load_centres(spark, f"{out}/model")
    assigned = vx.assign_nearest(scaled, "scaled", centres)
    write_table(assigned.select("sample_id", "label", "cluster", "sq_distance"), f"{out}/assigned")
    assigned = spark.read.parquet(f"{out}/assigned")
    cost = assigned.agg(F.sum("sq_distance")).first()[0]
    counts = [r.asDict() for r in assigned.groupBy("label", "cluster").count().orderBy("label", "cluster").collect()]
    write_report(spark, f"{out}/report", {"wssse": cost, "label_cluster_counts": counts, "centres": centres})
    return assigned.select("sample_id", "label", "cluster")


# --- reference SQL (DuckDB) ------------------------------------------------------------------

VALID_BITMAPS_SQL = """
SELECT sample_id, label, list_transform(string_split(bits, ''), lambda x: CAST(x AS DOUBLE)) AS features
FROM digit_bitmaps
WHERE label IS NOT NULL AND length(bits) = 64 AND regexp_full_match(bits, '[01]{64}')
"""

_ASSIGN_SQL = f"""
WITH v AS ({VALID_BITMAPS_SQL}),
c AS (SELECT row_number() OVER (ORDER BY sample_id) - 1 AS cluster, features AS centre
      FROM v ORDER BY sample_id LIMIT 3),
d AS (SELECT v.sample_id, v.label, c.cluster,
             list_sum(list_transform(list_zip(v.features, c.centre), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS dist
      FROM v, c),
r AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY dist, cluster) AS rk FROM d)
SELECT sample_id, label, CAST(cluster AS INTEGER) AS cluster, CAST(dist AS DOUBLE) AS sq_distance FROM r WHERE rk = 1
"""

CLUSTER_ASSIGNMENT_SQL = _ASSIGN_SQL

CLUSTER_CONTINGENCY_SQL = f"""
WITH a AS ({_ASSIGN_SQL})
SELECT label, cluster, CAST(count(*) AS BIGINT) AS n FROM a GROUP BY label, cluster
"""

CLUSTERING_COST_SQL = f"""
WITH a AS ({_ASSIGN_SQL})
SELECT CAST(count(*) AS BIGINT) AS n, coalesce(sum(sq_distance), 0.0) AS wssse FROM a
"""

_POSITIONS_SQL = f"""
WITH v AS ({VALID_BITMAPS_SQL}),
e AS (SELECT sample_id, i, features[i] AS x FROM v, range(1, 65) t(i))
"""

MIN_MAX_SCALE_SQL = _POSITIONS_SQL + """,
p AS (SELECT i, min(x) AS lo, max(x) AS hi FROM e GROUP BY i)
SELECT sample_id, list(CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END ORDER BY i) AS scaled
FROM e JOIN p USING (i) GROUP BY sample_id
"""

STANDARD_SCALE_SQL = _POSITIONS_SQL + """,
p AS (SELECT i, stddev_samp(x) AS s FROM e GROUP BY i)
SELECT sample_id, list(CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE x / s END ORDER BY i) AS scaled
FROM e JOIN p USING (i) GROUP BY sample_id
"""
