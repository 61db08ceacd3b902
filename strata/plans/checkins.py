"""Check-in jobs over a folder holding ``checkins``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import checkins as ops
from strata.operators.density import dbscan
from strata.session import new_output_dir
from strata.sources import parse_checkins, read_table
from strata.sources.sinks import write_delimited, write_report, write_table

log = logging.getLogger(__name__)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return parse_checkins(read_table(spark, root, "checkins")).rows


def checkin_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed check-ins with a day; bad times and missing coordinates go to a quarantine table."""
    out = new_output_dir(spark, "checkin_ingest")
    parsed = parse_checkins(read_table(spark, root, "checkins"))
    write_table(parsed.rows, f"{out}/checkins")
    write_table(parsed.quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/checkins")


def activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.activity_profile(_valid(spark, root))


def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.column_summary(ops.activity_profile(_valid(spark, root)), ops.PROFILE_MEASURES)


def profile_correlation(spark: SparkSession, root: str) -> DataFrame:
    return ops.correlation_matrix(ops.activity_profile(_valid(spark, root)), ops.PROFILE_MEASURES)


def profile_approx(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_activity_profile(_valid(spark, root))


def exploration_report(spark: SparkSession, root: str) -> DataFrame:
    """Profiles saved as one delimited file, plus the summary and correlation report."""
    out = new_output_dir(spark, "checkin_exploration")
    write_table(ops.activity_profile(_valid(spark, root)), f"{out}/profile_table")
    profile = spark.read.parquet(f"{out}/profile_table")
    write_delimited(profile, f"{out}/profile_csv", sep=",", single_file=True)
    summary = [r.asDict() for r in ops.column_summary(profile, ops.PROFILE_MEASURES).collect()]
    corr = [r.asDict() for r in ops.correlation_matrix(profile, ops.PROFILE_MEASURES).collect()]
    log.info("profile summary: %s", summary)
    log.info("profile correlations: %s", corr)
    write_report(spark, f"{out}/report", {"summary": summary, "correlation": corr})
    return profile


def step_distances(spark: SparkSession, root: str) -> DataFrame:
    return ops.step_distances(_valid(spark, root))


def place_dbscan(spark: SparkSession, root: str, eps: float = 0.01, min_points: int = 5) -> DataFrame:
    """Density clusters of each user's check-ins in degree space; written as a table and returned."""
    out = new_output_dir(spark, "checkin_place_dbscan")
    points = _valid(spark, root).select("user_id", "ts", "lat", "lon", "location_id")
    write_table(dbscan(points, ["user_id"], eps=eps, min_points=min_points, metric="euclidean"), f"{out}/points")
    return spark.read.parquet(f"{out}/points")


def place_summary(spark: SparkSession, root: str, eps: float = 0.01, min_points: int = 5) -> DataFrame:
    """Per user: density clusters found, check-ins in the largest one, and noise check-ins.

    Summarises ``place_dbscan``; shares are of the user's valid check-ins.
    """
    points = place_dbscan(spark, root, eps=eps, min_points=min_points)
    per_cluster = points.filter(F.col("cluster").isNotNull()).groupBy("user_id", "cluster").agg(
        F.count(F.lit(1)).alias("n"))
    clusters = per_cluster.groupBy("user_id").agg(F.count(F.lit(1)).cast("long").alias("n_clusters"),
                                                  F.max("n").cast("long").alias("largest_cluster"))
    totals = points.groupBy("user_id").agg(F.count(F.lit(1)).cast("long").alias("n_checkins"),
                                           F.count_if(F.col("role") == "noise").cast("long").alias("n_noise"))
    return totals.join(clusters, "user_id", "left").select(
        "user_id", "n_checkins", F.coalesce("n_clusters", F.lit(0)).cast("long").alias("n_clusters"),
        F.coalesce("largest_cluster", F.lit(0)).cast("long").alias("largest_cluster"),
        (F.coalesce("largest_cluster", F.lit(0)) / F.col("n_checkins")).alias("largest_share"),
        (F.col("n_noise") / F.col("n_checkins")).alias("noise_share"),
    )


def place_dbscan_haversine(spark: SparkSession, root: str, eps_km: float = 1.0, min_points: int = 5) -> DataFrame:
    """Density clusters of each user's check-ins with great-circle distance in km."""
    points = _valid(spark, root).select("user_id", "ts", "lat", "lon")
    return dbscan(points, ["user_id"], eps=eps_km, min_points=min_points, metric="haversine")


# --- reference SQL (DuckDB) for the exact jobs above; tables are registered as views by name ----------

VALID_CHECKINS_SQL = """
WITH p AS (
  SELECT user_id,
         CASE WHEN length(checkin_time) = 20
                   AND regexp_full_match(checkin_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(checkin_time, '%Y-%m-%dT%H:%M:%SZ') END AS ts,
         lat, lon, location_id
  FROM checkins
)
SELECT user_id, ts, CAST(ts AS DATE) AS day, lat, lon, location_id
FROM p WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
"""

ACTIVITY_PROFILE_SQL = f"""
WITH v AS ({VALID_CHECKINS_SQL})
SELECT user_id, CAST(count(*) AS BIGINT) AS n_checkins, CAST(count(DISTINCT day) AS BIGINT) AS n_days,
       CAST(count(DISTINCT location_id) AS BIGINT) AS n_locations
FROM v GROUP BY user_id
"""

PROFILE_SUMMARY_SQL = f"""
WITH p AS ({ACTIVITY_PROFILE_SQL}),
m AS (
  SELECT 'n_checkins' AS "column", n_checkins AS x FROM p
  UNION ALL SELECT 'n_days', n_days FROM p
  UNION ALL SELECT 'n_locations', n_locations FROM p
),
c AS (SELECT * FROM (VALUES ('n_checkins'), ('n_days'), ('n_locations')) t("column"))
SELECT c."column", avg(m.x) AS mean,
       CASE WHEN count(m.x) = 1 THEN 0.0 ELSE var_samp(m.x) END AS variance,
       CAST(count(m.x) FILTER (WHERE m.x <> 0) AS BIGINT) AS n_nonzero
FROM c LEFT JOIN m USING ("column") GROUP BY c."column"
"""

PROFILE_CORRELATION_SQL = f"""
WITH p AS ({ACTIVITY_PROFILE_SQL}),
m AS (
  SELECT user_id, 'n_checkins' AS col, CAST(n_checkins AS DOUBLE) AS x FROM p
  UNION ALL SELECT user_id, 'n_days', n_days FROM p
  UNION ALL SELECT user_id, 'n_locations', n_locations FROM p
)
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN stddev_samp(a.x) > 0 AND stddev_samp(b.x) > 0
            THEN covar_samp(a.x, b.x) / (stddev_samp(a.x) * stddev_samp(b.x)) END AS corr
FROM m a JOIN m b USING (user_id) GROUP BY a.col, b.col
"""

STEP_DISTANCES_SQL = f"""
WITH v AS ({VALID_CHECKINS_SQL}),
n AS (
  SELECT user_id, ts, lat, lon,
         lead(ts) OVER w AS next_ts, lead(lat) OVER w AS next_lat, lead(lon) OVER w AS next_lon
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts, lat, lon, location_id)
)
SELECT user_id, ts, next_ts,
       2 * 6378.137 * asin(least(1.0, sqrt(
           pow(sin((radians(next_lat) - radians(lat)) / 2), 2)
           + cos(radians(lat)) * cos(radians(next_lat)) * pow(sin((radians(next_lon) - radians(lon)) / 2), 2)))) AS km
FROM n WHERE next_ts IS NOT NULL
"""
