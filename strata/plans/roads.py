"""Road congestion jobs over a folder holding ``road_congestion``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import mobility as mob
from strata.session import new_output_dir
from strata.sources import read_table
from strata.sources.sinks import write_delimited, write_table


def congestion_slots(spark: SparkSession, root: str) -> DataFrame:
    return mob.congestion_slots(read_table(spark, root, "road_congestion"))


def congestion_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-link profiles, written as one delimited text output and returned."""
    out = new_output_dir(spark, "road_congestion_profile")
    profile = mob.congestion_profile(mob.congestion_slots(read_table(spark, root, "road_congestion")))
    write_table(profile, f"{out}/profile_table")
    saved = spark.read.parquet(f"{out}/profile_table")
    write_delimited(saved, f"{out}/profile_text", sep="\t", single_file=True)
    return saved


# --- reference SQL (DuckDB) ------------------------------------------------------------------

CONGESTION_SLOTS_SQL = """
SELECT link_id, work_flag, hour, CAST(floor(avg(level) + 0.5) AS INTEGER) AS level
FROM road_congestion
WHERE link_id IS NOT NULL AND work_flag IS NOT NULL AND hour IS NOT NULL AND level IS NOT NULL
GROUP BY link_id, work_flag, hour
"""

CONGESTION_PROFILE_SQL = f"""
WITH s AS ({CONGESTION_SLOTS_SQL})
SELECT link_id,
       string_agg(CAST(work_flag AS VARCHAR) || ':' || CAST(level AS VARCHAR), ';' ORDER BY hour, work_flag) AS profile
FROM s GROUP BY link_id
"""
