"""Crowd-location jobs over a folder holding ``cell_pings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import mobility as mob
from strata.session import new_output_dir
from strata.sources import parse_cell_pings, read_table
from strata.sources.sinks import write_delimited, write_table


def _slotted(spark: SparkSession, root: str) -> DataFrame:
    return mob.time_slots(parse_cell_pings(read_table(spark, root, "cell_pings")).rows)


def time_slots(spark: SparkSession, root: str) -> DataFrame:
    return _slotted(spark, root)


def slot_visits(spark: SparkSession, root: str) -> DataFrame:
    return mob.slot_visits(_slotted(spark, root))


def dominant_cell(spark: SparkSession, root: str) -> DataFrame:
    return mob.dominant_cell(mob.slot_visits(_slotted(spark, root)))


def trajectories(spark: SparkSession, root: str) -> DataFrame:
    return mob.trajectories(mob.dominant_cell(mob.slot_visits(_slotted(spark, root))))


def cell_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return mob.cell_dictionary(mob.dominant_cell(mob.slot_visits(_slotted(spark, root))))


def cell_moves(spark: SparkSession, root: str) -> DataFrame:
    """Origin-destination counts between cells, for weekdays and weekends."""
    return mob.cell_moves(parse_cell_pings(read_table(spark, root, "cell_pings")).rows)


def home_work_cells(spark: SparkSession, root: str) -> DataFrame:
    """Estimates of where each user lives and works."""
    return mob.home_work_cells(parse_cell_pings(read_table(spark, root, "cell_pings")).rows)


def mobility_profile(spark: SparkSession, root: str) -> DataFrame:
    """Dominant cells, trajectories and the cell dictionary; trajectories and dictionary are written."""
    out = new_output_dir(spark, "crowd_mobility_profile")
    write_table(mob.dominant_cell(mob.slot_visits(_slotted(spark, root))), f"{out}/dominant")
    dominant = spark.read.parquet(f"{out}/dominant")
    write_table(mob.trajectories(dominant), f"{out}/trajectories")
    write_delimited(mob.cell_dictionary(dominant), f"{out}/cell_dictionary", sep=",")
    return spark.read.parquet(f"{out}/trajectories")


# --- reference SQL (DuckDB) ------------------------------------------------------------------

TIME_SLOTS_SQL = """
WITH p AS (
  SELECT user_id, cell_id,
         CASE WHEN length(ping_time) = 14 AND regexp_full_match(ping_time, '[0-9]{14}')
              THEN try_strptime(ping_time, '%Y%m%d%H%M%S') END AS ts
  FROM cell_pings
)
SELECT user_id, ts, cell_id,
       CAST(CASE WHEN isodow(ts) <= 5 THEN 1 ELSE 0 END AS INTEGER) AS work_flag,
       lpad(CAST(hour(ts) AS VARCHAR), 2, '0') || CASE WHEN minute(ts) < 30 THEN '00' ELSE '30' END AS slot
FROM p WHERE ts IS NOT NULL AND cell_id IS NOT NULL AND length(user_id) > 0
"""

CELL_MOVES_SQL = f"""
WITH s AS ({TIME_SLOTS_SQL}),
p AS (SELECT user_id, work_flag, cell_id AS to_cell,
             lag(cell_id) OVER (PARTITION BY user_id ORDER BY ts, cell_id) AS from_cell FROM s)
SELECT work_flag, from_cell, to_cell, count(*) AS n_moves, count(DISTINCT user_id) AS n_users
FROM p WHERE from_cell <> to_cell GROUP BY ALL
"""

HOME_WORK_CELLS_SQL = f"""
WITH s AS ({TIME_SLOTS_SQL}),
v AS (SELECT user_id, cell_id, count(*) FILTER (WHERE work_flag = 1 AND (hour(ts) >= 22 OR hour(ts) < 6)) AS night,
             count(*) FILTER (WHERE work_flag = 1 AND hour(ts) BETWEEN 9 AND 17) AS office
      FROM s GROUP BY ALL)
SELECT user_id, first(cell_id ORDER BY night DESC, cell_id) FILTER (WHERE night > 0) AS home_cell,
       first(cell_id ORDER BY office DESC, cell_id) FILTER (WHERE office > 0) AS work_cell
FROM v GROUP BY user_id
"""

SLOT_VISITS_SQL = f"""
WITH s AS ({TIME_SLOTS_SQL})
SELECT user_id, work_flag, slot, cell_id, CAST(count(*) AS BIGINT) AS n FROM s GROUP BY ALL
"""

DOMINANT_CELL_SQL = f"""
WITH v AS ({SLOT_VISITS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, work_flag, slot ORDER BY n DESC, cell_id) AS rk FROM v)
SELECT user_id, work_flag, slot, cell_id, n FROM r WHERE rk = 1
"""

TRAJECTORIES_SQL = f"""
WITH d AS ({DOMINANT_CELL_SQL})
SELECT user_id, work_flag, string_agg(slot || ':' || CAST(cell_id AS VARCHAR), ';' ORDER BY slot) AS trajectory
FROM d GROUP BY user_id, work_flag
"""

CELL_DICTIONARY_SQL = f"""
WITH d AS ({DOMINANT_CELL_SQL}), c AS (SELECT DISTINCT cell_id FROM d)
SELECT cell_id, CAST(row_number() OVER (ORDER BY cell_id) AS INTEGER) AS code FROM c
"""
