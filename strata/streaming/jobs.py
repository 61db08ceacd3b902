"""Streaming and incremental jobs.

Every job reads its input with Structured Streaming (file source, explicit
schema), keeps its progress in a checkpoint folder and writes results so
that a restart after a stop neither loses nor repeats rows:

* file sinks (exactly-once through the checkpoint's commit log) for
  append-only outputs;
* ``foreachBatch`` upserts into a :class:`~strata.sources.keyed.KeyedTable`
  for keyed results: a batch that is run again gives the same rows.

Streaming aggregations keep their running sums and counts in Spark's state
store; click validation joins the clicks of the stream to its impressions.

Each ``*_stream`` function takes ``(spark, source, state_dir)``; the
``(spark, root)`` wrappers stream a table of folder ``root`` into fresh
state and output folders and return the final result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbering import exclusive_running_totals
from strata.functions.time import half_hour_slot, weekday_flag
from strata.operators import mobility as mob
from strata.session import new_output_dir
from strata.sources.ingest import parse_actions, parse_cell_pings, parse_checkins
from strata.sources.keyed import KeyedTable, RowSet
from strata.sources.tables import SCHEMAS, table_path


def table_source(root: str, name: str) -> str:
    """A path the file stream source can watch for table ``name`` of folder ``root``.

    A folder table is watched as is.  A single-file table is matched by a
    one-file glob, because the stream source lists a folder, not a file.
    """
    path = table_path(root, name)
    if os.path.isdir(path) or "://" in root:
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _state_dir(spark: SparkSession, job: str) -> str:
    return new_output_dir(spark, job)


# --- parsed action log, appended in increments --------------------------------------------------

def action_log_stream(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> None:
    """Appends parsed rows to ``state_dir/parsed`` and bad rows to ``state_dir/quarantine`` (exactly once)."""
    raw = read_stream(spark, source, "actions", files_per_batch)
    parsed = parse_actions(raw)
    _run(parsed.rows.writeStream.format("parquet").option("checkpointLocation", f"{state_dir}/_ck_parsed")
         .option("path", f"{state_dir}/parsed"))
    _run(parsed.quarantine.writeStream.format("parquet").option("checkpointLocation", f"{state_dir}/_ck_quarantine")
         .option("path", f"{state_dir}/quarantine"))


def action_log_incremental(spark: SparkSession, root: str) -> DataFrame:
    state = _state_dir(spark, "action_log_incremental")
    action_log_stream(spark, table_source(root, "actions"), state)
    return spark.read.schema(_parsed_schema(spark)).parquet(f"{state}/parsed")


def _parsed_schema(spark: SparkSession):
    empty = spark.createDataFrame([], SCHEMAS["actions"])
    return parse_actions(empty).rows.schema


# --- same-day click validation as a stream join ---------------------------------------------

_VALID_OUT = "user_id string, doc_id string, day date, action int"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def valid_clicks_stream_job(spark: SparkSession, source: str, state_dir: str,
                            files_per_batch: int | None = None) -> None:
    """Appends impressions, and clicks once their group has an impression, to ``state_dir/validated`` (exactly once).

    An impression is valid by itself, so it passes without state.  A click
    waits in the join's state until an impression of its user, article and day
    arrives, and leaves the state with it.  The state is kept on disk.
    """
    columns = ["user_id", "doc_id", "day", "action"]

    def arriving(action: int) -> DataFrame:
        raw = read_stream(spark, source, "actions", files_per_batch)
        return parse_actions(raw.filter(F.col("action") == action)).rows.select(*columns)

    def never_late(rows: DataFrame) -> DataFrame:
        # Spark wants a watermark for this join; one time for all rows means that none is ever dropped.
        return rows.withColumn("_time", F.lit("2000-01-01").cast("timestamp")).withWatermark("_time", "36500 days")

    clicks = never_late(arriving(1)).join(never_late(arriving(0)).drop("action"), ["user_id", "doc_id", "day", "_time"], "left_semi")
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        _run(arriving(0).union(clicks.select(*columns)).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{state_dir}/_ck").option("path", f"{state_dir}/validated"))
    finally:
        spark.conf.set(_STATE_STORE, before)


def valid_clicks_stream(spark: SparkSession, root: str) -> DataFrame:
    state = _state_dir(spark, "valid_clicks_stream")
    valid_clicks_stream_job(spark, table_source(root, "actions"), state)
    return spark.read.schema(_VALID_OUT).parquet(f"{state}/validated")


# --- daily active users with a lateness bound ----------------------------------------------------

def _latest(*times):
    return max((t for t in times if t is not None), default=None)


def _ntz(time) -> Column:
    return F.lit(time.isoformat(sep=" ") if time is not None else None).cast("timestamp_ntz")


def _late_cutoff_batch(spark: SparkSession, state_dir: str, lateness_hours: float):
    """Each row is held against the newest event time among rows that arrived strictly before it.

    Increments come in arrival order, but may cut rows of one arrival time
    apart.  So the last arrival time is carried over, with the newest event
    time before it (``earlier``) and up to it (``through``).
    """
    marks = KeyedTable(spark, f"{state_dir}/max_ts", "received_at timestamp_ntz, earlier timestamp_ntz, through timestamp_ntz", [])
    seen = RowSet(spark, f"{state_dir}/active", "day date, user_id string")
    result = KeyedTable(spark, f"{state_dir}/dau", "day date, dau long", ["day"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        last, earlier, through = marks.read(batch_id).first()
        valid = parse_actions(batch).rows.select("user_id", "action", "ts", "day", "received_at").persist()
        per_arrival = valid.groupBy("received_at").agg(F.max("ts").alias("arrival_max"))
        before = exclusive_running_totals(per_arrival, [], "received_at", ["arrival_max"], how="max")
        carried = F.when(F.col("received_at") > _ntz(last), _ntz(through)).otherwise(_ntz(earlier))
        limits = before.select("received_at", F.greatest("arrival_max_before", carried).alias("seen_max"))
        lateness = F.expr(f"INTERVAL {int(lateness_hours * 3600)} SECONDS")
        kept = valid.join(limits, "received_at").filter(
            F.col("seen_max").isNull() | (F.col("ts") >= F.col("seen_max") - lateness))
        fresh = seen.unseen(kept.filter(F.col("action") == 0), batch_id).persist()
        try:
            result.add(fresh.groupBy("day").agg(F.count(F.lit(1)).alias("dau")), batch_id)
            seen.append(fresh, batch_id)
            newest = before.filter("received_at IS NOT NULL").orderBy(F.desc("received_at")).first()
        finally:
            fresh.unpersist()
            valid.unpersist()
        if newest:
            arrival, top, below = newest["received_at"], newest["arrival_max"], newest["arrival_max_before"]
            if last is None or arrival > last:
                last, earlier = arrival, _latest(through, below)
            else:
                earlier = _latest(earlier, below, top if arrival < last else None)
            through = _latest(through, below, top)
        marks.append(spark.createDataFrame([(last, earlier, through)], ", ".join(f"{c} timestamp_ntz" for c in marks.columns)), batch_id)

    return handle, result


def dau_late_cutoff_job(spark: SparkSession, source: str, state_dir: str, lateness_hours: float = 2.0,
                        files_per_batch: int | None = None) -> KeyedTable:
    raw = read_stream(spark, source, "actions", files_per_batch)
    handle, result = _late_cutoff_batch(spark, state_dir, lateness_hours)
    _run(raw.writeStream.foreachBatch(handle).option("checkpointLocation", f"{state_dir}/_ck"))
    return result


def dau_stream_late_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return dau_late_cutoff_job(spark, table_source(root, "actions"), _state_dir(spark, "dau_stream_late_cutoff")).read()


# --- keyed streaming aggregates upserted per batch -------------------------------------------------

def slot_visits_stream_job(spark: SparkSession, source: str, state_dir: str,
                           files_per_batch: int | None = None) -> KeyedTable:
    """Ping counts per (user, day type, slot, cell); running counts live in the state store."""
    raw = read_stream(spark, source, "cell_pings", files_per_batch)
    pings = parse_cell_pings(raw).rows
    counts = pings.groupBy("user_id", weekday_flag("ts").alias("work_flag"), half_hour_slot("ts").alias("slot"),
                           "cell_id").agg(F.count(F.lit(1)).cast("long").alias("n"))
    table = KeyedTable(spark, f"{state_dir}/visits", counts.schema, ["user_id", "work_flag", "slot", "cell_id"])
    _run(counts.writeStream.outputMode("update").foreachBatch(table.append).option("checkpointLocation", f"{state_dir}/_ck"))
    return table


def slot_visits_stream(spark: SparkSession, root: str) -> DataFrame:
    return slot_visits_stream_job(spark, table_source(root, "cell_pings"), _state_dir(spark, "slot_visits_stream")).read()


def congestion_stream_job(spark: SparkSession, source: str, state_dir: str,
                          files_per_batch: int | None = None) -> KeyedTable:
    """Level sums and counts per (link, day type, hour) in the state store; rounded means upserted."""
    raw = read_stream(spark, source, "road_congestion", files_per_batch)
    rows = raw.dropna(subset=["link_id", "work_flag", "hour", "level"])
    sums = rows.groupBy("link_id", "work_flag", "hour").agg(
        F.sum(F.col("level").cast("long")).alias("level_sum"), F.count(F.lit(1)).alias("n"))
    table = KeyedTable(spark, f"{state_dir}/levels", mob.congestion_from_sums(sums).schema, ["link_id", "work_flag", "hour"])

    def handle(changed: DataFrame, batch_id: int) -> None:
        table.append(mob.congestion_from_sums(changed), batch_id)

    _run(sums.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{state_dir}/_ck"))
    return table


def congestion_stream(spark: SparkSession, root: str) -> DataFrame:
    return congestion_stream_job(spark, table_source(root, "road_congestion"), _state_dir(spark, "congestion_stream")).read()


# --- check-in profiles upserted per batch -----------------------------------------------------------

def checkin_profile_stream_job(spark: SparkSession, source: str, state_dir: str,
                               files_per_batch: int | None = None) -> KeyedTable:
    """Per-user profile: each increment adds its check-ins, and the days and places that are new for a user."""
    days = RowSet(spark, f"{state_dir}/days", "user_id string, day date")
    places = RowSet(spark, f"{state_dir}/places", "user_id string, location_id string")
    profile = KeyedTable(spark, f"{state_dir}/profile", "user_id string, n_checkins long, n_days long, n_locations long", ["user_id"])

    def amounts(rows: DataFrame, counted: str) -> DataFrame:
        counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        return counts.select("user_id", *((F.col("n") if c == counted else F.lit(0)).cast("long").alias(c) for c in profile.columns[1:]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = parse_checkins(batch).rows.persist()
        new_days = days.unseen(valid, batch_id).persist()
        new_places = places.unseen(valid.filter(F.col("location_id").isNotNull()), batch_id).persist()
        try:
            profile.add(amounts(valid, "n_checkins").unionByName(amounts(new_days, "n_days"))
                        .unionByName(amounts(new_places, "n_locations")), batch_id)
            days.append(new_days, batch_id)
            places.append(new_places, batch_id)
        finally:
            for df in (new_days, new_places, valid):
                df.unpersist()

    raw = read_stream(spark, source, "checkins", files_per_batch)
    _run(raw.writeStream.foreachBatch(handle).option("checkpointLocation", f"{state_dir}/_ck"))
    return profile


def checkin_profile_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    return checkin_profile_stream_job(spark, table_source(root, "checkins"), _state_dir(spark, "checkin_profile")).read()


__all__ = [
    "action_log_stream",
    "action_log_incremental",
    "valid_clicks_stream_job",
    "valid_clicks_stream",
    "dau_late_cutoff_job",
    "dau_stream_late_cutoff",
    "slot_visits_stream_job",
    "slot_visits_stream",
    "congestion_stream_job",
    "congestion_stream",
    "checkin_profile_stream_job",
    "checkin_profile_stream_upsert",
]
