"""Streaming jobs: the final result equals the batch job whatever the increments and restarts.

Each test cuts a table into increment files in arrival order, streams the
first files, stops, adds the rest and resumes from the same state folder.
"""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from strata.operators import engagement as eng
from strata.operators import mobility as mob
from strata.operators.checkins import activity_profile
from strata.plans.news import upsert_articles
from strata.sources import parse_actions, parse_cell_pings, parse_checkins, read_table
from strata.sources.keyed import KeyedTable
from strata.streaming import jobs
from tests.oracle import normalised


def _increments(spark, root, name, order, parts):
    """Writes the table as ``parts`` Parquet files in ``order``; returns (folder, files)."""
    pdf = read_table(spark, root, name).toPandas()
    if order:
        pdf = pdf.sort_values(order, kind="stable")
    folder = tempfile.mkdtemp(prefix=f"inc-{name}-")
    chunks = [pdf.iloc[k * len(pdf) // parts:(k + 1) * len(pdf) // parts] for k in range(parts)]
    staged = [(os.path.join(folder, f"part-{k:03d}.parquet"), chunk, name) for k, chunk in enumerate(chunks)]
    return folder, staged


def _publish(spark, staged, upto):
    from strata.sources.tables import SCHEMAS

    for path, chunk, name in staged[:upto]:
        if not os.path.exists(path):
            # written beside the watched folder, then moved in whole, as a file arrives
            staging = tempfile.mkdtemp(prefix="staging-")
            spark.createDataFrame(chunk, SCHEMAS[name]).coalesce(1).write.parquet(f"{staging}/out")
            part = next(f for f in os.listdir(f"{staging}/out") if f.endswith(".parquet"))
            os.rename(f"{staging}/out/{part}", path)


def _same(a, b):
    return normalised(a.collect()) == normalised(b.collect())


def test_valid_clicks_stream_resumes(spark, small_root):
    folder, staged = _increments(spark, small_root, "actions", ["received_at"], 4)
    state = tempfile.mkdtemp(prefix="state-")
    _publish(spark, staged, 2)
    jobs.valid_clicks_stream_job(spark, folder, state, files_per_batch=1)
    _publish(spark, staged, 4)
    jobs.valid_clicks_stream_job(spark, folder, state, files_per_batch=1)
    got = spark.read.parquet(f"{state}/validated")
    want = eng.valid_actions(parse_actions(read_table(spark, small_root, "actions")).rows)
    assert _same(got, want)


def test_clicks_wait_for_their_impression(spark):
    # made-up log: times before 1970, clicks that arrive first, repeated rows, and a click of another day
    from strata.sources.tables import SCHEMAS

    folder, state = tempfile.mkdtemp(prefix="inc-waiting-"), tempfile.mkdtemp(prefix="state-")
    at = pd.Timestamp("2024-01-01")

    def arrive(name, rows):
        log = pd.DataFrame([("u", "d", action, f"{day}120000000", "ip", at) for action, day in rows], columns=SCHEMAS["actions"].names)
        _publish(spark, [(f"{folder}/{name}.parquet", log, "actions")], 1)
        jobs.valid_clicks_stream_job(spark, folder, state)
        return sorted((str(r.day), r.action) for r in spark.read.schema(jobs._VALID_OUT).parquet(f"{state}/validated").collect())

    assert arrive("a", [(1, "19650301"), (1, "19650301"), (1, "20240302")]) == []
    seen = [("1965-03-01", 0)] * 2 + [("1965-03-01", 1)] * 2
    assert arrive("b", [(0, "19650301"), (0, "19650301")]) == seen
    assert arrive("c", [(1, "19650301"), (0, "19650301")]) == sorted([*seen, ("1965-03-01", 0), ("1965-03-01", 1)])


def test_dau_late_cutoff_infinite_bound_equals_batch(spark, small_root):
    folder, staged = _increments(spark, small_root, "actions", ["received_at"], 3)
    state = tempfile.mkdtemp(prefix="state-")
    _publish(spark, staged, 3)
    table = jobs.dau_late_cutoff_job(spark, folder, state, lateness_hours=1e6, files_per_batch=1)
    want = eng.daily_active_users(parse_actions(read_table(spark, small_root, "actions")).rows)
    assert _same(table.read().select("day", "dau"), want)


def test_dau_late_cutoff_drops_late_rows(spark):
    # made-up log: the second impression arrives after a row three hours newer
    from strata.sources.tables import SCHEMAS

    rows = pd.DataFrame({
        "user_id": ["a", "b", "c"], "doc_id": ["d", "d", "d"], "action": [0, 0, 0],
        "action_time": ["20240301120000000", "20240301090000000", "20240301113000000"], "ip": [None] * 3,
        "received_at": pd.to_datetime(["2024-03-01 12:00:01", "2024-03-01 12:00:02", "2024-03-01 12:00:03"]),
    })
    folder = tempfile.mkdtemp(prefix="late-")
    _publish(spark, [(f"{folder}/part-0.parquet", rows, "actions")], 1)
    table = jobs.dau_late_cutoff_job(spark, folder, tempfile.mkdtemp(prefix="state-"), lateness_hours=2)
    assert [(str(r.day), r.dau) for r in table.read().collect()] == [("2024-03-01", 2)]


def test_dau_late_cutoff_ignores_rows_of_the_same_arrival(spark):
    # made-up log: the first two rows arrive together, the third is late
    rows = pd.DataFrame({
        "user_id": ["a", "b", "c"], "doc_id": ["d", "d", "d"], "action": [0, 0, 0],
        "action_time": ["20240301120000000", "20240301090000000", "20240301093000000"], "ip": [None] * 3,
        "received_at": pd.to_datetime(["2024-03-01 12:00:01", "2024-03-01 12:00:01", "2024-03-01 12:00:03"]),
    })
    for cuts in ([0, 3], [0, 1, 3], [0, 1, 2, 3]):
        folder, state = tempfile.mkdtemp(prefix="together-"), tempfile.mkdtemp(prefix="state-")
        staged = [(f"{folder}/part-{a}.parquet", rows.iloc[a:b], "actions") for a, b in zip(cuts, cuts[1:])]
        for upto in range(1, len(staged) + 1):
            _publish(spark, staged, upto)
            table = jobs.dau_late_cutoff_job(spark, folder, state, lateness_hours=2)
        assert [(str(r.day), r.dau) for r in table.read().collect()] == [("2024-03-01", 2)]


def test_empty_tables_stream_to_empty_results(spark):
    from strata.sources.tables import SCHEMAS

    root = tempfile.mkdtemp(prefix="empty-")
    for name, job, key in (("cell_pings", jobs.slot_visits_stream, "slot"), ("road_congestion", jobs.congestion_stream, "hour")):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
        result = job(spark, root)
        assert result.count() == 0 and key in result.columns


def test_slot_visits_stream_resumes(spark, small_root):
    folder, staged = _increments(spark, small_root, "cell_pings", None, 3)
    state = tempfile.mkdtemp(prefix="state-")
    _publish(spark, staged, 1)
    jobs.slot_visits_stream_job(spark, folder, state, files_per_batch=1)
    _publish(spark, staged, 3)
    table = jobs.slot_visits_stream_job(spark, folder, state, files_per_batch=1)
    want = mob.slot_visits(mob.time_slots(parse_cell_pings(read_table(spark, small_root, "cell_pings")).rows))
    assert _same(table.read().select(*want.columns), want)


def test_congestion_stream_matches_batch(spark, small_root):
    folder, staged = _increments(spark, small_root, "road_congestion", None, 3)
    state = tempfile.mkdtemp(prefix="state-")
    _publish(spark, staged, 3)
    table = jobs.congestion_stream_job(spark, folder, state, files_per_batch=1)
    want = mob.congestion_slots(read_table(spark, small_root, "road_congestion"))
    assert _same(table.read().select(*want.columns), want)


def test_checkin_profile_stream_resumes(spark, small_root):
    folder, staged = _increments(spark, small_root, "checkins", None, 3)
    state = tempfile.mkdtemp(prefix="state-")
    _publish(spark, staged, 2)
    jobs.checkin_profile_stream_job(spark, folder, state, files_per_batch=1)
    _publish(spark, staged, 3)
    table = jobs.checkin_profile_stream_job(spark, folder, state, files_per_batch=1)
    want = activity_profile(parse_checkins(read_table(spark, small_root, "checkins")).rows)
    assert _same(table.read().select(*want.columns), want)


def test_action_log_incremental_counts(spark, small_root):
    folder, staged = _increments(spark, small_root, "actions", ["received_at"], 2)
    state = tempfile.mkdtemp(prefix="state-")
    _publish(spark, staged, 1)
    jobs.action_log_stream(spark, folder, state, files_per_batch=1)
    _publish(spark, staged, 2)
    jobs.action_log_stream(spark, folder, state, files_per_batch=1)
    raw = read_table(spark, small_root, "actions")
    parsed = spark.read.parquet(f"{state}/parsed")
    quarantined = spark.read.parquet(f"{state}/quarantine")
    assert parsed.count() + quarantined.count() == raw.count()
    assert _same(parsed, parse_actions(raw).rows)
    assert parsed.filter(F.col("ts").isNull()).count() == 0


def test_keyed_table_appends_only_changes_and_survives_repeated_batches(spark):
    path = tempfile.mkdtemp(prefix="keyed-") + "/t"
    table = KeyedTable(spark, path, "k string, v long", ["k"])
    assert table.read().count() == 0 and table.next_batch() == 0
    first = spark.createDataFrame([(f"k{i}", i) for i in range(40)] + [(None, 7)], "k string, v long")
    table.append(first, 0)
    for _ in range(2):  # the second time as after a failure
        table.add(spark.createDataFrame([("k3", 300), ("k99", 99)], "k string, v long"), 1)
    again = KeyedTable(spark, path, "k string, v long", ["k"])
    assert {r.k: r.v for r in again.read().collect()} == {**{f"k{i}": i for i in range(40)}, None: 7, "k3": 303, "k99": 99}
    assert {r.k: r.v for r in again.read(before=1).collect()} == {**{f"k{i}": i for i in range(40)}, None: 7}
    assert {r.k for r in again.history().filter("batch_id = 1").collect()} == {"k3", "k99"} and again.next_batch() == 2


def test_articles_merge_into_an_existing_table(spark):
    path = tempfile.mkdtemp(prefix="articles-") + "/t"
    columns = "doc_id string, channel string, source string, keywords string"
    old = [("a", "sport", "x", None), ("b", "news", None, "k:1"), ("c", None, None, None)]
    upsert_articles(spark, path, spark.createDataFrame(old, columns))
    new = [(" a ", "art", "y", ""), ("b", "news", " ", "k:1"), ("d", "film", "z", "k:2"), ("", "lost", "x", "x"), (None, "lost", "x", "x")]
    merged = upsert_articles(spark, path, spark.createDataFrame(new, columns))
    expected = {("a", "sport", "y", None), ("b", "news", None, "k:1"), ("c", None, None, None), ("d", "film", "z", "k:2")}
    assert {tuple(r) for r in merged.collect()} == expected
    history = KeyedTable(spark, path, columns, ["doc_id"]).history()
    assert {r.doc_id for r in history.filter("batch_id = 1").collect()} == {"a", "d"}  # b and c are not written again
    assert {tuple(r) for r in upsert_articles(spark, path, spark.createDataFrame(old + new, columns)).collect()} == expected
    assert KeyedTable(spark, path, columns, ["doc_id"]).history().count() == history.count()
