"""Plan checks: filters and column pruning reach the scan, and hot paths stay in the JVM."""

from __future__ import annotations

import pytest

from strata.plans import checkins, crowd, news, roads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    ("valid_clicks", news.valid_clicks),
    ("daily_active_users", news.daily_active_users),
    ("user_portrait_parts", news.user_source_interests),
    ("activity_profile", checkins.activity_profile),
    ("profile_summary", checkins.profile_summary),
    ("dominant_cell", crowd.dominant_cell),
    ("congestion_slots", roads.congestion_slots),
]


@pytest.mark.parametrize("name,job", JVM_ONLY, ids=[c[0] for c in JVM_ONLY])
def test_no_python_in_relational_jobs(spark, small_root, name, job):
    plan = _plan(job(spark, small_root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_filters_and_pruning_reach_the_scan(spark, small_root):
    plan = _plan(news.user_source_interests(spark, small_root))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,1)]" in plan
    assert "ReadSchema: struct<user_id:string,doc_id:string,action:int>" in plan
    dau = _plan(news.daily_active_users(spark, small_root))
    assert "EqualTo(action,0)" in dau and "received_at" not in dau.split("ReadSchema")[1].split("\n")[0]


def test_no_unpartitioned_window_over_rows(spark, small_root):
    for job in (checkins.step_distances, crowd.trajectories, news.valid_clicks):
        plan = _plan(job(spark, small_root))
        assert "SinglePartition" not in plan
