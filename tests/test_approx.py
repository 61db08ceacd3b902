"""Approximate jobs: stated error bounds against the exact jobs on the same tables."""

from __future__ import annotations

from strata.plans import checkins, news


def test_dau_estimate_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.day: r.dau for r in news.daily_active_users(spark, root).collect()}
    est = {r.day: r.dau_estimate for r in news.dau_approx(spark, root).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert est[day] == n
        assert abs(est[day] - n) <= 0.05 * n


def test_profile_estimate_bounds(spark, small_root):
    exact = {r.user_id: r for r in checkins.activity_profile(spark, small_root).collect()}
    est = {r.user_id: r for r in checkins.profile_approx(spark, small_root).collect()}
    assert set(est) == set(exact)
    for user, row in exact.items():
        e = est[user]
        assert e.n_checkins == row.n_checkins
        for got, want in ((e.n_days_estimate, row.n_days), (e.n_locations_estimate, row.n_locations)):
            assert got == want if want <= 100 else abs(got - want) <= 0.05 * want


def test_top_sources_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    top = news.source_click_share_approx(spark, root).collect()
    interests = news.user_source_interests(spark, root).collect()
    exact = {}
    for row in interests:
        for item in row.interests:
            exact[item.tag] = exact.get(item.tag, 0) + item.n
    total = sum(exact.values())
    listed = {r.source: r for r in top}
    assert len(top) <= 20
    for source, n in exact.items():
        if n > 0.05 * total:
            assert source in listed
        if n < 0.04 * total:
            assert source not in listed
    for source, r in listed.items():
        assert abs(r.clicks_estimate - exact[source]) <= 0.005 * total
    ranks = sorted(top, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranks] == list(range(1, len(top) + 1))
    assert [(-r.clicks_estimate, r.source) for r in ranks] == sorted((-r.clicks_estimate, r.source) for r in top)
