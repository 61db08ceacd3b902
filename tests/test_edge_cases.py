"""Small hand-built cases for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from strata.functions.geo import haversine_km
from strata.functions.numbering import dense_index
from strata.functions.parse import compact_millis_timestamp, compact_seconds_timestamp, iso_utc_timestamp
from strata.functions.text import keyword_tags, tagged_words
from strata.functions.time import half_hour_slot, weekday_flag
from strata.operators import engagement as eng
from strata.operators import mobility as mob
from strata.operators import regression as rg
from strata.operators.evaluation import rating_rmse, roc_auc
from strata.operators.checkins import column_summary, correlation_matrix
from strata.sources.ingest import parse_actions, parse_articles, parse_baskets
from strata.sources.tables import SCHEMAS


def _actions(spark, rows):
    data = [(u, d, a, t, "10.0.0.1", dt.datetime(2024, 3, 1)) for u, d, a, t in rows]
    return spark.createDataFrame(data, SCHEMAS["actions"])


def test_strict_time_parsing(spark):
    df = spark.createDataFrame(
        [("20240301235959123",), ("20240230101010000",), ("2024030123595912",), ("20240301236000000",),
         ("20240301240000000",), ("2024030123595912x",)], "t string")
    got = [r[0] for r in df.select(compact_millis_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2024, 3, 1, 23, 59, 59, 123000)
    assert got[1:] == [None] * 5
    iso = spark.createDataFrame([("2024-01-05T08:15:00Z",), ("2024-13-05T08:15:00Z",), ("2024-01-05",),
                                 ("2024-01-05T08:15:00Z ",)], "t string")
    assert [r[0] for r in iso.select(iso_utc_timestamp("t")).collect()] == [dt.datetime(2024, 1, 5, 8, 15), None,
                                                                             None, None]
    s = spark.createDataFrame([("20240405081500",), ("2024040508150",)], "t string")
    assert [r[0] for r in s.select(compact_seconds_timestamp("t")).collect()] == [dt.datetime(2024, 4, 5, 8, 15),
                                                                                  None]


def test_same_day_validation(spark):
    rows = [
        ("u1", "d1", 1, "20240301080000000"),  # click before its impression, same day: kept
        ("u1", "d1", 0, "20240301090000000"),
        ("u2", "d1", 0, "20240301235900000"),  # impression at 23:59 ...
        ("u2", "d1", 1, "20240302000100000"),  # ... does not validate a click at 00:01 next day
        ("u3", "d2", 0, "20240301100000000"),  # two impressions and two clicks: four rows
        ("u3", "d2", 0, "20240301100000000"),
        ("u3", "d2", 1, "20240301110000000"),
        ("u3", "d2", 1, "20240301110000000"),
        ("U3", "d2", 1, "20240301110000000"),  # ids are case-sensitive
    ]
    parsed = parse_actions(_actions(spark, rows)).rows
    got = sorted((r.user_id, r.doc_id, str(r.day), r.action) for r in eng.valid_actions(parsed).collect())
    assert got == sorted([
        ("u1", "d1", "2024-03-01", 1), ("u1", "d1", "2024-03-01", 0), ("u2", "d1", "2024-03-01", 0),
        ("u3", "d2", "2024-03-01", 0), ("u3", "d2", "2024-03-01", 0), ("u3", "d2", "2024-03-01", 1),
        ("u3", "d2", "2024-03-01", 1),
    ])


def test_click_rate_can_exceed_one(spark):
    rows = [("a", "d", 1, "x"), ("a", "d", 1, "x"), ("a", "d", 0, "x"), ("b", "d", 1, "x"), (" b ", "d", 7, "x")]
    got = {r.user_id: (r.shows, r.clicks, r.rate) for r in eng.user_click_rate(_actions(spark, rows)).collect()}
    assert got == {"a": (1, 2, 2.0), "b": (0, 1, 0.0)}


def test_dau_summary_edges(spark):
    one = spark.createDataFrame([(dt.date(2024, 3, 1), 5)], "day date, dau bigint")
    assert eng.dau_summary(one).first().asDict() == {"n_days": 1, "mean_dau": 5.0, "var_dau": 0.0}
    none = spark.createDataFrame([], "day date, dau bigint")
    assert eng.dau_summary(none).first().asDict() == {"n_days": 0, "mean_dau": None, "var_dau": None}


def test_column_summary_and_constant_correlation(spark):
    df = spark.createDataFrame([(0, 1), (2, 1), (4, 1)], "x int, c int")
    s = {r.column: (r.mean, r.variance, r.n_nonzero) for r in column_summary(df, ["x", "c"]).collect()}
    assert s == {"x": (2.0, 4.0, 2), "c": (1.0, 0.0, 3)}
    corr = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["x", "c"]).collect()}
    assert corr[("x", "x")] == pytest.approx(1.0) and corr[("x", "c")] is None and corr[("c", "c")] is None


def test_keyword_tags_and_article_fields(spark):
    df = spark.createDataFrame([("x:0.5 x:0.2  y:0.1 :3 z",)], "k string")
    assert df.select(keyword_tags("k")).first()[0] == ["x", "y", "z"]
    arts = spark.createDataFrame([("d1", "tech", "wire", ""), ("d2", "tech", "wire", "a:1"), (" ", "c", "s", "k:1")],
                                 SCHEMAS["articles"])
    four = parse_articles(arts, 4)
    three = parse_articles(arts, 3)
    assert [r.doc_id for r in four.rows.collect()] == ["d2"] and four.quarantine.count() == 2
    assert sorted(r.doc_id for r in three.rows.collect()) == ["d1", "d2"]


def test_tagged_words(spark):
    df = spark.createDataFrame([("read/v a/n fast/d news/nz going/vd x/y/n no_tag",)], "t string")
    assert df.select(tagged_words("t")).first()[0] == ["read", "news", "x/y"]


def test_time_slots(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 4, 5, 8, 29, 59),), (dt.datetime(2024, 4, 7, 8, 30),)],
                               "ts timestamp_ntz")
    got = [tuple(r) for r in df.select(weekday_flag("ts"), half_hour_slot("ts")).collect()]
    assert got == [(1, "0800"), (0, "0830")]


def test_dominant_cell_ties_and_dictionary(spark):
    visits = spark.createDataFrame(
        [("u", 1, "0800", 10, 2), ("u", 1, "0800", 9, 2), ("u", 1, "0830", 10, 1)],
        "user_id string, work_flag int, slot string, cell_id bigint, n bigint")
    dom = mob.dominant_cell(visits)
    assert sorted((r.slot, r.cell_id) for r in dom.collect()) == [("0800", 9), ("0830", 10)]
    codes = {r.cell_id: r.code for r in mob.cell_dictionary(dom).collect()}
    assert codes == {9: 1, 10: 2}
    assert mob.trajectories(dom).first().trajectory == "0800:9;0830:10"


def test_congestion_rounding_and_order(spark):
    rows = spark.createDataFrame([("l", 1, 10.0, 1), ("l", 1, 10.0, 2), ("l", 0, 2.0, 3), ("l", 1, 2.0, 1),
                                  ("l", 1, 2.0, None)], SCHEMAS["road_congestion"])
    slots = mob.congestion_slots(rows)
    assert {(r.hour, r.work_flag): r.level for r in slots.collect()} == {(10.0, 1): 2, (2.0, 0): 3, (2.0, 1): 1}
    assert mob.congestion_profile(slots).first().profile == "0:3;1:1;1:2"


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d")).first()[0] == pytest.approx(111.3195, abs=1e-4)


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.1, 0.0)], "score double, label double")
    r = roc_auc(df, "score", "label").first()
    assert (r.n_pos, r.n_neg) == (2, 2) and r.auc == pytest.approx(0.875)
    empty = roc_auc(df.filter("label = 1"), "score", "label").first()
    assert empty.auc is None


def test_rmse_skips_nan(spark):
    df = spark.createDataFrame([(3.0, 4.0), (4.0, 4.0), (5.0, float("nan"))], "rating double, prediction double")
    r = rating_rmse(df).first()
    assert r.n_scored == 2 and r.rmse == pytest.approx(math.sqrt(0.5))


def test_baskets_keep_first_occurrence(spark):
    df = spark.createDataFrame([("1", " 10, 20,,10 ,30"), ("2", None), ("3", " , ")], SCHEMAS["baskets"])
    assert [(r.basket_id, r.items) for r in parse_baskets(df).collect()] == [("1", ["10", "20", "30"])]


def test_dense_index_is_gapless(spark):
    keys = spark.range(0, 5000).select((F.col("id") * 7 % 1013).cast("string").alias("k"))
    idx = dense_index(keys, ["k"], "i", start=1, num_partitions=7).orderBy("k").collect()
    assert [r.i for r in idx] == list(range(1, len(idx) + 1))
    assert [r.k for r in idx] == sorted(r.k for r in idx)


def test_sales_encoding_example(spark):
    row = [(1, "Casual", "Low", 4.5, "M", "Automn", "v-neck", "short", "natural", "cotton", "null", "null",
            "solid", 1, 120)]
    df = spark.createDataFrame(row, SCHEMAS["dress_attributes"])
    enc = rg.encode(rg.clean_attributes(df)).first()
    assert enc.label == pytest.approx(4.7875, abs=1e-4)
    assert list(enc.f_index) == [2, 16, 18, 21, 24] and list(enc.f_value) == [1.0, 1.0, 4.5, 1.0, 1.0]


def test_sales_encoding_rejects_unknown_levels(spark):
    row = [(1, "gothic", "Low", 4.5, "M", "Autumn", "", "", "", "", "", "", "", 1, 120)]
    df = spark.createDataFrame(row, SCHEMAS["dress_attributes"])
    with pytest.raises(Exception):
        rg.encode(rg.clean_attributes(df)).collect()


def test_next_in_order_across_partitions(spark):
    from strata.functions.numbering import next_in_order

    # one hot group spread over several range partitions, plus a small one
    rows = [("hot", i % 97, float(i)) for i in range(500)] + [("cold", 1, 1.0), ("cold", 1, 1.0)]
    df = spark.createDataFrame(rows, "g string, t int, v double")
    got = next_in_order(df, ["g"], ["t", "v"], ["v"], num_partitions=6).toPandas()
    pdf = df.toPandas().sort_values(["g", "t", "v"])
    pdf["next_v"] = pdf.groupby("g")["v"].shift(-1)
    want = sorted(map(tuple, pdf[["g", "t", "v", "next_v"]].astype(str).to_numpy()))
    assert sorted(map(tuple, got[["g", "t", "v", "next_v"]].astype(str).to_numpy())) == want


def test_expand_counts_in_chunks(spark):
    from strata.functions.numbering import expand_counts

    df = spark.createDataFrame([("a", 10), ("b", 3), ("c", 0), ("d", 1)], "k string, n bigint")
    got = sorted(r.k for r in expand_counts(df, "n", chunk=3).collect())
    assert got == ["a"] * 10 + ["b"] * 3 + ["d"]
