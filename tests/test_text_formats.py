"""Round trips: render a table in its text layout, read it back, compare with the table.

Rows with nulls or with the separator inside a value cannot be written in
these layouts and are left out of the rendered text.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from strata.sources import read_table
from strata.sources import text_formats as tf
from strata.sources.sinks import read_libsvm, write_libsvm
from tests.oracle import normalised


def _render(df, cols, sep, prefix_sep=None):
    parts = [F.col(c).cast("string") for c in cols]
    if prefix_sep:
        return F.concat(parts[0], F.lit(prefix_sep), F.concat_ws(sep, *parts[1:]))
    return F.concat_ws(sep, *parts)


CASES = [
    ("checkins", tf.read_checkins_text, ["user_id", "checkin_time", "lat", "lon", "location_id"], "\t", None),
    ("actions", tf.read_actions_text, ["user_id", "doc_id", "action", "action_time", "ip"], "~", None),
    ("articles", tf.read_articles_text, ["doc_id", "channel", "source", "keywords"], "~", None),
    ("road_congestion", tf.read_congestion_text, ["link_id", "work_flag", "hour", "level"], ";", None),
    ("cell_pings", tf.read_cell_pings_text, ["ping_time", "cell_id", "user_id"], ",", None),
    ("ratings", tf.read_ratings_text, ["user_id", "movie_id", "rating"], ",", None),
    ("baskets", tf.read_baskets_text, ["basket_id", "items"], " ", None),
    ("movie_titles", tf.read_titles_text, ["movie_id", "title", "year"], ",", None),
    ("app_catalog", tf.read_app_catalog_text, ["package", "app_name", "category", "keywords", "description"], "~",
     None),
    ("dress_attributes", tf.read_sales_text, ["dress_id"] + tf.SALES_FIELDS, " ", "~"),
]


@pytest.mark.parametrize("name,reader,cols,sep,prefix", CASES, ids=[c[0] for c in CASES])
def test_text_round_trip(spark, small_root, name, reader, cols, sep, prefix):
    table = read_table(spark, small_root, name).dropna(subset=cols)
    for c in cols:
        table = table.filter(~F.col(c).cast("string").contains(sep) | F.lit(c == cols[-1] and sep != " "))
        if prefix:
            table = table.filter(~F.col(c).cast("string").contains(prefix))
        if name == "baskets":
            table = table.filter(~F.col(c).contains("\t"))
    path = tempfile.mkdtemp(prefix=f"text-{name}-") + "/data"
    table.select(_render(table, cols, sep, prefix).alias("value")).write.text(path)
    back = reader(spark, path).select(*cols)
    assert normalised(back.collect()) == normalised(table.select(*cols).collect())
    assert table.count() > 0


def test_ratings_text_fails_on_short_line(spark):
    path = tempfile.mkdtemp(prefix="text-bad-") + "/data"
    spark.createDataFrame([("1,2,3",), ("4,5",)], "value string").coalesce(1).write.text(path)
    ratings = tf.read_ratings_text(spark, path)
    for read in (ratings.collect, ratings.count, ratings.select("movie_id").collect):
        with pytest.raises(Exception, match="without three fields"):
            read()


def test_libsvm_round_trip(spark):
    rows = spark.createDataFrame([(1.0, [0, 4], [2.0, 1.0]), (0.0, [2], [3.0])],
                                 "label double, idx array<int>, val array<double>")
    path = tempfile.mkdtemp(prefix="libsvm-") + "/data"
    write_libsvm(rows, path, "label", "idx", "val")
    back = read_libsvm(spark, path, num_features=6).collect()
    got = sorted((r.label, list(r.features.indices), list(r.features.values)) for r in back)
    assert got == [(0.0, [2], [3.0]), (1.0, [0, 4], [2.0, 1.0])]
