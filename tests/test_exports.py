"""Text imports: what loads, what is set aside, and that nothing is lost; all lines are made up."""

import pytest
from pyspark.sql import functions as F

from strata.plans.exports import import_exports
from strata.sources import read_table
from strata.sources.sinks import write_lines
from strata.sources.text_formats import EXPORT_LAYOUTS, export_schema

GOOD = {"checkins": ["u\t2024\t1.5\t-2e3\t p ", "\t\t0\t.5\t"], "actions": ['"a~b~1~x~', "~~-0~~~"[:-1]],
        "cell_pings": ["t,9000000000,u", "t,+1,"], "road_congestion": ["l;1;0.5;4"]}
BAD = {"checkins": ["u\t2024\t1.5\t\tp", "u\t2024\t1.5\t1", "u\t2024\t1.5\t1\tp\tq", "u\tt\tNaN\t1d\tp", ""],
       "actions": ["a~b~2147483648~x~", "a~b~1.0~x~", "a~b~ 1~x~"], "cell_pings": ["t,,u", "t,1"], "road_congestion": ["l;1;x;4", "l;1;0.5;4;"]}


def test_lines_load_or_are_set_aside_unchanged(spark, tmp_path):
    for layout in EXPORT_LAYOUTS:
        (tmp_path / layout).mkdir()
        (tmp_path / layout / "part.txt").write_text("".join(line + "\n" for line in GOOD[layout] * 2 + BAD[layout]))
    counts, out = import_exports(spark, str(tmp_path))
    assert {tuple(r) for r in counts.collect()} == {(k, 2 * len(GOOD[k]) + len(BAD[k]), 2 * len(GOOD[k]), len(BAD[k])) for k in GOOD}
    for layout in EXPORT_LAYOUTS:
        assert sorted(r[0] for r in spark.read.text(f"{out}/quarantine/{layout}").collect()) == sorted(BAD[layout])
        loaded = spark.read.parquet(f"{out}/loaded/{layout}")
        assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in export_schema(layout)]
    assert spark.read.parquet(f"{out}/loaded/checkins").filter("user_id = 'u'").first()[1:] == ("2024", 1.5, -2000.0, " p ")


@pytest.mark.parametrize("layout", EXPORT_LAYOUTS)
def test_exported_tables_come_back_equal(spark, odd_root, tmp_path, layout):
    columns, sep = EXPORT_LAYOUTS[layout]
    for name, (fields, mark) in EXPORT_LAYOUTS.items():
        write_lines(read_table(spark, odd_root, name), f"{tmp_path}/{name}", fields, mark)
    _, out = import_exports(spark, str(tmp_path))
    table = read_table(spark, odd_root, layout).select(columns)
    numbers = [f.name for f in export_schema(layout) if f.dataType.simpleString() != "string"]
    texts = [c for c in columns if c not in numbers]
    kept = table.dropna(subset=numbers).fillna("", subset=texts)
    kept = kept.filter(~F.concat_ws("", *texts).contains(sep) & ~F.concat_ws("", *texts).rlike("[\\r\\n]"))
    assert sorted(map(repr, spark.read.parquet(f"{out}/loaded/{layout}").collect())) == sorted(map(repr, kept.collect()))


def test_empty_exports_have_a_row_per_layout(spark, tmp_path):
    for layout in EXPORT_LAYOUTS:
        (tmp_path / layout).mkdir()
    assert {tuple(r) for r in import_exports(spark, str(tmp_path))[0].collect()} == {(k, 0, 0, 0) for k in EXPORT_LAYOUTS}
