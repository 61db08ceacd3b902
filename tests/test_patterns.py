"""Rule mining and saved rules against brute force on small made-up baskets."""

import random
from itertools import combinations

import pytest

from strata.operators import patterns as pt
from strata.plans import movies


@pytest.fixture
def root(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for i in range(450):
        items = {str(k) for k in range(8) if rng.random() < 0.12 + 0.04 * k} | ({"3", "7"} if rng.random() < 0.4 else set())
        rows.append((f"b{i % 430}", ", ".join([*sorted(items), "", *sorted(items)[:1]])))
    rows += [("odd", None), ("odd", " , "), ("odd", "new,7"), ("odd", "é")]
    spark.createDataFrame(rows, "basket_id string, items string").write.parquet(f"{tmp_path}/baskets.parquet")
    return str(tmp_path), [(b, s) for b, text in rows if (s := frozenset(x.strip() for x in (text or "").split(",") if x.strip()))]


def frequencies(baskets):
    """How many baskets hold each set of up to nine items."""
    found = {}
    for _, items in baskets:
        for size in range(1, len(items) + 1):
            for part in combinations(sorted(items), size):
                found[part] = found.get(part, 0) + 1
    return found


def test_itemsets_rules_and_sweep(spark, root):
    path, baskets = root
    n, need = len(baskets), 3
    assert pt.min_count("0.005", n) == need
    freq = {s: f for s, f in frequencies(baskets).items() if f >= need}
    assert {tuple(r["items"]): r["freq"] for r in movies.frequent_itemsets(spark, path).collect()} == freq
    rules = {(tuple(x for x in s if x != y), y): f for s, f in freq.items() if len(s) > 1 for y in s}
    strong = {k: (f / freq[k[0]], f / n, f / freq[k[0]] / (freq[k[1],] / n)) for k, f in rules.items() if f / freq[k[0]] >= 0.1}
    got = {(tuple(r["antecedent"]), r["consequent"]): r for r in movies.association_rules(spark, path).collect()}
    assert got.keys() == strong.keys()
    assert all((got[k]["confidence"], got[k]["support"], got[k]["lift"]) == pytest.approx(v) for k, v in strong.items())
    cells = movies.rule_threshold_sweep(spark, path).collect()
    assert len(cells) == 80
    for c in cells:
        least = pt.min_count(f"{c['min_support']:.3f}", n)
        assert c["n_rules"] == sum(f >= least and f * 100 >= round(c["min_confidence"] * 100) * freq[x] for (x, _), f in rules.items())


def test_suggestions_come_from_the_saved_rules_alone(spark, root):
    path, baskets = root
    freq = frequencies(baskets)
    rules = {(x, y): freq[tuple(sorted((x, y)))] / freq[x,] for s in freq if len(s) == 2 for x, y in (s, s[::-1])
             if freq[s] >= 3 and freq[tuple(sorted((x, y)))] / freq[x,] >= 0.2}
    expected = []
    for name, items in baskets:
        best = {}
        for (x, y), c in rules.items():
            if x in items and y not in items:
                best[y] = max(best.get(y, 0), c)
        expected.append((name, sorted(best.items(), key=lambda p: (-p[1], p[0]))))
    saved = movies.save_pair_rules(spark, path)
    rows = movies.suggest_from_saved_rules(spark.newSession(), path, saved).collect()
    assert sorted((r["basket_id"], [tuple(s) for s in r["suggestions"]]) for r in rows) == sorted(expected)
    assert any(found for _, found in expected) and any(not found for _, found in expected)


def test_small_tables_use_a_minimum_count_of_three(spark):
    assert pt.min_set_count("0.005", 150) == 3 and pt.min_set_count("0.05", 150) == 8 and pt.min_set_count("0.005", 401) == 3
    assert pt.min_set_count("0.001", 401) == 1


def test_baskets_that_agree_in_frequent_items_are_mined_as_one(spark):
    rows = [(["a", "b", f"rare{i}"],) for i in range(50)] + [(["b", "a"],), (["a"],), (["c", "b", "a"],), ([None, "c", "b"],)]
    baskets = spark.createDataFrame(rows, "items array<string>").repartition(7)
    parts = pt.frequent_parts(baskets, ["b", "a", "c"]).collect()
    assert sorted((r["rest"], r["n"]) for r in parts) == [([0, 1], 51), ([0, 1, 2], 1), ([0, 2], 1)]
    found = {tuple(r["items"]): r["freq"] for r in pt.frequent_itemsets(baskets, 2).collect() if r["items"] != [None]}
    assert found == {("a",): 53, ("b",): 53, ("c",): 2, ("a", "b"): 52, ("b", "c"): 2}
