"""Token classifiers: saved models score alone, and the pairwise machines are exact."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from strata.operators import token_models as tm
from strata.plans import apps
from strata.sources import read_table

PAIR_ROWS = "a int, row long, sign int, tokens array<string>"


def examples(n, seed):
    """Made-up texts of two overlapping vocabularies."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        sign = rng.choice([-1, 1])
        rows.append((1, i, sign, [f"t{int(rng.gauss(4 * sign, 6))}" for _ in range(rng.randint(1, 12))]))
    return rows


def objective(weights, rows, reg):
    losses = [max(0.0, 1 - y * sum(weights.get(t, 0.0) for t in tokens)) for _, _, y, tokens in rows]
    return np.mean(losses) + reg / 2 * sum(w * w for w in weights.values())


@pytest.mark.parametrize("block,tolerance", [(10_000, 1e-5), (100, 3e-3)])
def test_hinge_weights_cannot_be_improved(spark, monkeypatch, block, tolerance):
    monkeypatch.setattr(tm, "BLOCK_ROWS", block)
    rows, reg = examples(150, 1), 0.05
    fitted = tm.hinge_weights(spark.createDataFrame(rows, PAIR_ROWS), ["a"], reg, tolerance)
    weights = {r["token"]: r["weight"] for r in fitted.collect()}
    best = objective(weights, rows, reg)
    rng = np.random.default_rng(0)
    for scale in (1e-1, 1e-2):
        for _ in range(100):  # the objective is convex: if no step near the optimum helps, none does
            assert objective({t: w + scale * rng.normal() for t, w in weights.items()}, rows, reg) > best - tolerance
    assert best < objective({}, rows, reg) - 0.1


def test_hinge_weights_are_the_same_however_rows_are_packed(spark, monkeypatch):
    """A machine spread over many blocks reaches the same optimum in as many steps as one that is not."""
    rows, found = spark.createDataFrame(examples(150, 2), PAIR_ROWS), []
    for block in (10_000, 10):
        monkeypatch.setattr(tm, "BLOCK_ROWS", block)
        found.append({r["token"]: r["weight"] for r in tm.hinge_weights(rows, ["a"], 0.05, 1e-7).collect()})
    assert all(abs(found[0].get(t, 0.0) - found[1].get(t, 0.0)) < 4e-3 for t in {*found[0], *found[1]})


def test_votes_come_from_the_saved_machines_alone(spark, tmp_path):
    spark.createDataFrame([(0,), (2,), (5,)], "label int").write.parquet(f"{tmp_path}/m/labels")
    machines = [("x", 1.0, 0, 2), ("x", -1.0, 0, 5), ("x", 2.0, 2, 5), ("y", -3.0, 0, 2)]
    spark.createDataFrame(machines, "token string, weight double, class_a int, class_b int").write.partitionBy(
        "class_a", "class_b").parquet(f"{tmp_path}/m/machines")
    rows = spark.createDataFrame([(1, ["x"]), (2, ["y", "x"]), (3, ["new"]), (4, ["x", "x", "y"])], "id int, tokens array<string>")
    # 1: votes 2, 0, 5, a tie; 2 and 4: 0, 0, 5; 3: no score, so always the first class
    assert {r["id"]: r["prediction"] for r in tm.vote(spark, f"{tmp_path}/m", rows, ["id"]).collect()} == {1: 0, 2: 0, 3: 0, 4: 0}
    spark.createDataFrame([(7,)], "label int").write.parquet(f"{tmp_path}/single/labels")
    assert {r["prediction"] for r in tm.vote(spark, f"{tmp_path}/single", rows, ["id"]).collect()} == {7}


def test_category_votes_equal_separate_exact_fits(spark, small_root):
    preds = apps.category_vote(spark, small_root).toPandas()
    catalog = read_table(spark, small_root, "app_catalog").toPandas()
    tokens = {(p, c): Counter(t for t in d.split(",") if t) for p, c, d in zip(catalog["package"], catalog["category"], catalog["description"])}
    rows = [(tokens[p, apps.ml.APP_CLASSES[label]], label, split, got) for p, label, split, got in preds.itertuples(index=False)]
    names = {t: i for i, t in enumerate(sorted({t for counts, *_ in rows for t in counts}))}
    x = np.zeros((len(rows), len(names)))
    for i, (counts, *_) in enumerate(rows):
        for t, n in counts.items():
            x[i, names[t]] = n
    label, train = np.array([r[1] for r in rows]), np.array([r[2] == "train" for r in rows])
    labels = sorted(set(label[train]))
    votes = np.zeros((len(rows), len(labels)))
    for a, b in combinations(labels, 2):
        own = train & np.isin(label, (a, b))
        y = np.where(label[own] == b, 1.0, -1.0)
        kernel = (x[own] * y[:, None]) @ (x[own] * y[:, None]).T / (0.01 * own.sum())
        alpha = np.zeros(len(y))
        for _ in range(2000):
            for i in range(len(y)):
                alpha[i] = np.clip(alpha[i] + (1 - kernel[i] @ alpha) / kernel[i, i], 0, 1)
        w = (alpha * y) @ x[own] / (0.01 * own.sum())
        for side, wins in ((a, x @ w <= 0), (b, x @ w > 0)):
            votes[:, labels.index(side)] += wins
    expected = np.array(labels)[votes.argmax(axis=1)]
    assert (expected != [r[3] for r in rows]).sum() <= 1


def test_saved_category_model_scores_alone(spark, small_root):
    model = apps.save_category_model(spark, small_root)
    again = apps.score_with_saved_model(spark.newSession(), small_root, model)
    expected = apps.saved_model_scoring(spark, small_root)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, expected.collect())) and again.count() > 0
