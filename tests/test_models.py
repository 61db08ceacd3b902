"""Iterative and model-based jobs, checked against brute force or closed forms in NumPy."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators import regression as rg
from strata.operators import vectors as vx
from strata.operators.density import dbscan
from strata.plans import apps, checkins, credit, digits, dress
from strata.sources import parse_checkins, parse_digit_bitmaps, read_table


def _haversine(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (a[1], a[0], b[1], b[0]))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6378.137 * math.asin(min(1.0, math.sqrt(h)))


def brute_dbscan(points, eps, min_points, metric):
    """Brute-force DBSCAN over a list of (lon, lat) points of one key; returns (cluster, role) per point."""
    n = len(points)

    def dist(i, j):
        if metric == "euclidean":
            return math.hypot(points[i][0] - points[j][0], points[i][1] - points[j][1])
        return _haversine(points[i], points[j])

    nb = [[j for j in range(n) if dist(i, j) <= eps] for i in range(n)]
    core = [len(nb[i]) >= min_points for i in range(n)]
    comp = [-1] * n
    comps = []
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack, members = [i], []
            comp[i] = len(comps)
            while stack:
                k = stack.pop()
                members.append(k)
                for j in nb[k]:
                    if core[j] and comp[j] < 0:
                        comp[j] = comp[i]
                        stack.append(j)
            comps.append(min(points[m] for m in members))
    order = sorted(range(len(comps)), key=lambda c: comps[c])
    number = {c: r + 1 for r, c in enumerate(order)}
    out = []
    for i in range(n):
        if core[i]:
            out.append((number[comp[i]], "core"))
        else:
            adj = [number[comp[j]] for j in nb[i] if core[j]]
            out.append((min(adj), "border") if adj else (None, "noise"))
    return out


@pytest.mark.parametrize("metric,eps", [("euclidean", 0.01), ("haversine", 1.0)])
def test_dbscan_matches_brute_force(spark, small_root, metric, eps):
    points = parse_checkins(read_table(spark, small_root, "checkins")).rows.select("user_id", "ts", "lat", "lon")
    got = dbscan(points, ["user_id"], eps=eps, min_points=5, metric=metric).toPandas()
    expected = {}
    for user, grp in got.groupby("user_id"):
        pts = list(zip(grp["lon"], grp["lat"]))
        for (lon, lat), res in zip(pts, brute_dbscan(pts, eps, 5, metric)):
            expected[(user, lon, lat)] = res
    for row in got.itertuples():
        cluster = None if pd.isna(row.cluster) else int(row.cluster)
        assert (cluster, row.role) == expected[(row.user_id, row.lon, row.lat)]
    assert got["role"].eq("core").any()


def test_dbscan_identical_points(spark):
    # made-up points: five identical ones form a cluster, a distant one is noise
    rows = [("u", 1.0, 1.0)] * 5 + [("u", 5.0, 5.0)]
    df = spark.createDataFrame(rows, "user_id string, lon double, lat double")
    got = sorted((r.lon, r.cluster, r.role) for r in dbscan(df, ["user_id"]).collect())
    assert got == [(1.0, 1, "core")] * 5 + [(5.0, None, "noise")]


def test_dbscan_chain_spans_many_label_rounds(spark):
    # a long chain of core points must end up as one cluster
    rows = [("u", i * 0.005, 0.0) for i in range(200) for _ in range(3)] + [("v", 1.0, 1.0)] * 5
    df = spark.createDataFrame(rows, "user_id string, lon double, lat double")
    got = dbscan(df, ["user_id"], eps=0.0051, min_points=5)
    assert {(r.user_id, r.cluster) for r in got.collect()} == {("u", 1), ("v", 1)}


def test_naive_bayes_matches_closed_form(spark, small_root):
    preds = apps.category_naive_bayes(spark, small_root).toPandas()
    cat = read_table(spark, small_root, "app_catalog").toPandas()
    tokens = cat["description"].fillna("").map(lambda s: [t for t in s.split(",") if t != ""])
    vocab = sorted({t for ts in tokens for t in ts})
    label = cat["category"].map(lambda c: apps.ml.APP_CLASSES.index(c) if c in apps.ml.APP_CLASSES else -1)
    # the job's own split decides the training rows; recover it per package and label
    split = {(p, lab): s for p, lab, s in zip(preds["package"], preds["label"], preds["split"])}
    train = [(ts, lab) for ts, lab, p in zip(tokens, label, cat["package"])
             if lab >= 0 and ts and split.get((p, lab)) == "train"]
    classes = sorted({lab for _, lab in train})
    n, c_count = len(train), len(classes)
    counts = {c: defaultdict(int) for c in classes}
    totals = defaultdict(int)
    prior = {c: 0 for c in classes}
    for ts, lab in train:
        prior[lab] += 1
        for t in ts:
            counts[lab][t] += 1
            totals[lab] += 1

    def predict(ts):
        scores = []
        for c in classes:
            s = math.log((prior[c] + 1) / (n + c_count))
            s += sum(math.log((counts[c][t] + 1) / (totals[c] + len(vocab))) for t in ts)
            scores.append((-s, c))
        return min(scores)[1]

    by_package = {(p, lab): predict(ts) for ts, lab, p in zip(tokens, label, cat["package"]) if lab >= 0 and ts}
    agree = sum(by_package[(p, lab)] == pr for p, lab, pr in zip(preds["package"], preds["label"],
                                                                  preds["prediction"]))
    assert agree == len(preds)


def test_credit_model_gradient_vanishes(spark, small_root):
    scored = credit.model(spark, small_root).toPandas()
    raw = read_table(spark, small_root, "credit_applicants").toPandas()
    train = scored[scored["split"] == "train"]
    x = raw.set_index("applicant_id").loc[train["applicant_id"], apps.ml.CREDIT_FEATURES].to_numpy()
    resid = train["probability"].to_numpy() - train["label"].to_numpy()
    grad = np.concatenate([[resid.mean()], (x * resid[:, None]).mean(axis=0)])
    assert np.abs(grad).max() < 1e-4


def test_pca_matches_numpy(spark, small_root):
    got = digits.pca(spark, small_root).orderBy("sample_id").toPandas()
    rows = parse_digit_bitmaps(read_table(spark, small_root, "digit_bitmaps")).rows \
        .filter(F.col("label").between(0, 2)).orderBy("sample_id").toPandas()
    x = np.array(rows["features"].tolist())
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    for j in range(3):
        if top[vx.largest_entry(top[:, j]), j] < 0:
            top[:, j] *= -1
    proj = x @ top
    assert np.allclose(got[["pc1", "pc2", "pc3"]].to_numpy(), proj, atol=1e-6)


def test_kmeans_is_a_fixed_point(spark, small_root):
    got = digits.kmeans(spark, small_root).toPandas().sort_values("sample_id")
    rows = parse_digit_bitmaps(read_table(spark, small_root, "digit_bitmaps")).rows
    scaled = vx.min_max_scale(rows, "features", 64).orderBy("sample_id").toPandas()
    x = np.array(scaled["scaled"].tolist())
    labels = got["cluster"].to_numpy()
    centres = np.array([x[labels == k].mean(axis=0) for k in range(3)])
    assert all((labels == k).any() for k in range(3))
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9).all()


def test_ridge_matches_dense_solution(spark, small_root):
    coef = {r.term: r.coefficient for r in dress.ridge(spark, small_root).collect()}
    enc = rg.encode(rg.clean_attributes(read_table(spark, small_root, "dress_attributes"))).toPandas()
    x = np.zeros((len(enc), 28))
    for r, (idx, val) in enumerate(zip(enc["f_index"], enc["f_value"])):
        for i, v in zip(idx, val):
            x[r, i - 1] += v
    y = enc["label"].to_numpy()
    cov = np.cov(x, rowvar=False, bias=True)
    cxy = ((x - x.mean(0)) * (y - y.mean())[:, None]).mean(0)
    live = np.diag(cov) > 1e-12
    a = cov[np.ix_(live, live)] + (10 / y.std()) * np.diag(np.diag(cov)[live])
    w = np.zeros(28)
    w[live] = np.linalg.solve(a, cxy[live])
    assert np.allclose([coef[str(i + 1)] for i in range(28)], w, atol=1e-8)
    assert coef["intercept"] == pytest.approx(y.mean() - w @ x.mean(0), abs=1e-8)


def test_step_distances_skip_last(spark, small_root):
    steps = checkins.step_distances(spark, small_root)
    profile = checkins.activity_profile(spark, small_root)
    assert steps.count() == profile.agg(F.sum(F.col("n_checkins") - 1)).first()[0]


def test_joint_svm_matches_separate_fits(spark, small_root):
    """The block-separable joint fit gives each pair the AUC of its own separate fit."""
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.functions import vector_to_array

    from strata.functions.splits import ROW_KEY, assign_split, hash_unit
    from strata.operators import learning
    from strata.operators.evaluation import roc_auc

    rows, vocab_size = apps._labelled_rows(spark, small_root)
    pairs = learning.class_pair_rows(rows.filter(F.col("label") >= 0), ["package", ROW_KEY]).checkpoint(eager=True)
    joint = {(r.class_a, r.class_b): r.auc for r in learning.pairwise_svm(pairs, vocab_size, seed=11).collect()}
    split = assign_split(hash_unit(F.col(ROW_KEY), F.col("class_a"), F.col("class_b"), seed=11),
                         [("train", 0.7), ("test", 0.3)])
    tokens, vec = learning.index_vectors(F.col("term_index"), F.col("term_count"), vocab_size, "_tok", "features")
    data = vec.transform(pairs.select("*", tokens.alias("_tok"), split.alias("split"))) \
        .withColumn("_y", F.col("binary_label").cast("double"))
    checked = 0
    for (a, b), auc in sorted(joint.items())[:3]:
        part = data.filter((F.col("class_a") == a) & (F.col("class_b") == b))
        model = LinearSVC(featuresCol="features", labelCol="_y", fitIntercept=False, standardization=False,
                          regParam=0.01, maxIter=200).fit(part.filter(F.col("split") == "train"))
        scored = model.transform(part.filter(F.col("split") == "test")).select(
            "_y", vector_to_array("rawPrediction")[1].alias("margin"))
        own = roc_auc(scored, "margin", "_y").first().auc
        if auc is not None and own is not None:
            assert own == pytest.approx(auc, abs=0.02)
            checked += 1
    assert checked > 0


def test_click_model_scores_are_the_penalised_optimum(spark, small_root):
    """At the optimum w = -(1 / (n reg)) sum (p - y) x, so the scores must reproduce themselves."""
    from strata.operators import learning

    reg = 0.01
    examples, _ = learning.click_examples(read_table(spark, small_root, "actions", row_key=True),
                                          read_table(spark, small_root, "articles"))
    examples = examples.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    n_features = examples.agg(F.max(F.array_max("tag_index"))).first()[0] + 1
    got = learning.click_model_scores(examples, n_features, reg=reg, keep=("_id", "tag_index")).toPandas()
    x = np.zeros((len(got), n_features))
    for r, idx in enumerate(got["tag_index"]):
        x[r, list(idx)] = 1.0
    train = (got["split"] == "train").to_numpy()
    resid = got["score"].to_numpy()[train] - got["label"].to_numpy()[train]
    w = -(x[train] * resid[:, None]).sum(axis=0) / (train.sum() * reg)
    again = 1.0 / (1.0 + np.exp(-(x @ w)))
    assert np.allclose(again, got["score"].to_numpy(), rtol=1e-3, atol=1e-6)


def test_click_model_converges_with_rare_tags(spark):
    """Made-up examples: a tag in one of 100,000 rows must not keep the fit from its optimum."""
    from strata.operators import learning

    rows = spark.range(400_000).select(
        F.col("id").cast("string").alias("user_id"), F.lit("d").alias("doc_id"), F.lit("train").alias("split"),
        F.pmod(F.xxhash64("id"), F.lit(3)).cast("int").alias("_d"), (F.floor(F.log2(F.col("id") + 1))).cast("int").alias("_t"),
        "id").select("user_id", "doc_id", "split", (F.col("_d") == 0).cast("int").alias("label"), F.sort_array(F.array_distinct(F.array(
            F.col("_t"), (20 + F.floor(F.sqrt(F.col("id")))).cast("int"), (700 + F.floor(F.pow(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(8000)) / 8000, F.lit(6)) * 3000)).cast("int")))).alias("tag_index"))
    got = learning.click_model_scores(rows, 3701, keep=("tag_index",)).groupBy("tag_index").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones"), F.first("score").alias("score")).toPandas()
    w = np.zeros(3701)
    for tags, n, ones, score in got.itertuples(index=False):
        w[list(tags)] += (ones - n * score) / (400_000 * 0.01)
    again = [1 / (1 + np.exp(-w[list(tags)].sum())) for tags in got["tag_index"]]
    assert np.allclose(again, got["score"], rtol=1e-3)


def test_click_model_auc_counts_pairs_of_test_scores(spark, tmp_path):
    from strata.plans import news
    from strata.sources.tables import SCHEMAS

    # made-up log: 40 articles with a common, a shared and a rare tag, one of them clicked more often
    articles = [(f"d{i}", "c", "s", f"all:1 t{i % 7}:2 rare{i}:1") for i in range(40)]
    actions = [(f"u{k % 50}", f"d{k * 7 % 40}", int(k * 7 % 40 % 7 == 3 or k % 5 == 0), None, None, None) for k in range(1500)]
    for name, rows in (("articles", articles), ("actions", actions)):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    scores = news.click_model(spark, str(tmp_path)).filter("split = 'test'").toPandas()
    pos, neg = (scores["score"][scores["label"] == label].to_numpy() for label in (1, 0))
    got = news.click_model_auc(spark, str(tmp_path)).first()
    wins = (pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2
    assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-3) and got["auc"] > 0.6


def test_saved_centres_keep_values_and_numbers(spark, tmp_path):
    centres = [[0.1, 1 / 3], [0.5, 0.0], [0.5, 0.25]]
    vx.save_centres(spark, centres, f"{tmp_path}/model")
    assert vx.load_centres(spark, f"{tmp_path}/model") == centres
