"""Rating models: splits, top-k against brute-force dot products, annotation and baselines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import recommend as rc
from strata.plans import movies
from strata.sources import read_table


def test_splits_are_partition_independent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    parts = [("train", 0.6), ("validation", 0.2), ("test", 0.2)]
    a = rc.split_ratings(read_table(spark, root, "ratings", row_key=True), parts, 42)
    b = rc.split_ratings(read_table(spark, root, "ratings", row_key=True).repartition(7), parts, 42)
    key = ["_row_key", "split"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    shares = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    total = sum(shares.values())
    assert total == read_table(spark, root, "ratings").count()
    for name, weight in parts:
        assert abs(shares[name] / total - weight) < 0.03


@pytest.mark.parametrize("block", [7, 4096])
def test_top_k_equals_brute_force(spark, block):
    rng = np.random.default_rng(5)
    items = (rng.normal(size=(60, 3)) * rng.exponential(size=(60, 1))).round(1).astype(np.float32)
    items[10:14] = items[9]  # equal movies tie
    people = rng.normal(size=(30, 3)).round(1).astype(np.float32)
    people[3] = 0
    schema = "id int, features array<float>"
    factors = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], schema) for table in (people, items)]
    chosen = spark.createDataFrame([(i,) for i in (*range(0, 30, 3), 4, 4, 99)], "u int")
    got = rc.top_k(*factors, chosen, k=5, block=block).orderBy("u", "rank").collect()
    expected = []
    for u in sorted({*range(0, 30, 3), 4}):
        scores = (items.astype(float) * people[u].astype(float)).sum(axis=1)
        expected += [(u, int(i), scores[i], r + 1) for r, i in enumerate(np.lexsort((np.arange(60), -scores))[:5])]
    assert [(r["u"], r["i"], r["rank"]) for r in got] == [(u, i, r) for u, i, _, r in expected]
    assert [r["score"] for r in got] == pytest.approx([s for _, _, s, _ in expected])


def test_only_the_given_users_get_recommendations_from_the_saved_model(spark, small_root):
    model = movies.save_factor_model(spark, small_root)
    known = sorted(r[0] for r in read_table(spark, small_root, "ratings").select("user_id").distinct().collect())
    chosen = spark.createDataFrame([(known[0],), (known[-1],), (-5,)], "user_id long")
    rows = movies.recommend(spark.newSession(), model, chosen, 10).collect()
    assert sorted((r["user_id"], r["rank"]) for r in rows) == [(u, r) for u in (known[0], known[-1]) for r in range(1, 11)]


def test_future_ratings_are_predicted_from_earlier_ones_only(spark, small_root, tmp_path):
    table = read_table(spark, small_root, "timed_ratings")
    rows = movies.als_future_ratings(spark, small_root).toPandas()
    every = table.toPandas()
    times = np.sort(every["rated_at"].to_numpy())
    cut = times[-(-8 * len(times) // 10) - 1]
    train, test = every[every["rated_at"] <= cut], every[every["rated_at"] > cut]
    columns = ["user_id", "movie_id", "rating", "rated_at"]
    assert sorted(map(tuple, rows[columns].to_numpy())) == sorted(map(tuple, test[columns].to_numpy()))
    assert (rows["known_user"] == rows["user_id"].isin(train["user_id"])).all()
    assert (rows["known_movie"] == rows["movie_id"].isin(train["movie_id"])).all()
    assert (rows["prediction"].notna() == (rows["known_user"] & rows["known_movie"])).all() and rows["prediction"].notna().any()
    assert rows["baseline"].to_numpy() == pytest.approx(train["rating"].astype(float).mean())
    assert (rows.groupby(["user_id", "movie_id"])["prediction"].nunique() <= 1).all()
    # Other test ratings leave every prediction as it is.
    later = F.col("rated_at") > F.lit(cut.astype("datetime64[us]").item())
    table.withColumn("rating", F.when(later, F.lit(1.0)).otherwise(F.col("rating")).cast("float")).write.parquet(f"{tmp_path}/timed_ratings.parquet")
    again = movies.als_future_ratings(spark, str(tmp_path)).toPandas()
    key = ["user_id", "movie_id", "rated_at"]
    assert again.sort_values(key)["prediction"].to_numpy() == pytest.approx(rows.sort_values(key)["prediction"].to_numpy(), rel=1e-3, nan_ok=True)


def test_time_cut_keeps_equal_times_together(spark):
    rows = spark.createDataFrame([(t,) for t in [1] * 5 + [2] * 2 + [3] * 2 + [9]], "t int")
    assert [rc.time_cut(rows, "t", tenths) for tenths in (5, 6, 7, 8, 9, 10)] == [1, 2, 2, 3, 3, 9]
    assert rc.time_cut(rows.limit(0), "t", 8) is None


def test_annotation_flags_seen_without_removing(spark):
    # made-up recommendations and ratings
    recs = spark.createDataFrame([(1, 10, 0.9, 1), (1, 11, 0.8, 2), (2, 10, 0.7, 1)],
                                 "user_id bigint, movie_id bigint, score double, rank int")
    titles = spark.createDataFrame([(10, "Ten_1999")], "movie_id bigint, title string")
    ratings = spark.createDataFrame([(1, 10, 4.0), (1, 10, 5.0)], "user_id bigint, movie_id bigint, rating float")
    got = sorted((r.user_id, r.movie_id, r.title, r.seen) for r in rc.annotate(recs, titles, ratings).collect())
    assert got == [(1, 10, "Ten_1999", True), (1, 11, None, False), (2, 10, "Ten_1999", False)]


def test_mean_baseline(spark):
    # made-up ratings: four values repeated seven times, mean 4.25, in-sample RMSE sqrt(6.6875)
    rows = [(1, 1, 5.0), (2, 1, 5.0), (3, 2, 7.0), (4, 2, 0.0)] * 7
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float")
    r = rc.mean_baseline(df, df).first()
    assert r.mean_rating == pytest.approx(4.25) and r.rmse == pytest.approx(2.5860, abs=1e-3)
    assert r.n_test == 28


def test_grid_search_marks_one_best(spark, small_root):
    grid = movies.als_grid_search(spark, small_root)
    rows = grid.collect()
    assert len(rows) == 36 and sum(r.is_best for r in rows) == 1
    best = next(r for r in rows if r.is_best)
    scored = [r.validation_rmse for r in rows if r.validation_rmse is not None]
    assert best.validation_rmse == min(scored) and best.test_rmse is not None
    assert grid.filter(F.col("is_best")).count() == 1


def test_coverage_counts_ratings_with_trained_user_and_movie(spark, small_root):
    # made-up ratings: user 2 and movie 12 are not in the train part
    rows = [(1, 10, "train"), (3, 11, "train"), (1, 11, "test"), (1, 11, "test"), (2, 10, "test"), (1, 12, "validation")]
    parts = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, split string")
    got = {r.split: (r.n_ratings, r.n_scored, r.coverage) for r in rc.split_coverage(parts).collect()}
    assert got == {"train": (2, 2, 1.0), "test": (3, 2, pytest.approx(2 / 3)), "validation": (1, 0, 0.0)}
    whole = {r.split: r for r in movies.als_user_coverage(spark, small_root).collect()}
    assert sum(r.n_ratings for r in whole.values()) == read_table(spark, small_root, "ratings").count()
    assert whole["train"].coverage == 1.0


def test_item_blocks_leave_the_model_as_it_is_and_rows_are_scored_in_place(spark):
    # made-up ratings
    rows = [(u, i, float((u * 7 + i * 3) % 5)) for u in range(40) for i in range(15) if (u * i) % 3 != 1]
    train = spark.createDataFrame(rows, "u int, i int, rating float")
    test = spark.createDataFrame([(1, 3, 2.0), (1, 99, 2.0), (77, 3, 1.0), (5, 14, 0.0)], "u int, i int, rating float")
    many, few = (rc.als_estimator(4, 5, 0.1, item_blocks=blocks).fit(train) for blocks in (10, 3))
    expected = {(r.u, r.i): r.prediction for r in rc.predict(many, test).collect()}
    got = {(r.u, r.i): r.prediction for r in rc.predict_in_place(few, test).collect()}
    assert got == pytest.approx(expected, rel=1e-3, nan_ok=True) and sum(p != p for p in got.values()) == 2
