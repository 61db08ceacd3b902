"""Ratings: reproducible splits, matrix factorisation, baselines and top-k lists.

``pyspark.ml``'s ALS needs 32-bit ids, and the raw ids exceed that, so
users and movies are numbered densely first (range-partitioned numbering,
no single-task window) and mapped back afterwards.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

import numpy as np
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numbering import dense_index, exclusive_running_totals
from strata.functions.splits import ROW_KEY, assign_split, hash_unit
from strata.operators.evaluation import rating_rmse
from strata.session import new_output_dir

# Item blocks of a fit in the grid search: at least so many, and more where one would hold more ratings than this.
MIN_ITEM_BLOCKS = 3
BLOCK_RATINGS = 10_000_000
# Items up to which their factors are broadcast, some 10 MB.
FEW_ITEMS = 200_000


def split_ratings(ratings: DataFrame, parts: list[tuple[str, float]], seed: int) -> DataFrame:
    """Adds ``split``, drawn per row from the row key and seed (partition-independent)."""
    return ratings.withColumn("split", assign_split(hash_unit(F.col(ROW_KEY), seed=seed), parts))


def split_coverage(parts: DataFrame) -> DataFrame:
    """Per ``split``: its ratings, and those whose user and movie both occur in the ``train`` part.

    Ratings are counted per (user, movie) before they meet the trained ids.
    """
    counts = parts.groupBy("user_id", "movie_id", "split").agg(F.count(F.lit(1)).alias("n"))
    train = parts.filter(F.col("split") == "train")
    users = train.select("user_id").distinct().withColumn("_user", F.lit(True))
    movies = train.select("movie_id").distinct().withColumn("_movie", F.lit(True))
    known = F.when(F.col("_user") & F.col("_movie"), F.col("n")).otherwise(0)
    joined = counts.join(users, "user_id", "left").join(movies, "movie_id", "left")
    return joined.groupBy("split").agg(F.sum("n").alias("n_ratings"), F.sum(known).alias("n_scored")).withColumn(
        "coverage", F.col("n_scored") / F.col("n_ratings"))


def id_maps(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = dense_index(ratings, ["user_id"], "u", start=0)
    items = dense_index(ratings, ["movie_id"], "i", start=0)
    return users, items


def with_dense_ids(df: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    return df.join(users, "user_id").join(items, "movie_id")


def als_estimator(rank: int, max_iter: int, reg: float, seed: int = 42, item_blocks: int = 10) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="u", itemCol="i", ratingCol="rating",
               coldStartStrategy="nan", seed=seed, implicitPrefs=False, nonnegative=False, numItemBlocks=item_blocks)


def predict(model: ALSModel, test: DataFrame) -> DataFrame:
    """Predictions for test rows; rows whose user or movie was not trained get NaN."""
    return model.transform(test).withColumn("prediction", F.col("prediction").cast("double"))


def predict_in_place(model: ALSModel, test: DataFrame) -> DataFrame:
    """What ``predict`` returns, without moving ``test`` again for its items: where their factors are few, they go to the rows."""
    users = model.userFactors.select(F.col("id").alias("u"), F.col("features").alias("_user"))
    items = model.itemFactors.select(F.col("id").alias("i"), F.col("features").alias("_item"))
    few = items.limit(FEW_ITEMS + 1).count() <= FEW_ITEMS
    product = F.aggregate(F.zip_with("_user", "_item", lambda a, b: a * b), F.lit(0.0).cast("float"), lambda t, x: (t + x).cast("float"))
    return test.join(users, "u", "left").join(F.broadcast(items) if few else items, "i", "left").select(
        *test.columns, F.coalesce(product.cast("double"), F.lit(float("nan"))).alias("prediction"))


def mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Mean training rating and the test RMSE of always predicting it (all test rows)."""
    mean = train.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    err = F.col("rating").cast("double") - F.lit(mean).cast("double")
    return test.agg(
        F.lit(mean).cast("double").alias("mean_rating"),
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def grid_search(train: DataFrame, validation: DataFrame, ranks, regs, iters, seed: int = 42,
                parallelism: int = 4):
    """Fits every (rank, reg, iterations) cell; returns the grid table rows and the best model.

    Cells are independent fits, so up to ``parallelism`` run as concurrent
    Spark jobs.  The first cell (in grid order) with the lowest validation
    RMSE wins; it is not refitted.  Only the best model so far is kept.

    In every iteration each user's factors are sent to every block of items, so
    there are no more blocks than the cores and the size of a block need.  The
    models start from user factors alone and do not depend on these blocks.
    The validation rows are dealt by user once for all cells.
    """
    import threading
    from concurrent.futures import ThreadPoolExecutor

    cells = list(product(ranks, regs, iters))
    lock = threading.Lock()
    best: dict = {}
    blocks = max(MIN_ITEM_BLOCKS, math.ceil(train.count() / BLOCK_RATINGS))
    partitions = int(validation.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    validation = validation.select("u", "i", "rating").repartition(partitions, "u").persist()

    def fit(indexed):
        i, (rank, reg, it) = indexed
        model = als_estimator(rank, it, reg, seed, blocks).fit(train)
        r = rating_rmse(predict_in_place(model, validation)).first()
        rmse = r["rmse"]
        with lock:
            if rmse is not None and ("key" not in best or (rmse, i) < best["key"]):
                best["key"], best["model"] = (rmse, i), model
        return rank, float(reg), it, rmse, r["n_scored"]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(fit, enumerate(cells)))
    finally:
        validation.unpersist()
    return results, best.get("model")


def time_cut(ratings: DataFrame, time: str, tenths: int) -> object:
    """The earliest ``time`` with at least ``tenths`` tenths of all rows at or before it (None without rows).

    Rows are counted per moment, and the counts run up over ranges of time, so
    no task ever sorts all rows, and equal times stay together.
    """
    counts = ratings.groupBy(time).agg(F.count(F.lit(1)).alias("n"))
    total = ratings.count()
    running = exclusive_running_totals(counts, [], time, ["n"])
    return running.filter(10 * (F.col("n_before") + F.col("n")) >= tenths * total).agg(F.min(time)).first()[0]


def with_known_ids(df: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """All rows of ``df`` with their dense ids ``u`` and ``i``, null where a user or movie is not in the maps."""
    return df.join(users, "user_id", "left").join(items, "movie_id", "left")


def _item_blocks(items: DataFrame, block: int) -> DataFrame:
    """Items (``i``, ``features``) with their ``length`` and ``block``: blocks of bounded size, longest vectors first."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda t, x: t + x.cast("double") * x))
    order = F.struct((-length).alias("l"), "i")
    ranked = exclusive_running_totals(items.select("*", length.alias("length"), order.alias("_at"), F.lit(1).alias("_one")), [], "_at", ["_one"])
    return ranked.select("i", "features", "length", F.floor(F.col("_one_before") / block).alias("block"))


def top_k(user_factors: DataFrame, item_factors: DataFrame, users: DataFrame, k: int = 100, block: int = 4096) -> DataFrame:
    """The ``k`` best items of each of the ``users`` (``u``) by inner product, ties by ``i``: ``u``, ``i``, ``score`` and ``rank`` from 1.

    Factor tables have ``id`` and ``features``.  Items are tried in blocks, those
    with the longest vectors first.  No product exceeds the two lengths
    multiplied, so a user is done once the next block's longest vector cannot
    reach the user's k-th score; most users never meet most items.  Only the
    given users are scored, and one block of items is all that is sent to them.
    """
    spark, out = users.sparkSession, new_output_dir(users.sparkSession, "top_k")
    _item_blocks(item_factors.select(F.col("id").alias("i"), "features"), block).write.partitionBy("block").parquet(f"{out}/items")
    items = spark.read.parquet(f"{out}/items")
    tops = {r["block"]: r["top"] for r in items.groupBy("block").agg(F.max("length").alias("top")).collect()}
    schema = "u int, features array<float>, items array<int>, scores array<double>"
    state = users.select("u").distinct().join(user_factors.select(F.col("id").alias("u"), "features"), "u").select(
        "u", "features", F.array().cast("array<int>").alias("items"), F.array().cast("array<double>").alias("scores"))
    finished = []
    for turn in sorted(tops):
        rows = items.filter(F.col("block") == turn).orderBy("i").select("i", "features").collect()
        ids, factors = np.array([r["i"] for r in rows]), np.array([r["features"] for r in rows], float)

        def score(batches, ids=ids, factors=factors):
            import numpy as np
            import pyarrow as pa

            for batch in batches:
                best, values = [], []
                for features, held, scores in zip(*(batch[c].to_pylist() for c in ("features", "items", "scores"))):
                    every = np.append(np.array(held, np.int64), ids)
                    found = np.append(np.array(scores, float), (factors * np.array(features, float)).sum(axis=1))
                    if len(found) > k:  # all that may be among the best, ties with the k-th included
                        near = np.flatnonzero(found >= np.partition(found, len(found) - k)[len(found) - k])
                        every, found = every[near], found[near]
                    order = np.lexsort((every, -found))[:k]
                    best.append(every[order].tolist())
                    values.append(found[order].tolist())
                yield pa.RecordBatch.from_arrays([batch["u"], batch["features"], pa.array(best, pa.list_(pa.int32())),
                                                  pa.array(values, pa.list_(pa.float64()))], ["u", "features", "items", "scores"])

        state.mapInArrow(score, schema).write.parquet(f"{out}/state-{turn}")
        state = spark.read.parquet(f"{out}/state-{turn}")
        length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda t, x: t + x.cast("double") * x))
        # An item of the next block may still tie with the k-th one.
        more = (F.size("scores") < k) | (F.get("scores", F.lit(k - 1)) <= length * tops.get(turn + 1, 0.0) * (1 + 1e-12)) \
            if turn + 1 in tops else F.lit(False)
        finished.append(state.filter(~more))
        state = state.filter(more)
        if state.isEmpty():
            break
    done = reduce(DataFrame.union, finished, state)
    return done.select("u", F.posexplode(F.arrays_zip("items", "scores")).alias("pos", "r")).select(
        "u", F.col("r.items").alias("i"), F.col("r.scores").alias("score"), (F.col("pos") + 1).cast("int").alias("rank"))


def regular_raters(ratings: DataFrame, least: int) -> DataFrame:
    """``user_id`` of everyone with ``least`` ratings or more."""
    return ratings.groupBy("user_id").count().filter(F.col("count") >= least).select("user_id")


def annotate(recs: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Adds the movie title and whether the user already rated it; nothing is removed."""
    seen = ratings.select("user_id", "movie_id").distinct().withColumn("seen", F.lit(True))
    return (recs.join(titles, "movie_id", "left").join(seen, ["user_id", "movie_id"], "left")
            .withColumn("seen", F.coalesce("seen", F.lit(False))))
