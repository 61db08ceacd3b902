"""Movie jobs: baskets and association rules, ratings and matrix factorisation."""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.splits import ROW_KEY
from strata.operators import patterns as pt
from strata.operators import recommend as rc
from strata.operators.evaluation import rating_rmse as rmse_of
from strata.session import new_output_dir
from strata.sources import checked_ratings, parse_baskets, read_table
from strata.sources.sinks import write_report, write_table

log = logging.getLogger(__name__)

MIN_SUPPORT = 0.005
RULE_CONFIDENCE = 0.1
PAIR_CONFIDENCE = 0.2
# Threshold grid of the rule sweep, written as exact decimals.
SWEEP_SUPPORTS = ["0.005", "0.010", "0.015", "0.020", "0.025", "0.030", "0.035", "0.040", "0.045", "0.050"]
SWEEP_CONFIDENCES = ["0.05", "0.10", "0.15", "0.20", "0.25", "0.30", "0.35", "0.40"]
# Search grid of the factorisation models.
ALS_RANKS = [8, 10, 12, 16]
ALS_REGS = [0.01, 0.1, 1.0]
ALS_ITERS = [6, 8, 10]
# Ratings from which a user counts as a regular rater, whose taste the model can tell.
REGULAR_RATINGS = 20


def _baskets(spark: SparkSession, root: str) -> DataFrame:
    return parse_baskets(read_table(spark, root, "baskets"))


def baskets_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _baskets(spark, root)


def title_lookup(spark: SparkSession, root: str) -> DataFrame:
    return pt.display_titles(read_table(spark, root, "movie_titles"))


def _mined(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, int, str]:
    """The itemsets, saved as the model and read back so that later steps do not mine again, the number of baskets, and the folder."""
    out = new_output_dir(spark, job)
    write_table(_baskets(spark, root).select("items"), f"{out}/baskets")
    baskets = spark.read.parquet(f"{out}/baskets")
    n = baskets.count()
    need = pt.min_set_count(MIN_SUPPORT, n)
    write_table(pt.frequent_itemsets(baskets, need), f"{out}/model")
    write_report(spark, f"{out}/report", {"baskets": n, "min_count": need})
    return spark.read.parquet(f"{out}/model"), n, out


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return _mined(spark, root, "movie_frequent_itemsets")[0]


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules at confidence 0.1; the itemsets and the rules are saved."""
    itemsets, n, out = _mined(spark, root, "movie_association_rules")
    write_table(pt.association_rules(itemsets, n, RULE_CONFIDENCE), f"{out}/rules")
    return spark.read.parquet(f"{out}/rules")


def pair_rules(spark: SparkSession, root: str) -> DataFrame:
    return pt.pair_rules(_baskets(spark, root), MIN_SUPPORT, PAIR_CONFIDENCE)


def rule_titles(spark: SparkSession, root: str) -> DataFrame:
    return pt.titled_rules(pair_rules(spark, root), read_table(spark, root, "movie_titles"))


def rule_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts for the whole grid from one mining run at the lowest thresholds."""
    itemsets, n, _ = _mined(spark, root, "movie_rule_threshold_sweep")
    return pt.threshold_sweep(pt.rules_with_counts(itemsets), n, SWEEP_SUPPORTS, SWEEP_CONFIDENCES)


def save_pair_rules(spark: SparkSession, root: str) -> str:
    """Mines the one-to-one rules and returns the folder that they are saved in."""
    return write_table(pair_rules(spark, root), new_output_dir(spark, "movie_pair_rules"))


def suggest_from_saved_rules(spark: SparkSession, root: str, rules: str) -> DataFrame:
    """Further movies for every basket, by the rules saved in the folder ``rules``."""
    baskets = parse_baskets(read_table(spark, root, "baskets", row_key=True), keep=(ROW_KEY,))
    return pt.suggestions(baskets, spark.read.parquet(rules), ROW_KEY).select("basket_id", "suggestions")


def basket_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Mines and saves the rules; the suggestions start anew from their folder."""
    return suggest_from_saved_rules(spark, root, save_pair_rules(spark, root))


def ratings_ingest(spark: SparkSession, root: str) -> DataFrame:
    return checked_ratings(read_table(spark, root, "ratings"))


def rating_splits(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """60/20/20 train, validation and test parts drawn per row; sizes are reported."""
    out = new_output_dir(spark, "movie_rating_splits")
    parts = rc.split_ratings(read_table(spark, root, "ratings", row_key=True),
                             [("train", 0.6), ("validation", 0.2), ("test", 0.2)], seed)
    write_table(parts.select("user_id", "movie_id", "rating", "split"), f"{out}/splits")
    saved = spark.read.parquet(f"{out}/splits")
    sizes = {r["split"]: r["count"] for r in saved.groupBy("split").count().collect()}
    log.info("rating split sizes: %s", sizes)
    write_report(spark, f"{out}/report", sizes)
    return saved


def _three_way(spark: SparkSession, root: str, seed: int, out: str) -> DataFrame:
    ratings = read_table(spark, root, "ratings", row_key=True)
    users, items = rc.id_maps(ratings)
    parts = rc.split_ratings(ratings, [("train", 0.6), ("validation", 0.2), ("test", 0.2)], seed)
    write_table(rc.with_dense_ids(parts, users, items).drop("_row_key"), f"{out}/parts")
    return spark.read.parquet(f"{out}/parts")


def als_predict(spark: SparkSession, root: str, seed: int = 42, rank: int = 6, max_iter: int = 5,
                reg: float = 0.01) -> DataFrame:
    """80/20 split, rank-6 explicit factorisation, test predictions, RMSE report, saved model."""
    out = new_output_dir(spark, "movie_als_predict")
    ratings = read_table(spark, root, "ratings", row_key=True)
    users, items = rc.id_maps(ratings)
    parts = rc.split_ratings(ratings, [("train", 0.8), ("test", 0.2)], seed)
    write_table(rc.with_dense_ids(parts, users, items).drop("_row_key"), f"{out}/parts")
    parts = spark.read.parquet(f"{out}/parts")
    model = rc.als_estimator(rank, max_iter, reg, seed).fit(parts.filter(F.col("split") == "train"))
    model.save(f"{out}/model")
    preds = rc.predict(model, parts.filter(F.col("split") == "test"))
    write_table(preds.select("user_id", "movie_id", "rating", "prediction"), f"{out}/predictions")
    saved = spark.read.parquet(f"{out}/predictions")
    r = rmse_of(saved).first()
    write_report(spark, f"{out}/report", {"n_scored": r["n_scored"], "rmse": r["rmse"]})
    return saved


def rating_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Count and RMSE of the scored test predictions of the rank-6 model (cold starts left out)."""
    return rmse_of(als_predict(spark, root))


def als_user_coverage(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Share of each split's ratings that a model fitted on the train part can score."""
    return rc.split_coverage(rc.split_ratings(read_table(spark, root, "ratings", row_key=True),
                                              [("train", 0.6), ("validation", 0.2), ("test", 0.2)], seed))


def mean_baseline(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    out = new_output_dir(spark, "movie_mean_baseline")
    parts = _three_way(spark, root, seed, out)
    return rc.mean_baseline(parts.filter(F.col("split").isin("train", "validation")),
                            parts.filter(F.col("split") == "test"))


def _search(spark: SparkSession, root: str, seed: int, out: str):
    parts = _three_way(spark, root, seed, out).cache()
    try:
        train = parts.filter(F.col("split") == "train")
        results, best = rc.grid_search(train, parts.filter(F.col("split") == "validation"),
                                       ALS_RANKS, ALS_REGS, ALS_ITERS, seed)
        best.save(f"{out}/best_model")
        test = parts.filter(F.col("split") == "test")
        tested = rmse_of(rc.predict(best, test)).first()
        baseline = rc.mean_baseline(parts.filter(F.col("split").isin("train", "validation")), test).first()
        return results, tested, baseline
    finally:
        parts.unpersist()


def als_grid_search(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The whole grid with validation RMSE; the best cell also carries its test RMSE."""
    out = new_output_dir(spark, "movie_als_grid_search")
    results, tested, _ = _search(spark, root, seed, out)
    valid = [r[3] for r in results if r[3] is not None]
    best_rmse = min(valid) if valid else None
    rows, marked = [], False
    for rank, reg, it, rmse, n in results:
        is_best = (not marked) and rmse is not None and rmse == best_rmse
        marked = marked or is_best
        rows.append((rank, reg, it, rmse, n, is_best, tested["rmse"] if is_best else None))
    return spark.createDataFrame(rows, "rank int, reg double, max_iter int, validation_rmse double, "
                                       "n_validation_scored bigint, is_best boolean, test_rmse double")


def als_improvement(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Best model's test RMSE against the mean baseline, with both row counts."""
    out = new_output_dir(spark, "movie_als_improvement")
    _, tested, baseline = _search(spark, root, seed, out)
    model_rmse, base_rmse = tested["rmse"], baseline["rmse"]
    pct = (base_rmse - model_rmse) / base_rmse * 100 if (model_rmse is not None and base_rmse) else None
    row = [(model_rmse, tested["n_scored"], base_rmse, baseline["n_test"], pct)]
    return spark.createDataFrame(row, "model_rmse double, n_scored bigint, baseline_rmse double, n_test bigint, "
                                      "improvement_pct double")


def recommend(spark: SparkSession, model: str, users: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best movies of each of the given users (``user_id``), by the factor model saved in the folder ``model``.

    Users that the model does not know get none.
    """
    ids, items = spark.read.parquet(f"{model}/users"), spark.read.parquet(f"{model}/items")
    factors = ALSModel.load(f"{model}/model")
    recs = rc.top_k(factors.userFactors, factors.itemFactors, ids.join(users.distinct(), "user_id", "left_semi"), k)
    return recs.join(ids, "u").join(items, "i").select("user_id", "movie_id", "score", "rank")


def save_factor_model(spark: SparkSession, root: str, seed: int = 42) -> str:
    """Fits the factor model on all ratings and returns its folder, which also has the ids of users and movies."""
    out = new_output_dir(spark, "movie_factor_model")
    ratings = read_table(spark, root, "ratings")
    for name, ids in zip(("users", "items"), rc.id_maps(ratings)):
        write_table(ids, f"{out}/{name}")
    dense = rc.with_dense_ids(ratings, spark.read.parquet(f"{out}/users"), spark.read.parquet(f"{out}/items"))
    rc.als_estimator(6, 5, 0.01, seed).fit(dense).save(f"{out}/model")
    return out


def top_k_recommendations(spark: SparkSession, root: str, k: int = 100, least: int = REGULAR_RATINGS) -> DataFrame:
    """The ``k`` best movies for every regular rater."""
    chosen = rc.regular_raters(read_table(spark, root, "ratings"), least)
    return recommend(spark, save_factor_model(spark, root), chosen, k)


def recommendation_annotation(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The recommendations for regular raters, with titles and a flag for movies that the user already rated."""
    titles = pt.display_titles(read_table(spark, root, "movie_titles"))
    return rc.annotate(top_k_recommendations(spark, root, k), titles, read_table(spark, root, "ratings")).select(
        "user_id", "movie_id", "rank", "score", "title", "seen")


def als_future_ratings(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Fits the rating model on the earliest 80 % of the timed ratings and predicts the later ones.

    The cut never divides ratings of one moment.  A rating whose user or movie
    the model does not know has no prediction; the mean of the earlier ratings
    is the baseline.  Both errors are reported, and the model is saved.
    """
    out = new_output_dir(spark, "movie_als_future_ratings")
    ratings = read_table(spark, root, "timed_ratings")
    cut = rc.time_cut(ratings, "rated_at", 8)
    past = F.col("rated_at") <= F.lit(cut)
    train, test = ratings.filter(past), ratings.filter(~past)
    users, items = rc.id_maps(train)
    write_table(users, f"{out}/users")
    write_table(items, f"{out}/items")
    users, items = spark.read.parquet(f"{out}/users"), spark.read.parquet(f"{out}/items")
    baseline = train.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    rows = rc.with_known_ids(test, users, items)
    known = F.col("known_user") & F.col("known_movie")
    if cut is None:
        scored = rows.withColumn("prediction", F.lit(None).cast("float"))
    else:
        model = rc.als_estimator(6, 5, 0.01, seed).fit(rc.with_dense_ids(train, users, items))
        model.save(f"{out}/model")
        factors = [f.select(F.col("id").alias(i), F.col("features").alias(f"_{i}")) for f, i in ((model.userFactors, "u"), (model.itemFactors, "i"))]
        product = F.aggregate(F.zip_with("_u", "_i", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda t, x: t + x)
        scored = rows.join(factors[0], "u", "left").join(factors[1], "i", "left").withColumn("prediction", product.cast("float"))
    flagged = scored.withColumns({"known_user": F.col("u").isNotNull(), "known_movie": F.col("i").isNotNull()})
    write_table(flagged.select(
        "user_id", "movie_id", "rating", "rated_at", "known_user", "known_movie", F.lit(baseline).cast("double").alias("baseline"),
        F.when(known, F.col("prediction")).alias("prediction")), f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    model_error, mean_error = (F.col("rating").cast("double") - F.col(c) for c in ("prediction", "baseline"))
    write_report(spark, f"{out}/report", result.agg(
        F.count("prediction").alias("n_predicted"), F.sqrt(F.avg(model_error ** 2)).alias("rmse"), F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(mean_error ** 2)).alias("baseline_rmse")).first().asDict())
    return result


# --- reference SQL (DuckDB) ------------------------------------------------------------------

BASKETS_SQL = """
WITH p AS (
  SELECT basket_id,
         list_filter(list_transform(string_split(coalesce(items, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS l
  FROM baskets
)
SELECT basket_id, list_filter(l, lambda x, i: list_position(l, x) = i) AS items FROM p WHERE len(l) > 0
"""

TITLE_LOOKUP_SQL = """
SELECT movie_id, max(CASE WHEN year IS NOT NULL THEN trim(title) || '_' || CAST(year AS VARCHAR)
                          ELSE trim(title) END) AS title
FROM movie_titles WHERE movie_id IS NOT NULL AND title IS NOT NULL GROUP BY movie_id
"""

_BASKET_SETS_SQL = """
WITH b AS (
  SELECT row_number() OVER () AS bid,
         list_distinct(list_filter(list_transform(string_split(coalesce(items, ''), ','), lambda x: trim(x)),
                                   lambda x: x <> '')) AS s
  FROM baskets
), k AS (SELECT * FROM b WHERE len(s) > 0),
n AS (SELECT count(*) AS n FROM k),
e AS (SELECT bid, unnest(s) AS item FROM k)
"""

PAIR_RULES_SQL = _BASKET_SETS_SQL + """,
f1 AS (SELECT item, count(*) AS f FROM e GROUP BY item),
f2 AS (SELECT a.item AS l, b.item AS r, count(*) AS f FROM e a JOIN e b ON a.bid = b.bid AND a.item <> b.item
       GROUP BY a.item, b.item)
SELECT f2.l AS "left", f2.r AS "right", f2.f / n.n AS support, f2.f / fl.f AS confidence,
       (f2.f / n.n) / ((fl.f / n.n) * (fr.f / n.n)) AS lift
FROM f2 JOIN f1 fl ON fl.item = f2.l JOIN f1 fr ON fr.item = f2.r, n
WHERE f2.f >= ceil(CAST(n.n AS DECIMAL(18, 3)) * 0.005) AND f2.f / fl.f >= 0.2
"""

RULE_TITLES_SQL = f"""
WITH r AS ({PAIR_RULES_SQL}),
top AS (SELECT * FROM r ORDER BY confidence DESC, "left", "right" LIMIT 100),
t AS ({TITLE_LOOKUP_SQL})
SELECT coalesce(lt.title, top."left") AS left_title, coalesce(rt.title, top."right") AS right_title,
       floor(support * 10000 + 0.5) / 10000 AS support, floor(confidence * 10000 + 0.5) / 10000 AS confidence,
       floor(lift * 10000 + 0.5) / 10000 AS lift
FROM top LEFT JOIN t lt ON CAST(lt.movie_id AS VARCHAR) = top."left"
         LEFT JOIN t rt ON CAST(rt.movie_id AS VARCHAR) = top."right"
"""

RATINGS_INGEST_SQL = "SELECT user_id, movie_id, rating FROM ratings"
