"""Frequent itemsets and association rules over baskets.

Sets grow by one item in each step, rare items first.  What can follow a set
is kept as short lists of items with the number of baskets that have them, so
baskets that agree in their frequent items are one row, and most of them drop
out after the first step.  Each step is an aggregate over all tasks.  The
minimum count is worked out exactly in decimal, ``ceil(s * n)``.  The threshold
sweep mines once at its lowest thresholds and counts every grid cell from that
one rule table with integer comparisons.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.math import round_half_up
from strata.functions.text import trimmed
from strata.session import new_output_dir


def min_count(min_support: float | str, n: int) -> int:
    """``ceil(min_support * n)`` computed exactly in decimal (at least 1)."""
    return max(1, math.ceil(Decimal(str(min_support)) * n))


def min_set_count(min_support: float | str, n: int) -> int:
    """``min_count`` for sets of any size: 3 at least among up to 400 baskets, where one long basket could give endless sets."""
    return max(min_count(min_support, n), 3 if n <= 400 else 1)


def _kept(df: DataFrame, path: str) -> DataFrame:
    """The same rows, written to ``path`` and read again, so that later steps do not repeat the earlier ones."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent_parts(baskets: DataFrame, names: list[str]) -> DataFrame:
    """``rest`` and ``n``: the positions in ``names`` of each basket's items, ascending, and how many baskets have just these."""
    known = pa.array(names, pa.string())

    def cut(batches):
        for batch in batches:
            items = batch["items"]
            at = pc.index_in(items.flatten().cast(pa.string()), value_set=known)
            row = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())[at.is_valid().to_numpy(zero_copy_only=False)]
            at = at.drop_null().to_numpy()
            order = np.lexsort((at, row))
            bounds = pa.array(np.searchsorted(row, np.arange(len(items) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(bounds, pa.array(at[order], pa.int32()))], ["rest"])

    found = baskets.select("items").mapInArrow(cut, "rest array<int>")
    return found.filter(F.size("rest") > 1).groupBy("rest").agg(F.count(F.lit(1)).alias("n"))


def frequent_itemsets(baskets: DataFrame, need: int) -> DataFrame:
    """Every set of items that ``need`` baskets or more have: ``items`` in code point order and ``freq``.

    ``baskets`` has ``items``, each once in a basket.
    """
    spark = baskets.sparkSession
    out = new_output_dir(spark, "itemsets")
    singles = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= need)
    # At most (items per basket) / min_support items are frequent, whatever the number of baskets.
    found = singles.orderBy(F.desc("freq"), "item").collect()
    names = [r["item"] for r in found]
    levels = [spark.createDataFrame([([r["item"]], r["freq"]) for r in found], "items array<string>, freq long")]
    rows = _kept(frequent_parts(baskets, names).select(F.array().cast("array<int>").alias("set"), "rest", "n"), f"{out}/baskets")
    while True:
        # A set takes one more item, and only more frequent ones may follow it, so each set is reached in one way.
        grown = rows.select("set", "rest", "n", F.posexplode("rest").alias("at", "item")).filter("at > 0").select(
            F.concat(F.array("item"), "set").alias("set"), F.slice("rest", F.lit(1), F.col("at")).alias("rest"), "n")
        counts = _kept(grown.select("set", F.explode("rest").alias("item"), "n").groupBy("set", "item").agg(F.sum("n").alias("freq"))
                       .filter(F.col("freq") >= need), f"{out}/sets-{len(levels) + 1}")
        if counts.isEmpty():
            break
        levels.append(counts.select(F.concat(F.array("item"), "set").alias("_at"), "freq").select(
            F.array_sort(F.transform("_at", lambda i: F.get(F.lit(names), i))).alias("items"), "freq"))
        follow = counts.groupBy("set").agg(F.collect_list("item").alias("_follow"))
        left = grown.join(follow, "set").select("set", F.array_intersect("rest", "_follow").alias("rest"), "n").filter(F.size("rest") > 1)
        rows = _kept(left.groupBy("set", "rest").agg(F.sum("n").alias("n")), f"{out}/left-{len(levels)}")
    return reduce(DataFrame.union, levels)


def rules_with_counts(itemsets: DataFrame) -> DataFrame:
    """Rules X -> y of all itemsets, with the counts of X with y and of X: ``antecedent``, ``consequent``, ``freq_xy``, ``freq_x``."""
    parts = itemsets.filter(F.size("items") > 1).select("items", F.col("freq").alias("freq_xy"), F.explode("items").alias("consequent"))
    split = parts.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq_xy")
    return split.join(itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_x")), "antecedent")


def association_rules(itemsets: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """Rules with one consequent reaching the confidence threshold, with support and lift, among ``n`` baskets."""
    singles = itemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("freq_y"))
    confidence, total = F.col("freq_xy") / F.col("freq_x"), F.lit(float(n))
    return rules_with_counts(itemsets).filter(confidence >= min_confidence).join(singles, "consequent").select(
        "antecedent", "consequent", confidence.alias("confidence"), (F.col("freq_xy") / total).alias("support"),
        (confidence / (F.col("freq_y") / total)).alias("lift"))


def pair_rules(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """One-to-one rules left -> right among item pairs that occur together in ``ceil(min_support * n)`` of the ``n`` baskets or more.

    Pairs are counted directly, so long baskets cost the square of their
    frequent items, and no larger sets are mined.  Items that are too rare on
    their own never meet others.
    """
    n = baskets.count()
    need = min_count(min_support, n)
    singles = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= need)
    # At most (items per basket) / min_support items are frequent, whatever the number of baskets.
    frequent = F.broadcast(singles)
    rows = baskets.select(F.monotonically_increasing_id().alias("_row"), "items")  # numbered before the items are laid out
    kept = rows.select("_row", F.explode("items").alias("item")).join(frequent, "item", "left_semi").groupBy("_row").agg(
        F.array_sort(F.collect_list("item")).alias("items"))
    first = kept.select("items", F.posexplode("items").alias("_at", "a"))
    pairs = first.select("a", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("freq_xy")).filter(F.col("freq_xy") >= need)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("left"), F.col("b").alias("right")),
                                          F.struct(F.col("b").alias("left"), F.col("a").alias("right")))).alias("r"), "freq_xy").select("r.*", "freq_xy")
    counted = both.join(F.broadcast(singles.toDF("left", "freq_left")), "left").join(F.broadcast(singles.toDF("right", "freq_right")), "right")
    total = F.lit(float(n))
    return counted.select(
        "left", "right", (F.col("freq_xy") / total).alias("support"), (F.col("freq_xy") / F.col("freq_left")).alias("confidence"),
        ((F.col("freq_xy") / total) / ((F.col("freq_left") / total) * (F.col("freq_right") / total))).alias("lift"),
    ).filter(F.col("confidence") >= min_confidence)


def suggestions(baskets: DataFrame, rules: DataFrame, row: str) -> DataFrame:
    """Per basket (``row`` names it, with ``items``), what the rules add: ``suggestions``, an array of item and confidence.

    An item is suggested with the highest confidence of all rules from the
    basket's items to it, unless it is in the basket.  Best first, ties by
    item; an empty array if no rule applies.  The rules are gathered per left
    item first, so a basket meets one row for each of its items.
    """
    index = rules.groupBy(F.col("left").alias("item")).agg(F.collect_list(F.struct("right", "confidence")).alias("_to"))
    met = baskets.select(row, F.explode("items").alias("item")).join(index, "item").select(row, F.explode("_to").alias("r"))
    best = met.groupBy(row, F.col("r.right").alias("item")).agg(F.max("r.confidence").alias("confidence"))
    gathered = best.groupBy(row).agg(F.sort_array(F.collect_list(F.struct((-F.col("confidence")).alias("_order"), "item", "confidence"))).alias("_found"))
    new = F.filter("_found", lambda s: ~F.array_contains("items", s["item"]))
    out = F.transform(new, lambda s: F.struct(s["item"].alias("item"), s["confidence"].alias("confidence")))
    none = F.array().cast("array<struct<item:string,confidence:double>>")
    return baskets.join(gathered, row, "left").select(*baskets.columns, F.coalesce(out, none).alias("suggestions"))


def threshold_sweep(rules: DataFrame, n: int, supports: list[str], confidences: list[str]) -> DataFrame:
    """Rule counts per (min_support, min_confidence) cell, zeros included, in one aggregate.

    ``rules`` must hold every rule at the lowest thresholds, with ``freq_xy``
    and ``freq_x``.  Confidence is compared as ``freq_xy * den >= num * freq_x``
    for the exact fraction num / den of the threshold.
    """
    aggs, cells = [], []
    for i, s in enumerate(supports):
        need = min_set_count(s, n)
        for j, c in enumerate(confidences):
            frac = Decimal(c).as_integer_ratio()
            cond = (F.col("freq_xy") >= need) & (F.col("freq_xy") * frac[1] >= F.col("freq_x") * frac[0])
            aggs.append(F.count_if(cond).cast("long").alias(f"c_{i}_{j}"))
            cells.append((float(s), float(c), f"c_{i}_{j}"))
    wide = rules.agg(*aggs)
    stack = ", ".join(f"CAST({s!r} AS DOUBLE), CAST({c!r} AS DOUBLE), {name}" for s, c, name in cells)
    return wide.selectExpr(f"stack({len(cells)}, {stack}) as (min_support, min_confidence, n_rules)").select(
        "min_support", "min_confidence", F.coalesce("n_rules", F.lit(0)).cast("long").alias("n_rules"))


def display_titles(titles: DataFrame) -> DataFrame:
    """One display text per movie id: the greatest of trimmed title plus ``_year`` (when known)."""
    text = F.when(F.col("year").isNotNull(), F.concat(trimmed("title"), F.lit("_"), F.col("year").cast("string"))) \
        .otherwise(trimmed("title"))
    return (titles.filter(F.col("movie_id").isNotNull() & F.col("title").isNotNull())
            .groupBy("movie_id").agg(F.max(text).alias("title")))


def titled_rules(rules: DataFrame, titles: DataFrame, n: int = 100, decimals: int = 4) -> DataFrame:
    """The top ``n`` one-to-one rules by confidence (ties by left, right) with titles and rounded metrics.

    Titles are joined after the limit, so only ``n`` rules meet the title table.
    """
    top = rules.orderBy(F.desc("confidence"), "left", "right").limit(n)
    names = display_titles(titles).select(F.col("movie_id").cast("string").alias("item"), "title")
    lt = names.select(F.col("item").alias("left"), F.col("title").alias("left_title"))
    rt = names.select(F.col("item").alias("right"), F.col("title").alias("right_title"))
    joined = top.join(lt, "left", "left").join(rt, "right", "left")
    order = Window.orderBy(F.desc("confidence"), "left", "right")
    return joined.select(
        F.coalesce("left_title", "left").alias("left_title"),
        F.coalesce("right_title", "right").alias("right_title"),
        round_half_up("support", decimals).alias("support"),
        round_half_up("confidence", decimals).alias("confidence"),
        round_half_up("lift", decimals).alias("lift"),
        F.row_number().over(order).alias("_rank"),
    ).orderBy("_rank").drop("_rank")
