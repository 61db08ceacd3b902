"""News engagement: click validation, daily active users, click rates and interests.

Inputs are the parsed action log (``strata.sources.parse_actions``) or the raw
log where a job deliberately skips time checks, and the article table.
Skew notes: one article can draw a large share of all rows and user activity
is heavy-tailed, so every aggregate below is a built-in aggregate (partial
aggregation before the shuffle), and click rows are reduced per (user, doc)
before they meet the article table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbering import dense_index, expand_counts
from strata.functions.parse import trimmed_or_null
from strata.functions.text import keyword_tags, trimmed


def valid_actions(parsed: DataFrame) -> DataFrame:
    """Rows of (user, doc, day) groups that hold an impression, repeats kept.

    Only the day must match: a click before its impression on the same day is
    kept.  The output columns identify a row only by (user, doc, day,
    action), so each group is reduced to its impression and click counts
    (combined map-side before the shuffle, so repeated and hot keys cost one
    row per task), kept when it has an impression and expanded back to its
    rows.  No step moves every row across the network.
    """
    counts = parsed.groupBy("user_id", "doc_id", "day").agg(
        F.count_if(F.col("action") == 0).alias("n0"), F.count_if(F.col("action") == 1).alias("n1"))
    per_action = counts.filter(F.col("n0") > 0).select(
        "user_id", "doc_id", "day",
        F.explode(F.array(F.struct(F.lit(0).alias("action"), F.col("n0").alias("n")),
                          F.struct(F.lit(1).alias("action"), F.col("n1").alias("n")))).alias("e"))
    return expand_counts(
        per_action.select("user_id", "doc_id", "day", F.col("e.action").cast("int").alias("action"),
                          F.col("e.n").alias("n")), "n")


def daily_active_users(parsed: DataFrame) -> DataFrame:
    """Distinct users per day over validated actions.

    A validated group always contains its impression, so the users of a day's
    validated rows are exactly the users with a valid impression that day.
    Counting distinct users of impressions gives the same answer without the
    semi join.
    """
    return (
        parsed.filter(F.col("action") == 0)
        .groupBy("day")
        .agg(F.count_distinct("user_id").cast("long").alias("dau"))
    )


def dau_summary(dau: DataFrame, col: str = "dau") -> DataFrame:
    """Number of days, mean and sample variance (0 for one day, null for none)."""
    n = F.count(F.col(col))
    var = F.when(n == 1, F.lit(0.0)).otherwise(F.var_samp(F.col(col).cast("double")))
    return dau.agg(
        n.cast("long").alias("n_days"),
        F.avg(F.col(col).cast("double")).alias("mean_dau"),
        var.alias("var_dau"),
    )


def user_click_rate(raw_actions: DataFrame) -> DataFrame:
    """Impressions, clicks and clicks / impressions per trimmed user, over the raw log.

    Time, doc and ip are not checked and no same-day validation applies.  The
    rate is 0.0 without impressions and is not clamped.
    """
    user = trimmed(F.col("user_id"))
    rows = raw_actions.filter(F.col("action").isin(0, 1) & (user != "")).select(user.alias("user_id"), "action")
    shows = F.count_if(F.col("action") == 0)
    clicks = F.count_if(F.col("action") == 1)
    return rows.groupBy("user_id").agg(shows.cast("long").alias("shows"), clicks.cast("long").alias("clicks")).select(
        "user_id", "shows", "clicks",
        F.coalesce(F.try_divide(F.col("clicks").cast("double"), F.col("shows").cast("double")), F.lit(0.0)).alias("rate"),
    )


def current_articles(articles: DataFrame) -> DataFrame:
    """One row per trimmed doc id; each field the greatest trimmed non-empty value, else null.

    ``max`` is associative, commutative and idempotent, so merging batches in
    any order or merging the same rows again gives the same table.
    """
    doc = trimmed_or_null("doc_id")
    return (
        articles.select(
            doc.alias("doc_id"),
            trimmed_or_null("channel").alias("channel"),
            trimmed_or_null("source").alias("source"),
            trimmed_or_null("keywords").alias("keywords"),
        )
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("channel").alias("channel"), F.max("source").alias("source"), F.max("keywords").alias("keywords"))
    )


def merge_articles(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` raw article rows into a current article table (same rule as above)."""
    cols = ["doc_id", "channel", "source", "keywords"]
    return current_articles(current.select(*cols).unionByName(incoming.select(*cols)))


def article_sources(articles: DataFrame) -> DataFrame:
    """Greatest trimmed non-empty source per trimmed doc id; docs without one are absent."""
    return (
        articles.select(trimmed_or_null("doc_id").alias("doc_id"), trimmed_or_null("source").alias("source"))
        .filter(F.col("doc_id").isNotNull() & F.col("source").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("source").alias("source"))
    )


def article_keywords(articles: DataFrame) -> DataFrame:
    """Greatest non-empty keywords value per trimmed doc id."""
    return (
        articles.select(trimmed_or_null("doc_id").alias("doc_id"), "keywords")
        .filter(F.col("doc_id").isNotNull() & (F.length("keywords") > 0))
        .groupBy("doc_id")
        .agg(F.max("keywords").alias("keywords"))
    )


def clicks_per_article(raw_actions: DataFrame) -> DataFrame:
    """Clicks per trimmed (user, doc), repeated rows counted."""
    user = trimmed(F.col("user_id"))
    return (
        raw_actions.filter((F.col("action") == 1) & (user != ""))
        .groupBy(user.alias("user_id"), trimmed(F.col("doc_id")).alias("doc_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def clicks_per_source(raw_actions: DataFrame, articles: DataFrame) -> DataFrame:
    """Clicks per (user, source): clicks are reduced per (user, doc) first, then looked up."""
    return (
        clicks_per_article(raw_actions).join(article_sources(articles), "doc_id")
        .groupBy("user_id", "source")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def user_source_interests(raw_actions: DataFrame, articles: DataFrame) -> DataFrame:
    """Per user, (source, clicks) for every clicked source, ordered by source.

    The per-user list is bounded by the number of distinct sources.
    """
    per_source = clicks_per_source(raw_actions, articles)
    return per_source.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("source").alias("tag"), F.col("n").alias("n")))).alias("interests")
    )


def user_channel_interests(raw_actions: DataFrame, articles: DataFrame) -> DataFrame:
    """Per user, (channel, clicks) and (source, clicks) lists, each ordered by its tag; an empty list is null.

    Channel and source of an article are looked up once, together; a click
    that finds only one of them counts in that list alone.
    """
    tags = (
        articles.select(*[trimmed_or_null(c).alias(c) for c in ("doc_id", "channel", "source")])
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("channel").alias("channel"), F.max("source").alias("source"))
    )
    found = clicks_per_article(raw_actions).join(tags, "doc_id").select(
        "user_id", "n", F.explode(F.create_map(F.lit("channel"), "channel", F.lit("source"), "source")).alias("kind", "tag"))
    per_tag = found.filter(F.col("tag").isNotNull()).groupBy("user_id", "kind", "tag").agg(F.sum("n").cast("long").alias("n"))

    def entries(kind: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("tag", "n"))))

    lists = per_tag.groupBy("user_id").agg(entries("channel").alias("channels"), entries("source").alias("sources"))
    return lists.select("user_id", *[F.when(F.size(c) > 0, F.col(c)).alias(c) for c in ("channels", "sources")])


def user_retention(parsed: DataFrame) -> DataFrame:
    """Per first active day and days since then: users of that first day, and how many were active again.

    A user is active on a day with an impression.  Days are reduced to one
    list per user, bounded by the days of the log, so no user is joined.
    """
    days = parsed.filter(F.col("action") == 0).groupBy("user_id").agg(F.collect_set("day").alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_since")).agg(
        F.count(F.lit(1)).cast("long").alias("n_active"))
    # All users of a first day are active on it, and one first day has a row per later day at most.
    n_users = F.max(F.when(F.col("days_since") == 0, F.col("n_active"))).over(Window.partitionBy("first_day"))
    return counts.select("first_day", "days_since", n_users.alias("n_users"), "n_active",
                         (F.col("n_active") / n_users).alias("retention"))


def user_portrait(raw_actions: DataFrame, articles: DataFrame) -> DataFrame:
    """Click rate and source interests per user; interests null when no click found a source."""
    rates = user_click_rate(raw_actions)
    interests = user_source_interests(raw_actions, articles)
    return rates.join(interests, "user_id", "left").select("user_id", "shows", "clicks", "rate", "interests")


def tag_vocabulary(articles: DataFrame) -> DataFrame:
    """Every distinct keyword tag of the table, numbered from 0 in code point order."""
    tags = articles.select(F.explode(keyword_tags("keywords")).alias("tag"))
    return dense_index(tags, ["tag"], "index", start=0)


def dau_estimate(parsed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users with a valid impression per day.

    Uses mergeable HLL sketches (``hll_sketch_agg``): with ``lg_config_k`` 14
    the relative standard error is about 0.8%, and small counts are held as
    exact coupon lists, so counts up to a few hundred come out exact.
    """
    return (
        parsed.filter(F.col("action") == 0)
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("dau_estimate"))
    )


def top_click_sources(raw_actions: DataFrame, articles: DataFrame, k: int = 20,
                      min_share: float = 0.045) -> DataFrame:
    """Most-clicked sources with their click counts, at most ``k`` rows.

    Clicks are reduced per doc before the article lookup and then per source,
    so the counts are exact at the cost of two small aggregates; every source
    above 5% of clicks is kept and none below ``min_share``.
    """
    per_doc = (
        raw_actions.filter(F.col("action") == 1)
        .groupBy(trimmed(F.col("doc_id")).alias("doc_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_source = per_doc.join(article_sources(articles), "doc_id").groupBy("source").agg(F.sum("n").alias("clicks"))
    total = per_source.agg(F.sum("clicks")).first()[0] or 0
    ranked = per_source.select("source", F.col("clicks").cast("double").alias("clicks_estimate"),
                               (F.col("clicks") / F.lit(max(total, 1))).alias("share"))
    top = ranked.filter(F.col("share") >= min_share).orderBy(F.desc("clicks_estimate"), "source").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("clicks_estimate"), "source"))
    return top.select("source", "clicks_estimate", rank.cast("int").alias("rank"))
