"""News jobs over a folder holding ``actions`` and ``articles``.

Each function takes ``(spark, root)`` and returns a DataFrame.  Jobs that
must persist results write them under a fresh folder from
``strata.session.new_output_dir`` and return the written table read back, so
the caller's action does not recompute the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import engagement as eng
from strata.operators import learning
from strata.session import new_output_dir
from strata.sources import parse_actions, parse_articles, read_table
from strata.sources.keyed import KeyedTable
from strata.sources.sinks import write_delimited, write_libsvm, write_report, write_table

log = logging.getLogger(__name__)


def _parsed_actions(spark: SparkSession, root: str) -> DataFrame:
    return parse_actions(read_table(spark, root, "actions")).rows


def action_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse the raw log, write the parsed rows and the quarantine, return the parsed table."""
    out = new_output_dir(spark, "action_log_ingest")
    parsed = parse_actions(read_table(spark, root, "actions"))
    write_table(parsed.rows, f"{out}/parsed")
    write_table(parsed.quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/parsed")


def valid_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Rows of (user, doc, day) groups holding an impression."""
    return eng.valid_actions(_parsed_actions(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return eng.daily_active_users(_parsed_actions(spark, root))


def dau_summary(spark: SparkSession, root: str) -> DataFrame:
    return eng.dau_summary(eng.daily_active_users(_parsed_actions(spark, root)))


def daily_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Parse and save the log, count daily active users, save the counts and report mean and variance."""
    out = new_output_dir(spark, "daily_activity_report")
    parsed = parse_actions(read_table(spark, root, "actions")).rows
    write_table(parsed.select("user_id", "doc_id", "action", "ts", "day", "ip"), f"{out}/parsed_log")
    log_rows = spark.read.parquet(f"{out}/parsed_log")
    write_table(eng.daily_active_users(log_rows), f"{out}/daily_active_users")
    dau = spark.read.parquet(f"{out}/daily_active_users")
    summary = eng.dau_summary(dau).first()
    report = {"n_days": summary["n_days"], "mean_dau": summary["mean_dau"], "var_dau": summary["var_dau"]}
    log.info("daily active users: %s", report)
    write_report(spark, f"{out}/report", report)
    return dau


def user_click_rate(spark: SparkSession, root: str) -> DataFrame:
    return eng.user_click_rate(read_table(spark, root, "actions"))


def user_source_interests(spark: SparkSession, root: str) -> DataFrame:
    return eng.user_source_interests(read_table(spark, root, "actions"), read_table(spark, root, "articles"))


def user_channel_interests(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per article channel and per source, as two lists per user."""
    return eng.user_channel_interests(read_table(spark, root, "actions"), read_table(spark, root, "articles"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users come back each number of days after their first active day."""
    return eng.user_retention(_parsed_actions(spark, root))


def user_portrait(spark: SparkSession, root: str) -> DataFrame:
    """Click rates and source interests per user; rates saved as delimited text, portraits as a table."""
    out = new_output_dir(spark, "user_portrait")
    portrait = eng.user_portrait(read_table(spark, root, "actions"), read_table(spark, root, "articles"))
    write_table(portrait, f"{out}/portrait")
    saved = spark.read.parquet(f"{out}/portrait")
    write_delimited(saved.select("user_id", "shows", "clicks", "rate"), f"{out}/click_rates", sep=",")
    write_table(saved.select("user_id", "interests").filter(F.col("interests").isNotNull()), f"{out}/interests")
    return saved


def article_ingest(spark: SparkSession, root: str, min_fields: int = 4) -> DataFrame:
    """Trimmed article attributes and tags; short rows go to a quarantine table."""
    out = new_output_dir(spark, "article_ingest")
    parsed = parse_articles(read_table(spark, root, "articles"), min_fields=min_fields)
    write_table(parsed.rows, f"{out}/articles")
    write_table(parsed.quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/articles")


def upsert_articles(spark: SparkSession, table: str, articles: DataFrame) -> DataFrame:
    """Merges raw article rows into the article table under ``table`` and returns the table as it is then.

    Only articles that are new or get a greater value are written; all others
    stay untouched.  A folder that does not exist yet becomes a new table.
    """
    current = KeyedTable(spark, table, "doc_id string, channel string, source string, keywords string", ["doc_id"])
    incoming = eng.current_articles(articles)
    known = current.read()
    merged = eng.merge_articles(known.join(incoming, "doc_id", "left_semi"), incoming)
    current.append(merged.subtract(known), current.next_batch())
    return current.read()


def tag_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return eng.tag_vocabulary(read_table(spark, root, "articles"))


def dau_approx(spark: SparkSession, root: str) -> DataFrame:
    return eng.dau_estimate(_parsed_actions(spark, root))


def source_click_share_approx(spark: SparkSession, root: str) -> DataFrame:
    return eng.top_click_sources(read_table(spark, root, "actions"), read_table(spark, root, "articles"))


def click_training_data(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Tag-feature examples with a 70/30 split, written as LIBSVM train and test files."""
    out = new_output_dir(spark, "click_training_data")
    examples, vocab = learning.click_examples(
        read_table(spark, root, "actions", row_key=True), read_table(spark, root, "articles"), seed=seed
    )
    write_table(vocab, f"{out}/vocabulary")
    write_table(examples, f"{out}/examples")
    saved = spark.read.parquet(f"{out}/examples")
    for part in ("train", "test"):
        rows = saved.filter(F.col("split") == part).select(F.col("label").cast("double").alias("label"), "tag_index")
        write_libsvm(rows, f"{out}/{part}", "label", "tag_index")
    return saved


def click_model(spark: SparkSession, root: str, seed: int = 7, reg: float = 0.01) -> DataFrame:
    """Logistic click model on binary tag features; scores every example and reports the test AUC."""
    out = new_output_dir(spark, "click_model")
    examples, vocab = learning.click_examples(
        read_table(spark, root, "actions", row_key=True), read_table(spark, root, "articles"), seed=seed
    )
    write_table(examples, f"{out}/examples")
    saved = spark.read.parquet(f"{out}/examples")
    n_features = spark.read.parquet(f"{out}/examples").agg(F.max(F.array_max("tag_index"))).first()[0]
    scored = learning.click_model_scores(saved, (n_features or 0) + 1, reg=reg)
    write_table(scored, f"{out}/scores")
    result = spark.read.parquet(f"{out}/scores")
    from strata.operators.evaluation import roc_auc

    auc = roc_auc(result.filter(F.col("split") == "test"), "score", "label").first()
    write_report(spark, f"{out}/report", {"test_auc": auc["auc"], "n_pos": auc["n_pos"], "n_neg": auc["n_neg"]})
    write_delimited(result.filter(F.col("split") == "test").select("score", "label"), f"{out}/test_scores")
    return result


def click_model_auc(spark: SparkSession, root: str, seed: int = 7, reg: float = 0.01) -> DataFrame:
    """Held-out ROC AUC of the click model (ties count one half), as a one-row table."""
    from strata.operators.evaluation import roc_auc

    scores = click_model(spark, root, seed=seed, reg=reg)
    return roc_auc(scores.filter(F.col("split") == "test"), "score", "label")


# --- reference SQL (DuckDB) for the exact jobs above; tables are registered as views by name ----------

VALID_ACTIONS_SQL = """
WITH parsed AS (
  SELECT trim(user_id) AS user_id, trim(doc_id) AS doc_id, action,
         CASE WHEN regexp_full_match(trim(action_time), '[0-9]{17}')
              THEN try_strptime(trim(action_time), '%Y%m%d%H%M%S%g') END AS ts,
         ip, received_at
  FROM actions
)
SELECT user_id, doc_id, action, ts, CAST(ts AS DATE) AS day, ip, received_at
FROM parsed
WHERE user_id <> '' AND doc_id <> '' AND action IN (0, 1) AND ts IS NOT NULL
"""

ACTION_LOG_SQL = VALID_ACTIONS_SQL

VALID_CLICKS_SQL = f"""
WITH v AS ({VALID_ACTIONS_SQL}),
imp AS (SELECT DISTINCT user_id, doc_id, day FROM v WHERE action = 0)
SELECT v.user_id, v.doc_id, v.day, v.action
FROM v SEMI JOIN imp USING (user_id, doc_id, day)
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH v AS ({VALID_ACTIONS_SQL})
SELECT day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau FROM v WHERE action = 0 GROUP BY day
"""

DAU_SUMMARY_SQL = f"""
WITH d AS ({DAILY_ACTIVE_USERS_SQL})
SELECT CAST(count(dau) AS BIGINT) AS n_days, avg(dau) AS mean_dau,
       CASE WHEN count(dau) = 1 THEN 0.0 ELSE var_samp(dau) END AS var_dau
FROM d
"""

USER_CLICK_RATE_SQL = """
WITH a AS (SELECT trim(user_id) AS user_id, action FROM actions WHERE action IN (0, 1) AND trim(user_id) <> '')
SELECT user_id,
       CAST(count(*) FILTER (WHERE action = 0) AS BIGINT) AS shows,
       CAST(count(*) FILTER (WHERE action = 1) AS BIGINT) AS clicks,
       coalesce(CAST(count(*) FILTER (WHERE action = 1) AS DOUBLE)
                / nullif(count(*) FILTER (WHERE action = 0), 0), 0.0) AS rate
FROM a GROUP BY user_id
"""

_SOURCES_SQL = """
SELECT trim(doc_id) AS doc_id, max(trim(source)) AS source FROM articles
WHERE trim(doc_id) <> '' AND trim(source) <> '' GROUP BY trim(doc_id)
"""

USER_SOURCE_INTERESTS_SQL = f"""
WITH s AS ({_SOURCES_SQL}),
c AS (SELECT trim(a.user_id) AS user_id, s.source, CAST(count(*) AS BIGINT) AS n
      FROM actions a JOIN s ON trim(a.doc_id) = s.doc_id
      WHERE a.action = 1 AND trim(a.user_id) <> '' GROUP BY 1, 2)
SELECT user_id, list({{'tag': source, 'n': n}} ORDER BY source) AS interests FROM c GROUP BY user_id
"""

USER_PORTRAIT_SQL = f"""
WITH r AS ({USER_CLICK_RATE_SQL}), i AS ({USER_SOURCE_INTERESTS_SQL})
SELECT r.user_id, r.shows, r.clicks, r.rate, i.interests FROM r LEFT JOIN i USING (user_id)
"""

USER_CHANNEL_INTERESTS_SQL = """
WITH t AS (SELECT trim(doc_id) AS doc_id, max(CASE WHEN trim(channel) <> '' THEN trim(channel) END) AS channel,
                  max(CASE WHEN trim(source) <> '' THEN trim(source) END) AS source
           FROM articles WHERE trim(doc_id) <> '' GROUP BY 1),
c AS (SELECT trim(user_id) AS user_id, t.channel, t.source FROM actions a JOIN t ON trim(a.doc_id) = t.doc_id
      WHERE action = 1 AND trim(user_id) <> ''),
k AS (SELECT user_id, list({'tag': channel, 'n': n} ORDER BY channel) AS channels
      FROM (SELECT user_id, channel, count(*) AS n FROM c WHERE channel IS NOT NULL GROUP BY ALL) GROUP BY user_id),
s AS (SELECT user_id, list({'tag': source, 'n': n} ORDER BY source) AS sources
      FROM (SELECT user_id, source, count(*) AS n FROM c WHERE source IS NOT NULL GROUP BY ALL) GROUP BY user_id)
SELECT user_id, channels, sources FROM k FULL JOIN s USING (user_id)
"""

USER_RETENTION_SQL = f"""
WITH v AS ({VALID_ACTIONS_SQL}),
d AS (SELECT DISTINCT user_id, day FROM v WHERE action = 0),
f AS (SELECT user_id, min(day) AS first_day, count(*) AS n FROM d GROUP BY user_id),
u AS (SELECT first_day, count(*) AS n_users FROM f GROUP BY first_day)
SELECT f.first_day, CAST(d.day - f.first_day AS INTEGER) AS days_since, u.n_users, count(*) AS n_active,
       count(*) / u.n_users AS retention
FROM d JOIN f USING (user_id) JOIN u ON u.first_day = f.first_day GROUP BY f.first_day, d.day, u.n_users
"""

TAG_VOCABULARY_SQL = """
WITH items AS (SELECT unnest(string_split(keywords, ' ')) AS item FROM articles WHERE keywords IS NOT NULL),
tags AS (SELECT DISTINCT split_part(item, ':', 1) AS tag FROM items WHERE item <> '' AND split_part(item, ':', 1) <> '')
SELECT tag, CAST(row_number() OVER (ORDER BY tag) - 1 AS INTEGER) AS index FROM tags
"""

ARTICLE_UPSERT_SQL = """
SELECT trim(doc_id) AS doc_id,
       max(CASE WHEN trim(channel) <> '' THEN trim(channel) END) AS channel,
       max(CASE WHEN trim(source) <> '' THEN trim(source) END) AS source,
       max(CASE WHEN trim(keywords) <> '' THEN trim(keywords) END) AS keywords
FROM articles WHERE trim(doc_id) <> '' GROUP BY trim(doc_id)
"""

ARTICLE_INGEST_SQL = """
WITH a AS (
  SELECT *, CASE WHEN coalesce(trim(keywords), '') <> '' THEN 4 WHEN coalesce(trim(source), '') <> '' THEN 3
                 WHEN coalesce(trim(channel), '') <> '' THEN 2 WHEN coalesce(trim(doc_id), '') <> '' THEN 1
                 ELSE 0 END AS n_fields
  FROM articles
), t AS (
  SELECT *, list_filter(list_transform(list_filter(string_split(coalesce(keywords, ''), ' '), lambda x: x <> ''),
                                       lambda x: split_part(x, ':', 1)), lambda x: x <> '') AS heads
  FROM a WHERE n_fields >= 4 AND trim(doc_id) <> ''
)
SELECT nullif(trim(doc_id), '') AS doc_id, nullif(trim(channel), '') AS channel, nullif(trim(source), '') AS source,
       list_filter(heads, lambda x, i: list_position(heads, x) = i) AS tags
FROM t
"""

DAU_LATE_CUTOFF_SQL = f"""
WITH v AS ({VALID_ACTIONS_SQL}),
m AS (SELECT *, max(ts) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                              EXCLUDE GROUP) AS seen_max
      FROM v)
SELECT day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau FROM m
WHERE action = 0 AND (seen_max IS NULL OR ts >= seen_max - INTERVAL 2 HOUR)
GROUP BY day
"""
