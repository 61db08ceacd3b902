"""Validation and parsing of raw tables, with a quarantine for bad rows.

Each ``parse_*`` function returns ``(parsed, quarantine)``: typed rows for
every valid input row (repeats kept) and the invalid rows unchanged.  Both
sides come from one validity expression, so parsed plus quarantined rows
always equal the input count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parse import (
    compact_millis_timestamp,
    compact_seconds_timestamp,
    iso_utc_timestamp,
    trimmed_or_null,
)
from strata.functions.text import keyword_tags, split_nonempty, trimmed


class Parsed(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def _split(raw: DataFrame, valid: Column, parsed_cols: list[Column]) -> Parsed:
    flag = F.coalesce(valid, F.lit(False))
    return Parsed(raw.filter(flag).select(*parsed_cols), raw.filter(~flag))


# --- news log -------------------------------------------------------------------------------

def action_columns() -> dict[str, Column]:
    """Trimmed ids, parsed time and the validity of one raw action row."""
    user = trimmed(F.col("user_id"))
    doc = trimmed(F.col("doc_id"))
    raw_time = F.col("action_time")
    # A padded text of 17 characters has no time of 17 digits in it, so only other lengths need trimming.
    ts = compact_millis_timestamp(F.when(F.length(raw_time) == 17, raw_time).otherwise(trimmed(raw_time)))
    valid = (user != "") & (doc != "") & F.col("action").isin(0, 1) & ts.isNotNull()
    return {"user_id": user, "doc_id": doc, "ts": ts, "valid": valid}


def parse_actions(raw: DataFrame) -> Parsed:
    """Valid rows: non-empty trimmed ids, action 0 or 1, a real 17-digit time."""
    c = action_columns()
    cols = [
        c["user_id"].alias("user_id"),
        c["doc_id"].alias("doc_id"),
        F.col("action").cast("int").alias("action"),
        c["ts"].alias("ts"),
        F.to_date(c["ts"]).alias("day"),
        F.col("ip"),
        F.col("received_at"),
    ]
    return _split(raw, c["valid"], cols)


def article_field_count(doc: Column, channel: Column, source: Column, keywords: Column) -> Column:
    """Position (0-4) of the last non-empty trimmed field among doc, channel, source, keywords."""
    def filled(c: Column) -> Column:
        return F.coalesce(trimmed(c) != "", F.lit(False))

    return (
        F.when(filled(keywords), 4)
        .when(filled(source), 3)
        .when(filled(channel), 2)
        .when(filled(doc), 1)
        .otherwise(0)
    )


def parse_articles(raw: DataFrame, min_fields: int = 4) -> Parsed:
    """Articles with at least ``min_fields`` fields and a doc id; tags from the keywords."""
    n = article_field_count(F.col("doc_id"), F.col("channel"), F.col("source"), F.col("keywords"))
    doc = trimmed_or_null("doc_id")
    valid = (n >= min_fields) & doc.isNotNull()
    cols = [
        doc.alias("doc_id"),
        trimmed_or_null("channel").alias("channel"),
        trimmed_or_null("source").alias("source"),
        keyword_tags("keywords").alias("tags"),
    ]
    return _split(raw, valid, cols)


# --- check-ins and pings --------------------------------------------------------------------

def parse_checkins(raw: DataFrame) -> Parsed:
    """Valid rows: exact ``yyyy-MM-ddTHH:mm:ssZ`` real time and both coordinates present."""
    ts = iso_utc_timestamp("checkin_time")
    valid = ts.isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    cols = [
        F.col("user_id"),
        ts.alias("ts"),
        F.to_date(ts).alias("day"),
        F.col("lat"),
        F.col("lon"),
        F.col("location_id"),
    ]
    return _split(raw, valid, cols)


def parse_cell_pings(raw: DataFrame) -> Parsed:
    """Valid rows: a real 14-digit time, a cell and a non-empty user id."""
    ts = compact_seconds_timestamp("ping_time")
    valid = ts.isNotNull() & F.col("cell_id").isNotNull() & (F.length(F.col("user_id")) > 0)
    cols = [F.col("user_id"), ts.alias("ts"), F.col("cell_id")]
    return _split(raw, valid, cols)


# --- catalogues -----------------------------------------------------------------------------

def parse_app_catalog(raw: DataFrame) -> DataFrame:
    """Keyword list (split on ``|``) and description tokens (split on ``,``), empty pieces dropped."""
    return raw.select(
        "package",
        "app_name",
        "category",
        split_nonempty("keywords", "|").alias("keywords"),
        split_nonempty("description", ",").alias("tokens"),
    )


def parse_baskets(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct trimmed non-empty items in order of first appearance; empty baskets dropped.  ``keep`` names further columns to carry."""
    pieces = F.transform(F.split(F.coalesce(F.col("items"), F.lit("")), ","), lambda x: trimmed(x))
    items = F.array_distinct(F.filter(pieces, lambda x: x != ""))
    return raw.select("basket_id", items.alias("items"), *keep).filter(F.size("items") > 0)


def parse_digit_bitmaps(raw: DataFrame) -> Parsed:
    """Valid rows: a label and exactly 64 characters of 0 or 1, as 64 doubles."""
    bits = F.col("bits")
    valid = F.col("label").isNotNull() & (F.length(bits) == 64) & bits.rlike("^[01]{64}")
    features = F.transform(F.split(bits, ""), lambda x: x.cast("double"))
    cols = [F.col("sample_id"), F.col("label"), features.alias("features")]
    return _split(raw, valid, cols)


def checked_ratings(raw: DataFrame) -> DataFrame:
    """Ratings unchanged, failing the job at the first row that lacks a field."""
    missing = F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("rating").isNull()
    guard = F.when(missing, F.raise_error(F.lit("ratings row lacks a field"))).otherwise(F.lit(True))
    return raw.filter(guard).select("user_id", "movie_id", "rating")
