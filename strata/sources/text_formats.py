"""Readers for the delimited text layouts the jobs were first written against.

Each reader returns the same columns as the typed table of the same name
(``strata.sources.tables.SCHEMAS``), so every parser and job applies
unchanged whether the input is Parquet or text.  Fields are split with
column expressions (``split``, ``regexp_extract``), so the text is parsed
inside generated JVM code.  Values that do not cast become null and are
caught by the same validation as the Parquet tables; rows of text layouts
without an id column get one from ``monotonically_increasing_id``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from strata.sources.tables import SCHEMAS


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def _at(parts: Column, i: int) -> Column:
    """The i-th (0-based) piece, or null when the line has fewer pieces."""
    return F.get(parts, i)


def _typed(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text, column ``value``."""
    return _lines(spark, path)


def read_checkins_text(spark: SparkSession, path: str) -> DataFrame:
    """``user<TAB>time<TAB>lat<TAB>lon<TAB>place``."""
    p = F.split(F.col("value"), "\t")
    return _typed(_lines(spark, path).select(
        _at(p, 0).alias("user_id"), _at(p, 1).alias("checkin_time"), _at(p, 2).try_cast("double").alias("lat"),
        _at(p, 3).try_cast("double").alias("lon"), _at(p, 4).alias("location_id")), "checkins")


def read_app_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """``package~name~category~keywords~description``; the description keeps any further ``~``."""
    p = F.split(F.col("value"), "~", 5)
    return _typed(_lines(spark, path).select(
        _at(p, 0).alias("package"), _at(p, 1).alias("app_name"), _at(p, 2).alias("category"),
        _at(p, 3).alias("keywords"), _at(p, 4).alias("description"), F.lit(None).alias("tagged_text")),
        "app_catalog")


SALES_FIELDS = ["style", "price", "rating", "size", "season", "neckline", "sleeve_length", "waistline", "material",
                "fabric_type", "decoration", "pattern_type", "recommendation", "mean_sale"]


def read_sales_text(spark: SparkSession, path: str) -> DataFrame:
    """``id~`` followed by 14 space-separated fields in ``SALES_FIELDS`` order."""
    head = F.split(F.col("value"), "~", 2)
    p = F.split(_at(head, 1), " ")
    cols = [_at(head, 0).try_cast("bigint").alias("dress_id")]
    for i, name in enumerate(SALES_FIELDS):
        c = _at(p, i)
        if name == "rating":
            c = c.try_cast("double")
        elif name in ("recommendation", "mean_sale"):
            c = c.try_cast("int")
        cols.append(c.alias(name))
    return _typed(_lines(spark, path).select(*cols), "dress_attributes")


def read_baskets_text(spark: SparkSession, path: str) -> DataFrame:
    """``basket_id items``, separated by a space or a tab; items stay one comma-separated text."""
    v = F.col("value")
    return _typed(_lines(spark, path).select(
        F.regexp_extract(v, r"^([^ \t]*)", 1).alias("basket_id"),
        F.when(v.rlike(r"[ \t]"), F.regexp_extract(v, r"^[^ \t]*[ \t](.*)$", 1)).alias("items")), "baskets")


def read_titles_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``id,title,year`` (or ``id~title`` with ``sep='~'``, which has no year)."""
    p = F.split(F.col("value"), "~" if sep == "~" else ",", 3 if sep != "~" else 2)
    year = F.lit(None) if sep == "~" else _at(p, 2).try_cast("int")
    return _typed(_lines(spark, path).select(
        _at(p, 0).try_cast("bigint").alias("movie_id"), _at(p, 1).alias("title"), year.alias("year")),
        "movie_titles")


def read_ratings_text(spark: SparkSession, path: str) -> DataFrame:
    """``user,item,rating``: exactly three fields, or the job fails."""
    p = F.split(F.col("value"), ",")
    short = F.raise_error(F.concat(F.lit("ratings line without three fields: "), F.col("value")))
    guard = F.when(F.size(p) != 3, short).otherwise(F.lit(True))
    return _typed(_lines(spark, path).filter(guard).select(
        _at(p, 0).try_cast("bigint").alias("user_id"),
        _at(p, 1).try_cast("bigint").alias("movie_id"), _at(p, 2).try_cast("float").alias("rating")), "ratings")


def read_digit_bitmaps_text(spark: SparkSession, path: str) -> DataFrame:
    """``label bits``: a label, a space, then one character per feature."""
    p = F.split(F.col("value"), " ", 2)
    return _typed(_lines(spark, path).select(
        F.monotonically_increasing_id().alias("sample_id"), _at(p, 0).try_cast("int").alias("label"),
        _at(p, 1).alias("bits")), "digit_bitmaps")


def read_actions_text(spark: SparkSession, path: str) -> DataFrame:
    """``user~doc~action~time~ip``; arrival time is not part of the layout and stays null."""
    p = F.split(F.col("value"), "~")
    return _typed(_lines(spark, path).select(
        _at(p, 0).alias("user_id"), _at(p, 1).alias("doc_id"), _at(p, 2).try_cast("int").alias("action"),
        _at(p, 3).alias("action_time"), _at(p, 4).alias("ip"), F.lit(None).alias("received_at")), "actions")


def read_articles_text(spark: SparkSession, path: str) -> DataFrame:
    """``doc~channel~source~keywords``; trailing empty fields read as empty text."""
    p = F.split(F.col("value"), "~", 4)
    return _typed(_lines(spark, path).select(
        _at(p, 0).alias("doc_id"), _at(p, 1).alias("channel"), _at(p, 2).alias("source"),
        _at(p, 3).alias("keywords")), "articles")


CREDIT_FIELDS = ["label", "gender", "age", "years_married", "children", "house_number", "capital_level",
                 "fa_car_number", "pa_car_number"]


def read_credit_text(spark: SparkSession, path: str) -> DataFrame:
    """Nine comma-separated numbers, trimmed, in ``CREDIT_FIELDS`` order."""
    p = F.split(F.col("value"), ",")
    return _typed(_lines(spark, path).select(
        F.monotonically_increasing_id().alias("applicant_id"),
        *[F.trim(_at(p, i)).try_cast("double").alias(n) for i, n in enumerate(CREDIT_FIELDS)]),
        "credit_applicants")


def read_congestion_text(spark: SparkSession, path: str) -> DataFrame:
    """``link;work_flag;hour;level``."""
    p = F.split(F.col("value"), ";")
    return _typed(_lines(spark, path).select(
        _at(p, 0).alias("link_id"), _at(p, 1).try_cast("int").alias("work_flag"),
        _at(p, 2).try_cast("double").alias("hour"), _at(p, 3).try_cast("int").alias("level")), "road_congestion")


def read_cell_pings_text(spark: SparkSession, path: str) -> DataFrame:
    """``time,cell,user``."""
    p = F.split(F.col("value"), ",")
    return _typed(_lines(spark, path).select(
        _at(p, 0).alias("ping_time"), _at(p, 1).try_cast("bigint").alias("cell_id"), _at(p, 2).alias("user_id")),
        "cell_pings")


# --- checked imports ---------------------------------------------------------------------------

# Field order and separator of text exports, and what their numbers must look like.
EXPORT_LAYOUTS = {
    "checkins": (["user_id", "checkin_time", "lat", "lon", "location_id"], "\t"),
    "actions": (["user_id", "doc_id", "action", "action_time", "ip"], "~"),
    "cell_pings": (["ping_time", "cell_id", "user_id"], ","),
    "road_congestion": (["link_id", "work_flag", "hour", "level"], ";"),
}
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def export_schema(layout: str) -> StructType:
    """The typed columns of one export layout, in field order."""
    return StructType([SCHEMAS[layout][name] for name in EXPORT_LAYOUTS[layout][0]])


def checked_lines(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Every line under ``path`` as it is (``line``), with its typed ``fields``, null for a line that does not fit the layout.

    A line fits if it has exactly the layout's number of fields, and a number
    that its type can hold wherever the layout has one.  Text is taken as it
    is: white space stays, quotes have no meaning, and times are not looked at.
    """
    separator = EXPORT_LAYOUTS[layout][1]
    lines = spark.read.schema("line string").option("lineSep", "\n").text(path)
    parts = lines.select("line", F.split("line", re.escape(separator), -1).alias("parts"))
    typed, fits = [], F.size("parts") == len(export_schema(layout))
    for i, field in enumerate(export_schema(layout)):
        text = F.get("parts", i)
        value = text if field.dataType == StringType() else text.try_cast(field.dataType)
        if field.dataType != StringType():
            whole = isinstance(field.dataType, IntegralType)
            fits = fits & text.rlike(WHOLE_NUMBER if whole else NUMBER) & value.isNotNull()
        typed.append(value.alias(field.name))
    return parts.select("line", F.when(fits, F.struct(*typed)).alias("fields"))
