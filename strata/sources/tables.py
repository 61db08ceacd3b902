"""Typed readers for the raw tables.

Every table is read with an explicit schema, so a file with drifted columns
fails at the scan instead of deep inside a job, and Catalyst can push filters
and prune columns straight into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from strata.functions.splits import with_row_key


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

SCHEMAS: dict[str, StructType] = {
    "actions": _schema(("user_id", S), ("doc_id", S), ("action", I), ("action_time", S), ("ip", S),
                       ("received_at", TimestampNTZType())),
    "articles": _schema(("doc_id", S), ("channel", S), ("source", S), ("keywords", S)),
    "checkins": _schema(("user_id", S), ("checkin_time", S), ("lat", D), ("lon", D), ("location_id", S)),
    "cell_pings": _schema(("ping_time", S), ("cell_id", L), ("user_id", S)),
    "road_congestion": _schema(("link_id", S), ("work_flag", I), ("hour", D), ("level", I)),
    "movie_titles": _schema(("movie_id", L), ("title", S), ("year", I)),
    "ratings": _schema(("user_id", L), ("movie_id", L), ("rating", FloatType())),
    "timed_ratings": _schema(("user_id", L), ("movie_id", L), ("rating", FloatType()), ("rated_at", TimestampNTZType())),
    "baskets": _schema(("basket_id", S), ("items", S)),
    "app_catalog": _schema(("package", S), ("app_name", S), ("category", S), ("keywords", S),
                           ("description", S), ("tagged_text", S)),
    "dress_attributes": _schema(("dress_id", L), ("style", S), ("price", S), ("rating", D), ("size", S),
                                ("season", S), ("neckline", S), ("sleeve_length", S), ("waistline", S),
                                ("material", S), ("fabric_type", S), ("decoration", S), ("pattern_type", S),
                                ("recommendation", I), ("mean_sale", I)),
    "credit_applicants": _schema(("applicant_id", L), ("label", D), ("gender", D), ("age", D),
                                 ("years_married", D), ("children", D), ("house_number", D),
                                 ("capital_level", D), ("fa_car_number", D), ("pa_car_number", D)),
    "digit_bitmaps": _schema(("sample_id", L), ("label", I), ("bits", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, row_key: bool = False) -> DataFrame:
    """Reads table ``name`` under folder ``root`` with its explicit schema.

    With ``row_key`` a stable per-row key is added (see ``with_row_key``),
    used for reproducible per-row random splits.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return with_row_key(df) if row_key else df
