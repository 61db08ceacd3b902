"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import new_output_dir

TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows up to which a table of a few numbers a row is broadcast; beyond it Spark joins by shuffling.
SMALL_ROWS = 20_000


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for one block of code."""
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@contextmanager
def tidy_shuffles(spark: SparkSession) -> Iterator[None]:
    """Lets Spark delete a query's shuffle files as soon as the query ends."""
    with settings(spark, {TIDY: "true"}):
        yield


def settled(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a fresh shared folder and read again.

    This cuts the lineage: whatever reads the result survives lost executors
    without repeating the steps before it, and its row order and values stay
    as they are however often it is read.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, f"llm/{name}")
    with tidy_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows, else as it is.  ``df`` should be settled."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def schema(df: DataFrame, columns: list, added: str) -> StructType:
    """The schema of some columns of ``df``, followed by the fields that ``added`` declares."""
    return StructType([*df.select(*columns).schema.fields, *StructType.fromDDL(added).fields])


def row_key(id_col: str, text: str) -> Column:
    """Tells rows apart that share an id, or have none, by their text.  Never null, sorted by id first."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"))
