"""Writers: tables, delimited text, LIBSVM text and small reports.

Writers never delete anything: callers pass fresh folders (see
``strata.session.new_output_dir``) and ``mode`` defaults to ``errorifexists``.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False,
                    mode: str = "errorifexists", header: bool = False) -> str:
    """Delimited text.  ``single_file`` asks for one output file, which funnels the write into one task."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("sep", sep).option("header", str(header).lower()).csv(path)
    return path


def write_lines(df: DataFrame, path: str, columns: list[str], sep: str, mode: str = "errorifexists") -> str:
    """One line of unquoted fields per row, null as nothing.

    Rows whose text holds the separator or a line break are left out: without
    quotes, nobody could read them back.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    broken = [F.contains(t, F.lit(mark)) for t in texts for mark in (sep, "\r", "\n")]
    df.filter(~reduce(Column.__or__, broken)).select(F.concat_ws(sep, *texts).alias("value")).write.mode(mode).text(path)
    return path


def libsvm_line(label: Column, indices: Column, values: Column, one_based: bool = True) -> Column:
    """``label i:v i:v ...`` with ascending indices; 0-based input indices become 1-based."""
    shift = 1 if one_based else 0
    pairs = F.transform(
        F.arrays_zip(indices.alias("i"), values.alias("v")),
        lambda p: F.concat((p["i"] + F.lit(shift)).cast("string"), F.lit(":"), p["v"].cast("string")),
    )
    body = F.array_join(pairs, " ")
    return F.when(F.size(indices) > 0, F.concat(label.cast("string"), F.lit(" "), body)).otherwise(
        label.cast("string")
    )


def write_libsvm(df: DataFrame, path: str, label: str, indices: str, values: str | None = None,
                 mode: str = "errorifexists") -> str:
    """LIBSVM text from a label and aligned 0-based index / value arrays (values default to 1)."""
    vals = F.col(values) if values else F.transform(F.col(indices), lambda _: F.lit(1))
    df.select(libsvm_line(F.col(label), F.col(indices), vals).alias("value")).write.mode(mode).text(path)
    return path


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def write_report(spark: SparkSession, path: str, report: dict) -> str:
    """A small JSON report (a handful of numbers) written as one text file."""
    spark.createDataFrame([(json.dumps(report, sort_keys=True, default=str),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)
    return path
