"""Text exports of the logs: loading them into typed tables, with bad lines set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_output_dir
from strata.sources.sinks import write_table
from strata.sources.text_formats import EXPORT_LAYOUTS, checked_lines


def import_exports(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Loads the exports in ``folder``, one subfolder of text files per layout; returns the line counts and the output folder.

    The output folder has a typed table ``loaded/<layout>`` and the rejected lines,
    unchanged, as text under ``quarantine/<layout>``.  Each text is read once; both
    results and the counts come from one checked table.
    """
    out = new_output_dir(spark, "text_exports")
    counts = []
    for layout in EXPORT_LAYOUTS:
        write_table(checked_lines(spark, f"{folder}/{layout}", layout), f"{out}/checked/{layout}")
        checked = spark.read.parquet(f"{out}/checked/{layout}")
        good = F.col("fields").isNotNull()
        write_table(checked.filter(good).select("fields.*"), f"{out}/loaded/{layout}")
        checked.filter(~good).select("line").write.text(f"{out}/quarantine/{layout}")
        counts.append(checked.agg(F.lit(layout).alias("layout"), F.count(F.lit(1)).alias("n_lines"), F.count_if(good).alias("n_loaded"),
                                  F.count_if(~good).alias("n_rejected")))
    return reduce(DataFrame.union, counts), out
