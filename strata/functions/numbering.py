"""Dense numbering and running totals without a single-partition window.

A global ``row_number()`` puts every row in one task.  Both helpers here
range-partition the keys instead, number or total the rows inside each
partition, and add the sizes (or totals) of the earlier partitions.  Only one
row per partition travels to a small offsets table, so the work spreads over
the cluster whatever the number of keys.  The range-partitioned keys are
checkpointed to the shared checkpoint folder, which fixes partition ids and
positions and cuts the lineage before they are read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the record position in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def dense_index(df: DataFrame, key_cols: list[str], index_col: str = "index", start: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """One row per distinct key, numbered ``start, start+1, ...`` in ascending key order, without gaps."""
    checkpoint_dir(df.sparkSession)
    keys = df.select(*key_cols).distinct()
    ranged = keys.repartitionByRange(_partitions(df, num_partitions), *key_cols).sortWithinPartitions(*key_cols)
    tagged = ranged.select(
        *key_cols,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a handful of rows whatever the data size.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *key_cols, (F.col("_offset") + position + F.lit(start)).cast("int").alias(index_col)
    )


def exclusive_running_totals(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str],
                             suffix: str = "_before", num_partitions: int | None = None,
                             how: str = "sum") -> DataFrame:
    """Adds, per row, the sum (or max, with ``how="max"``) of each value column over earlier rows of its group.

    ``order_col`` must be distinct within a group (aggregate first).  The rows
    are range-partitioned on ``group_cols + [order_col]``; totals inside a
    partition come from a window partitioned by (partition id, group), and
    totals of earlier partitions from a table with one row per partition and
    group.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(_partitions(df, num_partitions), *group_cols, order_col)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    fn = {"sum": F.sum, "max": F.max}[how]

    def fill(c):
        return F.coalesce(c, F.lit(0)) if how == "sum" else c

    def combine(a, b):
        return a + b if how == "sum" else F.greatest(a, b)

    inside = Window.partitionBy("_pid", *group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[fill(fn(v).over(inside)).alias(f"_in_{v}") for v in value_cols])
    totals = ranged.groupBy("_pid", *group_cols).agg(*[fn(v).alias(f"_tot_{v}") for v in value_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *group_cols, *[fill(fn(f"_tot_{v}").over(earlier)).alias(f"_off_{v}") for v in value_cols],
    )
    joined = local.join(offsets, ["_pid", *group_cols])
    return joined.select(
        *df.columns, *[combine(F.col(f"_in_{v}"), F.col(f"_off_{v}")).alias(f"{v}{suffix}") for v in value_cols]
    )


def expand_counts(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Repeats each row ``count_col`` times (dropping the column), never building an array above ``chunk``.

    Aggregating repeated rows to counts before a shuffle and expanding them
    afterwards moves one row per distinct value instead of every copy.
    """
    n = F.col(count_col).cast("long")
    keep = [c for c in df.columns if c != count_col]
    blocks = df.filter(n > 0).select(
        *keep, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk))).alias("_k"))
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_k") * chunk)
    return blocks.select(*keep, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i")).drop("_i")


def next_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str],
                  prefix: str = "next_", num_partitions: int | None = None) -> DataFrame:
    """Adds, per row, the values of the following row of its group in ``order_cols`` order.

    A window partitioned by the group alone would sort a hot group in one
    task.  Here rows are range-partitioned on (group, order), so a large
    group spans many partitions; ``lead`` runs inside each (partition, group)
    slice, and the last row of a slice takes the first row of the group's
    next slice, found in a table with one row per (partition, group).  The
    last row of a group gets nulls.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(_partitions(df, num_partitions), *group_cols, *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
    local = ranged.select(
        "*", F.lead(F.lit(1)).over(inside).isNull().alias("_last"),
        *[F.lead(v).over(inside).alias(f"_lead_{v}") for v in value_cols],
    )
    head = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                    *[F.col(v).alias(f"_v_{v}") for v in value_cols])
    firsts = ranged.groupBy("_pid", *group_cols).agg(F.min(head).alias("_first"))
    following = Window.partitionBy(*group_cols).orderBy("_pid")
    nexts = firsts.select("_pid", *group_cols, F.lead("_first").over(following).alias("_next_first"))
    joined = local.join(nexts, ["_pid", *group_cols])
    return joined.select(
        *df.columns,
        *[F.when(F.col("_last"), F.col("_next_first")[f"_v_{v}"]).otherwise(F.col(f"_lead_{v}")).alias(f"{prefix}{v}")
          for v in value_cols],
    )
