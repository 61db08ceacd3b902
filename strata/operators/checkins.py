"""Check-in exploration: activity profiles, summaries, correlations and step distances."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import haversine_km
from strata.functions.numbering import next_in_order

PROFILE_MEASURES = ["n_checkins", "n_days", "n_locations"]


def activity_profile(checkins: DataFrame) -> DataFrame:
    """Per user: valid check-ins (repeats included), distinct days and distinct places.

    The three aggregates run in one pass; Catalyst expands the two distinct
    counts so each is computed after a shuffle on (user, value).
    """
    return checkins.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_checkins"),
        F.count_distinct("day").cast("long").alias("n_days"),
        F.count_distinct("location_id").cast("long").alias("n_locations"),
    )


def approx_activity_profile(checkins: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact check-in count with HLL-sketch estimates of distinct days and places."""
    def est(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("double")

    return checkins.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_checkins"),
        est(F.unix_date("day")).alias("n_days_estimate"),
        F.coalesce(est(F.col("location_id")), F.lit(0.0)).alias("n_locations_estimate"),
    )


def column_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean, sample variance (0 for one row, null for none) and non-zero count per column.

    One aggregate pass computes all statistics; ``stack`` turns the single
    row into one row per column.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        n = F.count(x)
        aggs += [
            F.avg(x).alias(f"{c}__mean"),
            F.when(n == 1, F.lit(0.0)).otherwise(F.var_samp(x)).alias(f"{c}__var"),
            F.count_if(x != 0).cast("long").alias(f"{c}__nz"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__mean`, `{c}__var`, `{c}__nz`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) as (column, mean, variance, n_nonzero)").select(
        "column", "mean", "variance", F.coalesce(F.col("n_nonzero"), F.lit(0)).cast("long").alias("n_nonzero")
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, diagonal included, in one aggregate pass.

    Null when either column is constant or there are fewer than two rows.
    """
    aggs = []
    for a in cols:
        aggs.append(F.stddev_samp(F.col(a).cast("double")).alias(f"{a}__sd"))
    for a, b in product(cols, cols):
        aggs.append(F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}__cov"))
    wide = df.agg(*aggs)
    exprs = []
    for a, b in product(cols, cols):
        denom = f"`{a}__sd` * `{b}__sd`"
        exprs.append(
            f"'{a}', '{b}', case when {denom} > 0 then try_divide(`{a}__{b}__cov`, {denom}) end"
        )
    return wide.selectExpr(f"stack({len(exprs)}, {', '.join(exprs)}) as (col_a, col_b, corr)").select(
        "col_a", "col_b", F.col("corr").cast("double").alias("corr")
    )


def step_distances(checkins: DataFrame) -> DataFrame:
    """Great-circle km from each check-in to the same user's next one in time.

    Rows are ordered per user by time, then lat, lon and place; each row is
    paired with its successor through a range-partitioned ``lead`` (see
    ``next_in_order``), so a user with a large share of all check-ins is
    spread over many tasks.  The last row of a user has none and is dropped.
    """
    rows = checkins.select("user_id", "ts", "lat", "lon", "location_id")
    nxt = next_in_order(rows, ["user_id"], ["ts", "lat", "lon", "location_id"], ["ts", "lat", "lon"]) \
        .filter(F.col("next_ts").isNotNull())
    return nxt.select(
        "user_id", "ts", "next_ts",
        haversine_km("lat", "lon", "next_lat", "next_lon").alias("km"),
    )
