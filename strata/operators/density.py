"""Density clustering (DBSCAN) of many independent point sets, as Spark joins.

Each key (for example a user) is clustered on its own.  The job never holds a
key's points in one task:

1. Identical coordinates collapse to one weighted point, so a place visited a
   million times is one row.
2. Points are bucketed in a grid whose cell is slightly wider than ``eps``;
   candidate neighbours come from an equi-join on (key, neighbouring cell)
   and are kept when their exact distance is at most ``eps``.
3. Weighted neighbour counts (the point itself included) mark core points.
4. Core points linked by neighbour pairs form clusters, found by label
   propagation for all keys at once: labels start as the point itself and
   take the least label among neighbours, combined with pointer jumping (a
   point takes its label's label) so long chains converge in few rounds;
   every round is checkpointed to the shared folder.  A component's label is
   its least (lon, lat) point.
5. Clusters are numbered per key from 1 by their least core point (lon, then
   lat); a non-core point next to a core point is a border point of the
   lowest-numbered adjacent cluster; the rest are noise.

For the haversine metric the grid is built on 3-D unit vectors, where the
chord length grows with the great-circle distance, so the grid is safe at
the poles and across the date line.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.geo import EARTH_RADIUS_KM, haversine_km
from strata.session import checkpoint_dir

_WIDEN = 1.0 + 1e-9  # grid cells a hair wider than the threshold, so no neighbour falls two cells away


def _grid(points: DataFrame, metric: str, eps: float) -> tuple[DataFrame, list[str]]:
    if metric == "euclidean":
        cell = eps * _WIDEN
        out = points.select("*", F.floor(F.col("lon") / cell).alias("g0"), F.floor(F.col("lat") / cell).alias("g1"))
        return out, ["g0", "g1"]
    if metric == "haversine":
        chord = 2.0 * math.sin(min(math.pi / 2, eps / (2.0 * EARTH_RADIUS_KM)))
        cell = chord * _WIDEN
        lat, lon = F.radians("lat"), F.radians("lon")
        x, y, z = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
        out = points.select(
            "*", F.floor(x / cell).alias("g0"), F.floor(y / cell).alias("g1"), F.floor(z / cell).alias("g2")
        )
        return out, ["g0", "g1", "g2"]
    raise ValueError(f"unknown metric {metric!r}")


def _distance(metric: str):
    if metric == "euclidean":
        return F.sqrt(F.pow(F.col("lon") - F.col("n_lon"), 2) + F.pow(F.col("lat") - F.col("n_lat"), 2))
    return haversine_km("lat", "lon", "n_lat", "n_lon")


def neighbour_pairs(points: DataFrame, keys: list[str], eps: float, metric: str) -> DataFrame:
    """Directed pairs of distinct-coordinate points within ``eps`` (each point pairs with itself)."""
    gridded, gcols = _grid(points, metric, eps)
    probe = gridded
    for g in gcols:
        probe = probe.withColumn(g, F.explode(F.array(F.col(g) - 1, F.col(g), F.col(g) + 1)))
    other = gridded.select(*keys, *gcols, F.col("lon").alias("n_lon"), F.col("lat").alias("n_lat"),
                           F.col("w").alias("n_w"))
    pairs = probe.select(*keys, *gcols, "lon", "lat", "w").join(other, [*keys, *gcols])
    return pairs.filter(_distance(metric) <= F.lit(eps)).select(*keys, "lon", "lat", "w", "n_lon", "n_lat", "n_w")


def _components(core: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Least (lon, lat) label of every core point's connected component."""
    spark = core.sparkSession
    checkpoint_dir(spark)
    labels = core.select(*keys, "lon", "lat", F.struct("lon", "lat").alias("label")).checkpoint(eager=True)
    while True:
        neighbour_labels = edges.join(
            labels.select(*keys, F.col("lon").alias("n_lon"), F.col("lat").alias("n_lat"),
                          F.col("label").alias("n_label")),
            [*keys, "n_lon", "n_lat"],
        )
        spread = neighbour_labels.groupBy(*keys, "lon", "lat").agg(F.min("n_label").alias("spread"))
        step = labels.join(spread, [*keys, "lon", "lat"], "left").select(
            *keys, "lon", "lat", "label", F.least("label", F.coalesce("spread", "label")).alias("new_label")
        )
        # pointer jumping: take the label of the point named by the new label
        targets = step.select(*keys, "lon", "lat", "label", "new_label",
                              F.col("new_label")["lon"].alias("t_lon"), F.col("new_label")["lat"].alias("t_lat"))
        jump = step.select(*keys, F.col("lon").alias("t_lon"), F.col("lat").alias("t_lat"),
                           F.col("new_label").alias("jump_label"))
        jumped = targets.join(jump, [*keys, "t_lon", "t_lat"], "left").select(
            *keys, "lon", "lat", F.col("label").alias("old_label"),
            F.least("new_label", F.coalesce("jump_label", "new_label")).alias("label"),
        ).checkpoint(eager=True)
        changed = jumped.filter(F.col("label") != F.col("old_label")).limit(1).count()
        labels = jumped.drop("old_label")
        if changed == 0:
            return labels


def dbscan(points: DataFrame, keys: list[str], eps: float = 0.01, min_points: int = 5,
           metric: str = "euclidean") -> DataFrame:
    """Adds ``cluster`` (int, null for noise) and ``role`` to every row of ``points``.

    ``points`` needs the ``keys`` columns and ``lon`` / ``lat`` (degrees);
    repeated rows are separate points and share one role.  No task holds all
    points of a key.
    """
    checkpoint_dir(points.sparkSession)
    weighted = points.groupBy(*keys, "lon", "lat").agg(F.count(F.lit(1)).alias("w"))
    # the pair table feeds core flags, edges and border lookups: materialise it once
    pairs = neighbour_pairs(weighted, keys, eps, metric).checkpoint(eager=True)
    counts = pairs.groupBy(*keys, "lon", "lat").agg(F.sum("n_w").alias("n_neighbours"))
    flagged = counts.select(*keys, "lon", "lat", (F.col("n_neighbours") >= min_points).alias("is_core"))
    core = flagged.filter("is_core").select(*keys, "lon", "lat")
    core_n = core.select(*keys, F.col("lon").alias("n_lon"), F.col("lat").alias("n_lat"))
    # every round reads the edges: write them once
    edges = pairs.join(core, [*keys, "lon", "lat"], "left_semi").join(core_n, [*keys, "n_lon", "n_lat"], "left_semi") \
        .select(*keys, "lon", "lat", "n_lon", "n_lat").checkpoint(eager=True)
    labels = _components(core, edges, keys)
    numbering = Window.partitionBy(*keys).orderBy(F.col("label")["lon"], F.col("label")["lat"])
    roots = labels.select(*keys, "label").distinct().select(
        *keys, "label", F.dense_rank().over(numbering).cast("int").alias("cluster")
    )
    core_clusters = labels.join(roots, [*keys, "label"]).select(*keys, "lon", "lat", "cluster")
    border = (
        pairs.join(flagged.filter(~F.col("is_core")).select(*keys, "lon", "lat"), [*keys, "lon", "lat"], "left_semi")
        .join(core_clusters.select(*keys, F.col("lon").alias("n_lon"), F.col("lat").alias("n_lat"), "cluster"),
              [*keys, "n_lon", "n_lat"])
        .groupBy(*keys, "lon", "lat")
        .agg(F.min("cluster").alias("cluster"))
    )
    assigned = core_clusters.withColumn("role", F.lit("core")).unionByName(border.withColumn("role", F.lit("border")))
    return points.join(assigned, [*keys, "lon", "lat"], "left").select(
        *points.columns, F.col("cluster").cast("int").alias("cluster"),
        F.coalesce(F.col("role"), F.lit("noise")).alias("role"),
    )
