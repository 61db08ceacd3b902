"""Fixed-width numeric vectors held as ``array<double>``: scaling, PCA, k-means.

Statistics per position (min, max, deviation, cluster means) come from one
wide aggregate and are model-sized (a few numbers per position); applying
them is a column expression with literal arrays, so the per-row work stays
in generated JVM code.  Covariance for PCA is computed by ``pyspark.ml``'s
distributed Gramian.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _lits(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def dot(x: Column, weights) -> Column:
    w = _lits(weights)
    return F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def position_stats(df: DataFrame, col: str, dim: int, kinds=("min", "max", "std")) -> dict[str, list]:
    """Per-position statistics of an array column in one aggregate pass."""
    fns = {"min": F.min, "max": F.max, "std": F.stddev_samp, "mean": F.avg}
    aggs = [fns[k](F.col(col)[i]).alias(f"{k}_{i}") for k in kinds for i in range(dim)]
    row = df.agg(*aggs).first()
    return {k: [row[f"{k}_{i}"] for i in range(dim)] for k in kinds}


def min_max_scale(df: DataFrame, col: str, dim: int, out: str = "scaled") -> DataFrame:
    """(x - min) / (max - min) per position, 0.5 for a constant position."""
    st = position_stats(df, col, dim, ("min", "max"))
    lo = [v if v is not None else 0.0 for v in st["min"]]
    span = [(h - l) if (h is not None and l is not None) else 0.0 for h, l in zip(st["max"], st["min"])]
    lo_a, span_a = _lits(lo), _lits(span)
    scaled = F.transform(
        F.col(col),
        lambda x, i: F.when(F.element_at(span_a, i + 1) == 0, F.lit(0.5))
        .otherwise((x - F.element_at(lo_a, i + 1)) / F.element_at(span_a, i + 1)),
    )
    return df.withColumn(out, scaled)


def standard_scale(df: DataFrame, col: str, dim: int, out: str = "scaled") -> DataFrame:
    """x / sample standard deviation per position, no centring; 0.0 when the deviation is 0 or undefined."""
    st = position_stats(df, col, dim, ("std",))
    sd = [v if (v is not None and not np.isnan(v)) else 0.0 for v in st["std"]]
    sd_a = _lits(sd)
    scaled = F.transform(
        F.col(col),
        lambda x, i: F.when(F.element_at(sd_a, i + 1) == 0, F.lit(0.0)).otherwise(x / F.element_at(sd_a, i + 1)),
    )
    return df.withColumn(out, scaled)


def principal_components(df: DataFrame, col: str, k: int) -> np.ndarray:
    """Top ``k`` unit eigenvectors of the covariance matrix (columns), each with its largest entry positive."""
    vec = df.select(array_to_vector(F.col(col)).alias("_v"))
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(vec)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        if pc[largest_entry(pc[:, j]), j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def largest_entry(v: np.ndarray, tol: float = 1e-9) -> int:
    """Position of the largest-magnitude entry; the first one among entries equal up to rounding."""
    mag = np.abs(v)
    return int(np.flatnonzero(mag >= mag.max() * (1 - tol))[0])


def project(df: DataFrame, col: str, components: np.ndarray, prefix: str = "pc") -> DataFrame:
    """x . v_j for every component, x not centred."""
    return df.select("*", *[dot(F.col(col), components[:, j]).alias(f"{prefix}{j + 1}")
                            for j in range(components.shape[1])])


def sq_distances(x: Column, centres: list[list[float]]) -> Column:
    """Array of (squared distance, centre number) structs."""
    return F.array(*[
        F.struct(
            F.aggregate(F.zip_with(x, _lits(c), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
            .alias("d"),
            F.lit(i).alias("cluster"),
        )
        for i, c in enumerate(centres)
    ])


def assign_nearest(df: DataFrame, col: str, centres: list[list[float]]) -> DataFrame:
    """Nearest centre (ties to the lower number) and its squared distance."""
    best = F.array_min(sq_distances(F.col(col), centres))
    return df.select("*", best["cluster"].cast("int").alias("cluster"), best["d"].alias("sq_distance"))


def lloyd_fixed_point(df: DataFrame, col: str, dim: int, centres: list[list[float]],
                      max_rounds: int = 1000) -> list[list[float]]:
    """Lloyd steps from ``centres`` until the centres stop moving; centres kept in lexicographic order.

    Each step is one aggregate of (cluster, position means) over the table.
    """
    current = sorted(centres)
    for _ in range(max_rounds):
        assigned = assign_nearest(df, col, current)
        means = assigned.groupBy("cluster").agg(*[F.avg(F.col(col)[i]).alias(f"m{i}") for i in range(dim)]).collect()
        by_cluster = {r["cluster"]: [r[f"m{i}"] for i in range(dim)] for r in means}
        updated = sorted(by_cluster.get(i, current[i]) for i in range(len(current)))
        if updated == current:
            return current
        current = updated
    raise RuntimeError(f"the centres still move after {max_rounds} steps")


def kmeans_fit(df: DataFrame, col: str, dim: int, k: int = 3, seed: int = 1):
    """The centres of ``pyspark.ml`` k-means after Lloyd steps to an exact fixed point, in lexicographic order."""
    vec = df.select(array_to_vector(F.col(col)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    start = [list(map(float, c)) for c in model.clusterCenters()]
    return lloyd_fixed_point(df, col, dim, start)


def save_centres(spark: SparkSession, centres: list[list[float]], path: str) -> None:
    """Writes the few centres with their numbers, for ``load_centres`` in a later run."""
    spark.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>").coalesce(1).write.parquet(path)


def load_centres(spark: SparkSession, path: str) -> list[list[float]]:
    """Saved centres, each at the position of its number."""
    return [list(r["centre"]) for r in spark.read.parquet(path).orderBy("cluster").collect()]
