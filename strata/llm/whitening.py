"""Whitening of embeddings from the exact characteristic polynomial of their scatter.

Entries are rounded down to multiples of 1/256, so the scatter matrix of the
distinct vectors is one of integers and can be summed without any error:

1. Its characteristic polynomial is computed modulo many primes, each in a few
   small steps (reduction to Hessenberg form, then a recurrence), and put
   together by Chinese remaindering.  Spark deals the primes over tasks.
2. All roots of the polynomial are real, so Descartes' rule counts the roots
   above any point exactly.  Halving intervals by these counts isolates each
   of the largest roots to as many digits as wanted, multiple roots included.
3. The principal component of a root spans the null space of matrix minus
   root; inverse iteration in long decimals finds it.

Only the matrix, one row for each dimension, is ever on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.store import schema as schema_of
from strata.llm.store import settled

STEPS_PER_UNIT = 256
ROOT_BITS = 128  # binary digits of each eigenvalue below the trace
DIGITS = 100      # decimal digits of the linear algebra around the roots


def _primes(bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    found: list[int] = []
    small = [p for p in range(2, 46341) if all(p % q for q in range(2, int(p**0.5) + 1))]
    high = 1 << 31
    while bits > 0:
        low = high - (1 << 16)
        prime = np.ones(high - low, bool)
        for p in small:
            prime[-low % p::p] = False
        for p in (low + np.flatnonzero(prime)[::-1]).tolist():
            if bits > 0:
                found.append(p)
                bits -= p.bit_length() - 1
        high = low
    return found


def modular_polynomial(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo the prime ``p`` < 2**31, lowest first; entries lie in [0, p)."""
    h, n = matrix.copy(), len(matrix)
    for j in range(n - 2):
        pivots = np.flatnonzero(h[j + 1:, j])
        if not len(pivots):
            continue
        k = j + 1 + pivots[0]
        h[[j + 1, k]] = h[[k, j + 1]]
        h[:, [j + 1, k]] = h[:, [k, j + 1]]
        factor = h[j + 2:, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2:] = (h[j + 2:] - factor[:, None] * h[j + 1] % p) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2:] * factor % p).sum(axis=1)) % p
    # Row k: the polynomial of the leading k x k block.
    poly = np.zeros((n + 1, n + 1), np.int64)
    poly[0, 0] = 1
    for k in range(1, n + 1):
        below = 1
        weights = np.zeros(k, np.int64)
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        poly[k, 1:] = poly[k - 1, :-1]
        poly[k] = (poly[k] - (weights[:, None] * poly[:k] % p).sum(axis=0)) % p
    return poly[n]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients, lowest first, of a symmetric integer matrix without negative eigenvalues."""
    n, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # The coefficients add up to the product of (1 + eigenvalue) at most, which is largest for equal eigenvalues.
    primes = _primes(n * (trace // max(n, 1) + 2).bit_length() + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [modular_polynomial(np.array([[x % p for x in row] for row in matrix], np.int64).reshape(n, n), p).tolist()
                    for p in batch["p"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["p"], pa.array(rows, pa.list_(pa.int64()))], ["p", "coefficients"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    parts = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    whole, out = 1, [0] * (n + 1)
    for p, residues in parts.mapInArrow(run, "p long, coefficients array<long>").collect():
        inverse = pow(whole, -1, p)
        out = [c + whole * ((r - c) * inverse % p) for c, r in zip(out, residues)]
        whole *= p
    return [c - whole if 2 * c > whole else c for c in out]


def _roots_above(poly: list[int], x: int) -> int:
    """How many roots of a polynomial with only real roots are greater than ``x``, multiple ones counted as such."""
    shifted = list(poly)
    for i in range(len(poly) - 1):
        for j in range(len(poly) - 2, i - 1, -1):
            shifted[j] += x * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest positive roots, fewer if there are not so many, each to about ROOT_BITS digits below the largest."""
    degree = len(poly) - 1
    top = -poly[-2] if degree else 0  # the sum of all roots
    scale = max(0, ROOT_BITS - top.bit_length())
    scaled = [c << scale * (degree - k) for k, c in enumerate(poly)]
    roots = []
    with localcontext() as context:
        context.prec = DIGITS
        for k in range(1, min(count, _roots_above(poly, 0)) + 1):
            low, high = 0, (top << scale) + 1
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if _roots_above(scaled, middle) >= k else (low, middle)
            roots.append((Decimal(low) + Decimal("0.5")) / (1 << scale))
    return roots


def null_vectors(matrix: list[list[int]], roots: list[Decimal]) -> np.ndarray:
    """One unit eigenvector for each root, at right angles to those before it."""
    n, found = len(matrix), []
    with localcontext() as context:
        context.prec = DIGITS
        for k, root in enumerate(roots):
            rows = np.array([[Decimal(x) for x in row] for row in matrix], object)
            rows[np.arange(n), np.arange(n)] -= root
            # Gauss-Jordan with row pivots; a vanishing last pivot marks the null space and may have any small size.
            tiny = (abs(root) + 1) * Decimal(10) ** (-DIGITS + 10)
            right = np.array([[Decimal(int(i == j)) for j in range(n)] for i in range(n)], object)
            for j in range(n):
                best = j + int(np.argmax([abs(x) for x in rows[j:, j]]))
                rows[[j, best]], right[[j, best]] = rows[[best, j]], right[[best, j]]
                pivot = rows[j, j] if abs(rows[j, j]) > tiny else tiny
                rows[j], right[j] = rows[j] / pivot, right[j] / pivot
                others = np.arange(n) != j
                factor = rows[others, j][:, None]
                rows[others] = rows[others] - factor * rows[j]
                right[others] = right[others] - factor * right[j]
            vector = np.array([Decimal(i * i % 7 + k + 1) for i in range(n)], object)
            for _ in range(6):
                for before in found:
                    vector = vector - before * (before * vector).sum()
                vector = (right * vector).sum(axis=1)
                for before in found:
                    vector = vector - before * (before * vector).sum()
                vector = vector / (vector * vector).sum().sqrt()
            found.append(vector)
    return np.array(found, float).reshape(len(roots), n)


def _exact(x: np.ndarray, largest: int) -> np.ndarray:
    """``x`` as 64-bit numbers, or as unbounded ones if results up to ``largest`` would not fit."""
    return x if largest < 1 << 62 else x.astype(object)


def _stacked(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _moments(fit: DataFrame, size: int) -> list[list[int]]:
    """Exact sums of products of all pairs of entries of (1, x) over the rows of ``fit``."""
    limb = 40  # sums travel in pieces of 40 bits, which Spark adds up without overflow

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            x = np.insert(_stacked(batch["x"]), 0, 1, axis=1) if batch.num_rows else np.zeros((0, size + 1), np.int64)
            largest = max((abs(int(v)) for v in (x.min(initial=0), x.max(initial=0))))
            rows = (1 << 53) // max(1, largest * largest)  # so many products add up exactly in double precision
            if rows:
                for start in range(0, len(x), rows):
                    part = x[start:start + rows].astype(float)
                    total += (part.T @ part).astype(np.int64)
            else:
                total += x.astype(object).T @ x.astype(object)
        out = [(i, j, k, (abs(v) >> limb * k & (1 << limb) - 1) * (1 if v > 0 else -1))
               for (i, j), v in np.ndenumerate(total) for k in range(-(-int(abs(v)).bit_length() // limb))]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], pa.int64()) for c in range(4)], ["i", "j", "k", "v"])

    result = [[0] * (size + 1) for _ in range(size + 1)]
    for i, j, k, v in fit.mapInArrow(run, "i long, j long, k long, v long").groupBy("i", "j", "k").agg(F.sum("v")).collect():
        result[i][j] += v << limb * k
    return result


def whitened(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Per vector and principal component: ``id_col``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Every entry c becomes the integer x = floor(256 c).  Mean and covariance
    are those of the ``n`` distinct vectors x.  ``whitened`` is the distance from the
    mean along the component, in standard deviations; ``explained`` is the
    component's share of all variance.  ``deviation`` is the exact sum of
    (n x - sum of x)^2 over the dimensions, null beyond 64 bits.
    ``identity_error`` is the largest difference between the covariance of the
    whitened vectors, as computed, and the identity matrix.

    Vectors that are null or empty, hold a null or non-finite entry, or have
    another length than most take no part.  Components without variance are
    left out, so equal vectors, or none, give no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = settled(vectors.filter(finite & (F.size(column) > 0)).select(
        F.col(id_col), F.transform(column, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT)).alias("x")), "rounded-vectors")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 1
    rows = rows.filter(F.size("x") == size)
    fit = settled(rows.select("x").distinct(), "distinct-vectors")

    moments = _moments(fit, size)
    n, sums = moments[0][0], moments[0][1:]
    scatter = [[n * moments[i + 1][j + 1] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    trace = sum(scatter[i][i] for i in range(size))
    explained = [float(root / trace) for root in roots]
    # A unit step along a component, in units of n x - sum of x, and in standard deviations.
    scaled = null_vectors(scatter, roots) / np.array([float(root.sqrt()) for root in roots]).reshape(-1, 1)

    def project(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        largest = max(abs(int(v)) for v in (x.min(initial=0), x.max(initial=0), *sums))
        centred = _exact(x, 2 * largest * max(n, 1)) * n - np.array(sums, object if 2 * largest * max(n, 1) >= 1 << 62 else np.int64)
        far = int(np.abs(centred).max(initial=0))
        return (_exact(centred, far * far * size) ** 2).sum(axis=1), centred.astype(float) @ scaled.T

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(list(project(_stacked(batch["x"]))[1]), pa.list_(pa.float64()))], ["w"])

    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    error = None
    if pairs:
        measured = fit.mapInArrow(spread, "w array<double>").agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
        error = max(abs(value - (i == j)) for value, (i, j) in zip(measured, pairs))

    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = schema_of(rows, [id_col], "component int, n long, deviation long, whitened double, explained double, identity_error double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and roots:
                deviation, w = project(_stacked(batch["x"]))
                deviation = [d if d < 1 << 63 else None for d in deviation.tolist()]
                for k in range(len(roots)):
                    count = batch.num_rows
                    yield pa.RecordBatch.from_arrays(
                        [batch[id_col], pa.array(np.full(count, k + 1, np.int32)), pa.array(np.full(count, n)),
                         pa.array(deviation, pa.int64()), pa.array(w[:, k]), pa.array(np.full(count, explained[k])),
                         pa.array(np.full(count, error))], [id_col, *names])

    return rows.mapInArrow(run, schema)
