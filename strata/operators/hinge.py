"""Linear machines with hinge loss, many at once, fitted to their optimum.

The rows stay in tasks.  Each step tries new weights for all machines in one
job, which sums their losses and slopes, so only vectors of the model's size
reach the driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Generator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_output_dir

# Width over which the hinge is rounded off at first, and at least.
WIDTH, LEAST_WIDTH = 0.3, 1e-3
BLOCKS = "machine int, block long, sizes binary, terms binary, signs binary, duals binary"


def _descend(size: int, reg: float, tolerance: float) -> Generator:
    """L-BFGS for one machine: yields weights to try, and None once its rows should take new duals; returns the optimum.

    It is sent the value at the weights, the pull of the rows on them, how far the duals would move, and the
    duality gap.  All vectors are worked on in place, as new ones would cost more time than the sums.
    """
    weights, trial, slope, new_slope, step, part = np.zeros((6, size))
    moves = []
    value, pull, moved, gap = yield weights
    np.subtract(np.multiply(weights, reg, out=part), pull, out=slope)
    while gap > tolerance:
        if slope @ slope / (2 * reg) <= max(0.1 * moved, tolerance / 100):
            value, pull, moved, gap = yield None
            np.subtract(np.multiply(weights, reg, out=part), pull, out=slope)
            continue
        step[:], shares = slope, []
        for change, bent, curve in reversed(moves):
            shares.append((change @ step) / curve)
            step -= np.multiply(bent, shares[-1], out=part)
        step *= moves[-1][2] / (moves[-1][1] @ moves[-1][1]) if moves else 1 / np.linalg.norm(slope)
        for (change, bent, curve), share in zip(moves, reversed(shares)):
            step += np.multiply(change, share - (bent @ step) / curve, out=part)
        length, descent = 1.0, step @ slope
        while True:
            np.subtract(weights, np.multiply(step, length, out=part), out=trial)
            new_value, pull, moved, gap = yield trial
            if gap <= tolerance or new_value <= value - 1e-4 * length * descent + 1e-13:
                break
            length /= 2
        np.subtract(np.multiply(trial, reg, out=part), pull, out=new_slope)
        change, bent = moves.pop(0)[:2] if len(moves) == 10 else np.zeros((2, size))
        curve = np.subtract(trial, weights, out=change) @ np.subtract(new_slope, slope, out=bent)
        if curve > 0:
            moves.append((change, bent, curve))
        weights, trial, slope, new_slope, value = trial, weights, new_slope, slope, new_value
    return weights


def fit(rows: DataFrame, size: int, reg: float, tolerance: float = 1e-7, max_steps: int = 5000,
        vocabulary: pa.Array | None = None, block_rows: int = 5_000) -> dict[int, np.ndarray]:
    """The weights of every ``machine``, without intercept.

    ``rows`` has the ``machine``, a ``row`` number to deal rows by, ``sign`` (-1 or 1) and
    ``terms``: numbers below ``size``, or words of the ``vocabulary``, repeated as they
    occur.  Each machine minimises its rows' mean hinge loss plus ``reg / 2`` times the
    squared length of its weights, to within ``tolerance``, as the duality gap proves.

    The hinge is rounded off around each row's dual variable.  When all machines
    stand still, the rows take new duals, which leads to the optimum of the exact hinge.
    Up to about ``block_rows`` rows of a machine are packed together.
    """
    spark, out = rows.sparkSession, new_output_dir(rows.sparkSession, "hinge_machines")
    counts = {r["machine"]: r["count"] for r in rows.groupBy("machine").count().collect()}
    parts = spark.createDataFrame([(m, -(-n // block_rows)) for m, n in counts.items()], "machine int, parts long")

    def pack(group: pa.Table) -> pa.Table:
        import pyarrow.compute as pc

        lists = group["terms"].combine_chunks()
        terms = lists.flatten() if vocabulary is None else pc.index_in(lists.flatten(), vocabulary)
        values = [lists.value_lengths().to_numpy().astype(np.int32), terms.to_numpy().astype(np.int32),
                  group["sign"].to_numpy().astype(float), np.zeros(len(group))]
        return pa.table([group["machine"][:1], group["block"][:1], *[pa.array([v.tobytes()]) for v in values]],
                        ["machine", "block", "sizes", "terms", "signs", "duals"])

    rows.join(F.broadcast(parts), "machine").select(
        "machine", F.pmod(F.xxhash64("row"), "parts").alias("block"), "sign", "terms",
    ).groupBy("machine", "block").applyInArrow(pack, BLOCKS).write.parquet(f"{out}/blocks")
    # Blocks of one machine lie together, so that a task adds most of its sums itself.
    blocks = spark.read.parquet(f"{out}/blocks").repartitionByRange(
        spark.sparkContext.defaultParallelism, "machine", "block").persist()

    def new_duals(sizes: bytes, terms: bytes, signs: bytes, duals: bytes, weights: np.ndarray, width: float) -> tuple:
        """Rows of the terms, the terms, signs, shortfalls from margin 1, old duals and new ones of a block."""
        sizes, terms, signs, old = np.frombuffer(sizes, np.int32), np.frombuffer(terms, np.int32), np.frombuffer(signs), np.frombuffer(duals)
        row = np.repeat(np.arange(len(sizes)), sizes)
        short = 1 - signs * np.bincount(row, weights[terms], len(sizes))
        return row, terms, signs, short, old, np.clip(old + short / width, 0, 1)

    def look(weights: dict[int, np.ndarray], width: float) -> dict[int, tuple]:
        def sums(batches):
            found = {}
            for batch in batches:
                for machine, _, *block in zip(*(c.to_pylist() for c in batch.columns)):
                    if machine in weights:
                        row, terms, signs, short, old, new = new_duals(*block, weights[machine], width)
                        total = found.setdefault(machine, np.zeros(size + 4))
                        total[:size] += np.bincount(terms, (new * signs)[row], size)
                        away = width / 2 * ((new - old) ** 2).sum()
                        total[size:] += new.sum(), np.maximum(short, 0).sum(), new @ short - away, away
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array([t.tobytes() for t in found.values()], pa.binary())],
                                             ["machine", "sums"])

        for machine in weights:
            totals[machine].fill(0)
        for r in blocks.mapInArrow(sums, "machine int, sums binary").collect():
            totals[r["machine"]] += np.frombuffer(r["sums"])
        seen = {}
        for machine, w in weights.items():
            totals[machine] /= counts[machine]
            pull, (dual, hinge, value, away) = totals[machine][:size], totals[machine][size:]
            length = reg / 2 * (w @ w)
            seen[machine] = value + length, pull, away, hinge + length - dual + pull @ pull / (2 * reg)
        return seen

    def renewed(weights: dict[int, np.ndarray], width: float) -> DataFrame:
        def renew(batches):
            for batch in batches:
                machines, _, *columns = (c.to_pylist() for c in batch.columns)
                duals = [new_duals(*block, weights[m], width)[-1].tobytes() if m in weights else block[-1] for m, *block in zip(machines, *columns)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(duals, pa.binary())], batch.schema.names)

        return blocks.mapInArrow(renew, BLOCKS).persist()

    totals = {m: np.zeros(size + 4) for m in counts}
    machines = {m: _descend(size, reg, tolerance) for m in counts}
    trials, still, best, width = {m: next(steps) for m, steps in machines.items()}, {}, {}, WIDTH
    former = None
    try:
        for _ in range(max_steps):
            if not trials:
                return best
            seen, tried, trials = look(trials, width), trials, {}
            if former:
                former.unpersist()
                former = None
            for machine, found in seen.items():
                try:
                    trial = machines[machine].send(found)
                except StopIteration as end:
                    best[machine] = end.value
                    continue
                if trial is None:
                    still[machine] = tried[machine]
                else:
                    trials[machine] = trial
            if still and not trials:
                former, blocks = blocks, renewed(still, width)
                trials, still, width = still, {}, max(width / 2, LEAST_WIDTH)
        raise RuntimeError(f"the machines have not converged after {max_steps} steps")
    finally:
        blocks.unpersist()
