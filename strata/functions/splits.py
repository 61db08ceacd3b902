"""Reproducible random splits that do not depend on partitioning.

``randomSplit`` draws from per-partition generators, so the same seed gives
other splits when the input is cut differently.  Here each row's draw is a
hash of a stable row key and the seed.  Rows read from files get their key
from the file name and the row's position in it, so repeated rows still draw
independently while the draw stays the same however the files are split into
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "_row_key"
_SCALE = 2 ** 53


def with_row_key(df: DataFrame, name: str = ROW_KEY) -> DataFrame:
    """Adds a stable per-row key from the file name and row index of a file-based DataFrame."""
    return df.select("*", F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index")).alias(name))


def hash_unit(*cols, seed: int = 0) -> Column:
    """A uniform draw in [0, 1) from the hash of the given columns and the seed."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(int(seed)), *exprs)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def assign_split(u: Column, parts: list[tuple[str, float]]) -> Column:
    """Maps a draw in [0, 1) to the part whose cumulative weight interval holds it."""
    total = float(sum(w for _, w in parts))
    expr = None
    upper = 0.0
    for i, (name, weight) in enumerate(parts):
        upper += weight / total
        if i == len(parts) - 1:
            expr = F.lit(name) if expr is None else expr.otherwise(F.lit(name))
        else:
            expr = F.when(u < F.lit(upper), F.lit(name)) if expr is None else expr.when(u < F.lit(upper), F.lit(name))
    return expr
