"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c, scale: int = 0) -> Column:
    """``floor(x * 10^scale + 0.5) / 10^scale``: halves always round up, as Java's Math.round."""
    col = F.col(c) if isinstance(c, str) else c
    if scale == 0:
        return F.floor(col + F.lit(0.5))
    factor = float(10 ** scale)
    return F.floor(col * F.lit(factor) + F.lit(0.5)) / F.lit(factor)
