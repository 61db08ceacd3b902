"""Calendar expressions: weekday flags and half-hour slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_flag(ts) -> Column:
    """1 from Monday to Friday, 0 on Saturday and Sunday (no holiday calendar)."""
    return F.when(F.dayofweek(_col(ts)).between(2, 6), F.lit(1)).otherwise(F.lit(0)).cast("int")


def half_hour_slot(ts) -> Column:
    """``HH00`` for minutes 0-29 and ``HH30`` for 30-59."""
    t = _col(ts)
    return F.concat(
        F.lpad(F.hour(t).cast("string"), 2, "0"),
        F.when(F.minute(t) < 30, F.lit("00")).otherwise(F.lit("30")),
    )
