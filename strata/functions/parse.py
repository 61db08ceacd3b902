"""Strict parsers for the text time formats found in raw logs.

Each parser returns a ``timestamp_ntz`` (wall-clock time, no zone shift) or
null.  A value parses only when it has exactly the expected layout and names a
real instant: month 13, 30 February, hour 24 and second 60 all give null.
The layout is checked with a length test and an ASCII digit pattern before
``try_make_timestamp_ntz`` builds the value, so the result never depends on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import trimmed


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).cast("int")


def _build(s: Column, layout_ok: Column, y: int, mo: int, d: int, h: int, mi: int, sec_expr: Column,
           sec_pos: int) -> Column:
    ts = F.try_make_timestamp_ntz(
        _part(s, y, 4), _part(s, mo, 2), _part(s, d, 2), _part(s, h, 2), _part(s, mi, 2), sec_expr
    )
    second_ok = F.substring(s, sec_pos, 2) < F.lit("60")
    return F.when(layout_ok & second_ok, ts)


def compact_millis_timestamp(c) -> Column:
    """``yyyyMMddHHmmssSSS`` (exactly 17 digits) to a timestamp with milliseconds."""
    s = _col(c)
    layout_ok = (F.length(s) == 17) & s.rlike("^[0-9]{17}")
    secs = F.concat(F.substring(s, 13, 2), F.lit("."), F.substring(s, 15, 3)).cast("decimal(8,6)")
    return _build(s, layout_ok, 1, 5, 7, 9, 11, secs, 13)


def compact_seconds_timestamp(c) -> Column:
    """``yyyyMMddHHmmss`` (exactly 14 digits) to a timestamp."""
    s = _col(c)
    layout_ok = (F.length(s) == 14) & s.rlike("^[0-9]{14}")
    secs = F.substring(s, 13, 2).cast("decimal(8,6)")
    return _build(s, layout_ok, 1, 5, 7, 9, 11, secs, 13)


def iso_utc_timestamp(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` (exactly 20 characters, literal T and Z) to a timestamp."""
    s = _col(c)
    layout_ok = (F.length(s) == 20) & s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")
    secs = F.substring(s, 18, 2).cast("decimal(8,6)")
    return _build(s, layout_ok, 1, 6, 9, 12, 15, secs, 18)


def trimmed_or_null(c) -> Column:
    """Surrounding white space removed; an empty result becomes null."""
    t = trimmed(_col(c))
    return F.when(t != "", t)
