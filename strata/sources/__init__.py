"""Readers, validation with quarantine, and writers."""

from strata.sources.tables import SCHEMAS, read_table, table_path
from strata.sources.ingest import (
    Parsed,
    parse_actions,
    parse_app_catalog,
    parse_articles,
    parse_baskets,
    parse_cell_pings,
    parse_checkins,
    parse_digit_bitmaps,
    checked_ratings,
)
from strata.sources.sinks import (
    read_libsvm,
    write_delimited,
    write_libsvm,
    write_report,
    write_table,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "table_path",
    "Parsed",
    "parse_actions",
    "parse_app_catalog",
    "parse_articles",
    "parse_baskets",
    "parse_cell_pings",
    "parse_checkins",
    "parse_digit_bitmaps",
    "checked_ratings",
    "read_libsvm",
    "write_delimited",
    "write_libsvm",
    "write_report",
    "write_table",
]
