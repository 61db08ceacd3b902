"""Column expressions and DataFrame helpers shared by the jobs."""

from strata.functions.parse import (
    compact_millis_timestamp,
    compact_seconds_timestamp,
    iso_utc_timestamp,
    trimmed_or_null,
)
from strata.functions.text import keyword_tags, split_nonempty, tagged_words
from strata.functions.time import half_hour_slot, weekday_flag
from strata.functions.geo import haversine_km, EARTH_RADIUS_KM
from strata.functions.numbering import dense_index, exclusive_running_totals
from strata.functions.splits import hash_unit, assign_split, with_row_key
from strata.functions.math import round_half_up

__all__ = [
    "compact_millis_timestamp",
    "compact_seconds_timestamp",
    "iso_utc_timestamp",
    "trimmed_or_null",
    "keyword_tags",
    "split_nonempty",
    "tagged_words",
    "half_hour_slot",
    "weekday_flag",
    "haversine_km",
    "EARTH_RADIUS_KM",
    "dense_index",
    "exclusive_running_totals",
    "hash_unit",
    "assign_split",
    "with_row_key",
    "round_half_up",
]
