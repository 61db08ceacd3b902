"""Great-circle distance as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in kilometres used by the haversine distance.
EARTH_RADIUS_KM = 6378.137


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_h(lat1, lon1, lat2, lon2) -> Column:
    """The haversine term ``h`` of two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    return F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """``2 R asin(min(1, sqrt(h)))`` in kilometres, angles in degrees."""
    h = haversine_h(lat1, lon1, lat2, lon2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
