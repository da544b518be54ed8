"""Great-circle distance and map-cell expressions, all JVM-side columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in kilometres and in metres.
EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_M = 6371008.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_h(lat1, lon1, lat2, lon2) -> Column:
    """The haversine term of two positions given in degrees, capped at 1."""
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    lam1, lam2 = F.radians(_col(lon1)), F.radians(_col(lon2))
    h = (F.pow(F.sin((phi2 - phi1) * 0.5), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin((lam2 - lam1) * 0.5), 2))
    # Rounding can push h a hair above 1 for antipodal points; NULL stays NULL.
    return F.when(h > 1.0, F.lit(1.0)).otherwise(h)


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in kilometres between two positions in degrees."""
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(haversine_h(lat1, lon1, lat2, lon2)))


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(haversine_h(lat1, lon1, lat2, lon2)))


def ecef(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates in metres on the mean sphere.

    A chord is never longer than its arc, so two points within ``d`` metres
    along the surface differ by at most ``d`` on each axis.  Unlike longitude
    cells this holds at the poles and across the 180 degree line.
    """
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_M)
    return (r * F.cos(phi) * F.cos(lam), r * F.cos(phi) * F.sin(lam), r * F.sin(phi))


def grid_cell(value, cells_per_degree: int) -> Column:
    """``floor(value * cells_per_degree)`` computed in double precision."""
    return F.floor(_col(value) * F.lit(float(cells_per_degree))).cast("int")
