"""Point construction, great-circle distance and bounding-box tests as native Spark columns.

A point is ``struct<lon:double,lat:double>``, longitude first. Distances are metres on a
sphere, computed with the haversine formula so that everything stays inside whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371008.8

POINT_TYPE = "struct<lon:double,lat:double>"


@dataclass(frozen=True)
class BoundingBox:
    """A longitude/latitude box; edges count as inside."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float
    region: str


# The city's bounds box: longitude 103.59 to 104.07, latitude 1.13 to 1.47.
BOUNDS = BoundingBox(103.59, 104.07, 1.13, 1.47, "Singapore")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_point(lon, lat) -> Column:
    """Build a point from longitude and latitude; NULL when either ordinate is NULL."""
    lon, lat = _col(lon).cast("double"), _col(lat).cast("double")
    return F.when(
        lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat"))
    )


def point_x(p) -> Column:
    """Longitude of a point."""
    return _col(p)["lon"]


def point_y(p) -> Column:
    """Latitude of a point."""
    return _col(p)["lat"]


def distance_m(a, b, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points (haversine); NULL in, NULL out."""
    a, b = _col(a), _col(b)
    lat1, lat2 = F.radians(a["lat"]), F.radians(b["lat"])
    half_dlat = F.sin((lat2 - lat1) / 2)
    half_dlon = F.sin(F.radians(b["lon"] - a["lon"]) / 2)
    h = half_dlat * half_dlat + F.cos(lat1) * F.cos(lat2) * half_dlon * half_dlon
    # Clamp rounding overshoot; F.least would turn a NULL into 1.0.
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(h))


def dwithin(a, b, r_m: float, radius_m: float = EARTH_RADIUS_M) -> Column:
    """True when two points are at most ``r_m`` metres apart."""
    return distance_m(a, b, radius_m) <= F.lit(float(r_m))


def in_bbox(p, box: BoundingBox = BOUNDS) -> Column:
    """True when a point lies in the box, edges included; NULL for a NULL point."""
    p = _col(p)
    return p["lon"].between(box.min_lon, box.max_lon) & p["lat"].between(
        box.min_lat, box.max_lat
    )


def unit_xyz(p, radius_m: float = EARTH_RADIUS_M) -> list[Column]:
    """The 3-D position of a point on the sphere, in metres from the centre."""
    p = _col(p)
    lat, lon = F.radians(p["lat"]), F.radians(p["lon"])
    r = F.lit(radius_m)
    return [r * F.cos(lat) * F.cos(lon), r * F.cos(lat) * F.sin(lon), r * F.sin(lat)]


def chord_bound(arc_m: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """The squared chord length of an arc of ``arc_m`` metres, with a little slack.

    Chord length grows with arc length, so comparing squared chords keeps every pair
    within the arc; the slack only lets boundary pairs through to the exact test.
    """
    half = min(arc_m / (2.0 * radius_m), math.pi / 2)
    chord = 2.0 * radius_m * math.sin(half) * (1.0 + 1e-9) + 1e-3
    return chord * chord


def neighbour_offsets() -> Column:
    """The 27 offsets (-1..1 on each axis) as an array of structs, for ``inline``."""
    offsets = [
        F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"), F.lit(k).alias("dz"))
        for i in (-1, 0, 1)
        for j in (-1, 0, 1)
        for k in (-1, 0, 1)
    ]
    return F.array(*offsets)
