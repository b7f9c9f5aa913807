"""Typed reads of GeoJSON payload fields.

Payloads arrive as JSON text. ``from_json`` with a narrow schema parses only the members
the products read, which keeps the scan cheap when each taxi payload holds thousands of
points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geosnap.functions.geo import make_point


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(data, schema: str) -> Column:
    """Parse JSON text with a fixed schema; invalid or NULL text gives NULL members."""
    return F.from_json(_col(data), schema)


def local_timestamp(text) -> Column:
    """Read ISO-8601 text as wall-clock time, dropping any UTC offset; NULL if unreadable.

    ``2024-01-30T08:30:00+08:00`` gives 08:30 whatever the session time zone.
    """
    return _col(text).try_cast("timestamp_ntz")


def to_long_rounded(text) -> Column:
    """A JSON number or numeric text as a 64-bit integer, halves rounded away from zero.

    Text that is not a number gives NULL.
    """
    d = _col(text).try_cast("decimal(38,9)")
    return F.round(d, 0).try_cast("long")


def point_from_coordinates(coords) -> Column:
    """A point from a ``[lon, lat, ...]`` array; a third value is ignored."""
    c = _col(coords)
    return make_point(F.get(c, 0), F.get(c, 1))


def point_from_variant(position) -> Column:
    """A point from a ``[lon, lat, ...]`` variant; NULL when it is anything else."""
    read = [F.try_variant_get(_col(position), f"$[{i}]", "double").alias(name) for i, name in enumerate(("lon", "lat"))]
    # A lambda over one element names the ordinates, so that each is read once.
    whole = F.transform(F.array(F.struct(*read)), lambda p: F.when(p["lon"].isNotNull() & p["lat"].isNotNull(), p))
    return F.get(whole, 0)
