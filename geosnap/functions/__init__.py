"""Column builders: points, distances, payload fields, HTML attributes, bands and ids."""

from geosnap.functions.geo import (
    BOUNDS,
    EARTH_RADIUS_M,
    distance_m,
    dwithin,
    in_bbox,
    make_point,
    point_x,
    point_y,
)
from geosnap.functions.text import (
    categorize_distance,
    html_attribute,
    percentage,
    surrogate_key,
)

__all__ = [
    "BOUNDS",
    "EARTH_RADIUS_M",
    "categorize_distance",
    "distance_m",
    "dwithin",
    "html_attribute",
    "in_bbox",
    "make_point",
    "percentage",
    "point_x",
    "point_y",
    "surrogate_key",
]
