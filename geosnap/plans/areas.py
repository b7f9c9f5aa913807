"""Planning areas: which points lie in them, and how well their places are served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosnap.functions.payload import parse_payload
from geosnap.operators.snapshots import latest_dump
from geosnap.operators.spatial import location_counts
from geosnap.plans.silver import explode_elements, feature_count
from geosnap.schemas import AREA_PAYLOAD

AREA = ["area_name", "region_name"]
#: Height in degrees of the bands by which points meet the borders near them.
BAND = 0.01
NO_TAXI_M = 1000.0


def planning_areas(raw: DataFrame) -> DataFrame:
    """Features of the newest non-empty dump: ``area_name``, ``region_name`` and ``polygons``.

    An area may have several rows. ``polygons`` lists rings of ``[lon, lat]`` points for each
    polygon, and is NULL without a geometry. Features delivered twice count once.
    """
    parsed = raw.select("retrieved_at", parse_payload(raw["data"], AREA_PAYLOAD)["features"].alias("_features"))
    current = latest_dump(parsed, feature_count(F.col("_features")) > 0).select("_features")
    feature = explode_elements(current, "_features", "_pos", "_f").select("_f.properties.*", "_f.geometry.*")
    one = F.when(F.col("type") == "Polygon", F.concat(F.lit("["), F.col("coordinates"), F.lit("]")))
    several = F.when(F.col("type") == "MultiPolygon", F.col("coordinates"))
    polygons = F.from_json(F.coalesce(one, several), "array<array<array<array<double>>>>")
    named = feature.select(F.col("PLN_AREA_N").alias("area_name"), F.col("REGION_N").alias("region_name"), polygons.alias("polygons"))
    return named.distinct()


def _borders(areas: DataFrame) -> DataFrame:
    """Border lines of all areas, from their southern to their northern end, in each band they cross."""
    rings = areas.select(*AREA, F.explode(F.flatten("polygons")).alias("ring"))
    following = F.slice("ring", F.lit(2), F.greatest(F.size("ring") - 1, F.lit(0)))
    lines = rings.select(*AREA, F.explode(F.arrays_zip(F.col("ring").alias("a"), following.alias("b"))).alias("line"))
    ends = lines.where("line.b is not null").select(*AREA, F.col("line.a").alias("a"), F.col("line.b").alias("b"))
    up = F.col("a")[1] < F.col("b")[1]
    south, north = F.when(up, F.col("a")).otherwise(F.col("b")), F.when(up, F.col("b")).otherwise(F.col("a"))
    sorted_ends = ends.select(
        *AREA, south[0].alias("x1"), south[1].alias("y1"), north[0].alias("x2"), north[1].alias("y2")
    ).where("y1 < y2")
    return sorted_ends.withColumn("_band", F.explode(F.sequence(_band(F.col("y1")), _band(F.col("y2")))))


def _band(lat: F.Column) -> F.Column:
    return F.floor(lat / F.lit(BAND)).cast("long")


def areas_of_points(points: DataFrame, point: str, areas: DataFrame) -> DataFrame:
    """Each distinct point that lies in an area, with the area's names.

    A point is inside if a line from it to the east crosses the area's borders an odd number of
    times; holes and islands follow from that. Borders that two areas share are measured in
    the same way for both, so a point on one belongs to just one of them.
    """
    distinct = points.where(F.col(point).isNotNull()).select(point).distinct()
    banded = distinct.withColumn("_band", _band(F.col(point)["lat"]))
    lon, lat = F.col(point)["lon"], F.col(point)["lat"]
    crossing = F.col("x1") + (lat - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    met = banded.join(_borders(areas), "_band").where((F.col("y1") <= lat) & (lat < F.col("y2")) & (lon < crossing))
    return met.groupBy(point, *AREA).agg(F.count(F.lit(1)).alias("_n")).where("_n % 2 = 1").drop("_n")


def underserved_areas(locations: DataFrame, positions: DataFrame, areas: DataFrame) -> DataFrame:
    """How often the places of each area have no free taxi near, over all snapshots.

    ``share_without_taxi_1km`` is the share of pairs of place and snapshot without a taxi
    within 1 km, and ``avg_nearest_m`` the mean distance to the nearest one. Taxis outside the
    area count as well. Areas without places have a row too.
    """
    places = locations.distinct().select("location_coords")
    inside = places.join(areas_of_points(places, "location_coords", areas), "location_coords")
    # Places at one point share their counts.
    at = inside.select("location_coords", F.col("location_coords").cast("string").alias("_at")).distinct()
    counts = location_counts(at, positions, ["_at"], [NO_TAXI_M])
    served = counts.groupBy("_at").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count_if(F.col("_n0") == 0).alias("_without"),
        F.sum("_dmin").alias("_sum"),
        F.count("_dmin").alias("_known"),
    )
    named = inside.select(*AREA, F.col("location_coords").cast("string").alias("_at")).join(served, "_at", "left")
    names = areas.select(*AREA).distinct()
    same = [names[c].eqNullSafe(named[c]) for c in AREA]
    found = names.join(named, same, "left").select(*[names[c] for c in AREA], "_at", "_pairs", "_without", "_sum", "_known")
    return found.groupBy(*AREA).agg(
        F.count("_at").alias("places"),
        F.try_divide(F.sum("_without"), F.sum("_pairs")).alias("share_without_taxi_1km"),
        F.try_divide(F.sum("_sum"), F.sum("_known")).alias("avg_nearest_m"),
    )
