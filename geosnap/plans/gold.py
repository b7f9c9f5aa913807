"""Gold tables: taxi counts over time, taxi counts around places, nearest facilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosnap.functions.text import HAWKER_BANDS, MRT_BANDS, TAXI_BANDS, categorize_distance, percentage
from geosnap.operators.snapshots import at_latest
from geosnap.operators.spatial import location_counts, nearest_pairs, top1
from geosnap.plans import silver
from geosnap.schemas import LOCATION_GROUP
from geosnap.sources.tables import materialize

RADII = (100.0, 500.0, 1000.0)
RADIUS_COLUMNS = ("taxis_within_100m", "taxis_within_500m", "taxis_within_1km")
SHARE_COLUMNS = ("pct_taxis_within_100m", "pct_taxis_within_500m", "pct_taxis_within_1km")

LOCATION_COUNT_COLUMNS = [
    "timestamp_sgt",
    "location_id",
    "location_name",
    "location_type",
    "address",
    "location_description",
    "location_coords",
    "taxi_data_timestamp",
    *RADIUS_COLUMNS,
    "distance_to_nearest_taxi_m",
    *SHARE_COLUMNS,
    "total_taxis_in_dataset",
    "nearest_taxi_distance_category",
]


def taxi_counts(metadata: DataFrame) -> DataFrame:
    """The feed's reported count over time: a projection of the snapshot metadata."""
    return metadata.select("timestamp_sgt", "taxi_count")


def counts_by_location(
    locations: DataFrame,
    positions: DataFrame,
    match_cols: Sequence[str] = (),
    times_col: str | None = None,
) -> DataFrame:
    """Per snapshot in ``positions`` and place group: radius counts, shares and band.

    Every position row of a snapshot counts, so a snapshot polled k times counts each
    taxi k times; percentages are unaffected by that. Positions may already be merged, with
    their number in ``times_col``.
    """
    raw = location_counts(locations, positions, LOCATION_GROUP, RADII, match_cols=match_cols, times_col=times_col)
    dmin = F.col("_dmin")
    out = raw.select(
        F.col("timestamp_sgt"),
        *LOCATION_GROUP,
        F.col("_point").alias("location_coords"),
        F.col("timestamp_sgt").alias("taxi_data_timestamp"),
        *[F.col(f"_n{i}").alias(c) for i, c in enumerate(RADIUS_COLUMNS)],
        dmin.alias("distance_to_nearest_taxi_m"),
        *[percentage(F.col(f"_n{i}"), F.col("_total")).alias(c) for i, c in enumerate(SHARE_COLUMNS)],
        F.col("_total").alias("total_taxis_in_dataset"),
        categorize_distance(dmin, TAXI_BANDS).alias("nearest_taxi_distance_category"),
        *list(match_cols),
    )
    return out


def taxi_counts_by_location(locations: DataFrame, positions: DataFrame) -> DataFrame:
    """Radius counts for every place group over the newest snapshot's positions.

    The newest snapshot is the greatest non-NULL position time; with no positions the
    result is empty. Rows are not sorted; see ``sort_location_counts``.
    """
    return counts_by_location(locations, at_latest(positions, "timestamp_sgt"))


def sort_location_counts(df: DataFrame) -> DataFrame:
    """Order by type, 100 m count descending, then name."""
    return df.orderBy(
        F.col("location_type").asc_nulls_last(),
        F.col("taxis_within_100m").desc_nulls_first(),
        F.col("location_name").asc_nulls_last(),
    )


NEAREST_COLUMNS = ["location_id", "location_name", "location_description", "address"]
# Place types whose nearest member is attached to each attraction.
NEAREST_KINDS = ("mrt_station_exit", "hawker_centre")


def _nearest_places(attractions: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each non-NULL attraction id, the nearest candidate row of each type, as ``_near_{type}``.

    Pairs are ordered by distance, then candidate id (NULL last), then the remaining
    candidate columns. An id with no pair of known distance for a type (its points or
    all that type's points are NULL) gets the type's first candidate in that order, with
    a NULL distance.
    """
    cols = NEAREST_COLUMNS
    q = (
        attractions.where(F.col("location_id").isNotNull())
        .select(F.col("location_id").alias("_aid"), F.col("location_coords").alias("_qp"))
        .distinct()
    )
    q = q.withColumn("_kind", F.explode(F.array(*[F.lit(k) for k in NEAREST_KINDS])))
    c = candidates.select(F.col("location_type").alias("_kind"), *cols, F.col("location_coords").alias("_cp"))
    order = [F.col(x).asc_nulls_last() for x in (*cols, "_cp.lon", "_cp.lat")]
    pairs = nearest_pairs(q, c, "_qp", "_cp", groups=["_aid", "_kind"], match_cols=["_kind"])
    first = top1(c, ["_kind"], order).withColumn("_d", F.lit(None).cast("double"))
    pairs = pairs.drop("_qp").unionByName(q.select("_aid", "_kind").distinct().join(first, "_kind"))
    best = top1(pairs, ["_aid", "_kind"], [F.col("_d").asc_nulls_last(), *order])
    row = F.struct(*cols, "_d")
    return best.groupBy("_aid").agg(
        *[F.first(F.when(F.col("_kind") == k, row), ignorenulls=True).alias(f"_near_{k}") for k in NEAREST_KINDS]
    )


def tourist_attractions_proximity(locations: DataFrame) -> DataFrame:
    """For every attraction row, the nearest rail exit and food centre, with bands."""
    locations = materialize(locations, "locations")
    ttype = F.col("location_type")
    attractions = locations.where(ttype == "tourist_attraction")
    nearest = _nearest_places(attractions, locations.where(ttype.isin(*NEAREST_KINDS)))
    out = attractions.join(nearest, attractions["location_id"] == nearest["_aid"], "left")
    mrt, hc = [F.col(f"_near_{k}") for k in NEAREST_KINDS]
    out = out.select(
        *locations.columns,
        mrt["location_id"].alias("nearest_mrt_location_id"),
        mrt["location_name"].alias("nearest_mrt_name"),
        mrt["location_description"].alias("nearest_mrt_description"),
        mrt["_d"].alias("distance_to_nearest_mrt_m"),
        hc["location_id"].alias("nearest_hawker_location_id"),
        hc["location_name"].alias("nearest_hawker_name"),
        hc["location_description"].alias("nearest_hawker_description"),
        hc["address"].alias("nearest_hawker_address"),
        hc["_d"].alias("distance_to_nearest_hawker_m"),
    )
    dm, dh = F.col("distance_to_nearest_mrt_m"), F.col("distance_to_nearest_hawker_m")
    return out.select(
        *locations.columns,
        "nearest_mrt_location_id",
        "nearest_mrt_name",
        "nearest_mrt_description",
        dm.alias("distance_to_nearest_mrt_m"),
        F.round(dm, 0).alias("distance_to_nearest_mrt_m_rounded"),
        "nearest_hawker_location_id",
        "nearest_hawker_name",
        "nearest_hawker_description",
        "nearest_hawker_address",
        dh.alias("distance_to_nearest_hawker_m"),
        F.round(dh, 0).alias("distance_to_nearest_hawker_m_rounded"),
        categorize_distance(dm, MRT_BANDS).alias("mrt_proximity_category"),
        categorize_distance(dh, HAWKER_BANDS).alias("hawker_proximity_category"),
    )


def hawker_taxi_ranking(locations: DataFrame, counts: DataFrame) -> DataFrame:
    """Food centres joined to their location counts, most taxis within 500 m first."""
    places = locations.where(
        (F.col("location_type") == "hawker_centre") & F.col("location_id").isNotNull()
    ).select("location_id", "location_name", "location_type")
    metrics = counts.where(F.col("location_id").isNotNull()).select(
        F.col("location_id").alias("_tid"), "taxis_within_500m", "nearest_taxi_distance_category"
    )
    joined = places.join(metrics, places["location_id"] == metrics["_tid"], "inner")
    return joined.select(
        "location_name", "location_type", "taxis_within_500m", "nearest_taxi_distance_category"
    ).orderBy(F.col("taxis_within_500m").desc_nulls_last())


# ---------------------------------------------------------------------------------------
# DuckDB SQL for tests: the same tables by brute force, pairing every place with every
# position, for tests of the grid-based plans above.
# ---------------------------------------------------------------------------------------

SQL_DISTANCE = """(2 * 6371008.8 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)))"""
SQL_HAVERSINE = (
    "(sin(radians({b}.lat - {a}.lat) / 2) * sin(radians({b}.lat - {a}.lat) / 2)"
    " + cos(radians({a}.lat)) * cos(radians({b}.lat))"
    " * sin(radians({b}.lon - {a}.lon) / 2) * sin(radians({b}.lon - {a}.lon) / 2))"
)


def sql_distance(a: str, b: str) -> str:
    """DuckDB haversine distance in metres between two point expressions."""
    return SQL_DISTANCE.replace("h", SQL_HAVERSINE.format(a=a, b=b))


def sql_band(d: str, thresholds, labels=("Very Close", "Close", "Moderate", "Far", "Very Far")) -> str:
    """DuckDB CASE for ``categorize_distance``."""
    parts = [f"WHEN {d} <= {t} THEN '{labels[i]} (≤{t}m)'" for i, t in enumerate(thresholds)]
    return f"CASE {' '.join(parts)} ELSE '{labels[len(thresholds)]} (>{thresholds[-1]}m)' END"


def sql_share(c: str, t: str) -> str:
    """DuckDB exact percentage to two places, halves away from zero."""
    return f"CASE WHEN {t} > 0 THEN CAST(floor((20000 * {c} + {t}) / (2 * {t})) AS DOUBLE) / 100 END"


def _location_counts_sql(positions_source: str, by_time: bool) -> str:
    key = "timestamp_sgt, " if by_time else ""
    return f"""
pairs AS (
    SELECT l.location_id, l.location_name, l.location_type, l.address, l.location_description,
           l.location_coords, t.timestamp_sgt, t.taxi_coords,
           {sql_distance("l.location_coords", "t.taxi_coords")} AS d
    FROM all_locations l CROSS JOIN {positions_source} t
),
grouped AS (
    SELECT {key}location_id, location_name, location_type, address, location_description,
           min(location_coords) AS location_coords, max(timestamp_sgt) AS ts,
           CAST(sum(CASE WHEN d <= 100 THEN 1 ELSE 0 END) AS BIGINT) AS n100, CAST(sum(CASE WHEN d <= 500 THEN 1 ELSE 0 END) AS BIGINT) AS n500,
           CAST(sum(CASE WHEN d <= 1000 THEN 1 ELSE 0 END) AS BIGINT) AS n1000, min(d) AS dmin,
           CAST(count(taxi_coords) AS BIGINT) AS total
    FROM pairs
    GROUP BY {key}location_id, location_name, location_type, address, location_description
)
SELECT ts AS timestamp_sgt, location_id, location_name, location_type, address, location_description,
       location_coords, ts AS taxi_data_timestamp, n100 AS taxis_within_100m, n500 AS taxis_within_500m,
       n1000 AS taxis_within_1km, dmin AS distance_to_nearest_taxi_m,
       {sql_share("n100", "total")} AS pct_taxis_within_100m,
       {sql_share("n500", "total")} AS pct_taxis_within_500m,
       {sql_share("n1000", "total")} AS pct_taxis_within_1km,
       total AS total_taxis_in_dataset,
       {sql_band("dmin", TAXI_BANDS)} AS nearest_taxi_distance_category
FROM grouped"""


def _with(*ctes: str) -> str:
    return "WITH" + ",".join(ctes)


_LATEST = """
latest AS (
    SELECT * FROM positions WHERE timestamp_sgt = (SELECT max(timestamp_sgt) FROM positions)
)"""

TAXI_COUNTS_SQL = _with(silver.METADATA_CTE) + "\nSELECT timestamp_sgt, taxi_count FROM metadata"
TAXI_COUNTS_BY_LOCATION_SQL = _with(silver.POSITIONS_CTE, silver.LOCATIONS_CTE, _LATEST, _location_counts_sql("latest", False))
LOCATION_COUNTS_HISTORY_SQL = _with(
    silver.POSITIONS_CTE,
    silver.LOCATIONS_CTE,
    """
snapshots AS (SELECT * FROM positions WHERE timestamp_sgt IS NOT NULL)""",
    _location_counts_sql("snapshots", True),
)


def _nearest_sql(kind: str, cols: list[str]) -> str:
    picked = ", ".join(f"c.{c} AS c_{c}" for c in cols)
    order = ", ".join(f"c.{c} ASC NULLS LAST" for c in cols)
    return f"""
{kind}_ranked AS (
    SELECT a.location_id AS aid, {picked},
           {sql_distance("a.location_coords", "c.location_coords")} AS d,
           row_number() OVER (PARTITION BY a.location_id ORDER BY
               {sql_distance("a.location_coords", "c.location_coords")} ASC NULLS LAST, {order},
               c.location_coords.lon ASC NULLS LAST, c.location_coords.lat ASC NULLS LAST) AS rn
    FROM (SELECT * FROM all_locations WHERE location_type = 'tourist_attraction' AND location_id IS NOT NULL) a
    CROSS JOIN (SELECT * FROM all_locations WHERE location_type = '{kind}') c
),
{kind}_best AS (SELECT * FROM {kind}_ranked WHERE rn = 1)"""


NEAREST_CTES = (
    _nearest_sql("mrt_station_exit", ["location_id", "location_name", "location_description"])
    + ","
    + _nearest_sql("hawker_centre", ["location_id", "location_name", "location_description", "address"])
)

PROXIMITY_SELECT = f"""
SELECT a.location_id, a.location_name, a.location_type, a.address, a.street_name, a.postcode, a.photo_url,
       a.location_coords, a.location_description,
       m.c_location_id AS nearest_mrt_location_id, m.c_location_name AS nearest_mrt_name,
       m.c_location_description AS nearest_mrt_description,
       m.d AS distance_to_nearest_mrt_m, round(m.d, 0) AS distance_to_nearest_mrt_m_rounded,
       h.c_location_id AS nearest_hawker_location_id, h.c_location_name AS nearest_hawker_name,
       h.c_location_description AS nearest_hawker_description, h.c_address AS nearest_hawker_address,
       h.d AS distance_to_nearest_hawker_m, round(h.d, 0) AS distance_to_nearest_hawker_m_rounded,
       {sql_band("m.d", MRT_BANDS)} AS mrt_proximity_category,
       {sql_band("h.d", HAWKER_BANDS)} AS hawker_proximity_category
FROM (SELECT * FROM all_locations WHERE location_type = 'tourist_attraction') a
LEFT JOIN mrt_station_exit_best m ON a.location_id = m.aid
LEFT JOIN hawker_centre_best h ON a.location_id = h.aid"""

ATTRACTIONS_PROXIMITY_SQL = _with(silver.LOCATIONS_CTE, NEAREST_CTES) + PROXIMITY_SELECT

# The flagship as a named CTE, for SQL that reads it next to the silver CTEs.
COUNTS_CTE = "\ncounts AS (WITH" + _location_counts_sql("latest", False) + ")"
LATEST_CTE = _LATEST

HAWKER_TAXI_RANKING_SQL = (
    TAXI_COUNTS_BY_LOCATION_SQL.replace("\nSELECT ts AS timestamp_sgt", ",\ncounts AS (SELECT ts AS timestamp_sgt", 1)
    + """)
SELECT l.location_name, l.location_type, c.taxis_within_500m, c.nearest_taxi_distance_category
FROM all_locations l JOIN counts c ON l.location_id = c.location_id
WHERE l.location_type = 'hawker_centre'"""
)
