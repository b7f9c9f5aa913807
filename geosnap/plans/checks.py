"""The declared data-check suite of the silver and gold tables (46 checks)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosnap.functions.text import HAWKER_BANDS, MRT_BANDS, TAXI_BANDS, band_labels
from geosnap.operators.quality import Check, accepted_values, geo_bounds

LOCATION_TYPES = ("hawker_centre", "mrt_station_exit", "tourist_attraction")
TAXI_LABELS = tuple(band_labels(TAXI_BANDS))
MRT_LABELS = tuple(band_labels(MRT_BANDS))
HAWKER_LABELS = tuple(band_labels(HAWKER_BANDS))

SILVER_TABLES = (
    "taxi_availability",
    "taxi_availability_metadata",
    "hawker_centres",
    "mrt_station_exits",
    "tourist_attractions",
    "all_locations",
)
GOLD_TABLES = ("taxi_counts", "taxi_counts_by_location", "tourist_attractions_proximity")


def _nn(model: str, *cols: str) -> list[Check]:
    return [Check(model, c, "not_null") for c in cols]


SILVER_CHECKS = [
    *_nn("hawker_centres", "objectid", "name", "num_cooked_food_stalls", "coords"),
    Check("hawker_centres", "coords", "geo_bounds", "warn"),
    *_nn("all_locations", "location_id", "location_name", "location_type", "location_coords"),
    Check("all_locations", "location_type", "accepted_values", "error", LOCATION_TYPES),
    Check("all_locations", "location_coords", "geo_bounds", "warn"),
    *_nn("mrt_station_exits", "station_name", "exit_code", "coords"),
    Check("mrt_station_exits", "coords", "geo_bounds", "warn"),
    *_nn("taxi_availability_metadata", "timestamp_sgt", "taxi_count"),
    *_nn("taxi_availability", "timestamp_sgt", "taxi_coords"),
    Check("taxi_availability", "taxi_coords", "geo_bounds", "warn"),
    *_nn("tourist_attractions", "page_title", "coords"),
    Check("tourist_attractions", "coords", "geo_bounds", "error"),
]

GOLD_CHECKS = [
    *_nn(
        "taxi_counts_by_location",
        "timestamp_sgt",
        "location_id",
        "location_name",
        "location_type",
        "location_coords",
        "taxis_within_100m",
        "taxis_within_500m",
        "taxis_within_1km",
        "total_taxis_in_dataset",
        "nearest_taxi_distance_category",
    ),
    Check("taxi_counts_by_location", "location_type", "accepted_values", "error", LOCATION_TYPES),
    Check(
        "taxi_counts_by_location", "nearest_taxi_distance_category", "accepted_values", "error", TAXI_LABELS
    ),
    *_nn("taxi_counts", "timestamp_sgt", "taxi_count"),
    *_nn(
        "tourist_attractions_proximity",
        "location_id",
        "location_name",
        "location_type",
        "location_coords",
        "mrt_proximity_category",
        "hawker_proximity_category",
    ),
    Check(
        "tourist_attractions_proximity", "location_type", "accepted_values", "error", ("tourist_attraction",)
    ),
    Check("tourist_attractions_proximity", "mrt_proximity_category", "accepted_values", "error", MRT_LABELS),
    Check(
        "tourist_attractions_proximity", "hawker_proximity_category", "accepted_values", "error", HAWKER_LABELS
    ),
]

ALL_CHECKS = SILVER_CHECKS + GOLD_CHECKS


def accepted_values_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside the allowed lists, per table and column, with their row counts."""
    out = None
    for chk in ALL_CHECKS:
        if chk.kind != "accepted_values" or chk.model not in tables:
            continue
        frame = accepted_values(tables[chk.model], chk.column, chk.values).select(
            F.lit(chk.model).alias("table_name"), F.lit(chk.column).alias("column_name"), "bad_value", "rows"
        )
        out = frame if out is None else out.unionByName(frame)
    return out


PLACE_POINTS = {
    "hawker_centres": "coords",
    "mrt_station_exits": "coords",
    "tourist_attractions": "coords",
    "all_locations": "location_coords",
}


def place_bounds_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Current places outside the bounds box, per silver place table."""
    out = None
    for name, col in PLACE_POINTS.items():
        frame = geo_bounds(tables[name], col).select(F.lit(name).alias("table_name"), "*")
        out = frame if out is None else out.unionByName(frame)
    return out


# ---------------------------------------------------------------------------------------
# DuckDB SQL for tests: the same rows from the landing tables.
# ---------------------------------------------------------------------------------------

# A double as plain decimal text without trailing zeros, as ``decimal_text`` writes it.
_SQL_DECIMAL_TEXT = "regexp_replace(CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)) AS VARCHAR), '\\.?0+$', '')"


def _bounds_sql(source: str, point: str) -> str:
    lon, lat = f"{point}.lon", f"{point}.lat"
    return f"""SELECT {point} AS geography_point, {lon} AS longitude, {lat} AS latitude,
       'Point (' || {_SQL_DECIMAL_TEXT.format(x=lon)} || ', ' || {_SQL_DECIMAL_TEXT.format(x=lat)}
           || ') is outside Singapore bounds' AS error_message
FROM {source}
WHERE {point} IS NOT NULL AND NOT ({lon} BETWEEN 103.59 AND 104.07 AND {lat} BETWEEN 1.13 AND 1.47)"""


def _sql():
    from geosnap.plans import silver

    null_positions = "WITH" + silver.POSITIONS_CTE + """
SELECT timestamp_sgt, taxi_coords FROM positions WHERE timestamp_sgt IS NULL OR taxi_coords IS NULL"""
    taxi_bounds = "WITH" + silver.POSITIONS_CTE + "\n" + _bounds_sql("positions", "taxi_coords")
    parts = [
        f"SELECT '{name}' AS table_name, * FROM ({_bounds_sql(name, col)})" for name, col in PLACE_POINTS.items()
    ]
    place_bounds = "WITH" + silver.LOCATIONS_CTE + "\n" + "\nUNION ALL\n".join(parts)
    return null_positions, taxi_bounds, place_bounds


NULL_POSITION_CHECK_SQL, TAXI_BOUNDS_CHECK_SQL, PLACE_BOUNDS_CHECK_SQL = _sql()


def _quality_sql() -> str:
    from geosnap.plans import gold, silver

    sources = {
        "taxi_availability": "positions",
        "taxi_availability_metadata": "metadata",
        "hawker_centres": "hawker_centres",
        "mrt_station_exits": "mrt_station_exits",
        "tourist_attractions": "tourist_attractions",
        "all_locations": "all_locations",
        "taxi_counts": "metadata",
        "taxi_counts_by_location": "counts",
        "tourist_attractions_proximity": "proximity",
    }
    box = "{c}.lon BETWEEN 103.59 AND 104.07 AND {c}.lat BETWEEN 1.13 AND 1.47"
    rows = []
    for i, chk in enumerate(ALL_CHECKS):
        c = chk.column
        if chk.kind == "not_null":
            fail = f"sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"
        elif chk.kind == "accepted_values":
            values = ", ".join("'" + v.replace("'", "''") + "'" for v in chk.values)
            fail = f"count(DISTINCT CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({values}) THEN {c} END)"
        else:
            fail = f"sum(CASE WHEN {c} IS NOT NULL AND NOT ({box.format(c=c)}) THEN 1 ELSE 0 END)"
        rows.append(
            f"SELECT {i} AS idx, '{chk.model}' AS check_model, '{c}' AS check_column, '{chk.kind}' AS check_kind, "
            f"'{chk.severity}' AS severity, CAST(coalesce({fail}, 0) AS BIGINT) AS failures FROM {sources[chk.model]}"
        )
    ctes = [
        silver.POSITIONS_CTE,
        silver.METADATA_CTE,
        silver.LOCATIONS_CTE,
        gold.LATEST_CTE,
        gold.COUNTS_CTE,
        gold.NEAREST_CTES,
        "\nproximity AS (" + gold.PROXIMITY_SELECT + ")",
        "\nchecks AS (\n" + "\nUNION ALL\n".join(rows) + ")",
    ]
    return "WITH" + ",".join(ctes) + """
SELECT check_model, check_column, check_kind, severity, failures,
       CASE WHEN failures = 0 THEN 'PASS' WHEN severity = 'warn' THEN 'WARN' ELSE 'ERROR' END AS status
FROM checks"""


QUALITY_REPORT_SQL = _quality_sql()
QUALITY_SUMMARY_SQL = (
    QUALITY_REPORT_SQL.replace("\nSELECT check_model, check_column", ",\nreport AS (SELECT check_model, check_column", 1)
    + """)
SELECT CAST(sum(CASE WHEN status = 'PASS' THEN 1 ELSE 0 END) AS BIGINT) AS passed,
       CAST(sum(CASE WHEN status = 'WARN' THEN 1 ELSE 0 END) AS BIGINT) AS warned,
       CAST(sum(CASE WHEN status = 'ERROR' THEN 1 ELSE 0 END) AS BIGINT) AS errored,
       CAST(count(*) AS BIGINT) AS total
FROM report"""
)

ACCEPTED_VALUES_CHECK_SQL = QUALITY_REPORT_SQL.split("\nchecks AS (", 1)[0].rstrip(",") + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{chk.model}' AS table_name, '{chk.column}' AS column_name, {chk.column} AS bad_value,
       CAST(count(*) AS BIGINT) AS rows
FROM {dict(all_locations="all_locations", taxi_counts_by_location="counts",
           tourist_attractions_proximity="proximity")[chk.model]}
WHERE {chk.column} IS NOT NULL AND {chk.column} NOT IN ({", ".join("'" + v + "'" for v in chk.values)})
GROUP BY {chk.column}"""
    for chk in ALL_CHECKS
    if chk.kind == "accepted_values"
)
