"""Explicit schemas: the landing envelope, payload shapes and the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)

# One row per poll of an upstream API, shared by all four landing tables.
ENVELOPE = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("retrieved_at", T.TimestampNTZType()),
        T.StructField("data", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# Payload shapes read with from_json. Scalars are read as text so that numbers keep their
# digits and numeric text is accepted; keys are matched case-sensitively. Taxi positions are
# variants, so that a malformed one doesn't void the others of its poll.
TAXI_PAYLOAD = (
    "features array<struct<"
    "geometry: struct<coordinates: array<variant>>, "
    "properties: struct<timestamp: string, taxi_count: string, "
    "api_info: struct<status: string>>>>"
)

# What tells a poll's snapshot time and how many positions it has, without reading the positions.
TAXI_TIME = "features array<struct<properties: struct<timestamp: string>>>"
TAXI_TIME_AND_SIZE = (
    "features array<struct<geometry: struct<coordinates: array<string>>, properties: struct<timestamp: string>>>"
)

HAWKER_PAYLOAD = (
    "features array<struct<"
    "geometry: struct<coordinates: array<double>>, "
    "properties: struct<OBJECTID: string, NAME: string, ADDRESS_MYENV: string, "
    "ADDRESSSTREETNAME: string, ADDRESSPOSTALCODE: string, "
    "NUMBER_OF_COOKED_FOOD_STALLS: string, PHOTOURL: string>>>"
)

HTML_PAYLOAD = (
    "features array<struct<"
    "geometry: struct<coordinates: array<double>>, "
    "properties: struct<Description: string>>>"
)

# Coordinates stay text here, since their nesting depends on the geometry's type.
AREA_PAYLOAD = (
    "features array<struct<"
    "geometry: struct<type: string, coordinates: string>, "
    "properties: struct<PLN_AREA_N: string, REGION_N: string>>>"
)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

TAXI_AVAILABILITY = _struct([("timestamp_sgt", TS), ("taxi_coords", POINT)])
TAXI_METADATA = _struct([("timestamp_sgt", TS), ("taxi_count", L), ("api_status", S)])
HAWKER_CENTRES = _struct(
    [
        ("objectid", S),
        ("name", S),
        ("address", S),
        ("street_name", S),
        ("postcode", S),
        ("num_cooked_food_stalls", L),
        ("photo_url", S),
        ("coords", POINT),
    ]
)
MRT_STATION_EXITS = _struct(
    [("station_name", S), ("exit_code", S), ("coords", POINT), ("raw_description_html", S)]
)
TOURIST_ATTRACTIONS = _struct(
    [
        ("url_path", S),
        ("address", S),
        ("page_title", S),
        ("image_path", S),
        ("photo_credits", S),
        ("overview", S),
        ("external_link", S),
        ("opening_hours", S),
        ("coords", POINT),
        ("raw_description_html", S),
    ]
)
ALL_LOCATIONS = _struct(
    [
        ("location_id", S),
        ("location_name", S),
        ("location_type", S),
        ("address", S),
        ("street_name", S),
        ("postcode", S),
        ("photo_url", S),
        ("location_coords", POINT),
        ("location_description", S),
    ]
)
TAXI_COUNTS = _struct([("timestamp_sgt", TS), ("taxi_count", L)])
TAXI_COUNTS_BY_LOCATION = _struct(
    [
        ("timestamp_sgt", TS),
        ("location_id", S),
        ("location_name", S),
        ("location_type", S),
        ("address", S),
        ("location_description", S),
        ("location_coords", POINT),
        ("taxi_data_timestamp", TS),
        ("taxis_within_100m", L),
        ("taxis_within_500m", L),
        ("taxis_within_1km", L),
        ("distance_to_nearest_taxi_m", D),
        ("pct_taxis_within_100m", D),
        ("pct_taxis_within_500m", D),
        ("pct_taxis_within_1km", D),
        ("total_taxis_in_dataset", L),
        ("nearest_taxi_distance_category", S),
    ]
)
ATTRACTIONS_PROXIMITY = _struct(
    [(f.name, f.dataType) for f in ALL_LOCATIONS.fields]
    + [
        ("nearest_mrt_location_id", S),
        ("nearest_mrt_name", S),
        ("nearest_mrt_description", S),
        ("distance_to_nearest_mrt_m", D),
        ("distance_to_nearest_mrt_m_rounded", D),
        ("nearest_hawker_location_id", S),
        ("nearest_hawker_name", S),
        ("nearest_hawker_description", S),
        ("nearest_hawker_address", S),
        ("distance_to_nearest_hawker_m", D),
        ("distance_to_nearest_hawker_m_rounded", D),
        ("mrt_proximity_category", S),
        ("hawker_proximity_category", S),
    ]
)
BOUNDS_VIOLATIONS = _struct(
    [("geography_point", POINT), ("longitude", D), ("latitude", D), ("error_message", S)]
)

# Landing rows that can't be used, and why.
QUARANTINE = _struct(
    [("source_table", S), ("dataset_id", S), ("retrieved_at", TS), ("created_at", TS), ("reason", S)]
)
# Processed landing rows: for each file how often it held which row, by a digest.
PROCESSED_ROWS = _struct([("source_table", S), ("file", S), ("digest", T.BinaryType()), ("copies", L)])
# The landing rows of each register's current dump.
CURRENT_DUMPS = _struct([("source", S), *[(f.name, f.dataType) for f in ENVELOPE.fields]])

# The group key of the location counts: places equal in these columns merge.
LOCATION_GROUP = [
    "location_id",
    "location_name",
    "location_type",
    "address",
    "location_description",
]
