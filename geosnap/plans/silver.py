"""Silver tables: typed rows parsed from the landing payloads.

Each function takes a landing DataFrame (the four-column envelope) and returns a plan.
Place registers keep only their newest non-empty dump; the taxi feed keeps full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosnap.functions.payload import (
    local_timestamp,
    parse_payload,
    point_from_coordinates,
    point_from_variant,
    to_long_rounded,
)
from geosnap.functions.text import html_attribute, surrogate_key
from geosnap.operators.snapshots import latest_dump
from geosnap.schemas import HAWKER_PAYLOAD, HTML_PAYLOAD, TAXI_PAYLOAD, TAXI_TIME, TAXI_TIME_AND_SIZE

# The HTML table keys read from rail-exit descriptions, mapped to output columns.
MRT_ATTRIBUTES = {"station_name": "STATION_NA", "exit_code": "EXIT_CODE"}
# The HTML table keys read from attraction descriptions, mapped to output columns.
ATTRACTION_ATTRIBUTES = {
    "url_path": "URL_PATH",
    "address": "ADDRESS",
    "page_title": "PAGETITLE",
    "image_path": "IMAGE_PATH",
    "photo_credits": "PHOTOCREDITS",
    "overview": "OVERVIEW",
    "external_link": "EXTERNAL_LINK",
    "opening_hours": "OPENING_HOURS",
}


def feature_count(features: Column) -> Column:
    """Number of features in a parsed array; 0 when it is NULL or missing."""
    n = F.size(features)
    return F.when(n > 0, n).otherwise(F.lit(0))


def first_feature(parsed: Column) -> Column:
    """The first feature of a parsed payload; later features are ignored."""
    return F.get(parsed["features"], 0)


def explode_elements(df: DataFrame, array_col: str, pos_col: str, value_col: str) -> DataFrame:
    """One row per array element with its 0-based position; NULL or empty arrays give none.

    ``posexplode_outer`` followed by a filter on the position keeps JSON-null elements
    and, unlike a plain explode, does not make the optimizer copy the JSON parse into an
    inferred filter.
    """
    rest = [c for c in df.columns if c != array_col]
    exploded = df.select(*rest, F.posexplode_outer(array_col).alias(pos_col, value_col))
    return exploded.where(F.col(pos_col).isNotNull())


def taxi_availability(raw: DataFrame) -> DataFrame:
    """One row per taxi position per poll, for all history.

    ``timestamp_sgt`` is the snapshot's own time as wall clock; ``taxi_coords`` is a
    point, NULL when an ordinate is missing. Polls without positions give no rows.
    """
    f0 = raw.select(first_feature(parse_payload(raw["data"], TAXI_PAYLOAD)).alias("_f0"))
    fields = f0.select(
        local_timestamp(F.col("_f0.properties.timestamp")).alias("timestamp_sgt"),
        F.col("_f0.geometry.coordinates").alias("_coords"),
    )
    exploded = explode_elements(fields, "_coords", "_pos", "_xy")
    return exploded.select("timestamp_sgt", point_from_variant("_xy").alias("taxi_coords"))


def taxi_availability_metadata(raw: DataFrame) -> DataFrame:
    """One row per poll: snapshot time, the feed's own taxi count and the API status."""
    props = first_feature(parse_payload(raw["data"], TAXI_PAYLOAD))["properties"]
    return raw.select(
        local_timestamp(props["timestamp"]).alias("timestamp_sgt"),
        to_long_rounded(props["taxi_count"]).alias("taxi_count"),
        props["api_info"]["status"].alias("api_status"),
    )


def with_poll_fields(raw: DataFrame) -> DataFrame:
    """Taxi landing rows with the fields of both taxi tables in place of ``data``, parsed once.

    ``points`` holds the poll's positions; see ``poll_positions``.
    """
    parsed = raw.withColumn("_f0", first_feature(parse_payload(raw["data"], TAXI_PAYLOAD)))
    props = F.col("_f0.properties")
    return parsed.select(
        *[c for c in raw.columns if c != "data"],
        local_timestamp(props["timestamp"]).alias("timestamp_sgt"),
        to_long_rounded(props["taxi_count"]).alias("taxi_count"),
        props["api_info"]["status"].alias("api_status"),
        F.transform("_f0.geometry.coordinates", point_from_variant).alias("points"),
    )


def poll_positions(polls: DataFrame) -> DataFrame:
    """The rows of ``taxi_availability`` from parsed polls."""
    exploded = explode_elements(polls.select("timestamp_sgt", "points"), "points", "_pos", "taxi_coords")
    return exploded.select("timestamp_sgt", "taxi_coords")


def newest_positions(raw: DataFrame) -> DataFrame:
    """The rows of ``taxi_availability`` at the newest snapshot that has positions.

    The newest time is found from one row per poll, and only polls of that time are exploded.
    """
    def time(feature: Column) -> Column:
        return local_timestamp(feature["properties"]["timestamp"])

    sized = raw.select(first_feature(parse_payload(raw["data"], TAXI_TIME_AND_SIZE)).alias("_f0"))
    held = F.size("_f0.geometry.coordinates") > 0
    newest = sized.agg(F.max(F.when(held, time(F.col("_f0"))))).scalar()
    return taxi_availability(raw.where(time(first_feature(parse_payload(raw["data"], TAXI_TIME))) == newest))


def _current_features(raw: DataFrame, schema: str) -> DataFrame:
    """Features of the newest non-empty dump, one row each."""
    parsed = raw.select(
        "retrieved_at", parse_payload(raw["data"], schema)["features"].alias("_features")
    )
    current = latest_dump(parsed, feature_count(F.col("_features")) > 0).select("_features")
    return explode_elements(current, "_features", "_pos", "_f")


def hawker_rows(features: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed food-centre columns from a frame with one feature per row in ``_f``."""
    p = F.col("_f.properties")
    return features.select(
        *carry,
        p["OBJECTID"].alias("objectid"),
        p["NAME"].alias("name"),
        p["ADDRESS_MYENV"].alias("address"),
        p["ADDRESSSTREETNAME"].alias("street_name"),
        p["ADDRESSPOSTALCODE"].alias("postcode"),
        to_long_rounded(p["NUMBER_OF_COOKED_FOOD_STALLS"]).alias("num_cooked_food_stalls"),
        p["PHOTOURL"].alias("photo_url"),
        point_from_coordinates(F.col("_f.geometry.coordinates")).alias("coords"),
    )


def html_rows(features: DataFrame, attributes: dict[str, str], carry: tuple[str, ...] = ()) -> DataFrame:
    """HTML attribute columns, the point and the raw HTML from one feature per row."""
    f = features.select(
        *carry,
        F.col("_f.properties.Description").alias("raw_description_html"),
        point_from_coordinates(F.col("_f.geometry.coordinates")).alias("coords"),
    )
    html = F.col("raw_description_html")
    return f.select(
        *carry,
        *[html_attribute(html, key).alias(name) for name, key in attributes.items()],
        "coords",
        "raw_description_html",
    )


def hawker_centres(raw: DataFrame) -> DataFrame:
    """Typed food centres from the newest non-empty register dump."""
    return hawker_rows(_current_features(raw, HAWKER_PAYLOAD))


def mrt_station_exits(raw: DataFrame) -> DataFrame:
    """Rail-station exits from the newest non-empty dump, parsed from their HTML."""
    return html_rows(_current_features(raw, HTML_PAYLOAD), MRT_ATTRIBUTES)


def tourist_attractions(raw: DataFrame) -> DataFrame:
    """Tourist attractions from the newest non-empty dump, with eight HTML attributes."""
    return html_rows(_current_features(raw, HTML_PAYLOAD), ATTRACTION_ATTRIBUTES)


def attraction_id_text(title: Column) -> Column:
    """The title form hashed into an attraction id: spaces become '_', apostrophes go."""
    return F.replace(F.replace(title, F.lit(" "), F.lit("_")), F.lit("'"), F.lit(""))


def all_locations(
    hawkers: DataFrame, exits: DataFrame, attractions: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """All current places in one table, with a type tag, a hashed id and a description.

    Duplicates are kept and ids may collide. Attractions without a title are left out;
    the other kinds keep rows whose id is NULL. ``carry`` names columns present in all
    three inputs that are passed through unchanged (for example a version key).
    """
    null = F.lit(None).cast("string")
    extra = list(carry)
    hc = hawkers.select(
        surrogate_key("HC_", F.col("name")).alias("location_id"),
        F.col("name").alias("location_name"),
        F.lit("hawker_centre").alias("location_type"),
        "address",
        "street_name",
        "postcode",
        "photo_url",
        F.col("coords").alias("location_coords"),
        F.concat(
            F.lit("Singapore hawker centre with "),
            F.coalesce(F.col("num_cooked_food_stalls"), F.lit(0)).cast("string"),
            F.lit(" food stalls"),
        ).alias("location_description"),
        *extra,
    )
    exit_text = F.concat(
        F.lit("MRT station exit: "), F.col("exit_code"), F.lit(" at "), F.col("station_name")
    )
    mrt = exits.select(
        surrogate_key("MRT_", exit_text).alias("location_id"),
        F.col("station_name").alias("location_name"),
        F.lit("mrt_station_exit").alias("location_type"),
        null.alias("address"),
        null.alias("street_name"),
        null.alias("postcode"),
        null.alias("photo_url"),
        F.col("coords").alias("location_coords"),
        exit_text.alias("location_description"),
        *extra,
    )
    ta = attractions.where(F.col("page_title").isNotNull()).select(
        surrogate_key("TA_", attraction_id_text(F.col("page_title"))).alias("location_id"),
        F.col("page_title").alias("location_name"),
        F.lit("tourist_attraction").alias("location_type"),
        "address",
        null.alias("street_name"),
        null.alias("postcode"),
        F.col("image_path").alias("photo_url"),
        F.col("coords").alias("location_coords"),
        F.coalesce(F.col("overview"), F.lit("Tourist attraction in Singapore")).alias(
            "location_description"
        ),
        *extra,
    )
    return hc.unionByName(mrt).unionByName(ta)


# ---------------------------------------------------------------------------------------
# DuckDB SQL for tests over the landing tables, for tests of the plans above. Each CTE
# computes the same rows from the JSON text with DuckDB's own JSON and regex functions.
# ---------------------------------------------------------------------------------------

# Wall-clock time of ISO text with its UTC offset dropped.
SQL_LOCAL_TIME = "try_cast(regexp_replace({x}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', '') AS TIMESTAMP)"
# A point from a JSON [lon, lat, ...] array, NULL when an ordinate is missing.
SQL_POINT = (
    "CASE WHEN try_cast(json_extract_string({e}, '$[0]') AS DOUBLE) IS NOT NULL"
    " AND try_cast(json_extract_string({e}, '$[1]') AS DOUBLE) IS NOT NULL"
    " THEN {{'lon': try_cast(json_extract_string({e}, '$[0]') AS DOUBLE),"
    " 'lat': try_cast(json_extract_string({e}, '$[1]') AS DOUBLE)}} END"
)
# Capture group 1 of the first <th>KEY</th><td>VALUE</td> cell, NULL when absent.
SQL_HTML = "nullif(regexp_extract({html}, '<th>{key}</th>\\s*<td>([^<]+)</td>', 1), '')"
# A JSON number or numeric text as BIGINT, halves away from zero.
SQL_LONG = "try_cast(round(try_cast({x} AS DECIMAL(38,9))) AS BIGINT)"

POSITIONS_CTE = """
taxi_polls AS (
    SELECT {ts} AS timestamp_sgt,
           json_extract(data, '$.features[0].geometry.coordinates[*]') AS coords
    FROM raw_taxi_availability
    WHERE data IS NOT NULL AND json_valid(data)
),
positions AS (
    SELECT timestamp_sgt, {point} AS taxi_coords
    FROM (SELECT timestamp_sgt, unnest(coords) AS e FROM taxi_polls)
)""".format(
    ts=SQL_LOCAL_TIME.format(x="json_extract_string(data, '$.features[0].properties.timestamp')"),
    point=SQL_POINT.format(e="e"),
)

METADATA_CTE = """
metadata AS (
    SELECT {ts} AS timestamp_sgt, {cnt} AS taxi_count, api_status
    FROM (
        SELECT CASE WHEN json_valid(data) THEN json_extract_string(data, '$.features[0].properties.timestamp') END AS t,
               CASE WHEN json_valid(data) THEN json_extract_string(data, '$.features[0].properties.taxi_count') END AS c,
               CASE WHEN json_valid(data) THEN json_extract_string(data, '$.features[0].properties.api_info.status') END
                   AS api_status
        FROM raw_taxi_availability
    )
)""".format(ts=SQL_LOCAL_TIME.format(x="t"), cnt=SQL_LONG.format(x="c"))


def _current_features_cte(name: str, table: str) -> str:
    return f"""
{name}_dumps AS (
    SELECT coalesce(retrieved_at, TIMESTAMP '9999-12-31 23:59:59.999999') AS k, data
    FROM {table}
    WHERE data IS NOT NULL AND json_valid(data) AND coalesce(json_array_length(data, '$.features'), 0) > 0
),
{name}_features AS (
    SELECT unnest(json_extract(data, '$.features[*]')) AS f
    FROM {name}_dumps WHERE k = (SELECT max(k) FROM {name}_dumps)
)"""


HAWKER_CTE = _current_features_cte("hc", "raw_hawker_centres") + """,
hawker_centres AS (
    SELECT json_extract_string(f, '$.properties.OBJECTID') AS objectid,
           json_extract_string(f, '$.properties.NAME') AS name,
           json_extract_string(f, '$.properties.ADDRESS_MYENV') AS address,
           json_extract_string(f, '$.properties.ADDRESSSTREETNAME') AS street_name,
           json_extract_string(f, '$.properties.ADDRESSPOSTALCODE') AS postcode,
           {stalls} AS num_cooked_food_stalls,
           json_extract_string(f, '$.properties.PHOTOURL') AS photo_url,
           {point} AS coords
    FROM hc_features
)""".format(
    stalls=SQL_LONG.format(x="json_extract_string(f, '$.properties.NUMBER_OF_COOKED_FOOD_STALLS')"),
    point=SQL_POINT.format(e="json_extract(f, '$.geometry.coordinates')"),
)


def _html_cte(name: str, table: str, out: str, attributes: dict[str, str]) -> str:
    cols = ",\n           ".join(
        SQL_HTML.format(html="h", key=key) + f" AS {col}" for col, key in attributes.items()
    )
    return _current_features_cte(name, table) + f""",
{out} AS (
    SELECT {cols},
           {SQL_POINT.format(e="json_extract(f, '$.geometry.coordinates')")} AS coords,
           h AS raw_description_html
    FROM (SELECT f, json_extract_string(f, '$.properties.Description') AS h FROM {name}_features)
)"""


MRT_CTE = _html_cte("mrt", "raw_mrt_station_exits", "mrt_station_exits", MRT_ATTRIBUTES)
ATTRACTIONS_CTE = _html_cte("ta", "raw_tourist_attractions", "tourist_attractions", ATTRACTION_ATTRIBUTES)

# SQL that needs the conformed places reads them as a table, ``all_locations``.
LOCATIONS_CTE = HAWKER_CTE + "," + MRT_CTE + "," + ATTRACTIONS_CTE

TAXI_POSITIONS_SQL = "WITH" + POSITIONS_CTE + "\nSELECT timestamp_sgt, taxi_coords FROM positions"
TAXI_METADATA_SQL = "WITH" + METADATA_CTE + "\nSELECT timestamp_sgt, taxi_count, api_status FROM metadata"
HAWKER_CENTRES_SQL = "WITH" + HAWKER_CTE + "\nSELECT * FROM hawker_centres"
MRT_STATION_EXITS_SQL = "WITH" + MRT_CTE + "\nSELECT * FROM mrt_station_exits"
TOURIST_ATTRACTIONS_SQL = "WITH" + ATTRACTIONS_CTE + "\nSELECT * FROM tourist_attractions"
