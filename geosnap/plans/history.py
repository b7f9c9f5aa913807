"""Per-snapshot history: location counts for every snapshot, as-of place registers,
trailing windows and the rollups built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosnap.operators.snapshots import asof_backward, at_latest
from geosnap.operators.spatial import location_counts
from geosnap.plans import gold, silver
from geosnap.plans.monitoring import POLLS_CTE
from geosnap.plans.silver import feature_count
from geosnap.functions.payload import parse_payload
from geosnap.functions.text import TAXI_BANDS
from geosnap.schemas import HAWKER_PAYLOAD, HTML_PAYLOAD, LOCATION_GROUP
from geosnap.sources.landing import ATTRACTIONS, HAWKER, MRT
from geosnap.sources.tables import materialize


def trailing_positions(positions: DataFrame, hours: float = 24.0) -> DataFrame:
    """Positions of the last ``hours`` hours, measured back from the newest snapshot."""
    return at_latest(positions, "timestamp_sgt", lookback_hours=hours)


def taxi_counts_by_location_window(locations: DataFrame, positions: DataFrame, hours: float = 24.0) -> DataFrame:
    """Location counts pooled over every snapshot of the trailing window.

    All window positions are treated as one sighting set stamped with the newest time.
    """
    window = trailing_positions(positions, hours)
    newest = window.agg(F.max("timestamp_sgt")).scalar()
    pooled = window.withColumn("timestamp_sgt", newest)
    return gold.counts_by_location(locations, pooled)


def location_counts_history(locations: DataFrame, positions: DataFrame) -> DataFrame:
    """Location counts for every snapshot in history, against today's places."""
    return gold.counts_by_location(locations, positions)


def radius_counts_by_radius(locations: DataFrame, positions: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Newest-snapshot taxis within each of any list of radii, per place group."""
    radii = [float(r) for r in radii]
    if not radii or len(set(radii)) != len(radii) or min(radii) <= 0:
        raise ValueError("radii must be a non-empty list of distinct positive distances")
    latest = at_latest(positions, "timestamp_sgt")
    raw = location_counts(locations, latest, LOCATION_GROUP, radii)
    ordered = sorted(radii)
    stack = F.explode(
        F.array(*[F.struct(F.lit(r).alias("radius_m"), F.col(f"_n{i}").alias("taxis")) for i, r in enumerate(ordered)])
    )
    return raw.select(*LOCATION_GROUP, stack.alias("_r")).select(*LOCATION_GROUP, "_r.radius_m", "_r.taxis")


def place_versions(raws: dict[str, DataFrame]) -> DataFrame:
    """Distinct retrieval times of non-empty dumps, per place landing table."""
    out = None
    for name, raw in raws.items():
        schema = HAWKER_PAYLOAD if name == HAWKER else HTML_PAYLOAD
        n = feature_count(parse_payload(raw["data"], schema)["features"])
        frame = raw.where((n > 0) & F.col("retrieved_at").isNotNull()).select(
            F.lit(name).alias("source_table"), F.col("retrieved_at").alias("dump_retrieved_at")
        ).distinct()
        out = frame if out is None else out.unionByName(frame)
    return out


def snapshot_place_versions(metadata: DataFrame, raws: dict[str, DataFrame]) -> DataFrame:
    """For each snapshot and place table, the newest non-empty dump taken at or before it."""
    snaps = metadata.where(F.col("timestamp_sgt").isNotNull()).select(
        F.col("timestamp_sgt").alias("snapshot_time")
    ).distinct()
    facts = snaps.withColumn("source_table", F.explode(F.array(*[F.lit(t) for t in raws])))
    versions = place_versions(raws)
    matched = asof_backward(
        facts, "snapshot_time", versions, "dump_retrieved_at", by=["source_table"], out_col="dump_retrieved_at"
    )
    return matched.select("snapshot_time", "source_table", "dump_retrieved_at")


def register_combinations(raws: dict[str, DataFrame]) -> DataFrame:
    """Breakpoints (every dump time of any register) with each register's version then.

    Between two consecutive breakpoints the places do not change, so a snapshot only
    needs the breakpoint at or before it. Columns: ``_bp``, ``_v_0``.. per register in
    the order of ``raws``, and ``_vkey``, the first breakpoint with the same versions, which
    stands for the combination in a few bytes.
    """
    versions = place_versions(raws)
    points = versions.select(F.col("dump_retrieved_at").alias("_bp")).distinct()
    facts = points.withColumn("source_table", F.explode(F.array(*[F.lit(t) for t in raws])))
    matched = asof_backward(facts, "_bp", versions, "dump_retrieved_at", by=["source_table"], out_col="_ver")
    vcols = [f"_v_{i}" for i in range(len(raws))]
    combos = matched.groupBy("_bp").agg(
        *[F.max(F.when(F.col("source_table") == t, F.col("_ver"))).alias(c) for t, c in zip(raws, vcols)]
    )
    return combos.withColumn("_vkey", F.min("_bp").over(Window.partitionBy(*vcols)))


def locations_by_version(raws: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Conformed places of every dump version, tagged with the dump's retrieval time."""
    def per_version(name: str, build) -> DataFrame:
        raw = raws[name]
        schema = HAWKER_PAYLOAD if name == HAWKER else HTML_PAYLOAD
        parsed = raw.where(F.col("retrieved_at").isNotNull()).select(
            "retrieved_at", parse_payload(raw["data"], schema)["features"].alias("_features")
        )
        rows = silver.explode_elements(parsed, "_features", "_pos", "_f")
        return build(rows.withColumnRenamed("retrieved_at", "_version"))

    carry = ("_version",)
    return {
        HAWKER: per_version(HAWKER, lambda r: silver.hawker_rows(r, carry)),
        MRT: per_version(MRT, lambda r: silver.html_rows(r, silver.MRT_ATTRIBUTES, carry)),
        ATTRACTIONS: per_version(
            ATTRACTIONS, lambda r: silver.html_rows(r, silver.ATTRACTION_ATTRIBUTES, carry)
        ),
    }


def location_counts_history_asof(positions: DataFrame, raws: dict[str, DataFrame]) -> DataFrame:
    """Per-snapshot location counts against the place registers as they stood then.

    Places are built once per combination of register versions, and positions carry
    the combination of the breakpoint at or before their snapshot, found by a
    day-bucketed as-of join against the small breakpoint table. The spatial join then
    matches places and positions on that combination, so places are never copied per
    snapshot and positions are not shuffled to be tagged.
    """
    order = (HAWKER, MRT, ATTRACTIONS)
    ordered = {t: raws[t] for t in order}
    combos = materialize(register_combinations(ordered), "register-combinations")
    frames = locations_by_version(ordered)

    def tagged(name: str, i: int) -> DataFrame:
        keys = combos.select("_vkey", F.col(f"_v_{i}").alias("_version")).distinct()
        return frames[name].join(keys, "_version").drop("_version")

    places = silver.all_locations(
        tagged(HAWKER, 0), tagged(MRT, 1), tagged(ATTRACTIONS, 2), carry=("_vkey",)
    )
    live = positions.where(F.col("timestamp_sgt").isNotNull())
    located = asof_backward(live, "timestamp_sgt", combos, "_bp", out_col="_bp")
    pos = located.join(combos.select("_bp", "_vkey"), "_bp").drop("_bp")
    out = gold.counts_by_location(places, pos, match_cols=["_vkey"])
    return out.drop("_vkey")


def type_availability_history(history: DataFrame) -> DataFrame:
    """Service level per place type and snapshot, with the lower median nearest distance."""
    g = history.groupBy("timestamp_sgt", "location_type")
    return g.agg(
        F.count(F.lit(1)).alias("places"),
        F.avg("taxis_within_100m").alias("avg_within_100m"),
        F.avg("taxis_within_500m").alias("avg_within_500m"),
        F.avg("taxis_within_1km").alias("avg_within_1km"),
        F.count_if(F.col("taxis_within_1km") == 0).alias("places_without_taxi_1km"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY distance_to_nearest_taxi_m)").alias(
            "median_nearest_m"
        ),
    )


def nearest_taxi_daily(history: DataFrame) -> DataFrame:
    """Per place group and day: best, mean and worst nearest-taxi distance.

    The history has one row per snapshot and place group, so its rows count the snapshots.
    """
    d = F.col("distance_to_nearest_taxi_m")
    return history.groupBy(F.to_date("timestamp_sgt").alias("snapshot_date"), *LOCATION_GROUP).agg(
        F.count("timestamp_sgt").alias("snapshots"),
        F.min(d).alias("min_nearest_m"),
        F.avg(d).alias("avg_nearest_m"),
        F.max(d).alias("max_nearest_m"),
        F.avg("taxis_within_500m").alias("avg_within_500m"),
    )


def availability_percentiles_by_location(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of taxis within 500 m per place group."""
    q = F.percentile_approx("taxis_within_500m", [0.5, 0.9], accuracy)
    out = history.groupBy(*LOCATION_GROUP).agg(F.count(F.lit(1)).alias("snapshots"), q.alias("_q"))
    return out.select(
        *LOCATION_GROUP,
        "snapshots",
        F.col("_q")[0].cast("long").alias("p50_within_500m"),
        F.col("_q")[1].cast("long").alias("p90_within_500m"),
    )


def per_poll(counts: DataFrame, polls: DataFrame) -> DataFrame:
    """Location counts with the taxis of each snapshot divided by its number of polls.

    A snapshot that was polled again holds every taxi again; ``polls(timestamp_sgt, polls)``
    says how often.
    """
    taxis = [c for c in counts.columns if c.startswith("taxis_within_")]
    return counts.join(polls, "timestamp_sgt").withColumns({c: F.col(c) / F.col("polls") for c in taxis}).drop("polls")


def location_counts_by_hour(history_rows: DataFrame) -> DataFrame:
    """Per place group and hour of day: how well served the place is on average.

    From ``location_counts_history`` rows, each per poll: snapshots seen in that hour, mean taxis
    within each radius, mean nearest distance, and the share of snapshots without a
    taxi within 1 km. There is one row per snapshot and place group, so rows count the snapshots.
    """
    g = history_rows.groupBy(*LOCATION_GROUP, F.hour("timestamp_sgt").cast("int").alias("hour_of_day"))
    return g.agg(
        F.count("timestamp_sgt").alias("snapshots"),
        F.avg("taxis_within_100m").alias("avg_within_100m"),
        F.avg("taxis_within_500m").alias("avg_within_500m"),
        F.avg("taxis_within_1km").alias("avg_within_1km"),
        F.avg("distance_to_nearest_taxi_m").alias("avg_nearest_m"),
        (F.count_if(F.col("taxis_within_1km") == 0) / F.count(F.lit(1))).alias("share_without_taxi_1km"),
    )


# ---------------------------------------------------------------------------------------
# DuckDB SQL for tests over the landing tables, for tests of the products above.
# ---------------------------------------------------------------------------------------

LATEST_SNAPSHOT_POSITIONS_SQL = "WITH" + silver.POSITIONS_CTE + """
SELECT * FROM positions WHERE timestamp_sgt = (SELECT max(timestamp_sgt) FROM positions)"""

TRAILING_24H_POSITIONS_SQL = "WITH" + silver.POSITIONS_CTE + """
SELECT * FROM positions
WHERE timestamp_sgt BETWEEN (SELECT max(timestamp_sgt) FROM positions) - INTERVAL 24 HOUR
                        AND (SELECT max(timestamp_sgt) FROM positions)"""

TAXI_COUNTS_BY_LOCATION_24H_SQL = gold.TAXI_COUNTS_BY_LOCATION_SQL.replace(
    "SELECT * FROM positions WHERE timestamp_sgt = (SELECT max(timestamp_sgt) FROM positions)",
    "SELECT * FROM positions WHERE timestamp_sgt BETWEEN (SELECT max(timestamp_sgt) FROM positions)"
    " - INTERVAL 24 HOUR AND (SELECT max(timestamp_sgt) FROM positions)",
)

_HISTORY = gold.LOCATION_COUNTS_HISTORY_SQL.replace(
    "\nSELECT ts AS timestamp_sgt", ",\nhistory AS (SELECT ts AS timestamp_sgt", 1
) + ")"

NEAREST_TAXI_DAILY_SQL = _HISTORY + """
SELECT CAST(timestamp_sgt AS DATE) AS snapshot_date, location_id, location_name, location_type, address,
       location_description, CAST(count(DISTINCT timestamp_sgt) AS BIGINT) AS snapshots,
       min(distance_to_nearest_taxi_m) AS min_nearest_m, avg(distance_to_nearest_taxi_m) AS avg_nearest_m,
       max(distance_to_nearest_taxi_m) AS max_nearest_m, avg(taxis_within_500m) AS avg_within_500m
FROM history GROUP BY 1, 2, 3, 4, 5, 6"""

TYPE_AVAILABILITY_HISTORY_SQL = _HISTORY + """
SELECT timestamp_sgt, location_type, CAST(count(*) AS BIGINT) AS places,
       avg(taxis_within_100m) AS avg_within_100m, avg(taxis_within_500m) AS avg_within_500m,
       avg(taxis_within_1km) AS avg_within_1km,
       CAST(sum(CASE WHEN taxis_within_1km = 0 THEN 1 ELSE 0 END) AS BIGINT) AS places_without_taxi_1km,
       quantile_disc(distance_to_nearest_taxi_m, 0.5) AS median_nearest_m
FROM history GROUP BY 1, 2"""

_VERSIONS = ",\n".join(
    f"""v{i} AS (
    SELECT DISTINCT '{t}' AS source_table, retrieved_at AS v FROM {t}
    WHERE retrieved_at IS NOT NULL AND data IS NOT NULL AND json_valid(data)
      AND coalesce(json_array_length(data, '$.features'), 0) > 0
)"""
    for i, t in enumerate(("raw_hawker_centres", "raw_mrt_station_exits", "raw_tourist_attractions"))
)

SNAPSHOT_PLACE_VERSIONS_SQL = "WITH" + silver.METADATA_CTE + ",\n" + _VERSIONS + """,
versions AS (SELECT * FROM v0 UNION ALL SELECT * FROM v1 UNION ALL SELECT * FROM v2),
snaps AS (SELECT DISTINCT timestamp_sgt AS snapshot_time FROM metadata WHERE timestamp_sgt IS NOT NULL),
tables AS (SELECT DISTINCT source_table FROM (VALUES ('raw_hawker_centres'), ('raw_mrt_station_exits'),
                                                      ('raw_tourist_attractions')) t(source_table))
SELECT s.snapshot_time, t.source_table,
       (SELECT max(v.v) FROM versions v WHERE v.source_table = t.source_table AND v.v <= s.snapshot_time)
           AS dump_retrieved_at
FROM snaps s CROSS JOIN tables t"""


def _radius_sql(radii) -> str:
    counts = ",\n       ".join(
        f"CAST(sum(CASE WHEN d <= {r} THEN 1 ELSE 0 END) AS BIGINT) AS n{i}" for i, r in enumerate(radii)
    )
    rows = "\nUNION ALL\n".join(
        f"SELECT location_id, location_name, location_type, address, location_description, "
        f"CAST({r} AS DOUBLE) AS radius_m, n{i} AS taxis FROM grouped"
        for i, r in enumerate(radii)
    )
    return (
        "WITH" + silver.POSITIONS_CTE + "," + silver.LOCATIONS_CTE + """,
latest AS (SELECT * FROM positions WHERE timestamp_sgt = (SELECT max(timestamp_sgt) FROM positions)),
pairs AS (
    SELECT l.location_id, l.location_name, l.location_type, l.address, l.location_description,
           """ + gold.sql_distance("l.location_coords", "t.taxi_coords") + """ AS d
    FROM all_locations l CROSS JOIN latest t
),
grouped AS (
    SELECT location_id, location_name, location_type, address, location_description,
       """ + counts + """
    FROM pairs GROUP BY location_id, location_name, location_type, address, location_description
)
""" + rows
    )


# The radii of the registered radius-count report.
REPORT_RADII = (50.0, 100.0, 250.0, 500.0, 1000.0, 2000.0)
RADIUS_COUNTS_BY_RADIUS_SQL = _radius_sql(REPORT_RADII)


def _asof_sql() -> str:
    def dumps(name: str, table: str) -> str:
        return f"""
{name}_all AS (
    SELECT retrieved_at AS v, unnest(json_extract(data, '$.features[*]')) AS f FROM {table}
    WHERE retrieved_at IS NOT NULL AND data IS NOT NULL AND json_valid(data)
      AND coalesce(json_array_length(data, '$.features'), 0) > 0
)"""

    point = silver.SQL_POINT.format(e="json_extract(f, '$.geometry.coordinates')")
    html = "json_extract_string(f, '$.properties.Description')"
    stalls = silver.SQL_LONG.format(x="json_extract_string(f, '$.properties.NUMBER_OF_COOKED_FOOD_STALLS')")
    exit_code = silver.SQL_HTML.format(html=html, key="EXIT_CODE")
    station = silver.SQL_HTML.format(html=html, key="STATION_NA")
    title = silver.SQL_HTML.format(html=html, key="PAGETITLE")
    overview = silver.SQL_HTML.format(html=html, key="OVERVIEW")
    address = silver.SQL_HTML.format(html=html, key="ADDRESS")
    ctes = [
        silver.POSITIONS_CTE,
        dumps("hv", "raw_hawker_centres"),
        dumps("mv", "raw_mrt_station_exits"),
        dumps("av", "raw_tourist_attractions"),
        f"""
places_v AS (
    SELECT 'raw_hawker_centres' AS source_table, v,
           'HC_' || md5(json_extract_string(f, '$.properties.NAME')) AS location_id,
           json_extract_string(f, '$.properties.NAME') AS location_name, 'hawker_centre' AS location_type,
           json_extract_string(f, '$.properties.ADDRESS_MYENV') AS address, {point} AS location_coords,
           'Singapore hawker centre with ' || CAST(coalesce({stalls}, 0) AS VARCHAR) || ' food stalls'
               AS location_description
    FROM hv_all
    UNION ALL
    SELECT 'raw_mrt_station_exits', v, 'MRT_' || md5('MRT station exit: ' || {exit_code} || ' at ' || {station}),
           {station}, 'mrt_station_exit', NULL, {point}, 'MRT station exit: ' || {exit_code} || ' at ' || {station}
    FROM mv_all
    UNION ALL
    SELECT 'raw_tourist_attractions', v, 'TA_' || md5(replace(replace({title}, ' ', '_'), '''', '')), {title},
           'tourist_attraction', {address}, {point}, coalesce({overview}, 'Tourist attraction in Singapore')
    FROM av_all WHERE {title} IS NOT NULL
)""",
        """
versions AS (SELECT DISTINCT source_table, v FROM places_v
             UNION SELECT 'raw_hawker_centres', v FROM hv_all UNION SELECT 'raw_mrt_station_exits', v FROM mv_all
             UNION SELECT 'raw_tourist_attractions', v FROM av_all),
snaps AS (SELECT DISTINCT timestamp_sgt FROM positions WHERE timestamp_sgt IS NOT NULL),
snap_versions AS (
    SELECT s.timestamp_sgt, t.source_table,
           (SELECT max(v) FROM versions x WHERE x.source_table = t.source_table AND x.v <= s.timestamp_sgt) AS v
    FROM snaps s CROSS JOIN (SELECT DISTINCT source_table FROM versions) t
),
places_at AS (
    SELECT sv.timestamp_sgt, p.* EXCLUDE (source_table, v)
    FROM snap_versions sv JOIN places_v p ON p.source_table = sv.source_table AND p.v = sv.v
),
pairs AS (
    SELECT l.timestamp_sgt, l.location_id, l.location_name, l.location_type, l.address, l.location_description,
           l.location_coords, t.taxi_coords, """ + gold.sql_distance("l.location_coords", "t.taxi_coords") + """ AS d
    FROM places_at l JOIN positions t ON t.timestamp_sgt = l.timestamp_sgt
),
grouped AS (
    SELECT timestamp_sgt, location_id, location_name, location_type, address, location_description,
           min(location_coords) AS location_coords,
           CAST(sum(CASE WHEN d <= 100 THEN 1 ELSE 0 END) AS BIGINT) AS n100,
           CAST(sum(CASE WHEN d <= 500 THEN 1 ELSE 0 END) AS BIGINT) AS n500,
           CAST(sum(CASE WHEN d <= 1000 THEN 1 ELSE 0 END) AS BIGINT) AS n1000, min(d) AS dmin,
           CAST(count(taxi_coords) AS BIGINT) AS total
    FROM pairs GROUP BY 1, 2, 3, 4, 5, 6
)""",
    ]
    return "WITH" + ",".join(ctes) + f"""
SELECT timestamp_sgt, location_id, location_name, location_type, address, location_description, location_coords,
       timestamp_sgt AS taxi_data_timestamp, n100 AS taxis_within_100m, n500 AS taxis_within_500m,
       n1000 AS taxis_within_1km, dmin AS distance_to_nearest_taxi_m,
       {gold.sql_share("n100", "total")} AS pct_taxis_within_100m,
       {gold.sql_share("n500", "total")} AS pct_taxis_within_500m,
       {gold.sql_share("n1000", "total")} AS pct_taxis_within_1km,
       total AS total_taxis_in_dataset,
       {gold.sql_band("dmin", TAXI_BANDS)} AS nearest_taxi_distance_category
FROM grouped"""


LOCATION_COUNTS_HISTORY_ASOF_SQL = _asof_sql()

LOCATION_COUNTS_BY_HOUR_SQL = _HISTORY.replace("history AS (", "all_polls AS (") + "," + POLLS_CTE + """,
polled AS (
    SELECT snapshot_time, count(*) AS n FROM polls
    WHERE json_type(coords) = 'ARRAY' AND json_array_length(coords) > 0 GROUP BY 1
),
history AS (
    SELECT * REPLACE (taxis_within_100m / n AS taxis_within_100m, taxis_within_500m / n AS taxis_within_500m,
                      taxis_within_1km / n AS taxis_within_1km)
    FROM all_polls JOIN polled ON snapshot_time = timestamp_sgt
)
SELECT location_id, location_name, location_type, address, location_description,
       CAST(hour(timestamp_sgt) AS INTEGER) AS hour_of_day, CAST(count(DISTINCT timestamp_sgt) AS BIGINT) AS snapshots,
       avg(taxis_within_100m) AS avg_within_100m, avg(taxis_within_500m) AS avg_within_500m,
       avg(taxis_within_1km) AS avg_within_1km, avg(distance_to_nearest_taxi_m) AS avg_nearest_m,
       sum(CASE WHEN taxis_within_1km = 0 THEN 1 ELSE 0 END) / count(*) AS share_without_taxi_1km
FROM history GROUP BY 1, 2, 3, 4, 5, 6"""
