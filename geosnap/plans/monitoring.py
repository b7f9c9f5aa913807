"""Feed monitoring over the landing tables: validation, freshness, repeats, gaps, strays.

Where a report only needs counts per poll, the positions are counted inside each parsed
payload with higher-order array functions, so the thousands of points of a poll are never
exploded into rows. Such reports drop polls without time or positions after they aggregate:
a filter before would make the optimizer copy the JSON parse into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosnap.functions.geo import BOUNDS, BoundingBox, in_bbox
from geosnap.functions.payload import local_timestamp, parse_payload, point_from_coordinates, point_from_variant
from geosnap.operators.snapshots import is_latest_dump
from geosnap.plans.silver import (
    METADATA_CTE,
    POSITIONS_CTE,
    SQL_HTML,
    SQL_LOCAL_TIME,
    SQL_POINT,
    explode_elements,
    feature_count,
    first_feature,
    taxi_availability_metadata,
)
from geosnap.functions.text import html_attribute
from geosnap.functions.times import hour_start, minutes_between, seconds_between
from geosnap.schemas import HAWKER_PAYLOAD, HTML_PAYLOAD, TAXI_PAYLOAD
from geosnap.sources.landing import ATTRACTIONS, HAWKER, MRT, TAXI

# Refresh targets per landing table, in seconds.
REFRESH_TARGET_SECONDS = {TAXI: 60, HAWKER: 86400, MRT: 86400, ATTRACTIONS: 86400}

# A snapshot time with a UTC offset, such as 2024-03-08T17:42:30+08:00.
TIME_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def taxi_snapshot_fields(raw: DataFrame) -> DataFrame:
    """Per landing row: the envelope, the snapshot time, the reported count text and
    the coordinate array of the first feature."""
    f0 = raw.select(
        "dataset_id",
        "retrieved_at",
        "created_at",
        "data",
        first_feature(parse_payload(raw["data"], TAXI_PAYLOAD)).alias("_f0"),
    )
    return f0.select(
        "dataset_id",
        "retrieved_at",
        "created_at",
        "data",
        local_timestamp(F.col("_f0.properties.timestamp")).alias("snapshot_time"),
        F.col("_f0.properties.taxi_count").alias("_count_text"),
        F.transform("_f0.geometry.coordinates", point_from_variant).alias("_coords"),
    )


def _with_time(time: str) -> Column:
    """Whether a group of polls has a time; unlike a plain test, this is evaluated after grouping."""
    return F.count(time).alias("_timed")


def position_tallies(coords: Column, box: BoundingBox = BOUNDS) -> dict[str, Column]:
    """Counts over one poll's coordinate array without exploding it."""
    n = F.coalesce(F.size(coords), F.lit(0))
    n = F.when(n > 0, n).otherwise(F.lit(0))
    nulls = F.coalesce(F.size(F.filter(coords, F.isnull)), F.lit(0))
    outside = F.coalesce(F.size(F.filter(coords, lambda p: ~in_bbox(p, box))), F.lit(0))
    return {"_n": n.cast("long"), "_nulls": nulls.cast("long"), "_outside": outside.cast("long")}


def polls_per_snapshot(raw: DataFrame) -> DataFrame:
    """``(timestamp_sgt, polls)``: how many polls with positions each snapshot has."""
    polls = taxi_snapshot_fields(raw).select("snapshot_time", F.size("_coords").alias("_n"))
    out = polls.groupBy(F.col("snapshot_time").alias("timestamp_sgt")).agg(
        F.count_if(F.col("_n") > 0).alias("polls"), _with_time("snapshot_time")
    )
    return out.where("polls > 0 and _timed > 0").drop("_timed")


def _validation_reason(data: Column, is_taxi: bool) -> Column:
    # The parser ignores what follows a document. As an array's first element, with a digest
    # of the text as the second, only one whole document leaves the digest in its place.
    v = F.try_parse_json(F.concat(F.lit("["), data, F.lit(',"'), F.md5(data), F.lit('"]')))
    whole = F.coalesce(F.try_variant_get(v, "$[1]", "string") == F.md5(data), F.lit(False))
    features = F.try_variant_get(v, "$[0].features", "array<variant>")
    reason = (
        F.when(data.isNull(), "null_data")
        .when(~whole, "not_json")
        .when(F.coalesce(F.size(features), F.lit(0)) <= 0, "no_features")
    )
    if is_taxi:
        ts = F.try_variant_get(v, "$[0].features[0].properties.timestamp", "string")
        ok_ts = ts.rlike(TIME_WITH_OFFSET) & local_timestamp(ts).isNotNull()
        coords = F.try_variant_get(v, "$[0].features[0].geometry.coordinates", "array<variant>")
        reason = reason.when(~F.coalesce(ok_ts, F.lit(False)), "no_timestamp").when(
            F.coalesce(F.size(coords), F.lit(0)) <= 0, "no_positions"
        )
    return reason


def with_reason(raw: DataFrame, source_table: str, column: str = "reason") -> DataFrame:
    """Add why each landing row is unusable, NULL for usable ones."""
    return raw.withColumn(column, _validation_reason(F.col("data"), source_table == TAXI))


def validate_payloads(raw: DataFrame, source_table: str) -> tuple[DataFrame, DataFrame]:
    """Split landing rows into (usable rows, quarantined rows with a reason)."""
    tagged = with_reason(raw, source_table, "_reason")
    usable = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(source_table).alias("source_table"),
        "dataset_id",
        "retrieved_at",
        "created_at",
        F.col("_reason").alias("reason"),
    )
    return usable, quarantined


def source_freshness(raws: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """When each landing table was last polled, and whether that is within its target."""
    frames = []
    for name, raw in raws.items():
        frames.append(
            raw.where(F.col("data").isNotNull()).agg(
                F.max("retrieved_at").alias("newest_retrieved_at")
            ).select(
                F.lit(name).alias("source_table"),
                "newest_retrieved_at",
                F.lit(REFRESH_TARGET_SECONDS[name]).cast("long").alias("target_seconds"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    lag = F.floor(seconds_between(F.col("newest_retrieved_at"), as_of)).cast("long")
    out = out.withColumn("lag_seconds", lag)
    status = F.when(F.col("lag_seconds") <= F.col("target_seconds"), "fresh").otherwise("stale")
    return out.select(
        "source_table", "newest_retrieved_at", "lag_seconds", "target_seconds", status.alias("status")
    )


def repeated_snapshots(raw: DataFrame) -> DataFrame:
    """Snapshot times delivered by more than one poll, with when they were seen.

    Payloads are compared by their SHA-256 digest, so only 32 bytes per poll are shuffled.
    """
    f = taxi_snapshot_fields(raw).where(F.col("snapshot_time").isNotNull())
    return (
        f.groupBy("snapshot_time")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_distinct(F.sha2(F.col("data"), 256)).alias("distinct_payloads"),
            F.min("retrieved_at").alias("first_retrieved_at"),
            F.max("retrieved_at").alias("last_retrieved_at"),
        )
        .where(F.col("polls") > 1)
    )


def snapshot_gaps(raw: DataFrame, max_gap_minutes: float) -> DataFrame:
    """Consecutive snapshot times more than ``max_gap_minutes`` apart.

    Times are paired with their predecessor by ``with_previous``, which orders them
    within each day and links days through a one-row-per-day summary, so no task holds
    the whole history.
    """
    if max_gap_minutes <= 0:
        raise ValueError("max_gap_minutes must be positive")
    times = polls_per_snapshot(raw).select(F.col("timestamp_sgt").alias("snapshot_time"))
    pairs = with_previous(times, "snapshot_time", []).where(F.col("prev_snapshot_time").isNotNull())
    minutes = minutes_between(F.col("prev_snapshot_time"), F.col("snapshot_time"))
    return pairs.select(
        F.col("prev_snapshot_time").alias("gap_start"),
        F.col("snapshot_time").alias("gap_end"),
        minutes.alias("gap_minutes"),
    ).where(F.col("gap_minutes") > float(max_gap_minutes))


def reported_vs_counted(raw: DataFrame) -> DataFrame:
    """Polls whose reported taxi count differs from the number of positions they carry."""
    f = taxi_snapshot_fields(raw)
    is_int = F.col("_count_text").rlike(r"^-?\d+$")
    ok = is_int & F.col("_coords").isNotNull()
    f = f.where(ok).select(
        "snapshot_time",
        "retrieved_at",
        F.col("_count_text").try_cast("long").alias("reported_count"),
        F.size("_coords").cast("long").alias("position_count"),
    )
    return f.where(F.col("reported_count").isNotNull() & (F.col("reported_count") != F.col("position_count")))


def api_status_daily(raw: DataFrame) -> DataFrame:
    """Polls per snapshot day and reported API status."""
    m = taxi_availability_metadata(raw)
    return m.groupBy(F.to_date("timestamp_sgt").alias("snapshot_date"), "api_status").agg(
        F.count(F.lit(1)).alias("polls")
    )


def stray_positions_daily(raw: DataFrame, box: BoundingBox = BOUNDS) -> DataFrame:
    """Per snapshot day: positions, those without a point, and those outside the box."""
    f = taxi_snapshot_fields(raw)
    t = f.select(F.to_date("snapshot_time").alias("snapshot_date"), *[v.alias(k) for k, v in position_tallies(F.col("_coords"), box).items()])
    out = t.groupBy("snapshot_date").agg(
        F.sum("_n").alias("positions"), F.sum("_nulls").alias("null_points"), F.sum("_outside").alias("outside_box")
    ).where(F.col("positions") > 0)
    return out.withColumn("share_outside", F.col("outside_box").cast("double") / F.col("positions"))


def _tallied_polls(raw: DataFrame, box: BoundingBox) -> DataFrame:
    """Each poll's snapshot time and the tallies of its positions."""
    tallies = position_tallies(F.col("_coords"), box)
    return taxi_snapshot_fields(raw).select("snapshot_time", *[v.alias(k) for k, v in tallies.items()])


def observed_taxi_counts(raw: DataFrame, box: BoundingBox = BOUNDS) -> DataFrame:
    """Positions per snapshot as stored, not as the feed reports them."""
    t = _tallied_polls(raw, box)
    out = t.groupBy("snapshot_time").agg(
        F.sum("_n").alias("positions"),
        (F.sum("_n") - F.sum("_nulls")).alias("non_null_positions"),
        (F.sum("_n") - F.sum("_nulls") - F.sum("_outside")).alias("inside_box"),
        _with_time("snapshot_time"),
    )
    return out.where("positions > 0 and _timed > 0").drop("_timed")


def newest_snapshot_summary(raw: DataFrame, box: BoundingBox = BOUNDS) -> DataFrame:
    """Health of the newest snapshot that has positions: polls, rows, NULLs, strays."""
    by_time = _tallied_polls(raw, box).groupBy("snapshot_time").agg(
        F.count_if(F.col("_n") > 0).alias("polls"),
        F.sum("_n").alias("position_rows"),
        F.sum("_nulls").alias("null_points"),
        F.sum("_outside").alias("outside_box"),
        _with_time("snapshot_time"),
    )
    return by_time.where("polls > 0 and _timed > 0").drop("_timed").orderBy(F.desc("snapshot_time")).limit(1)


def late_polls(raw: DataFrame, min_delay_minutes: float) -> DataFrame:
    """Polls loaded more than ``min_delay_minutes`` after their snapshot time."""
    f = taxi_snapshot_fields(raw).where(F.col("snapshot_time").isNotNull() & F.col("created_at").isNotNull())
    delay = minutes_between(F.col("snapshot_time"), F.col("created_at"))
    return f.select("snapshot_time", "retrieved_at", "created_at", delay.alias("delay_minutes")).where(
        F.col("delay_minutes") > float(min_delay_minutes)
    )


def place_dump_inventory(raws: dict[str, DataFrame]) -> DataFrame:
    """Every place-register dump with its feature count and whether it is current."""
    out = None
    for name, raw in raws.items():
        schema = HAWKER_PAYLOAD if name == HAWKER else HTML_PAYLOAD
        parsed = raw.select(
            "dataset_id",
            "retrieved_at",
            "created_at",
            feature_count(parse_payload(raw["data"], schema)["features"]).cast("long").alias("features"),
        )
        current = is_latest_dump(parsed, F.col("features") > 0)
        frame = parsed.select(
            F.lit(name).alias("source_table"), "dataset_id", "retrieved_at", "created_at", "features",
            current.alias("is_current"),
        )
        out = frame if out is None else out.unionByName(frame)
    return out


def place_feature_history(raws: dict[str, DataFrame]) -> DataFrame:
    """Every feature of every place dump, with its position, label and point."""
    out = None
    for name, raw in raws.items():
        schema = HAWKER_PAYLOAD if name == HAWKER else HTML_PAYLOAD
        parsed = raw.select(
            "retrieved_at", "created_at", parse_payload(raw["data"], schema)["features"].alias("_features")
        )
        rows = explode_elements(parsed, "_features", "feature_index", "_f")
        if name == HAWKER:
            label = F.col("_f.properties.NAME")
        else:
            key = "STATION_NA" if name == MRT else "PAGETITLE"
            label = html_attribute(F.col("_f.properties.Description"), key)
        frame = rows.select(
            F.lit(name).alias("source_table"),
            "retrieved_at",
            "created_at",
            F.col("feature_index").cast("int").alias("feature_index"),
            label.alias("label"),
            point_from_coordinates(F.col("_f.geometry.coordinates")).alias("point"),
        )
        out = frame if out is None else out.unionByName(frame)
    return out


def hourly_taxi_counts(counts: DataFrame) -> DataFrame:
    """The reported count per hour: polls, distinct snapshots, mean, least and greatest."""
    c = counts.where(F.col("timestamp_sgt").isNotNull() & F.col("taxi_count").isNotNull())
    return c.groupBy(hour_start(F.col("timestamp_sgt")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_distinct("timestamp_sgt").alias("snapshots"),
        F.avg("taxi_count").alias("avg_taxi_count"),
        F.min("taxi_count").alias("min_taxi_count"),
        F.max("taxi_count").alias("max_taxi_count"),
    )


def hour_of_day_profile(counts: DataFrame) -> DataFrame:
    """The reported count per hour of the day across the whole history."""
    c = counts.where(F.col("timestamp_sgt").isNotNull() & F.col("taxi_count").isNotNull())
    return c.groupBy(F.hour("timestamp_sgt").cast("int").alias("hour_of_day")).agg(
        F.count_distinct(F.to_date("timestamp_sgt")).alias("days"),
        F.count(F.lit(1)).alias("polls"),
        F.avg("taxi_count").alias("avg_taxi_count"),
        F.min("taxi_count").alias("min_taxi_count"),
        F.max("taxi_count").alias("max_taxi_count"),
    )


def taxi_count_quantiles_by_hour(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the reported count per hour of day.

    ``percentile_approx`` keeps a bounded sketch per group, with a rank error of at most
    1/accuracy of the group size.
    """
    c = counts.where(F.col("timestamp_sgt").isNotNull() & F.col("taxi_count").isNotNull())
    q = F.percentile_approx("taxi_count", [0.1, 0.5, 0.9], accuracy)
    out = c.groupBy(F.hour("timestamp_sgt").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("polls"), q.alias("_q")
    )
    return out.select(
        "hour_of_day",
        "polls",
        F.col("_q")[0].cast("long").alias("p10_count"),
        F.col("_q")[1].cast("long").alias("p50_count"),
        F.col("_q")[2].cast("long").alias("p90_count"),
    )


def with_previous(df: DataFrame, ts_col: str, value_cols: list[str]) -> DataFrame:
    """Attach the previous row in time order (``prev_`` columns), without a global window.

    Rows are ordered within each calendar day; the first row of a day takes the last row
    of the latest earlier day that has rows, from a one-row-per-day summary.
    """
    d = df.withColumn("_day", F.to_date(ts_col))
    w = Window.partitionBy("_day").orderBy(ts_col)
    cols = [ts_col, *value_cols]
    within = d.select(*cols, "_day", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols])
    last = d.groupBy("_day").agg(F.max_by(F.struct(*cols), F.col(ts_col)).alias("_last"))
    days = last.withColumn("_prev_last", F.lag("_last").over(Window.orderBy("_day")))
    firsts = days.select("_day", *[F.col(f"_prev_last.{c}").alias(f"_dp_{c}") for c in cols])
    out = within.join(firsts, "_day", "left")
    first_of_day = F.col(f"prev_{ts_col}").isNull()
    return out.select(
        *cols,
        *[F.when(first_of_day, F.col(f"_dp_{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in cols],
    )


def taxi_supply_changes(raw: DataFrame, box: BoundingBox = BOUNDS) -> DataFrame:
    """Per snapshot: free taxis inside the box and the change from the previous snapshot.

    A snapshot that was polled several times counts as the mean of its polls.
    """
    inside = F.when(F.col("_n") > 0, F.col("_n") - F.col("_nulls") - F.col("_outside"))
    observed = _tallied_polls(raw, box).groupBy("snapshot_time").agg(
        F.avg(inside).alias("inside_box"), _with_time("snapshot_time")
    )
    observed = observed.where("inside_box is not null and _timed > 0").drop("_timed")
    out = with_previous(observed, "snapshot_time", ["inside_box"])
    change = F.col("inside_box") - F.col("prev_inside_box")
    return out.select(
        "snapshot_time",
        "inside_box",
        F.col("prev_snapshot_time").alias("previous_snapshot_time"),
        F.col("prev_inside_box").alias("previous_inside_box"),
        change.alias("change"),
        F.when(F.col("prev_inside_box") > 0, change / F.col("prev_inside_box")).alias("relative_change"),
    )


# ---------------------------------------------------------------------------------------
# DuckDB SQL for tests over the landing tables, for tests of the reports above.
# ---------------------------------------------------------------------------------------

_BOX = "taxi_coords.lon BETWEEN 103.59 AND 104.07 AND taxi_coords.lat BETWEEN 1.13 AND 1.47"

POLLS_CTE = """
polls AS (
    SELECT dataset_id, retrieved_at, created_at, data,
           {ts} AS snapshot_time,
           CASE WHEN json_valid(data) THEN json_extract_string(data, '$.features[0].properties.taxi_count') END
               AS count_text,
           CASE WHEN json_valid(data) THEN json_extract(data, '$.features[0].geometry.coordinates') END AS coords
    FROM raw_taxi_availability
)""".format(
    ts=SQL_LOCAL_TIME.format(
        x="CASE WHEN json_valid(data) THEN json_extract_string(data, '$.features[0].properties.timestamp') END"
    )
)

REPEATED_SNAPSHOTS_SQL = "WITH" + POLLS_CTE + """
SELECT snapshot_time, CAST(count(*) AS BIGINT) AS polls, CAST(count(DISTINCT data) AS BIGINT) AS distinct_payloads,
       min(retrieved_at) AS first_retrieved_at, max(retrieved_at) AS last_retrieved_at
FROM polls WHERE snapshot_time IS NOT NULL
GROUP BY snapshot_time HAVING count(*) > 1"""

SNAPSHOT_GAPS_SQL = "WITH" + POLLS_CTE + """,
times AS (
    SELECT DISTINCT snapshot_time FROM polls
    WHERE snapshot_time IS NOT NULL AND json_type(coords) = 'ARRAY' AND json_array_length(coords) > 0
),
ordered AS (SELECT snapshot_time, lag(snapshot_time) OVER (ORDER BY snapshot_time) AS prev FROM times)
SELECT prev AS gap_start, snapshot_time AS gap_end,
       (epoch_us(snapshot_time) - epoch_us(prev)) / 60000000.0 AS gap_minutes
FROM ordered WHERE prev IS NOT NULL AND (epoch_us(snapshot_time) - epoch_us(prev)) / 60000000.0 > 1440"""

REPORTED_VS_COUNTED_SQL = "WITH" + POLLS_CTE + """
SELECT snapshot_time, retrieved_at, CAST(count_text AS BIGINT) AS reported_count,
       CAST(json_array_length(coords) AS BIGINT) AS position_count
FROM polls
WHERE regexp_matches(count_text, '^-?[0-9]+$') AND json_type(coords) = 'ARRAY'
  AND CAST(count_text AS BIGINT) <> json_array_length(coords)"""

API_STATUS_DAILY_SQL = "WITH" + METADATA_CTE + """
SELECT CAST(timestamp_sgt AS DATE) AS snapshot_date, api_status, CAST(count(*) AS BIGINT) AS polls
FROM metadata GROUP BY 1, 2"""

STRAY_POSITIONS_DAILY_SQL = "WITH" + POSITIONS_CTE + f"""
SELECT CAST(timestamp_sgt AS DATE) AS snapshot_date, CAST(count(*) AS BIGINT) AS positions,
       CAST(sum(CASE WHEN taxi_coords IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_points,
       CAST(sum(CASE WHEN taxi_coords IS NOT NULL AND NOT ({_BOX}) THEN 1 ELSE 0 END) AS BIGINT) AS outside_box,
       sum(CASE WHEN taxi_coords IS NOT NULL AND NOT ({_BOX}) THEN 1 ELSE 0 END) / count(*) AS share_outside
FROM positions GROUP BY 1"""

OBSERVED_TAXI_COUNTS_SQL = "WITH" + POSITIONS_CTE + f"""
SELECT timestamp_sgt AS snapshot_time, CAST(count(*) AS BIGINT) AS positions,
       CAST(count(taxi_coords) AS BIGINT) AS non_null_positions,
       CAST(sum(CASE WHEN taxi_coords IS NOT NULL AND {_BOX} THEN 1 ELSE 0 END) AS BIGINT) AS inside_box
FROM positions WHERE timestamp_sgt IS NOT NULL GROUP BY 1"""

NEWEST_SNAPSHOT_SUMMARY_SQL = "WITH" + POLLS_CTE + "," + POSITIONS_CTE + f""",
newest AS (SELECT max(timestamp_sgt) AS t FROM positions)
SELECT n.t AS snapshot_time,
       (SELECT CAST(count(*) AS BIGINT) FROM polls p WHERE p.snapshot_time = n.t
            AND json_type(p.coords) = 'ARRAY' AND json_array_length(p.coords) > 0) AS polls,
       CAST(count(*) AS BIGINT) AS position_rows,
       CAST(sum(CASE WHEN taxi_coords IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_points,
       CAST(sum(CASE WHEN taxi_coords IS NOT NULL AND NOT ({_BOX}) THEN 1 ELSE 0 END) AS BIGINT) AS outside_box
FROM positions, newest n WHERE positions.timestamp_sgt = n.t GROUP BY n.t"""

LATE_POLLS_SQL = "WITH" + POLLS_CTE + """
SELECT snapshot_time, retrieved_at, created_at,
       (epoch_us(created_at) - epoch_us(snapshot_time)) / 60000000.0 AS delay_minutes
FROM polls
WHERE snapshot_time IS NOT NULL AND created_at IS NOT NULL
  AND (epoch_us(created_at) - epoch_us(snapshot_time)) / 60000000.0 > 60"""

_COUNTS = "WITH" + METADATA_CTE + """,
counts AS (SELECT timestamp_sgt, taxi_count FROM metadata WHERE timestamp_sgt IS NOT NULL AND taxi_count IS NOT NULL)"""

HOURLY_TAXI_COUNTS_SQL = _COUNTS + """
SELECT date_trunc('hour', timestamp_sgt) AS hour_start, CAST(count(*) AS BIGINT) AS polls,
       CAST(count(DISTINCT timestamp_sgt) AS BIGINT) AS snapshots, avg(taxi_count) AS avg_taxi_count,
       min(taxi_count) AS min_taxi_count, max(taxi_count) AS max_taxi_count
FROM counts GROUP BY 1"""

HOUR_OF_DAY_PROFILE_SQL = _COUNTS + """
SELECT CAST(hour(timestamp_sgt) AS INTEGER) AS hour_of_day, CAST(count(DISTINCT CAST(timestamp_sgt AS DATE)) AS BIGINT)
           AS days,
       CAST(count(*) AS BIGINT) AS polls, avg(taxi_count) AS avg_taxi_count,
       min(taxi_count) AS min_taxi_count, max(taxi_count) AS max_taxi_count
FROM counts GROUP BY 1"""


def _dump_rows_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS source_table, dataset_id, retrieved_at, created_at,
       CASE WHEN data IS NOT NULL AND json_valid(data) THEN coalesce(json_array_length(data, '$.features'), 0) ELSE 0 END
           AS features
FROM {table}"""


PLACE_DUMP_INVENTORY_SQL = "WITH " + ",\n".join(
    f"""d{i} AS ({_dump_rows_sql(t)}),
k{i} AS (SELECT max(coalesce(retrieved_at, TIMESTAMP '9999-12-31 23:59:59.999999')) AS k FROM d{i} WHERE features > 0)"""
    for i, t in enumerate(("raw_hawker_centres", "raw_mrt_station_exits", "raw_tourist_attractions"))
) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT source_table, dataset_id, retrieved_at, created_at, CAST(features AS BIGINT) AS features,
       coalesce(features > 0 AND coalesce(retrieved_at, TIMESTAMP '9999-12-31 23:59:59.999999') = (SELECT k FROM k{i}),
                false) AS is_current
FROM d{i}"""
    for i in range(3)
)


def _feature_history_sql() -> str:
    parts = []
    for table, label in (
        ("raw_hawker_centres", "json_extract_string(f, '$.properties.NAME')"),
        ("raw_mrt_station_exits", SQL_HTML.format(html="json_extract_string(f, '$.properties.Description')", key="STATION_NA")),
        ("raw_tourist_attractions", SQL_HTML.format(html="json_extract_string(f, '$.properties.Description')", key="PAGETITLE")),
    ):
        parts.append(f"""SELECT '{table}' AS source_table, retrieved_at, created_at, CAST(i - 1 AS INTEGER) AS feature_index,
       {label} AS label, {SQL_POINT.format(e="json_extract(f, '$.geometry.coordinates')")} AS point
FROM (
    SELECT retrieved_at, created_at, unnest(fs) AS f, generate_subscripts(fs, 1) AS i
    FROM (SELECT retrieved_at, created_at, json_extract(data, '$.features[*]') AS fs FROM {table}
          WHERE data IS NOT NULL AND json_valid(data) AND json_type(data, '$.features') = 'ARRAY')
)""")
    return "\nUNION ALL\n".join(parts)


PLACE_FEATURE_HISTORY_SQL = _feature_history_sql()

SOURCE_FRESHNESS_SQL = """
WITH loads AS (
    SELECT max(created_at) AS as_of FROM (
        SELECT created_at FROM raw_taxi_availability UNION ALL SELECT created_at FROM raw_hawker_centres
        UNION ALL SELECT created_at FROM raw_mrt_station_exits UNION ALL SELECT created_at FROM raw_tourist_attractions)
),
newest AS (
    SELECT 'raw_taxi_availability' AS source_table, (SELECT max(retrieved_at) FROM raw_taxi_availability
        WHERE data IS NOT NULL) AS newest_retrieved_at, CAST(60 AS BIGINT) AS target_seconds
    UNION ALL SELECT 'raw_hawker_centres', (SELECT max(retrieved_at) FROM raw_hawker_centres WHERE data IS NOT NULL), 86400
    UNION ALL SELECT 'raw_mrt_station_exits', (SELECT max(retrieved_at) FROM raw_mrt_station_exits
        WHERE data IS NOT NULL), 86400
    UNION ALL SELECT 'raw_tourist_attractions', (SELECT max(retrieved_at) FROM raw_tourist_attractions
        WHERE data IS NOT NULL), 86400
)
SELECT source_table, newest_retrieved_at, lag_seconds, target_seconds,
       CASE WHEN lag_seconds <= target_seconds THEN 'fresh' ELSE 'stale' END AS status
FROM (
    SELECT n.*, CAST(floor((epoch_us(l.as_of) - epoch_us(n.newest_retrieved_at)) / 1000000.0) AS BIGINT) AS lag_seconds
    FROM newest n, loads l
)"""


def _validation_sql() -> str:
    parts = []
    for table in ("raw_taxi_availability", "raw_hawker_centres", "raw_mrt_station_exits", "raw_tourist_attractions"):
        taxi = ""
        if table == "raw_taxi_availability":
            ts = "json_extract_string(data, '$.features[0].properties.timestamp')"
            ok_ts = (
                f"coalesce(regexp_matches({ts}, '{TIME_WITH_OFFSET}') AND "
                f"{SQL_LOCAL_TIME.format(x=ts)} IS NOT NULL, false)"
            )
            coords = "json_extract(data, '$.features[0].geometry.coordinates')"
            taxi = f"""
                 WHEN NOT {ok_ts} THEN 'no_timestamp'
                 WHEN coalesce(json_type({coords}) = 'ARRAY' AND json_array_length({coords}) > 0, false) = false
                     THEN 'no_positions'"""
        parts.append(f"""SELECT '{table}' AS source_table, dataset_id, retrieved_at, created_at, reason FROM (
    SELECT *, CASE WHEN data IS NULL THEN 'null_data'
                 WHEN NOT json_valid(data) THEN 'not_json'
                 WHEN coalesce(json_type(data, '$.features') = 'ARRAY'
                               AND json_array_length(data, '$.features') > 0, false) = false THEN 'no_features'{taxi}
            END AS reason
    FROM {table}
) WHERE reason IS NOT NULL""")
    return "\nUNION ALL\n".join(parts)


PAYLOAD_VALIDATION_SQL = _validation_sql()

TAXI_SUPPLY_CHANGES_SQL = "WITH" + POLLS_CTE + "," + POSITIONS_CTE + f""",
polled AS (
    SELECT snapshot_time, count(*) AS n FROM polls
    WHERE json_type(coords) = 'ARRAY' AND json_array_length(coords) > 0 GROUP BY 1
),
observed AS (
    SELECT timestamp_sgt AS snapshot_time,
           sum(CASE WHEN taxi_coords IS NOT NULL AND {_BOX} THEN 1 ELSE 0 END) / any_value(n) AS inside_box
    FROM positions JOIN polled ON snapshot_time = timestamp_sgt GROUP BY 1
),
linked AS (
    SELECT snapshot_time, inside_box, lag(snapshot_time) OVER (ORDER BY snapshot_time) AS previous_snapshot_time,
           lag(inside_box) OVER (ORDER BY snapshot_time) AS previous_inside_box
    FROM observed
)
SELECT snapshot_time, inside_box, previous_snapshot_time, previous_inside_box,
       inside_box - previous_inside_box AS change,
       CASE WHEN previous_inside_box > 0 THEN (inside_box - previous_inside_box) / previous_inside_box END
           AS relative_change
FROM linked"""
