"""Layered refresh: build the silver and gold tables, store them, check them.

``refresh`` writes the silver tables from the landing tables, reads them back, builds
the gold tables from the stored silver tables only, writes those, and runs the declared
checks on what was stored. Writing each layer cuts the lineage, so a lost executor
recomputes at most one layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.operators.quality import run_checks
from geosnap.operators.snapshots import NULL_RANKS_HIGHEST, dump_order_key
from geosnap.plans import gold, silver
from geosnap.plans.checks import ALL_CHECKS, GOLD_TABLES, SILVER_TABLES
from geosnap.plans.silver import feature_count
from geosnap.functions.payload import parse_payload
from geosnap.schemas import (
    ALL_LOCATIONS,
    ATTRACTIONS_PROXIMITY,
    HAWKER_CENTRES,
    HAWKER_PAYLOAD,
    HTML_PAYLOAD,
    MRT_STATION_EXITS,
    TAXI_AVAILABILITY,
    TAXI_COUNTS,
    TAXI_COUNTS_BY_LOCATION,
    TAXI_METADATA,
    TOURIST_ATTRACTIONS,
)
from geosnap.sources.landing import ATTRACTIONS, HAWKER, MRT, PLACE_TABLES, TAXI, read_landing
from geosnap.sources.tables import ensure_checkpoint_dir, read_table, table_path, write_table

SCHEMAS = {
    "taxi_availability": TAXI_AVAILABILITY,
    "taxi_availability_metadata": TAXI_METADATA,
    "hawker_centres": HAWKER_CENTRES,
    "mrt_station_exits": MRT_STATION_EXITS,
    "tourist_attractions": TOURIST_ATTRACTIONS,
    "all_locations": ALL_LOCATIONS,
    "taxi_counts": TAXI_COUNTS,
    "taxi_counts_by_location": TAXI_COUNTS_BY_LOCATION,
    "tourist_attractions_proximity": ATTRACTIONS_PROXIMITY,
}
# Parts into which the positions of one partition of the landing table are sorted.
PARTS_PER_SPLIT = 8
LAYER = {**{t: "silver" for t in SILVER_TABLES}, **{t: "gold" for t in GOLD_TABLES}}


@dataclass
class RefreshResult:
    """Rows written per table, and the graded check report."""

    counts: DataFrame
    report: DataFrame


def read_landing_tables(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """The four landing tables of a folder."""
    return {t: read_landing(spark, landing_dir, t) for t in (TAXI, HAWKER, MRT, ATTRACTIONS)}


def silver_plans(raws: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Plans of the six silver tables from the landing tables."""
    hawkers = silver.hawker_centres(raws[HAWKER])
    exits = silver.mrt_station_exits(raws[MRT])
    attractions = silver.tourist_attractions(raws[ATTRACTIONS])
    return {
        "taxi_availability": silver.taxi_availability(raws[TAXI]),
        "taxi_availability_metadata": silver.taxi_availability_metadata(raws[TAXI]),
        "hawker_centres": hawkers,
        "mrt_station_exits": exits,
        "tourist_attractions": attractions,
        "all_locations": silver.all_locations(hawkers, exits, attractions),
    }


def place_plans(raws: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Plans of the four place-derived silver tables and the attraction proximity table."""
    plans = silver_plans(raws)
    out = {t: plans[t] for t in ("hawker_centres", "mrt_station_exits", "tourist_attractions", "all_locations")}
    out["tourist_attractions_proximity"] = gold.tourist_attractions_proximity(plans["all_locations"])
    return out


def gold_plans(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Plans of the three gold tables from stored silver tables."""
    locations = stored["all_locations"]
    return {
        "taxi_counts": gold.taxi_counts(stored["taxi_availability_metadata"]),
        "taxi_counts_by_location": gold.taxi_counts_by_location(locations, stored["taxi_availability"]),
        "tourist_attractions_proximity": gold.tourist_attractions_proximity(locations),
    }


def read_stored(spark: SparkSession, target: str, names) -> dict[str, DataFrame]:
    """Stored tables by name, read with their declared schemas."""
    return {n: read_table(spark, target, LAYER[n], n, SCHEMAS[n]) for n in names}


def _write_all(spark: SparkSession, plans: dict[str, DataFrame], target: str) -> list[tuple[str, str, int]]:
    rows = []
    for name, df in plans.items():
        df = df.select(*SCHEMAS[name].fieldNames())
        if name == "taxi_availability":
            df = time_ordered_positions(df)
        write_table(df, target, LAYER[name], name)
        stored = read_table(spark, target, LAYER[name], name, SCHEMAS[name])
        rows.append((LAYER[name], name, stored.count()))
    return rows


def time_ordered_positions(df: DataFrame) -> DataFrame:
    """Lay positions out in time order for storage.

    Every later read filters on snapshot time (the newest snapshot, a trailing window),
    so files that each hold one stretch of time let Parquet statistics skip the rest.
    Range partitioning on (time, longitude) splits a snapshot polled many times over
    several files instead of sending it all to one task. A poll's positions take far more room
    in memory than in the landing files, so there are several parts for each one read, and
    each can be sorted without spilling.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, PARTS_PER_SPLIT * df.rdd.getNumPartitions())
    return df.repartitionByRange(parts, F.col("timestamp_sgt"), F.col("taxi_coords.lon")).sortWithinPartitions(
        "timestamp_sgt"
    )


def _counts_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def refresh(
    spark: SparkSession, landing_dir: str, target: str, layers: tuple[str, ...] = ("silver", "gold")
) -> RefreshResult:
    """Rebuild the chosen layers in dependency order, store them and run their checks.

    The gold layer always reads the stored silver tables, never the landing tables.
    The check report is also stored as ``reports/quality_report`` under the target.
    """
    ensure_checkpoint_dir(spark)
    unknown = set(layers) - {"silver", "gold"}
    if unknown or not layers:
        raise ValueError(f"layers must be 'silver' and/or 'gold', not {layers!r}")
    rows = []
    if "silver" in layers:
        rows += _write_all(spark, silver_plans(read_landing_tables(spark, landing_dir)), target)
    if "gold" in layers:
        rows += _write_all(spark, gold_plans(read_stored(spark, target, SILVER_TABLES)), target)
    checks = [c for c in ALL_CHECKS if LAYER[c.model] in layers]
    stored = read_stored(spark, target, sorted({c.model for c in checks}))
    report = run_checks(stored, checks)
    write_table(report, target, "reports", "quality_report")
    report = spark.read.parquet(table_path(target, "reports", "quality_report"))
    return RefreshResult(_counts_frame(spark, rows), report)


def quality_report(spark: SparkSession, target: str) -> DataFrame:
    """Grade the 46 declared checks on the stored tables of a target."""
    names = sorted({c.model for c in ALL_CHECKS})
    return run_checks(read_stored(spark, target, names), ALL_CHECKS)


def current_dump_times(raws: dict[str, DataFrame]) -> DataFrame:
    """Per place landing table, the retrieval time of its newest non-empty dump.

    ``has_dump`` is false when no dump has features; a NULL time with ``has_dump``
    true means the newest dump has no retrieval time (it ranks above every time).
    """
    out = None
    for name in PLACE_TABLES:
        raw = raws[name]
        schema = HAWKER_PAYLOAD if name == HAWKER else HTML_PAYLOAD
        n = feature_count(parse_payload(raw["data"], schema)["features"])
        best = raw.where(n > 0).agg(F.max(dump_order_key("retrieved_at")).alias("_k"), F.count(F.lit(1)).alias("_rows"))
        frame = best.select(
            F.lit(name).alias("source_table"),
            F.when(F.col("_k") != F.lit(NULL_RANKS_HIGHEST).cast("timestamp_ntz"), F.col("_k")).alias(
                "current_retrieved_at"
            ),
            (F.col("_rows") > 0).alias("has_dump"),
        )
        out = frame if out is None else out.unionByName(frame)
    return out


def refresh_places_if_newer(spark: SparkSession, landing_dir: str, target: str) -> DataFrame:
    """Rewrite the five place-derived tables only when a register's current dump changed.

    The dump times used are recorded in ``_state/place_versions``; a run whose times
    all equal the recorded ones writes nothing.
    """
    ensure_checkpoint_dir(spark)
    raws = read_landing_tables(spark, landing_dir)
    now = [tuple(r) for r in current_dump_times(raws).collect()]
    state = table_path(target, "_state", "place_versions")
    try:
        recorded = [tuple(r) for r in spark.read.parquet(state).select("source_table", "current_retrieved_at", "has_dump").collect()]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        recorded = []
    changed = sorted(recorded) != sorted(now)
    if changed:
        plans = place_plans(raws)
        for name, df in plans.items():
            write_table(df.select(*SCHEMAS[name].fieldNames()), target, LAYER[name], name)
        spark.createDataFrame(now, "source_table string, current_retrieved_at timestamp_ntz, has_dump boolean").write.mode(
            "overwrite"
        ).parquet(state)
    rows = [(s, t, changed) for s, t, _ in now]
    return spark.createDataFrame(rows, "source_table string, current_retrieved_at timestamp_ntz, rebuilt boolean")


# ---------------------------------------------------------------------------------------
# DuckDB SQL for tests: rows written per table, counted from the landing tables.
# ---------------------------------------------------------------------------------------


def _counts_sql(layers: tuple[str, ...]) -> str:
    from geosnap.plans import gold as gold_plans
    from geosnap.plans import silver as silver_plans

    counts = {
        "taxi_availability": "(SELECT count(*) FROM positions)",
        "taxi_availability_metadata": "(SELECT count(*) FROM metadata)",
        "hawker_centres": "(SELECT count(*) FROM hawker_centres)",
        "mrt_station_exits": "(SELECT count(*) FROM mrt_station_exits)",
        "tourist_attractions": "(SELECT count(*) FROM tourist_attractions)",
        "all_locations": "(SELECT count(*) FROM all_locations)",
        "taxi_counts": "(SELECT count(*) FROM metadata)",
        "taxi_counts_by_location": "(SELECT count(*) FROM counts)",
        "tourist_attractions_proximity": "(SELECT count(*) FROM all_locations WHERE location_type = 'tourist_attraction')",
    }
    flagship = gold_plans.TAXI_COUNTS_BY_LOCATION_SQL.replace(
        "\nSELECT ts AS timestamp_sgt", ",\ncounts AS (SELECT ts AS timestamp_sgt", 1
    ) + ")"
    base = flagship.replace("WITH", "WITH" + silver_plans.METADATA_CTE + ",", 1)
    rows = [
        f"SELECT '{LAYER[t]}' AS layer, '{t}' AS table_name, CAST({counts[t]} AS BIGINT) AS row_count"
        for t in (*SILVER_TABLES, *GOLD_TABLES)
        if LAYER[t] in layers
    ]
    return base + "\n" + "\nUNION ALL\n".join(rows)


FULL_REFRESH_SQL = _counts_sql(("silver", "gold"))
SILVER_REFRESH_SQL = _counts_sql(("silver",))
GOLD_REFRESH_SQL = _counts_sql(("gold",))
