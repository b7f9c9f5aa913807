"""Jobs over a landing folder: each takes ``(spark, landing_dir)`` and returns a DataFrame.

Build jobs write their table under the session's shared folder (replacing it) and return
the stored rows; report jobs return a plan over the landing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosnap.functions.geo import BOUNDS
from geosnap.operators import quality
from geosnap.operators.snapshots import at_latest
from geosnap.operators.spatial import distance_pairs
from geosnap.plans import areas, checks, gated, gold, history, insights, monitoring, places, refresh, silver
from geosnap.sources.landing import AREAS, ATTRACTIONS, HAWKER, MRT, PLACE_TABLES, TAXI, read_landing
from geosnap.sources.tables import (
    default_target,
    ensure_checkpoint_dir,
    materialize,
    read_table,
    spread,
    table_path,
    write_table,
)


class Landing:
    """The four landing tables of one folder and the silver plans derived from them."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.landing_dir = landing_dir

    def raw(self, source: str) -> DataFrame:
        return read_landing(self.spark, self.landing_dir, source)

    def positions(self) -> DataFrame:
        """All positions, each poll's together; small feeds are spread before they are parsed."""
        return silver.taxi_availability(spread(self.raw(TAXI)))

    def newest_positions(self) -> DataFrame:
        return silver.newest_positions(self.raw(TAXI))

    def polls(self) -> DataFrame:
        return monitoring.polls_per_snapshot(self.raw(TAXI))

    def metadata(self) -> DataFrame:
        return silver.taxi_availability_metadata(self.raw(TAXI))

    def hawkers(self) -> DataFrame:
        return silver.hawker_centres(self.raw(HAWKER))

    def exits(self) -> DataFrame:
        return silver.mrt_station_exits(self.raw(MRT))

    def attractions(self) -> DataFrame:
        return silver.tourist_attractions(self.raw(ATTRACTIONS))

    def locations(self) -> DataFrame:
        return silver.all_locations(self.hawkers(), self.exits(), self.attractions())


def _store(spark: SparkSession, landing_dir: str, df: DataFrame, layer: str, name: str) -> DataFrame:
    root = default_target(spark, landing_dir)
    write_table(df, root, layer, name)
    return read_table(spark, root, layer, name)


def taxi_positions_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the silver positions table (one row per taxi position per poll)."""
    return _store(spark, landing_dir, Landing(spark, landing_dir).positions(), "silver", "taxi_availability")


def taxi_snapshot_metadata_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the silver snapshot metadata table (one row per poll)."""
    df = Landing(spark, landing_dir).metadata()
    return _store(spark, landing_dir, df, "silver", "taxi_availability_metadata")


def hawker_centres_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the silver food-centre table from the newest non-empty dump."""
    return _store(spark, landing_dir, Landing(spark, landing_dir).hawkers(), "silver", "hawker_centres")


def mrt_exits_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the silver rail-exit table from the newest non-empty dump."""
    return _store(spark, landing_dir, Landing(spark, landing_dir).exits(), "silver", "mrt_station_exits")


def attractions_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the silver attraction table from the newest non-empty dump."""
    df = Landing(spark, landing_dir).attractions()
    return _store(spark, landing_dir, df, "silver", "tourist_attractions")


def all_locations_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the conformed silver location table."""
    return _store(spark, landing_dir, Landing(spark, landing_dir).locations(), "silver", "all_locations")


def taxi_counts_build(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the gold reported-count table (one row per poll)."""
    df = gold.taxi_counts(Landing(spark, landing_dir).metadata())
    return _store(spark, landing_dir, df, "gold", "taxi_counts")


def taxi_counts_by_location_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the flagship gold table and return its rows in report order."""
    land = Landing(spark, landing_dir)
    df = gold.counts_by_location(land.locations(), land.newest_positions())
    stored = _store(spark, landing_dir, df, "gold", "taxi_counts_by_location")
    return gold.sort_location_counts(stored)


def attractions_proximity_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the gold attraction proximity table."""
    df = gold.tourist_attractions_proximity(Landing(spark, landing_dir).locations())
    return _store(spark, landing_dir, df, "gold", "tourist_attractions_proximity")


def hawker_taxi_ranking_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Food centres by taxis within 500 m in the newest snapshot."""
    land = Landing(spark, landing_dir)
    locations = land.locations()
    counts = gold.counts_by_location(locations, land.newest_positions())
    return gold.hawker_taxi_ranking(locations, counts)


# ---------------------------------------------------------------------------------------
# Feed monitoring
# ---------------------------------------------------------------------------------------

# Parameters of the monitoring jobs.
SNAPSHOT_GAP_MINUTES = 1440.0
LATE_POLL_MINUTES = 60.0
BAND_RADII = history.REPORT_RADII


def _raws(spark: SparkSession, landing_dir: str, names=None) -> dict[str, DataFrame]:
    names = names or (TAXI, HAWKER, MRT, ATTRACTIONS)
    return {n: read_landing(spark, landing_dir, n) for n in names}


def payload_validation_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the quarantined landing rows of all four feeds, with their reason."""
    frames = [monitoring.validate_payloads(raw, name)[1] for name, raw in _raws(spark, landing_dir).items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return _store(spark, landing_dir, out, "quarantine", "landing_rows")


def source_freshness_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Freshness of each feed, as of the latest load time seen in any landing table."""
    raws = _raws(spark, landing_dir)
    loads = None
    for raw in raws.values():
        f = raw.select("created_at")
        loads = f if loads is None else loads.unionByName(f)
    as_of = loads.agg(F.max("created_at")).scalar()
    return monitoring.source_freshness(raws, as_of)


def repeated_snapshots_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Snapshots delivered by more than one poll."""
    return monitoring.repeated_snapshots(read_landing(spark, landing_dir, TAXI))


def snapshot_gaps_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stretches of more than a day without a new snapshot."""
    return monitoring.snapshot_gaps(read_landing(spark, landing_dir, TAXI), SNAPSHOT_GAP_MINUTES)


def reported_vs_counted_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Polls whose reported count differs from their positions."""
    return monitoring.reported_vs_counted(read_landing(spark, landing_dir, TAXI))


def api_status_daily_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Polls per day and API status."""
    return monitoring.api_status_daily(read_landing(spark, landing_dir, TAXI))


def stray_positions_daily_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per day, positions without a point or outside the box."""
    return monitoring.stray_positions_daily(read_landing(spark, landing_dir, TAXI))


def place_dump_inventory_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every place-register dump and whether it is current."""
    return monitoring.place_dump_inventory(_raws(spark, landing_dir, PLACE_TABLES))


def newest_snapshot_summary_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Health of the newest snapshot with positions."""
    return monitoring.newest_snapshot_summary(read_landing(spark, landing_dir, TAXI))


def late_polls_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Polls loaded more than an hour after their snapshot time."""
    return monitoring.late_polls(read_landing(spark, landing_dir, TAXI), LATE_POLL_MINUTES)


def observed_taxi_counts_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Positions per snapshot as stored."""
    return monitoring.observed_taxi_counts(read_landing(spark, landing_dir, TAXI))


def place_feature_history_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every feature of every place dump."""
    return monitoring.place_feature_history(_raws(spark, landing_dir, PLACE_TABLES))


def hourly_taxi_counts_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The reported count summarised per hour."""
    return monitoring.hourly_taxi_counts(gold.taxi_counts(Landing(spark, landing_dir).metadata()))


def hour_of_day_profile_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The reported count per hour of the day."""
    return monitoring.hour_of_day_profile(gold.taxi_counts(Landing(spark, landing_dir).metadata()))


def taxi_count_quantiles_by_hour_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate percentiles of the reported count per hour of the day."""
    return monitoring.taxi_count_quantiles_by_hour(gold.taxi_counts(Landing(spark, landing_dir).metadata()))


# ---------------------------------------------------------------------------------------
# Snapshots and history
# ---------------------------------------------------------------------------------------


def latest_snapshot_positions_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Positions of the newest snapshot, repeated polls included."""
    return Landing(spark, landing_dir).newest_positions()


def trailing_24h_positions_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Positions of the 24 hours up to the newest snapshot."""
    return history.trailing_positions(Landing(spark, landing_dir).positions(), 24.0)


def taxi_counts_by_location_24h_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Location counts pooled over the trailing 24 hours."""
    land = Landing(spark, landing_dir)
    return history.taxi_counts_by_location_window(land.locations(), land.positions(), 24.0)


def _history(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = Landing(spark, landing_dir)
    return history.location_counts_history(land.locations(), land.positions())


def location_counts_history_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Location counts for every snapshot in history."""
    return _history(spark, landing_dir)


def snapshot_place_versions_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each snapshot matched to the register dumps current at its time."""
    land = Landing(spark, landing_dir)
    return history.snapshot_place_versions(land.metadata(), _raws(spark, landing_dir, PLACE_TABLES))


def location_counts_history_asof_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-snapshot location counts against the registers as they stood then."""
    land = Landing(spark, landing_dir)
    return history.location_counts_history_asof(land.positions(), _raws(spark, landing_dir, PLACE_TABLES))


def type_availability_history_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Service level per place type and snapshot."""
    return history.type_availability_history(_history(spark, landing_dir))


def nearest_taxi_daily_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Best, mean and worst nearest-taxi distance per place and day."""
    return history.nearest_taxi_daily(_history(spark, landing_dir))


def availability_percentiles_by_location_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of taxis within 500 m per place."""
    return history.availability_percentiles_by_location(_history(spark, landing_dir))


def location_counts_by_hour_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How well each place is served by hour of day, over the whole history."""
    polls = materialize(Landing(spark, landing_dir).polls(), "polls")
    return history.location_counts_by_hour(history.per_poll(_history(spark, landing_dir), polls))


def taxi_supply_changes_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Change in free taxis inside the box from one snapshot to the next."""
    return monitoring.taxi_supply_changes(read_landing(spark, landing_dir, TAXI))


def location_taxi_distances_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every place paired with every newest-snapshot position, with the distance."""
    land = Landing(spark, landing_dir)
    located = land.locations().select("location_id", "location_name", "location_type", "location_coords")
    latest = at_latest(land.positions(), "timestamp_sgt").select("taxi_coords")
    return distance_pairs(located, latest, "location_coords", "taxi_coords")


def radius_counts_by_radius_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Newest-snapshot taxis within each of several radii, per place group."""
    land = Landing(spark, landing_dir)
    return history.radius_counts_by_radius(land.locations(), land.positions(), BAND_RADII)


def _latest_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = Landing(spark, landing_dir)
    return gold.counts_by_location(land.locations(), land.newest_positions())


def distance_band_counts_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Places per type and nearest-taxi band in the newest snapshot."""
    return insights.distance_band_counts(_latest_counts(spark, landing_dir))


def service_level_by_location_type_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Service level per place type in the newest snapshot."""
    return insights.service_level_by_location_type(_latest_counts(spark, landing_dir))


def underserved_locations_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Places with no free taxi within 1 km in the newest snapshot."""
    return insights.underserved_locations(_latest_counts(spark, landing_dir))


def untitled_attractions_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current attractions whose title could not be read."""
    return insights.untitled_attractions(Landing(spark, landing_dir).attractions())


def exit_parse_failures_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current rail exits whose station name or exit code could not be read."""
    return insights.exit_parse_failures(Landing(spark, landing_dir).exits())


def duplicate_location_ids_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Place ids held by more than one conformed row."""
    return insights.duplicate_location_ids(Landing(spark, landing_dir).locations())


def duplicate_hawker_objectids_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Food-centre object ids held by more than one current row."""
    return insights.duplicate_hawker_objectids(Landing(spark, landing_dir).hawkers())


def accessibility_scores_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Taxi and rail accessibility score per place group."""
    land = Landing(spark, landing_dir)
    counts = history.per_poll(_latest_counts(spark, landing_dir), land.polls())
    return insights.accessibility_scores(land.locations(), counts)


def taxi_gatherings_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Where free taxis stand together, in every snapshot of the history."""
    return insights.taxi_gatherings(Landing(spark, landing_dir).positions())


def availability_vs_usual_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Free taxis near each place now, against earlier snapshots at this hour of day."""
    land = Landing(spark, landing_dir)
    polls = materialize(land.polls(), "polls")
    # Only snapshots at the newest one's hour of day are compared, so only they are counted.
    hour = F.hour(polls.agg(F.max("timestamp_sgt")).scalar())
    positions = land.positions().where(F.hour("timestamp_sgt") == hour)
    return insights.availability_vs_usual(history.per_poll(history.location_counts_history(land.locations(), positions), polls))


def underserved_areas_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How often the places of each planning area have no free taxi near."""
    land = Landing(spark, landing_dir)
    names = materialize(areas.planning_areas(land.raw(AREAS)), "areas")
    return areas.underserved_areas(materialize(land.locations(), "locations"), land.positions(), names)


def place_history_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write every version of every place with the period in which it was valid."""
    df = places.place_history(_raws(spark, landing_dir, PLACE_TABLES))
    return _store(spark, landing_dir, df, "silver", "place_history")


def location_popularity_ranking_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Places ranked within their type by mean taxis nearby over history."""
    polls = materialize(Landing(spark, landing_dir).polls(), "polls")
    return insights.location_popularity_ranking(history.per_poll(_history(spark, landing_dir), polls))


def district_availability_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Free taxis per snapshot and sector of the bounds box."""
    land = Landing(spark, landing_dir)
    return insights.district_availability(land.positions(), land.polls())


def availability_heatmap_cells_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Free taxis per hour and map cell."""
    land = Landing(spark, landing_dir)
    return insights.availability_heatmap_cells(land.positions(), land.polls())


# ---------------------------------------------------------------------------------------
# Pipeline and checks
# ---------------------------------------------------------------------------------------


def full_refresh_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild all nine tables, run the 46 checks, return rows written per table."""
    return refresh.refresh(spark, landing_dir, default_target(spark, landing_dir)).counts


def gated_refresh_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild all nine tables, publish those that pass their checks, return what became of each."""
    return gated.gated_refresh(spark, landing_dir, f"{default_target(spark, landing_dir)}/gated").outcomes


def silver_refresh_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild the six silver tables and run their checks."""
    return refresh.refresh(spark, landing_dir, default_target(spark, landing_dir), ("silver",)).counts


def gold_refresh_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild the three gold tables from the stored silver tables and run their checks.

    The stored silver tables are built first when this landing folder has none yet.
    """
    target = default_target(spark, landing_dir)
    try:
        refresh.read_stored(spark, target, checks.SILVER_TABLES)["all_locations"].schema
        for name in checks.SILVER_TABLES:
            spark.read.parquet(table_path(target, "silver", name)).limit(0).count()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        refresh.refresh(spark, landing_dir, target, ("silver",))
    return refresh.refresh(spark, landing_dir, target, ("gold",)).counts


def quality_report_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 46 graded checks over freshly built tables."""
    return refresh.refresh(spark, landing_dir, default_target(spark, landing_dir)).report


def quality_summary_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Passed, warned and errored checks of a fresh run."""
    return quality.summarize(quality_report_job(spark, landing_dir))


def place_reference_check_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Gold place ids without a parent in the stored location table, after a fresh run."""
    target = default_target(spark, landing_dir)
    refresh.refresh(spark, landing_dir, target)
    stored = refresh.read_stored(spark, target, ["all_locations", "taxi_counts_by_location", "tourist_attractions_proximity"])
    return insights.place_references(stored)


def null_position_check_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Position rows without a time or a point."""
    p = Landing(spark, landing_dir).positions()
    return p.where(F.col("timestamp_sgt").isNull() | F.col("taxi_coords").isNull())


def accepted_values_check_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Location types and band labels outside their allowed lists."""
    land = Landing(spark, landing_dir)
    locations = land.locations()
    tables = {
        "all_locations": locations,
        "taxi_counts_by_location": gold.counts_by_location(locations, land.newest_positions()),
        "tourist_attractions_proximity": gold.tourist_attractions_proximity(locations),
    }
    return checks.accepted_values_report(tables)


def taxi_bounds_check_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every stored position outside the bounds box, with a message."""
    return quality.geo_bounds(Landing(spark, landing_dir).positions(), "taxi_coords", BOUNDS)


def place_bounds_check_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current places outside the bounds box, per silver place table."""
    land = Landing(spark, landing_dir)
    hawkers, exits, attractions = land.hawkers(), land.exits(), land.attractions()
    tables = {
        "hawker_centres": hawkers,
        "mrt_station_exits": exits,
        "tourist_attractions": attractions,
        "all_locations": silver.all_locations(hawkers, exits, attractions),
    }
    return checks.place_bounds_report(tables)


def place_refresh_if_newer_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild the place tables into the landing folder's target when a dump changed."""
    return refresh.refresh_places_if_newer(spark, landing_dir, default_target(spark, landing_dir))
