"""Rebuild all tables, and let readers see only those that pass their checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geosnap.operators.quality import run_checks
from geosnap.plans import gold, silver
from geosnap.plans.checks import ALL_CHECKS
from geosnap.plans.refresh import LAYER, SCHEMAS, read_landing_tables
from geosnap.sources.landing import ATTRACTIONS, HAWKER, MRT, TAXI
from geosnap.sources.tables import ensure_checkpoint_dir
from geosnap.sources.versions import Draft, Store

#: The tables that each derived table is built from. Others come from the landing tables.
PARENTS = {
    "all_locations": ("hawker_centres", "mrt_station_exits", "tourist_attractions"),
    "taxi_counts": ("taxi_availability_metadata",),
    "taxi_counts_by_location": ("all_locations", "taxi_availability"),
    "tourist_attractions_proximity": ("all_locations",),
}
BUILD = {
    "taxi_availability": lambda raws: silver.taxi_availability(raws[TAXI]),
    "taxi_availability_metadata": lambda raws: silver.taxi_availability_metadata(raws[TAXI]),
    "hawker_centres": lambda raws: silver.hawker_centres(raws[HAWKER]),
    "mrt_station_exits": lambda raws: silver.mrt_station_exits(raws[MRT]),
    "tourist_attractions": lambda raws: silver.tourist_attractions(raws[ATTRACTIONS]),
    "all_locations": silver.all_locations,
    "taxi_counts": gold.taxi_counts,
    "taxi_counts_by_location": gold.taxi_counts_by_location,
    "tourist_attractions_proximity": gold.tourist_attractions_proximity,
}


@dataclass
class GatedResult:
    """What became of each table, and the graded checks that were run."""

    outcomes: DataFrame
    report: DataFrame


def gated_refresh(spark: SparkSession, landing_dir: str, target: str) -> GatedResult:
    """Build the nine tables in order of dependency and publish those without an errored check.

    A table with an ERROR is ``withheld``, and one built from a table that wasn't published is
    ``skipped``; readers keep the earlier version of both. All ``published`` tables replace their
    earlier versions at the same moment, so they fit together. Warnings hold nothing back.
    """
    ensure_checkpoint_dir(spark)
    store = Store(spark, target)
    draft, raws = Draft(store), read_landing_tables(spark, landing_dir)
    outcomes, graded = [], []
    for name, build in BUILD.items():
        parents = PARENTS.get(name, ())
        if any(p not in draft.changed for p in parents):
            outcomes.append((LAYER[name], name, "skipped", None, None))
            continue
        df = build(*[draft.read(p, SCHEMAS[p]) for p in parents]) if parents else build(raws)
        by_day = "timestamp_sgt" if name == "taxi_availability" else None
        pieces = store.write(df.select(*SCHEMAS[name].fieldNames()), name, by_day)
        built = store.read(name, SCHEMAS[name], pieces)
        report = run_checks({name: built}, [c for c in ALL_CHECKS if c.model == name]).collect()
        graded += report
        errors = sum(r.status == "ERROR" for r in report)
        if not errors:
            draft.set(name, pieces)
        outcomes.append((LAYER[name], name, "withheld" if errors else "published", errors, None if errors else built.count()))
    draft.publish()
    outcome = "layer string, table_name string, outcome string, errored_checks bigint, row_count bigint"
    check = "check_model string, check_column string, check_kind string, severity string, failures bigint, status string"
    return GatedResult(spark.createDataFrame(outcomes, outcome), spark.createDataFrame(graded, check))
