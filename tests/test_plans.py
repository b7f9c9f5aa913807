"""Physical plans: the grid join is an equi-join, filters reach the scan, no Python runs."""

from __future__ import annotations

import contextlib
import io

import pytest

from geosnap.functions.geo import make_point
from geosnap.operators.snapshots import at_latest
from geosnap.operators.spatial import pairs_within
from geosnap.plans import gold, monitoring, silver
from geosnap.plans.jobs import Landing
from geosnap.sources.landing import TAXI, read_landing
from tests.conftest import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_grid_join_is_an_equi_join(spark):
    q = spark.createDataFrame([(1, 103.85, 1.3)], "q_id long, lon double, lat double").select(
        "q_id", make_point("lon", "lat").alias("q_pt"))
    c = spark.createDataFrame([(2, 103.851, 1.3)], "c_id long, lon double, lat double").select(
        "c_id", make_point("lon", "lat").alias("c_pt"))
    plan = _plan(pairs_within(q, c, "q_pt", "c_pt", 500.0))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_silver_and_flagship_plans_stay_in_the_jvm(spark):
    land = Landing(spark, scale_dir("sf0.001"))
    for df in (land.positions(), land.locations(), land.metadata(),
               gold.taxi_counts_by_location(land.locations(), land.positions())):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_newest_snapshot_bound_reaches_the_scan(spark, workdir):
    land = Landing(spark, scale_dir("sf0.001"))
    land.positions().write.parquet(f"{workdir}/positions")
    stored = spark.read.parquet(f"{workdir}/positions")
    plan = _plan(at_latest(stored, "timestamp_sgt"))
    assert "PushedFilters: [IsNotNull(timestamp_sgt), EqualTo(timestamp_sgt,ScalarSubquery" in plan


def test_positions_parse_the_payload_once(spark):
    land = Landing(spark, scale_dir("sf0.001"))
    plan = _plan(silver.taxi_availability(land.raw("raw_taxi_availability")))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "report", [monitoring.observed_taxi_counts, monitoring.newest_snapshot_summary, monitoring.polls_per_snapshot,
               monitoring.stray_positions_daily]
)
def test_reports_parse_the_payload_once(spark, report):
    plan = report(read_landing(spark, scale_dir("sf0.001"), TAXI))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
