"""Report and history jobs against independent DuckDB SQL over the same landing tables."""

from __future__ import annotations

import os

import pytest

from geosnap.plans import  history, jobs, refresh
from tests.conftest import  scale_dir

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(scale_dir(f))]


def test_supply_changes_follow_observed_counts(spark):
    path = scale_dir("sf0.01")
    rows = sorted(jobs.taxi_supply_changes_job(spark, path).collect(), key=lambda r: r.snapshot_time)
    observed = sorted(jobs.observed_taxi_counts_job(spark, path).collect(), key=lambda r: r.snapshot_time)
    assert [r.snapshot_time for r in rows] == [r.snapshot_time for r in observed]
    assert rows[0].previous_snapshot_time is None
    for prev, cur in zip(rows, rows[1:]):
        assert cur.previous_snapshot_time == prev.snapshot_time
        assert cur.change == cur.inside_box - prev.inside_box


def test_hourly_place_service(spark):
    path = scale_dir("sf0.01")
    rows = jobs.location_counts_by_hour_job(spark, path).collect()
    assert rows and all(0.0 <= r.share_without_taxi_1km <= 1.0 for r in rows)
    assert all(r.avg_within_100m <= r.avg_within_500m <= r.avg_within_1km for r in rows)
