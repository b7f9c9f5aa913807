"""Approximate percentiles stay within the allowed rank error of the exact ones."""

from __future__ import annotations

import math
from collections import defaultdict

from geosnap.plans import jobs
from geosnap.schemas import LOCATION_GROUP
from tests.conftest import scale_dir


def _rank_ok(values: list, got, q: float) -> bool:
    """True when some rank held by ``got`` is within 0.01 * n of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_taxi_count_quantiles_by_hour(spark):
    path = scale_dir("sf0.01")
    counts = jobs.Landing(spark, path).metadata().where("timestamp_sgt IS NOT NULL AND taxi_count IS NOT NULL")
    by_hour = defaultdict(list)
    for r in counts.collect():
        by_hour[r.timestamp_sgt.hour].append(r.taxi_count)
    rows = jobs.taxi_count_quantiles_by_hour_job(spark, path).collect()
    assert {r.hour_of_day for r in rows} == set(by_hour)
    for r in rows:
        vals = by_hour[r.hour_of_day]
        assert r.polls == len(vals)
        for q, got in ((0.1, r.p10_count), (0.5, r.p50_count), (0.9, r.p90_count)):
            assert _rank_ok(vals, got, q)


def test_availability_percentiles_by_location(spark):
    path = scale_dir("sf0.01")
    history = jobs.location_counts_history_job(spark, path).collect()
    groups = defaultdict(list)
    for r in history:
        groups[tuple(getattr(r, c) for c in LOCATION_GROUP)].append(r.taxis_within_500m)
    rows = jobs.availability_percentiles_by_location_job(spark, path).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[tuple(getattr(r, c) for c in LOCATION_GROUP)]
        assert r.snapshots == len(vals)
        assert _rank_ok(vals, r.p50_within_500m, 0.5) and _rank_ok(vals, r.p90_within_500m, 0.9)
