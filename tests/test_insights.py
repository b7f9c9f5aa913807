"""Properties of the open-ended reports: scores, ranks, sector shares and heatmap cells."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from geosnap.plans import history, jobs
from geosnap.schemas import LOCATION_GROUP
from geosnap.sources.landing import ATTRACTIONS, HAWKER, MRT, TAXI
from tests.conftest import scale_dir
from tests.payloads import T0, hawker_doc, landing, taxi_doc


def test_accessibility_scores_are_bounded(spark):
    rows = jobs.accessibility_scores_job(spark, scale_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.taxi_score <= 1.0 and 0.0 <= r.rail_score <= 1.0
        assert r.accessibility_score == pytest.approx((r.taxi_score + r.rail_score) / 2)
        if r.location_type == "mrt_station_exit" and r.location_id is not None:
            assert r.distance_to_nearest_mrt_m == pytest.approx(0.0, abs=1e-6)


def test_popularity_ranks_follow_the_mean(spark):
    rows = jobs.location_popularity_ranking_job(spark, scale_dir("sf0.01")).collect()
    by_type = defaultdict(list)
    for r in rows:
        by_type[r.location_type].append(r)
    for group in by_type.values():
        group.sort(key=lambda r: r.popularity_rank)
        assert group[0].popularity_rank == 1
        means = [r.avg_within_500m for r in group]
        assert means == sorted(means, reverse=True)


def test_sector_shares_sum_to_one(spark):
    rows = jobs.district_availability_job(spark, scale_dir("sf0.01")).collect()
    totals = defaultdict(float)
    for r in rows:
        totals[r.timestamp_sgt] += r.share
    assert totals and all(t == pytest.approx(1.0) for t in totals.values())


def test_heatmap_counts_every_sighting(spark):
    path = scale_dir("sf0.01")
    cells = jobs.availability_heatmap_cells_job(spark, path).collect()
    positions = jobs.Landing(spark, path).positions()
    live = positions.where("timestamp_sgt IS NOT NULL AND taxi_coords IS NOT NULL").groupBy("timestamp_sgt").count()
    polls = {r.timestamp_sgt: r.polls for r in jobs.Landing(spark, path).polls().collect()}
    assert sum(r.sightings for r in cells) == pytest.approx(sum(r["count"] / polls[r.timestamp_sgt] for r in live.collect()))


def test_history_rollups_exchange_their_rows_once(spark, capsys):
    columns = ", ".join(f"'a' AS {c}" for c in LOCATION_GROUP)
    counts = ", ".join(f"1L AS taxis_within_{r}" for r in ("100m", "500m", "1km"))
    rows = spark.sql(f"SELECT TIMESTAMP_NTZ'2024-01-30 08:00:00' AS timestamp_sgt, {columns}, {counts}, 5D AS distance_to_nearest_taxi_m FROM range(3)")
    for rollup in (history.nearest_taxi_daily, history.location_counts_by_hour):
        rollup(rows).explain()
        assert capsys.readouterr().out.count("Exchange") == 1


def test_popularity_meets_polls_without_shuffling_its_counts(spark, workdir, capsys):
    rng = random.Random(5)  # positions made up for this test
    coords = [[[rng.uniform(103.6, 104.0), rng.uniform(1.2, 1.4)] for _ in range(1000)] for _ in range(6)]
    taxis = [(T0, taxi_doc(f"2024-01-30T08:0{i // 2}:00+08:00", c)) for i, c in enumerate(coords)]
    centre = {"OBJECTID": 1, "NAME": "Centre", "NUMBER_OF_COOKED_FOOD_STALLS": 5, "coords": [103.8, 1.3]}
    for name, rows in ((TAXI, taxis), (HAWKER, [(T0, hawker_doc([centre]))]), (MRT, []), (ATTRACTIONS, [])):
        landing(spark, rows).write.parquet(f"{workdir}/{name}.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the payloads, more than the polls
    try:
        ranking = jobs.location_popularity_ranking_job(spark, workdir)
        ranking.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert not re.search(r"SortMergeJoin \[timestamp_sgt#\d+\]", capsys.readouterr().out)
    assert [r.snapshots for r in ranking.collect()] == [3]
