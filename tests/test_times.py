"""Wall-clock arithmetic in a session zone that skips an hour, and malformed positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geosnap.functions.times import hour_start, minutes_between, seconds_between
from geosnap.plans import monitoring, silver
from tests.payloads import T0, taxi_doc


def test_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:00 doesn't exist on 10 March 2024
    try:
        a, b = (F.to_timestamp_ntz(F.lit(t)) for t in ("2024-03-10 01:45:10.5", "2024-03-10 04:15:10.75"))
        row = spark.range(1).select(
            minutes_between(a, b).alias("m"), seconds_between(b, a).alias("s"),
            hour_start(F.to_timestamp_ntz(F.lit("2024-03-10 02:59:59.999999"))).alias("h"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs(row.m - 150 - 0.25 / 60) < 1e-9 and float(row.s) == -9000.25
    assert row.h == dt.datetime(2024, 3, 10, 2)


def test_a_malformed_position_leaves_the_others(spark):
    # Positions made up for this test, most of them deliberately malformed.
    coords = [[103.8, 1.3], ["east", 1.3], {"lon": 1}, 7, None, [103.9], ["103.7", "1.4"], [103.85, 1.35, 12]]
    rows = [("d", T0, taxi_doc("2024-01-30T08:30:00+08:00", coords), T0)]
    raw = spark.createDataFrame(rows, "dataset_id string, retrieved_at timestamp_ntz, data string, created_at timestamp_ntz")
    points = [r.taxi_coords and tuple(r.taxi_coords) for r in silver.taxi_availability(raw).collect()]
    assert len(points) == len(coords)
    assert [p for p in points if p] == [(103.8, 1.3), (103.7, 1.4), (103.85, 1.35)]
    seen = monitoring.observed_taxi_counts(raw).first()
    assert (seen.positions, seen.non_null_positions, seen.inside_box) == (8, 3, 3)
