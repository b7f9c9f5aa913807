"""Snapshot selection: backward as-of matching and the trailing window's bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geosnap.operators.snapshots import asof_backward, at_latest, latest_dump

D = dt.datetime


def test_asof_backward_is_inclusive_and_keeps_early_facts(spark):
    facts = spark.createDataFrame(
        [(1, D(2024, 1, 1)), (2, D(2024, 1, 5)), (3, D(2024, 1, 9, 12)), (4, D(2024, 3, 1)), (5, None)],
        "id long, ts timestamp_ntz",
    )
    versions = spark.createDataFrame(
        [(D(2024, 1, 5),), (D(2024, 1, 9),), (D(2024, 1, 9),), (None,)], "v timestamp_ntz"
    )
    out = {r.id: r.version_ts for r in asof_backward(facts, "ts", versions, "v").collect()}
    assert out == {1: None, 2: D(2024, 1, 5), 3: D(2024, 1, 9), 4: D(2024, 1, 9), 5: None}


def test_asof_backward_per_key(spark):
    facts = spark.createDataFrame(
        [("a", D(2024, 1, 10)), ("b", D(2024, 1, 10)), ("c", D(2024, 1, 10))], "k string, ts timestamp_ntz"
    )
    versions = spark.createDataFrame(
        [("a", D(2024, 1, 2)), ("a", D(2024, 1, 20)), ("b", D(2024, 1, 10))], "k string, v timestamp_ntz"
    )
    out = {r.k: r.version_ts for r in asof_backward(facts, "ts", versions, "v", by=["k"]).collect()}
    assert out == {"a": D(2024, 1, 2), "b": D(2024, 1, 10), "c": None}


def test_trailing_window_bounds(spark):
    newest = D(2024, 6, 30, 22, 0)
    rows = [(newest,), (newest - dt.timedelta(hours=24),), (newest - dt.timedelta(hours=24, seconds=1),), (None,)]
    df = spark.createDataFrame(rows, "timestamp_sgt timestamp_ntz")
    kept = sorted(r.timestamp_sgt for r in at_latest(df, "timestamp_sgt", lookback_hours=24).collect())
    assert kept == [newest - dt.timedelta(hours=24), newest]
    assert [r.timestamp_sgt for r in at_latest(df, "timestamp_sgt").collect()] == [newest]


def test_latest_dump_skips_empty_and_keeps_ties(spark):
    df = spark.createDataFrame(
        [(D(2024, 1, 1), 3), (D(2024, 1, 2), 2), (D(2024, 1, 2), 5), (D(2024, 1, 3), 0)],
        "retrieved_at timestamp_ntz, n int",
    )
    rows = latest_dump(df, F.col("n") > 0).collect()
    assert sorted(r.n for r in rows) == [2, 5]
