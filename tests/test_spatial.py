"""Grid joins and nearest searches agree with brute force, including poles and the date line."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geosnap.functions.geo import make_point
from geosnap.operators.spatial import (
    _cube,
    _cubes_in_reach,
    _with_xyz,
    close_pairs,
    distance_pairs,
    location_counts,
    nearest_pairs,
    pairs_within,
    with_near_tiles,
)


def _points(spark, n, seed, name, extra=None, spread="world"):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if spread == "world":
            lon, lat = rnd.uniform(-180, 180), rnd.uniform(-90, 90)
            if i % 7 == 0:
                lon = rnd.choice([179.9999, -179.9999, 0.0])
                lat = rnd.uniform(-1, 1)
            if i % 11 == 0:
                lat = rnd.choice([89.9999, -89.9999])
        else:
            lon, lat = rnd.gauss(103.85, 0.05), rnd.gauss(1.33, 0.05)
        rows.append((i, lon, lat))
    rows.append((n, None, None))
    df = spark.createDataFrame(rows, f"{name}_id long, lon double, lat double")
    return df.select(f"{name}_id", make_point("lon", "lat").alias(f"{name}_pt"))


@pytest.mark.parametrize("radius", [1000.0, 50000.0, 2000000.0])
def test_pairs_within_matches_brute_force(spark, radius):
    q = _points(spark, 300, 1, "q")
    c = _points(spark, 400, 2, "c")
    got = {(r.q_id, r.c_id) for r in pairs_within(q, c, "q_pt", "c_pt", radius).collect()}
    brute = distance_pairs(q, c, "q_pt", "c_pt", "_d").where(F.col("_d") <= radius)
    want = {(r.q_id, r.c_id) for r in brute.collect()}
    assert got == want


@pytest.mark.parametrize("radius", [100.0, 3000.0])
@pytest.mark.parametrize("spread", ["world", "city"])
def test_close_pairs_match_brute_force_with_few_copies(spark, radius, spread):
    p = _points(spark, 700, 9, "p", spread=spread).withColumn("ts", F.col("p_id") % 2)
    got = [(r.p_id, r._o_p_id) for r in close_pairs(p, "p_pt", radius, ["ts"]).collect()]
    other = p.select("ts", F.col("p_id").alias("o_id"), F.col("p_pt").alias("o_pt"))
    brute = distance_pairs(p, other.withColumnRenamed("ts", "o_ts"), "p_pt", "o_pt", "_d").where(f"ts = o_ts and _d <= {radius}")
    assert sorted(got) == sorted((r.p_id, r.o_id) for r in brute.collect())
    # Some of these points lie on borders on purpose: the poles and the prime meridian.
    assert with_near_tiles(p, "p_pt", radius).count() < (3 if spread == "world" else 2) * 700


def test_pairs_across_the_date_line(spark):
    q = spark.createDataFrame([(1, 179.9995, 0.0)], "q_id long, lon double, lat double").select(
        "q_id", make_point("lon", "lat").alias("q_pt"))
    c = spark.createDataFrame([(2, -179.9995, 0.0)], "c_id long, lon double, lat double").select(
        "c_id", make_point("lon", "lat").alias("c_pt"))
    rows = pairs_within(q, c, "q_pt", "c_pt", 200.0).collect()
    assert len(rows) == 1 and rows[0]._d == pytest.approx(111.195, abs=1e-3)


def test_nearest_search_matches_brute_force(spark):
    q = _points(spark, 120, 3, "q")
    c = _points(spark, 60, 4, "c")
    pairs = nearest_pairs(q, c, "q_pt", "c_pt", groups=["q_id"])
    got = {r.q_id: r.d for r in pairs.groupBy("q_id").agg(F.min("_d").alias("d")).collect()}
    brute = distance_pairs(q, c, "q_pt", "c_pt", "_d").where(F.col("_d").isNotNull())
    want = {r.q_id: r.d for r in brute.groupBy("q_id").agg(F.min("_d").alias("d")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_location_counts_match_brute_force(spark):
    places = _points(spark, 150, 5, "p", spread="city").withColumn("grp", (F.col("p_id") % 40).cast("string"))
    taxis = _points(spark, 800, 6, "t", spread="city").withColumn(
        "ts", F.when(F.col("t_id") % 3 == 0, F.lit("a")).otherwise(F.lit("b")))
    radii = (100.0, 500.0, 1000.0)
    got = location_counts(places, taxis, ["grp"], radii, place_point="p_pt", taxi_point="t_pt", snapshot_col="ts")
    got = {(r.ts, r.grp): (r._n0, r._n1, r._n2, r._dmin, r._total) for r in got.collect()}
    pairs = distance_pairs(places, taxis, "p_pt", "t_pt", "_d")
    brute = pairs.groupBy("ts", "grp").agg(
        *[F.sum(F.when(F.col("_d") <= r, 1).otherwise(0)).alias(f"n{i}") for i, r in enumerate(radii)],
        F.min("_d").alias("dmin"), F.count("t_pt").alias("total"),
    )
    want = {(r.ts, r.grp): (r.n0, r.n1, r.n2, r.dmin, r.total) for r in brute.collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[:3] == w[:3] and g[4] == w[4]
        assert (g[3] is None and w[3] is None) or g[3] == pytest.approx(w[3], rel=1e-12)


def test_location_counts_in_odd_snapshots_match_brute_force(spark):
    """Snapshots with one far taxi or none, groups with several points, and one without any."""
    places = _points(spark, 60, 10, "p", spread="city").withColumn("grp", F.concat(F.lit("g"), F.col("p_id") % 45))
    places = places.union(spark.sql("select 99, struct(104.9D as lon, 1.9D as lat), 'away'")).union(places.where("p_id = 3"))
    places = places.union(spark.sql("select 98, cast(null as struct<lon:double,lat:double>), 'nowhere'"))
    taxis = _points(spark, 3000, 11, "t", spread="city").withColumn("ts", F.col("t_id") % 30)
    odd = spark.sql("select 1L, struct(0D as lon, 0D as lat), 100L union all select 2L, null, 101L union all select 3L, struct(103.9D, 1.2D), 100L")
    taxis = taxis.union(odd).union(taxis.where("ts = 4"))
    got = location_counts(places, taxis, ["grp"], (100.0, 1000.0), place_point="p_pt", taxi_point="t_pt", snapshot_col="ts")
    pairs = distance_pairs(places, taxis, "p_pt", "t_pt", "_d")
    want = pairs.groupBy("ts", "grp").agg(
        F.count_if(F.col("_d") <= 100), F.count_if(F.col("_d") <= 1000), F.round(F.min("_d"), 6), F.count("t_pt")
    )
    got = got.select("ts", "grp", "_n0", "_n1", F.round("_dmin", 6), "_total")
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_places_look_for_taxis_in_as_many_cubes_however_many_snapshots(spark):
    spots = _points(spark, 40, 12, "p", spread="city").where("p_pt is not null")
    spots = _with_xyz(spots.select(F.col("p_id").alias("_site"), F.col("p_pt").alias("_pp")), "_pp", "_q")
    taxis = _points(spark, 2000, 13, "t", spread="city").where("t_pt is not null")
    taxis = _with_xyz(taxis, "t_pt", "_k").withColumn("_cube", _cube("_k"))
    few, many = (
        _cubes_in_reach(spots, taxis.crossJoin(spark.range(n).toDF("ts")), ["ts"], 1000.0).groupBy("_site").count()
        for n in (3, 30)
    )
    assert sorted(few.collect()) == sorted(many.collect())
    assert few.agg(F.max("count")).first()[0] < 400


def test_counts_grow_with_radius(spark):
    places = _points(spark, 50, 7, "p", spread="city").withColumn("grp", F.col("p_id").cast("string"))
    taxis = _points(spark, 500, 8, "t", spread="city").withColumn("ts", F.lit("x"))
    out = location_counts(places, taxis, ["grp"], (50, 200, 800, 3200), place_point="p_pt", taxi_point="t_pt",
                          snapshot_col="ts").collect()
    for r in out:
        assert r._n0 <= r._n1 <= r._n2 <= r._n3 <= r._total
