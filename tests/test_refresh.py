"""The layered refresh, the check suite, incremental appends and conditional refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geosnap.operators.quality import summarize
from geosnap.plans import history, incremental, jobs, refresh
from geosnap.schemas import ENVELOPE
from geosnap.sources.landing import HAWKER, LANDING_TABLES, TAXI, read_landing
from tests.conftest import rows_of, scale_dir
from tests.payloads import hawker_doc


def _copy_landing(spark, src, dst, taxi_filter=None):
    for t in LANDING_TABLES:
        df = read_landing(spark, src, t)
        if t == TAXI and taxi_filter is not None:
            df = df.where(taxi_filter)
        df.write.mode("overwrite").parquet(f"{dst}/{t}.parquet")


def test_incremental_append_is_exact_and_idempotent(spark, workdir):
    src = scale_dir("sf0.01")
    raw = read_landing(spark, src, TAXI)
    landing, target = f"{workdir}/landing", f"{workdir}/target"
    cut = raw.agg(F.percentile_approx("created_at", 0.5)).first()[0]
    early = raw.where(F.col("created_at").isNull() | (F.col("created_at") <= cut))
    early.write.mode("append").parquet(f"{landing}/{TAXI}.parquet")
    first = rows_of(incremental.append_new_positions(spark, landing, target))
    assert first == rows_of(incremental.append_new_positions(spark, landing, target))
    raw.where(F.col("created_at") > cut).write.mode("append").parquet(f"{landing}/{TAXI}.parquet")
    after = rows_of(incremental.append_new_positions(spark, landing, target))
    assert after == rows_of(jobs.Landing(spark, src).positions())


def test_place_refresh_only_when_a_dump_changes(spark, workdir):
    src = scale_dir("sf0.01")
    landing, target = f"{workdir}/landing", f"{workdir}/target"
    _copy_landing(spark, src, landing)
    first = refresh.refresh_places_if_newer(spark, landing, target).collect()
    assert {r.rebuilt for r in first} == {True}
    assert {r.rebuilt for r in refresh.refresh_places_if_newer(spark, landing, target).collect()} == {False}
    # A made-up newer dump of the food-centre register arrives.
    newer = dt.datetime(2024, 12, 1)
    doc = hawker_doc([{"OBJECTID": 1, "NAME": "New Centre", "NUMBER_OF_COOKED_FOOD_STALLS": 5,
                       "coords": [103.85, 1.30]}])
    spark.createDataFrame([("d_new", newer, doc, newer)], ENVELOPE).write.mode("append").parquet(
        f"{landing}/{HAWKER}.parquet")
    third = {r.source_table: r for r in refresh.refresh_places_if_newer(spark, landing, target).collect()}
    assert third[HAWKER].rebuilt and third[HAWKER].current_retrieved_at == newer
    hawkers = spark.read.parquet(f"{target}/silver/hawker_centres").collect()
    assert [r.name for r in hawkers] == ["New Centre"]


def test_positions_are_sorted_in_several_parts_for_each_one_read(spark):
    read = spark.range(0, 40000, 1, 16).selectExpr(
        "TIMESTAMP_NTZ'2024-01-30 08:00:00' + make_dt_interval(0, 0, id) AS timestamp_sgt",
        "named_struct('lon', 103.8D, 'lat', 1.3D) AS taxi_coords",
    )
    ordered = refresh.time_ordered_positions(read)
    sizes = ordered.groupBy(F.spark_partition_id()).count().select("count").collect()
    assert sum(n for (n,) in sizes) == 40000 and max(n for (n,) in sizes) < 40000 / 16 / 3


def test_register_versions_are_told_apart_by_a_time(spark):
    """The key goes with every position, so it has to be short. The dumps are made up."""
    times = [dt.datetime(2024, 1, d) for d in (1, 15, 29)]
    dumps = [("d", t, hawker_doc([{"NAME": f"Centre {t.day}", "coords": [103.8, 1.3]}]), t) for t in times]
    combos = history.register_combinations({HAWKER: spark.createDataFrame(dumps, ENVELOPE)})
    assert dict(combos.dtypes)["_vkey"] == "timestamp_ntz"
    assert sorted((r._bp, r._vkey, r._v_0) for r in combos.collect()) == [(t, t, t) for t in times]
