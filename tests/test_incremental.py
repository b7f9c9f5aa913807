"""Incremental refreshes of a versioned store, with late, repeated, moved and broken rows.

All polls, places and times are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geosnap.plans import refresh
from geosnap.plans.incremental import incremental_refresh
from geosnap.plans.monitoring import validate_payloads
from geosnap.schemas import ENVELOPE, QUARANTINE, TAXI_AVAILABILITY
from geosnap.sources.landing import ATTRACTIONS, HAWKER, LANDING_TABLES, MRT, TAXI, read_landing
from geosnap.sources.versions import DAY, Store, compact_days
from tests.conftest import assert_same_rows, rows_of
from tests.payloads import attraction_cells, exit_cells, hawker_doc, html_doc, taxi_doc

T = [dt.datetime(2024, 1, 30, 8) + dt.timedelta(days=d) for d in range(5)]
CENTRE = {"OBJECTID": 1, "NAME": "First Centre", "NUMBER_OF_COOKED_FOOD_STALLS": 5, "coords": [103.85, 1.30]}


def poll(day: int, *coords, received: int | None = None, offset: str = "+08:00") -> tuple:
    received = day if received is None else received
    return ("d_test", T[received], taxi_doc(T[day].isoformat() + offset, list(coords)), T[received])


def dump(day: int, doc: str) -> tuple:
    return ("d_test", T[day], doc, T[day])


A, B, C = [103.85, 1.301], [103.86, 1.31], [103.99, 1.36]
REPEATED = poll(1, A, [None, 1.3])
WAVES = [
    {
        TAXI: [poll(0, A, B), poll(2, A, C), REPEATED, ("d_test", T[0], None, T[0])],
        HAWKER: [dump(0, hawker_doc([CENTRE])), dump(3, hawker_doc([]))],
        MRT: [dump(0, html_doc([(exit_cells("RAFFLES", "Exit A"), [103.851, 1.284, 0.0])]))],
        ATTRACTIONS: [dump(0, html_doc([(attraction_cells("A Garden"), [103.86, 1.28, 0.0])]))],
    },
    # Late, repeated and unusable polls only; the newest snapshot stays.
    {TAXI: [poll(1, C, received=3), REPEATED, REPEATED, poll(3, offset=""), poll(4), ("d_test", None, "{", None)]},
    # The newest snapshot again, and an old dump delivered late.
    {TAXI: [poll(2, A, C, received=3)], HAWKER: [dump(0, hawker_doc([CENTRE]))[:3] + (T[4],)]},
    {HAWKER: [dump(4, hawker_doc([CENTRE, {**CENTRE, "NAME": "Second", "coords": [103.99, 1.361]}]))]},
]


def deliver(spark, landing: str, wave: dict) -> None:
    for table in LANDING_TABLES:
        rows = spark.createDataFrame(wave.get(table, []), ENVELOPE)
        rows.coalesce(1).write.mode("append").parquet(f"{landing}/{table}.parquet")


def assert_like_a_full_refresh(spark, landing: str, target: str, work: str) -> None:
    split = {t: validate_payloads(read_landing(spark, landing, t), t) for t in LANDING_TABLES}
    for t, (usable, _) in split.items():
        usable.write.parquet(f"{work}/landing/{t}.parquet")
    full = refresh.refresh(spark, f"{work}/landing", f"{work}/full")
    store = Store(spark, target)
    wanted = refresh.read_stored(spark, f"{work}/full", refresh.SCHEMAS)
    for name, schema in refresh.SCHEMAS.items():
        assert_same_rows(rows_of(store.read(name, schema)), rows_of(wanted[name]))
    quarantined = sum((rows_of(bad) for _, bad in split.values()), start=rows_of(split[TAXI][1].where("false")))
    assert_same_rows(rows_of(store.read("quarantine", QUARANTINE)), quarantined)
    again = incremental_refresh(spark, landing, target)
    assert rows_of(again.counts.where("layer <> 'quarantine'")) == rows_of(full.counts)
    assert rows_of(again.report) == rows_of(full.report)


def test_each_wave_ends_in_the_tables_of_a_full_refresh(spark, workdir):
    landing, target = f"{workdir}/landing", f"{workdir}/target"
    store = Store(spark, target)
    for i, wave in enumerate(WAVES):
        before = store.pieces()
        deliver(spark, landing, wave)
        incremental_refresh(spark, landing, target)
        after = store.pieces()
        if i == 1:  # positions are added to, the rest of gold and the places are left alone
            assert after["taxi_availability"][:-1] == before["taxi_availability"]
            for name in ("all_locations", "taxi_counts_by_location", "tourist_attractions_proximity"):
                assert after[name] == before[name]
        if i in (1, 3):
            assert_like_a_full_refresh(spark, landing, target, f"{workdir}/{i}")
            assert store.pieces() == after  # nothing new, nothing written


def test_a_run_stopped_at_any_write_can_be_repeated(spark, workdir, monkeypatch):
    landing, target = f"{workdir}/landing", f"{workdir}/target"
    deliver(spark, landing, WAVES[0])
    incremental_refresh(spark, landing, target)
    deliver(spark, landing, WAVES[3] | {TAXI: WAVES[1][TAXI]})
    store = Store(spark, target)
    before, write, writes = store.pieces(), Store.write, 0

    def failing(self, df, name, by_day=None):
        nonlocal writes
        pieces = write(self, df, name, by_day)
        writes += 1
        if writes == stop:
            raise OSError("stopped")
        return pieces

    monkeypatch.setattr(Store, "write", failing)
    stop = 0
    while True:
        stop, writes = stop + 1, 0
        try:
            incremental_refresh(spark, landing, target)
            break
        except OSError:
            assert store.pieces() == before
    assert stop > 10
    assert_like_a_full_refresh(spark, landing, target, f"{workdir}/after")


def test_moved_rows_do_not_count_again(spark, workdir):
    target = f"{workdir}/target"
    deliver(spark, f"{workdir}/a", WAVES[0])
    incremental_refresh(spark, f"{workdir}/a", target)
    # The same rows in other files, with one more copy of a row and one new row.
    more = {TAXI: WAVES[0][TAXI] + [REPEATED, poll(3, B)]}
    deliver(spark, f"{workdir}/b", WAVES[0] | more)
    incremental_refresh(spark, f"{workdir}/b", target)
    assert_like_a_full_refresh(spark, f"{workdir}/b", target, f"{workdir}/after")


def test_compaction_keeps_the_rows_and_lets_queries_skip_days(spark, workdir):
    store = Store(spark, f"{workdir}/store")
    rows = [(T[d], (103.8 + k / 100, 1.3)) for d in range(5) for k in range(3)] + [(None, (1.0, 2.0)), (T[0], None)]
    table = spark.createDataFrame(rows, TAXI_AVAILABILITY)
    pieces = []
    for part in (table, table.where(F.to_date("timestamp_sgt") <= F.lit(T[1].date())), table.where("timestamp_sgt is null")):
        pieces += store.write(part, "positions", by_day="timestamp_sgt")
        store.publish({"positions": pieces})
    wanted = rows_of(store.read("positions", TAXI_AVAILABILITY))
    assert sum(wanted.values()) == len(rows) + 7 + 1

    assert compact_days(store, "positions", TAXI_AVAILABILITY, "timestamp_sgt") == 3
    assert rows_of(store.read("positions", TAXI_AVAILABILITY)) == wanted
    assert compact_days(store, "positions", TAXI_AVAILABILITY, "timestamp_sgt") == 0
    days = store.read("positions", TAXI_AVAILABILITY, days=True)
    assert len({p.rpartition("/")[0] for p in days.where(F.col(DAY) == T[0].date()).select("_metadata.file_path").distinct().toPandas().file_path}) == 1
    one_day = days.where(F.col(DAY) == F.lit(T[3].date()))
    plan = one_day._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert one_day.count() == 3


def test_unpublished_pieces_are_not_read(spark, workdir):
    store = Store(spark, f"{workdir}/store")
    assert store.read("counts", ENVELOPE).count() == 0
    rows = spark.createDataFrame([("a", None, None, None)], ENVELOPE)
    store.publish({"counts": store.write(rows, "counts")})
    store.write(rows, "counts")
    assert store.read("counts", ENVELOPE).count() == 1
    with pytest.raises(Exception):
        store.write(rows.select(F.raise_error(F.lit("broken"))), "counts")
    assert store.read("counts", ENVELOPE).count() == 1
