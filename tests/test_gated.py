"""Publishing only tables that pass their checks. All polls and places are made up."""

from __future__ import annotations

from geosnap.plans.gated import gated_refresh
from geosnap.plans.refresh import SCHEMAS
from geosnap.schemas import ENVELOPE
from geosnap.sources.landing import ATTRACTIONS, HAWKER, MRT, TAXI
from geosnap.sources.versions import Store
from tests.conftest import rows_of
from tests.payloads import T0, attraction_cells, exit_cells, hawker_doc, html_doc, taxi_doc


def _landing(spark, folder: str, centre: dict, taxis: list) -> str:
    docs = {
        TAXI: taxi_doc("2024-01-30T08:00:00+08:00", taxis),
        HAWKER: hawker_doc([{"NUMBER_OF_COOKED_FOOD_STALLS": 5, "coords": [103.85, 1.30]} | centre]),
        MRT: html_doc([(exit_cells("RAFFLES", "Exit A"), [103.851, 1.284, 0.0])]),
        ATTRACTIONS: html_doc([(attraction_cells("A Garden"), [103.86, 1.28, 0.0])]),
    }
    for table, doc in docs.items():
        spark.createDataFrame([("d_test", T0, doc, T0)], ENVELOPE).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_a_table_with_an_error_keeps_its_earlier_version(spark, workdir):
    target, store = f"{workdir}/target", Store(spark, f"{workdir}/target")
    # A taxi outside the bounds is a warning and holds nothing back.
    good = _landing(spark, f"{workdir}/good", {"OBJECTID": 1, "NAME": "Centre"}, [[103.85, 1.30], [0.0, 0.0]])
    first = gated_refresh(spark, good, target)
    assert {r.outcome for r in first.outcomes.collect()} == {"published"} and first.report.count() == 46
    before = {name: rows_of(store.read(name, schema)) for name, schema in SCHEMAS.items()}

    bad = _landing(spark, f"{workdir}/bad", {"OBJECTID": None, "NAME": None}, [[103.86, 1.31]] * 3)
    second = gated_refresh(spark, bad, target)
    got = {r.table_name: (r.outcome, r.errored_checks, r.row_count) for r in second.outcomes.collect()}
    assert got == {
        "taxi_availability": ("published", 0, 3),
        "taxi_availability_metadata": ("published", 0, 1),
        "hawker_centres": ("withheld", 2, None),
        "mrt_station_exits": ("published", 0, 1),
        "tourist_attractions": ("published", 0, 1),
        "all_locations": ("skipped", None, None),
        "taxi_counts": ("published", 0, 1),
        "taxi_counts_by_location": ("skipped", None, None),
        "tourist_attractions_proximity": ("skipped", None, None),
    }
    for name, (outcome, _, rows) in got.items():
        now = rows_of(store.read(name, SCHEMAS[name]))
        assert sum(now.values()) == rows if outcome == "published" else now == before[name]
