"""Silver and gold rules on hand-made landing rows (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from geosnap.plans import gold, silver
from tests.payloads import (
    T0,
    attraction_cells,
    exit_cells,
    hawker_doc,
    html_doc,
    landing,
    taxi_doc,
)

TS = "2024-01-30T08:30:00+08:00"


def _centre(name, lon, lat, stalls=10, oid=1):
    return {"OBJECTID": oid, "NAME": name, "NUMBER_OF_COOKED_FOOD_STALLS": stalls, "coords": [lon, lat]}


def test_positions_keep_wall_clock_and_ignore_extras(spark):
    doc = taxi_doc(TS, [[103.85, 1.3, 0.0], [None, 1.3], None, [103.9]],
                   extra_features=[{"geometry": {"coordinates": [[1.0, 1.0]]}, "properties": {}}])
    raw = landing(spark, [(T0, doc), (T0, None), (T0, '{"error": "busy"}'), (T0, taxi_doc(TS, []))])
    rows = silver.taxi_availability(raw).collect()
    assert len(rows) == 4
    assert {r.timestamp_sgt for r in rows} == {dt.datetime(2024, 1, 30, 8, 30)}
    pts = sorted((r.taxi_coords is None, r.taxi_coords) for r in rows)
    assert pts[0][1].lon == 103.85 and pts[0][1].lat == 1.3
    assert sum(1 for r in rows if r.taxi_coords is None) == 3


def test_metadata_one_row_per_poll(spark):
    raw = landing(spark, [(T0, taxi_doc(TS, [[1.0, 1.0]], count="12.5")), (T0, None), (T0, '{"a": 1}')])
    rows = silver.taxi_availability_metadata(raw).collect()
    assert len(rows) == 3
    first = [r for r in rows if r.taxi_count is not None][0]
    assert first.taxi_count == 13 and first.api_status == "healthy"
    assert sum(1 for r in rows if r.timestamp_sgt is None and r.taxi_count is None) == 2


def test_newest_nonempty_dump_and_ties(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(days=14), T0 + dt.timedelta(days=28)
    raw = landing(
        spark,
        [
            (t1, hawker_doc([_centre("Old Centre", 103.8, 1.3)])),
            (t2, hawker_doc([_centre("Kept Centre", 103.81, 1.31, stalls=None)])),
            (t2, hawker_doc([_centre("Kept Centre", 103.81, 1.31, stalls=None)])),
            (t3, hawker_doc([])),
        ],
    )
    rows = silver.hawker_centres(raw).collect()
    assert [r.name for r in rows] == ["Kept Centre", "Kept Centre"]
    loc = silver.all_locations(silver.hawker_centres(raw), _no_exits(spark), _no_attractions(spark)).collect()
    assert loc[0].location_description == "Singapore hawker centre with 0 food stalls"
    assert loc[0].location_id.startswith("HC_") and len(loc[0].location_id) == 35


def test_null_retrieval_time_wins(spark):
    raw = landing(spark, [(T0, hawker_doc([_centre("Dated", 103.8, 1.3)])),
                          (None, hawker_doc([_centre("Undated", 103.8, 1.3)]))])
    assert [r.name for r in silver.hawker_centres(raw).collect()] == ["Undated"]


def test_title_case_keys_are_not_read(spark):
    doc = '{"features":[{"geometry":{"coordinates":[103.8,1.3]},"properties":{"Name":"x","Objectid":5}}]}'
    rows = silver.hawker_centres(landing(spark, [(T0, doc)])).collect()
    assert rows[0].name is None and rows[0].objectid is None


def _no_exits(spark):
    return silver.mrt_station_exits(landing(spark, [(T0, html_doc([]))]))


def _no_attractions(spark):
    return silver.tourist_attractions(landing(spark, [(T0, html_doc([]))]))


def test_exit_with_missing_code_keeps_null_id(spark):
    raw = landing(spark, [(T0, html_doc([(exit_cells("A STATION", ""), [103.8, 1.3, 0.0]),
                                         (exit_cells("B &amp; C STATION", "<b>Exit 2</b>"), [103.9, 1.3, 0.0]),
                                         (exit_cells("D STATION", " Exit 3 "), [103.9, 1.31, 0.0])]))])
    exits = silver.mrt_station_exits(raw)
    rows = sorted(exits.collect(), key=lambda r: r.station_name)
    assert [r.exit_code for r in rows] == [None, None, " Exit 3 "]
    assert rows[1].station_name == "B &amp; C STATION"
    locs = silver.all_locations(_empty_hawkers(spark), exits, _no_attractions(spark)).collect()
    assert sum(1 for r in locs if r.location_id is None and r.location_description is None) == 2


def _empty_hawkers(spark):
    return silver.hawker_centres(landing(spark, [(T0, hawker_doc([]))]))


def test_untitled_attraction_left_out_and_apostrophe_ids(spark):
    raw = landing(spark, [(T0, html_doc([(attraction_cells("Ann's Park"), [103.80, 1.30, 0.0]),
                                         (attraction_cells("Anns_Park", overview=""), [103.81, 1.30, 0.0]),
                                         (attraction_cells(None), [103.82, 1.30, 0.0])]))])
    attractions = silver.tourist_attractions(raw)
    assert attractions.count() == 3
    locs = silver.all_locations(_empty_hawkers(spark), _no_exits(spark), attractions).collect()
    assert len(locs) == 2 and len({r.location_id for r in locs}) == 1
    assert {r.location_description for r in locs} == {"An overview.", "Tourist attraction in Singapore"}


def _locations(spark, centres, exits=(), attractions=()):
    h = silver.hawker_centres(landing(spark, [(T0, hawker_doc(centres))]))
    e = silver.mrt_station_exits(landing(spark, [(T0, html_doc(list(exits)))]))
    a = silver.tourist_attractions(landing(spark, [(T0, html_doc(list(attractions)))]))
    return silver.all_locations(h, e, a)


def test_places_of_all_kinds_in_one_table(spark):
    centre = {"OBJECTID": 7, "NAME": "Hill Food Centre", "ADDRESS_MYENV": "1 Hill Street", "ADDRESSSTREETNAME": "Hill Street",
              "ADDRESSPOSTALCODE": "012345", "NUMBER_OF_COOKED_FOOD_STALLS": "12", "PHOTOURL": "https://example.test/h.jpg",
              "coords": [103.85, 1.30]}
    out = _locations(spark, [centre, {"NAME": "Plain"}], [(exit_cells("HILL STATION", "Exit 2"), [103.86, 1.31, 0.0])],
                     [(attraction_cells("Ann's Park", overview=""), [103.87, 1.32, 0.0])])
    # The digests are those of the texts Hill Food Centre, Plain, MRT station exit: Exit 2 at HILL STATION, Anns_Park.
    assert sorted(tuple(r) for r in out.collect()) == [
        ("HC_3d069575042d7ef0a4bfa9e90f412e42", "Hill Food Centre", "hawker_centre", "1 Hill Street", "Hill Street", "012345", "https://example.test/h.jpg",
         (103.85, 1.30), "Singapore hawker centre with 12 food stalls"),
        ("HC_4cd8413207629a963225f4314b53adcd", "Plain", "hawker_centre", None, None, None, None, None, "Singapore hawker centre with 0 food stalls"),
        ("MRT_2ad182d2f495bacc4946639de01badb2", "HILL STATION", "mrt_station_exit", None, None, None, None, (103.86, 1.31),
         "MRT station exit: Exit 2 at HILL STATION"),
        ("TA_a4bb83f521acc05ebc01c1f9e7db7b76", "Ann's Park", "tourist_attraction", "1 Test Road", None, None, "https://example.test/i.jpg",
         (103.87, 1.32), "Tourist attraction in Singapore"),
    ]


def test_flagship_rules(spark):
    centres = [_centre("Near", 103.85, 1.30), _centre("Near", 103.85, 1.30), _centre("Far", 103.90, 1.30),
               {"OBJECTID": 9, "NAME": "Pointless", "NUMBER_OF_COOKED_FOOD_STALLS": 1, "coords": None}]
    locations = _locations(spark, centres)
    newest = taxi_doc("2024-01-30T09:00:00+08:00", [[103.85, 1.3001], [103.8505, 1.30]])
    older = taxi_doc("2024-01-30T08:00:00+08:00", [[103.90, 1.30]] * 5)
    empty_newer = taxi_doc("2024-01-30T10:00:00+08:00", [])
    raw = landing(spark, [(T0, newest), (T0, newest), (T0, older), (T0, empty_newer)])
    out = {r.location_name: r for r in gold.taxi_counts_by_location(locations, silver.taxi_availability(raw)).collect()}
    assert set(out) == {"Near", "Far", "Pointless"}
    near, far, pointless = out["Near"], out["Far"], out["Pointless"]
    assert near.timestamp_sgt == dt.datetime(2024, 1, 30, 9, 0)
    assert near.taxis_within_100m == 8 and near.total_taxis_in_dataset == 8
    assert near.pct_taxis_within_100m == 100.0
    assert near.nearest_taxi_distance_category == "Very Close (≤50m)"
    assert far.taxis_within_1km == 0 and far.distance_to_nearest_taxi_m == pytest.approx(5502.74, abs=0.5)
    assert far.nearest_taxi_distance_category == "Very Far (>500m)"
    assert pointless.taxis_within_1km == 0 and pointless.distance_to_nearest_taxi_m is None
    assert pointless.total_taxis_in_dataset == 4


def test_flagship_without_taxis_is_empty(spark):
    locations = _locations(spark, [_centre("Near", 103.85, 1.30)])
    raw = landing(spark, [(T0, taxi_doc(TS, []))])
    assert gold.taxi_counts_by_location(locations, silver.taxi_availability(raw)).count() == 0


def test_flagship_with_only_null_points(spark):
    locations = _locations(spark, [_centre("Near", 103.85, 1.30)])
    raw = landing(spark, [(T0, taxi_doc(TS, [None, [None, 1.0]]))])
    r = gold.taxi_counts_by_location(locations, silver.taxi_availability(raw)).first()
    assert (r.taxis_within_1km, r.total_taxis_in_dataset, r.pct_taxis_within_1km) == (0, 0, None)
    assert r.nearest_taxi_distance_category == "Very Far (>500m)"


def test_proximity_ties_missing_exits_and_rounding(spark):
    attractions = [(attraction_cells("Ann's Park"), [103.85, 1.30, 0.0]),
                   (attraction_cells("Anns_Park"), [103.95, 1.30, 0.0])]
    # Two exits at the same distance from the first attraction, and one about 500.4 m away.
    exits = [(exit_cells("Z STATION", "Exit B"), [103.85, 1.305, 0.0]),
             (exit_cells("Z STATION", "Exit A"), [103.85, 1.295, 0.0])]
    locations = _locations(spark, [_centre("Hawker", 103.85 + 500.4 / 111194.9, 1.30)], exits, attractions)
    rows = gold.tourist_attractions_proximity(locations).collect()
    assert len(rows) == 2
    ids = {r.nearest_mrt_location_id for r in rows}
    assert len(ids) == 1
    exit_ids = sorted(r.location_id for r in locations.where("location_type = 'mrt_station_exit'").collect())
    assert ids == {exit_ids[0]}
    assert {r.distance_to_nearest_hawker_m_rounded for r in rows} == {500.0}
    assert {r.hawker_proximity_category for r in rows} == {"Close (≤800m)"}
    no_exits = gold.tourist_attractions_proximity(_locations(spark, [], (), attractions)).collect()
    assert {(r.nearest_mrt_location_id, r.mrt_proximity_category) for r in no_exits} == {(None, "Far (>2000m)")}


def test_ranking_joins_on_id(spark):
    locations = _locations(spark, [_centre("A", 103.85, 1.30), _centre("B", 103.95, 1.30)])
    raw = landing(spark, [(T0, taxi_doc(TS, [[103.85, 1.301], [103.851, 1.30], [103.95, 1.3]]))])
    counts = gold.taxi_counts_by_location(locations, silver.taxi_availability(raw))
    rows = gold.hawker_taxi_ranking(locations, counts).collect()
    assert [(r.location_name, r.taxis_within_500m) for r in rows] == [("A", 2), ("B", 1)]


def test_payload_validation_reasons(spark):
    from geosnap.plans.monitoring import validate_payloads

    rows = [
        (T0, None),
        (T0, "{not json"),
        (T0, taxi_doc(TS, [[103.8, 1.3]]) + " and more"),
        (T0, taxi_doc(TS, [[103.8, 1.3]]) + ",1],["),
        (T0, ""),
        (T0, '{"features": {}}'),
        (T0, '{"features": []}'),
        (T0, taxi_doc("2024-01-30 08:30:00", [[103.8, 1.3]])),
        (T0, taxi_doc(TS, [])),
        (T0, taxi_doc(TS, [[103.8, 1.3]])),
    ]
    usable, quarantined = validate_payloads(landing(spark, rows), "raw_taxi_availability")
    reasons = sorted(r.reason for r in quarantined.collect())
    assert reasons == sorted(["null_data", *["not_json"] * 4, "no_features", "no_features", "no_timestamp", "no_positions"])
    assert usable.count() == 1
    _, places = validate_payloads(landing(spark, rows), "raw_hawker_centres")
    assert sorted(r.reason for r in places.collect()) == sorted(["null_data", *["not_json"] * 4, "no_features", "no_features"])
