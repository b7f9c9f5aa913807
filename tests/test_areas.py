"""Points in planning areas, and how their places are served. All shapes and points are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from geosnap.plans.areas import areas_of_points, planning_areas, underserved_areas
from geosnap.schemas import ALL_LOCATIONS, TAXI_AVAILABILITY
from tests.payloads import T0, landing


def square(x: float, y: float, size: float) -> list:
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def feature(name: str | None, kind: str | None, coordinates) -> dict:
    geometry = None if kind is None else {"type": kind, "coordinates": coordinates}
    return {"type": "Feature", "geometry": geometry, "properties": {"PLN_AREA_N": name, "REGION_N": "R"}}


SHAPES = [
    feature("RING", "Polygon", [square(0, 0, 3), square(1, 1, 1)]),
    feature("CORE", "Polygon", [square(1, 1, 1)]),
    feature("ISLES", "MultiPolygon", [[square(3, 0, 1)], [square(5, 5, 1)]]),
    feature("ISLES", "Polygon", [square(7, 7, 1)]),
    feature("SLANTED", "Polygon", [[[3, 1], [4, 1], [3.3, 3], [3, 1]]]),
    feature("NOWHERE", None, None),
]


@pytest.fixture(scope="module")
def areas(spark):
    doc = json.dumps({"type": "FeatureCollection", "features": SHAPES})
    old = json.dumps({"type": "FeatureCollection", "features": [feature("OLD", "Polygon", [square(0, 0, 9)])]})
    day = dt.timedelta(days=1)
    return planning_areas(landing(spark, [(T0, doc), (T0, doc), (T0 - day, old), (T0 + day, None)]))


def test_points_lie_in_the_right_area(spark, areas):
    wanted = {
        (0.5, 0.5): "RING", (1.5, 1.5): "CORE", (2.5, 1.5): "RING", (3.5, 0.5): "ISLES", (5.5, 5.5): "ISLES",
        (7.25, 7.75): "ISLES", (3.4, 1.5): "SLANTED", (3.9, 2.5): None, (4.5, 4.5): None, (-1.0, 0.5): None,
    }
    # Each of these is on a border that two areas share.
    shared = [(1.0, 1.5), (2.0, 1.25), (1.5, 1.0), (1.5, 2.0), (3.0, 0.5), (1.0, 1.0), (3.5, 1.0)]
    points = spark.createDataFrame([(p,) for p in [*wanted, *shared, *shared, None]], "p struct<lon: double, lat: double>")
    rows = areas_of_points(points, "p", areas).collect()
    got = {tuple(r.p): r.area_name for r in rows}
    assert len(rows) == len(got)
    assert {p: got.get(p) for p in wanted} == wanted
    assert all(p in got for p in shared)


def test_areas_without_taxis_near_their_places(spark, areas):
    def place(name: str, point) -> tuple:
        return (name, name, "hawker_centre", None, None, None, None, point, None)

    places = [place("a", (1.5, 1.5)), place("a", (1.5, 1.5)), place("b", (1.5, 1.5)), place("c", (0.5, 0.5)),
              place("d", (40.0, 40.0)), place("e", None)]
    hours = [dt.datetime(2024, 1, 30, h) for h in range(3)]
    taxis = [(hours[0], (1.5, 1.5))] * 3 + [(hours[1], (1.5, 1.6)), (hours[2], None), (None, (0.5, 0.5))]
    out = underserved_areas(spark.createDataFrame(places, ALL_LOCATIONS), spark.createDataFrame(taxis, TAXI_AVAILABILITY), areas)
    got = {r.area_name: r for r in out.collect()}
    assert set(got) == {"RING", "CORE", "ISLES", "SLANTED", "NOWHERE"} and out.count() == 5
    assert got["CORE"].places == 2 and got["CORE"].share_without_taxi_1km == pytest.approx(2 / 3)
    assert got["CORE"].avg_nearest_m == pytest.approx(11119.5 / 2, abs=0.1)  # a tenth of a degree, and nothing
    assert got["RING"].places == 1 and got["RING"].share_without_taxi_1km == 1.0
    for name in ("ISLES", "NOWHERE"):
        assert tuple(got[name])[2:] == (0, None, None)
