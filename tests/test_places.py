"""Place periods hold exactly the places of each dump. All places are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geosnap.plans import silver
from geosnap.plans.places import place_history
from geosnap.schemas import ALL_LOCATIONS
from geosnap.sources.landing import ATTRACTIONS, HAWKER, MRT
from tests.payloads import attraction_cells, exit_cells, hawker_doc, html_doc, landing

D = [dt.datetime(2024, 1, day) for day in range(1, 8)]


def centre(name: str, stalls: int | None = 5, coords=(103.85, 1.3)) -> dict:
    return {"NAME": name, "NUMBER_OF_COOKED_FOOD_STALLS": stalls, "coords": list(coords)}


def test_periods_hold_the_places_of_every_dump(spark):
    gone_and_back = [[centre("A"), centre("B")], [centre("A"), centre("A")], [centre("A", 6), centre("B")], [centre("A", 6), centre("B")]]
    hawkers = [(D[i], hawker_doc(c)) for i, c in enumerate(gone_and_back)]
    hawkers += [(D[0], hawkers[0][1]), (D[5], hawker_doc([])), (None, hawker_doc([centre("C")])), (D[6], None)]
    exits = [(D[i], html_doc([(exit_cells("HILL", code), [103.8, 1.3])])) for i, code in ((1, "Exit 1"), (4, ""))]
    sights = [(D[2], html_doc([(attraction_cells("A Garden"), [103.8, 1.3]), (attraction_cells(None), [103.8, 1.3])]))]
    raws = {HAWKER: landing(spark, hawkers), MRT: landing(spark, exits), ATTRACTIONS: landing(spark, sights)}

    out = place_history(raws).cache()
    assert sorted((r.location_name, r.location_description, r.valid_from, r.valid_to) for r in out.collect() if r.location_type == "hawker_centre") == [
        ("A", "Singapore hawker centre with 5 food stalls", D[0], D[2]),
        ("A", "Singapore hawker centre with 6 food stalls", D[2], None),
        ("B", "Singapore hawker centre with 5 food stalls", D[0], D[1]),
        ("B", "Singapore hawker centre with 5 food stalls", D[2], None),
    ]
    for time in D:
        then = {t: raw.where(F.col("retrieved_at") <= F.lit(time)) for t, raw in raws.items()}
        places = silver.all_locations(
            silver.hawker_centres(then[HAWKER]), silver.mrt_station_exits(then[MRT]), silver.tourist_attractions(then[ATTRACTIONS])
        )
        valid = out.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))
        got = valid.select(*ALL_LOCATIONS.fieldNames()).collect()
        assert len(got) == len(set(got)) and set(got) == set(places.collect())
