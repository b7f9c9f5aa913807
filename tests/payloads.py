"""Builders of landing rows for hand-made test cases.

All names, places, times and coordinates built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from geosnap.schemas import ENVELOPE

T0 = dt.datetime(2024, 1, 30, 8, 0, 0)


def taxi_doc(timestamp: str, coords, count=None, status="healthy", extra_features=()) -> str:
    feature = {
        "type": "Feature",
        "geometry": {"type": "MultiPoint", "coordinates": coords},
        "properties": {"timestamp": timestamp, "taxi_count": len(coords) if count is None else count,
                       "api_info": {"status": status}},
    }
    return json.dumps({"type": "FeatureCollection", "features": [feature, *extra_features]})


def hawker_doc(centres) -> str:
    feats = []
    for c in centres:
        props = {k: v for k, v in c.items() if k != "coords"}
        feats.append({"type": "Feature", "geometry": {"type": "Point", "coordinates": c.get("coords")},
                      "properties": props})
    return json.dumps({"type": "FeatureCollection", "features": feats})


def html_table(cells: dict) -> str:
    rows = "".join(f"<tr> <th>{k}</th> <td>{v}</td> </tr>" for k, v in cells.items())
    return f"<center><table>{rows}</table></center>"


def html_doc(places) -> str:
    feats = []
    for cells, coords in places:
        feats.append({"type": "Feature", "geometry": {"type": "Point", "coordinates": coords},
                      "properties": {"Name": "kml", "Description": html_table(cells)}})
    return json.dumps({"type": "FeatureCollection", "features": feats})


def landing(spark, rows):
    """Landing rows from (retrieved_at, data) pairs, or full 4-tuples."""
    full = []
    for r in rows:
        if len(r) == 2:
            full.append(("d_test", r[0], r[1], r[0]))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, ENVELOPE)


def exit_cells(station: str, code: str) -> dict:
    return {"STATION_NA": station, "EXIT_CODE": code}


def attraction_cells(title, overview="An overview.", address="1 Test Road") -> dict:
    cells = {"URL_PATH": "https://example.test/a", "ADDRESS": address, "IMAGE_PATH": "https://example.test/i.jpg",
             "PHOTOCREDITS": "", "OVERVIEW": overview, "EXTERNAL_LINK": "", "OPENING_HOURS": "24 hours"}
    if title is not None:
        cells["PAGETITLE"] = title
    return cells
