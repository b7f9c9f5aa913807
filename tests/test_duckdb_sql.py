"""Silver and gold plans against independent DuckDB SQL over the same landing tables."""

from __future__ import annotations

import os

import pytest

from geosnap.plans import gold, silver
from geosnap.plans.jobs import Landing
from tests.conftest import assert_same_rows, duck, rows_of, scale_dir, sql_rows

FOLDERS = ["sf0.01", "odd"]


def _folders():
    return [f for f in FOLDERS if os.path.isdir(scale_dir(f))]


@pytest.fixture(params=_folders())
def landing(request, spark):
    folder = scale_dir(request.param)
    land = Landing(spark, folder)
    return land, duck(folder, land.locations())


def test_positions(landing):
    land, con = landing
    assert_same_rows(rows_of(land.positions()), sql_rows(con, silver.TAXI_POSITIONS_SQL))


def test_metadata(landing):
    land, con = landing
    assert_same_rows(rows_of(land.metadata()), sql_rows(con, silver.TAXI_METADATA_SQL))


def test_hawker_centres(landing):
    land, con = landing
    assert_same_rows(rows_of(land.hawkers()), sql_rows(con, silver.HAWKER_CENTRES_SQL))


def test_mrt_station_exits(landing):
    land, con = landing
    assert_same_rows(rows_of(land.exits()), sql_rows(con, silver.MRT_STATION_EXITS_SQL))


def test_tourist_attractions(landing):
    land, con = landing
    assert_same_rows(rows_of(land.attractions()), sql_rows(con, silver.TOURIST_ATTRACTIONS_SQL))


def test_taxi_counts(landing):
    land, con = landing
    assert_same_rows(rows_of(gold.taxi_counts(land.metadata())), sql_rows(con, gold.TAXI_COUNTS_SQL))


def test_taxi_counts_by_location(landing):
    land, con = landing
    df = gold.taxi_counts_by_location(land.locations(), land.positions())
    assert_same_rows(rows_of(df), sql_rows(con, gold.TAXI_COUNTS_BY_LOCATION_SQL))


def test_attractions_proximity(landing):
    land, con = landing
    df = gold.tourist_attractions_proximity(land.locations())
    assert_same_rows(rows_of(df), sql_rows(con, gold.ATTRACTIONS_PROXIMITY_SQL))


def test_hawker_taxi_ranking(landing):
    land, con = landing
    locations = land.locations()
    df = gold.hawker_taxi_ranking(locations, gold.taxi_counts_by_location(locations, land.positions()))
    assert_same_rows(rows_of(df), sql_rows(con, gold.HAWKER_TAXI_RANKING_SQL))
    counts = [r.taxis_within_500m for r in df.collect()]
    assert counts == sorted(counts, reverse=True)
