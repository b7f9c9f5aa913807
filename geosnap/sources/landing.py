"""Read the landing tables with the fixed envelope schema.

Each landing table is one row per poll: ``dataset_id``, ``retrieved_at``, ``data`` (the
poll's JSON document as text) and ``created_at``. Reading with an explicit schema avoids
inference and keeps the types stable across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosnap.schemas import ENVELOPE

TAXI = "raw_taxi_availability"
HAWKER = "raw_hawker_centres"
MRT = "raw_mrt_station_exits"
ATTRACTIONS = "raw_tourist_attractions"
AREAS = "raw_planning_areas"

LANDING_TABLES = (TAXI, HAWKER, MRT, ATTRACTIONS)
PLACE_TABLES = (HAWKER, MRT, ATTRACTIONS)


def landing_path(landing_dir: str, source: str) -> str:
    """Location of one landing table under a landing folder."""
    if source not in (*LANDING_TABLES, AREAS):
        raise ValueError(f"unknown landing table {source!r}")
    return f"{landing_dir.rstrip('/')}/{source}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, source: str) -> DataFrame:
    """One landing table as a DataFrame with the four-column envelope."""
    return spark.read.schema(ENVELOPE).parquet(landing_path(landing_dir, source))
