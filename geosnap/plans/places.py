"""Every version of every place, with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosnap.plans import silver
from geosnap.plans.history import locations_by_version, place_versions
from geosnap.schemas import ALL_LOCATIONS
from geosnap.sources.landing import ATTRACTIONS, HAWKER, MRT

#: The register that each type of place comes from.
REGISTERS = {"hawker_centre": HAWKER, "mrt_station_exit": MRT, "tourist_attraction": ATTRACTIONS}


def place_history(raws: dict[str, DataFrame]) -> DataFrame:
    """One row for each place and unbroken run of register dumps that have it.

    ``valid_from`` is the first dump of the run and ``valid_to`` the one after it, NULL if the
    run reaches the newest. Places are the same if all their columns are equal, so a changed
    attribute ends one row and begins another. Empty dumps, and those without a retrieval time,
    are no versions. The places at any time are the rows whose period holds it.
    """
    in_order = Window.partitionBy("source_table").orderBy("dump_retrieved_at")
    versions = place_versions(raws).select(
        "source_table",
        F.col("dump_retrieved_at").alias("_version"),
        F.row_number().over(in_order).alias("_at"),
        F.lead("dump_retrieved_at").over(in_order).alias("_next"),
    )
    frames = locations_by_version(raws)
    places = silver.all_locations(frames[HAWKER], frames[MRT], frames[ATTRACTIONS], carry=("_version",))
    columns = ALL_LOCATIONS.fieldNames()
    source = F.create_map(*[F.lit(x) for pair in REGISTERS.items() for x in pair])[F.col("location_type")]
    # A digest stands for the place; its texts are too long to sort by.
    place = places.withColumns({"source_table": source, "_place": F.md5(F.to_json(F.struct(*columns)))})
    present = place.dropDuplicates(["_place", "_version"]).join(versions, ["source_table", "_version"])
    # In an unbroken run, dump numbers rise as fast as the place's own row numbers.
    run = F.col("_at") - F.row_number().over(Window.partitionBy("_place").orderBy("_at"))
    return (
        present.withColumn("_run", run)
        .groupBy("_place", "_run")
        .agg(
            *[F.first(c).alias(c) for c in columns],
            F.min("_version").alias("valid_from"),
            F.max_by("_next", "_at").alias("valid_to"),
        )
        .drop("_place", "_run")
    )
