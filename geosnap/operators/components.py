"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosnap.sources.tables import materialize


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node of each neighbourhood.

    The larger-neighbour step looks at all neighbours of a node and moves those above it;
    the other step looks at, and moves, the neighbours below it and the node itself.
    """
    if larger:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is its component's smallest node.

    Alternates the two star steps until the links no longer change. The number of links
    never grows, and each pass is written to the shared folder, so a lost executor costs
    one pass at most. Nodes without links don't appear; an empty table gives no rows.
    """
    links = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
        "links",
    )
    state = None
    while True:
        now = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = materialize(_stars(_stars(links, True), False), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
