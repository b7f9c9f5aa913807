"""Data checks: each returns the offending rows, and a suite grades failure counts.

A check is declared by kind, table and column. ``run_checks`` evaluates all row-level
checks of one table in a single aggregation pass, so a table is scanned once however
many checks it carries, and only one row of counts per table reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosnap.functions.geo import BOUNDS, BoundingBox, in_bbox


def decimal_text(x) -> F.Column:
    """A double written as a plain decimal number (no exponent, no trailing zeros)."""
    c = F.col(x) if isinstance(x, str) else x
    # Adding zero turns -0.0 into 0.0.
    return F.regexp_replace(F.format_string("%.18f", c + F.lit(0.0)), r"\.?0+$", "")


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with the number of rows holding each."""
    c = F.col(column)
    bad = df.where(c.isNotNull() & ~c.isin(list(values)))
    return bad.groupBy(c.alias("bad_value")).agg(F.count(F.lit(1)).alias("rows"))


def geo_bounds(df: DataFrame, column: str, box: BoundingBox = BOUNDS) -> DataFrame:
    """Non-NULL points outside the box, each with a readable message."""
    p = F.col(column)
    bad = df.where(p.isNotNull() & ~in_bbox(p, box))
    lon, lat = p["lon"], p["lat"]
    msg = F.concat(
        F.lit("Point ("), decimal_text(lon), F.lit(", "), decimal_text(lat),
        F.lit(f") is outside {box.region} bounds"),
    )
    return bad.select(
        p.alias("geography_point"), lon.alias("longitude"), lat.alias("latitude"), msg.alias("error_message")
    )


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    c = F.col(column)
    return df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL child values with no equal parent key, with child row counts."""
    c = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("child_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    p = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("child_value")).distinct()
    return c.join(p, "child_value", "left_anti")


@dataclass(frozen=True)
class Check:
    """A declared check on one column of one table."""

    model: str
    column: str
    kind: str  # not_null, accepted_values or geo_bounds
    severity: str = "error"  # error or warn
    values: tuple[str, ...] = ()


def _failure_count(check: Check, box: BoundingBox):
    c = F.col(check.column)
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(check.values)), c))
    if check.kind == "geo_bounds":
        return F.count_if(c.isNotNull() & ~in_bbox(c, box))
    raise ValueError(f"unknown check kind {check.kind!r}")


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check], box: BoundingBox = BOUNDS) -> DataFrame:
    """Failure counts and a PASS / WARN / ERROR status for every check.

    One aggregation per table computes all its checks; the per-table rows are then
    unpivoted into one row per check.
    """
    spark = next(iter(tables.values())).sparkSession
    frames = []
    by_model: dict[str, list[tuple[int, Check]]] = {}
    for i, chk in enumerate(checks):
        by_model.setdefault(chk.model, []).append((i, chk))
    for model, items in by_model.items():
        agg = tables[model].agg(*[_failure_count(chk, box).alias(f"c{i}") for i, chk in items])
        meta = spark.createDataFrame(
            [(i, chk.model, chk.column, chk.kind, chk.severity) for i, chk in items],
            "idx int, check_model string, check_column string, check_kind string, severity string",
        )
        stacked = agg.select(
            F.explode(F.array(*[F.struct(F.lit(i).alias("idx"), F.col(f"c{i}").cast("long").alias("failures")) for i, _ in items])).alias("_s")
        ).select("_s.idx", "_s.failures")
        frames.append(F.broadcast(meta).join(stacked, "idx"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    status = (
        F.when(F.col("failures") == 0, "PASS")
        .when(F.col("severity") == "warn", "WARN")
        .otherwise("ERROR")
    )
    return out.select(
        "check_model", "check_column", "check_kind", "severity", "failures", status.alias("status"), "idx"
    ).orderBy("idx").drop("idx")


def summarize(report: DataFrame) -> DataFrame:
    """Counts of passed, warned and errored checks, and the total."""
    s = F.col("status")
    return report.agg(
        F.count_if(s == "PASS").alias("passed"),
        F.count_if(s == "WARN").alias("warned"),
        F.count_if(s == "ERROR").alias("errored"),
        F.count(F.lit(1)).alias("total"),
    )
