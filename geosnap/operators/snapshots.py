"""Choosing snapshots and dumps: newest dump, newest snapshot, trailing windows, as-of.

All of these avoid an unpartitioned window. The newest value is a global ``max`` (partial
then final aggregation), used as a scalar subquery that Catalyst can push into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A NULL retrieval time ranks above every real one; this stands in for it when ordering.
NULL_RANKS_HIGHEST = "9999-12-31 23:59:59.999999"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dump_order_key(order_col: str = "retrieved_at") -> Column:
    """Ordering key of a dump: its retrieval time, with NULL above every time."""
    return F.coalesce(
        F.col(order_col), F.lit(NULL_RANKS_HIGHEST).cast("timestamp_ntz")
    )


def latest_dump(df: DataFrame, nonempty: Column, order_col: str = "retrieved_at") -> DataFrame:
    """Rows of the newest non-empty dump: every row tied on the greatest retrieval time.

    Only rows for which ``nonempty`` holds can win, so an empty newest dump falls back to
    the one before it. With no non-empty rows the result is empty.
    """
    best = df.where(nonempty).agg(F.max(dump_order_key(order_col))).scalar()
    return df.where(nonempty & (dump_order_key(order_col) == best))


def is_latest_dump(df: DataFrame, nonempty: Column, order_col: str = "retrieved_at") -> Column:
    """A boolean column: does this row belong to the newest non-empty dump?"""
    best = df.where(nonempty).agg(F.max(dump_order_key(order_col))).scalar()
    return F.coalesce(nonempty & (dump_order_key(order_col) == best), F.lit(False))


def at_latest(df: DataFrame, ts_col: str, lookback_hours: float | None = None) -> DataFrame:
    """Rows at the greatest non-NULL time, or within ``lookback_hours`` before it.

    The window is measured back from the newest row, not from the clock, and both bounds
    are inclusive. NULL times never qualify.
    """
    newest = df.agg(F.max(ts_col)).scalar()
    ts = F.col(ts_col)
    if lookback_hours is None:
        return df.where(ts == newest)
    lower = newest - F.make_dt_interval(secs=F.lit(float(lookback_hours) * 3600.0))
    return df.where((ts >= lower) & (ts <= newest))


def asof_backward(
    facts: DataFrame,
    fact_ts: str,
    versions: DataFrame,
    version_ts: str,
    by: list[str] | None = None,
    out_col: str = "version_ts",
) -> DataFrame:
    """Attach to each fact the greatest version time at or before it (backward, inclusive).

    Facts without an earlier version keep a NULL. Consecutive version times form
    intervals ``[v_i, v_i+1)``; each bounded interval is listed once per calendar day it
    touches, so a fact finds its interval by an equi-join on (by, day) plus a range
    condition. The interval table grows with the calendar span of the versions, not with
    the facts, and is small enough to broadcast. Facts after the last version take it.
    """
    from pyspark.sql import Window

    by = list(by or [])
    v = versions.select(*by, F.col(version_ts).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    w = Window.partitionBy(*by).orderBy("_v") if by else Window.orderBy("_v")
    iv = v.withColumn("_next", F.lead("_v").over(w))
    bounded = iv.where(F.col("_next").isNotNull()).withColumn(
        "_day", F.explode(F.sequence(F.to_date("_v"), F.to_date("_next")))
    )
    f = facts.withColumn("_fday", F.to_date(fact_ts))
    cond = [f["_fday"] == bounded["_day"]]
    cond += [f[c] == bounded[c] for c in by]
    cond += [f[fact_ts] >= bounded["_v"], f[fact_ts] < bounded["_next"]]
    matched = f.join(bounded, cond, "left").select(
        *[f[c] for c in facts.columns], bounded["_v"].alias("_vb")
    )
    ts = F.col(fact_ts)
    if by:
        last = iv.where(F.col("_next").isNull()).select(*by, F.col("_v").alias("_vlast"))
        matched = matched.join(last, by, "left")
        last_col = F.col("_vlast")
    else:
        last_col = v.agg(F.max("_v")).scalar()
    version = F.coalesce(F.col("_vb"), F.when(ts >= last_col, last_col))
    return matched.withColumn(out_col, version).select(*facts.columns, out_col)
