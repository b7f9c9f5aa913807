"""Wall-clock arithmetic that no session time zone can shift."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one wall-clock time to another, exact to the microsecond."""
    passed = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return passed.cast("interval second").cast("decimal(18,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from one wall-clock time to another, with fractions."""
    return seconds_between(start, end).cast("double") / 60.0


def hour_start(time: Column) -> Column:
    """The wall-clock hour that a time lies in."""
    t = time.cast("timestamp_ntz")
    return t - F.make_dt_interval(mins=F.minute(t), secs=F.extract(F.lit("SECOND"), t))
