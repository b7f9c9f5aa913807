"""Text columns: HTML attribute capture, hashed ids, percentages and distance bands."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def html_attribute(html, key: str) -> Column:
    """Value of the cell that follows ``<th>KEY</th>`` in an HTML key/value table.

    Group 1 of the first match of ``<th>KEY</th>\\s*<td>([^<]+)</td>``: case-sensitive,
    untrimmed, entities kept. An empty cell, a cell holding markup or no match gives NULL.
    """
    pattern = "<th>" + re.escape(key) + r"</th>\s*<td>([^<]+)</td>"
    return F.nullif(F.regexp_extract(_col(html), pattern, 1), F.lit(""))


def surrogate_key(prefix: str, value) -> Column:
    """``prefix`` followed by the 32-digit lowercase MD5 of the UTF-8 text; NULL stays NULL."""
    return F.concat(F.lit(prefix), F.md5(_col(value)))


def percentage(part, total, scale: int = 2) -> Column:
    """100 * part / total rounded half away from zero, exactly, for non-negative counts.

    Integer arithmetic gives the exact rounding: floor((2 * 10^(scale+2) * part + total)
    / (2 * total)) / 10^scale. A zero or NULL total gives NULL.
    """
    part, total = _col(part).cast("long"), _col(total).cast("long")
    unit = 10 ** (scale + 2)
    scaled = F.floor((F.lit(2 * unit) * part + total) / (F.lit(2) * total))
    return F.when(total > 0, scaled.cast("double") / F.lit(float(10**scale)))


def _fmt(t: float) -> str:
    return str(int(t)) if float(t).is_integer() else repr(float(t))


def categorize_distance(
    distance,
    thresholds: Sequence[float] = (100, 500, 1000, 2000),
    labels: Sequence[str] = ("Very Close", "Close", "Moderate", "Far", "Very Far"),
) -> Column:
    """Label a distance with the first band whose threshold it does not exceed.

    The result reads ``{label} (≤{t}m)``; past the last threshold, or for NULL, it is
    ``{labels[n]} (>{last}m)`` where n is the number of thresholds.
    """
    thresholds = [float(t) for t in thresholds]
    if not thresholds:
        raise ValueError("thresholds must not be empty")
    if any(b <= a for a, b in zip(thresholds, thresholds[1:])):
        raise ValueError("thresholds must be strictly increasing")
    if len(labels) < len(thresholds) + 1:
        raise ValueError("need one more label than thresholds")
    d = _col(distance)
    expr = None
    for t, label in zip(thresholds, labels):
        text = f"{label} (≤{_fmt(t)}m)"
        expr = F.when(d <= t, text) if expr is None else expr.when(d <= t, text)
    return expr.otherwise(f"{labels[len(thresholds)]} (>{_fmt(thresholds[-1])}m)")


# Band thresholds of the products.
TAXI_BANDS = (50, 150, 300, 500)
MRT_BANDS = (500, 1000, 2000)
HAWKER_BANDS = (300, 800, 1500)


def band_labels(thresholds: Sequence[float]) -> list[str]:
    """Every label ``categorize_distance`` can return for the given thresholds."""
    names = ("Very Close", "Close", "Moderate", "Far", "Very Far")
    out = [f"{names[i]} (≤{_fmt(t)}m)" for i, t in enumerate(thresholds)]
    out.append(f"{names[len(thresholds)]} (>{_fmt(thresholds[-1])}m)")
    return out
