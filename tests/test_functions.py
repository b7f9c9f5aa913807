"""Column functions: distances, points, bands, shares, HTML capture and bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geosnap.functions.geo import distance_m, in_bbox, make_point
from geosnap.functions.text import band_labels, categorize_distance, html_attribute, percentage
from geosnap.operators.quality import geo_bounds


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def _pt(lon, lat):
    return make_point(F.lit(lon), F.lit(lat))


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ((103.85, 1.3), (103.85, 1.301), 111.195),
        ((103.85, 1.3), (103.86, 1.3), 1111.665),
        ((179.9995, 0.0), (-179.9995, 0.0), 111.195),
        ((103.85, 1.3), (103.85, 1.3), 0.0),
    ],
)
def test_distance(spark, a, b, expected):
    assert _one(spark, distance_m(_pt(*a), _pt(*b))) == pytest.approx(expected, abs=1e-3)
    assert _one(spark, distance_m(_pt(*b), _pt(*a))) == pytest.approx(expected, abs=1e-3)


def test_null_point_and_distance(spark):
    p = make_point(F.lit(103.8), F.lit(None).cast("double"))
    assert _one(spark, p) is None
    assert _one(spark, distance_m(p, _pt(103.8, 1.3))) is None


def test_bands(spark):
    taxi = (50, 150, 300, 500)
    assert _one(spark, categorize_distance(F.lit(50.0), taxi)) == "Very Close (≤50m)"
    assert _one(spark, categorize_distance(F.lit(50.001), taxi)) == "Close (≤150m)"
    assert _one(spark, categorize_distance(F.lit(None).cast("double"), taxi)) == "Very Far (>500m)"
    assert _one(spark, categorize_distance(F.lit(2500.0), (500, 1000, 2000))) == "Far (>2000m)"
    assert band_labels((300, 800, 1500)) == ["Very Close (≤300m)", "Close (≤800m)", "Moderate (≤1500m)", "Far (>1500m)"]


@pytest.mark.parametrize("bad", [(), (100, 50), (100, 100)])
def test_band_thresholds_are_checked(bad):
    with pytest.raises(ValueError):
        categorize_distance(F.lit(1.0), bad)


def test_band_labels_are_checked():
    with pytest.raises(ValueError):
        categorize_distance(F.lit(1.0), (1, 2, 3), ("a", "b"))


@pytest.mark.parametrize(
    "part,total,expected",
    [(3, 160, 1.88), (1, 32, 3.13), (1, 3, 33.33), (2, 3, 66.67), (0, 7, 0.0), (7, 7, 100.0), (1, 0, None)],
)
def test_percentage_is_exact(spark, part, total, expected):
    assert _one(spark, percentage(F.lit(part), F.lit(total))) == expected


def test_html_attribute(spark):
    html = "<tr><th>A</th> <td> X &amp; Y </td></tr><tr><th>B</th> <td></td></tr><tr><th>C</th><td><b>Z</b></td></tr>"
    h = F.lit(html)
    assert _one(spark, html_attribute(h, "A")) == " X &amp; Y "
    assert _one(spark, html_attribute(h, "B")) is None
    assert _one(spark, html_attribute(h, "C")) is None
    assert _one(spark, html_attribute(h, "D")) is None
    assert _one(spark, html_attribute(h, "a")) is None


def test_bounds(spark):
    df = spark.createDataFrame([(103.59, 1.13), (104.071, 1.3), (None, None)], "lon double, lat double")
    df = df.select(make_point("lon", "lat").alias("p"))
    bad = geo_bounds(df, "p").collect()
    assert len(bad) == 1
    assert bad[0].error_message == "Point (104.071, 1.3) is outside Singapore bounds"
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            odd = spark.createDataFrame([(1e21, 0.0), (-0.0, 1e-7)], "lon double, lat double")
            messages = [r.error_message for r in geo_bounds(odd.select(make_point("lon", "lat").alias("p")), "p").collect()]
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
        assert messages == [
            "Point (1000000000000000000000, 0) is outside Singapore bounds",
            "Point (0, 0.0000001) is outside Singapore bounds",
        ]
    assert _one(spark, in_bbox(_pt(104.07, 1.47))) is True
