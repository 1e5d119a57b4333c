import pytest
from pyspark.sql import functions as F

from gridpulse.functions.heat import gradient_color, intensity
from gridpulse.functions.projection import mercator_x, mercator_y
from gridpulse.operators.heat import heat_surface
from gridpulse.sources.lines import parse_coordinates


def test_parse_coordinates(spark):
    texts = [
        "59.33,18.07",
        "1.0E-4,2",
        " -5.5 , +7e1 ",
        "(no location)",
        "(No Location)",
        None,
        "",
        "NaN,NaN",
        "Infinity,1",
        "1;2",
        "1,5,2",
        "1,2,3",
        "lat=1 lon=2",
        "5,",
        "1e999,1",
        ".5,5.",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "location string")
    got = [(r.lat, r.lon) for r in parse_coordinates(df).collect()]
    assert got[0] == (59.33, 18.07)
    assert got[1] == (0.0001, 2.0)
    assert got[2] == (-5.5, 70.0)
    assert all(g == (None, None) for g in got[3:14])
    assert got[14] == (None, None)
    assert got[15] == (0.5, 5.0)


def test_mercator(spark):
    df = spark.createDataFrame([(0.0, 0.0), (57.5, 17.5), (87.5, -177.5), (90.0, 0.0), (-90.0, 0.0)], "lat double, lon double")
    rows = df.select(mercator_x(F.col("lon")).alias("x"), mercator_y(F.col("lat")).alias("y")).collect()
    assert rows[0].x == pytest.approx(480) and rows[0].y == pytest.approx(250)
    assert rows[1].x == pytest.approx(526.7153, abs=1e-4) and rows[1].y == pytest.approx(61.4448, abs=1e-4)
    assert rows[2].x == pytest.approx(6.1736, abs=1e-4) and rows[2].y == pytest.approx(-335.0142, abs=1e-4)
    assert rows[3].y is None and rows[4].y is None


def test_intensity(spark):
    df = spark.createDataFrame([(100,), (75,), (30,), (1,)], "a long")
    got = [r.i for r in df.select(intensity(F.col("a"), F.lit(100)).alias("i")).collect()]
    assert got == pytest.approx([1, 1, 0.4, 0.013333], abs=1e-6)
    df2 = spark.createDataFrame([(10000,), (1,)], "a long")
    got2 = [r.i for r in df2.select(intensity(F.col("a"), F.lit(10000)).alias("i")).collect()]
    assert got2 == pytest.approx([1, 0.0005])


def test_surface_golden(spark):
    pts = spark.createDataFrame([(100.0, 100.0, 0.5), (110.0, 100.0, 0.5), (300.0, 200.0, 1.0)], "x double, y double, intensity double")
    surf = heat_surface(pts)
    assert surf.count() == 10816
    px = {(r.px, r.py): r.alpha for r in surf.where("(px = 105 AND py = 100) OR (px = 300 AND py = 200)").collect()}
    assert px[(105, 100)] == pytest.approx(0.712583, abs=1e-6)
    assert px[(300, 200)] == pytest.approx(0.967829, abs=1e-6)
    assert surf.agg(F.max("alpha")).first()[0] <= 1.0


def test_surface_clips_to_viewport_and_skips_poles(spark):
    pts = spark.createDataFrame([(0.0, 0.0, 1.0), (500.0, None, 1.0)], "x double, y double, intensity double")
    surf = heat_surface(pts)
    assert surf.where("px < 0 OR py < 0").count() == 0
    assert surf.count() > 0


def test_colours(spark):
    df = spark.createDataFrame([(0.0,), (0.2,), (0.8,), (1.0,), (0.001,)], "alpha double")
    got = [r.c for r in df.select(gradient_color(F.col("alpha")).alias("c")).collect()]
    assert got == [None, "#659293", "#EE9C99", "#F45B69", None]
