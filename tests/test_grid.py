import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridpulse.config import ALLOWED_CELL_DEGS
from gridpulse.functions import grid
from gridpulse.operators.cells import bin_points, snap_points

POINTS = [
    (0.0, 0.0, 1260, 2.5, 2.5),
    (-0.0, -0.0, 1260, 2.5, 2.5),
    (-0.01, -0.01, 1331, -2.5, -2.5),
    (5.0, 5.0, 1189, 7.5, 7.5),
    (-5.0, -5.0, 1402, -7.5, -7.5),
    (59.33, 18.07, 471, 57.5, 17.5),
    (40.71, -74.01, 669, 42.5, -72.5),
    (-33.87, 151.21, 1794, -32.5, 152.5),
    (90.0, -180.0, 0, 87.5, -177.5),
    (0.0, 180.0, 1295, 2.5, 177.5),
    (-90.0, 0.0, 2556, -87.5, 2.5),
    (-90.0, 180.0, 2591, -87.5, 177.5),
    (None, None, None, None, None),
    (float("nan"), float("nan"), None, None, None),
    (0.0, 200.0, None, None, None),
    (91.0, 0.0, None, None, None),
    (10.0, None, None, None, None),
]


def test_cell_ids_and_centres(spark):
    df = spark.createDataFrame(
        [(i, p[0], p[1]) for i, p in enumerate(POINTS)], "post_id long, lat double, lon double"
    )
    ids = {r.post_id: r.cell_id for r in bin_points(df).collect()}
    centres = {r.post_id: (r.center_lat, r.center_lon) for r in snap_points(df).collect()}
    for i, (_, _, cid, clat, clon) in enumerate(POINTS):
        assert ids[i] == cid, POINTS[i]
        assert centres[i] == (clat, clon), POINTS[i]


def test_centre_of_id(spark):
    df = spark.createDataFrame([(35,), (36,), (471,), (2591,), (2592,), (-1,)], "cell_id int")
    got = {
        r.cell_id: (r.lat, r.lon)
        for r in df.select(
            "cell_id",
            grid.center_lat_of(F.col("cell_id")).alias("lat"),
            grid.center_lon_of(F.col("cell_id")).alias("lon"),
        ).collect()
    }
    assert got[35] == (87.5, -2.5)
    assert got[36] == (87.5, 2.5)
    assert got[471] == (57.5, 17.5)
    assert got[2591] == (-87.5, 177.5)
    assert got[2592] == (None, None)
    assert got[-1] == (None, None)


def test_ninety_degree_grid(spark):
    df = spark.createDataFrame([(1, 45.0, -135.0), (2, -45.0, 135.0)], "post_id long, lat double, lon double")
    got = {r.post_id: r.cell_id for r in bin_points(df, 90).collect()}
    assert got == {1: 0, 2: 7}


@pytest.mark.parametrize("bad", [0, 7, 20, -5, 2.5, True])
def test_rejects_bad_cell_sizes(bad):
    with pytest.raises(ValueError):
        grid.check_cell_deg(bad)


def test_allowed_sizes():
    assert ALLOWED_CELL_DEGS == (1, 2, 3, 5, 6, 9, 10, 15, 18, 30, 45, 90)


def test_spine_is_whole_grid(spark):
    for s in (5, 10, 90):
        c, r = grid.grid_shape(s)
        spine = grid.cell_spine(spark, s)
        assert spine.count() == c * r
        assert spine.where(F.col("center_lat").isNull()).count() == 0


@settings(max_examples=25, deadline=None)
@given(st.sampled_from(ALLOWED_CELL_DEGS), st.floats(-90, 90), st.floats(-180, 180))
def test_centre_maps_back_to_its_cell(spark, s, lat, lon):
    df = spark.createDataFrame([(1, float(lat), float(lon))], "post_id long, lat double, lon double")
    row = df.select(
        grid.cell_id(F.col("lat"), F.col("lon"), s).alias("cid"),
        grid.snap_lat(F.col("lat"), F.col("lon"), s).alias("clat"),
        grid.snap_lon(F.col("lat"), F.col("lon"), s).alias("clon"),
    ).first()
    c, r = grid.grid_shape(s)
    assert 0 <= row.cid < c * r
    back = spark.range(1).select(
        grid.cell_id(F.lit(row.clat), F.lit(row.clon), s).alias("cid"),
        grid.center_lat_of(F.lit(row.cid), s).alias("clat"),
    ).first()
    assert back.cid == row.cid
    assert math.isclose(back.clat, row.clat)
