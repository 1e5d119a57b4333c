"""Column builders for the world grid.

The world is cut into square cells of ``cell_deg`` degrees: ``C = 360 / s``
columns and ``R = 180 / s`` rows, numbered row-major from the north-west
corner. A point on a cell edge goes to the cell farther from 0 degrees, and
exactly 0 goes north and east; -0.0 counts as 0. The last column and row are
closed, so longitude 180 and latitude -90 stay on the grid. Points with a
missing, NaN or out-of-range coordinate get no cell (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.config import CELL_DEG


def check_cell_deg(cell_deg: int) -> int:
    """Return ``cell_deg`` if it is a positive integer dividing 90, else raise."""
    if isinstance(cell_deg, bool) or not isinstance(cell_deg, int):
        raise ValueError(f"cell_deg must be an integer, got {cell_deg!r}")
    if cell_deg <= 0 or 90 % cell_deg != 0:
        raise ValueError(f"cell_deg must be a positive integer dividing 90, got {cell_deg}")
    return cell_deg


def grid_shape(cell_deg: int = CELL_DEG) -> tuple[int, int]:
    """(columns, rows) of the grid at ``cell_deg``."""
    s = check_cell_deg(cell_deg)
    return 360 // s, 180 // s


def is_valid_point(lat: Column, lon: Column) -> Column:
    """True when both coordinates are present, not NaN and on the globe."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def _dims(cell_deg):
    """(size in degrees, columns, rows) as columns; ``cell_deg`` is an int or a column."""
    if isinstance(cell_deg, Column):
        size = cell_deg.cast("double")
        return size, (F.lit(360) / cell_deg).cast("int"), (F.lit(180) / cell_deg).cast("int")
    n_cols, n_rows = grid_shape(cell_deg)
    return F.lit(float(cell_deg)), F.lit(n_cols), F.lit(n_rows)


def _clamp(c: Column, hi: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0)), hi)


def grid_col(lon: Column, cell_deg=CELL_DEG) -> Column:
    """Column index of a longitude (edges away from zero, clamped)."""
    s, n_cols, _ = _dims(cell_deg)
    half = (n_cols / 2).cast("int")
    raw = F.when(lon < 0, half - 1 + F.ceil(lon / s)).otherwise(half + F.floor(lon / s))
    return _clamp(raw, n_cols - 1).cast("int")


def grid_row(lat: Column, cell_deg=CELL_DEG) -> Column:
    """Row index of a latitude, 0 at the north (edges away from zero, clamped)."""
    s, _, n_rows = _dims(cell_deg)
    half = (n_rows / 2).cast("int")
    raw = F.when(lat < 0, half - F.ceil(lat / s)).otherwise(half - 1 - F.floor(lat / s))
    return _clamp(raw, n_rows - 1).cast("int")


def cell_id(lat: Column, lon: Column, cell_deg=CELL_DEG) -> Column:
    """Row-major cell id of a point, NULL for an invalid point."""
    _, n_cols, _ = _dims(cell_deg)
    cid = grid_row(lat, cell_deg) * n_cols + grid_col(lon, cell_deg)
    return F.when(is_valid_point(lat, lon), cid.cast("int"))


def row_center_lat(row: Column, cell_deg=CELL_DEG) -> Column:
    s, _, _ = _dims(cell_deg)
    return (F.lit(90.0) - (row.cast("double") + 0.5) * s).cast("double")


def col_center_lon(col: Column, cell_deg=CELL_DEG) -> Column:
    s, _, _ = _dims(cell_deg)
    return (F.lit(-180.0) + (col.cast("double") + 0.5) * s).cast("double")


def snap_lat(lat: Column, lon: Column, cell_deg=CELL_DEG) -> Column:
    """Latitude of the centre of the point's cell, NULL for an invalid point."""
    return F.when(is_valid_point(lat, lon), row_center_lat(grid_row(lat, cell_deg), cell_deg))


def snap_lon(lat: Column, lon: Column, cell_deg=CELL_DEG) -> Column:
    """Longitude of the centre of the point's cell, NULL for an invalid point."""
    return F.when(is_valid_point(lat, lon), col_center_lon(grid_col(lon, cell_deg), cell_deg))


def _id_in_range(cid: Column, cell_deg) -> Column:
    _, n_cols, n_rows = _dims(cell_deg)
    return cid.between(F.lit(0), n_cols * n_rows - 1)


def center_lat_of(cid: Column, cell_deg=CELL_DEG) -> Column:
    """Centre latitude of a cell id (row = id div C); NULL outside the grid."""
    _, n_cols, _ = _dims(cell_deg)
    return F.when(_id_in_range(cid, cell_deg), row_center_lat(F.floor(cid / n_cols), cell_deg))


def center_lon_of(cid: Column, cell_deg=CELL_DEG) -> Column:
    """Centre longitude of a cell id (col = id mod C); NULL outside the grid."""
    _, n_cols, _ = _dims(cell_deg)
    return F.when(_id_in_range(cid, cell_deg), col_center_lon(F.pmod(cid, n_cols), cell_deg))


def with_cell(df, lat: str = "lat", lon: str = "lon", cell_deg: int = CELL_DEG):
    """Add ``cell_id``, ``center_lat`` and ``center_lon`` for a point."""
    la, lo = F.col(lat), F.col(lon)
    return df.withColumns(
        {
            "cell_id": cell_id(la, lo, cell_deg),
            "center_lat": snap_lat(la, lo, cell_deg),
            "center_lon": snap_lon(la, lo, cell_deg),
        }
    )


def cell_spine(spark, cell_deg: int = CELL_DEG):
    """Every cell of the grid with its centre (``cell_id, center_lat, center_lon``).

    The grid is generated, not read: its size depends only on ``cell_deg``.
    """
    n_cols, n_rows = grid_shape(cell_deg)
    cid = F.col("id").cast("int")
    return spark.range(n_cols * n_rows).select(
        cid.alias("cell_id"),
        center_lat_of(cid, cell_deg).alias("center_lat"),
        center_lon_of(cid, cell_deg).alias("center_lon"),
    )
