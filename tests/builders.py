"""Small hand-built feeds for tests (made-up posts, not real data)."""

from __future__ import annotations

import datetime as dt
import time

from gridpulse.sources.schemas import GEO_LINES, GEO_POSTS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# A point inside each cell used by the tests (5 degree grid).
CELL_POINTS = {
    1: (87.0, -172.0),
    2: (87.0, -167.0),
    3: (87.0, -162.0),
    471: (59.33, 18.07),
    669: (40.71, -74.01),
    1260: (0.5, 0.5),
}


def utc(ts: dt.datetime) -> dt.datetime:
    """Collected timestamps come back naive in the session time zone (UTC in tests)."""
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def post(post_id: int, cell: int, created_s: float, received_s: float | None = None, text=None, user=7, lang="en"):
    lat, lon = CELL_POINTS[cell]
    received = created_s if received_s is None else received_s
    return (post_id, at(created_s), at(received), user, (lat, lon), text, lang)


def posts_df(spark, rows):
    return spark.createDataFrame(rows, GEO_POSTS)


def write_files(spark, folder: str, batches, schema=GEO_POSTS) -> None:
    """Write each batch of rows as one new file in ``folder`` (oldest first)."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def lines_schema():
    return GEO_LINES
