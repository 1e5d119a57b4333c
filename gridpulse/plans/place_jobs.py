"""Named jobs over where authors post from: movement, positions, nearest places and where the map is busy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.config import CELL_DEG
from gridpulse.operators import cells, moves, nearest, places, quadtree
from gridpulse.operators.hotspot_scores import hotspot_scores
from gridpulse.operators.routes import frequent_routes as routes_of
from gridpulse.plans.common import POSITION, accepted, raw_posts
from gridpulse.plans.sql import ACCEPTED_CTE, CELLED_CTE, sql_cell_id, sql_distance_km, sql_valid
from gridpulse.sources.tables import read_table


def cell_to_cell_moves(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """How often authors' consecutive posts come from different cells, per pair of cells."""
    return moves.cell_to_cell_moves(accepted(spark, tables_dir, ["user_id", "created_at", "lat", "lon"]), cell_deg)


CELL_TO_CELL_MOVES_SQL = f"""WITH {CELLED_CTE},
steps AS (SELECT user_id, cell_id AS to_cell,
          lag(cell_id) OVER (PARTITION BY user_id ORDER BY created_at, post_id) AS from_cell FROM celled)
SELECT from_cell, to_cell, count(*) AS moves, count(DISTINCT user_id) AS users
FROM steps WHERE from_cell <> to_cell GROUP BY ALL"""


def frequent_routes(spark: SparkSession, tables_dir: str, min_authors: int = 3, cell_deg: int = CELL_DEG) -> DataFrame:
    """Routes over the map, cell after cell, that at least ``min_authors`` authors have taken."""
    return routes_of(accepted(spark, tables_dir, ["user_id", "created_at", "lat", "lon"]), min_authors, cell_deg)


def locate_posts_with_fallback(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """Position of each post: its own, else its place tag's, else its author's profile location's."""
    tags, known = read_table(spark, tables_dir, "post_places"), read_table(spark, tables_dir, "places")
    return places.locate_with_fallback(raw_posts(spark, tables_dir), tags, known, cell_deg)


LOCATE_POSTS_WITH_FALLBACK_SQL = f"""WITH posts AS (
  SELECT post_id, any_value(geo.lat) AS lat, any_value(geo.lon) AS lon FROM geo_posts GROUP BY post_id),
tags AS (SELECT DISTINCT post_id, place_id, lower(trim(profile_location)) AS profile FROM post_places),
named AS (
  SELECT place_id, lower(trim(name)) AS profile, (south + north) / 2 AS lat,
    CASE WHEN west <= east THEN (west + east) / 2
         WHEN (west + east) / 2 + 180 > 180 THEN (west + east) / 2 - 180 ELSE (west + east) / 2 + 180 END AS lon,
    {sql_valid('south', 'west')} AND {sql_valid('north', 'east')} AND south <= north AS ok
  FROM places),
once AS (SELECT * FROM named WHERE profile IN (SELECT profile FROM named GROUP BY profile HAVING count(*) = 1)),
found AS (
  SELECT p.post_id,
    CASE WHEN {sql_valid('p.lat', 'p.lon')} THEN 'exact' WHEN a.ok THEN 'place' WHEN b.ok THEN 'profile' END AS source,
    p.lat AS lat0, p.lon AS lon0, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2
  FROM posts p LEFT JOIN tags t USING (post_id) LEFT JOIN named a ON a.place_id = t.place_id
  LEFT JOIN once b ON b.profile = t.profile),
placed AS (
  SELECT post_id, source, CASE source WHEN 'exact' THEN lat0 WHEN 'place' THEN lat1 WHEN 'profile' THEN lat2 END AS lat,
    CASE source WHEN 'exact' THEN lon0 WHEN 'place' THEN lon1 WHEN 'profile' THEN lon2 END AS lon FROM found)
SELECT post_id, lat, lon, {sql_cell_id('lat', 'lon')} AS cell_id, source FROM placed"""


def nearest_places(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` places nearest to each accepted post."""
    return nearest.nearest_places(accepted(spark, tables_dir, POSITION), read_table(spark, tables_dir, "places"), k)


NEAREST_PLACES_SQL = f"""WITH {ACCEPTED_CTE},
centers AS (
  SELECT place_id, (south + north) / 2 AS plat,
    CASE WHEN west <= east THEN (west + east) / 2
         WHEN (west + east) / 2 + 180 > 180 THEN (west + east) / 2 - 180 ELSE (west + east) / 2 + 180 END AS plon
  FROM places WHERE {sql_valid('south', 'west')} AND {sql_valid('north', 'east')} AND south <= north),
pairs AS (SELECT post_id, place_id, {sql_distance_km('lat', 'lon', 'plat', 'plon')} AS distance_km FROM accepted, centers),
ranked AS (SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY distance_km, place_id) AS INTEGER) AS rank,
  place_id, distance_km FROM pairs)
SELECT * FROM ranked WHERE rank <= 3"""


def adaptive_cells(spark: SparkSession, tables_dir: str, max_posts: int = 500, max_level: int = 20) -> DataFrame:
    """Accepted posts in cells that are split in four until each holds at most ``max_posts``."""
    return quadtree.adaptive_cells(accepted(spark, tables_dir, POSITION), max_posts, max_level)


def _sql_part(degrees: str, extent: int) -> str:
    """Index of a value's part at level ``l``, where the axis from ``-extent`` to ``extent`` has ``2^l`` parts."""
    size = f"({2 * extent}.0 / pow(2, l))"
    return (f"CASE WHEN l = 0 THEN 0 ELSE least(greatest(CASE WHEN {degrees} < 0 THEN pow(2, l - 1) - 1 + ceil({degrees} / {size}) "
            f"ELSE pow(2, l - 1) + floor({degrees} / {size}) END, 0), pow(2, l) - 1) END")


ADAPTIVE_CELLS_SQL = f"""WITH {ACCEPTED_CTE},
placed AS (SELECT l, pow(2, l) - 1 - {_sql_part('lat', 90)} AS r, {_sql_part('lon', 180)} AS c FROM accepted, range(21) t(l)),
counts AS (SELECT l, r, c, count(*) AS n FROM placed GROUP BY ALL)
SELECT CAST(a.l AS INTEGER) AS level, CAST(a.r AS INTEGER) AS cell_row, CAST(a.c AS INTEGER) AS cell_col,
  90 - (a.r + 0.5) * 180 / pow(2, a.l) AS center_lat, -180 + (a.c + 0.5) * 360 / pow(2, a.l) AS center_lon, a.n AS posts
FROM counts a LEFT JOIN counts b ON b.l = a.l - 1 AND b.r = floor(a.r / 2) AND b.c = floor(a.c / 2)
WHERE (a.l = 0 OR b.n > 500) AND (a.n <= 500 OR a.l = 20)"""


def significant_hotspots(spark: SparkSession, tables_dir: str, cell_deg: int = CELL_DEG) -> DataFrame:
    """How far the number of posts in and around each cell stands out from the whole map."""
    counts = cells.cell_counts(accepted(spark, tables_dir, POSITION), cell_deg)
    return hotspot_scores(cells.zero_fill(counts, spark, cell_deg), cell_deg)


SIGNIFICANT_HOTSPOTS_SQL = f"""WITH {CELLED_CTE},
counts AS (SELECT cell_id, count(*) AS n FROM celled GROUP BY cell_id),
grid AS (SELECT i, i // 72 AS r, i % 72 AS c, coalesce(n, 0) AS x FROM range(2592) g(i) LEFT JOIN counts ON cell_id = i),
world AS (SELECT avg(x) AS m, sqrt(avg(x * x) - avg(x) * avg(x)) AS s, min(x) < max(x) AS uneven FROM grid),
around AS (
  SELECT a.i, any_value(a.x) AS x, count(*) AS w, sum(b.x) AS total FROM grid a JOIN grid b
  ON (a.r = b.r AND (a.c - b.c) IN (-71, -1, 0, 1, 71)) OR (a.c = b.c AND abs(a.r - b.r) = 1) GROUP BY a.i)
SELECT CAST(i AS INTEGER) AS cell_id, x AS activity,
  CASE WHEN uneven THEN (total - m * w) / (s * sqrt((2592 * w - w * w) / 2591.0)) END AS z FROM around, world"""
