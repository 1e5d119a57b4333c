"""Reference SQL (DuckDB) for the streaming jobs' final results.

A streaming job's final result is what it has written once the feed is fully
consumed and every window has closed; these statements give that result
directly from the tables.
"""

from gridpulse.plans.sql import (
    COUNTED_CTE,
    CELLED_CTE,
    sql_cell_id,
    sql_center_lat,
    sql_center_lon,
    sql_distance_km,
    sql_mercator_x,
    sql_mercator_y,
    sql_valid,
)


def _windows(source: str, key: str, select: str) -> str:
    return f"""WITH {COUNTED_CTE},
src AS ({source}),
panes AS (SELECT {key}, us - (us % 3000000 + 3000000) % 3000000 AS pane_us, count(*) AS n FROM src GROUP BY ALL),
spread AS (SELECT {key}, pane_us + k * 3000000 AS end_us, k, n FROM panes, range(1, 22) r(k)),
win AS (SELECT {key}, end_us,
          sum(CASE WHEN k <= 20 THEN n ELSE 0 END) AS activity,
          sum(CASE WHEN k >= 2 THEN n ELSE 0 END) AS previous
        FROM spread GROUP BY ALL)
{select}"""


# Each cell's counted posts per closed sliding window.
STREAM_SLIDING_ACTIVITY_SQL = _windows(
    "SELECT cell_id, us FROM counted",
    "cell_id",
    "SELECT cell_id, to_timestamp(end_us // 1000000) AS window_end, CAST(activity AS BIGINT) AS activity FROM win WHERE activity > 0",
)

# Sliding windows plus the single 0 row after each run of non-empty windows.
STREAM_ACTIVITY_DECAY_SQL = _windows(
    "SELECT cell_id, us FROM counted",
    "cell_id",
    "SELECT cell_id, to_timestamp(end_us // 1000000) AS window_end, CAST(activity AS BIGINT) AS activity FROM win WHERE activity > 0 OR previous > 0",
)

# Each watched box's counted posts per closed sliding window.
STREAM_BOX_SLIDING_ACTIVITY_SQL = _windows(
    """SELECT b.box_id, c.us FROM counted c JOIN watch_boxes b
   ON c.lat >= b.south AND c.lat <= b.north
  AND CASE WHEN b.west <= b.east THEN c.lon >= b.west AND c.lon <= b.east WHEN b.west > b.east THEN c.lon >= b.west OR c.lon <= b.east END""",
    "box_id",
    "SELECT box_id, to_timestamp(end_us // 1000000) AS window_end, CAST(activity AS BIGINT) AS activity FROM win WHERE activity > 0",
)

# Each cell's counted posts per closed 3 s pane.
STREAM_TUMBLING_COUNTS_SQL = f"""WITH {COUNTED_CTE},
panes AS (SELECT cell_id, us - (us % 3000000 + 3000000) % 3000000 AS pane_us, count(*) AS n FROM counted GROUP BY ALL)
SELECT cell_id, to_timestamp(pane_us // 1000000) AS window_start, to_timestamp(pane_us // 1000000 + 3) AS window_end,
  n AS activity FROM panes"""

# Top 3 words per cell and one-minute window of counted posts.
STREAM_WINDOWED_TOP_WORDS_SQL = f"""WITH {COUNTED_CTE},
stops AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE lower(trim(word)) <> ''),
w AS (SELECT cell_id, us - (us % 60000000 + 60000000) % 60000000 AS w_us,
        lower(unnest(regexp_extract_all(coalesce(text, ''), '[\\p{{L}}\\p{{N}}]+'))) AS word FROM counted),
counts AS (SELECT cell_id, w_us, word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM stops) GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY cell_id, w_us ORDER BY n DESC, word) AS INTEGER) AS rank FROM counts)
SELECT cell_id, to_timestamp(w_us // 1000000) AS window_start, word, n, rank FROM ranked WHERE rank <= 3"""

# One row per distinct post id, all columns unchanged.
STREAM_DEDUPLICATE_POSTS_SQL = """SELECT post_id, any_value(created_at) AS created_at, any_value(received_at) AS received_at,
  any_value(user_id) AS user_id, any_value(geo) AS geo, any_value(text) AS text, any_value(lang) AS lang
FROM geo_posts GROUP BY post_id"""

# All-time accepted posts per cell.
STREAM_CELL_TOTALS_SQL = f"""WITH {CELLED_CTE}
SELECT cell_id, {sql_center_lat('cell_id')} AS center_lat, {sql_center_lon('cell_id')} AS center_lon, count(*) AS activity
FROM celled GROUP BY cell_id"""

# Every located row (copies included) as a map dot.
STREAM_RECENT_POINTS_SQL = f"""SELECT post_id, created_at AS ts, geo.lat AS lat, geo.lon AS lon,
  {sql_mercator_x('geo.lon')} AS x, {sql_mercator_y('geo.lat')} AS y
FROM geo_posts WHERE {sql_valid('geo.lat', 'geo.lon')}"""

# The snapshot after the whole feed: every cell's counted posts in the minute before E.
STREAM_ACTIVITY_SNAPSHOT_SQL = f"""WITH {COUNTED_CTE},
e AS (SELECT max(us) - (max(us) % 3000000) + 3000000 AS e_us FROM counted),
n AS (SELECT cell_id, count(*) AS activity FROM counted, e WHERE us >= e_us - 60000000 AND us < e_us GROUP BY cell_id)
SELECT CAST(g.i AS INTEGER) AS cell_id, {sql_center_lat('g.i')} AS center_lat, {sql_center_lon('g.i')} AS center_lon,
  CAST(coalesce(n.activity, 0) AS BIGINT) AS activity
FROM range(2592) g(i) LEFT JOIN n ON n.cell_id = g.i"""

_NUM = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# The text feed's snapshot after the whole feed (time = arrival).
STREAM_TEXT_ACTIVITY_SNAPSHOT_SQL = f"""WITH parts AS (SELECT *, string_split(location, ',') AS p FROM geo_lines),
parsed AS (
  SELECT post_id, received_at,
    CASE WHEN len(p) = 2 AND regexp_matches(p[1], '{_NUM}') AND regexp_matches(p[2], '{_NUM}')
      AND isfinite(TRY_CAST(trim(p[1]) AS DOUBLE)) AND isfinite(TRY_CAST(trim(p[2]) AS DOUBLE))
      THEN CAST(trim(p[1]) AS DOUBLE) END AS lat,
    CASE WHEN len(p) = 2 AND regexp_matches(p[1], '{_NUM}') AND regexp_matches(p[2], '{_NUM}')
      AND isfinite(TRY_CAST(trim(p[1]) AS DOUBLE)) AND isfinite(TRY_CAST(trim(p[2]) AS DOUBLE))
      THEN CAST(trim(p[2]) AS DOUBLE) END AS lon
  FROM parts
),
counted AS (
  SELECT post_id, any_value(epoch_us(received_at)) AS us, any_value({sql_cell_id('lat', 'lon')}) AS cell_id
  FROM parsed WHERE {sql_valid('lat', 'lon')} GROUP BY post_id
),
e AS (SELECT max(us) - (max(us) % 3000000) + 3000000 AS e_us FROM counted),
n AS (SELECT cell_id, count(*) AS activity FROM counted, e WHERE us >= e_us - 60000000 AND us < e_us GROUP BY cell_id)
SELECT CAST(g.i AS INTEGER) AS cell_id, {sql_center_lat('g.i')} AS center_lat, {sql_center_lon('g.i')} AS center_lon,
  CAST(coalesce(n.activity, 0) AS BIGINT) AS activity
FROM range(2592) g(i) LEFT JOIN n ON n.cell_id = g.i"""

# Every delivery of the feed, unchanged.
STREAM_POST_SOURCE_SQL = "SELECT post_id, created_at, received_at, user_id, geo, text, lang FROM geo_posts"

# Every row that the live map does not count, with its first reason.
STREAM_LIVE_MAP_REJECTS_SQL = """WITH tagged AS (
  SELECT post_id, received_at,
    CASE WHEN geo IS NULL OR geo.lat IS NULL OR geo.lon IS NULL THEN 'no_location'
         WHEN isnan(geo.lat) OR isnan(geo.lon) THEN 'not_a_number'
         WHEN NOT (geo.lat BETWEEN -90 AND 90) OR NOT (geo.lon BETWEEN -180 AND 180) THEN 'out_of_range'
         WHEN created_at > received_at THEN 'clock_skew'
         WHEN epoch_us(received_at) - epoch_us(created_at) > 600000000 THEN 'too_late' END AS reason
  FROM geo_posts
)
SELECT post_id, received_at, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT post_id, received_at, 'duplicate' FROM (
  SELECT post_id, received_at, row_number() OVER (PARTITION BY post_id) AS k FROM tagged WHERE reason IS NULL
) WHERE k > 1"""

# Cells with at least 5 posts in a window and more than twice their average over the hour before.
STREAM_CELL_ACTIVITY_ANOMALIES_SQL = f"""WITH {COUNTED_CTE},
began AS (SELECT min(us) AS b FROM counted),
ends AS (SELECT cell_id, us - us % 3000000 + k * 3000000 AS e, count(*) AS a FROM counted, range(1, 21) r(k)
         GROUP BY ALL HAVING count(*) >= 5),
past AS (SELECT n.cell_id, n.e, n.a, count(c.us) AS h, n.e - 60000000 - greatest(n.e - 3660000000, (SELECT b FROM began)) AS len
         FROM ends n LEFT JOIN counted c ON c.cell_id = n.cell_id AND c.us >= n.e - 3660000000 AND c.us < n.e - 60000000
         GROUP BY n.cell_id, n.e, n.a)
SELECT cell_id, to_timestamp(e // 1000000) AS window_end, a AS activity, h * 60000000.0 / len AS baseline
FROM past WHERE len > 0 AND CAST(a AS HUGEINT) * len > 2 * CAST(h AS HUGEINT) * 60000000"""

STREAM_IMPOSSIBLE_TRAVEL_ALERTS_SQL = f"""WITH {COUNTED_CTE},
steps AS (SELECT user_id, post_id AS to_post, lat, lon, us, lag(post_id) OVER o AS from_post, lag(lat) OVER o AS lat0,
          lag(lon) OVER o AS lon0, lag(us) OVER o AS us0 FROM counted WINDOW o AS (PARTITION BY user_id ORDER BY us, post_id)),
jumps AS (SELECT user_id, from_post, to_post, {sql_distance_km('lat0', 'lon0', 'lat', 'lon')} AS distance_km,
          (us - us0) / 1e6 AS seconds FROM steps WHERE from_post IS NOT NULL)
SELECT * FROM jumps WHERE distance_km > 50 AND distance_km * 3600 > 1000 * seconds"""

# Each post with the time of its delete notice, if one came within a day.
STREAM_DELETE_LATENCY_SQL = """WITH posts AS (SELECT post_id, any_value(received_at) AS received_at FROM geo_posts GROUP BY post_id),
notices AS (SELECT post_id, any_value(deleted_at) AS deleted_at FROM post_deletes GROUP BY post_id)
SELECT p.post_id, p.received_at, d.deleted_at, (epoch_us(d.deleted_at) - epoch_us(p.received_at)) / 1e6 AS stood_s
FROM posts p LEFT JOIN notices d ON d.post_id = p.post_id AND abs(epoch_us(d.deleted_at) - epoch_us(p.received_at)) <= 86400000000"""

# Each author's posts, received within ten minutes, in sessions with over five minutes between them.
STREAM_AUTHOR_SESSIONS_SQL = f"""WITH posts AS (
  SELECT post_id, any_value(user_id) AS user_id, any_value(created_at) AS created_at, any_value(geo.lat) AS lat, any_value(geo.lon) AS lon
  FROM geo_posts WHERE epoch_us(received_at) - epoch_us(created_at) BETWEEN 0 AND 600000000 GROUP BY post_id),
celled AS (SELECT *, CASE WHEN {sql_valid('lat', 'lon')} THEN {sql_cell_id('lat', 'lon')} END AS cell_id FROM posts),
marked AS (SELECT *, coalesce(epoch_us(created_at) - lag(epoch_us(created_at)) OVER o > 300000000, true) AS starts
           FROM celled WINDOW o AS (PARTITION BY user_id ORDER BY created_at, post_id)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY created_at, post_id) AS session FROM marked)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS posts, count(DISTINCT cell_id) AS cells
FROM numbered GROUP BY user_id, session"""
