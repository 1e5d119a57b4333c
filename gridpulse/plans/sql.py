"""Building blocks of the reference SQL (DuckDB dialect) that state what jobs return.

The SQL runs over the engine's tables registered as views under their names
(``geo_posts``, ``cell_writes``, ...). It is written independently of the
DataFrame code and used by the tests as an oracle.
"""


def sql_cell_col(lon: str, s: int = 5) -> str:
    c = 360 // s
    return (
        f"least(greatest(CASE WHEN {lon} < 0 THEN {c // 2 - 1} + ceil({lon} / {s}.0) "
        f"ELSE {c // 2} + floor({lon} / {s}.0) END, 0), {c - 1})"
    )


def sql_cell_row(lat: str, s: int = 5) -> str:
    r = 180 // s
    return (
        f"least(greatest(CASE WHEN {lat} < 0 THEN {r // 2} - ceil({lat} / {s}.0) "
        f"ELSE {r // 2 - 1} - floor({lat} / {s}.0) END, 0), {r - 1})"
    )


def sql_valid(lat: str, lon: str) -> str:
    return (
        f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
        f"AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"
    )


def sql_cell_id(lat: str, lon: str, s: int = 5) -> str:
    return (
        f"CASE WHEN {sql_valid(lat, lon)} THEN CAST({sql_cell_row(lat, s)} * {360 // s} + "
        f"{sql_cell_col(lon, s)} AS INTEGER) END"
    )


def sql_center_lat(cid: str, s: int = 5) -> str:
    return f"CASE WHEN {cid} BETWEEN 0 AND {(360 // s) * (180 // s) - 1} THEN 90.0 - (floor({cid} / {360 // s}) + 0.5) * {s} END"


def sql_center_lon(cid: str, s: int = 5) -> str:
    return f"CASE WHEN {cid} BETWEEN 0 AND {(360 // s) * (180 // s) - 1} THEN -180.0 + (({cid} % {360 // s}) + 0.5) * {s} END"


def sql_mercator_x(lon: str, width: str = "960") -> str:
    return f"(({width}) / 2.0 + (961 / (2 * pi())) * radians({lon}))"


def sql_mercator_y(lat: str, height: str = "500") -> str:
    return f"CASE WHEN abs({lat}) <> 90 THEN ({height}) / 2.0 - (961 / (2 * pi())) * ln(tan(pi() / 4 + radians({lat}) / 2)) END"


def sql_distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    cos = lambda lat: f"CASE WHEN abs({lat}) = 90 THEN 0 ELSE cos(radians({lat})) END"
    apart = f"least(abs({lon1} - {lon2}), 360 - abs({lon1} - {lon2}))"
    return (
        f"(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(abs({lat1} - {lat2})) / 2), 2) "
        f"+ ({cos(lat1)}) * ({cos(lat2)}) * pow(sin(radians({apart}) / 2), 2)))))"
    )


# Accepted posts: valid position, one row per post_id (copies are identical).
ACCEPTED_CTE = f"""accepted AS (
  SELECT post_id, any_value(created_at) AS created_at, any_value(received_at) AS received_at,
         any_value(user_id) AS user_id, any_value(geo.lat) AS lat, any_value(geo.lon) AS lon,
         any_value(text) AS text, any_value(lang) AS lang
  FROM geo_posts
  WHERE {sql_valid('geo.lat', 'geo.lon')}
  GROUP BY post_id
)"""

# Accepted posts with their 5 degree cell and creation time in epoch microseconds.
CELLED_CTE = f"""{ACCEPTED_CTE},
celled AS (
  SELECT *, {sql_cell_id('lat', 'lon')} AS cell_id, epoch_us(created_at) AS us FROM accepted
)"""

# The latest snapshot row of every cell in the update log.
LATEST_CTE = """latest AS (
  SELECT cell_id, arg_max(batch_id, batch_id) AS batch_id, arg_max(center_lat, batch_id) AS center_lat,
         arg_max(center_lon, batch_id) AS center_lon, arg_max(activity, batch_id) AS activity,
         arg_max(batch_time, batch_id) AS batch_time
  FROM cell_writes GROUP BY cell_id
)"""

# The feed's "now": the first 3 s tick after the latest post received within 10 minutes.
FEED_NOW_US = """(SELECT max(epoch_us(created_at)) - (max(epoch_us(created_at)) % 3000000) + 3000000
   FROM geo_posts
   WHERE epoch_us(received_at) - epoch_us(created_at) BETWEEN 0 AND 600000000)"""

# Accepted posts a live stream counts: received no earlier than created and at most 10 minutes later.
COUNTED_CTE = f"""{CELLED_CTE},
counted AS (
  SELECT * FROM celled WHERE epoch_us(received_at) - us BETWEEN 0 AND 600000000
)"""
