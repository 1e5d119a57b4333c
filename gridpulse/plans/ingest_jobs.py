"""Named ingest jobs: raw feeds in, clean posts tables (and rejects) out.

Each job reads its feed with a declared schema, writes the clean posts table
and the set-aside rows under ``out_dir`` (default: a fresh run folder) and
returns the posts table as read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.sources import lines as line_ops
from gridpulse.sources import messages as msg_ops
from gridpulse.sources.posts import has_position, valid_position
from gridpulse.sources.tables import read_table
from gridpulse.workspace import new_run_dir


def clean_posts(raw: DataFrame) -> DataFrame:
    """Raw posts as the posts table: one row per post_id, position flattened and validated."""
    return flat_posts(raw.dropDuplicates(["post_id"]))


def flat_posts(raw: DataFrame) -> DataFrame:
    """Each row of the raw feed with the columns of the posts table; an unusable position becomes null."""
    ok = has_position() & valid_position()
    return raw.select(
        "post_id",
        F.col("created_at").alias("ts"),
        F.when(ok, F.col("geo.lat")).alias("lat"),
        F.when(ok, F.col("geo.lon")).alias("lon"),
        "text",
    )


def ingest_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw post files -> clean posts table."""
    out = out_dir or new_run_dir(spark, "posts")
    clean_posts(read_table(spark, tables_dir, "geo_posts")).write.mode("errorifexists").parquet(f"{out}/posts")
    return spark.read.parquet(f"{out}/posts")


INGEST_POSTS_SQL = """SELECT post_id, any_value(created_at) AS ts,
  any_value(CASE WHEN geo.lat IS NOT NULL AND geo.lon IS NOT NULL AND NOT isnan(geo.lat) AND NOT isnan(geo.lon)
    AND geo.lat BETWEEN -90 AND 90 AND geo.lon BETWEEN -180 AND 180 THEN geo.lat END) AS lat,
  any_value(CASE WHEN geo.lat IS NOT NULL AND geo.lon IS NOT NULL AND NOT isnan(geo.lat) AND NOT isnan(geo.lon)
    AND geo.lat BETWEEN -90 AND 90 AND geo.lon BETWEEN -180 AND 180 THEN geo.lon END) AS lon,
  any_value(text) AS text
FROM geo_posts GROUP BY post_id"""

# The same without posts that a delete notice names.
PURGE_DELETED_POSTS_SQL = f"SELECT * FROM ({INGEST_POSTS_SQL}) WHERE post_id NOT IN (SELECT post_id FROM post_deletes)"


def parse_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text-feed line with its location parsed into ``lat, lon``."""
    return line_ops.parse_coordinates(read_table(spark, tables_dir, "geo_lines")).select(
        "post_id", "location", "lat", "lon"
    )


_NUM = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_PARTS_SQL = f"""parts AS (
  SELECT *, string_split(location, ',') AS p FROM geo_lines
),
parsed AS (
  SELECT *,
    len(p) = 2 AND regexp_matches(p[1], '{_NUM}') AND regexp_matches(p[2], '{_NUM}')
      AND isfinite(TRY_CAST(trim(p[1]) AS DOUBLE)) AND isfinite(TRY_CAST(trim(p[2]) AS DOUBLE)) AS ok
  FROM parts
)"""

PARSE_COORDINATES_SQL = f"""WITH {_PARTS_SQL}
SELECT post_id, location,
  CASE WHEN ok THEN CAST(trim(p[1]) AS DOUBLE) END AS lat,
  CASE WHEN ok THEN CAST(trim(p[2]) AS DOUBLE) END AS lon
FROM parsed"""


def ingest_location_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text feed -> posts table, with unparseable lines written to ``rejects``."""
    out = out_dir or new_run_dir(spark, "location_text")
    posts, rejects = line_ops.ingest_location_text(read_table(spark, tables_dir, "geo_lines"))
    posts.write.mode("errorifexists").parquet(f"{out}/posts")
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/posts")


INGEST_LOCATION_TEXT_SQL = f"""WITH {_PARTS_SQL},
v AS (SELECT post_id, received_at,
  CASE WHEN ok THEN CAST(trim(p[1]) AS DOUBLE) END AS lat, CASE WHEN ok THEN CAST(trim(p[2]) AS DOUBLE) END AS lon
  FROM parsed)
SELECT post_id, any_value(received_at) AS ts,
  any_value(CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lat END) AS lat,
  any_value(CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lon END) AS lon,
  CAST(NULL AS VARCHAR) AS text
FROM v GROUP BY post_id"""


def ingest_post_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """JSON message feed -> posts table; notices and bad messages go to ``quarantine``."""
    out = out_dir or new_run_dir(spark, "post_messages")
    # Both outputs come from one parse of every payload.
    parsed = msg_ops.parse_messages(read_table(spark, tables_dir, "feed_messages")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        msg_ops.message_posts(parsed).write.mode("errorifexists").parquet(f"{out}/posts")
        msg_ops.message_rejects(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/posts")


# Post messages: valid JSON objects with an integer id and a strict UTC creation
# time, notices excluded; the copy with the smallest offset per id.
INGEST_POST_MESSAGES_SQL = r"""WITH m AS (
  SELECT msg_offset, payload FROM feed_messages
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
posts AS (
  SELECT msg_offset, payload,
    json_extract(payload, '$.id') AS id_json,
    json_extract_string(payload, '$.created_at') AS created
  FROM m
  WHERE json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract(payload, '$.id') AS BIGINT) IS NOT NULL
    AND json_type(payload, '$.delete') IS NULL AND json_type(payload, '$.limit') IS NULL
    AND json_type(payload, '$.created_at') = 'VARCHAR'
    AND regexp_matches(json_extract_string(payload, '$.created_at'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$')
    AND TRY_CAST(strptime(json_extract_string(payload, '$.created_at'), '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) IS NOT NULL
),
firsts AS (
  SELECT CAST(id_json AS BIGINT) AS post_id, arg_min(payload, msg_offset) AS payload FROM posts GROUP BY 1
),
vals AS (
  SELECT post_id,
    strptime(json_extract_string(payload, '$.created_at'), '%Y-%m-%dT%H:%M:%S.%gZ') AS ts,
    CASE WHEN json_type(payload, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.user.id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(payload, '$.geo.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(payload, '$.geo.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN CAST(json_extract(payload, '$.geo.lat') AS DOUBLE) END AS lat0,
    CASE WHEN json_type(payload, '$.geo.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(payload, '$.geo.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN CAST(json_extract(payload, '$.geo.lon') AS DOUBLE) END AS lon0,
    json_extract_string(payload, '$.text') AS text,
    json_extract_string(payload, '$.lang') AS lang
  FROM firsts
)
SELECT post_id, CAST(ts AS TIMESTAMPTZ) AS ts, user_id,
  CASE WHEN lat0 BETWEEN -90 AND 90 AND lon0 BETWEEN -180 AND 180 THEN lat0 END AS lat,
  CASE WHEN lat0 BETWEEN -90 AND 90 AND lon0 BETWEEN -180 AND 180 THEN lon0 END AS lon,
  text, lang
FROM vals"""
