"""The raw JSON message feed: post messages, notices and malformed payloads.

A post message is a JSON object whose ``id`` is a JSON integer and whose
``created_at`` is a UTC string ``yyyy-MM-ddTHH:mm:ss.SSSZ``. Delete and limit
notices are kept apart from errors; every other payload is malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.functions.grid import is_valid_point

# Declared schema of a post message; unknown fields are ignored. Numbers given
# as JSON strings do not fit a numeric field and parse to NULL.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField(
            "user",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("verified", T.BooleanType())]),
        ),
        T.StructField("geo", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("delete", T.StringType()),
        T.StructField("limit", T.StringType()),
    ]
)

# The only accepted creation-time spelling, e.g. 2026-03-02T14:00:05.123Z.
CREATED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse every payload; adds ``msg`` (the parsed struct), ``ts`` and ``reason``.

    ``reason`` is NULL for a post message, else one of ``delete``, ``limit``,
    ``empty``, ``malformed`` (not a complete JSON object), ``bad_id`` or
    ``bad_created_at``.
    """
    msg = F.from_json(F.col("payload"), MESSAGE_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = messages.withColumn("msg", msg)
    created = F.col("msg.created_at")
    ts = F.when(created.rlike(CREATED_AT_PATTERN), F.try_to_timestamp(created, F.lit(CREATED_AT_FORMAT)))
    keys = F.json_object_keys(F.col("payload"))
    # Parsers stop at the closing brace; within brackets, text after it is an error or a second element.
    whole = F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1
    is_object = F.coalesce(whole & keys.isNotNull() & F.col("msg").isNotNull(), F.lit(False))
    reason = (
        F.when(is_object & F.col("msg.id").isNotNull() & ts.isNotNull(), F.lit(None))
        .when(F.col("payload").isNull() | (F.trim(F.col("payload")) == ""), F.lit("empty"))
        .when(~is_object, F.lit("malformed"))
        .when(F.array_contains(keys, "delete"), F.lit("delete"))
        .when(F.array_contains(keys, "limit"), F.lit("limit"))
        .when(F.col("msg.id").isNull(), F.lit("bad_id"))
        .when(ts.isNull(), F.lit("bad_created_at"))
    )
    return parsed.withColumns({"ts": ts, "reason": reason})


def message_posts(parsed: DataFrame) -> DataFrame:
    """Clean posts of the parsed post messages, one per id (smallest offset wins).

    Positions are kept only when both are JSON numbers on the globe.
    """
    good = parsed.where(F.col("reason").isNull())
    lat, lon = F.col("msg.geo.lat"), F.col("msg.geo.lon")
    ok = is_valid_point(lat, lon)
    row = F.struct(
        F.col("ts").alias("ts"),
        F.col("msg.user.id").alias("user_id"),
        F.when(ok, lat).alias("lat"),
        F.when(ok, lon).alias("lon"),
        F.col("msg.text").alias("text"),
        F.col("msg.lang").alias("lang"),
    )
    first = good.groupBy(F.col("msg.id").alias("post_id")).agg(F.min_by(row, F.col("msg_offset")).alias("r"))
    return first.select("post_id", "r.ts", "r.user_id", "r.lat", "r.lon", "r.text", "r.lang")


def message_rejects(parsed: DataFrame) -> DataFrame:
    """Messages that are not posts: ``msg_offset, arrived_at, reason, payload``."""
    return parsed.where(F.col("reason").isNotNull()).select("msg_offset", "arrived_at", "reason", "payload")
