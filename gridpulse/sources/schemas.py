"""Declared schemas of the tables the engine reads. Nothing is inferred."""

from pyspark.sql import types as T

GEO = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

# Raw post feed, one row per delivery (redeliveries are exact copies).
GEO_POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("geo", GEO),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

# Feed that sends the position as "lat,lon" text.
GEO_LINES = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("location", T.StringType()),
    ]
)

# Snapshot update log: one row per changed cell per micro-batch.
CELL_WRITES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("cell_id", T.IntegerType()),
        T.StructField("center_lat", T.DoubleType()),
        T.StructField("center_lon", T.DoubleType()),
        T.StructField("activity", T.LongType()),
        T.StructField("batch_time", T.TimestampType()),
    ]
)

# Raw JSON messages off a message bus.
FEED_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Map clients' requests for the current map.
MAP_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ]
)

# Named bounding boxes; west > east crosses the antimeridian.
WATCH_BOXES = T.StructType(
    [
        T.StructField("box_id", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("west", T.DoubleType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("north", T.DoubleType()),
    ]
)

# Words left out of word counts.
STOP_WORDS = T.StructType([T.StructField("word", T.StringType()), T.StructField("lang", T.StringType())])

# Place tag and profile location that came with a post.
POST_PLACES = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("profile_location", T.StringType()),
    ]
)

# Named places and their bounding boxes; west > east crosses the antimeridian.
PLACES = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("west", T.DoubleType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("north", T.DoubleType()),
    ]
)

# Notices that a post was deleted; one may come before its post.
POST_DELETES = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("deleted_at", T.TimestampType())])

# Clean posts table written by the ingest jobs.
POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]
)

# Event-time heartbeats that advance a stream's clock without carrying posts.
TICKS = T.StructType([T.StructField("ts", T.TimestampType())])

TABLE_SCHEMAS = {
    "geo_posts": GEO_POSTS,
    "geo_lines": GEO_LINES,
    "cell_writes": CELL_WRITES,
    "feed_messages": FEED_MESSAGES,
    "map_polls": MAP_POLLS,
    "watch_boxes": WATCH_BOXES,
    "stop_words": STOP_WORDS,
    "post_places": POST_PLACES,
    "places": PLACES,
    "post_deletes": POST_DELETES,
}
