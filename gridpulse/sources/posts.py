"""The post feed: positions, validation, de-duplication and quarantine.

An *accepted* post has a position on the globe (both coordinates present, not
NaN, latitude in [-90, 90], longitude in [-180, 180]); a redelivered copy of a
post (same post_id) counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import LATE_LIMIT_SECONDS
from gridpulse.functions.grid import is_valid_point
from gridpulse.functions.time import epoch_micros

POST_COLUMNS = ["post_id", "created_at", "received_at", "user_id", "geo", "text", "lang"]


def extract_coordinates(raw: DataFrame) -> DataFrame:
    """``post_id, lat, lon`` from the exact position only (no place or profile fallback)."""
    return raw.select("post_id", F.col("geo.lat").alias("lat"), F.col("geo.lon").alias("lon"))


def has_position() -> Column:
    return F.col("geo").isNotNull() & F.col("geo.lat").isNotNull() & F.col("geo.lon").isNotNull()


def drop_unlocated(raw: DataFrame) -> DataFrame:
    """Rows whose geo, geo.lat and geo.lon are all present; copies and odd values kept."""
    return raw.where(has_position())


def valid_position() -> Column:
    return is_valid_point(F.col("geo.lat"), F.col("geo.lon"))


def within_late_limit(late_limit_seconds: int = LATE_LIMIT_SECONDS) -> Column:
    """True when the post arrived no earlier than created and at most the limit later."""
    lag = epoch_micros(F.col("received_at")) - epoch_micros(F.col("created_at"))
    return lag.between(0, int(late_limit_seconds) * 1_000_000)


def located_posts(raw: DataFrame) -> DataFrame:
    """Valid-position rows flattened to ``lat, lon`` (copies still present)."""
    return raw.where(valid_position()).select(
        "post_id",
        "created_at",
        "received_at",
        "user_id",
        F.col("geo.lat").alias("lat"),
        F.col("geo.lon").alias("lon"),
        "text",
        "lang",
    )


# Columns that identify a copy of a post. Copies are identical rows, so keying
# the de-duplication on all of them equals keying it on post_id alone, and
# filters on time or position stay pushable below it, down to the Parquet scan.
COPY_KEY = ["post_id", "created_at", "received_at", "user_id", "lat", "lon"]


def accepted_posts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per accepted post: valid position, redelivered copies dropped.

    ``columns`` narrows the result to ``post_id`` plus the columns a job needs,
    so the de-duplication shuffle carries nothing else. The de-duplication is
    a hash aggregate with map-side combining (copies of a hot post collapse in
    each task before the shuffle); its key is ``post_id`` plus the requested
    identity columns, so filters on them still reach the scan.
    """
    located = located_posts(raw)
    if columns is None:
        return located.dropDuplicates(COPY_KEY)
    wanted = [c for c in columns if c != "post_id"]
    keys = ["post_id"] + [c for c in wanted if c in COPY_KEY]
    return located.select("post_id", *wanted).dropDuplicates(keys)


def accepted_posts_stream(raw_stream: DataFrame) -> DataFrame:
    """Valid-position rows of a post stream (de-duplication is up to the stream job)."""
    return located_posts(raw_stream)


# Reasons a raw row is set aside, in the order they are tested.
REJECT_REASONS = ("no_location", "not_a_number", "out_of_range", "clock_skew", "duplicate")


def reject_reason() -> Column:
    """First reason a row is not counted, ignoring duplication; NULL when valid."""
    lat, lon = F.col("geo.lat"), F.col("geo.lon")
    return (
        F.when(~has_position(), F.lit("no_location"))
        .when(F.isnan(lat) | F.isnan(lon), F.lit("not_a_number"))
        .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range"))
        .when(F.col("created_at") > F.col("received_at"), F.lit("clock_skew"))
    )


# Most duplicate rows one task expands for a single post; a post redelivered
# more often is split into chunks of this size spread over tasks.
DUPLICATE_CHUNK = 100_000


def duplicate_rows(extra: DataFrame, chunk: int = DUPLICATE_CHUNK) -> DataFrame:
    """``extra`` rows of ``post_id, received_at, reason`` for each post of ``post_id, received_at, extra``."""
    n_chunks = F.ceil(F.col("extra") / F.lit(chunk)).cast("int")
    pieces = extra.select(
        "post_id", "received_at", "extra", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("piece")
    ).select(
        "post_id", "received_at", F.least(F.lit(chunk), F.col("extra") - F.col("piece") * chunk).cast("int").alias("size")
    )
    spread = pieces.repartition(extra.sparkSession.sparkContext.defaultParallelism)
    return spread.select(
        "post_id", "received_at", F.explode(F.array_repeat(F.lit("duplicate"), F.col("size"))).alias("reason")
    )


def quarantine(raw: DataFrame, chunk: int = DUPLICATE_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into (clean posts, rejected rows with one reason each).

    Clean posts are the first copy of each valid post, all columns unchanged.
    Rejects are ``post_id, received_at, reason``: every copy of an invalid post,
    plus the second and later copies of a valid one (``duplicate``). Copies are
    identical, so copies are counted per post (map-side combined) rather than
    ordered, and a post's extra copies are regenerated in chunks of at most
    ``chunk`` rows, spread over tasks, so a heavily redelivered post never
    expands in one task.
    """
    tagged = raw.withColumn("reason", reject_reason())
    invalid = tagged.where(F.col("reason").isNotNull()).select("post_id", "received_at", "reason")
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    copies = valid.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("received_at")
    )
    extra = copies.where(F.col("copies") > 1).select("post_id", "received_at", (F.col("copies") - 1).alias("extra"))
    duplicates = duplicate_rows(extra, chunk)
    clean = valid.dropDuplicates(["post_id"])
    return clean, invalid.unionByName(duplicates)
