"""Event-time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-aligned slot (since the Unix epoch) holding ``ts``."""
    step = seconds * MICROS
    us = epoch_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def next_multiple_after(ts: Column, seconds: int) -> Column:
    """First multiple of ``seconds`` since the epoch strictly after ``ts``."""
    step = seconds * MICROS
    us = epoch_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)) + step)


def delay_seconds(created: Column, received: Column) -> Column:
    """``received - created`` in seconds, with microsecond precision."""
    return ((epoch_micros(received) - epoch_micros(created)) / MICROS).cast("double")


def plus_seconds(ts: Column, seconds) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return F.timestamp_micros(epoch_micros(ts) + s * MICROS)
