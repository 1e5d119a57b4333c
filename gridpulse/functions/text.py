"""Column builders for text: coordinate parsing and word extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number with optional sign, fraction and exponent, padded by white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A word is a maximal run of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"
# The feed's text for a post without a position.
NO_LOCATION = "(no location)"


def _number(part: Column) -> Column:
    value = F.trim(part).try_cast("double")
    ok = part.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) != float("inf"))
    return F.when(ok, value)


def parse_lat_lon(location: Column) -> tuple[Column, Column]:
    """(lat, lon) of ``"lat,lon"`` text; both NULL unless both halves are numbers.

    The text must split at commas into exactly two parts, each a finite decimal
    number. The no-location sentinel, NaN, Infinity, other separators and
    decimal commas all give NULL. Range is not checked.
    """
    parts = F.split(location, ",", -1)
    lat = _number(F.get(parts, 0))
    lon = _number(F.get(parts, 1))
    ok = (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


def is_no_location(location: Column) -> Column:
    """True for the feed's no-location sentinel, in any case and padding."""
    return F.lower(F.trim(location)) == NO_LOCATION


def words(text: Column) -> Column:
    """Array of the lower-cased words of a text (empty for NULL text)."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)
    return F.transform(found, lambda w: F.lower(w))
