"""Word boundaries and hashes of whole batches of texts, computed with numpy.

The operators that look at every word read a column of texts as one byte array
(the layout Arrow already uses), so that the cost per word is a few array
operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Texts are handled in slices of about this many bytes; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

#: Documents that a Python worker takes at once.
BATCH_ROWS = 2_000

#: Bytes between words: space and the control characters tab to carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


class Words(NamedTuple):
    """Words of a batch: byte ``starts`` and ``ends``; text i has words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python ``BATCH_ROWS`` at a time, unless the session has its own number.

    Spark's default suits short rows. With whole documents it takes tens of megabytes a
    batch, several times over, in each task's Python worker and beside the executor's heap.
    """
    key, default = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"
    if spark.conf.get(key) == default:
        spark.conf.set(key, str(BATCH_ROWS))


def cuts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Row ranges that hold about ``size`` bytes of ``texts`` each."""
    _, bounds = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + size, "right")) - 1)
        yield slice(begin, end)
        begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins and ends; a null is an empty text."""
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = BLANK) -> Words:
    """Maximal runs of bytes that are not ``between`` words; no word crosses from one text to the next."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = -(-n // (1 << 18)) << 18
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


class RunHashes:
    """Hashes of runs of a sequence: equal runs get equal values wherever they stand."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers, self._back = _powers_to(n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers[:n], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit value for each word, the same for equal words anywhere."""
    return RunHashes(_BYTE_VALUES[words.data]).of(words.starts, words.ends)
