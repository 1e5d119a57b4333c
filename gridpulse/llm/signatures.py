"""Fingerprints of texts that tell how alike two texts are.

Every run of ``SHINGLE_WORDS`` words is hashed once. The first bits of the hash choose one of
``BINS`` bins and the bin keeps the smallest hash that falls into it. A bin that got none copies
a filled one, the first in an order of its own that is the same for all texts, so texts that share
a share of their runs agree in about that share of the bins (one-permutation MinHash with optimal
densification). Only the last ``BITS`` bits of each bin are stored. Unlike values agree in those by chance
too, which ``likeness`` takes off again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.llm.texts import RunHashes, cuts, find_words, hash_words, mix, text_bytes

SHINGLE_WORDS = 5
BINS = 256
BITS = 4

_EMPTY = np.uint64(2**64 - 1)
#: Row i ranks the bins in the order in which bin i looks for a filled one, itself first.
_RANKS = np.empty((BINS, BINS), np.uint8)
for _i, _order in enumerate(np.random.default_rng(5).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)):
    _RANKS[_i, [_i, *_order[_order != _i]]] = np.arange(BINS)
_SALTS = mix(np.arange(1, BINS + 1, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words, and the index of its text. A text of fewer words is one run."""
    data, bounds = text_bytes(texts)
    words = find_words(_LOWER[data], bounds)
    runs = np.maximum(words.counts - size + 1, 1)
    text = np.repeat(np.arange(len(runs)), runs)
    starts = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    return RunHashes(hash_words(words)).of(starts, np.minimum(starts + size, words.first[text + 1])), text


def _signatures(texts: pa.Array, size: int) -> list[str]:
    hashes, text = _shingle_hashes(texts, size)
    bins = np.full(len(texts) * BINS, _EMPTY)
    np.minimum.at(bins, text * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes)
    bins = bins.reshape(-1, BINS)
    for row in bins:
        filled = np.flatnonzero(row != _EMPTY)
        if len(filled) < BINS:
            row[:] = row[filled[_RANKS[:, filled].argmin(axis=1)]]
    # A copied value gets other bits in each bin, so that texts of few runs do not agree by chance in all bins at once.
    low = (mix(bins ^ _SALTS) & np.uint64(2**BITS - 1)).astype(np.uint8)
    packed = low[:, ::2] << BITS | low[:, 1::2]
    return [row.tobytes().hex() for row in packed]


def signature(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text in hexadecimal digits, one for each bin.

    Words stand between ASCII blanks, and A-Z count as a-z. Equal texts have equal fingerprints. A null counts
    as an empty text; all texts without a word have the same fingerprint.
    """

    @F.arrow_udf("string")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([s for part in cuts(texts) for s in _signatures(texts[part], shingle_words)], pa.string())

    return column(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word runs that two texts have in common (0 to 1), from their fingerprints; null if one is null.

    The standard error is at most ``0.5 / sqrt(BINS)`` and a little for the bits that are not stored, about 0.03.
    """

    @F.arrow_udf("double")
    def column(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        chance = 2.0**-BITS
        for one, other in pairs:
            known = np.flatnonzero(one.is_valid().to_numpy(False) & other.is_valid().to_numpy(False))
            digits = [text_bytes(side.take(pa.array(known)))[0].reshape(-1, BINS) for side in (one, other)]
            agree = (digits[0] == digits[1]).mean(axis=1)
            found = np.full(len(one), np.nan)
            found[known] = np.clip((agree - chance) / (1 - chance), 0, 1)
            yield pa.array(found, from_pandas=True)

    return column(a, b)
