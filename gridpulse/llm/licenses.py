"""License notices in texts: exact phrases by word, and short notices with a few typing errors.

A notice with at most ``k`` errors, cut into ``k + 1`` seeds, has at least one seed
unharmed. Seeds are looked up exactly, which is fast, and only around a seed does the regex
library match the whole notice with up to ``k`` insertions, deletions or substitutions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.texts import cuts, find_words, small_batches, text_bytes

#: Phrases that name a license outright, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wording of common notices, in lower case, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "licensed under the apache license, version 2.0": "apache",
    "licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by": "creative-commons",
    "creative commons attribution": "creative-commons",
    "all rights reserved": "all-rights-reserved",
}
#: One error is allowed for this many characters of a notice.
CHARACTERS_PER_ERROR = 15

_LETTERS = rb"0-9a-z\x80-\xff"
_LOWER = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

RESULT = (
    T.StructType()
    .add("n_words", "long")
    .add("phrases", T.ArrayType(T.StructType().add("label", "string").add("word", "long")))
    .add("notices", T.ArrayType(
        T.StructType().add("label", "string").add("begin", "long").add("end", "long").add("errors", "integer").add("score", "double")
    ))
)


@lru_cache(maxsize=4)
def _phrases(phrases: tuple[tuple[str, str], ...]) -> list[tuple[bytes, re.Pattern, str]]:
    """For each phrase its last word, a pattern of its words with anything but letters between, and its label."""
    found = []
    for phrase, label in phrases:
        words = [re.escape(w.encode()) for w in phrase.split()]
        pattern = b"(?<![%s])%s(?![%s])" % (_LETTERS, (b"[^%s]+" % _LETTERS).join(words), _LETTERS)
        found.append((phrase.split()[-1].encode(), re.compile(pattern), label))
    return found


@lru_cache(maxsize=4)
def _notices(notices: tuple[tuple[str, str], ...]) -> list[tuple[list[tuple[bytes, int]], int, int, regex.Pattern, str]]:
    """For each notice its seeds with their places, its length, allowed errors, pattern and label."""
    found = []
    for text, label in notices:
        raw = text.encode()
        errors = max(1, len(raw) // CHARACTERS_PER_ERROR)
        edges = [len(raw) * i // (errors + 1) for i in range(errors + 2)]
        seeds = [(raw[a:b], a) for a, b in zip(edges, edges[1:])]
        pattern = regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(raw, literal_spaces=True), errors))
        found.append((seeds, len(raw), errors, pattern, label))
    return found


def find_notices(text: bytes, notices: dict[str, str] = NOTICES) -> list[dict]:
    """Notices in a lower-case text: label, byte span, number of errors, and score 1 - errors / length."""
    found = {}
    for seeds, length, allowed, pattern, label in _notices(tuple(notices.items())):
        tried = set()
        for seed, place in seeds:
            at = text.find(seed)
            while at >= 0:
                around = max(0, at - place - allowed)
                if around not in tried:
                    tried.add(around)
                    match = pattern.search(text, around, at - place + length + allowed)
                    if match:
                        errors = sum(match.fuzzy_counts)
                        best = found.get((label, match.start()))
                        if best is None or errors < best["errors"]:
                            found[label, match.start()] = dict(
                                label=label, begin=match.start(), end=match.end(), errors=errors, score=1 - errors / length
                            )
                at = text.find(seed, at + 1)
    kept = []
    for one in sorted(found.values(), key=lambda n: (n["label"], n["errors"], n["begin"])):
        if not any(k["label"] == one["label"] and k["begin"] < one["end"] and one["begin"] < k["end"] for k in kept):
            kept.append(one)
    return sorted(kept, key=lambda n: (n["begin"], n["label"]))


def scan_licenses(
    docs: DataFrame, column: str = "license", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """``docs`` with a struct ``n_words, phrases, notices`` on each whole text.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII; A-Z count
    as a-z. ``phrases`` lists label and first word (from 0) of every place where the words of
    a phrase follow each other. ``notices`` lists label, byte span, errors and score of
    every notice. A null text is an empty one. ``column`` takes the place of a column of
    that name.
    """

    small_batches(docs.sparkSession)
    @F.arrow_udf(RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for part in cuts(texts):
                data, bounds = text_bytes(texts[part.start : part.stop])
                words = find_words(data, bounds, _BETWEEN)
                low = data.tobytes().translate(_LOWER)
                for i, n in enumerate(words.counts.tolist()):
                    text = low[bounds[i] : bounds[i + 1]]
                    places = [
                        dict(label=label, word=int(np.searchsorted(words.starts, bounds[i] + m.start()) - words.first[i]))
                        for last, pattern, label in _phrases(tuple(phrases.items()))
                        if last in text
                        for m in pattern.finditer(text)
                    ]
                    rows.append(dict(n_words=n, phrases=places, notices=find_notices(text, notices)))
            yield pa.array(rows, pa.struct([
                ("n_words", pa.int64()),
                ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                ("notices", pa.list_(pa.struct([("label", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("errors", pa.int32()), ("score", pa.float64())]))),
            ]))

    return docs.withColumn(column, scan("text"))
