"""Repeated passages across a corpus, found by recompression.

A passage is repeated if a window of ``WINDOW`` consecutive words also starts earlier, in
a text with a smaller id or further up in the same one. Recompression makes equal
passages comparable without comparing windows one by one:

1. Every word gets a global name, a 64-bit hash. In each of ``ROUNDS`` rounds the names
   are split into left and right ones by a bit of their own, and each left name followed
   by a right one becomes a new name. Whether two neighbours join depends on them alone,
   so equal passages end up as the same symbols, but for one symbol a round at their rims.
   A run of one repeated name never joins, as a name is on one side only; it is covered by
   equal anchors instead.
2. Among the symbols that begin in the middle of a window, where the rims cannot reach,
   the one with the smallest name is the window's anchor. Neighbouring windows mostly
   share their anchor, so a text has far fewer anchors than words. An anchor is known by
   the run of words around it that all of its windows share.
3. Spark groups equal anchors. A window can only be repeated if its anchor is. If the
   whole stretch under an anchor was seen before, all its windows were.
4. Stretches with a shared anchor that differ further out, the rims of passages, are
   resolved window by window in the same way.

Repeats inside one task are settled there, so that a passage in a third of all texts
sends a few rows from each task into its group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.texts import RunHashes, Words, cuts, find_words, hash_words, mix, small_batches, text_bytes
from gridpulse.workspace import new_run_dir

WINDOW = 20
ROUNDS = 2
#: Words at either end of a window whose symbols may depend on what stands outside: 1 + 2.
RIM = 2**ROUNDS - 1
#: A symbol spans up to four words; one that begins here or later may reach into the rim.
LAST_START = WINDOW - RIM - 2**ROUNDS
#: Positions of a window where its anchor may begin; at least one symbol begins in them.
MIDDLE = LAST_START - RIM + 1

_NONE = np.uint64(2**64 - 1)
_PLACE_BITS = np.uint64(26)


def symbols(names: np.ndarray, first_of_text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Where symbols begin, and their names, after ``rounds`` of joining left and right names."""
    starts = np.arange(len(names))
    border = np.zeros(len(names) + 1, bool)
    border[first_of_text] = True
    for k in range(rounds):
        right = mix(names + np.uint64(k + 1)) >> np.uint64(63) == 1
        joins = np.zeros(len(names), bool)
        joins[:-1] = ~right[:-1] & right[1:] & ~border[starts[1:]]
        keep = np.ones(len(names), bool)
        keep[1:] = ~joins[:-1]
        joined = names.copy()
        at = np.flatnonzero(joins)
        joined[at] = mix(names[at] * np.uint64(3) + mix(names[at + 1]))
        names, starts = joined[keep], starts[keep]
    return starts, names


def _windows(words: Words) -> np.ndarray:
    """Where windows begin: at each word with enough words of the same text from there on."""
    left = words.first[1:][words.text] - np.arange(len(words.starts))
    return np.flatnonzero(left >= WINDOW)


def _settle(ids: np.ndarray, at: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """True for each place that has an equal one before it (smaller id, or same id and smaller ``at``) in the batch."""
    order = np.lexsort((at, ids, *keys))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[order][1:] != k[order][:-1]
    least = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    repeated = np.zeros(len(order), bool)
    repeated[order] = (ids[least] != ids[order]) | (at[least] != at[order])
    return repeated


def _anchors(words: Words, ids: np.ndarray) -> list[np.ndarray]:
    """Stretches of windows with one anchor: key, whole stretch, text id, first window, windows, settled."""
    names = hash_words(words)
    starts, high = symbols(names, words.first)
    place = np.arange(len(names), dtype=np.uint64)
    order = np.full(len(names) + WINDOW, _NONE)
    order[starts] = (mix(high) >> _PLACE_BITS << _PLACE_BITS) | place[starts]
    least, span = order, 1
    while span < MIDDLE:  # smallest of the next `span` positions
        step = min(span, MIDDLE - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    windows = _windows(words)
    if not len(windows):
        return [np.zeros(0, t) for t in ("i8", "i8", "i8", "i8", "i8", "?")]
    text = words.text[windows]
    anchor = (least[windows + RIM] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    begin = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    end = np.r_[begin[1:], len(windows)] - 1
    anchor, text, first, last = anchor[begin], text[begin], windows[begin], windows[end]
    runs = RunHashes(names)
    key = runs.of(anchor - RIM, anchor - LAST_START + WINDOW).view(np.int64)
    whole = runs.of(first, last + WINDOW).view(np.int64)
    at, doc = first - words.first[text], ids[text]
    settled = _settle(doc, at, whole, key)
    spread = mix(first.astype(np.uint64) + doc.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
    return [np.where(settled, spread, key), whole, doc, at, last - first + 1, settled]


def _identified(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """Slices of ``doc_id, text, ...`` rows with their words and ids."""
    for batch in batches:
        batch = batch.filter(batch.column("doc_id").is_valid())
        for part in cuts(batch.column("text")):
            rows = batch.slice(part.start, part.stop - part.start)
            yield rows, find_words(*text_bytes(rows.column("text"))), rows.column("doc_id").to_numpy(False)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words, ids in _identified(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in _anchors(words, ids)], ["key", "whole", "doc_id", "at", "windows", "settled"]
        )


def _spans(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first window and number of windows of each entry of a list column of (at, windows)."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(False)
    flat = lists.flatten()
    return np.repeat(np.arange(len(lists)), sizes), *(flat.field(k).to_numpy(False) for k in (0, 1))


def _expand(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers ``begin[i]`` up to ``begin[i] + count[i]``, one range after the other."""
    return np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, words, ids in _identified(batches):
        row, at, count = _spans(rows.column("spans"))
        begin = _expand(words.first[row] + at, count)
        doc, at = np.repeat(ids[row], count), _expand(at, count)
        key = RunHashes(hash_words(words)).of(begin, begin + WINDOW).view(np.int64)
        settled = _settle(doc, at, key)
        spread = mix(begin.astype(np.uint64) + doc.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (np.where(settled, spread, key), doc, at, settled)], ["key", "doc_id", "at", "settled"]
        )


def _repeated(places: DataFrame, *key: str) -> DataFrame:
    """``places`` with ``settled`` also true where an equal key has an earlier place."""
    earliest = F.first(F.struct("doc_id", "at")).over(Window.partitionBy(*key).orderBy("doc_id", "at"))
    return places.withColumn("earliest", earliest).withColumn(
        "settled", F.col("settled") | (F.col("earliest") != F.struct("doc_id", "at"))
    )


def _listed(spans: DataFrame) -> DataFrame:
    """One row for each text with all its spans; small beside the text itself."""
    span = F.struct(F.col("at").cast("int"), F.col("windows").cast("int"))
    return spans.groupBy("doc_id").agg(F.collect_list(span).alias("spans")).hint("shuffle_hash")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``doc_id, at, windows``: stretches of windows, counted from word ``at``, that also start earlier.

    ``texts`` has ``doc_id`` and ``text``. Rows without an id have none. Rows with the same
    id count as one place, so they are not repeats of each other.
    """
    group = Window.partitionBy("key")
    stretches = texts.mapInArrow(
        _stretches, "key long, whole long, doc_id long, at long, windows long, settled boolean"
    ).withColumn("mixed", F.min("whole").over(group) != F.max("whole").over(group))
    stretches = _repeated(stretches, "key", "whole").where("settled or mixed")
    path = new_run_dir(texts.sparkSession, "repeated_windows")
    stretches.select("doc_id", "at", "windows", "settled").write.parquet(path)
    stretches = texts.sparkSession.read.parquet(path)
    rims = texts.join(_listed(stretches.where("not settled")), "doc_id", "left")
    singles = _repeated(
        rims.mapInArrow(_single_windows, "key long, doc_id long, at long, settled boolean"), "key"
    ).where("settled")
    return stretches.where("settled").select("doc_id", "at", "windows").union(
        singles.select("doc_id", "at", F.lit(1).cast("long"))
    )


#: A word with the blanks after it.
_SPACED_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def _without(keep_layout: bool):
    """Function of a text and its spans (first window, number of windows) that drops the words these windows cover."""

    def drop(texts: pa.Array, spans: pa.Array) -> pa.Array:
        totals, removed, kept = [], [], []
        for text, own in zip(texts, spans):
            content = text.as_buffer().to_pybytes() if text.is_valid else b""
            words = _SPACED_WORD.findall(content) if keep_layout else content.split()
            total, indent = len(words), content[: len(content) - len(content.lstrip())] if keep_layout else b""
            if own.is_valid:
                edge = np.zeros(total + 1, np.int64)
                at, count = (own.values.field(k).to_numpy(False) for k in (0, 1))
                np.add.at(edge, at, 1)
                np.add.at(edge, at + count + WINDOW - 1, -1)
                words = list(compress(words, (np.cumsum(edge[:-1]) == 0).tolist()))
            totals.append(total)
            removed.append(total - len(words))
            kept.append(indent + b"".join(words) if keep_layout else b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "kept_text"],
        )

    result = T.StructType().add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    # Spark would otherwise run it a second time for a filter on its result.
    return F.arrow_udf(drop, result).asNondeterministic()


def remove_repeats(docs: DataFrame, keep_layout: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: its words outside repeated windows, with one space between.

    With ``keep_layout`` the blanks and line breaks after each of these words, and those that the text
    begins with, stay as they are. Words stand between ASCII blanks and are compared as they are. Windows are judged on
    the whole input, so a passage stays where it comes first. A row without an id keeps
    all its words; a null text has none. The new columns take the place of any of those names.
    """
    small_batches(docs.sparkSession)
    docs = docs.repartition("doc_id")
    spans = _listed(repeated_windows(docs.select(F.col("doc_id").cast("long"), "text"))).withColumnRenamed("spans", "_spans")
    joined = docs.join(spans, "doc_id", "left").withColumn("_kept", _without(keep_layout)("text", "_spans"))
    names = ["n_words", "n_removed", "kept_text"]
    return joined.select(*(c for c in docs.columns if c not in names), *(F.col("_kept")[n].alias(n) for n in names))
