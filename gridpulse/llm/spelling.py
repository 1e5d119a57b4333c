"""Groups spelling variants: each word with the more frequent word that is one edit away.

Of two words that differ by one edit, either the first or the last half is the same. Words are
therefore dealt out by both halves, and each half's words are searched as a sorted list. An
edit-distance matrix is filled row by row, one row for each character of a word and only the
three cells around the diagonal. The next word reuses the rows of the characters it shares with
the last one. Once a row has no cell below two, all words with that beginning are skipped.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.workspace import cut_lineage

#: Letters that words consist of: A to Z and those of Latin-1 with its two signs between them.
WORD = "[A-Za-zÀ-ÿ]+"
_LAST = chr(0x10FFFF)


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every word of every whole text, A-Z as a-z; a null text has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", upper, upper.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n`` for the words that are long and frequent enough."""
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def one_edit_away(words: list[str], at: int, shared: list[int], begin: int) -> Iterator[int]:
    """Indexes after ``at`` of the sorted ``words`` that are exactly one edit from ``words[at]``.

    All words begin with the same ``begin`` characters; ``shared[i]`` is how many word i shares with the one before.
    """
    word = words[at]
    size = len(word)
    # Row d: edits from the first d characters of the other word to the first d - 1, d and d + 1 of this one.
    rows = [(2, 0, 1), *[(1, 0, 1)] * begin]
    i = at + 1
    while i < len(words):
        other = words[i]
        del rows[max(begin, shared[i]) + 1 :]
        for d in range(len(rows) - 1, len(other)):
            left, mid, right = rows[d]
            char = other[d]
            shorter = min(mid + 1, left + (char != word[d - 1])) if 0 < d <= size else mid + 1
            same = min(mid + (char != word[d]), right + 1, shorter + 1) if d < size else 2
            longer = min(right + (char != word[d + 1]), same + 1) if d + 1 < size else 2
            rows.append((shorter, same, longer))
            if shorter > 1 and same > 1 and longer > 1:
                i = bisect_left(words, other[: d + 1] + _LAST, i + 1)
                break
        else:
            gap = size - len(other)
            if -1 <= gap <= 1 and rows[-1][gap + 1] == 1:
                yield i
            i += 1


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of each pair of near words, from words sorted by the half that they are dealt by."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []

    def batch() -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "n"])

    for (reverse, size, _), group in groupby(rows, lambda r: (r[0], r[1], r[2][: r[1] // 2])):
        words, counts = zip(*((r[2], r[3]) for r in group))
        if len(words) == 1:
            continue
        half = size // 2
        shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
        for i, word in enumerate(words):
            for j in one_edit_away(words, i, shared, half):
                other = words[j]
                # Longer pairs are found under their own size, and those alike in both halves by the first one.
                if min(len(word), len(other)) == size and not (reverse and word[-half:] == other[-half:]):
                    a, b = (word[::-1], other[::-1]) if reverse else (word, other)
                    found += [(a, b, counts[j]), (b, a, counts[i])]
            if len(found) >= 10_000:
                yield batch()
                found.clear()
    yield batch()


def near_words(counts: DataFrame) -> DataFrame:
    """``word, near, n`` for all pairs of words that differ by one edit; ``n`` is that of ``near``. Words have two letters or more."""
    sides = F.explode(F.array(F.lit(False), F.lit(True))).alias("reverse")
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    dealt = counts.select("word", "n", sides).select("*", sizes).withColumn(
        "text", F.when(F.col("reverse"), F.reverse("word")).otherwise(F.col("word"))
    )
    half = F.substring("text", F.lit(1), F.floor(F.col("size") / 2).cast("int"))
    dealt = dealt.select("reverse", "size", "text", "n", half.alias("half")).repartition("reverse", "size", "half")
    dealt = dealt.sortWithinPartitions("reverse", "size", "text").select("reverse", "size", "text", "n")
    return dealt.mapInArrow(_pairs, "word string, near string, n long")


def spelling_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``counts`` (``word, n``; each word once, of two letters or more).

    A word's form is the most frequent word one edit away (of equals the first in code-point order), if that is at
    least ``times`` (2 or more) as frequent; else null. The root is where following forms ends, the word itself without a form.
    """
    counts = cut_lineage(counts)
    near = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")
    )
    fits = -F.col("best.less") >= times * F.col("n")
    found = cut_lineage(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n"),
    ))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken, and frequencies double at every step
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    return found.join(roots.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
