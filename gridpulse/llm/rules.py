"""Quality rules: document statistics judged by fixed limits and by gradient-boosted trees.

The statistics are counts over the whole text, taken with numpy for a batch of texts at a
time. The trees are fitted on labelled rows, and may judge a text only worse, never better,
for more symbols, repeated lines or repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.samples import labelled_texts
from gridpulse.llm.texts import RunHashes, cuts, find_words, hash_words, mix, small_batches, text_bytes
from gridpulse.llm.trees import Trees, fit_trees

#: Labelled rows that the trees are fitted on, at most.
TRAINING_ROWS = 4_000
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks")
#: The inputs of the trees rise with these shares; -1: a higher share may only lower the score.
MONOTONE = [0, 0, -1, -1, -1, 0, 0, 0, 0]
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


_SYMBOLS = _table("#*$%&|<>")
_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _table("0123456789")
_MARKS = _table(".,;:!?\"'()-")
_NEW_LINE = _table("\n")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _repeated(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does its text have it before, and does it have it more than once?"""
    keys = mix(keys + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[which] != np.arange(len(keys)), count[which] > 1


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; a null text is an empty one."""
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    inside = np.cumsum(inside[:-1]) > 0
    lines = find_words(data, bounds, _NEW_LINE)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    again, _ = _repeated(hash_words(lines), lines.text)
    text = words.text
    begin = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.zeros(0, np.int64)
    _, twice = _repeated(RunHashes(hash_words(words)).of(begin, begin + 3), text[begin])
    covered = np.zeros(len(text), bool)
    for k in range(3):
        covered[begin[twice] + k] = True
    columns = [
        words.counts,
        _per_text(inside & ((data & 0xC0) != 0x80), bounds),
        _per_text(_SYMBOLS[data], bounds),
        _per_text(again & with_word, lines.first),
        _per_text(covered, words.first),
        _per_text(with_word, lines.first),
        _per_text(_CAPITALS[data], bounds),
        _per_text(_DIGITS[data], bounds),
        _per_text(_MARKS[data], bounds),
    ]
    return np.stack(columns, axis=1).astype(np.int64)


def _inputs(counts: np.ndarray) -> np.ndarray:
    """Shares that do not grow with the text, but for its length."""
    words, chars, symbols, dup_lines, repeated, lines, capitals, digits, marks = counts.T.astype(float)
    by_word, by_char = np.maximum(words, 1), np.maximum(chars, 1)
    shares = [np.log1p(words), chars / by_word, symbols / by_char, dup_lines / np.maximum(lines, 1), repeated / by_word,
              words / np.maximum(lines, 1), capitals / by_char, digits / by_char, marks / by_char]
    return np.stack(shares, axis=1)


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees | None:
    """Fit on at most ``rows`` rows of ``labels`` (``doc_id``, and ``label`` 1 for good, 0 for bad).

    None if the sample lacks one of the two kinds.
    """
    sample = labelled_texts(docs, labels, rows)
    y = np.array([int(r.label) for r in sample], float)
    if not len(y) or y.min() == y.max():
        return None
    return fit_trees(_inputs(statistics(pa.array([r.text for r in sample], pa.string()))), y, MONOTONE)


def judge(docs: DataFrame, model: Trees | None, column: str = "rules") -> DataFrame:
    """``docs`` with a struct of ``STATISTICS``, ``base_failed``, ``score`` and ``kept`` for each whole text.

    ``base_failed``: under ``FEWEST_WORDS`` words, or over ``MOST_REPEATED_PERCENT`` of them in
    three-word windows that the text has twice. A text that did not fail is kept if the
    trees find it at least as likely good as bad, or if there is no model (score 0.5).
    ``column`` takes the place of a column of that name.
    """
    small_batches(docs.sparkSession)
    result = T.StructType()
    for name in STATISTICS:
        result.add(name, "long")
    result.add("base_failed", "boolean").add("score", "double").add("kept", "boolean")

    @F.arrow_udf(result)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [statistics(texts[p.start : p.stop]) for p in cuts(texts)]
            counts = np.concatenate([np.zeros((0, len(STATISTICS)), np.int64), *parts])
            words, repeated = counts[:, 0], counts[:, STATISTICS.index("n_repeat_words")]
            failed = (words < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)
            score = model.probability(_inputs(counts)) if model else np.full(len(counts), 0.5)
            values = [*counts.T, failed, score, ~failed & (score >= 0.5)]
            yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(v)) for v in values], result.names)

    return docs.withColumn(column, apply("text"))
