"""Number of word pieces of texts by a linear longest-match automaton.

Greedy tokenising takes the longest piece that a word begins with, then the longest that
the rest begins with, and so on. The automaton gives the number of these pieces in one pass
over the bytes: the pieces form a trie, and where the trie cannot go on, a failure link says
where the bytes not yet covered continue, and a precomputed count says how many pieces end
before them. No piece is ever built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.texts import small_batches

#: Words whose counts a task remembers, at most, and characters in such a word.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 40


class Automaton:
    """Trie of ``pieces`` (byte strings) with failure links; a byte that is no piece counts as one."""

    def __init__(self, pieces: frozenset[bytes]):
        pieces = pieces | {bytes([b]) for b in range(256)}
        self._next: dict[int, int] = {}
        whole, parents = [False], []
        for piece in pieces:
            node = 0
            for byte in piece:
                edge = node << 8 | byte
                if edge not in self._next:
                    self._next[edge] = len(whole)
                    parents.append((len(whole), node, byte))
                    whole.append(False)
                node = self._next[edge]
            whole[node] = True
        depth = [0] * len(whole)
        for node, parent, _ in parents:
            depth[node] = depth[parent] + 1
        self._fail, self._ended = [0] * len(whole), [0] * len(whole)
        for node, parent, byte in sorted(parents, key=lambda x: depth[x[0]]):
            if whole[node]:
                self._ended[node] = 1
                continue
            at, ended = self._fail[parent], self._ended[parent]
            while at << 8 | byte not in self._next:
                ended += self._ended[at]
                at = self._fail[at]
            self._fail[node], self._ended[node] = self._next[at << 8 | byte], ended
        self._known: dict[str, int] = {}

    def count(self, word: bytes) -> int:
        """Number of pieces that greedy longest match cuts ``word`` into."""
        step, fail, ended = self._next, self._fail, self._ended
        node = total = 0
        for byte in word:
            edge = node << 8 | byte
            while edge not in step:
                total += ended[node]
                node = fail[node]
                edge = node << 8 | byte
            node = step[edge]
        while node:
            total += ended[node]
            node = fail[node]
        return total

    def count_word(self, word: str) -> int:
        """Pieces of a word with a blank before it; frequent words are remembered."""
        found = self._known.get(word)
        if found is None:
            found = self.count(b" " + word.encode())
            if len(word) <= REMEMBERED_LENGTH:
                if len(self._known) >= REMEMBERED_WORDS:
                    self._known.clear()
                self._known[word] = found
        return found


@lru_cache(maxsize=2)
def _built(pieces: frozenset[bytes]) -> Automaton:
    """One instance for all tasks of a worker process, with the words that it remembers."""
    return Automaton(pieces)


def read_ranks(path: str) -> frozenset[bytes]:
    """Pieces of a rank file: a piece in base 64 and its rank on each line."""
    with open(path, "rb") as f:
        return frozenset(base64.b64decode(line.split()[0]) for line in f if line.strip())


def count_tokens(docs: DataFrame, pieces: frozenset[bytes], column: str = "tokens") -> DataFrame:
    """``docs`` with a struct ``n_words, n_tokens`` for each whole text.

    Words stand between blanks, and each is matched with one blank before it. A null or
    empty text has none. ``column`` takes the place of a column of that name.
    """

    small_batches(docs.sparkSession)
    @F.arrow_udf(T.StructType().add("n_words", "long").add("n_tokens", "long"))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _built(pieces)
        for texts in batches:
            words, tokens = np.zeros((2, len(texts)), np.int64)
            for i, text in enumerate(texts):
                own = (text.as_py() or "").split()
                words[i], tokens[i] = len(own), sum(map(automaton.count_word, own))
            yield pa.StructArray.from_arrays([pa.array(words), pa.array(tokens)], ["n_words", "n_tokens"])

    return docs.withColumn(column, count("text"))
