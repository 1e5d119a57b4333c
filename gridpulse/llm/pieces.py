"""SentencePiece encoding and decoding with streaming Viterbi.

For every position of a text there is one last piece that the model's merges give to the
text up to there. It is found from left to right: a piece ends at a position if it is in the
vocabulary and if the merges leave it and the piece before it apart. Each position thus has
one back pointer, and the pieces to come can only start from the last ``longest``
positions. As soon as the back pointers of all of these lead to one boundary, nothing that
follows can change what is before it, so its ids are final and leave the window. Memory stays
bounded by the longest piece and not by the text. This gives the ids that merging pair by pair
gives, without holding the text as one list of symbols.

No piece reaches from a letter into the blank before the next word, so boundaries before
blanks are always final, and the ids of a word are kept for the next time. New words are taken in
sorted order, so that a beginning they share is searched once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.texts import cuts, small_batches

BLANK = "▁"
#: Words whose ids a worker remembers from slice to slice (twice as many and a slice's own at most), characters in such
#: a word, and pairs of pieces.
REMEMBERED_WORDS = 200_000
REMEMBERED_LENGTH = 40
REMEMBERED_PAIRS = 500_000
#: Bytes of text encoded at once.
SLICE_BYTES = 4 << 20
#: Stands for a character that is no piece, and for the start of a text.
_NO_PIECE = 0xFFFFFFFF
#: Positions between two looks for a final boundary.
COMMIT_EVERY = 64


class Pieces:
    """A byte-pair model with byte fallback, read from a SentencePiece file's content."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = model.vocab_size()
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self.bytes_of = [b"" if special(i) else model.id_to_piece(i).replace(BLANK, " ").encode() for i in range(size)]
        self.byte_ids = {}
        for i in filter(model.is_byte, range(size)):
            value = int(model.id_to_piece(i)[1:-1], 16)
            self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no piece for some bytes, so that not every text could be decoded")
        self.text_of = [None if special(i) else model.id_to_piece(i) for i in range(size)]
        self.id_of = {t: i for i, t in enumerate(self.text_of) if t is not None}
        self.score = {t: model.get_score(i) for t, i in self.id_of.items()}
        self.longest = max(map(len, self.id_of))
        self.splits_at_blanks = not any(a != BLANK == b for t in self.id_of for a, b in zip(t, t[1:]))
        # Every end of a piece, with its id if it is a piece itself; a longer end is only looked up if the shorter one is here.
        self._ends = {t[i:]: -1 for t in self.id_of for i in range(len(t))} | self.id_of
        self._packed = [np.int32(i).tobytes() for i in range(size)]
        self._apart: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}  # what was known when that last got full

    def _merged(self, text: str) -> list[str]:
        """Join the best-scored pair again and again; for texts of two pieces at most."""
        parts = list(text)
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not scores or max(scores) == -np.inf:
                return parts
            at = scores.index(max(scores))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _leaves_apart(self, pair: int) -> bool:
        """Do the merges leave the second piece of ``pair`` whole, and apart from the first?"""
        before, piece = pair >> 32, self.text_of[pair & 0xFFFFFFFF]
        wanted = [piece] if before == _NO_PIECE else [self.text_of[before], piece]
        found = self._apart[pair] = self._merged("".join(wanted)) == wanted
        return found

    def _last_piece(self, text: str, end: int, pieces: list[int]) -> tuple[int, int]:
        """The piece that ends at ``end`` and its length; ``pieces`` are those that end at each position before."""
        ends, apart = self._ends, self._apart
        for size in range(1, len(pieces) + 1):
            piece = ends.get(text[end - size : end])
            if piece is None:
                break
            if piece >= 0:
                pair = pieces[-size] << 32 | piece
                fits = apart.get(pair)
                if fits or fits is None and self._leaves_apart(pair):
                    return piece, size
        return _NO_PIECE, 1

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text``, whose blanks are ``BLANK``, in parts that are final."""
        longest = self.longest
        begin = 0
        pieces, sizes = [_NO_PIECE], [0]  # the piece that ends at begin, begin + 1, ..., and its length

        def path(at: int) -> list[int]:
            ids = []
            while at:
                if pieces[at] == _NO_PIECE:
                    ids += [self.byte_ids[b] for b in reversed(text[begin + at - 1].encode())]
                else:
                    ids.append(pieces[at])
                at -= sizes[at]
            return ids[::-1]

        for end in range(1, len(text) + 1):
            at = end - begin
            piece, size = self._last_piece(text, end, pieces)
            pieces.append(piece)
            sizes.append(size)
            if end % COMMIT_EVERY == 0:
                alive = set(range(max(0, at - longest + 1), at + 1))
                while len(alive) > 1:
                    latest = max(alive)
                    alive.remove(latest)
                    alive.add(latest - sizes[latest])
                (final,) = alive
                if final:
                    yield path(final)
                    del pieces[:final], sizes[:final]
                    begin += final
        yield path(len(text) - begin)

    def _learn(self, words: list[str]) -> None:
        """Find the ids of sorted short words; each starts from the back pointers of the beginning it shares with the last."""
        last, pieces, ids = "", [_NO_PIECE], [b""]
        for word in words:
            shared = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            del pieces[shared + 1 :], ids[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                piece, size = self._last_piece(word, end, pieces)
                own = b"".join([self._packed[self.byte_ids[b]] for b in word[end - 1].encode()]) if piece == _NO_PIECE else self._packed[piece]
                ids.append(ids[-size] + own)
                pieces.append(piece)
            self._known[word], last = ids[-1], word

    def forget_old(self) -> None:
        """Give up what only the older half of the memory knows."""
        self._before = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers, one after the other."""
        if len(self._known) >= REMEMBERED_WORDS:
            self._before, self._known = self._known, {}
        if len(self._apart) >= REMEMBERED_PAIRS:
            self._apart.clear()
        marked = [BLANK + t.replace(" ", BLANK) if t else "" for t in texts]
        split = re.compile(f"{BLANK}+[^{BLANK}]*").findall if self.splits_at_blanks else lambda t: [t]
        words = [split(t) if t else [] for t in marked]
        new = {w for own in words for w in own if w not in self._known and len(w) <= REMEMBERED_LENGTH}
        seen = new & self._before.keys()
        self._known |= {w: self._before[w] for w in seen}
        self._learn(sorted(new - seen))
        return [b"".join([self._known[w] if w in self._known else self._long(w) for w in own]) for own in words]

    def _long(self, word: str) -> bytes:
        return b"".join([np.array(ids, np.int32).tobytes() for ids in self.stream(word)])

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> Pieces:
    """One instance for all tasks of a worker process, with the words that it remembers."""
    return Pieces(model)


def read_model(path: str) -> bytes:
    """Content of a SentencePiece file; it is small and travels with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: bytes, column: str = "pieces") -> DataFrame:
    """``docs`` with a struct ``ids, exact``: the ids of each whole text, and whether they decode to exactly that text.

    An empty or null text has no ids. ``column`` takes the place of a column of that name.
    """

    small_batches(docs.sparkSession)
    @F.arrow_udf(T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("exact", "boolean"))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _loaded(model)
        for texts in batches:
            ends, exact, ids = np.zeros(len(texts) + 1, np.int32), np.zeros(len(texts), bool), bytearray()
            for part in cuts(texts, SLICE_BYTES):
                whole = [text or "" for text in texts[part].to_pylist()]
                for i, (text, own) in enumerate(zip(whole, pieces.encode(whole)), part.start):
                    ids += own
                    ends[i + 1] = len(ids) // 4
                    exact[i] = pieces.decode(np.frombuffer(own, np.int32).tolist()) == text
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(ids, np.int32)))
            yield pa.StructArray.from_arrays([lists, pa.array(exact)], ["ids", "exact"])
        pieces.forget_old()

    return docs.withColumn(column, encode("text"))


def decode_pieces(docs: DataFrame, model: bytes, ids: str = "pieces.ids", column: str = "text") -> DataFrame:
    """``docs`` with the text that each list of ids stands for; null for a null list."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _loaded(model)
        for lists in batches:
            yield pa.array([pieces.decode(i.values.to_pylist()) if i.is_valid else None for i in lists], pa.string())

    return docs.withColumn(column, decode(ids))
