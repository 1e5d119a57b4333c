"""Language of texts by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes from both ends and gives every byte a probability for
each language; a text gets the mean over all its bytes. It is small and trained here, in
numpy, by backpropagation through time. Its state starts anew with each word, so a word
that a slice of texts repeats is read once. A-Z count as a-z, so capitals make no
difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.samples import labelled_texts
from gridpulse.llm.texts import SLICE_BYTES, cuts, find_words, hash_words, small_batches, text_bytes

#: Labelled texts that a model is fitted on, at most.
TRAINING_ROWS = 2_000
UNKNOWN = "und"
UNITS = 12
#: A longer word is read in parts of this many bytes.
LONGEST_PART = 24
BLOCK_PARTS = 4096
STEPS = 300
BATCH = 256

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[97:123] = _ASCII_LETTER[65:91] = True


class LanguageModel(NamedTuple):
    """Weights of both directions (byte table, recurrence of gates and of the candidate), and of the output."""

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign, x / (1 + |x|): bends like tanh and costs a few plain operations."""
    return x / (1 + np.abs(x))


def _run(codes: np.ndarray, alive: np.ndarray, w: dict, side: str, keep: list | None = None) -> np.ndarray:
    """Output of one direction after each step, (step, part, language). ``alive[t]`` parts, the longest first, have a byte t."""
    table, gates, candidate, out = (w[side + k] for k in ("table", "gates", "candidate", "out"))
    units = len(candidate)
    state = np.zeros((codes.shape[0], units), np.float32)
    outputs = np.zeros((codes.shape[1], codes.shape[0], out.shape[1]), np.float32)
    for t, n in enumerate(alive):
        before, x = state[:n], table[codes[:n, t]]
        both = 0.5 + 0.5 * _squash(x[:, : 2 * units] + before @ gates)
        update, reset = both[:, :units], both[:, units:]
        new = _squash(x[:, 2 * units :] + (reset * before) @ candidate)
        after = before + update * (new - before)
        if keep is not None:
            keep.append((before.copy(), both, new))
        state[:n] = after
        outputs[t, :n] = after @ out
    return outputs


def _sides(parts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes from either end, how many parts last until each step, and each step's place from the other end."""
    steps = np.arange(parts.shape[1])
    alive = np.searchsorted(-lengths, -steps, "left")
    back = np.maximum(lengths[:, None] - 1 - steps, 0)
    return np.take_along_axis(parts, back, 1), alive, back


def _byte_probabilities(parts: np.ndarray, lengths: np.ndarray, w: dict, keep=(None, None)) -> np.ndarray:
    """(step, part, language) for parts sorted by falling length."""
    reverse, alive, back = _sides(parts, lengths)
    rows = np.arange(len(parts))
    scores = _run(parts, alive, w, "f_", keep[0]) + _run(reverse, alive, w, "b_", keep[1])[back.T, rows] + w["bias"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True)


def _gradients(parts: np.ndarray, lengths: np.ndarray, labels: np.ndarray, w: dict) -> dict:
    """Backpropagation through time of the mean cross-entropy over all bytes."""
    keep = ([], [])
    wrong = _byte_probabilities(parts, lengths, w, keep)
    reverse, alive, back = _sides(parts, lengths)
    rows = np.arange(len(parts))
    wrong[:, rows, labels] -= 1
    wrong *= (np.arange(parts.shape[1])[:, None] < lengths)[:, :, None] / lengths.sum()
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    grad["bias"] = wrong.sum(axis=(0, 1))
    units = w["f_candidate"].shape[0]
    for side, codes, steps, error in (("f_", parts, keep[0], wrong), ("b_", reverse, keep[1], wrong[back.T, rows])):
        gates, candidate, out = (w[side + k] for k in ("gates", "candidate", "out"))
        carried = np.zeros((len(parts), units), np.float32)
        for t in range(len(alive) - 1, -1, -1):
            n = alive[t]
            before, both, new = steps[t]
            update, reset = both[:, :units], both[:, units:]
            after = before + update * (new - before)
            grad[side + "out"] += after.T @ error[t, :n]
            d = carried[:n] + error[t, :n] @ out.T
            d_new = d * update * (1 - np.abs(new)) ** 2
            d_reset = d_new @ candidate.T
            slope = 0.5 * (1 - np.abs(2 * both - 1)) ** 2
            d_gates = np.concatenate([d * (new - before), d_reset * before], axis=1) * slope
            grad[side + "candidate"] += (reset * before).T @ d_new
            grad[side + "gates"] += before.T @ d_gates
            np.add.at(grad[side + "table"], codes[:n, t], np.concatenate([d_gates, d_new], axis=1))
            carried[:n] = d * (1 - update) + d_reset * reset + d_gates @ gates.T
    return grad


def _parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes of the texts, and text, start and length of each word, or part of a long word."""
    data, bounds = text_bytes(texts)
    words = find_words(_FOLD[data], bounds)
    lengths = words.ends - words.starts
    pieces = -(-lengths // LONGEST_PART)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(words.starts, pieces) + number * LONGEST_PART
    lengths = np.minimum(np.repeat(words.ends, pieces) - starts, LONGEST_PART)
    return words.data, np.repeat(words.text, pieces), starts, lengths


def _letters(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    steps = np.arange(lengths.max(initial=1))
    return data[np.minimum(starts[:, None] + steps, len(data) - 1)]


def train(texts: list[str], labels: list[str], steps: int = STEPS, seed: int = 1) -> LanguageModel | None:
    """Fit a network on labelled texts; every language counts alike. None without any word."""
    languages, code = np.unique(np.array(labels, object).astype(str), return_inverse=True) if labels else ([], None)
    data, text, starts, lengths = _parts(pa.array(texts, pa.string()))
    if not len(starts):
        return None
    random = np.random.default_rng(seed)
    label = code[text]
    of = [np.flatnonzero(label == k) for k in range(len(languages))]
    of = [x if len(x) else np.arange(len(starts)) for x in of]
    w = {}
    for side in ("f_", "b_"):
        for name, shape in (("table", (256, 3 * UNITS)), ("gates", (UNITS, 2 * UNITS)), ("candidate", (UNITS, UNITS)), ("out", (UNITS, len(languages)))):
            w[side + name] = (random.standard_normal(shape) * (0.5 if name == "table" else 0.3)).astype(np.float32)
    w["bias"] = np.zeros(len(languages), np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(x, max(1, BATCH // len(of))) for x in of])
        chosen = chosen[np.argsort(-lengths[chosen], kind="stable")]
        grad = _gradients(_letters(data, starts[chosen], lengths[chosen]), lengths[chosen], label[chosen], w)
        rate = 0.02 * (1 - step / (steps + 1))
        for k, g in grad.items():  # Adam
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
    return LanguageModel(tuple(map(str, languages)), w)


def fit_language(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on at most ``rows`` of the rows of ``labels`` (``doc_id``, ``label``) and their texts in ``docs``."""
    sample = [r for r in labelled_texts(docs, labels, rows) if r.text]
    return train([r.text for r in sample], [r.label for r in sample])


def probabilities(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Mean probability of each language over the bytes of each text's words; zeros for a text without words."""
    result = np.zeros((len(texts), len(model.languages)))
    for part in cuts(texts, 4 * SLICE_BYTES):
        own = texts[part.start : part.stop]
        data, text, starts, lengths = _parts(own)
        if not len(starts):
            continue
        words = find_words(data, np.array([0, len(data)]))._replace(starts=starts, ends=starts + lengths)
        _, first, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
        order = first[np.argsort(-lengths[first], kind="stable")]
        sums = np.empty((len(starts), len(model.languages)), np.float32)
        for i in range(0, len(order), BLOCK_PARTS):
            block = order[i : i + BLOCK_PARTS]
            found = _byte_probabilities(_letters(data, starts[block], lengths[block]), lengths[block], model.weights)
            found *= (np.arange(found.shape[0])[:, None] < lengths[block])[:, :, None]
            sums[block] = found.sum(axis=0)
        sums = sums[first][which]
        for k in range(len(model.languages)):
            result[part, k] = np.bincount(text, sums[:, k], len(own))
        result[part] /= np.maximum(np.bincount(text, lengths, len(own)), 1)[:, None]
    return result


def _has_letters(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    ascii_letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])
    found = ascii_letters[bounds[1:]] > ascii_letters[bounds[:-1]]
    for i in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return found


def label_language(docs: DataFrame, model: LanguageModel | None, column: str = "language") -> DataFrame:
    """``docs`` with a struct ``lang, score``: the likeliest language of each whole text and its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    without a model. ``column`` takes the place of a column of that name.
    """

    small_batches(docs.sparkSession)
    @F.arrow_udf(T.StructType().add("lang", "string").add("score", "double"))
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            known = _has_letters(texts) if model else np.zeros(len(texts), bool)
            found = probabilities(texts, model) if model else np.zeros((len(texts), 1))
            names = np.array(model.languages if model else [UNKNOWN], object)[found.argmax(axis=1)]
            yield pa.StructArray.from_arrays(
                [pa.array(np.where(known, names, UNKNOWN), pa.string()), pa.array(np.where(known, found.max(axis=1), 0.0))],
                ["lang", "score"],
            )

    return docs.withColumn(column, label("text"))
