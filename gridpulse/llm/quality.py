"""Quality of texts by compression: which of two dictionaries helps more?

One Zstandard dictionary is built from texts marked good and one from texts marked
bad. A text is cut into blocks, each block is compressed with either dictionary, and
the difference of the two sizes over their sum tells which kind of text it resembles.
A logistic curve fitted on rows that built neither dictionary turns this difference,
together with how far the text compresses at all, into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.samples import labelled_texts
from gridpulse.llm.texts import small_batches

#: Labelled rows that a model is fitted on, at most.
TRAINING_ROWS = 4_000
BLOCK_BYTES = 512
DICTIONARY_BYTES = 32 << 10
LEVEL = 3


class CompressionModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


class _Sizes:
    def __init__(self, model: CompressionModel):
        self._compress = []
        for content in (model.good, model.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            packer = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False
            )
            self._compress.append(packer.compress)

    def inputs(self, text: bytes) -> tuple[float, ...]:
        """Constant, size difference, compressed share, and the difference's size."""
        if not text:
            return (1.0, 0.0, 0.0, 0.0)
        blocks = _blocks(text)
        good, bad = (sum(len(pack(b)) for b in blocks) for pack in self._compress)
        difference, share = 10 * (bad - good) / (good + bad), (good + bad) / (2 * len(text))
        return (1.0, difference, min(share, 2.0), abs(difference))


def _dictionary(texts: list[bytes]) -> bytes:
    blocks = [b for t in texts for b in _blocks(t) if len(b) >= 64]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few texts to choose from: use their end as it is
        return b"".join(texts)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> CompressionModel | None:
    """Fit on at most ``rows`` rows of ``labels`` (``doc_id``, and ``label`` 1 for good, 0 for bad).

    None if the sample has no text of one of the two kinds.
    """
    sample = [(r.text.encode(), int(r.label)) for r in labelled_texts(docs, labels, rows) if r.text]
    kinds = [[t for t, y in sample if y == kind] for kind in (1, 0)]
    if not all(kinds):
        return None
    good, bad = (_dictionary(texts[::2]) for texts in kinds)
    sizes = _Sizes(CompressionModel(good, bad, ()))
    rest = [(t, y) for texts, y in zip(kinds, (1, 0)) for t in texts[1::2] or texts]
    weights = _logistic(np.array([sizes.inputs(t) for t, _ in rest]), np.array([y for _, y in rest], float))
    return CompressionModel(good, bad, tuple(weights.tolist()))


def score_quality(docs: DataFrame, model: CompressionModel | None, column: str = "quality_score") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each whole text is good.

    Without a model every score is 0.5. A null text scores as an empty one. ``column``
    takes the place of a column of that name.
    """
    small_batches(docs.sparkSession)
    if model is None:
        return docs.withColumn(column, F.lit(0.5))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes, weights = _Sizes(model), np.array(model.weights)
        for texts in batches:
            inputs = [sizes.inputs(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(inputs) @ weights, -30, 30))))

    return docs.withColumn(column, score("text"))
