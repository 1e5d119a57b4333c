"""Hard negatives: for an anchor and a row of its label, the rows of other labels that come close to it, but not too close.

Each vector keeps its angles to a few reference directions. By the triangle rule, the angle between
two vectors is at least the difference of their angles to any direction, and at most their sum.
Its cosine times both norms bounds their inner product. Rows are searched in tiles of similar
direction, and only tiles whose bounds overlap the wanted scores are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.workspace import cut_lineage

#: Factor that turns components into integers.
SCALE = 256
REFERENCES = 8
#: Rows and anchors that one task compares at most, about.
ROWS_A_BLOCK, ANCHORS_A_BLOCK = 50_000, 20_000
#: Rows in a tile, anchors multiplied with it at once, and rows found before the best of them are picked.
TILE, CHUNK, PENDING = 512, 1_000, 500_000

_LARGEST = 2.0**60


def _whole(vectors: pa.Array, size: int = 0) -> np.ndarray:
    """Integer components as a matrix; shorter vectors are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(False).astype(np.int64)
    found = np.zeros((len(vectors), max(size, sizes.max(initial=0))))
    values = vectors.flatten().to_numpy(False).astype(float)
    found[np.arange(found.shape[1]) < sizes[:, None]] = np.clip(np.floor(values * SCALE), -_LARGEST, _LARGEST)
    return found


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of each vector to each direction; a vector without a length stands upright on all."""
    width = max(vectors.shape[1], directions.shape[1])
    one, other = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, directions))
    norms = np.outer(np.linalg.norm(one, axis=1), np.linalg.norm(other, axis=1))
    return np.arccos(np.clip(np.divide(one @ other.T, norms, out=np.zeros_like(norms), where=norms > 0), -1, 1))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products. Beyond 53 bits the longer, slower floating-point type is needed."""
    exact = np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2**52
    return a @ b.T if exact else a.astype(np.longdouble) @ b.T.astype(np.longdouble)


class _Side:
    """Vectors of one side of a comparison, by column."""

    def __init__(self, table: pa.Table, width: int):
        self.vectors = _whole(table["embedding"], width)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.angles = table["angles"].combine_chunks().flatten().to_numpy(False).reshape(len(table), -1)


def _bounds(anchors: _Side, rows: _Side, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product that each anchor can have with any row of ``tile``."""
    low, high, own = rows.angles[tile].min(axis=0), rows.angles[tile].max(axis=0), anchors.angles
    near = np.maximum(np.maximum(own - high, low - own), 0).max(axis=1)
    far = np.minimum(np.minimum(own + high, 2 * np.pi - own - low), np.pi).min(axis=1)
    least, most = rows.norms[tile].min(), rows.norms[tile].max()
    at_best, at_worst = np.cos(near), np.cos(far)
    spare = 1 + 1e-6 * anchors.norms * most  # more than all rounding of angles and norms together
    upper = anchors.norms * at_best * np.where(at_best > 0, most, least) + spare
    return anchors.norms * at_worst * np.where(at_worst > 0, least, most) - spare, upper


def _best(found: list[tuple], k: int) -> tuple:
    """The first ``k`` of each range by score, then id."""
    range_, ids, scores = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((ids, -scores, range_))
    range_ = range_[order]
    rank = np.arange(len(order)) - np.searchsorted(range_, range_)
    return range_[rank < k], ids[order][rank < k], scores[order][rank < k]


def _search(anchors: _Side, rows: _Side, of: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> tuple:
    """The first ``k`` rows of each range ``low`` to ``high`` of scores with anchor ``of``."""
    nearest = rows.angles.argmin(axis=1)
    order = np.lexsort((rows.angles[np.arange(len(nearest)), nearest], nearest))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    enough = low.copy()  # a lower score is not among the first k
    for tile in np.split(order, range(TILE, len(order), TILE)):
        least, most = _bounds(anchors, rows, tile)
        open_ = np.flatnonzero((most[of] >= enough) & (least[of] <= high))
        for part in np.split(open_, np.searchsorted(of[open_], range(CHUNK, len(anchors.ids), CHUNK))):
            if not len(part):
                continue
            own, back = np.unique(of[part], return_inverse=True)
            scores = _products(anchors.vectors[own], rows.vectors[tile])
            fits = (anchors.labels[own][:, None] == rows.labels[tile]) == same
            scores[~fits | (anchors.ids[own][:, None] == rows.ids[tile])] = -np.inf
            scores = scores[back]
            scores[scores > high[part][:, None]] = -np.inf
            if len(tile) > k:
                enough[part] = np.maximum(enough[part], np.partition(scores, -k, axis=1)[:, -k])
            at, row = np.nonzero((scores >= enough[part][:, None]) & (scores > -np.inf))
            found.append((part[at], rows.ids[tile][row], scores[at, row]))
            if sum(len(f[0]) for f in found) > PENDING:
                found = [_best(found, k)]
    return _best(found, k)


def _each(blocks: int) -> Column:
    """A copy of the row for every block."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def _first(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int, same: bool) -> DataFrame:
    """``vec_id, of, rank, other, score``: the first ``k`` rows in each of an anchor's ``ranges`` (``of, low, high``)."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 4, ["vec_id", "of", "other", "score"])
        width = max(int(t["embedding"].combine_chunks().value_lengths().to_numpy(False).max()) for t in (left, right))
        ranges = left["ranges"].combine_chunks()
        of = np.repeat(np.arange(len(left)), ranges.value_lengths().to_numpy(False))
        names, low, high = ranges.flatten().flatten()
        low, high = (side.to_numpy(False).astype(float) for side in (low, high))
        anchors = _Side(left, width)
        range_, ids, scores = _search(anchors, _Side(right, width), of, low, high, k, same)
        scores = np.array([max(-(2**63), min(2**63 - 1, int(s))) for s in scores], np.int64)
        return pa.table([anchors.ids[of[range_]], names.take(pa.array(range_)), ids, scores], ["vec_id", "of", "other", "score"])

    own, others = F.pmod(F.xxhash64("vec_id"), blocks[0]), F.pmod(F.xxhash64("vec_id"), blocks[1])
    left = anchors.select("*", own.alias("a"), _each(blocks[1]).alias("b"))
    right = rows.toDF(*rows.columns).select("*", _each(blocks[0]).alias("a"), others.alias("b"))
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        compare, "vec_id long, of long, other long, score long"
    )
    order = Window.partitionBy("vec_id", "of").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _share(score: str, percent: int) -> Column:
    """``percent`` of a score, rounded down, in whole numbers."""
    scaled = F.col(score) * percent
    return ((scaled - F.pmod(scaled, F.lit(100))) / 100).cast("long")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``vectors``.

    ``vectors`` has ``vec_id, embedding, label``. Rows lacking one of them, or with a component that is null or not
    finite, take no part; of rows that share an id the smallest counts. A score is the inner product with the
    anchor, in components of 1/``SCALE``. The ``positives`` best rows of the anchor's label are its positives. Their
    negatives are the ``negatives`` best rows of other labels that score ``least`` to ``most`` percent of the
    positive. Of equal scores the smaller id comes first. Scores are exact up to 64 bits and end there.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select("vec_id", "label", "embedding").dropna().where(finite)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(REFERENCES).collect()
    directions = _whole(pa.array([r.embedding for r in sample], pa.list_(pa.float64())))

    @F.arrow_udf("array<double>")
    def angles(embedding: pa.Array) -> pa.Array:
        found = _angles(_whole(embedding), directions)
        return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), max(1, found.shape[1])).cast(pa.list_(pa.float64()))

    rows = cut_lineage(rows.withColumn("angles", angles("embedding")))
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.count(), anchors.count()
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    blocks = -(-n_anchors // ANCHORS_A_BLOCK) or 1, max(-(-n_rows // ROWS_A_BLOCK), min(2 * tasks, n_rows // TILE), 1)

    everything = F.struct(F.lit(None).cast("long").alias("of"), F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high"))
    found = _first(anchors.withColumn("ranges", F.array(everything)), rows, blocks, positives, True)
    scores = cut_lineage(found.select("vec_id", F.col("other").alias("of"), F.col("score").alias("positive_score")))
    wanted = scores.select(
        "vec_id", F.struct("of", (-_share("positive_score", -least)).alias("low"), _share("positive_score", most).alias("high")).alias("range")
    ).where("range.low <= range.high")
    wanted = anchors.join(wanted.groupBy("vec_id").agg(F.collect_list("range").alias("ranges")), "vec_id")
    found = _first(wanted, rows, blocks, negatives, False).join(scores, ["vec_id", "of"])
    return found.select(
        F.col("vec_id").alias("anchor_id"), F.col("of").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
