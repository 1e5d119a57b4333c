"""Near copies of texts by SimHash fingerprints and Burkhard-Keller trees.

A fingerprint has a bit for each bit of a 64-bit hash, set if it is set in more than half
of the hashes of the text's shingles, so texts that share most shingles get fingerprints
that differ in few bits. Fingerprints within ``distance`` bits are linked. Cut into
``distance + 1`` blocks of bits, two such fingerprints agree in at least one block, so
those that share a block form one tree and every link lies inside some tree. Only distinct
fingerprints enter the trees: a text repeated a million times costs one entry. The
trees are dealt over the cluster with the fingerprints they answer for, since together
they are as large as the corpus and could not be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.bktree import Forest, merge
from gridpulse.llm.groups import connected
from gridpulse.llm.texts import small_batches
from gridpulse.workspace import cut_lineage

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42

_LOWER = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text; 0 if it has no word.

    Words stand between ASCII blanks, A-Z count as a-z, and a text of fewer words than a
    shingle is one shingle.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())]
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(np.array(hashes[i : i + (1 << 16)], "<u8").view(np.uint8), bitorder="little")
        total += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a signed 64-bit number; a null text has that of an empty one."""

    @F.arrow_udf("long")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            codes = (fingerprint(t.as_buffer().to_pybytes(), shingle_words) if t.is_valid else 0 for t in texts)
            yield pa.array(np.fromiter(codes, np.uint64, len(texts)).view(np.int64))

    return column(text)


def similar_codes(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` that join all of the distinct 64-bit ``code`` values within ``distance`` bits of each other.

    Codes that lead to each other inside one task's trees are linked to the smallest of
    them, not pair by pair.
    """
    width = -(-64 // (distance + 1))
    blocks = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("code", i * width).bitwiseAND((1 << width) - 1).alias("bits"))
        for i in range(distance + 1)
    ]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        forest = Forest(table["code"].to_numpy().view(np.uint64), table["tree"].to_numpy())
        codes, at = np.unique(forest.codes.view(np.int64), return_inverse=True)
        parent = np.arange(len(codes))
        for a, b in forest.near(distance):
            parent = merge(parent, at[a], at[b])
        linked = np.flatnonzero(parent != np.arange(len(codes)))
        yield pa.RecordBatch.from_arrays([pa.array(codes[linked]), pa.array(codes[parent[linked]])], ["a", "b"])

    trees = codes.select("code", F.explode(F.array(*blocks)).alias("t")).select(
        "code", F.xxhash64("t.block", "t.bits").alias("tree")
    )
    return trees.repartition("tree").mapInArrow(link, "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` that has an id.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included.
    """
    small_batches(docs.sparkSession)
    marked = docs.select("doc_id", fingerprints(docs["text"], shingle_words).alias("code")).where("doc_id is not null")
    marked = cut_lineage(marked)
    distinct = cut_lineage(marked.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    roots = connected(similar_codes(distinct.select("code"), distance)).toDF("code", "root")
    owners = distinct.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    smallest = owners.groupBy("root").agg(F.min("first_id").alias("component_id"))
    owners = owners.join(smallest, "root").select("code", "component_id")
    return marked.join(owners, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` without the near copies of a row with a smaller ``doc_id``; rows without an id stay."""
    copies = near_copies(docs, shingle_words, distance).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
