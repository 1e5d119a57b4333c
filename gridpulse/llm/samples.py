"""Bounded samples of labelled texts to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def remainder(divisor: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int, each: int = 50) -> list[Row]:
    """About ``rows`` rows ``(doc_id, label, text)`` of ``docs``, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label``; rows without either are left out. So that rare labels
    are learned too, the first ``each`` rows of every label come on top, ``rows`` more at most. Texts are
    whole. The same tables always give the same sample.
    """
    labels = labels.select("doc_id", "label").dropna()
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    place = F.row_number().over(Window.partitionBy("label").orderBy(*order))
    first = labels.withColumn("place", place).where(F.col("place") <= each).orderBy("place", *order).limit(rows)
    chosen = first.drop("place").union(labels.orderBy(*order).limit(rows)).groupBy("doc_id").agg(F.min("label").alias("label"))
    found = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    return sorted(found.limit(2 * rows).collect(), key=lambda r: (r.doc_id, r.label, r.text))
