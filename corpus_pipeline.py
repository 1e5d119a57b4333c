"""Clean and tokenize a corpus: five stages, each written as Parquet and read by the next.

``run(spark, tables_dir)`` applies them to the ``documents`` table of a folder. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.leaks import drop_leaks
from gridpulse.llm.near_copies import keep_first_copies
from gridpulse.llm.pieces import encode_pieces, read_model
from gridpulse.llm.quality import fit_quality, score_quality
from gridpulse.llm.queries import tokenizer_file
from gridpulse.llm.repeats import remove_repeats
from gridpulse.workspace import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are at least as likely good as bad."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit_quality(docs, labels), "_good").where("_good >= 0.5").drop("_good")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return keep_first_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; line breaks and indentation of the rest stay.

    A document of which nothing is left goes.
    """
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others")
    found = remove_repeats(docs.select("doc_id", "text", others), keep_layout=True).where("n_removed = 0 or n_removed < n_words")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    as_before = {c: F.col(c) if c in ("doc_id", "text") else F.col("others")[c] for c in docs.columns}
    return found.select(
        *(F.when(F.col("n_removed") > 0, changed[c]).otherwise(old).alias(c) if c in changed else old.alias(c) for c, old in as_before.items())
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its exact text."""
    model = read_model(tokenizer_file(None, "piece_bpe_32k.model"))
    ids = F.col("pieces.ids")
    return encode_pieces(docs, model).select(
        "doc_id", "lang", "source", F.size(ids).cast("long").alias("n_pieces"), "pieces.exact", ids.alias("piece_ids")
    )


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Result of the last stage; every stage's table lies in one fresh folder under the checkpoint folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
