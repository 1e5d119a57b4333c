"""Corpus jobs over the tables of a folder, each ``job(spark, tables_dir) -> DataFrame``.

The folder holds ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels``
(``doc_id, quality``), ``pages`` (``page_id, url``) and ``benchmark`` (``item_id, text``) as
Parquet. Tokenizer files are looked for in the folder that ``TOKENIZER_DIR`` names, unless
a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import leaks, licenses, near_copies, repeats
from gridpulse.llm.language import fit_language, label_language
from gridpulse.llm.pieces import encode_pieces, read_model
from gridpulse.llm.quality import fit_quality, score_quality
from gridpulse.llm.rules import fit_rules, judge
from gridpulse.llm.samples import remainder
from gridpulse.llm.token_counts import count_tokens, read_ranks
from gridpulse.llm.url_rules import judge_urls, rule_table

#: Rules of the URL filter; a host stands for its subdomains too.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def tokenizer_file(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them (``held_out``) is never learned from."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = remainder(4) == 2
    model = fit_language(docs, docs.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    return label_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the words that stay."""
    return repeats.remove_repeats(_read(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its group of near copies."""
    return near_copies.near_copies(_read(spark, tables_dir, "documents", "doc_id", "text"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names: by phrase (``base_labels``), or by phrase or notice (``labels``)."""
    found = licenses.scan_licenses(_read(spark, tables_dir, "documents", "doc_id", "text")).select("doc_id", "license.*")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    exact = F.when(F.size("phrases") > 0, 1.0).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.greatest(exact, F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"),
        "notices",
    )


def _quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "labels", "doc_id", "quality").withColumnRenamed("quality", "label")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a third of them (``held_out``) is never learned from."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    held_out = remainder(3) == 1
    model = fit_quality(docs, _quality_labels(spark, tables_dir).where(~held_out))
    return score_quality(docs, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document and whether it passes the quality rules."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    return judge(docs, fit_rules(docs, _quality_labels(spark, tables_dir))).select(
        "doc_id",
        *(F.col("rules")[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")),
    ).toDF("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def url_verdicts(spark: SparkSession, tables_dir: str, rules: dict[str, str] = URL_RULES) -> DataFrame:
    """Host, path, fitting rule and verdict of each page's URL."""
    return judge_urls(_read(spark, tables_dir, "pages", "page_id", "url"), rule_table(spark, rules)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def piece_ids(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of each document, and whether they decode to its exact text."""
    model = read_model(tokenizer_file(model_file, "piece_bpe_32k.model"))
    docs = encode_pieces(_read(spark, tables_dir, "documents", "doc_id", "text"), model)
    ids = F.col("pieces.ids")
    return docs.select("doc_id", F.size(ids).cast("long").alias("n_pieces"), "pieces.exact", ids.alias("piece_ids"))


def token_counts(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Number of words and of greedy longest-match word pieces of each document."""
    pieces = read_ranks(tokenizer_file(rank_file, "byte_bpe_50k.tiktoken"))
    return count_tokens(_read(spark, tables_dir, "documents", "doc_id", "text"), pieces).select("doc_id", "tokens.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each document and item."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    return leaks.benchmark_leaks(docs, _read(spark, tables_dir, "benchmark", "item_id", "text"))
