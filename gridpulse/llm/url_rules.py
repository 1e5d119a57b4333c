"""Allow and block rules on URLs by a sort-merge range join.

With its labels reversed (``www.example.com`` becomes ``com.example.www.``) a host stands,
in sorted order, inside the range of every rule for it or a domain above it. Rules and
hosts are sorted together and swept once: ranges of rules with equally many labels never
overlap, so the rules that can be open at any place are the last one seen of each depth.
These are the sweep's stack, and the deepest one that the host falls under fits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_rest(url), "^([^/?#]*)", 1), capitals, capitals.lower())


def path_of(url: Column) -> Column:
    """From the host's end to ``?``, ``#`` or the end of the URL."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """``rule, action`` rows of a dictionary such as ``{"example.com/en/": "block"}``."""
    rows = [F.struct(F.lit(r).alias("rule"), F.lit(a).alias("action")) for r, a in rules.items()]
    return spark.range(1).select(F.inline(F.array(*rows))) if rows else spark.sql("select '' rule, '' action where false")


def _sorted_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit("."))


def fitting_rules(hosts: DataFrame, rules: DataFrame, parts: int | None = None) -> DataFrame:
    """``host, head, rule, action``: the longest rule for each distinct ``host`` and path beginning ``head``.

    A rule ``host/path`` fits its host and all subdomains where the path starts with the
    rule's. Of rules that are equal, a block counts. Rows that no rule fits are left out.

    The hosts are dealt over ``parts`` sweeps, by default as many as the session has shuffle
    partitions. Every part gets all rules, so a domain with a third of all hosts is split too.
    """
    parts = parts or int(hosts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rules = rules.where("rule is not null and action is not null").groupBy("rule").agg(F.max("action").alias("action"))
    rules = rules.select(
        "rule", "action", F.substring_index("rule", "/", 1).alias("host"), F.expr("substring(rule, greatest(instr(rule, '/'), 1))").alias("path")
    ).select("rule", "action", "path", _sorted_key(F.col("host")).alias("key"), F.size(F.split("host", "\\.")).alias("depth"))
    # Lengths of paths and numbers of labels are as few as URLs are short.
    sizes = rules.agg(F.collect_set(F.length("path")), F.max("depth")).first()
    if not sizes[0]:
        return hosts.select("host", "head", F.lit("").alias("rule"), F.lit("").alias("action")).where(F.lit(False))
    prefixes = [F.when(F.length("head") >= n, F.substring("head", 1, n)) for n in sorted(sizes[0])]
    points = hosts.select(
        "host", "head", _sorted_key(F.col("host")).alias("key"), F.explode(F.array_compact(F.array(*prefixes))).alias("path"),
        F.pmod(F.xxhash64("host", "head"), F.lit(parts)).alias("part"), F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("int").alias("depth"),
    )
    dealt = rules.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("head"), "key", "path",
        F.col("part").cast("long"), "rule", "action", "depth",
    )
    sweep = Window.partitionBy("path", "part").orderBy("key", F.col("depth").isNull())
    opened = F.struct("key", "rule", "action")
    stack = [F.last(F.when(F.col("depth") == d, opened), True).over(sweep).alias(f"open_{d}") for d in range(1, sizes[1] + 1)]
    open_here = [F.when(F.startswith("key", F.col(f"open_{d}.key")), F.col(f"open_{d}")) for d in range(sizes[1], 0, -1)]
    found = points.unionByName(dealt).select("host", "head", "key", *stack).where("host is not null")
    found = found.withColumn("fit", F.coalesce(*open_here)).where("fit is not null")
    longest = F.max(F.struct(F.length("fit.rule").alias("length"), F.col("fit.rule"), F.col("fit.action"))).alias("fit")
    return found.groupBy("host", "head").agg(longest).select("host", "head", "fit.rule", "fit.action")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", parts: int | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits each ``url``, and its ``verdict``.

    Without a fitting rule ``rule`` is null and the verdict is ``default``; a null URL has
    an empty host and path. The new columns take the place of any of those names.
    """
    names = ["host", "path", "rule", "verdict"]
    longest = rules.agg(F.max(F.length("rule") - F.instr("rule", "/") + 1)).first()[0] or 0
    pages = pages.select(*(c for c in pages.columns if c not in names), F.coalesce("url", F.lit("")).alias("_url"))
    pages = pages.select("*", host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"))
    pages = pages.withColumn("_head", F.substring("path", 1, longest))
    fits = fitting_rules(pages.select("host", F.col("_head").alias("head")).distinct(), rules, parts)
    fits = fits.toDF("_host", "_fit_head", "_rule", "_action")
    joined = pages.join(fits, (F.col("host") == F.col("_host")) & (F.col("_head") == F.col("_fit_head")), "left")
    return joined.select(
        *(c for c in pages.columns if c not in ("_url", "_head")),
        F.col("_rule").alias("rule"), F.coalesce("_action", F.lit(default)).alias("verdict"),
    )
