"""Benchmark questions in texts, also with other numbers, names or units.

Every word is turned into a template word: a number, a unit and a name become placeholders
of their type, anything else is taken in lower case. Every window of
template words is looked up by hash among those of the benchmark. Where some match, the whole
question is laid over the text, with room for added and dropped words: most template words must
agree, and each name, number or unit of the question must stand for the same value wherever it
comes up, as it does when someone has only changed the parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.workspace import broadcast_checked, new_run_dir

#: Words in a window.
WINDOW = 6
#: A template window of the benchmark is used if it has this many words that are no placeholders.
FEWEST_LITERALS = 3
#: Share of a question's template words that a text must repeat in place.
LEAST_SHARE = 0.5
#: Words between where a matching window puts a word of the question and where it may stand.
MOST_SHIFT = 4
#: Windows of a benchmark that every executor may hold at once.
MOST_BROADCAST = 1_000_000

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds "
    "ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degree degrees"
).split()
_PUNCTUATION = ".,;:!?\"'()[]{}*"


def plain_words(text: Column) -> Column:
    """Words between blanks, without punctuation around them."""
    words = F.split(text, "[ \\t-\\r]+")
    return F.filter(F.transform(words, lambda w: F.btrim(w, F.lit(_PUNCTUATION))), lambda w: w != "")


def template(words: Column) -> Column:
    """Placeholders for numbers (``#``), units (``%``) and names (``@``), other words in lower case.

    A name begins with a capital and goes on in small letters; a word all in capitals is a shouted word.
    """

    def canonical(word: Column) -> Column:
        first = F.substring(word, 1, 1)
        return (
            F.when(first.between("0", "9"), "#")
            .when(word.isin(UNITS), "%")
            .when((F.lower(first) != first) & (F.upper(word) != word), "@")
            .otherwise(F.lower(word))
        )

    return F.transform(words, canonical)


def _templates(docs: DataFrame) -> DataFrame:
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    return words.select("doc_id", "words", template(F.col("words")).alias("template"))


def _lower(words: Column) -> Column:
    return F.transform(words, lambda w: F.lower(w))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _window_hash(hashes: str, start: Column, plain: int) -> Column:
    """Hash of the window that begins at ``start`` (from 0) of an array of word hashes.

    It has ``plain`` plain words or, with 0, ``WINDOW`` template words.
    """
    return F.xxhash64(F.lit(plain), *[F.get(hashes, start + i) for i in range(plain or WINDOW)])


def _starts(last: Column) -> Column:
    """0 to ``last``; null if it is below 0."""
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0))))


def _is_slot(word: Column) -> Column:
    return word.isin("#", "%", "@")


def _lay(pairs: DataFrame) -> DataFrame:
    """Adds ``agreed``, the words of the item that stand in the text: ``item, text, kind``.

    Added and dropped words shift what follows them, so each word of the item is looked for where
    the closest matching window puts it, and up to ``MOST_SHIFT`` words from there if its
    neighbours stand there too. Windows about as far into the text as ``before`` come first, so
    that two copies in one text are not mixed.
    """

    def closest(_: Column, i: Column) -> Column:
        away = lambda h: F.greatest(h["item_at"] - i, i - h["item_at"] - (WINDOW - 1), F.lit(0))
        off = lambda h: F.abs(h["before"] - F.col("before"))
        order = lambda h: F.struct(off(h) >= F.size("item_template"), away(h), off(h), h["before"].alias("before"))
        return F.array_min(F.transform("hits", order))["before"]

    def same(shift: Column, i: Column, step: int = 0) -> Column:
        there = F.get("template", F.get("closest", i) + i + shift + step)
        return F.coalesce(there == F.get("item_template", i + step), F.lit(False))

    def in_run(shift: Column, i: Column) -> Column:
        before, after = same(shift, i, -1), same(shift, i, 1)
        return same(shift, i) & ((before & after) | (before & same(shift, i, -2)) | (after & same(shift, i, 2)))

    none, shifts = F.lit(0), F.array(*[F.lit(s) for s in sorted(range(-MOST_SHIFT, MOST_SHIFT + 1), key=abs)])
    shift = lambda i: F.coalesce(
        F.when(in_run(none, i), none), F.get(F.filter(shifts, lambda s: in_run(s, i)), none), F.when(same(none, i), none)
    )
    place = lambda _, i: F.get("closest", i) + i + shift(i)
    pair = lambda t, i: F.when(
        F.get("places", i).isNotNull(),
        F.struct(F.get("item_words", i).alias("item"), F.get("words", F.get("places", i)).alias("text"), t.alias("kind")),
    )
    laid = pairs.withColumn("closest", F.transform("item_template", closest))
    laid = laid.withColumn("places", F.transform("item_template", place))
    return laid.withColumn("agreed", F.array_compact(F.transform("item_template", pair)))


def _near_hits(pairs: DataFrame) -> DataFrame:
    """One row for each part of a text that a matching window puts an item in, with the words around it.

    A part is as long as the item, and a window says nothing about places farther away than that. So the
    work grows with the number of places and not with its square, however often a text repeats an item.
    ``hits`` and ``before`` count from ``first``, the place in the text of the first word that is kept.
    """
    length, reach = F.size("item_template"), MOST_SHIFT + 2  # a word is compared with up to two neighbours

    def cut(part: Column) -> Column:
        first = F.greatest((part["part"] - 1) * length - reach, F.lit(0)).cast("int")
        around = lambda words: F.slice(words, first + 1, 4 * length + 2 * reach)
        own = F.filter(part["hits"], lambda h: F.floor(h["before"] / length) == part["part"])
        return F.struct(
            first.alias("first"), around("words").alias("words"), around("template").alias("template"),
            F.transform(part["hits"], lambda h: F.struct((h["before"] - first).alias("before"), h["item_at"].alias("item_at"))).alias("hits"),
            F.array_distinct(F.transform(own, lambda h: h["before"] - first)).alias("own"),
        )

    parts = pairs.select("doc_id", "item_id", "item_words", "item_template", "plain", F.explode(F.transform("parts", cut)).alias("near"))
    return parts.select("*", "near.*").drop("near").withColumn("before", F.explode("own")).drop("own")


def _wanted(benchmark: DataFrame) -> tuple[DataFrame, DataFrame, list[int]]:
    """Items, the windows to look for (``item_id, length, item_at, hash``) and the lengths of those of plain words.

    An item without a window of enough literals is looked for by its plain words: ``plain`` is the
    length of their windows, 0 for other items, and ``item_template`` has the words themselves.
    """
    items = benchmark.where("item_id is not null").select("item_id", plain_words(F.col("text")).alias("item_words"))
    items = items.where(F.size("item_words") > 0).distinct().withColumn("item_template", template(F.col("item_words")))
    literals = lambda i: F.filter(F.slice("item_template", i + 1, WINDOW), lambda t: ~_is_slot(t))
    starts = F.filter(_starts(F.size("item_template") - WINDOW), lambda i: F.size(literals(i)) >= FEWEST_LITERALS)
    items = items.withColumn("starts", F.coalesce(starts, F.array().cast("array<int>")))
    items = items.withColumn("plain", F.when(F.size("starts") > 0, 0).otherwise(F.least(F.size("item_words"), F.lit(WINDOW))))
    is_plain = F.col("plain") > 0
    items = items.select(
        "item_id", "item_words", "plain",
        F.when(is_plain, _lower(F.col("item_words"))).otherwise(F.col("item_template")).alias("item_template"),
        F.when(is_plain, _starts(F.size("item_words") - F.col("plain"))).otherwise(F.col("starts")).alias("starts"),
    )
    lengths = sorted(r.plain for r in items.where("plain > 0").select("plain").distinct().collect())
    at = F.col("item_at")
    wanted = items.select(
        "item_id", "plain", F.size("item_template").alias("length"), _hashes(F.col("item_template")).alias("hashes"),
        F.explode("starts").alias("item_at"),
    )
    key = F.coalesce(*[F.when(F.col("plain") == n, _window_hash("hashes", at, n)) for n in (0, *lengths)])
    return items.drop("starts"), wanted.select("item_id", "length", "item_at", key.alias("hash")), lengths


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id, item_id, first_word, share``: texts that hold a benchmark item, one row for each pair.

    ``first_word`` (from 0) is where the item begins in the text and ``share`` how much of
    its template stands there. Items too short for a template, or with too few words besides
    numbers, units and names, are looked for by their plain words. Rows without an id or a text
    have no match.
    """
    items, wanted, lengths = _wanted(benchmark)
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    words = _templates(docs).select(
        "doc_id", _hashes(F.col("template")).alias("template"), *[_hashes(_lower(F.col("words"))).alias("words")] * bool(lengths)
    )
    at = F.col("at")
    keys = [_window_hash("template", at, 0), *[_window_hash("words", at, n) for n in lengths]]
    hits = (
        words.select("*", F.explode(_starts(F.size("template") - 1)).alias("at"))
        .select("doc_id", "at", F.explode(F.array(*keys)).alias("hash"))
        .join(broadcast_checked(wanted, MOST_BROADCAST), "hash")
        .select("doc_id", "item_id", "length", (at - F.col("item_at")).alias("before"), "item_at")
    )
    part = F.floor(F.col("before") / F.col("length"))
    hits = (
        hits.select("*", part.alias("own"), F.explode(F.array(part - 1, part, part + 1)).alias("part"))
        .groupBy("doc_id", "item_id", "part")
        .agg(F.collect_set(F.struct("before", "item_at")).alias("hits"), F.max(F.col("own") == F.col("part")).alias("has_own"))
        .where("has_own")
        .groupBy("doc_id", "item_id")
        .agg(F.collect_list(F.struct("part", "hits")).alias("parts"))
    )
    path = new_run_dir(docs.sparkSession, "benchmark_leaks")
    hits.write.parquet(path)
    hits = docs.sparkSession.read.parquet(path)

    texts = _templates(docs.join(hits.select("doc_id").distinct(), "doc_id", "left_semi"))
    pairs = texts.join(hits, "doc_id").join(items, "item_id")
    # Where one window of plain words is the whole item, all places are alike, and the first part has the first.
    whole = F.col("plain") == F.size("item_words")
    pairs = pairs.withColumn("parts", F.when(whole, F.array(F.array_min("parts"))).otherwise(F.col("parts")))
    template_words = F.when(F.col("plain") > 0, _lower(F.col("words"))).otherwise(F.col("template"))
    laid = _lay(_near_hits(pairs).withColumn("template", template_words))
    slots = F.array_distinct(F.filter("agreed", lambda p: _is_slot(p["kind"])))
    values = F.array_distinct(F.transform("slots", lambda p: F.struct(p["item"], p["kind"])))
    found = laid.withColumn("slots", slots).select(
        "doc_id", "item_id", F.greatest(F.get("closest", F.lit(0)) + F.col("first"), F.lit(0)).alias("first_word"),
        (F.size("agreed") / F.size("item_template")).alias("share"), (F.size("slots") == F.size(values)).alias("consistent"),
    )
    # A filter before the aggregation would be pushed down and lay every pair once more for each of its terms.
    fits = F.col("consistent") & (F.col("share") >= least_share)
    best = F.max(F.when(fits, F.struct("share", (-F.col("first_word")).alias("place")))).alias("best")
    return (
        found.groupBy("doc_id", "item_id").agg(best).where("best is not null")
        .select("doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.share")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
