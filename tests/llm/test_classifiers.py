import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridpulse.llm import language
from gridpulse.llm.licenses import find_notices, scan_licenses
from gridpulse.llm.quality import fit_quality, score_quality
from gridpulse.llm.language import fit_language, label_language
from gridpulse.llm.rules import MONOTONE, STATISTICS, fit_rules, judge, statistics
from gridpulse.llm.samples import labelled_texts
from gridpulse.llm.trees import fit_trees
from tests.llm.builders import ODD_ROWS, documents, prose

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up good and bad texts: bad ones shout and are full of symbols."""
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "!!# ")) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, label int")
    return documents(spark, rows), labels


def check_kinds(scored, column):
    rows = scored.where("doc_id < 300 and doc_id >= 200").collect()
    assert np.mean([(r[column] >= 0.5) == bool(r.doc_id % 2) for r in rows]) > 0.97


def test_quality_by_compression_on_held_out_rows(spark, marked):
    docs, labels = marked
    scored = score_quality(docs, fit_quality(docs, labels.where("doc_id < 200")), "score")
    assert scored.columns == docs.columns and scored.count() == docs.count()
    check_kinds(scored, "score")
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert fit_quality(docs, labels.limit(0)) is None
    assert {r.score for r in score_quality(docs, None, "score").collect()} == {0.5}


def plain_statistics(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in filter(WORD.search, text.split("\n")):
        again += line in seen
        seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(covered)]


def test_statistics_match_plain_counts():
    texts = [t or "" for _, t in ODD_ROWS] + [prose(1, 9), "a b c a b c d", "x\n x\nx\n\n\nx", "a\x0bb\x85c #", prose(2, 5) + "\n" + prose(2, 5)]
    assert statistics(pa.array(texts))[:, :5].tolist() == [plain_statistics(t) for t in texts]


def test_rules_judge_held_out_rows(spark, marked):
    docs, labels = marked
    judged = judge(docs, fit_rules(docs, labels.where("doc_id < 200")))
    rows = {r.doc_id: r.rules for r in judged.collect()}
    assert np.mean([rows[i].kept == bool(i % 2) for i in range(200, 300)]) > 0.97
    assert rows[9001].base_failed and not rows[9001].kept and rows[9001].n_words == 0
    assert fit_rules(docs, labels.limit(0)) is None and judge(docs, None).first().rules.score == 0.5


def test_trees_keep_the_order_asked_for():
    random = np.random.default_rng(2)
    x = random.random((3000, len(MONOTONE)))
    y = (x[:, 2] + 0.3 * random.random(3000) < 0.6).astype(float)
    flip = x[:, 2] > 0.9  # against the order
    y[flip] = 1
    trees = fit_trees(x, y, MONOTONE)
    row = np.repeat(x[:1], 101, 0)
    row[:, STATISTICS.index("n_symbols")] = np.linspace(0, 1, 101)
    assert (np.diff(trees.probability(row)) <= 1e-12).all()
    assert ((trees.probability(x[~flip]) > 0.5) == y[~flip]).mean() > 0.85


def test_gradients_match_finite_differences():
    random = np.random.default_rng(3)
    lengths = np.array([5, 3, 1])
    parts, labels = random.integers(97, 100, (3, 5)).astype(np.uint8), np.array([0, 1, 1])
    w = {"bias": random.standard_normal(2)}
    for side in ("f_", "b_"):
        for name, shape in (("table", (256, 9)), ("gates", (3, 6)), ("candidate", (3, 3)), ("out", (3, 2))):
            w[side + name] = random.standard_normal(shape) * 0.5

    def loss():
        p = language._byte_probabilities(parts, lengths, w)
        return -sum(np.log(p[t, i, labels[i]]) for i, n in enumerate(lengths) for t in range(n)) / lengths.sum()

    found = language._gradients(parts, lengths, labels, w)
    for name, at in (("f_table", (97, 1)), ("b_table", (98, 7)), ("f_gates", (1, 4)), ("b_gates", (2, 0)), ("f_candidate", (0, 1)), ("b_out", (2, 1)), ("bias", (0,))):
        w[name][at] += 1e-3
        high = loss()
        w[name][at] -= 2e-3
        slope = (high - loss()) / 2e-3
        w[name][at] += 1e-3
        assert abs(slope - found[name][at]) < 2e-4, name


def test_language_of_held_out_rows(spark):
    """Made-up languages: the same syllables, with different endings."""
    rows = [(i, " ".join(w + ("a", "üt", "ß")[i % 3] for w in prose(i, 30).split())) for i in range(240)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, "xyz"[i % 3]) for i in range(160)] + [(161, None)], "doc_id long, label string")
    found = {r.doc_id: r.language for r in language.label_language(docs, language.fit_language(docs, labels)).collect()}
    assert np.mean([found[i].lang == "xyz"[i % 3] for i in range(160, 240)]) > 0.97
    assert all(found[i].lang == "und" and found[i].score == 0 for i in (9001, 9002, 9003, 9004))
    assert found[9007].lang in "xyz"
    assert language.fit_language(docs, labels.limit(0)) is None
    assert {r.language.lang for r in language.label_language(docs, None).collect()} == {"und"}


def test_notices_with_typing_errors():
    text = b"so: licenced under the apach license, version 2.0. all right reserved"
    assert [(n["label"], n["errors"]) for n in find_notices(text)] == [("apache", 2), ("all-rights-reserved", 1)]
    assert find_notices(b"all lights observed here, mitigated licenses") == []


def test_phrases_are_found_word_by_word(spark):
    rows = [(1, "See: MIT-License, mit license; summit license"), (2, "The GNU General\nPublic   License x")]
    found = {r.doc_id: r.license for r in scan_licenses(documents(spark, rows)).collect()}
    assert [(p.label, p.word) for p in found[1].phrases] == [("mit", 1), ("mit", 3)] and found[1].n_words == 7
    assert [(p.label, p.word) for p in found[2].phrases] == [("gpl", 2)]
    assert found[9001].n_words == 0 and found[9001].phrases == [] == found[9001].notices


def test_models_learn_from_long_texts_only(spark):
    rows = [(i, ("the river runs past the old town " if i % 2 else "der Fluss fließt an der Stadt vorbei ") * 700) for i in range(40)]
    docs = documents(spark, rows, odd=False)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    found = label_language(docs, fit_language(docs, labels.withColumn("label", F.when(F.col("label") == 1, "en").otherwise("de"))))
    assert all(r.language.lang == ("en" if r.doc_id % 2 else "de") for r in found.collect())
    assert all((r.found >= 0.5) == (r.doc_id % 2 == 1) for r in score_quality(docs, fit_quality(docs, labels), "found").collect())
    assert fit_rules(docs, labels) is not None


def test_rare_labels_are_in_the_sample(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(2000)], odd=False)
    labels = docs.select("doc_id", F.when(F.col("doc_id") == 77, "rare").otherwise("common").alias("label"))
    found = labelled_texts(docs, labels, 20)
    assert "rare" in {r.label for r in found} and len(found) <= 40
