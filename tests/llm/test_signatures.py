import random

import numpy as np
from pyspark.sql import functions as F

from gridpulse.llm.signatures import BINS, likeness, signature
from tests.llm.builders import documents, prose


def shared(a, b, size=5):
    """Share of five-word runs that two texts have in common, counted one by one."""
    runs = lambda t: {tuple(w[i : i + size]) for w in [(t or "").lower().split()] for i in range(max(1, len(w) - size + 1))}
    return len(runs(a) & runs(b)) / len(runs(a) | runs(b))


def test_likeness_is_near_the_shared_part(spark):
    choose, rows = random.Random(3), []
    for n in [1, 3, 5, 6, 9, 20, 60, 300, 300, 300, 3000] * 8:
        words = prose(len(rows), n).split()
        cut = choose.randrange(n + 1)
        rows.append((" ".join(words), " ".join(words[:cut]) + " " + prose(10_000 + len(rows), n - cut)))
    pairs = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", likeness(signature(F.col("a")), signature(F.col("b"))).alias("found")
    )
    errors = np.array([r.found - shared(r.a, r.b) for r in pairs.collect()])
    assert np.abs(errors).max() < 0.13 and np.sqrt((errors**2).mean()) < 0.035 and abs(errors.mean()) < 0.01


def test_equal_texts_have_equal_fingerprints(spark):
    long = prose(1, 200_000)
    docs = documents(spark, [(1, long), (2, prose(2, 40)), (3, long.upper()), (4, prose(2, 40))])
    found = docs.withColumn("label", signature(F.col("text"))).collect()
    of_text = {}
    for r in found:
        assert len(r.label) == BINS and of_text.setdefault(" ".join((r.text or "").lower().split()), r.label) == r.label
    assert len(set(of_text.values())) == len(of_text)
    assert docs.limit(0).select(signature(F.col("text"))).count() == 0
    pair = spark.createDataFrame([(found[0].label, found[0].label), (None, found[0].label), (None, None)], "a string, b string")
    assert [r[0] for r in pair.select(likeness(F.col("a"), F.col("b"))).collect()] == [1.0, None, None]
