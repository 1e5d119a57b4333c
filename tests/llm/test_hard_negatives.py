"""Hard negatives against plain sorting of all scores."""

import random

import pytest
from pyspark.sql import functions as F

from gridpulse.llm import hard_negatives as module
from gridpulse.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score double, a long, rank string"


def table(spark, rows):
    return spark.createDataFrame([(*r, 0.5, 7, "x") for r in rows], SCHEMA).repartition(3)


def plain(rows, is_anchor, positives=5, negatives=10):
    whole = {i: ([int(256 * x // 1) for x in v], label) for i, v, label in rows}
    found = []
    for anchor in filter(is_anchor, whole):
        own, label = whole[anchor]
        score = {i: sum(x * y for x, y in zip(own, v)) for i, (v, _) in whole.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][1] == label][:positives]:
            fits = [i for i in order if whole[i][1] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(anchor, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:negatives])]
    return sorted(found)


def test_negatives_equal_sorting_of_all_scores(spark, monkeypatch):
    monkeypatch.setattr(module, "ROWS_A_BLOCK", 300)
    monkeypatch.setattr(module, "ANCHORS_A_BLOCK", 40)
    choose = random.Random(4)
    near = [[choose.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(900):
        centre = near[i % 4]
        vector = centre if i % 3 == 0 else [x + choose.gauss(0, 0.4) for x in centre]  # a third are copies, so scores tie
        rows.append((i, vector, choose.randrange(3)))
    rows += [(1000, [0.0] * 6, 1), (1001, [1e9, -1e9, 1e9, 3.0, 0.0, 1.0], 0), (1010, [1e6] * 6, 1)]
    odd = [(2000, None, 1), (2010, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (2020, [float("nan")] * 6, 1), (2030, near[0], None),
           (2040, [float("inf")] * 6, 2), (None, near[0], 1), rows[5], rows[10]]
    found = hard_negatives(table(spark, rows + odd), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 10 == 0)


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(0, [], 1), (1, [], 1), (2, [], 2)], [(1, [1.0], 1), (2, [1.0], 2)]])
def test_few_rows(spark, rows):
    found = hard_negatives(table(spark, rows), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i == 0)
