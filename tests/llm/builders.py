"""Small tables of made-up texts for the corpus operators' tests."""

import random

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti", "vu", "ze") for b in ("n", "rt", "s", "lm", "k", "")]

#: Rows that every operator must take: null and empty texts, blanks only, no letters, a null id, a repeated row.
ODD_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "123 !? 45"),
    (None, "a text without an id"),
    (9005, "one"),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (9007, "é漢字 🙂 x\x00y"),
]


def prose(seed: int, n: int) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + choose.choice(WORDS) for _ in range(n))


def documents(spark, rows, odd=True):
    """``doc_id, text`` with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1.5, 7) for i, t in [*rows, *(ODD_ROWS if odd else [])]]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, score double, n_words long")
