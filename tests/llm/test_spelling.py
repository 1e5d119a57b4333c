"""Spelling variants against comparing every word with every other."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gridpulse.llm.spelling import count_words, one_edit_away, spelling_variants, words_of
from tests.llm.builders import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(n, times=2):
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abÿ", max_size=6), min_size=1))
def test_sorted_search_finds_every_word_one_edit_away(words):
    words = sorted(words)
    shared = [0] + [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(words, words[1:])]
    for i, word in enumerate(words):
        assert list(one_edit_away(words, i, shared, 0)) == [j for j in range(i + 1, len(words)) if one_edit(word, words[j])]


def test_variants_equal_comparing_all_words(spark):
    choose = random.Random(8)
    words = {"".join(choose.choice("abcé") for _ in range(choose.randrange(2, 9))) for _ in range(700)} | {"x" * 3000, "x" * 2999}
    words |= {"chain" + "a" * i for i in range(9)}
    counts = {w: 3 * 2 ** (len(w) - 5) if w.startswith("chain") else choose.choice([3, 3, 5, 10, 40]) for w in words}
    table = spark.createDataFrame([(w, n, 1, "x") for w, n in counts.items()], "word string, n long, size int, form string")
    found = spelling_variants(table)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain(counts) and len(rows) == len(counts)


def test_words_of_whole_texts(spark):
    long = "Colour " * 60_000 + "École école color1color"
    docs = documents(spark, [(1, long), (2, "color's COLOR")])
    counts = {r.word: r.n for r in count_words(words_of(docs), least_length=5, least_count=1).collect()}
    assert counts["colour"] == 60_000 and counts["color"] == 4 and counts["école"] == counts["École"] == 1
    assert spelling_variants(count_words(words_of(docs.limit(0)))).count() == 0
