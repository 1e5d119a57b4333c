import re

import numpy as np
import xxhash

from gridpulse.llm.bktree import Forest, merge
from gridpulse.llm.near_copies import fingerprint, keep_first_copies, near_copies
from gridpulse.llm.repeats import WINDOW, remove_repeats
from tests.llm.builders import ODD_ROWS, documents, prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count_of_bits():
    for text in [prose(1, 200), "One two", "A b c\n d", "", *(t or "" for _, t in ODD_ROWS)]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_trees_find_every_pair_within_the_radius():
    random = np.random.default_rng(5)
    centres = random.integers(0, 2**64, 20, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (400, 3)).astype(np.uint64)
    codes = np.unique(random.choice(centres, 400) ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    trees = np.arange(len(codes)) % 3
    forest = Forest(codes, trees)
    tree_of = dict(zip(codes.tolist(), trees.tolist()))
    found = {frozenset((int(forest.codes[a]), int(forest.codes[b]))) for x, y in forest.near(3) for a, b in zip(x, y)}
    values = codes.tolist()
    assert found == {
        frozenset((a, b)) for i, a in enumerate(values) for b in values[:i]
        if tree_of[a] == tree_of[b] and (a ^ b).bit_count() <= 3
    }


def test_merge_leads_to_the_smallest_of_a_group():
    parent = merge(np.arange(8), np.array([7, 5, 3]), np.array([5, 3, 1]))
    assert parent.tolist() == [0, 1, 2, 1, 4, 1, 6, 1]


def test_near_copies_are_grouped_through_links(spark):
    base = prose(3, 400).split()
    rows = [(i, " ".join(base[:i] + ["changed"] + base[i:])) for i in range(1, 30)]
    rows += [(100 + i, prose(100 + i, 100)) for i in range(30)] + [(200, rows[0][1].upper())]
    docs = documents(spark, rows)
    found = {(r.doc_id, r.fingerprint): r.component_id for r in near_copies(docs).collect()}
    codes = {(i, f"{plain_fingerprint(t):016x}") for i, t in [*rows, *ODD_ROWS] if i is not None}
    assert set(found) == codes
    group = {k: k[0] for k in codes}
    while True:  # spread the smallest id over links until nothing changes
        new = {a: min(g for b, g in group.items() if (int(a[1], 16) ^ int(b[1], 16)).bit_count() <= 3) for a in group}
        if new == group:
            break
        group = new
    assert found == group
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *group.values()}
    assert near_copies(docs.limit(0)).count() == 0


def expected_texts(rows):
    """Window by window: what is left of each text, for rows with different ids."""
    first, kept = {}, {}
    for doc, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - WINDOW + 1):
            if first.setdefault(tuple(words[k : k + WINDOW]), (doc, k)) != (doc, k):
                gone[k : k + WINDOW] = [True] * WINDOW
        kept[doc] = " ".join(w for w, g in zip(words, gone) if not g)
    return kept


def test_repeats_match_a_search_window_by_window(spark):
    passage, short = prose(1, 60), prose(2, WINDOW - 1)
    rows = [(i, f"{prose(10 + i, 15 + i)} {passage}\n{prose(50 + i, 30)} {short}") for i in range(12)]
    rows += [
        (20, "and " * 300), (21, "x " + "and " * 50), (22, "a b c " * 40), (23, f"{passage} {passage}"),
        (24, passage[5:] + " " + prose(60, 3)), (25, prose(1, 20)), (26, prose(1, 21)), (27, prose(70, 3000)),
    ]
    docs = documents(spark, rows)
    found = remove_repeats(docs)
    assert [c for c in found.columns if c in docs.columns] == ["doc_id", "text", "label", "score", "n_words"]
    got = {r.doc_id: r for r in found.where("doc_id is not null").collect()}
    want = expected_texts([*rows, *((i, t) for i, t in ODD_ROWS if i is not None)])
    assert {i: r.kept_text for i, r in got.items()} == want
    assert all(r.n_words - r.n_removed == len(WORD.findall(r.kept_text)) for r in got.values())
    assert got[20].n_removed > 270 and got[25].n_removed == WINDOW
    assert found.count() == docs.count()
    assert remove_repeats(docs.limit(0)).count() == 0


def test_rows_with_one_id_are_not_repeats_of_each_other(spark):
    text = prose(4, 50)
    found = remove_repeats(documents(spark, [(1, text), (1, text)], odd=False)).collect()
    assert [r.kept_text for r in found] == [text, text]
