import os
import random
import time
from urllib.parse import quote

import numpy as np
import sentencepiece

from gridpulse.llm.leaks import benchmark_leaks, drop_leaks
from gridpulse.llm.pieces import Pieces, decode_pieces, encode_pieces, read_model
from gridpulse.llm.token_counts import Automaton, count_tokens, read_ranks
from gridpulse.llm.url_rules import judge_urls, rule_table
from tests.llm.builders import ODD_ROWS, documents, prose


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_are_those_of_the_model(spark):
    content = read_model(tokenizer("piece_bpe_32k.model"))
    model, pieces = sentencepiece.SentencePieceProcessor(model_proto=content), Pieces(content)
    choose = random.Random(7)
    texts = ["".join(choose.choice("the ing  and \n\tàé漢🙂#1 international e aa") for _ in range(n)) for n in range(300)]
    texts += ["a" * 3000, " " * 100, " x ", "".join(choose.choice("aeinorst") for _ in range(3000))]
    for text in texts:
        ids = np.frombuffer(pieces.encode([text])[0], np.int32).tolist()
        assert ids == model.encode(text) and pieces.decode(ids) == text
    longest = max(map(len, pieces.stream("the" * 3000)))
    assert longest < 200  # ids leave in small parts, long before the end of the text
    docs = documents(spark, [(1, texts[50])])
    found = decode_pieces(encode_pieces(docs, content), content, column="decoded").collect()
    assert [r.decoded for r in found] == [r.text or "" for r in docs.collect()]
    assert all(r.pieces.exact for r in found) and found[0].pieces.ids == model.encode(texts[50])


def test_token_counts_match_greedy_matching(spark):
    pieces = read_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    longest = max(map(len, pieces))

    def greedy(word):
        n = 0
        while word:
            word = word[next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in pieces or k == 1) :]
            n += 1
        return n

    own = Automaton(frozenset([b"ab", b"abcd", b"bc", b"cde"]))
    assert [own.count(w) for w in (b"abcd", b"abcde", b"abcx", b"abce", b"")] == [1, 2, 3, 3, 0]
    docs = documents(spark, [(1, prose(1, 300)), (2, "antidisestablishment" * 30)])
    for r in count_tokens(docs, pieces).collect():
        words = (r.text or "").split()
        assert tuple(r.tokens) == (len(words), sum(greedy(b" " + w.encode()) for w in words))


def test_longest_url_rule_wins(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "a.b.example.com/": "block"}
    urls = [
        f"http://{host}{path}"
        for host in ("Example.com", "www.example.com", "m.www.example.com", "x.example.com", "notexample.com", "com", "a.b.example.com", "b.example.com", "x.net", "org", "")
        for path in ("", "/", "/en/1?x=/es/", "/en", "/es/", "#/en/")
    ] + [None, "", "no scheme/en/", quote("é") + "://com/é"]
    pages = spark.createDataFrame([(i % 50, u, "x") for i, u in enumerate(urls)], "page_id long, url string, action string")

    def verdict(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest.split("#")[0].split("?")[0].split("/")[0].lower()
        path = rest[len(host) :].split("#")[0].split("?")[0]
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        return host, path, rule, rules.get(rule, "allow")

    found = judge_urls(pages, rule_table(spark, rules), parts=3)
    assert sorted(map(str, ((r.url, r.host, r.path, r.rule, r.verdict) for r in found.collect()))) == sorted(str((u, *verdict(u))) for u in urls)
    assert judge_urls(pages, rule_table(spark, {})).where("rule is null and verdict = 'allow'").count() == len(urls)
    assert judge_urls(pages.limit(0), rule_table(spark, rules)).count() == 0


def test_leaks_with_changed_parameters(spark):
    """Made-up questions, once as they are and once with other names, numbers and units."""
    items = [
        (1, "Tom has 3 apples and buys 5 kg of pears from Anna, then Tom gives 3 apples away. How many are left?"),
        (2, prose(900, 40)), (3, "short one"), (4, None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = "Bob has 7 apples and buys 2 lb of pears from Eve, then Bob gives 7 apples away. How many are left?".replace("lb", "pounds")
    mixed = "Bob has 7 apples and buys 2 kg of pears from Eve, then Jim gives 9 apples away. How many are left?"
    rows = [
        (1, f"{prose(1, 31)} {items[0][1]} {prose(2, 9)}"), (2, f"{prose(3, 12)}\n{changed}"), (3, f"{prose(4, 12)} {mixed}"),
        (4, f"{prose(5, 500)} {items[1][1]}"), (5, items[1][1].upper()), (6, prose(6, 400)), (7, "short one"),
    ]
    docs = documents(spark, rows)
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (4, 2), (5, 2), (7, 3)}
    assert found[1, 1].first_word == 31 and found[1, 1].share == 1
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {3, 6, *(i for i, _ in ODD_ROWS)}
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0 == benchmark_leaks(docs, benchmark.limit(0)).count()


def test_leaks_with_added_and_dropped_words(spark):
    """Made-up questions with a few edits, which leave no half of them in one piece."""
    item = prose(700, 28).split()
    added = [*item[:7], "then", *item[7:14], "also", *item[14:21], "now", *item[21:]]
    dropped = [*item[:7], *item[8:15], *item[16:23], *item[24:]]
    short_parts = [*item[:6], "then", *item[6:10], "also", *item[10:14], "now", *item[14:18], "so", *item[18:22], "too", *item[22:]]
    part = [*item[:9], *prose(701, 30).split()]
    copies = [added, dropped, short_parts, part, [*added, *added]]
    docs = documents(spark, [(i, f"{prose(710 + i, 30)} {' '.join(words)} {prose(720 + i, 30)}") for i, words in enumerate(copies)])
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {0, 1, 2, 4}
    assert found[0].share == found[2].share == found[4].share == 1 and found[1].share == 25 / 28
    assert {found[i].first_word for i in found} == {30}


def test_leaks_of_short_questions_wherever_they_begin(spark):
    """A made-up question of one window, at each place of a text."""
    question = "What is the capital of France?"
    docs = documents(spark, [(i, f"{prose(730, i)} {question} {prose(731, 9)}") for i in range(7)])
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert {(r.doc_id, r.first_word, r.share) for r in benchmark_leaks(docs, benchmark).collect()} == {(i, i, 1.0) for i in range(7)}


def test_leaks_of_questions_without_a_template(spark):
    """Made-up questions of few words, or of hardly any but numbers and names."""
    items = ["Calculate 12 + 7 - 5 * 3", "Compute 15 * 4 + 20 * 3 = ?", "What is 345 + 678?", "Who wrote Hamlet?"]
    other = ["Calculate 13 + 8 - 6 * 4", "What is 346 + 678?", "Who wrote Faust?"]
    docs = documents(spark, [(i, f"{prose(740 + i, 7 + i)} {text} {text if i % 2 else ''} {prose(750, 9)}") for i, text in enumerate(items + other)])
    docs = docs.union(documents(spark, [(99, items[3])], odd=False))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.share) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {*((i, i, 7 + i, 1.0) for i in range(4)), (99, 3, 0, 1.0)}


def test_leaks_in_a_text_that_repeats_a_question_thousands_of_times(spark):
    """A made-up question, over and over in one text of about a megabyte."""
    question = prose(760, 20)
    docs = documents(spark, [(1, f"{prose(761, 5)} " + f"{question} " * 8000), (2, f"{question} {prose(762, 50)} {question}")])
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    began = time.monotonic()
    found = {(r.doc_id, r.item_id, r.first_word, r.share) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, 5, 1.0), (2, 1, 0, 1.0)} and time.monotonic() - began < 60
