"""The corpus pipeline on small made-up tables."""

import corpus_pipeline
from tests.llm.builders import ODD_ROWS, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, kept_text string, score double"


def tables(spark, folder, rows):
    """``documents`` with columns whose names the stages use themselves, ``labels`` and ``benchmark``."""
    docs = spark.createDataFrame([(i, t, "en", "x", len(t or ""), 77, "own", 0.25) for i, t in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i, _ in rows if i is not None and i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(800, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_every_stage_takes_effect(spark, scratch):
    passage = prose(801, 60)
    good = [(i, prose(810 + i, 120)) for i in range(40)]
    junk = [(100 + i, "$$$ >>> click ### " * 40 + str(i)) for i in range(40)]
    planted = [
        (50, f"{prose(802, 90)} {passage}"),
        (51, f"  def f(x):\n\treturn x\n{prose(803, 90)}\n\n{passage}\n  last line\n"),
        (52, good[3][1]),
        (53, f"{prose(804, 60)} {prose(800, 30)} {prose(805, 60)}"),
    ]
    docs = tables(spark, scratch, [*good, *junk, *planted])
    stage = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}

    assert ids(stage["quality"](spark, docs, scratch)) == {i for i, _ in good + planted}
    assert ids(stage["near copies"](spark, docs, scratch)) >= {i for i, _ in good} and 52 not in ids(stage["near copies"](spark, docs, scratch))
    assert ids(stage["benchmark leaks"](spark, docs, scratch)) == ids(docs) - {53}

    kept = stage["repeated passages"](spark, docs.where("doc_id < 100"), scratch)
    assert kept.columns == docs.columns
    kept = {r.doc_id: r for r in kept.collect()}
    assert kept[51].text == f"  def f(x):\n\treturn x\n{prose(803, 90)}\n\nlast line\n" and kept[51].n_chars == len(kept[51].text)
    assert kept[50].text == planted[0][1] and 52 not in kept
    assert all((r.n_words, r.kept_text, r.score) == (77, "own", 0.25) for r in kept.values())

    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} == {i for i, _ in good} | {50, 51} and all(r.exact and r.n_pieces for r in found)


def test_odd_rows_and_empty_tables(spark, scratch):
    docs = tables(spark, f"{scratch}/odd", ODD_ROWS)
    for name, stage in corpus_pipeline.STAGES[1:4]:
        left = stage(spark, docs, f"{scratch}/odd")
        assert left.columns == docs.columns and left.where("doc_id is null").count() == 1, name
    tables(spark, f"{scratch}/none", [])
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
