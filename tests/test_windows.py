"""Batch window operators on small hand-built feeds."""

from collections import Counter

from pyspark.sql import functions as F

from gridpulse.operators import activity, words
from gridpulse.sources.posts import accepted_posts
from gridpulse.sources.update_log import active_cells, apply_updates, compact, latest_per_cell, peak_activity
from tests.builders import at, post, posts_df, utc

SLIDE_FEED = [post(1, 471, 0), post(2, 471, 1), post(3, 471, 2), post(4, 669, 4), post(5, 471, 30), post(6, 471, 60)]


def expected_sliding():
    rows = {}
    for e in range(3, 31, 3):
        rows[(471, e)] = 3
    for e in range(33, 61, 3):
        rows[(471, e)] = 4
    for e in range(63, 91, 3):
        rows[(471, e)] = 2
    for e in range(93, 121, 3):
        rows[(471, e)] = 1
    for e in range(6, 64, 3):
        rows[(669, e)] = 1
    return rows


def as_seconds(ts):
    return round((utc(ts) - at(0)).total_seconds())


def test_sliding_windows(spark):
    p = accepted_posts(posts_df(spark, SLIDE_FEED))
    got = {(r.cell_id, as_seconds(r.window_end)): r.activity for r in activity.sliding_activity(p).collect()}
    assert got == expected_sliding()
    assert sum(got.values()) == 20 * len(SLIDE_FEED)


def test_decay_reports_one_zero_after_each_run(spark):
    p = accepted_posts(posts_df(spark, SLIDE_FEED))
    got = {(r.cell_id, as_seconds(r.window_end)): r.activity for r in activity.decay_rows(p).collect()}
    want = expected_sliding()
    want[(669, 66)] = 0
    want[(471, 123)] = 0
    assert got == want


def test_replay_history_marks_changes_only(spark):
    p = accepted_posts(posts_df(spark, SLIDE_FEED))
    got = sorted((r.cell_id, as_seconds(r.batch_time), r.activity) for r in activity.replay_history(p).collect())
    assert got == [
        (471, 3, 3), (471, 33, 4), (471, 63, 2), (471, 93, 1), (471, 123, 0), (669, 6, 1), (669, 66, 0)
    ]


def test_trailing_closed_range_and_ties(spark):
    p = accepted_posts(posts_df(spark, SLIDE_FEED))
    got = {r.post_id: r.activity for r in activity.trailing_activity(p).collect()}
    assert [got[i] for i in (1, 2, 3, 5, 6)] == [1, 2, 3, 4, 5]
    ties = accepted_posts(posts_df(spark, [post(i, 1, 0) for i in range(3)]))
    assert sorted(r.activity for r in activity.trailing_activity(ties).collect()) == [3, 3, 3]


def test_trailing_crosses_hour_buckets(spark):
    # Posts around an hour boundary must still see the previous hour's last minute.
    feed = [post(1, 1, 3590), post(2, 1, 3599), post(3, 1, 3600), post(4, 1, 3650), post(5, 1, 3661)]
    p = accepted_posts(posts_df(spark, feed))
    got = {r.post_id: r.activity for r in activity.trailing_activity(p, bucket_seconds=3600).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 2}


def test_redelivered_copies_count_once(spark):
    feed = SLIDE_FEED + [SLIDE_FEED[0], SLIDE_FEED[0]]
    p = accepted_posts(posts_df(spark, feed))
    assert p.count() == len(SLIDE_FEED)


def test_live_snapshot_bounds(spark):
    feed = [post(1, 471, 0), post(2, 471, 59.999), post(3, 471, 60), post(4, 669, 30)]
    p = accepted_posts(posts_df(spark, feed))
    got = {r.cell_id: r.activity for r in activity.live_snapshot(p, at(60)).collect()}
    assert got == {471: 2, 669: 1}


def test_activity_at_unaligned_times(spark):
    feed = [post(i, 471, s) for i, s in enumerate([0, 1, 2, 4.5, 30, 60, 61, 62.5])]
    p = accepted_posts(posts_df(spark, feed))
    times = spark.createDataFrame([(1, at(61.7)), (2, at(62.5)), (3, at(0)), (4, at(3.0))], "q long, t timestamp")
    got = {r.q: r.activity for r in activity.activity_at_times(p, times, "q", "t").collect()}
    def brute(t):
        return sum(1 for s in [0, 1, 2, 4.5, 30, 60, 61, 62.5] if t - 60 <= s < t)
    assert got == {q: brute(t) for q, t in [(1, 61.7), (2, 62.5), (4, 3.0)] if brute(t) > 0}


def test_activity_at_many_times(spark, monkeypatch):
    monkeypatch.setattr(activity, "TIMES_PER_TASK", 20)
    made = [(cell, (i * 37 % 400) / 2) for i in range(300) for cell in (471, 669)[: 1 + i % 2]]
    p = accepted_posts(posts_df(spark, [post(i, cell, s) for i, (cell, s) in enumerate(made)]))
    asked = {q: q * 0.75 for q in range(400)}  # some at the very time of a post, or a minute later
    times = spark.createDataFrame([(q, at(t), f"c{q}") for q, t in asked.items()], "q long, t timestamp, client string")
    got = activity.activity_at_times(p, times, "q", "t", carry=("client",))
    want = {}
    for q, t in asked.items():
        seen = Counter(cell for cell, s in made if t - 60 <= s < t)
        want |= {(q, f"c{q}", cell): (n, max(seen.values())) for cell, n in seen.items()}
    rows = got.collect()
    assert {(r.q, r.client, r.cell_id): (r.activity, r.peak) for r in rows} == want and len(rows) == len(want)
    assert got.rdd.getNumPartitions() >= len(asked) // 20


def test_top_words_ties_and_case(spark):
    feed = [post(1, 471, 0, text="Rain, rain!"), post(2, 471, 1, text="sun café"), post(3, 471, 2, text=None)]
    p = accepted_posts(posts_df(spark, feed)).select(F.lit(471).alias("cell_id"), "text")
    stops = spark.createDataFrame([("the", "en"), (" AND ", None), ("", None)], "word string, lang string")
    counts = words.word_counts(p, stops, ["cell_id"])
    got = [(r.word, r.n, r.rank) for r in words.top_k(counts, ["cell_id"], 2).orderBy("rank").collect()]
    assert got == [("rain", 2, 1), ("café", 1, 2)]


def test_top_words_sharded_ranking_is_exact(spark):
    rows = [(1, f"w{i:03d}", (i * 37) % 11 + 1) for i in range(300)]
    counts = spark.createDataFrame(rows, "cell_id int, word string, n long")
    got = [(r.word, r.n) for r in words.top_k(counts, ["cell_id"], 5, shards=7).orderBy("rank").collect()]
    want = sorted([(w, n) for _, w, n in rows], key=lambda x: (-x[1], x[0]))[:5]
    assert got == want


def test_upsert_and_snapshot(spark):
    log = spark.createDataFrame(
        [(0, 471, 57.5, 17.5, 3, at(0)), (0, 669, 42.5, -72.5, 1, at(0)), (1, 471, 57.5, 17.5, 4, at(3)),
         (2, 669, 42.5, -72.5, 0, at(6))],
        "batch_id long, cell_id int, center_lat double, center_lon double, activity long, batch_time timestamp",
    )
    snap = apply_updates(None, log)
    assert {r.cell_id: r.activity for r in snap.collect()} == {471: 4, 669: 0}
    again = apply_updates(snap, log.where("batch_id = 1"))
    assert sorted(again.collect()) == sorted(snap.collect())
    assert [r.cell_id for r in active_cells(latest_per_cell(log)).collect()] == [471]
    assert peak_activity(latest_per_cell(log)).first().peak == 4
    assert peak_activity(latest_per_cell(log.where("batch_id > 9"))).first().peak == 0
    assert compact(log).count() == 2
    assert compact(log.unionByName(log)).count() == 2


def test_snapshot_table_upsert_is_idempotent(spark, scratch):
    from gridpulse.sources.update_log import create_snapshot_table, upsert_snapshot_table

    log = spark.createDataFrame(
        [(0, 471, 57.5, 17.5, 3, at(0)), (1, 471, 57.5, 17.5, 4, at(3)), (2, 669, 42.5, -72.5, 0, at(6))],
        "batch_id long, cell_id int, center_lat double, center_lon double, activity long, batch_time timestamp",
    )
    path = f"{scratch}/snapshot"
    assert create_snapshot_table(spark, path).count() == 0
    first = sorted(upsert_snapshot_table(spark, path, log.where("batch_id < 2")).collect())
    assert [(r.cell_id, r.activity) for r in first] == [(471, 4)]
    upsert_snapshot_table(spark, path, log)
    again = sorted(upsert_snapshot_table(spark, path, log.where("batch_id = 1")).collect())
    assert [(r.cell_id, r.activity, r.batch_id) for r in again] == [(471, 4, 1), (669, 0, 2)]
    assert create_snapshot_table(spark, path, reset=True).count() == 0
