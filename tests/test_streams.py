"""Streaming jobs on small made-up feeds split into files (one file per micro-batch)."""

import random

import pytest
from pyspark.sql import functions as F

from gridpulse.operators import activity
from gridpulse.plans import stream_jobs
from gridpulse.sources.posts import accepted_posts, within_late_limit
from gridpulse.sources.update_log import latest_per_cell
from gridpulse.sources.schemas import GEO_POSTS, POST_DELETES
from gridpulse.streaming.live_map import LiveMapSink, read_snapshot, read_update_log
from gridpulse.streaming.purge import superseded_days
from tests.builders import CELL_POINTS, at, post, posts_df, utc, write_files
from tests.test_windows import expected_sliding

FILES = [
    [post(1, 471, 0), post(2, 471, 1), post(3, 471, 2), post(4, 669, 4)],
    [post(5, 471, 30)],
    [post(6, 471, 60)],
    [post(7, 1260, 200)],
]


def seconds(ts):
    return round((utc(ts) - at(0)).total_seconds())


def keyed(df, key="cell_id"):
    return {(r[key], seconds(r.window_end)): r.activity for r in df.collect()}


def test_sliding_resumes_after_stop(spark, scratch):
    src, out = f"{scratch}/feed", f"{scratch}/job"
    write_files(spark, src, FILES[:2])
    kw = dict(source=src, max_files_per_trigger=1, late_limit_seconds=0, wait_seconds=0, close=False)
    first = stream_jobs.sliding_activity(spark, "unused", out, **kw)
    written_before = {k: v for k, v in keyed(first).items()}
    write_files(spark, src, FILES[2:])
    got = keyed(stream_jobs.sliding_activity(spark, "unused", out, **kw))
    assert got == expected_sliding()
    assert all(got[k] == v for k, v in written_before.items())
    again = stream_jobs.sliding_activity(spark, "unused", out, **kw)
    assert again.count() == len(got)


def test_every_batch_of_a_long_feed_stays_small(spark, scratch):
    """State has a row per cell and pane, not per post, in no more partitions than there are cores."""
    src, out = f"{scratch}/feed", f"{scratch}/job"
    # Each file brings 30 new posts of one cell and pane, and 10 of the file before once more.
    write_files(spark, src, [[post(i, 471, i % 3) for i in range(30 * k - 10 * (k > 0), 30 * k + 30)] for k in range(3)])
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    spark.conf.set(partitions, 16)
    try:
        stream_jobs.sliding_activity(spark, "unused", out, source=src, max_files_per_trigger=1, close=False)
        assert spark.conf.get(partitions) == "16"
        kept = spark.read.format("state-metadata").load(f"{out}/checkpoint").collect()
        assert {r.numPartitions for r in kept} == {spark.sparkContext.defaultParallelism}
        state = spark.read.format("statestore")
        assert sum(state.option("operatorId", r.operatorId).load(f"{out}/checkpoint").count() for r in kept) == 1
        got = keyed(stream_jobs.sliding_activity(spark, "unused", out, source=src, max_files_per_trigger=1))
    finally:
        spark.conf.set(partitions, before)
    assert got == {(471, e): 90 for e in range(3, 63, 3)}


def test_decay_closes_with_end_tick(spark, scratch):
    src = f"{scratch}/feed"
    write_files(spark, src, FILES)
    got = keyed(stream_jobs.activity_decay(spark, "unused", f"{scratch}/job", source=src, max_files_per_trigger=1,
                                           late_limit_seconds=0, wait_seconds=0))
    assert got[(669, 66)] == 0 and got[(471, 123)] == 0 and got[(1260, 261)] == 0
    batch = accepted_posts(posts_df(spark, [r for f in FILES for r in f]))
    assert got == keyed(activity.decay_rows(batch))


def made_up_feed(n=600, seed=3):
    """Posts over ten minutes in six cells, delivered in arrival order with copies,
    a few late or skewed clocks, and rows without a usable position."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        created = rnd.randint(0, 600) + rnd.choice([0, 0, 0, 0.5])
        lag = rnd.choice([0.2, 1, 3, 30, 90, 700, -5])
        cell = rnd.choice(list(CELL_POINTS))
        text = rnd.choice(["rain and sun", "Rain RAIN", None, "café, crème", "the the sun"])
        r = post(1000 + i, cell, created, created + lag, text=text, user=rnd.randint(1, 20))
        if i % 50 == 0:
            r = r[:4] + (None,) + r[5:]
        if i % 70 == 0:
            r = r[:4] + ((float("nan"), 3.0),) + r[5:]
        rows.append(r)
    rows.sort(key=lambda r: r[2])
    for j in range(0, n, 9):
        k = min(n - 1, j + rnd.randint(1, 60))
        rows.insert(k, rows[j])
    return rows


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    rows = made_up_feed()
    folder = str(tmp_path_factory.mktemp("feed") / "posts")
    write_files(spark, folder, [rows[i: i + 150] for i in range(0, len(rows), 150)])
    return folder, rows


def counted_batch(spark, rows):
    raw = posts_df(spark, rows)
    return accepted_posts(raw.where(within_late_limit(600)))


def test_sliding_stream_equals_batch(spark, scratch, feed_dir):
    folder, rows = feed_dir
    got = keyed(stream_jobs.sliding_activity(spark, "unused", f"{scratch}/j", source=folder, max_files_per_trigger=1))
    want = keyed(activity.sliding_activity(counted_batch(spark, rows)))
    assert got == want
    assert sum(got.values()) == 20 * counted_batch(spark, rows).count()


def test_tumbling_and_decay_stream_equal_batch(spark, scratch, feed_dir):
    folder, rows = feed_dir
    panes = stream_jobs.tumbling_counts(spark, "unused", f"{scratch}/t", source=folder, max_files_per_trigger=2)
    got = {(r.cell_id, seconds(r.window_start)): r.activity for r in panes.collect()}
    batch = counted_batch(spark, rows)
    want = {}
    for r in batch.collect():
        key = (int([c for c, p in CELL_POINTS.items() if p == (r.lat, r.lon)][0]), int((utc(r.created_at) - at(0)).total_seconds() // 3 * 3))
        want[key] = want.get(key, 0) + 1
    assert got == want
    decay = stream_jobs.activity_decay(spark, "unused", f"{scratch}/d", source=folder, max_files_per_trigger=1)
    assert keyed(decay) == keyed(activity.decay_rows(batch))


def test_totals_dedup_and_points(spark, scratch, feed_dir):
    folder, rows = feed_dir
    totals = stream_jobs.stream_cell_totals(spark, "unused", f"{scratch}/c", source=folder, max_files_per_trigger=1)
    batch = accepted_posts(posts_df(spark, rows))
    want = {r.cell_id: r["count"] for r in activity.keyed(batch).groupBy("cell_id").count().collect()}
    assert {r.cell_id: r.activity for r in totals.collect()} == want
    clean = stream_jobs.deduplicate_posts(spark, "unused", f"{scratch}/u", source=folder, max_files_per_trigger=1)
    assert clean.count() == clean.select("post_id").distinct().count() == len({r[0] for r in rows})
    dots = stream_jobs.stream_recent_points(spark, "unused", f"{scratch}/p", source=folder, max_files_per_trigger=3)
    located = [r for r in rows if r[4] is not None and r[4][0] == r[4][0]]
    assert dots.count() == len(located)


def test_dedup_survives_restart(spark, scratch):
    src, out = f"{scratch}/feed", f"{scratch}/job"
    first = [post(1, 471, 0, 1), post(2, 669, 1, 2)]
    write_files(spark, src, [first])
    stream_jobs.deduplicate_posts(spark, "unused", out, source=src, max_files_per_trigger=1)
    write_files(spark, src, [[first[0], post(3, 471, 5, 6)], [first[1]]])
    clean = stream_jobs.deduplicate_posts(spark, "unused", out, source=src, max_files_per_trigger=1)
    assert sorted(r.post_id for r in clean.collect()) == [1, 2, 3]


def test_deleted_posts_stay_away(spark, scratch):
    posts, notices, out = f"{scratch}/feed", f"{scratch}/notices", f"{scratch}/job"
    day = 86_400
    run = lambda: sorted(
        r.post_id
        for r in stream_jobs.purge_deleted_posts(
            spark, "unused", out, source=posts, notices=notices, max_files_per_trigger=1
        ).collect()
    )
    notice = lambda post_id: [(post_id, at(9))]
    write_files(spark, posts, [[post(1, 471, 0), post(2, 669, 1)], [post(3, 471, day), post(4, 471, 2 * day)], [post(1, 471, 0)]])
    write_files(spark, notices, [notice(5), notice(1), notice(99), notice(4)], POST_DELETES)
    assert run() == [2, 3]  # 1 was stored, then deleted, then delivered again; 4 was alone on its day
    write_files(spark, posts, [[post(5, 471, 3), post(6, 471, day), post(4, 471, 2 * day)]])
    write_files(spark, notices, [notice(3)], POST_DELETES)
    assert run() == [2, 6]  # the notice for 5 came first
    assert run() == [2, 6]
    left = {(r.batch, r.day) for r in spark.read.parquet(f"{out}/posts").select("batch", F.col("day").cast("string")).distinct().collect()}
    replaced = {(r.batch, r.day) for r in superseded_days(spark, out).collect()}
    assert len(left - replaced) == 2 and all(batch < 4 for batch, _ in left & replaced)


def test_live_map_snapshot_and_log(spark, scratch, feed_dir):
    folder, rows = feed_dir
    out = f"{scratch}/live"
    snap = stream_jobs.stream_activity_snapshot(spark, "unused", out, source=folder, max_files_per_trigger=1)
    batch = counted_batch(spark, rows)
    e = max((utc(r.created_at) - at(0)).total_seconds() for r in batch.collect())
    e_end = (int(e) // 3 + 1) * 3
    want = {r.cell_id: r.activity for r in activity.live_snapshot(batch, at(e_end)).collect()}
    got = {r.cell_id: r.activity for r in snap.collect()}
    assert len(got) == 2592
    assert {c: a for c, a in got.items() if a} == want
    log = read_update_log(spark, f"{out}/map")
    current = {r.cell_id: r.activity for r in latest_per_cell(log).collect()}
    assert {c: a for c, a in current.items() if a} == want
    rejects = spark.read.parquet(f"{out}/rejects/out")
    reasons = {r.reason for r in rejects.select("reason").distinct().collect()}
    assert {"no_location", "not_a_number", "too_late", "clock_skew"} <= reasons


def test_live_map_restart_gives_same_table(spark, scratch, feed_dir):
    folder, rows = feed_dir
    src = f"{scratch}/feed"
    chunks = [rows[i: i + 150] for i in range(0, len(rows), 150)]
    write_files(spark, src, chunks[:2])
    out = f"{scratch}/live"
    stream_jobs.stream_activity_snapshot(spark, "unused", out, source=src, max_files_per_trigger=1)
    write_files(spark, src, chunks[2:])
    resumed = stream_jobs.stream_activity_snapshot(spark, "unused", out, source=src, max_files_per_trigger=1)
    whole = stream_jobs.stream_activity_snapshot(spark, "unused", f"{scratch}/w", source=folder)
    assert sorted(resumed.collect()) == sorted(whole.collect())


def test_live_map_cells_fall_to_zero(spark, scratch):
    src, out = f"{scratch}/feed", f"{scratch}/live"
    write_files(spark, src, FILES)
    snap = stream_jobs.stream_activity_snapshot(spark, "unused", out, source=src, max_files_per_trigger=1,
                                                late_limit_seconds=0)
    before = sorted(snap.collect())
    assert {r.cell_id: r.activity for r in snap.where("activity > 0").collect()} == {1260: 1}
    log = read_update_log(spark, f"{out}/map")
    final = {r.cell_id: (r.activity, seconds(r.batch_time)) for r in latest_per_cell(log).collect()}
    assert final == {471: (0, 201), 669: (0, 201), 1260: (1, 201)}
    history = sorted((r.batch_id, r.cell_id, r.activity) for r in log.collect())
    assert history[0][1:] == (471, 3) and (0, 669, 1) in history
    again = stream_jobs.stream_activity_snapshot(spark, "unused", out, source=src, max_files_per_trigger=1,
                                                 late_limit_seconds=0)
    assert sorted(again.collect()) == before
    assert sorted((r.batch_id, r.cell_id, r.activity) for r in read_update_log(spark, f"{out}/map").collect()) == history


def test_wall_clock_ticks_schema(spark):
    from gridpulse.streaming.feeds import wall_clock_ticks

    ticks = wall_clock_ticks(spark)
    assert ticks.isStreaming and [f.name for f in ticks.schema.fields] == ["ts"]


def test_heavily_redelivered_post_counts_once(spark, scratch, small_dir):
    hot = post(9, 471, 10, 11)
    files = [[hot] * 200 + [post(1, 669, 12, 13)], [hot] * 150 + [post(2, 669, 20, 21)]]
    src = f"{scratch}/feed"
    write_files(spark, src, files)
    got = keyed(stream_jobs.sliding_activity(spark, "unused", f"{scratch}/j", source=src, max_files_per_trigger=1))
    assert {a for (c, _), a in got.items() if c == 471} == {1}
    assert len([k for k in got if k[0] == 471]) == 20
    words = stream_jobs.windowed_top_words(
        spark, small_dir, f"{scratch}/w", source=src, max_files_per_trigger=1
    )
    assert words.count() == 0
    snap = stream_jobs.stream_activity_snapshot(spark, "unused", f"{scratch}/m", source=src, max_files_per_trigger=1)
    assert {r.cell_id: r.activity for r in snap.where("activity > 0").collect()} == {471: 1, 669: 2}


def test_live_map_follows_the_clock(spark, scratch):
    import datetime as dt
    import time

    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    # Made-up posts created just now, and one posted a minute and a half ago.
    rows = [
        (1, now - dt.timedelta(seconds=5), now, 1, (59.33, 18.07), None, "en"),
        (2, now - dt.timedelta(seconds=4), now, 1, (59.33, 18.07), None, "en"),
        (3, now - dt.timedelta(seconds=90), now, 1, (40.71, -74.01), None, "en"),
    ]
    src, out = f"{scratch}/feed", f"{scratch}/live"
    write_files(spark, src, [rows])
    query = stream_jobs.start_live_map(spark, src, out, trigger_seconds=1)
    try:
        # The heartbeat never runs dry: wait (at most two minutes) for a few batches.
        deadline = time.time() + 120
        while time.time() < deadline and (query.lastProgress or {}).get("batchId", -1) < 3:
            query.awaitTermination(2)
        assert query.exception() is None
    finally:
        query.stop()
    snap = {r.cell_id: r.activity for r in read_snapshot(spark, f"{out}/map").where("activity > 0").collect()}
    assert snap == {471: 2}


def shuffled_feed(spark, odd_dir, folder):
    """The raw feed in four files, each with posts from all over the hour."""
    raw = spark.read.schema(GEO_POSTS).parquet(f"{odd_dir}/geo_posts.parquet")
    for k in range(4):
        raw.where(F.pmod(F.xxhash64("post_id", "text"), F.lit(4)) == k).coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.mark.parametrize(
    "job", ["sliding_activity", "tumbling_counts", "windowed_top_words", "box_sliding_activity", "deduplicate_posts", "stream_cell_totals"]
)
def test_order_of_arrival_changes_nothing(spark, odd_dir, scratch, job):
    run = getattr(stream_jobs, job)
    once = run(spark, odd_dir, f"{scratch}/once")
    feed = shuffled_feed(spark, odd_dir, f"{scratch}/feed")
    parts = run(spark, odd_dir, f"{scratch}/parts", source=feed, max_files_per_trigger=1)
    if job == "deduplicate_posts":  # whichever copy of a post stays
        parts, once = parts.select("post_id"), once.select("post_id")
    assert sorted(map(str, parts.collect())) == sorted(map(str, once.collect()))


def test_posts_after_a_finished_run_still_count(spark, scratch):
    src, out = f"{scratch}/feed", f"{scratch}/job"
    write_files(spark, src, FILES)
    stream_jobs.sliding_activity(spark, "unused", out, source=src)
    write_files(spark, src, [[post(50, 471, 3600)]])
    got = keyed(stream_jobs.sliding_activity(spark, "unused", out, source=src))
    late = {(1260, e): 1 for e in range(201, 261, 3)} | {(471, e): 1 for e in range(3603, 3663, 3)}
    assert got == expected_sliding() | late


def test_posts_too_late_to_count_stop_the_run(spark, scratch):
    src, out = f"{scratch}/feed", f"{scratch}/job"
    write_files(spark, src, [[post(1, 471, 7200)]])
    stream_jobs.sliding_activity(spark, "unused", out, source=src)
    write_files(spark, src, [[post(2, 471, 0)]])
    for _ in range(2):  # a repeated run has not got the post back
        with pytest.raises(RuntimeError, match="came after their windows had closed"):
            stream_jobs.sliding_activity(spark, "unused", out, source=src)
    assert stream_jobs.sliding_activity(spark, "unused", f"{scratch}/rebuilt", source=src).count() == 40


def test_posts_too_late_in_an_early_batch_stop_the_run(spark, scratch):
    days = 86_400
    times = [9 * days, 9 * days + 1, 9 * days + 2, 0, *range(9 * days + 3, 9 * days + 7)]
    write_files(spark, f"{scratch}/feed", [[post(i, 471, s)] for i, s in enumerate(times)])
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(kept)
    spark.conf.set(kept, 3)  # so that a few files are a long feed
    try:
        with pytest.raises(RuntimeError, match="came after their windows had closed"):
            stream_jobs.sliding_activity(spark, "unused", f"{scratch}/job", source=f"{scratch}/feed", max_files_per_trigger=1)
        assert spark.conf.get(kept) == "3"
    finally:
        spark.conf.set(kept, before)


def test_a_clock_set_back_loses_no_post(spark, scratch):
    """Batches are told apart by whether a post was seen before, not by the order of their times."""
    sink = LiveMapSink(f"{scratch}/map")
    pane = "struct(timestamp_micros(0) as start, timestamp_micros(3000000) as end) as pane"
    for batch, (post_id, new) in enumerate([(1, True), (2, True), (1, False)]):
        rows = spark.range(1).selectExpr(pane, "471 as cell_id", f"{post_id}L as post_id", f"{str(new).lower()} as is_new")
        sink(rows, batch)
    assert [r.activity for r in read_snapshot(spark, f"{scratch}/map").where("activity > 0").collect()] == [2]
