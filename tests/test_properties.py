"""Invariants over random small feeds (made-up posts), including odd rows."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridpulse.config import ALLOWED_CELL_DEGS
from gridpulse.operators import activity, cells
from gridpulse.sources.posts import accepted_posts, quarantine
from tests.builders import at, posts_df

ODD_POINTS = [(None, None), (float("nan"), 1.0), (91.0, 0.0), (0.0, 200.0), (-0.0, -0.0), (90.0, 180.0), (-90.0, -180.0),
              (5.0, -5.0), (0.0, 180.0)]


def random_feed(seed, n=80):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        created = rnd.choice([rnd.uniform(0, 400), float(rnd.randint(0, 400))])
        if rnd.random() < 0.2:
            lat, lon = rnd.choice(ODD_POINTS)
        else:
            lat, lon = rnd.uniform(-90, 90), rnd.uniform(-180, 180)
        geo = None if lat is None and rnd.random() < 0.5 else (lat, lon)
        rows.append((i, at(created), at(created + rnd.choice([0, 2, -3])), rnd.randint(1, 5), geo, "x", "en"))
    rows += rnd.sample(rows, 10)
    return rows


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10_000), st.sampled_from([5, 10, 90]))
def test_count_invariants(spark, seed, s):
    feed = random_feed(seed)
    posts = accepted_posts(posts_df(spark, feed))
    n = posts.count()
    counts = cells.cell_counts(posts, s)
    assert (counts.agg(F.sum("activity")).first()[0] or 0) == n
    dense = cells.zero_fill(counts, spark, s)
    c, r = 360 // s, 180 // s
    assert dense.count() == c * r
    assert (dense.agg(F.sum("activity")).first()[0] or 0) == n
    densified = cells.densify(posts, spark, s)
    assert densified.count() == n + dense.where("activity = 0").count()
    if s == 5:
        sliding = activity.sliding_activity(posts)
        assert (sliding.agg(F.sum("activity")).first()[0] or 0) == 20 * n
        history = activity.replay_history(posts)
        last = {}
        seen = {}
        for row in sorted(history.collect(), key=lambda r: r.batch_time):
            last[row.cell_id] = row.activity
            seen[(row.cell_id, row.batch_time)] = row.activity
        assert all(v == 0 for v in last.values())
        for row in sliding.collect():
            earlier = [t for (cid, t), _ in seen.items() if cid == row.cell_id and t <= row.window_end]
            assert seen[(row.cell_id, max(earlier))] == row.activity


def test_multi_resolution_sums(spark):
    posts = accepted_posts(posts_df(spark, random_feed(7, 200)))
    n = posts.count()
    per_size = {r.cell_deg: r.total for r in cells.multi_resolution_counts(posts).groupBy("cell_deg").agg(
        F.sum("activity").alias("total")).collect()}
    assert per_size == {s: n for s in ALLOWED_CELL_DEGS}
    for s in (2, 45):
        direct = {r.cell_id: r.activity for r in cells.cell_counts(posts, s).collect()}
        rolled = {r.cell_id: r.activity for r in cells.multi_resolution_counts(posts).where(F.col("cell_deg") == s).collect()}
        assert rolled == direct


def test_quarantine_reasons_first_match(spark):
    rows = [
        (1, at(0), at(1), 1, None, "a", "en"),
        (2, at(0), at(1), 1, (float("nan"), 200.0), "a", "en"),
        (3, at(0), at(1), 1, (95.0, 0.0), "a", "en"),
        (4, at(5), at(1), 1, (1.0, 1.0), "a", "en"),
        (5, at(0), at(1), 1, (1.0, 1.0), "a", "en"),
        (5, at(0), at(1), 1, (1.0, 1.0), "a", "en"),
        (5, at(0), at(1), 1, (1.0, 1.0), "a", "en"),
        (4, at(5), at(1), 1, (1.0, 1.0), "a", "en"),
        (6, at(0), at(1), 1, (1.0, None), "a", "en"),
    ]
    clean, rejects = quarantine(posts_df(spark, rows))
    got = sorted((r.post_id, r.reason) for r in rejects.collect())
    assert got == [(1, "no_location"), (2, "not_a_number"), (3, "out_of_range"), (4, "clock_skew"),
                   (4, "clock_skew"), (5, "duplicate"), (5, "duplicate"), (6, "no_location")]
    assert [r.post_id for r in clean.collect()] == [5]


def test_quarantine_splits_many_copies(spark):
    rows = [(5, at(0), at(1), 1, (1.0, 1.0), "a", "en")] * 23 + [(6, at(0), at(1), 1, (2.0, 1.0), "a", "en")] * 2
    _, rejects = quarantine(posts_df(spark, rows), chunk=5)
    got = {r.post_id: r["count"] for r in rejects.groupBy("post_id").count().collect()}
    assert got == {5: 22, 6: 1}
