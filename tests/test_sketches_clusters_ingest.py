"""Jobs without reference SQL, checked against brute force or exact counts."""

import math

from pyspark.sql import functions as F

from gridpulse.functions.grid import cell_id
from gridpulse.operators.clusters import connected_cells
from gridpulse.plans import activity_jobs, grid_jobs, ingest_jobs
from gridpulse.sources import messages
from gridpulse.sources.posts import accepted_posts
from gridpulse.sources.tables import read_table


def brute_clusters(cells, n_cols=72, n_rows=36):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for c in cells:
        row, col = divmod(c, n_cols)
        for nb in (row * n_cols + (col + 1) % n_cols, (row + 1) * n_cols + col if row + 1 < n_rows else None):
            if nb is not None and nb in parent:
                a, b = find(c), find(nb)
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    return {c: min(g) for g in groups.values() for c in g}


def test_clusters_match_union_find(spark):
    cells = [0, 71, 72, 143, 500, 501, 573, 2591, 2520, 1000, 1002, 36 * 72 - 72]
    active = spark.createDataFrame([(c, 1) for c in cells], "cell_id int, activity long")
    got = {r.cell_id: r.cluster_id for r in connected_cells(active).collect()}
    assert got == brute_clusters(set(cells))


def test_hotspots_on_tables(spark, small_dir):
    got = activity_jobs.hotspot_clusters(spark, small_dir).collect()
    assert {r.cell_id: r.cluster_id for r in got} == brute_clusters({r.cell_id for r in got})
    assert all(r.activity >= 1 for r in got)


def test_distinct_users_within_five_percent(spark, odd_dir):
    got = {r.cell_id: r.users for r in grid_jobs.approx_distinct_users_per_cell(spark, odd_dir).collect()}
    posts = accepted_posts(read_table(spark, odd_dir, "geo_posts"))
    exact = {
        r.c: r.n
        for r in posts.groupBy(cell_id(F.col("lat"), F.col("lon")).alias("c"))
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - n) <= math.ceil(0.05 * n) for c, n in exact.items())


def test_lag_quantiles_rank_bounds(spark, odd_dir):
    got = {r.quantile: r.lag_s for r in grid_jobs.arrival_lag_quantiles(spark, odd_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    posts = accepted_posts(read_table(spark, odd_dir, "geo_posts"))
    delays = sorted(
        (r.received_at - r.created_at).total_seconds()
        for r in posts.select("created_at", "received_at").collect()
        if r.received_at >= r.created_at
    )
    n = len(delays)
    for q, v in got.items():
        assert sum(d <= v for d in delays) >= (q - 0.001) * n
        assert sum(d < v for d in delays) <= (q + 0.001) * n


def test_lag_quantiles_empty(spark, scratch):
    from gridpulse.operators.sketches import delay_quantiles

    empty = spark.createDataFrame([], "created_at timestamp, received_at timestamp")
    rows = delay_quantiles(empty).collect()
    assert len(rows) == 4 and all(r.lag_s is None for r in rows)


def test_heavy_hitters_exact_threshold(spark, small_dir):
    got = {r.cell_id: r.approx_posts for r in grid_jobs.heavy_hitter_cells(spark, small_dir).collect()}
    counts = {r.cell_id: r.activity for r in grid_jobs.cell_counts(spark, small_dir).collect()}
    total = sum(counts.values())
    assert got == {c: n for c, n in counts.items() if n >= 0.01 * total}


# Made-up bus messages: posts, notices and broken payloads.
PAYLOADS = [
    (1, '{"id": 11, "created_at": "2026-03-02T14:00:05.123Z", "user": {"id": 5}, "geo": {"lat": 1.5, "lon": 2.5}, "text": "caf\\u00e9", "lang": "fr"}'),
    (2, '{"geo":{"lat":1.5,"lon":2.5},"created_at":"2026-03-02T14:00:06.000Z","id":12,"user":{"id":6},"text":"x"}'),
    (3, '{"id": "13", "created_at": "2026-03-02T14:00:05.123Z"}'),
    (4, '{"id": 14, "created_at": "2026-03-02 14:00:05"}'),
    (5, '{"delete": {"status": {"id": 11, "user_id": 5}, "timestamp_ms": "1"}}'),
    (6, '{"limit": {"track": 3}}'),
    (7, '{"id": 15, "created_at": "2026-03-02T14:00:05.123Z", "geo": {"lat": "1.5", "lon": 2}'),
    (8, None),
    (9, ""),
    (10, '{"id": 11, "created_at": "2026-03-02T14:00:05.123Z", "user": {"id": 5}, "geo": {"lat": 1.5, "lon": 2.5}, "text": "café", "lang": "fr"}'),
    (11, '{"id": 16, "created_at": "2026-03-02T14:00:07.000Z", "geo": {"lat": "1.5", "lon": 2}, "user": {"id": 1}}'),
    (12, '{"id": 17, "created_at": "2026-03-02T14:00:07.000Z", "geo": {"lat": 95, "lon": 2}, "user": {"id": 1}}'),
    (13, '{"id": 18, "created_at": "2026-03-02T14:00:07.000Z", "geo": {}, "user": {"id": 1}}'),
]


def test_message_ingest(spark, scratch):
    import datetime as dt

    rows = [(o, dt.datetime(2026, 3, 2, 14, 0, o), p) for o, p in PAYLOADS]
    df = spark.createDataFrame(rows, "msg_offset long, arrived_at timestamp, payload string")
    parsed = messages.parse_messages(df)
    posts = {r.post_id: r for r in messages.message_posts(parsed).collect()}
    assert sorted(posts) == [11, 12, 16, 17, 18]
    assert posts[11].text == "café" and (posts[11].lat, posts[11].lon) == (1.5, 2.5) and posts[11].user_id == 5
    assert (posts[16].lat, posts[16].lon) == (None, None)
    assert (posts[17].lat, posts[17].lon) == (None, None)
    reasons = {r.msg_offset: r.reason for r in messages.message_rejects(parsed).collect()}
    assert reasons == {3: "bad_id", 4: "bad_created_at", 5: "delete", 6: "limit", 7: "malformed", 8: "empty", 9: "empty"}


def test_message_ingest_job_writes_tables(spark, small_dir, scratch):
    posts = ingest_jobs.ingest_post_messages(spark, small_dir, out_dir=f"{scratch}/m")
    assert posts.count() == posts.select("post_id").distinct().count()
    quarantine = spark.read.parquet(f"{scratch}/m/quarantine")
    total = read_table(spark, small_dir, "feed_messages").count()
    good = messages.parse_messages(read_table(spark, small_dir, "feed_messages")).where("reason IS NULL").count()
    assert quarantine.count() + good == total


def test_quarantine_job_writes_both_tables(spark, odd_dir, scratch):
    from gridpulse.sources.posts import reject_reason

    rejects = grid_jobs.quarantine_invalid_posts(spark, odd_dir, out_dir=f"{scratch}/q")
    posts = spark.read.parquet(f"{scratch}/q/posts")
    raw = read_table(spark, odd_dir, "geo_posts")
    valid = raw.where(reject_reason().isNull())
    assert posts.count() == posts.select("post_id").distinct().count() == valid.select("post_id").distinct().count()
    assert rejects.count() + posts.count() == raw.count()


def test_extra_fields_and_trailing_text_of_messages(spark):
    from gridpulse.sources.messages import parse_messages

    post = '"id": 5, "created_at": "2026-03-02T14:00:05.123Z"'
    payloads = {
        "{%s, \"limit\": 3}" % post: None,
        "{%s, \"delete\": {}}" % post: None,
        "{%s} and more" % post: "malformed",
        "{%s}, {}" % post: "malformed",
        '{"limit": {"track": 1}}': "limit",
        '{"delete": {"status": {"id": 1}}}': "delete",
    }
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_offset long, payload string")
    assert {r.payload: r.reason for r in parse_messages(rows).collect()} == payloads
