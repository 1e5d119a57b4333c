"""Moves, fallback positions, snapshot versions, rejects, alerts and retention on made-up rows."""

from datetime import timedelta

from pyspark.sql import functions as F

from gridpulse.operators.alerts import activity_alerts
from gridpulse.operators.moves import cell_to_cell_moves
from gridpulse.operators.places import locate_with_fallback
from gridpulse.plans import stream_jobs
from gridpulse.sources.schemas import GEO_POSTS, PLACES, POST_PLACES
from gridpulse.sources.update_log import publish_versions
from gridpulse.streaming.live_map import LiveMapSink, read_snapshot
from tests.builders import at, post, write_files

LOG = "batch_id BIGINT, cell_id INT, center_lat DOUBLE, center_lon DOUBLE, activity BIGINT"


def test_moves_follow_an_author_across_buckets(spark):
    # One author goes A, A, B, (a long break), A, B; another goes B, A. Cells A and B are 5 degrees apart.
    a, b = (2.5, 2.5), (2.5, 7.5)
    rows = [(1, 1, 0, *a), (1, 2, 5, *a), (1, 3, 5, *b), (1, 4, 9000, *a), (1, 5, 9001, *b), (2, 6, 1, *b), (2, 7, 400, *a)]
    posts = spark.createDataFrame([(u, p, at(s), la, lo) for u, p, s, la, lo in rows],
                                  "user_id BIGINT, post_id BIGINT, created_at TIMESTAMP, lat DOUBLE, lon DOUBLE")
    got = {(r.from_cell, r.to_cell): (r.moves, r.users) for r in cell_to_cell_moves(posts).collect()}
    assert got == {(1260, 1261): (2, 1), (1261, 1260): (2, 2)}


def test_fallback_takes_the_first_position_that_exists(spark):
    raw = spark.createDataFrame(
        [(i, at(0), at(0), 1, geo, "", "") for i, geo in
         [(1, (10.0, 20.0)), (2, None), (3, (91.0, 0.0)), (4, None), (5, None), (5, None), (6, None)]], GEO_POSTS)
    places = spark.createDataFrame(
        [(7, "Ata", None, 170.0, 0.0, -170.0, 10.0), (8, " BO", None, 0.0, 0.0, 2.0, 2.0), (9, "Twin", None, 0.0, 0.0, 1.0, 1.0),
         (10, "twin ", None, 5.0, 5.0, 6.0, 6.0), (11, "Flat", None, 0.0, 5.0, 1.0, 4.0)], PLACES)
    tags = spark.createDataFrame(
        [(1, 7, "bo"), (2, 7, "bo"), (3, 11, "\tBo "), (4, None, "twin"), (5, 99, "Bo"), (5, 99, "Bo")], POST_PLACES)
    got = {r.post_id: (r.lat, r.lon, r.source) for r in locate_with_fallback(raw, tags, places).collect()}
    assert got == {1: (10.0, 20.0, "exact"), 2: (5.0, 180.0, "place"), 3: (1.0, 1.0, "profile"), 4: (None, None, None),
                   5: (1.0, 1.0, "profile"), 6: (None, None, None)}


def test_versions_go_on_after_a_cut(spark, scratch):
    log = spark.createDataFrame([(3, 1, 0.0, 0.0, 5), (5, 2, 0.0, 0.0, 7), (5, 2, 0.0, 0.0, 7), (9, 1, 0.0, 0.0, 0), (12, 3, 0.0, 0.0, 1)], LOG)
    path = f"{scratch}/versions"
    publish_versions(spark, path, log.where("batch_id in (3, 9)"))
    # Version 9 was there before version 5, as after a run that was cut short while its files appeared.
    versions = publish_versions(spark, path, log, batches_per_job=2)
    content = lambda v: {r.cell_id: r.activity for r in versions.where(F.col("version") == v).collect()}
    assert content(3) == {1: 5} and content(5) == {1: 5, 2: 7}
    before = versions.count()
    assert publish_versions(spark, path, log).count() == before


def test_all_versions_are_listed_once(spark, scratch):
    log = spark.range(120).selectExpr("id AS batch_id", "1 AS cell_id", "0D AS center_lat", "0D AS center_lon", "id AS activity")
    context = spark.sparkContext
    context.setJobGroup("versions", "")
    versions = publish_versions(spark, f"{scratch}/versions", log, batches_per_job=40)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("versions") for s in tracker.getJobInfo(j).stageIds]
    # Spark lists many folders with a task each.
    assert [s.numTasks for s in stages if s and s.numTasks >= 40] == [120]
    assert {r.version: r.activity for r in versions.collect()} == {i: i for i in range(120)}


def test_rejects_do_not_depend_on_batches(spark, scratch):
    # Post 2 is delivered three times in two files, post 3 comes 20 minutes late, twice.
    late = post(3, 471, 0)
    late = (*late[:2], late[1] + timedelta(minutes=20), *late[3:])
    files = [[post(1, 471, 0), post(2, 471, 1), post(2, 471, 1)], [post(2, 471, 1), late], [late]]
    src = f"{scratch}/feed"
    kw = dict(out_dir=f"{scratch}/job", source=src, max_files_per_trigger=1)
    write_files(spark, src, files[:2])
    stream_jobs.live_map_rejects(spark, "unused", **kw)
    write_files(spark, src, files[2:])
    got = sorted((r.post_id, r.reason) for r in stream_jobs.live_map_rejects(spark, "unused", **kw).collect())
    assert got == [(2, "duplicate"), (2, "duplicate"), (3, "too_late"), (3, "too_late")]


def test_alerts_need_more_than_the_factor(spark):
    # One post a minute for ten minutes, then six in the minute that begins at 600 s.
    minute = 60_000_000
    start = 6000 * minute
    panes = [(1, start + m * minute, start + m * minute, 1) for m in range(10)] + [(1, start + 10 * minute, start + 10 * minute, 6)]
    df = spark.createDataFrame(panes, "cell_id INT, pane_us BIGINT, first_us BIGINT, n BIGINT")
    at_end = activity_alerts(df).where(F.unix_micros("window_end") == start + 11 * minute).collect()
    assert [(r.activity, r.baseline) for r in at_end] == [(6, 1.0)]
    assert activity_alerts(df, factor=6).where(F.unix_micros("window_end") == start + 11 * minute).count() == 0


def test_live_map_keeps_its_last_batches(spark, scratch):
    sink = LiveMapSink(f"{scratch}/map", keep_batches=2)
    for batch in range(4):
        rows = [(471, batch, at(3 * batch))]
        changed = spark.createDataFrame(rows, "cell_id INT, post_id BIGINT, t TIMESTAMP").select(
            "cell_id", "post_id", F.struct(F.col("t").alias("start")).alias("pane"), F.lit(True).alias("is_new"))
        sink(changed, batch)
    for kind in ("state", "updates", "snapshot"):
        left = {f.rsplit("/", 2)[1].split("=")[1] for f in spark.read.parquet(f"{scratch}/map/{kind}").inputFiles()}
        assert left == {"2", "3"}, kind
    assert read_snapshot(spark, f"{scratch}/map").where("activity > 0").first().activity == 4
