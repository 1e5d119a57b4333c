"""Hot spots through time, against a plain version that goes from one refresh to the next."""

import random

from gridpulse.operators.hotspot_tracks import track_hotspots
from gridpulse.plans import stream_jobs
from tests.builders import at, post, utc, write_files

COLS, ROWS = 72, 36


def neighbours(cell):
    row, col = divmod(cell, COLS)
    yield from (row * COLS + (col + 1) % COLS, row * COLS + (col - 1) % COLS)
    yield from (r * COLS + col for r in (row - 1, row + 1) if 0 <= r < ROWS)


def groups(cells):
    left = set(cells)
    while left:
        group, queue = set(), [min(left)]
        while queue:
            cell = queue.pop()
            if cell in left:
                left.remove(cell)
                group.add(cell)
                queue += neighbours(cell)
        yield frozenset(group)


def plain(active):
    """{(refresh, cell): (born refresh, born cell)} for {refresh: cells}."""
    found, before = {}, {}
    for k in range(min(active), max(active) + 1):
        now = sorted(groups(active.get(k, ())), key=min)
        ids = {g: [] for g in now}
        for old, own in before.items():
            heir = max(now, key=lambda g: (len(g & old), -min(g)), default=None)
            if heir and heir & old:
                ids[heir].append(own)
        before = {g: min(ids[g], default=(k, min(g))) for g in now}
        found |= {(k, cell): own for g, own in before.items() for cell in g}
    return found


def rows(df):
    number = lambda ts: round((utc(ts) - at(0)).total_seconds()) // 3
    return {(number(r.window_end), r.cell_id): (number(r.born_at), r.born_cell) for r in df.collect()}


def test_ids_last(spark):
    choose = random.Random(5)
    area = [r * COLS + c % COLS for r in range(4) for c in range(-4, 4)]  # across the antimeridian, at the pole
    active, cells = {}, set(choose.sample(area, 12))
    for k in range(40):
        cells ^= set(choose.sample(area, 4))
        active[k] = set() if k == 25 else set(cells)  # all quiet once
    table = lambda ks: spark.createDataFrame(
        [(at(3 * k), c, 1) for k in ks for c in active[k]], "window_end timestamp, cell_id int, activity long"
    )
    want = plain(active)
    assert len(set(want.values())) > 10
    whole = track_hotspots(table(range(40)))
    assert rows(whole) == want
    known = whole.where(whole.window_end == at(3 * 14))
    assert rows(track_hotspots(table(range(14, 40)), known)) == {k: v for k, v in want.items() if k[0] >= 14}


def test_ids_last_across_a_stop(spark, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/job"
    files = [[post(1, 1, 0), post(2, 3, 1)], [post(3, 2, 40), post(4, 2, 62)], [post(5, 1, 90)], [post(6, 471, 400)]]
    run = lambda close: stream_jobs.stream_hotspot_clusters(
        spark, "unused", out, feed, 1, late_limit_seconds=0, close=close, wait_seconds=0
    )
    write_files(spark, feed, files[:3])
    first = rows(run(False))
    write_files(spark, feed, files[3:])
    got = rows(run(True))
    assert first and first.items() <= got.items() and rows(run(False)) == got
    active = {}
    for cell, second in ((1, 0), (3, 1), (2, 40), (2, 62), (1, 90), (471, 400)):
        for k in range(second // 3 + 1, second // 3 + 21):
            active.setdefault(k, set()).add(cell)
    assert got == plain(active)
