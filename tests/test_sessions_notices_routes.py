"""Sessions, delete notices and routes on small made-up feeds."""

import random
from collections import defaultdict

from gridpulse.operators.routes import frequent_routes
from gridpulse.plans.stream_jobs import author_sessions, delete_latency
from gridpulse.sources.schemas import POST_DELETES
from tests.builders import CELL_POINTS, at, post, utc, write_files


def test_sessions_are_the_same_in_any_batches(spark, scratch):
    files = [
        [post(1, 471, 0), post(2, 669, 300), post(3, 471, 1000), post(3, 471, 1000)],
        [post(4, 471, 1301), post(5, 471, 50, user=8), post(6, 471, 0, 5000, user=8)],
        [post(7, 1260, 600), post(3, 471, 1000)],
    ]
    write_files(spark, f"{scratch}/feed", files)
    want = {(7, at(0), at(600), 3, 3), (7, at(1000), at(1000), 1, 1), (7, at(1301), at(1301), 1, 1), (8, at(50), at(50), 1, 1)}
    for name, most, closes in (("one", None, [True]), ("many", 1, [False, True, False])):
        for close in closes:
            found = author_sessions(spark, "", f"{scratch}/{name}", f"{scratch}/feed", most, close=close).collect()
        assert sorted((r.user_id, utc(r.started_at), utc(r.ended_at), r.posts, r.cells) for r in found) == sorted(want), name


def test_notices_before_and_after_their_posts(spark, scratch):
    day = 86_400
    write_files(spark, f"{scratch}/feed", [[post(1, 471, 0), post(2, 471, 10), post(1, 471, 0)], [post(3, 471, 20), post(4, 471, 30), post(5, 471, 40)]])
    notices = [[(3, at(5)), (9, at(6))], [(1, at(2.5)), (1, at(2.5)), (4, at(30 + day)), (5, at(41 + day))]]
    write_files(spark, f"{scratch}/notices", notices, POST_DELETES)
    want = {(1, 2.5), (2, None), (3, -15.0), (4, float(day)), (5, None)}
    for name, most, closes in (("one", None, [True]), ("many", 1, [False, True, False])):
        for close in closes:
            found = delete_latency(spark, "", f"{scratch}/{name}", f"{scratch}/feed", f"{scratch}/notices", most, close=close).collect()
        assert len(found) == 5 and {(r.post_id, r.stood_s) for r in found} == want, name


def test_routes_equal_a_search_of_all_stretches(spark):
    choose, rows = random.Random(4), []
    cells = [1, 2, 3, 471]
    for user in range(12):
        for i in range(choose.randrange(1, 40)):
            rows.append((user, len(rows), at(choose.randrange(4000)), choose.choice(cells)))
    rows += [(50 + u, 10_000 + 100 * u + i, at(700 * i), cells[i % 3]) for u in range(3) for i in range(9)]  # a long route of three authors
    users = defaultdict(set)
    for user in {r[0] for r in rows}:
        path = [r[3] for r in sorted((r for r in rows if r[0] == user), key=lambda r: (r[2], r[1]))]
        path = [c for i, c in enumerate(path) if i == 0 or path[i - 1] != c]
        for i in range(len(path)):
            for j in range(i + 2, len(path) + 1):
                users[tuple(path[i:j])].add(user)
    posts = spark.createDataFrame([(u, p, t, *CELL_POINTS[c]) for u, p, t, c in rows], "user_id long, post_id long, created_at timestamp, lat double, lon double")
    found = {tuple(r.route): r.authors for r in frequent_routes(posts).collect()}
    assert found == {route: len(who) for route, who in users.items() if len(who) >= 3} and max(map(len, found)) == 9
    assert frequent_routes(posts.limit(0)).count() == 0
