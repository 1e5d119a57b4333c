"""Travel alerts over several runs, and nearest places near the poles and the antimeridian (all positions are made up)."""

import math
import random

from gridpulse.operators.nearest import nearest_places
from gridpulse.plans.stream_jobs import impossible_travel_alerts
from tests.builders import post, write_files


def test_jumps_are_alerted_once_over_batches_and_restarts(spark, scratch):
    first = [post(1, 471, 0), post(2, 669, 60), post(2, 669, 60), post(3, 669, 90, user=8)]
    second = [post(4, 669, 600), post(5, 471, 7 * 3600 + 600), post(6, 1260, 7 * 3600 + 600), post(7, 1260, 100, 5000, user=8)]
    write_files(spark, f"{scratch}/feed", [first])
    run = lambda: sorted(
        (r.user_id, r.from_post, r.to_post, r.seconds)
        for r in impossible_travel_alerts(spark, "", f"{scratch}/job", f"{scratch}/feed", max_files_per_trigger=1).collect()
    )
    assert run() == [(7, 1, 2, 60.0)]
    write_files(spark, f"{scratch}/feed", [second])
    want = [(7, 1, 2, 60.0), (7, 5, 6, 0.0)]  # 4 to 5 takes seven hours, and 7 came too late to count
    assert run() == want and run() == want


def test_nearest_places_everywhere_on_the_globe(spark):
    choose = random.Random(6)
    spot = lambda: (choose.uniform(-90, 90), choose.uniform(-180, 180))
    posts = [(i, *spot()) for i in range(300)] + [(900, 90.0, 12.0), (901, -90.0, 0.0), (902, 10.0, 180.0), (903, 10.0, -180.0), (904, 89.9, 179.9)]
    places = [(i, *spot()) for i in range(60)] + [(100 + i, 80.0, 40.0 * i - 170) for i in range(8)]

    def unit(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    def away(a, b):  # twice the half angle, from the straight line between the points
        return round(2 * 6371 * math.asin(min(1, math.dist(unit(*a), unit(*b)) / 2)), 4)

    boxes = spark.createDataFrame([(i, lon, lat, lon, lat) for i, lat, lon in places], "place_id long, west double, south double, east double, north double")
    found = nearest_places(spark.createDataFrame(posts, "post_id long, lat double, lon double"), boxes, 4).collect()
    want = {(p[0], rank + 1): near for p in posts for rank, near in enumerate(sorted((away(p[1:], q[1:]), q[0]) for q in places)[:4])}
    assert {(r.post_id, r.rank): (round(r.distance_km, 4), r.place_id) for r in found} == want and len(found) == len(want)
