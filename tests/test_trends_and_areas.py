"""Levels, sequences, audiences and dense areas against plain versions on small made-up rows."""

import datetime
import itertools
import math
import random

from pyspark.sql import functions as F

from tweetscope.plans import audience, trends
from tweetscope.plans.density import dense_areas

TWEET = ("created_at string, id long, lang string, place struct<country_code: string>, user struct<id: long>, "
         "entities struct<hashtags: array<struct<text: string>>>")


def at(day, hour=10):
    return f"2020-03-{day:02d}T{hour:02d}:00:00"


def test_levels_start_where_the_cheapest_cut_has_them():
    def cheapest(counts):
        n = len(counts)
        price = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) / 2
        ways = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), size) for size in range(n)):
            edges = [0, *cuts, n]
            parts = [counts[a:b] for a, b in zip(edges, edges[1:])]
            cost = sum((x - sum(part) / len(part)) ** 2 for part in parts for x in part) + price * len(cuts)
            ways.append((round(cost, 6), len(cuts), edges[:-1]))
        return min(ways)[2]

    draw = random.Random(6)
    for _ in range(60):
        counts = [draw.choice([1, 2, 3]) + 40 * (day > 4) - 15 * (day > 7) * draw.choice([0, 1]) for day in range(draw.randrange(2, 11))]
        assert trends.level_starts(counts) == cheapest(counts), counts
    assert trends.level_starts([5]) == [0] and trends.level_starts([0, 0, 0]) == [0] and trends.level_starts([1, 1, 9, 9, 9]) == [0, 2]


def test_days_without_topic_tweets_count_as_zero(spark):
    rows = [(at(day), day, "en", ("AA",), (1,), None) for day in range(1, 11)]
    rows += [(at(day), 100, "en", ("BB",), (2,), None) for day in range(6, 11) for _ in range(50)] + [("junk", 1, "en", ("CC",), (1,), None)]
    got = sorted(map(tuple, trends.topic_change_points(spark.createDataFrame(rows, TWEET)).collect()))
    day = lambda number: datetime.date(2020, 3, number)
    assert got == [("AA", day(1), day(10), 1.0), ("BB", day(1), day(5), 0.0), ("BB", day(6), day(10), 50.0)]
    assert trends.topic_change_points(spark.createDataFrame([], TWEET)).isEmpty()


def test_sequences_need_strict_order_and_enough_accounts(spark):
    tags = lambda *names: ([(name,) for name in names],)
    rows = []
    for user in range(6):
        rows += [(at(1), 1, None, None, (user,), tags("Mask")), (at(2), 1, None, None, (user,), tags("HOME", "home", None)),
                 (at(2 if user < 2 else 3), 1, None, None, (user,), tags("test")), (at(9), 1, None, None, (user,), tags("mask"))]
    rows += [(at(1), 1, None, None, (9,), tags("other")), (None, 1, None, None, (10,), tags("home")), (at(1), 1, None, None, None, tags("home"))]
    frame = spark.createDataFrame(rows, TWEET)
    got = {row["tags"]: (row["length"], row["accounts"], round(row["share"], 6)) for row in
           trends.hashtag_sequences(frame, min_accounts=4, min_share=0.1).collect()}
    assert got == {"mask home": (2, 6, 0.857143), "mask test": (2, 6, 0.857143), "home test": (2, 4, 0.571429),
                   "mask home test": (3, 4, 0.571429)}
    assert {row["tags"] for row in trends.hashtag_sequences(frame, 4, 0.6).collect()} == {"mask home", "mask test"}
    assert trends.hashtag_sequences(frame.limit(0)).isEmpty()


def test_audience_of_a_range_comes_from_stored_days(spark, tmp_path):
    rows = [(at(day), 1, None, None, (user,), None) for day in range(1, 15) for user in range(day, day + 3) for _ in range(2)]
    frame, path = spark.createDataFrame(rows, TWEET), str(tmp_path / "audience")
    first = frame.where(F.col("created_at") < at(14, 0))
    audience.store_audience(first, path)
    before = {row["day"]: bytes(row["audience"]) for row in audience.stored_audience(spark, path).collect()}
    audience.store_audience(frame.where(F.col("created_at") >= at(14, 0)), path)
    sketches = audience.stored_audience(spark, path)
    after = {row["day"]: bytes(row["audience"]) for row in sketches.collect()}
    assert len(after) == 14 and all(after[day] == sketch for day, sketch in before.items())
    got = {row["last_day"].day: (row["accounts"], row["returning"]) for row in audience.weekly_audience(sketches).collect()}
    users = lambda low, high: {user for day in range(max(low, 1), high + 1) for user in range(day, day + 3)}
    assert got == {day: (len(users(day - 6, day)), len(users(day - 6, day) & users(day - 13, day - 7))) for day in range(1, 15)}


def plain_areas(points, radius, min_points, min_share):
    """Density clusters by comparing all points."""
    def near(a, b):
        (x, y), (u, v) = [map(math.radians, point) for point in (a, b)]
        half = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, half))) <= radius

    enough = max(min_points, min_share * len(points))
    dense = {point for point in points if sum(near(point, other) for other in points) >= enough}
    while dense:
        area, open_ = set(), {min(dense)}
        while open_:
            point = open_.pop()
            area.add(point)
            open_ |= {other for other in dense - area if near(point, other)}
        dense -= area
        yield (*min(area), sum(point in area for point in points), sum(any(near(point, other) for other in area) for point in points))


def test_dense_areas_equal_plain_clustering(spark):
    draw = random.Random(8)
    around = lambda lon, lat, spread, size: [(round(lon + draw.gauss(0, spread), 3), round(lat + draw.gauss(0, spread), 3)) for _ in range(size)]
    points = around(10, 50, 0.4, 60) + around(11.5, 50.3, 0.3, 40) + [(12.0 + step / 3, 50.0) for step in range(20)]
    points += [((lon + 180) % 360 - 180, lat) for lon, lat in around(180, -17, 0.3, 30)] + [(float(lon), 89.9) for lon in range(-180, 180, 30)]
    points += [(0.0, 0.0)] * 9 + [(draw.uniform(-180, 180), draw.uniform(-80, 80)) for _ in range(60)] + [(20.0, 120.0)] * 5
    frame = spark.createDataFrame(points, "lon double, lat double")
    for limits in ((50.0, 4, 0.002), (60.0, 6, 0.03)):
        assert sorted(map(tuple, dense_areas(frame, *limits).collect())) == sorted(plain_areas(points, *limits)), limits
    assert dense_areas(frame.limit(0), 50.0, 4, 0.002).isEmpty()
