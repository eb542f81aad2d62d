"""Column functions: time parsing, minute keys, client names, shares."""

import datetime as dt

from pyspark.sql import functions as F

from tweetscope.functions import (client_name, decimal_hour, minute_of_day, parse_tweet_time,
                                  rounded_pct, signup_year)
from tweetscope.functions.time import utc_instant, utc_wall_clock


def test_parse_tweet_time_forms(spark):
    rows = [("Wed Mar 18 03:04:25 +0000 2020",), ("Fri Mar 18 03:04:25 +0000 2020",),
            ("2020-03-18T03:04:25.665Z",), ("2020-03-18T03:04:25Z",), ("2020-03-18T03:04:25",),
            ("Wed Feb 30 03:04:25 +0000 2020",), ("junk",), ("",), (None,),
            ("Wed Mar 18 03:04:25 +0100 2020",), ("2020-03-18 03:04:25",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string")
           .select(parse_tweet_time("c")).collect()]
    t = dt.datetime(2020, 3, 18, 3, 4, 25)
    assert got == [t, t, t.replace(microsecond=665000), t, t, None, None, None, None, None, None]


def test_parse_does_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        values = []
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([("Sun Mar 08 02:30:00 +0000 2020",)], "c string")
            values.append(df.select(parse_tweet_time("c").cast("string"),
                                    utc_wall_clock(utc_instant(parse_tweet_time("c"))).cast("string"))
                          .first())
        assert len(set(values)) == 1 and values[0][0] == "2020-03-08 02:30:00" == values[0][1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_minute_hour_year_slices(spark):
    df = spark.createDataFrame([("Wed Apr 01 10:15:00 +0000 2020",), ("junk",), (None,),
                                ("2020-03-18T03:04:25.665Z",)], "c string")
    got = df.select(minute_of_day("c").alias("m")).select(
        "m", decimal_hour("m"), signup_year(F.lit("Fri Jan 01 00:00:00 +0000 2010"))).collect()
    assert [tuple(r) for r in got] == [("10:15", 10.25, "2010"), ("", None, "2010"),
                                       (None, None, "2010"), ("03:04", 3 + 4 / 60, "2010")]


def test_client_name(spark):
    rows = [('<a href="x" rel="nofollow">Chirp for Android</a>',), ("web",),
            ('<a href="x">Tiny &amp; Quick</a>',), ('<a href="x">unclosed',),
            ('<a href="x"></a>',), (None,), ('<a href="x">A</a> and <a>B</a>',)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(client_name("s")).collect()]
    assert got == ["Chirp for Android", "web", "Tiny &amp; Quick", '<a href="x">unclosed',
                   '<a href="x"></a>', None, "A"]


def test_rounded_pct_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (2, 3), (0, 5), (5, 5), (1, 8)], "p long, w long")
    got = [r[0] for r in df.select(rounded_pct("p", "w")).collect()]
    assert got == [6.3, 33.3, 66.7, 0.0, 100.0, 12.5]
