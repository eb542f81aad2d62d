"""Reports on eight made-up tweets with hand-worked answers (JSON Lines input)."""

import json

import pytest
from pyspark.sql import functions as F

from tweetscope.plans import reports
from tweetscope.plans.topic import topic_rows, topic_view
from tweetscope.sources.tables import read_tweets

# Made-up tweets for the test: four invented users, values chosen to exercise
# case, repeats, missing fields, ties and the weekday-first time text.
GOLDEN = [
    {"created_at": "Wed Apr 01 10:15:00 +0000 2020", "text": "corona update", "lang": "en", "source": "<a href=\"https://example.com/p\">Phone</a>", "retweet_count": 0, "user": {"id_str": "1", "name": "Ann", "screen_name": "ann", "location": "Austin", "verified": True, "friends_count": 100, "created_at": "Fri Jan 01 00:00:00 +0000 2010"}, "place": {"country_code": "US"}, "coordinates": {"coordinates": [-97.75, 30.25]}, "entities": {"hashtags": [{"text": "covid"}, {"text": "covid"}]}},
    {"created_at": "Fri Apr 03 10:15:30 +0000 2020", "text": "Coronavirus news", "lang": "en", "source": "<a href=\"https://example.com/p2\">Phone</a>", "retweet_count": 2, "user": {"id_str": "1", "name": "Ann", "screen_name": "ann", "location": "Austin", "verified": True, "friends_count": 120, "created_at": "Fri Jan 01 00:00:00 +0000 2010"}, "place": {"country_code": "US"}, "coordinates": {"coordinates": [-97.25, 30.75]}, "entities": {"hashtags": [{"text": "Covid"}]}, "retweeted_status": {"retweet_count": 50}},
    {"created_at": "Thu Apr 02 23:45:00 +0000 2020", "text": "Corona again", "lang": "es", "source": "<a href=\"https://example.com/w\">Web</a>", "retweet_count": 0, "user": {"id_str": "2", "name": "Bo", "screen_name": "bo", "location": "austin", "verified": False, "friends_count": 300, "created_at": "Thu Jan 01 00:00:00 +0000 2015"}, "place": {"country_code": "US"}, "entities": {"hashtags": []}, "retweeted_status": {"retweet_count": 70}},
    {"created_at": "Thu Apr 02 23:45:00 +0000 2020", "text": "CORONA", "lang": "es", "source": "web", "retweet_count": 0, "user": {"id_str": "2", "name": "Bo", "screen_name": "bo", "location": "austin", "verified": False, "friends_count": 301, "created_at": "Thu Jan 01 00:00:00 +0000 2015"}, "place": {"country_code": "US"}, "coordinates": {"coordinates": [10.0, 85.0]}, "entities": {"hashtags": [{"text": "covid"}]}, "retweeted_status": {"retweet_count": 70}},
    {"created_at": "Sat Apr 04 00:00:00 +0000 2020", "text": "coronation day", "lang": "en", "retweet_count": 0, "user": {"id_str": "3", "name": "Ann", "screen_name": "ann2", "verified": False, "friends_count": 5, "created_at": "Thu Jan 01 00:00:00 +0000 2015"}, "place": {"country_code": "GB"}, "coordinates": {"coordinates": [0.0, 0.0]}, "entities": {"hashtags": [{"text": "news"}, {"text": None}]}},
    {"created_at": "Sun Apr 05 08:30:00 +0000 2020", "text": "corona at home", "source": "<a href=\"https://example.com/p\">Phone</a>", "retweet_count": 0, "user": {"id_str": "3", "name": "Ann", "screen_name": "ann2", "verified": False, "friends_count": 6, "created_at": "Thu Jan 01 00:00:00 +0000 2015"}, "retweeted_status": {"retweet_count": 10}},
    {"created_at": "Mon Apr 06 08:30:00 +0000 2020", "text": "le corona", "lang": "fr", "source": "<a href=\"https://example.com/w\">Web</a>", "retweet_count": 1, "user": {"id_str": "4", "screen_name": "ghost", "location": "Paris", "friends_count": 40, "created_at": "Tue Jan 01 00:00:00 +0000 2019"}, "place": {"country_code": "FR"}, "coordinates": {"coordinates": [2.25, 85.0]}, "entities": {"hashtags": [{"text": "news"}]}, "retweeted_status": {"retweet_count": 999}},
    {"created_at": "Tue Apr 07 09:00:00 +0000 2020", "lang": "fr", "retweet_count": 0, "user": {"id_str": "4", "screen_name": "ghost", "location": "Paris", "friends_count": 41, "created_at": "Tue Jan 01 00:00:00 +0000 2019"}, "place": {"country_code": "FR"}},
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "tweets.jsonl"
    lines = [json.dumps(t) for t in GOLDEN]
    # A blank line, a truncated record and a non-tweet object: all ignored by the reports.
    lines[3:3] = ["", '{"lang":', '{"limit":{"track":1}}']
    path.write_text("\n".join(lines) + "\n")
    return read_tweets(spark, str(path), format="json").cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_topic_view(golden):
    assert [r.text for r in topic_view(golden).collect()] == [
        "corona update", "Coronavirus news", "Corona again", "coronation day", "le corona"]


def test_counting_reports(golden):
    topic = topic_rows(golden)
    assert rows(reports.tweets_by_country(topic)) == [("US", 3), ("FR", 1), ("GB", 1)]
    assert rows(reports.tweets_by_location(topic)) == [("Austin", 2, 66.7), ("austin", 1, 33.3)]
    assert rows(reports.tweets_by_language(golden)) == [("en", 3, 42.9), ("es", 2, 28.6), ("fr", 2, 28.6)]
    assert rows(reports.tweets_by_language(golden, n=2)) == [("en", 3, 60.0), ("es", 2, 40.0)]
    assert rows(reports.tweets_by_minute(topic)) == [
        ("00:00", 0.0, 1), ("08:30", 8.5, 1), ("10:15", 10.25, 2), ("23:45", 23.75, 1)]
    assert rows(reports.verified_split(topic)) == [
        (None, 1, 20.0), ("NON-VERIFIED ACCOUNT", 2, 40.0), ("VERIFIED ACCOUNT", 2, 40.0)]
    assert rows(reports.verified_split(topic, unit="accounts")) == [
        (None, 1, 25.0), ("NON-VERIFIED ACCOUNT", 2, 50.0), ("VERIFIED ACCOUNT", 1, 25.0)]
    assert rows(reports.top_authors(topic)) == [("Ann", 3), ("Bo", 1)]
    assert rows(reports.top_hashtags(golden)) == [("covid", 3, 50.0), ("news", 2, 33.3), ("Covid", 1, 16.7)]
    assert rows(reports.signup_years(golden)) == [("2019", 1), ("2015", 4), ("2010", 2)]
    assert rows(reports.signup_years(golden, unit="accounts")) == [("2019", 1), ("2015", 2), ("2010", 1)]


def test_row_rankings(golden):
    assert rows(reports.top_retweets(golden)) == [
        ("bo", 70), ("bo", 70), ("ann", 50), ("ann2", 10), ("ann", None), ("ann2", None)]
    assert rows(reports.top_by_friends(golden)) == [
        ("bo", 301), ("bo", 300), ("ann", 100), ("ghost", 41), ("ann2", 6)]
    assert rows(reports.top_by_friends(golden, latest_by="time")) == [
        ("bo", 301), ("bo", 300), ("ann", 120), ("ghost", 41), ("ann2", 6)]


def test_dormant_analyses(golden):
    topic = topic_rows(golden)
    assert rows(reports.author_retweet_counts(topic)) == [("Ann", 2), ("Ann", 0), ("Bo", 0)]
    assert rows(reports.author_retweet_levels(topic)) == [("Ann", 2), ("Bo", 1)]
    clients = [(c, n) for _, c, n in rows(reports.top_clients(golden))]
    assert clients == [("Phone", 2), ("Web", 2), ("Phone", 1), ("web", 1)]
    assert sorted(rows(reports.geo_points(topic))) == [(-97.75, 30.25), (-97.25, 30.75), (0.0, 0.0), (2.25, 85.0)]
    assert sorted(rows(reports.geo_density(topic))) == [(-98, 30, 2), (0, 0, 1), (2, 85, 1)]
    xy = sorted((round(x, 6), round(y, 6)) for _, _, x, y in rows(reports.geo_mercator(topic)))
    assert xy == [(-1.706059, 0.554351), (-1.697333, 0.564479), (0.0, 0.0)]


def test_empty_input_keeps_schemas(spark, golden):
    empty = golden.limit(0)
    for report in (reports.tweets_by_country, reports.tweets_by_minute, reports.verified_split,
                   reports.top_authors, reports.geo_density):
        out = report(topic_rows(empty))
        assert out.count() == 0 and out.columns
    assert reports.top_hashtags(empty).count() == 0
    assert reports.top_by_friends(empty).columns == ["screen_name", "friends_count"]


def test_keywords_match_literally(spark):
    df = spark.createDataFrame([("100% corona",), ("co_ona",), ("coXona",)], "text string")
    from tweetscope.functions import mentions_any
    assert [r[0] for r in df.select(mentions_any("text", ["0% c", "co_ona"])).collect()] == [True, True, False]
    assert df.where(F.col("text").isNull()).count() == 0


def test_short_point_arrays(spark):
    # Made-up topic rows: one complete point, one with a single element, one empty.
    rows = [("corona", "US", [1.5, 2.5]), ("corona", "US", [3.0]), ("corona", "US", [])]
    df = spark.createDataFrame(rows, "text string, cc string, c array<double>").select(
        "text", F.struct(F.col("cc").alias("country_code")).alias("place"),
        F.struct(F.col("c").alias("coordinates")).alias("coordinates"))
    assert sorted(rows_of(reports.geo_points(df)), key=repr) == sorted(
        [(1.5, 2.5), (3.0, None), (None, None)], key=repr)
    assert rows_of(reports.geo_density(df)) == [(1, 2, 1)]
    assert [r[:2] for r in rows_of(reports.geo_mercator(df))] == [(1.5, 2.5)]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_uncut_shares_use_a_distributed_total(golden):
    got = rows(reports.tweets_by_language(golden, n=None))
    assert got == [("en", 3, 42.9), ("es", 2, 28.6), ("fr", 2, 28.6)]


def test_register_views_for_sql(spark, golden):
    from tweetscope.sources.tables import register_views
    register_views(golden, topic_view(golden))
    got = spark.sql("SELECT country, count(*) AS n FROM topic GROUP BY country ORDER BY n DESC, country").collect()
    assert [tuple(r) for r in got] == [("US", 3), ("FR", 1), ("GB", 1)]
    # Eight tweets plus the truncated line and the non-tweet object; the blank line is skipped.
    assert spark.sql("SELECT count(*) FROM tweets").first()[0] == 10
