"""Activity summaries of six made-up rows, with answers worked out by hand."""

import datetime as dt
import json

import pytest

from tweetscope.plans import activity
from tweetscope.plans.topic import topic_rows
from tweetscope.sources.schema import PLACE_TABLE_SCHEMA
from tweetscope.sources.tables import read_tweets

# Invented accounts and tweets. The first tweet is there twice and once more with newer
# counts; the others have both time formats, an unreadable time, nulls and ties.
ANN = {"id": 1, "screen_name": "ann", "location": "Austin", "followers_count": 10, "friends_count": 20,
       "created_at": "Fri Jan 01 00:00:00 +0000 2010"}
BO = {"id": 2, "screen_name": "bo", "followers_count": 30, "friends_count": 40, "created_at": "2015-06-01T00:00:00Z"}
FIRST = {
    "id": 1, "created_at": "Wed Apr 01 10:15:00 +0000 2020", "text": "corona update", "lang": "en",
    "source": "<a href=\"https://example.com/a\">Phone</a>", "retweet_count": 0, "user": ANN,
    "place": {"id": "p1", "country_code": "US"}, "coordinates": {"coordinates": [30.0, -97.0]},
    "entities": {"hashtags": [{"text": "Covid"}, {"text": "covid"}],
                 "user_mentions": [{"id": 2, "screen_name": "bo"}, {"id": 2, "screen_name": "bo_old"}]}}
TWEETS = [
    FIRST, FIRST, FIRST | {"retweet_count": 5, "user": ANN | {"followers_count": 12}},
    {"id": 2, "created_at": "2020-04-01T10:59:59.5Z", "text": "Corona and COVID", "lang": "en",
     "source": "<a href=\"https://example.com/b\">Phone</a>", "retweet_count": 0, "user": BO,
     "place": {"id": "p1", "country_code": "US"}, "coordinates": {"coordinates": [-97.0, 30.0]},
     "entities": {"hashtags": [{"text": "news"}, {"text": "art"}],
                  "user_mentions": [{"id": 3, "screen_name": "cy"}]},
     "retweeted_status": {"id": 90, "retweet_count": 7, "user": {"id": 9}}},
    {"id": 3, "created_at": "Thu Apr 02 23:45:00 +0000 2020", "text": "good morning", "retweet_count": 0,
     "user": BO | {"screen_name": "bo2", "followers_count": 31}, "place": {"id": "p2", "country_code": "GB"},
     "in_reply_to_status_id": 1, "entities": {"hashtags": [{"text": "cut"}]},
     "extended_tweet": {"full_text": "good morning corona", "entities": {"hashtags": [{"text": "News"}]}}},
    {"id": 4, "created_at": "not a time", "text": "corona", "lang": "fr", "source": "web", "retweet_count": 0,
     "user": {"id": 3, "screen_name": "cy", "location": "", "created_at": "unknown"},
     "place": {"id": "p2", "country_code": "GB"}, "coordinates": {"coordinates": [5.0, 5.0]},
     "entities": {"hashtags": [{"text": "news"}, {"text": None}],
                  "user_mentions": [{"screen_name": "nobody"}, {"id": 3, "screen_name": "Cy"}]},
     "retweeted_status": {"id": 90, "retweet_count": 9, "user": {"id": 9}}},
]
PLACES = [("p1", "city", "Austin", "Austin, TX", "US", "United States", [-98.0, 29.0, -96.0, 31.0]),
          ("p2", "city", "London", "London, England", "GB", "United Kingdom", [-1.0, 51.0, 1.0, 52.0])]
APRIL_1, APRIL_2 = dt.date(2020, 4, 1), dt.date(2020, 4, 2)
MORNING, NOON_LESS_HOUR = dt.datetime(2020, 4, 1, 10, 15), dt.datetime(2020, 4, 1, 10, 59, 59, 500_000)
EVENING = dt.datetime(2020, 4, 2, 23, 45)


@pytest.fixture(scope="module")
def tweets(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("activity") / "tweets.jsonl"
    path.write_text("\n".join(map(json.dumps, TWEETS)) + "\n")
    return read_tweets(spark, str(path), format="json").cache()


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame(PLACES, PLACE_TABLE_SCHEMA)


def rows(df, *columns):
    """All rows in any order, repeats included."""
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def same(df, *expected):
    assert rows(df) == sorted(expected, key=repr)


def test_counts_by_client_country_and_language(tweets):
    same(activity.client_usage(tweets), ("Phone", 4, 2, 2), ("web", 1, 1, 1))
    same(activity.country_language_pairs(tweets), ("US", "en", 4), ("GB", None, 1), ("GB", "fr", 1))
    same(activity.topic_share_by_country(tweets), ("US", 4, 4, 100.0), ("GB", 2, 1, 50.0))
    same(activity.retweet_share_by_language(tweets),
         ("en", 4, 1, 0, 25.0), (None, 1, 0, 1, 0.0), ("fr", 1, 1, 0, 100.0))


def test_counts_by_time_skip_unreadable_times(tweets):
    topic = topic_rows(tweets)
    same(activity.daily_country_counts(topic), (APRIL_1, "US", 4, 2))
    same(activity.weekday_hour_counts(topic), (3, 10, 4))
    same(activity.topic_daily_share(tweets), (APRIL_1, 4, 4, 4, 100.0), (APRIL_2, 1, 1, 0, 0.0))


def test_repeated_and_recaptured_rows(tweets):
    same(activity.dedup_tweets(tweets), (1, 3, 2, 5, None, 12, 20), (2, 1, 1, 0, None, 30, 40),
         (3, 1, 1, 0, None, 31, 40), (4, 1, 1, 0, None, None, None))


def test_hashtags(tweets):
    same(activity.full_hashtag_counts(tweets), ("covid", 6, 1, 1), ("news", 3, 3, 2), ("art", 1, 1, 1))
    same(activity.hashtag_by_country(tweets, n=2),
         ("US", "covid", 6, 1), ("US", "art", 1, 2), ("GB", "cut", 1, 1), ("GB", "news", 1, 2))
    ten, eleven_pm = dt.datetime(2020, 4, 1, 10), dt.datetime(2020, 4, 2, 23)
    same(activity.hourly_hashtag_trends(tweets, n=2),
         (ten, "covid", 6, 1), (ten, "art", 1, 2), (eleven_pm, "cut", 1, 1))


def test_spellings_of_the_topic(tweets):
    found = {r[0]: tuple(r)[1:] for r in activity.keyword_variant_counts(tweets).collect()}
    assert tuple(found) == activity.KEYWORD_VARIANTS
    assert {k: v for k, v in found.items() if any(v)} == {
        "corona": (4, 4, 1), "Corona": (1, 1, 0), "COVID": (1, 1, 0)}


def test_accounts(tweets):
    latest = activity.latest_tweet_per_user(tweets)
    assert rows(latest, "user_id", "tweet_id", "created_ts", "screen_name", "followers_count") == [
        (1, 1, MORNING, "ann", 10), (1, 1, MORNING, "ann", 10), (1, 1, MORNING, "ann", 12),
        (2, 3, EVENING, "bo2", 31)]
    same(activity.user_activity_summary(tweets), (1, "ann", 3, 3, 0, MORNING, MORNING, 1),
         (2, "bo2", 2, 1, 1, NOON_LESS_HOUR, EVENING, 1), (3, None, 1, 1, 1, None, None, 1))
    same(activity.signup_cohort_activity(tweets), (2010, 1, 3, 3.0), (2015, 1, 2, 2.0))


def test_retweets_and_mentions(tweets):
    same(activity.retweet_originals(tweets), (90, 9, 2, 2, 9))
    same(activity.top_originals(tweets), (90, 9, 9, 2))
    same(activity.top_mentions(tweets), (2, "bo_old", 6, 1), (3, "cy", 2, 2))


def test_locations_and_places(tweets, places):
    topic = topic_rows(tweets)
    same(activity.locations_per_country(topic), ("US", 4, 3, 1), ("GB", 1, 1, 1))
    same(activity.normalized_locations(topic), ("austin", 3, 100.0))
    same(activity.top_places(topic, places),
         ("p1", "Austin, TX", "city", "US", 4), ("p2", "London, England", "city", "GB", 1))
    same(activity.top_places(topic, places.where("place_id = 'p2'"), n=1), ("p1", None, None, None, 4))
    swapped = (1, "p1", 30.0, -97.0, True)
    same(activity.geo_place_mismatch(tweets, places), swapped, swapped, swapped, (4, "p2", 5.0, 5.0, False))
