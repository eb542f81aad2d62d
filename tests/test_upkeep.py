"""Erasing gone accounts and repairing rows; all accounts and texts here are made up."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tweetscope.plans.upkeep import erase_gone_accounts, repair_archive
from tweetscope.sources.schema import PLACE_TABLE_SCHEMA, PROFILE_SCHEMA, TWEET_SCHEMA
from tweetscope.sources.tables import load_table


def _tweets(spark, rows):
    lines = spark.createDataFrame([(json.dumps(row),) for row in rows], "line string")
    return lines.select(F.from_json("line", TWEET_SCHEMA).alias("t")).select("t.*")


def _same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_gone_accounts_leave_no_tweets_reposts_or_mentions(spark, tmp_path):
    day = lambda n: datetime.datetime(2020, 3, n)
    empty = {name: None for name in PROFILE_SCHEMA.fieldNames()}
    snapshots = [{"user_id": 1, "fetched_at": day(1), "name": "a"}, {"user_id": 1, "fetched_at": day(2)},
                 {"user_id": 2, "fetched_at": day(1)}, {"user_id": 2, "fetched_at": day(2), "verified": False},
                 {"user_id": 3, "fetched_at": day(1), "name": "c"}]
    profiles = spark.createDataFrame([tuple((empty | s).values()) for s in snapshots * 2], PROFILE_SCHEMA)
    mention = lambda *ids: {"user_mentions": [{"id": n, "screen_name": "x"} for n in ids]}
    tweets = _tweets(spark, [
        {"id": 10, "user": {"id": 1}}, {"id": 11, "user": {"id": 2}, "retweeted_status": {"id": 10, "user": {"id": 1}}},
        {"id": 12, "user": {"id": 2}, "entities": mention(1, 3, None, 1), "extended_tweet": {"entities": mention(1)},
         "in_reply_to_user_id": 1, "in_reply_to_screen_name": "a", "text": "@a hello"},
        {"id": 12, "user": {"id": 3}, "entities": mention(1)}, {"id": 12, "user": {"id": 3}, "entities": mention(1)},
        {"id": 13, "user": None, "in_reply_to_user_id": 3, "in_reply_to_screen_name": "c"}])
    rows = erase_gone_accounts(tweets, profiles, str(tmp_path / "first")).collect()
    assert sorted(map(tuple, rows), key=repr) == [
        (12, 2, None, [3, None]), (12, 3, None, []), (12, 3, None, []), (13, None, 3, None)]
    kept = spark.read.parquet(str(tmp_path / "first/tweets"))
    assert kept.columns == TWEET_SCHEMA.fieldNames()
    full = kept.where("user.id = 2").first()
    assert (full["text"], full["in_reply_to_screen_name"]) == ("@a hello", None)
    assert full["extended_tweet"]["entities"]["user_mentions"] == []
    left = spark.read.parquet(str(tmp_path / "first/profiles"))
    assert {r["user_id"] for r in left.collect()} == {2, 3} and left.count() == 6
    erase_gone_accounts(kept, left, str(tmp_path / "again"))
    assert _same(kept, spark.read.parquet(str(tmp_path / "again/tweets")))
    assert [r["user_id"] for r in spark.read.parquet(str(tmp_path / "first/erased")).collect()] == [1]


def test_rows_of_the_older_export_get_the_usual_form(spark, tmp_path):
    places = spark.createDataFrame([("p", None, None, None, None, None, [-100.0, 30.0, -90.0, 40.0])], PLACE_TABLE_SCHEMA)
    usual = "Wed Mar 18 03:04:25 +0000 2020"
    at = lambda *point: {"place": {"id": "p"}, "coordinates": {"coordinates": list(point)}}
    tweets = _tweets(spark, [
        {"id": 1, "created_at": "2020-03-18T03:04:25.6659Z", "text": "#a-b--c x#d #e… ##Été_1 #12 #-f"},
        {"id": 2, "created_at": usual, "timestamp_ms": "7", "text": "#no", "entities": {"hashtags": None}} | at(35.0, -95.0),
        {"id": 3, "created_at": "2020-13-40T00:00:00Z", "text": "none", "entities": {"hashtags": [{"text": "t"}]}} | at(-95.0, 35.0),
        {"id": 4, "created_at": usual, "text": "", "entities": {}} | at(1.0, 2.0)])
    rows = {r["tweet_id"]: tuple(r)[1:] for r in repair_archive(tweets, places, str(tmp_path / "first")).collect()}
    assert rows == {
        1: (usual, "1584500665665", ["a-b", "Été_1"], None, None), 2: (usual, "7", None, -95.0, 35.0),
        3: ("2020-13-40T00:00:00Z", None, ["t"], -95.0, 35.0), 4: (usual, "1584500665000", None, 1.0, 2.0)}
    named = spark.read.parquet(str(tmp_path / "first/repaired")).collect()
    assert {r["tweet_id"]: r["repairs"] for r in named} == {
        1: ["created_at", "timestamp_ms", "hashtags"], 2: ["point"], 4: ["timestamp_ms"]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_second_repair_changes_nothing(spark, data_root, tmp_path, scale):
    data_dir = f"{data_root}/{scale}"
    places = load_table(spark, data_dir, "places")
    repair_archive(load_table(spark, data_dir, "tweets"), places, str(tmp_path / "first"))
    first = spark.read.parquet(str(tmp_path / "first/tweets"))
    repair_archive(first, places, str(tmp_path / "again"))
    assert _same(first, spark.read.parquet(str(tmp_path / "again/tweets")))
    assert spark.read.parquet(str(tmp_path / "again/repaired")).isEmpty()
