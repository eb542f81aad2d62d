"""Feed parsing, archive maintenance and profile histories."""

import os

import pytest
from pyspark.sql import functions as F

from tweetscope import catalog
from tweetscope.plans import archive, profiles
from tweetscope.sources import feed as parser
from tweetscope.sources.tables import load_table


def _lines(spark, rows):
    # Made-up feed lines for the test, one per kind of input the feed can carry.
    return spark.createDataFrame(
        [(i + 1, "landing/dt=2020-03-20/hr=01/stream-000.jsonl", i + 1, line) for i, line in enumerate(rows)],
        "line_id long, file_name string, line_no long, line string",
    ).withColumn("received_at", F.lit("2020-03-20 02:00:00").cast("timestamp_ntz"))


MADE_UP = [
    '{"id":1,"created_at":"Fri Mar 20 00:10:00 +0000 2020","text":"caf\\u00e9 Corona","place":{"country_code":"FR"},"extra":1}',
    "   \t",
    "",
    '{"id":',
    "plain text",
    "[]",
    '{"delete":{"status":{"id":1,"user_id":7},"timestamp_ms":"1584666000000"}}',
    '{"limit":{"track":5,"timestamp_ms":"1584666000001"}}',
    '{"warning":{"code":"FALLING_BEHIND","percent_full":90}}',
    '{"id":"2"}',
    '{"id":3,"retweet_count":"5"}',
    '{"id":4,"user":{"verified":"true"}}',
    '{"id":5,"coordinates":{"coordinates":[1,2]}}',
    '{"foo":1}',
    '{"id":6} {"id":7}',
    '{"id":8},{"id":9}',
    '  {"limit":{"track":2}}  ',
]


def test_archive_by_day_replaces_only_written_days(spark, data_root, tmp_path):
    tweets = load_table(spark, os.path.join(data_root, "sf0.01"), "tweets")
    path = str(tmp_path / "days")
    counts = archive.archive_by_day(tweets, path)
    assert counts.agg(F.sum("row_count")).first()[0] == tweets.count()
    one_day = tweets.where(F.col("created_at").contains("Mar 20 "))
    again = archive.archive_by_day(one_day, path)
    assert again.count() == 1
    stored = spark.read.parquet(path)
    assert stored.count() == tweets.count()
    assert set(stored.columns) == set(tweets.columns) | {"day"}


def test_extending_history_equals_full_build(spark, data_root):
    snaps = load_table(spark, os.path.join(data_root, "odd"), "profiles")
    cut = "2020-04-01 00:00:00"
    early = snaps.where(F.col("fetched_at") < F.lit(cut).cast("timestamp_ntz"))
    late = snaps.where(F.col("fetched_at") >= F.lit(cut).cast("timestamp_ntz"))
    extended = profiles.extend_profile_history(profiles.profile_history(early), early, late)
    full = profiles.profile_history(snaps)
    assert sorted(extended.collect()) == sorted(full.collect())


def test_catalog_writes_flat_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    flat = catalog.flatten_tweets(spark, data_dir)
    assert flat.count() == load_table(spark, data_dir, "tweets").count()


def test_extending_history_with_older_snapshots(spark, data_root):
    snaps = load_table(spark, os.path.join(data_root, "sf0.01"), "profiles")
    cut = "2020-04-01 00:00:00"
    late = snaps.where(F.col("fetched_at") >= F.lit(cut).cast("timestamp_ntz"))
    early = snaps.where(F.col("fetched_at") < F.lit(cut).cast("timestamp_ntz"))
    extended = profiles.extend_profile_history(profiles.profile_history(late), late, early)
    assert sorted(extended.collect()) == sorted(profiles.profile_history(snaps).collect())


def test_objects_with_repeated_keys_load(spark):
    lines = ['{"id":1,"text":"a","text":"b"}', '{"id":1,"user":{"id":2,"id":3}}', '{"id":"1","id":"2"}',
             '{"id":1,"id":2} x', '{"id":1,"id":2}{"id":3}', '{"id":1,"id":2', '{"id":1,"id":2},"b":{"id":1,"id":2}',
             '{"limit":{"track":1,"track":5},"limit":{"track":7}}', '{"delete":{"status":{"id":4,"id":4}}}',
             '[{"id":1,"id":2}]', '{"id":1,"retweet_count":"x","retweet_count":"y"}']
    frame = spark.createDataFrame([(at, line) for at, line in enumerate(lines)], "line_id long, line string").withColumn(
        "received_at", F.lit(None).cast("timestamp_ntz"))
    kinds = [row["kind"] for row in parser.classify(frame).orderBy("line_id").collect()]
    assert kinds == ["tweet", "tweet", "not_tweet"] + ["unparsable"] * 4 + ["notice"] * 2 + ["unparsable", "bad_type"]
    loaded = {row["line_id"]: row for row in parser.loaded_tweets(parser.classify(frame)).collect()}
    assert loaded[0]["text"] == "b" and loaded[1]["user"]["id"] == 3
    assert [(row["track"], row["status_id"]) for row in parser.notices(parser.parse_lines(frame)).orderBy("line_id").collect()
            ] == [(7, None), (None, 4)]
