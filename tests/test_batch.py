"""The report batch job."""

import os

import pytest

from tweetscope.plans import batch, reports
from tweetscope.plans.topic import topic_rows
from tweetscope.sources.tables import load_table


def test_batch_writes_every_report(spark, data_root, tmp_path):
    tweets = load_table(spark, os.path.join(data_root, "odd"), "tweets")
    out = str(tmp_path / "reports")
    first = {r.report: r.row_count for r in batch.report_batch(tweets, out).collect()}
    again = {r.report: r.row_count for r in batch.report_batch(tweets, out).collect()}
    assert first == again and set(first) == set(batch.REPORTS)
    topic = topic_rows(tweets)
    assert first["tweets_by_minute"] == reports.tweets_by_minute(topic).count()
    assert first["top_hashtags"] == reports.top_hashtags(tweets).count()
    stored = spark.read.parquet(out + "/top_by_friends")
    assert sorted(stored.collect()) == sorted(reports.top_by_friends(tweets).collect())


def test_unknown_report_fails_before_writing(spark, data_root, tmp_path):
    tweets = load_table(spark, os.path.join(data_root, "sf0.001"), "tweets")
    out = tmp_path / "reports"
    with pytest.raises(ValueError, match="no_such_report"):
        batch.report_batch(tweets, str(out), ["tweets_by_country", "no_such_report"])
    assert not out.exists()
