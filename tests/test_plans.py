"""Physical plan shape: pushdown, pruning, top-k, partial limits, no Python in reports."""

import os

import pytest

from tweetscope import catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_topic_filter_reaches_the_scan(spark, data_dir):
    text = plan(catalog.tweets_by_country(spark, data_dir))
    assert "IsNotNull(place.country_code)" in text
    assert "StringContains(text,Corona)" in text
    assert "TakeOrderedAndProject" in text


def test_nested_columns_are_pruned(spark, data_dir):
    df = catalog.top_retweets(spark, data_dir)
    schema = df._jdf.queryExecution().executedPlan().toString()
    assert "entities" not in schema and "extended_tweet" not in schema


def test_latest_rows_join_back_to_preaggregated_maxima(spark, data_dir):
    text = plan(catalog.top_by_friends(spark, data_dir))
    assert "Window" not in text
    assert "partial_max" in text and "Join" in text


@pytest.mark.parametrize("name", ["tweets_by_location", "top_hashtags", "verified_split",
                                  "top_clients", "user_activity_summary", "tweet_times"])
def test_reports_stay_in_the_jvm(spark, data_dir, name):
    text = plan(getattr(catalog, name)(spark, data_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_work_folders_live_under_the_session_checkpoint_folder(spark):
    from tweetscope.session import checkpoint_base, work_dir
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert checkpoint_base(spark) == base.rstrip("/")
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first.startswith(base.rstrip("/") + "/tweetscope/job-") and first != second
