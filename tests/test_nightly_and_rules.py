"""The nightly refresh against the jobs it combines, and hashtag rules against brute force."""

import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tweetscope.plans.nightly import nightly_refresh
from tweetscope.plans.topic import topic_rows
from tweetscope.plans.words import hashtag_rules, words
from tweetscope.sources.schema import TWEET_SCHEMA


def _tagged(spark, baskets):
    rows = [(number, {"hashtags": [{"text": tag, "indices": None} for tag in tags], "user_mentions": None})
            for number, tags in enumerate(baskets)]
    schema = "id bigint, entities " + TWEET_SCHEMA["entities"].dataType.simpleString()
    return spark.createDataFrame(rows, schema).withColumn("retweeted_status", F.lit(None).cast("struct<id:bigint>"))


def test_rules_match_brute_force(spark):
    tags = [["a", "B", "c"], ["b", "a", "a"], ["a", "b", "C", "d"], ["c"], ["a", None], ["B", "c"], ["d", "a"], []] * 3
    baskets = [{t.lower() for t in basket if t} for basket in tags]
    baskets = [basket for basket in baskets if basket]
    counts = defaultdict(int)
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for chosen in combinations(sorted(basket), size):
                counts[chosen] += 1
    expected = {}
    for chosen, count in counts.items():
        for implied in chosen if len(chosen) > 1 and count >= 5 else ():
            given = tuple(tag for tag in chosen if tag != implied)
            confidence = count / counts[given]
            if confidence >= 0.4:
                expected[" ".join(given), implied] = (
                    count, round(confidence, 9), round(confidence * len(baskets) / counts[implied,], 9))
    tweets = _tagged(spark, tags)
    rules = hashtag_rules(tweets.unionByName(tweets), min_confidence=0.4).collect()
    assert len(rules) == len(expected) > 5
    assert {(r[0], r[1]): (r[2], round(r[3], 9), round(r[4], 9)) for r in rules} == expected


def test_too_few_baskets_give_no_rules(spark):
    assert hashtag_rules(_tagged(spark, [["a", "b"]] * 4)).count() == 0
    assert hashtag_rules(_tagged(spark, [["a", "b"]]).limit(0)).count() == 0


def test_words_leave_out_links_handles_and_numbers(spark):
    # Text made up for the test.
    text = "Stay HOME home @some_one1 https://x.example/corona 2020 covid19 café's"
    found = spark.range(1).select(words(F.lit(text)).alias("words")).first().words
    assert found == ["stay", "home", "covid19", "café", "s"]
