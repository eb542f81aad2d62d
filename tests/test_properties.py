"""Properties on generated rows: brute-force equality and partitioning independence."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tweetscope.operators.relational import latest_per_key
from tweetscope.plans import reports
from tweetscope.plans.topic import topic_rows

# Generated rows: a few accounts, timestamps drawn from a small set so ties occur.
ROWS = st.lists(st.tuples(st.sampled_from(["1", "2", "3", None]),
                          st.sampled_from(["Wed Apr 01 10:15:00 +0000 2020",
                                           "Fri Apr 03 10:15:30 +0000 2020", "junk", None]),
                          st.integers(0, 50)),
                max_size=25)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_latest_per_key_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "user string, created_at string, friends int").repartition(parts)
    got = sorted(map(tuple, latest_per_key(df, "user", "created_at").collect()), key=repr)
    best = defaultdict(lambda: None)
    for u, c, _ in rows:
        if u is not None and c is not None and (best[u] is None or c > best[u]):
            best[u] = c
    expected = sorted([r for r in rows if r[0] is not None and r[1] is not None and r[1] == best[r[0]]],
                      key=repr)
    assert got == expected


TWEETS = st.lists(st.tuples(st.sampled_from(["US", "GB", "", None]),
                            st.sampled_from(["corona", "Corona virus", "CORONA", "covid", None]),
                            st.sampled_from(["Wed Apr 01 10:15:00 +0000 2020", "x", None]),
                            st.sampled_from([True, False, None])),
                  max_size=25)


@SETTINGS
@given(rows=TWEETS, parts=st.integers(1, 4))
def test_uncut_counts_sum_to_topic_size(spark, rows, parts):
    flat = spark.createDataFrame(rows, "cc string, text string, created_at string, verified boolean")
    tweets = flat.select(F.struct(F.col("cc").alias("country_code")).alias("place"), "text", "created_at",
                         F.struct(F.col("verified").alias("verified"),
                                  F.lit("a").alias("id_str")).alias("user")).repartition(parts)
    topic = topic_rows(tweets)
    size = sum(1 for cc, text, _, _ in rows
               if cc is not None and text is not None and ("Corona" in text or "corona" in text))
    assert topic.count() == size
    for df, col in ((reports.tweets_by_country(topic, n=None), "tweet_count"),
                    (reports.tweets_by_minute(topic), "tweet_count"),
                    (reports.verified_split(topic), "tweet_count")):
        assert (df.agg(F.sum(col)).first()[0] or 0) == size
