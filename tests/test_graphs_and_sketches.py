"""Graph, sketch and learning jobs against brute-force versions on small data."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tweetscope.plans import graphs, learning, sketches
from tweetscope.plans.topic import topic_rows
from tweetscope.sources.tables import load_table


@pytest.fixture(scope="module")
def odd_tweets(spark, data_root):
    return load_table(spark, os.path.join(data_root, "odd"), "tweets").cache()


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_mention_components(spark, odd_tweets):
    rows = odd_tweets.select(F.col("user.id").alias("u"), F.col("entities.user_mentions.id").alias("m")).collect()
    nodes, edges = set(), []
    for r in rows:
        if r.u is not None:
            nodes.add(r.u)
        for m in r.m or []:
            if m is not None:
                nodes.add(m)
                if r.u is not None and m != r.u:
                    edges.append((r.u, m))
    expected = _components(nodes, edges)
    got = {r.user_id: (r.component_id, r.size) for r in graphs.mention_components(odd_tweets).collect()}
    assert got == expected


def test_hashtag_components(spark, odd_tweets):
    rows = odd_tweets.select(F.col("entities.hashtags.text").alias("t")).collect()
    nodes, edges = set(), []
    for r in rows:
        tags = sorted({t.lower() for t in (r.t or []) if t is not None})
        nodes.update(tags)
        edges += [(a, b) for a in tags for b in tags if a < b]
    expected = _components(nodes, edges)
    got = {r.tag: (r.component, r.size) for r in graphs.hashtag_cooccurrence_components(odd_tweets).collect()}
    assert got == expected


def test_retweet_rank_is_the_fixed_point(spark, odd_tweets):
    rows = odd_tweets.select(F.col("user.id").alias("a"), F.col("retweeted_status.user.id").alias("b")).collect()
    w = defaultdict(float)
    for r in rows:
        if r.a is not None and r.b is not None and r.a != r.b:
            w[(r.a, r.b)] += 1
    nodes = sorted({x for e in w for x in e})
    n = len(nodes)
    out = defaultdict(float)
    for (a, _), x in w.items():
        out[a] += x
    rank = {v: 1 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (a, b), x in w.items():
            new[b] += 0.85 * rank[a] * x / out[a]
        done = max(abs(new[v] - rank[v]) for v in nodes) < 1e-15
        rank = new
        if done:
            break
    got = {r.user_id: r.rank for r in graphs.retweet_rank(odd_tweets).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[v] - rank[v]) <= 1e-3 * rank[v] for v in nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)


def test_reply_depth(spark, odd_tweets):
    rows = odd_tweets.select("id", "in_reply_to_status_id").collect()
    parent = {}
    for r in rows:
        if r.id is not None:
            # Repeated rows of an id may disagree; the greatest target older than the tweet wins.
            known = [x for x in (parent.get(r.id), r.in_reply_to_status_id) if x is not None and x < r.id]
            parent[r.id] = max(known) if known else None
    parent = {k: (v if v in parent else None) for k, v in parent.items()}
    replies = defaultdict(int)
    for k, v in parent.items():
        if v is not None:
            replies[v] += 1

    def walk(x):
        d = 0
        while parent[x] is not None:
            x, d = parent[x], d + 1
        return d, x

    got = {r.tweet_id: (r.depth, r.root_id, r.replies) for r in graphs.reply_depth(odd_tweets).collect()}
    assert got == {k: (*walk(k), replies[k]) for k in parent}


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_approx_bounds(spark, data_root, scale):
    odd_tweets = load_table(spark, os.path.join(data_root, scale), "tweets")
    topic = topic_rows(odd_tweets)
    exact = {r.c: r.n for r in topic.groupBy(F.col("place.country_code").alias("c"))
             .agg(F.countDistinct("user.id").alias("n")).collect()}
    approx = {r.country: r.approx_users for r in sketches.approx_distinct_users_by_country(topic).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)

    uses = [t for r in odd_tweets.select(F.col("entities.hashtags.text").alias("t")).collect()
            for t in (r.t or []) if t is not None]
    counts = defaultdict(int)
    for t in uses:
        counts[t] += 1
    total = len(uses)
    hitters = {r.hashtag: r.est_count for r in sketches.approx_hashtag_heavy_hitters(odd_tweets).collect()}
    assert {h for h, f in counts.items() if f >= 0.01 * total} <= set(hitters)
    assert all(counts[h] >= 0.005 * total for h in hitters)
    assert all(counts[h] - 0.001 * total <= e <= counts[h] + 0.001 * total for h, e in hitters.items())

    values = defaultdict(list)
    for r in odd_tweets.select(F.col("place.country_code").alias("c"), F.col("user.friends_count").alias("f")).collect():
        if r.c is not None and r.f is not None:
            values[r.c].append(r.f)
    for r in sketches.approx_friends_quantiles(odd_tweets).collect():
        xs = sorted(values[r.country])
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(xs))
            lo, hi = xs.index(v) + 1, len(xs) - xs[::-1].index(v)
            slack = 0.01 * len(xs) + 1
            assert lo - slack <= target <= hi + slack


def test_lang_identifier_holds_out_and_learns(spark, data_root, tmp_path):
    tweets = load_table(spark, os.path.join(data_root, "sf0.1"), "tweets")
    model = str(tmp_path / "model")
    result = learning.lang_identifier(tweets, model).cache()
    examples = learning.language_examples(tweets)
    held = examples.where(F.col("tweet_id") % 10 == 0).select("tweet_id").distinct()
    assert result.count() == held.count() == result.select("tweet_id").distinct().count()
    assert result.where(F.col("tweet_id") % 10 != 0).count() == 0
    accuracy = result.where("lang = predicted").count() / result.count()
    assert accuracy >= 0.8
    rescored = learning.score_languages(model, examples.limit(5)).select("predicted").count()
    assert rescored == 5


def test_hotspots_cover_every_complete_point(spark, odd_tweets):
    topic = topic_rows(odd_tweets)
    clusters = learning.geo_hotspot_clusters(topic, k=5)
    points = topic.where(F.get(F.col("coordinates.coordinates"), 0).isNotNull()
                         & F.get(F.col("coordinates.coordinates"), 1).isNotNull()).count()
    assert clusters.agg(F.sum("tweet_count")).first()[0] == points


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_approx_distinct_hashtags_by_day(spark, data_root, scale):
    tweets = load_table(spark, os.path.join(data_root, scale), "tweets")
    from tweetscope.functions.time import utc_day
    exact = {r.day: r.n for r in tweets.select(utc_day("created_at").alias("day"),
                                               F.explode("entities.hashtags.text").alias("t"))
             .where("day is not null and t is not null")
             .groupBy("day").agg(F.countDistinct(F.lower("t")).alias("n")).collect()}
    approx = {r.day: r.approx_tags for r in sketches.approx_distinct_hashtags_by_day(tweets).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
