"""Cores, triangles and spread of countries against plain versions, on made-up graphs and whole tables."""

import os
import random
from collections import Counter

import duckdb
import pytest

from tweetscope import catalog
from tweetscope.operators.graph import core_numbers, triangle_counts


def plain_cores(links):
    """Core numbers by taking away the node with the fewest links, again and again."""
    around = {}
    for a, b in links:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    core, most = {}, 0
    while around:
        least = min(around, key=lambda node: len(around[node]))
        most = max(most, len(around[least]))
        core[least] = most
        for other in around.pop(least):
            around[other].discard(least)
    return core


def test_cores_and_triangles_of_random_graphs(spark):
    draw = random.Random(1)
    for nodes, size in ((12, 30), (60, 150)):
        links = {tuple(sorted(draw.sample(range(nodes), 2))) for _ in range(size)} | {(0, other) for other in range(1, nodes)}
        frame = spark.createDataFrame(sorted(links), "a long, b long")
        assert {row["id"]: row["core"] for row in core_numbers(frame).collect()} == plain_cores(links)
        expected = Counter(node for a, b in links for c in range(b + 1, nodes) if (a, c) in links and (b, c) in links
                           for node in (a, b, c))
        assert {row["id"]: row["triangles"] for row in triangle_counts(frame).collect()} == expected
    assert core_numbers(frame.limit(0)).isEmpty() and triangle_counts(frame.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def mentions(data_root):
    """Accounts, links and tagged countries of the irregular tables."""
    path = os.path.join(data_root, "odd", "tweets.parquet")
    rows = duckdb.sql(f"""SELECT DISTINCT "user".id, id, place.country_code, [m.id FOR m IN entities.user_mentions]
                          FROM '{path}'""").fetchall()
    nodes = {user for user, *_ in rows} | {other for *_, found in rows for other in found or []}
    links = {tuple(sorted((user, other))) for user, *_, found in rows for other in found or []
             if user is not None and other is not None and user != other}
    tags = {(user, tweet, code) for user, tweet, code, _ in rows if user is not None and code}
    return nodes - {None}, links, tags


def test_cores_of_the_mention_graph(spark, data_root, mentions):
    nodes, links, _ = mentions
    degrees = Counter(node for link in links for node in link)
    cores = plain_cores(links)
    got = {(row["user_id"], row["links"], row["core"]) for row in catalog.mention_cores(spark, os.path.join(data_root, "odd")).collect()}
    assert got == {(node, degrees[node], cores.get(node, 0)) for node in nodes}


def test_countries_spread_over_links(spark, data_root, mentions):
    nodes, links, tags = mentions
    leading = lambda votes: min(votes, key=lambda code: (-votes[code], code))
    votes, around = {}, {}
    for user, _, code in tags:
        votes.setdefault(user, Counter())[code] += 1
    for a, b in links:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    known, turn = {user: (leading(found), 0) for user, found in votes.items()}, 0
    while True:
        turn += 1
        fresh = {}
        for node in nodes - known.keys():
            found = Counter(known[other][0] for other in around.get(node, ()) if other in known)
            if found:
                fresh[node] = (leading(found), turn)
        if not fresh:
            break
        known |= fresh
    got = {row["user_id"]: (row["country"], row["round"]) for row in catalog.locate_accounts(
        spark, os.path.join(data_root, "odd")).collect()}
    assert got == {node: known.get(node, (None, None)) for node in nodes}
