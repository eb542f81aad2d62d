"""Ranked search against a plain version in whole numbers, on words made up for the tests."""

import math
import random
import re

import numpy as np

from tweetscope.llm.ranking import exact_slices, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, items, k):
    """The best documents of each item, scored one by one."""
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    texts = [(key, terms(text)) for key, text in docs if key is not None]
    count = sum(bool(words) for _, words in texts)
    total = sum(len(words) for _, words in texts)
    for item, text in items:
        scores = []
        for key, words in texts:
            score = 0
            for term in terms(text):
                held = sum(term in other for _, other in texts)
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * held + 1)))
                length = 75 + 25 * len(words) * count // max(total, 1)
                score += weight * (10 ** 9 * words.count(term) // (1000 * words.count(term) + 12 * length))
            if score > 0:
                scores.append((-score, key))
        yield from ((item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1))


def test_scores_and_ties_equal_the_plain_version(spark):
    draw = random.Random(3)
    words = ["Anna", "été", "x1", "the", "THE", "of", "日本", "rare", "q", "zeta"]
    text = lambda size: "".join(draw.choice(words) + draw.choice([" ", "-", "\n", "_", "\x1f"]) for _ in range(size))
    docs = [(at, text(draw.randrange(12))) for at in range(80)]
    docs += [(100 + at, docs[5][1]) for at in range(9)] + [(90, None), (91, ""), (None, "the rare q"), (92, "rare " * 3000)]
    items = [("a", text(9)), ("b", "the the THE rare"), ("c", None), ("d", "unknown words"), (None, "q q"), ("e", "")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").repartition(7),
              spark.createDataFrame(items, "item_id string, text string"))
    expected = sorted(map(repr, plain(docs, items, 6)))
    assert sorted(map(repr, map(tuple, rank_documents(*frames, k=6).collect()))) == expected
    # The same with sums cut into many slices:
    assert sorted(map(repr, map(tuple, rank_documents(*frames, k=6, most=700).collect()))) == expected


def test_slices_add_up_and_stay_small():
    weights = np.array([[5., 0, 30, 2], [1, 9, 4, 4]])
    slices = exact_slices(weights, 10)
    total = np.zeros_like(weights)
    for start, end, part in slices:
        assert part.sum(axis=1).max() <= 10
        total[:, start:end] += part
    assert (total == weights).all()


def test_nothing_to_search_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs, items).isEmpty()
    assert rank_documents(docs, items.limit(0)).isEmpty()
