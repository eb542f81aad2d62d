"""Duplicate finders against brute-force versions, on texts made up for the tests."""

import random

from pyspark.sql import functions as F

from tweetscope.llm import minhash, substrings
from tweetscope.llm.sharding import shard_plan, write_shards
from tweetscope.llm.words import WordIds, words_of

SCHEMA = "doc_id long, text string, content string"


def corpus():
    """Near copies with one to eight edits, odd rows, and a passage that many documents share."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdef", k=4))
    base, passage = [word() for _ in range(120)], [word() for _ in range(60)]
    rows = [(0, None, "x"), (1, "", "x"), (2, " \n ", "x"), (3, "Two words", "x"), (4, "two WORDS", "x")]
    for at in range(60):
        words = list(base)
        for _ in range(at % 8):
            words[draw.randrange(120)] = word()
        rows.append((10 + at, " ".join(words), "y"))
    rows += [(100 + at, " ".join([word() for _ in range(30)] + passage[at % 7:]), None) for at in range(20)]
    return rows + [rows[7], (None, rows[8][1], "z")]


def shingles(text, size):
    words = (text or "").lower().split()
    size = min(size, len(words))
    return {tuple(words[at:at + size]) for at in range(len(words) - size + 1)} if words else set()


def components(rows, size, threshold):
    sets = {key: shingles(text, size) for key, text, _ in rows if key is not None}
    least = {key: key for key in sets}
    while True:
        before = dict(least)
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and shared >= threshold * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
        if least == before:
            return least


def test_near_duplicates_equal_brute_force(spark):
    rows = corpus()
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), words=3, threshold=0.85).collect()
    expected = components(rows, 3, 0.85)
    assert len(got) == len(rows)
    for row in got:
        if row["doc_id"] is not None:
            assert row["component_id"] == expected[row["doc_id"]]
            assert row["n_shingles"] == len(shingles(dict((k, t) for k, t, _ in rows)[row["doc_id"]], 3))
            assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_no_documents_give_no_groups(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert substrings.remove_repeats(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_buckets_with_the_same_members_are_compared_once(spark):
    buckets = {1: [(7, 7), (8, 8)], 2: [(8, 8), (7, 7)], 3: [(7, 7), (8, 8), (9, 8)], 4: [(8, 8), (9, 8)],
               5: [(7, 7), (9, 8)], 6: [(7, 7), (7, 7), (8, 8)], 7: [(7, 7)]}
    placed = spark.createDataFrame([(id, band, component) for band, members in buckets.items() for id, component in members],
                                   "id long, band long, component long")
    assert sorted(row["band"] for row in minhash.separate_buckets(placed).collect()) == [1, 3, 5, 6]


def test_word_hashes_are_not_kept():
    ids = WordIds()
    one, two = ids.ids(words_of("a b a \u00e9")), ids.ids(words_of("b \u00e9"))
    assert not ids and len(set(one.tolist())) == 3 and one[[1, 3]].tolist() == two.tolist()
    assert ids.ids(words_of(None)).dtype == "u8" and not len(ids.ids([]))
    lengths = WordIds(len)
    assert lengths.ids([b"ab", b"a", b"ab"]).tolist() == [2, 1, 2] and len(lengths) == 2


def test_passages_of_documents_with_text_keys(spark):
    passage = " ".join(f"w{at}" for at in range(60))
    rows = [("b", passage + " end"), ("a", "start " + passage), ("c", None), ("d", ""), (None, passage), ("b", passage + " end")]
    got = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id string, text string"), sketch_bits=20).collect()
    assert sorted(tuple(row)[:3] for row in got if row["doc_id"]) == [("a", 61, 0), ("b", 61, 60), ("b", 61, 60), ("c", 0, 0), ("d", 0, 0)]
    assert [tuple(row)[1:3] for row in got if not row["doc_id"]] == [(60, 0)]


def test_repeated_passages_equal_brute_force(spark):
    rows = corpus()
    got = substrings.remove_repeats(spark.createDataFrame(rows, SCHEMA), window=50, sketch_bits=20).collect()
    first = {}
    for key, text, _ in rows:
        words = (text or "").split()
        for at in range(len(words) - 49):
            window = tuple(words[at:at + 50])
            if key is not None:
                first[window] = min(first.get(window, key), key)
    texts = {key: (text or "").split() for key, text, _ in rows}
    assert len(got) == len(rows)
    for row in got:
        words = texts[row["doc_id"]]
        gone = {at + step for at in range(len(words) - 49) for step in range(50)
                if row["doc_id"] is not None and first[tuple(words[at:at + 50])] < row["doc_id"]}
        kept = [word for at, word in enumerate(words) if at not in gone]
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == (len(words), len(gone), " ".join(kept))


def test_a_new_shard_takes_rows_only_into_itself(spark, tmp_path):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shard"))
    rows = rows.unionByName(spark.createDataFrame([(None, None, 2), (7, "é", 1)], "doc_id long, text string, shard int"))
    plan = shard_plan(rows, 10).toPandas()
    moved = plan[plan["shard"] != plan["grown_shard"]]
    assert set(moved["grown_shard"]) == {10} and 0.05 < len(moved) / len(plan) < 0.14
    assert all(sorted(part) == list(range(len(part))) for _, part in plan.groupby("shard")["slot"])
    assert set(plan["size"]) == {18, 16} and len(plan) == 3002
    write_shards(rows.drop("shard"), str(tmp_path / "shards"), "doc_id", 10)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 3002
