"""Neighbours found in windows on curves: few rows, copies, and how many true neighbours are found."""

import numpy as np
from pyspark.sql import functions as F

from tweetscope.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, range string"


def test_a_few_vectors_give_all_candidates(spark):
    rows = [(at, [float(at + 1), 1.0], "x") for at in range(5)] + [(20, [1.0, 2.0], "x"), (40, [1.0], "x"), (60, [0.0, 0.0], "x")]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert [tuple(row)[1:] for row in sorted(found) if row["query_id"] == 20] == [
        (1, 4, 7.0), (2, 3, 6.0), (3, 2, 5.0), (4, 1, 4.0), (5, 0, 3.0)]
    assert {row["query_id"] for row in found} == {0, 20}


def test_copies_tie_by_key_and_answer_for_themselves(spark):
    rows = [(at, [1.0, 0.0], "x") for at in range(60)] + [(100, [2.0, 0.0], "x"), (101, [0.5, 9.0], "x")]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=3).collect()
    by = lambda query: [row["vec_id"] for row in sorted(found) if row["query_id"] == query]
    assert by(0) == [100, 1, 2] and by(20) == by(40) == [100, 0, 1] and by(100) == [0, 1, 2]


def test_windows_find_most_true_neighbours(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((40, 16))
    vectors = np.concatenate([centre + draw.standard_normal((150, 16)) / 3 for centre in centres])
    frame = spark.createDataFrame([(at, vector.tolist(), "x") for at, vector in enumerate(vectors)], SCHEMA)
    found = {}
    for row in nearest_neighbours(frame, F.col("vec_id") % 50 == 0, k=10).collect():
        assert abs(row["score"] - vectors[row["query_id"]] @ vectors[row["vec_id"]]) < 1e-9
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    hits = 0
    for query in range(0, len(vectors), 50):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(found[query] & set(np.argsort(-scores)[:10].tolist()))
    assert hits / (10 * len(vectors) / 50) >= 0.9
