"""Token ids against the tokenizer library, neighbours against brute force."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tweetscope.llm import bpe, neighbours


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_those_of_the_library(spark, ranks):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["", "a" * 20_000, "aab" * 3_000, "It's we'll 12 ¾ 😀 é\n\n  x\t"]
    texts += ["".join(draw.choices("abé \n'!1tshe", k=60)) for _ in range(300)]
    docs = spark.createDataFrame([(at, text, "x") for at, text in enumerate(texts)] + [(None, None, "x")],
                                 "doc_id long, text string, token_ids string")
    encoded = bpe.encode_documents(docs, ranks)
    rows = bpe.decode_documents(encoded, ranks).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    digests = bpe.token_digests(docs, ranks).join(
        docs.select("doc_id", F.sha2(F.col("text"), 256).alias("own")), "doc_id")
    assert digests.where("own != decoded_sha256").isEmpty()


def test_slices_of_a_batch_keep_their_rows(spark, ranks, monkeypatch):
    monkeypatch.setattr(bpe, "MERGED_CHARS", 100)
    texts = [None, "", "", "word " * 90, "", "a b", *["some more words"] * 40, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).orderBy("doc_id").collect()
    assert [bytes(r["decoded"]).decode() for r in rows] == [text or "" for text in texts]
    for few in (docs.where("text IS NULL"), docs.limit(0)):
        assert all(r["token_ids"] == [] for r in bpe.encode_documents(few, ranks).collect())


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((600, 16)).astype("f4")
    vectors[50:90] = vectors[50]
    rows = [(at, v.tolist(), "x") for at, v in enumerate(vectors)]
    odd = [(600, None, "x"), (620, [0.0] * 16, "x"), (640, [float("nan")] * 16, "x"), (660, [None] * 16, "x"), rows[40]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    got = {}
    for row in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    exact = vectors.astype("f8")
    for query in range(0, 600, 20):
        scores = np.cumsum(exact * exact[query], axis=1)[:, -1]
        scores[query] = -np.inf
        assert got.pop(query) == np.lexsort((np.arange(600), -scores))[:7].tolist()
    assert not got


def test_the_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)], "u8")
    positions = neighbours.hilbert_positions(cells, 3)
    steps = np.abs(np.diff(cells[np.argsort(positions)].astype("i8"), axis=0)).sum(axis=1)
    assert sorted(positions.tolist()) == list(range(512)) and set(steps.tolist()) == {1}
