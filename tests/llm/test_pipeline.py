"""What each stage of the corpus pipeline keeps, on documents made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline
from tweetscope.llm import bpe, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
DRAW = random.Random(4)


def prose(size):
    return " ".join("".join(DRAW.choices("abcdefghi", k=5)) for _ in range(size))


def table(spark, rows):
    return spark.createDataFrame([(key, text, "en", "web", len(text or "")) for key, text in rows], SCHEMA)


@pytest.fixture()
def data_dir(spark, tmp_path):
    question = "Anna has 12 apples and gives 3 of them to her friend Ben. How many apples does she have left over?"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    good = [(at, "This is a calm and well written line about the garden and the sea.") for at in range(20)]
    bad = [(100 + at, "$$$ CLICK >>> http://x.y/z?a=1&b=2 ### 99999 !!!! @@@@") for at in range(20)]
    table(spark, good + bad).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(key, int(key < 100), 0) for key, _ in good + bad], "doc_id long, quality int, toxic int"
                          ).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_rejected_lines_go_and_clean_ones_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = pipeline.keep_good(spark, docs, data_dir)
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == set(range(20))


def test_no_text_is_lost_where_keys_repeat(spark, data_dir):
    a, b, c = prose(40), prose(40), prose(40)
    rows = [(1, a), (5, a), (5, b), (5, b), (7, c + " end"), (8, c), (None, prose(9)), (None, prose(9)), (9, None), (9, None)]
    kept = pipeline.keep_one_of_each(spark, table(spark, rows), data_dir).collect()
    texts = [row["text"] for row in kept]
    assert texts.count(a) == texts.count(b) == 1 and len({c, c + " end"} & set(texts)) == 1
    assert {text for key, text in rows if key is None} < set(texts) and texts.count(None) == 1 and len(kept) == 6
    unique = pipeline.keep_one_of_each(spark, table(spark, [(1, a), (5, a), (6, b), (7, "")]), data_dir)
    assert {row["doc_id"] for row in unique.collect()} == {1, 6, 7}


def test_documents_with_benchmark_items_go(spark, data_dir):
    item = spark.read.parquet(f"{data_dir}/benchmark.parquet").first()["text"]
    docs = table(spark, [(1, f"{prose(30)}. {item} {prose(30)}"), (2, prose(60)), (3, None)])
    assert {row["doc_id"] for row in pipeline.drop_benchmarks(spark, docs, data_dir).collect()} == {2, 3}


def test_personal_data_is_hidden_and_counted_anew(spark, data_dir):
    # The address is made up for the test.
    docs = table(spark, [(1, "Write to ann@example.org today."), (2, "Nothing here."), (3, None)])
    got = {row["doc_id"]: row for row in pipeline.hide_personal_data(spark, docs, data_dir).collect()}
    assert got[1]["text"] == "Write to [EMAIL] today." and got[1]["n_chars"] == len(got[1]["text"])
    assert got[2]["text"] == "Nothing here." and got[3]["text"] is None


def test_tokens_give_the_text_back(spark, data_dir):
    docs = table(spark, [(1, "Tokens, please: 12 × 3."), (2, "")])
    encoded = pipeline.encode(spark, docs, data_dir)
    assert encoded.count() == 2 and set(docs.columns) < set(encoded.columns)
    assert queries.rank_file().endswith(".tiktoken") and bpe.read_ranks(queries.rank_file())


def test_all_stages_together(spark, data_dir):
    assert {row["doc_id"] for row in pipeline.run(spark, data_dir).collect()} == {0}
