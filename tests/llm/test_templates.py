"""Benchmark items in other surroundings, forms and values; all texts are made up for the tests."""

from tweetscope.llm import decontaminate


def leaks(spark, item: str, text: str) -> list[bool]:
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    return [r["verbatim"] for r in decontaminate.benchmark_leaks(docs, items).collect()]


def test_names_that_open_sentences_and_items_after_headings(spark):
    item = "Anna has 12 apples and 7 pears. Anna gives 3 to Ben. How many are left?"
    assert leaks(spark, item, item.replace("Anna", "Boris")) == [False]
    capital = "What is the capital of France?"
    assert leaks(spark, capital, "Question 4\n" + capital) == [True]


def test_copies_full_of_names_and_numbers(spark):
    for item in ("Alice Bob Carol Dave Erin Frank Grace Heidi Ivan Judy", "12 15 18 21 24 27 30 33 36 39 42"):
        assert leaks(spark, item, "Before it. " + item + " After it.") == [True]


def test_values_that_coincide_and_one_changed_occurrence(spark):
    item = "There were 12 apples and 7 pears in the old basket, and nobody ate the 12 apples or the 7 pears that day."
    assert leaks(spark, item, item.replace("12", "5").replace("7", "5")) == [False]
    long = ("On the first morning Anna walked slowly along the river with a small dog and a heavy bag of bread, "
            "met an old friend near the bridge, and then Anna sat down under a tree to eat and to read until the sun went down.")
    assert leaks(spark, long, long.replace("then Anna", "then Clara")) == [False]
