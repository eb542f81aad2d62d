"""Identifiers without a known form; all names and numbers are made up for the tests."""

from tweetscope.llm import pii

SCHEMA = "doc_id long, text string"


def test_numbers_in_groups_and_labels_with_signs(spark):
    known = [(at, f"{lead} +1 555 000 11{at:02d} {tail}") for at, (lead, tail) in enumerate(
        [("call Ann at", "."), ("Tel:", "."), ("ID =", "."), ("", "rings")] * 8)]
    unknown = {90: "call Ann at 555 123 4567", 91: "Tel: 555 1234", 92: "ID = 77-12", 93: "555 123 rings", 94: "1.2.3.4 room 12"}
    docs = spark.createDataFrame([*known, *unknown.items()], SCHEMA)
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).where("doc_id >= 90").collect()}
    assert clean == {90: "call Ann at [PHONE]", 91: "Tel: [PHONE]", 92: "ID = [PHONE]", 93: "[PHONE] rings", 94: "[IP] room 12"}


def test_common_words_are_no_patterns_and_secrets_are_found(spark):
    # The keys are made up for the test.
    keys = [f"{at:02d}" + "9f3a" * 9 + "e1" for at in range(12)]
    rows = [(at, f'the sea and the garden token = "{key}" and the wind') for at, key in enumerate(keys)]
    rows += [(50 + at, f"the +1 555 000 22{at:02d} and the sky, the air, and the {at + 1000} stars") for at in range(20)]
    rows += [(90, 'a token = "Zk7-unlike-others-41"!! end'), (91, f"version {'9f3a' * 10} of the file, the 12 and"), (92, "no tokens here")]
    docs = spark.createDataFrame(rows, SCHEMA)
    new = {(r["doc_id"], r["kind"], r["start"], r["end"]) for r in pii.personal_data(docs).where("NOT base").collect()}
    start = len('the sea and the garden token = "')
    assert new == {(at, "secret", start, start + 40) for at in range(12)} | {(90, "secret", 11, 31)}
    assert pii.redact(docs).where("doc_id = 90").first()["text"] == 'a token = "[SECRET]"!! end'
