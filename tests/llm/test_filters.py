"""Filters and scans on texts made up for the tests; none of the personal data is real."""

import random
import re

from tweetscope.llm import decontaminate, licenses, pii, quality, urls

SCHEMA = "doc_id long, text string, kind string"


def test_benchmark_items_with_other_names_and_numbers_are_found(spark):
    item = ("On market day Anna bought 12 apples and 7 pears for 30 dollars, then Anna gave 7 pears to her "
            "brother and carried the rest home in a basket.")
    other = item.replace("Anna", "Boris").replace("12", "15").replace("7", "9")
    mixed = item.replace("gave 7", "gave 8").replace("then Anna", "then Clara")
    docs = [(1, "Before. " + item + " After.", "a"), (2, other, "a"), (3, "Nothing of it here at all.", "a"),
            (4, None, "a"), (5, "", "a"), (1, "Before. " + item + " After.", "a"), (None, item, "a"), (6, mixed, "a")]
    docs = spark.createDataFrame(docs, SCHEMA)
    items = spark.createDataFrame([(10, item), (11, None), (12, ""), (10, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert found == {(1, 10): True, (2, 10): False, (None, 10): True}
    kept = decontaminate.drop_leaks(docs, items)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 6}
    assert decontaminate.drop_leaks(docs, items.limit(0)).count() == 8


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_personal_data_has_the_places_of_plain_expressions(spark):
    texts = ["mail a@b.c_d@e.f or x@y", "1.2.3.4.5.6.7.8 and 999.1.2.3", "😀 +1 555 000 1111 é", "", None, "9" * 5000,
             "card 4111-1111 1111 1111, not 4111 1111 1111 1112"]
    docs = spark.createDataFrame([(at, text, "x") for at, text in enumerate(texts)] + [(0, texts[0], "x")], SCHEMA)
    spans = {tuple(r) for r in pii.personal_data(docs).select("doc_id", "kind", "start", "end").collect()}
    expected = {(at, kind, m.start(), m.end()) for at, text in enumerate(texts) for kind, form in FORMS.items()
                for m in re.finditer(form, text or "") if not m[0].startswith("999")}
    assert spans == expected | {(6, "card", 5, 24)}
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert clean[2] == "😀 [PHONE] é" and clean[4] is None and clean[3] == ""
    assert pii.span_digests(docs).count() == len(texts) + 1


def test_identifiers_in_trusted_company_are_found(spark):
    known = [(at, f"please call {word} at +1 555 000 11{at:02d} today", "x")
             for at, word in enumerate(["Ann", "Bob", "Cid", "Dan", "Eve", "Fay", "Gus", "Hal"] * 3)]
    docs = spark.createDataFrame([*known, (90, "write to Ida at x77-12 today", "x"), (91, "room b12 is free", "x")], SCHEMA)
    new = pii.personal_data(docs, support=5).where("NOT base").collect()
    assert [(r["doc_id"], r["kind"], r["start"], r["end"]) for r in new] == [(90, "phone", 16, 22)]


def test_pattern_words_are_counted_in_one_pass_over_the_texts(spark, tmp_path):
    texts = ["Call me: call ME, me.", "-- me", "", None, "call 7 me", "Tel", "tel. me"]
    spark.createDataFrame([(text,) for text in texts] * 2, "text string").write.parquet(str(tmp_path / "texts"))
    patterns = spark.createDataFrame([("call me",), ("me",), ("_ me",), ("tel",), ("me call",), ("never said",)], "pattern string")
    found = pii.occurrences(spark.read.parquet(str(tmp_path / "texts")), patterns)
    # A text of one word counts as a pair as well.
    assert dict(map(tuple, found.collect())) == {"call me": 4, "me": 14, "_ me": 14, "tel": 6, "me call": 2}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [text") == 1


def test_quality_of_held_out_documents(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8)))
    good = lambda: "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(draw.randint(1, 6)))
    bad = lambda: draw.choice(["\n".join(["BUY NOW!! " * 5] * 3), "### *** $$$ " * 6, "menu | home | login | " * 4])
    docs = spark.createDataFrame([(at, good() if at % 2 else bad(), "x") for at in range(400)] + [(900, None, "x"), (901, "", "x")], SCHEMA)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality").where("doc_id < 300")
    field = quality.train_quality(docs, labels)
    scores = quality.quality_scores(docs, field).collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 2 == 1) for r in scores if 300 <= r["doc_id"] < 400)
    assert all(0 <= r["score"] <= 1 for r in scores) and len(scores) == 402
    assert quality.train_quality(docs, labels.limit(0)).score("any") == 0.5


def test_licence_families(spark):
    rows = [(1, "Text.\nReleased under the MIT License.\nMore.", "x"), (2, "Her driving licence had expired.", "x"),
            (3, "This work is licensed under the GNU General Public License, version 3.", "x"), (4, None, "x"), (5, "", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = licenses.find_licences(docs, licenses.train_licences(docs)).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(1, 1, "mit"), (2, 0, "unknown"), (3, 0, "gpl")}


def test_notices_without_the_word_licence_are_found(spark):
    rows = [(1, "Text.\nAll rights reserved.", "x"), (2, "GPLv3", "x"), (3, "CC BY-SA 4.0", "x"), (4, "This code is GPLv3.", "x"),
            (5, "Copyright 2020 by Ann. All rights reserved.", "x"), (6, "Nothing of the kind here.", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = licenses.find_licences(docs, licenses.train_licences(docs)).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {
        (1, 1, "reserved"), (2, 0, "gpl"), (3, 0, "creative-commons"), (4, 0, "gpl"), (5, 0, "reserved")}


def test_urls_follow_rules_and_then_their_template(spark):
    rules = [("org", "/", "allow"), ("spam.org", "/ads/1", "block"), ("org", "/x", "block")]
    rows = [(at, f"http://spam.org/ads/1{at}", "x") for at in range(40)]
    odd = [(50, None), (51, "no address"), (52, "HTTP://A.Example.ORG/xy?z"), (53, "http://net.example"), (54, "a://b://c/d#e")]
    got = urls.judge_urls(spark.createDataFrame(rows + [(k, u, "x") for k, u in odd], "page_id long, url string, path string"), rules)
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got.collect()}
    assert got[3] == ("spam.org", "/ads/13", "spam.org/ads/1", "block")
    assert got[52] == ("a.example.org", "/xy", "org/x", "block")
    assert got[50][:3] == got[51][:3] == ("", "", None) and got[54][:2] == ("b:", "//c/d") and len(got) == 45
    learned = urls.judge_urls(spark.createDataFrame(
        [(at, f"http://s.net/ads/{at}") for at in range(100, 200)] + [(1, "http://s.net/ads/22")], "page_id long, url string"),
        [("s.net", "/ads/1", "block")])
    assert {r["verdict"] for r in learned.collect()} == {"block"}
