"""Dropping shared lines against a plain version, on lines made up for the tests."""

from tweetscope.llm.lines import drop_shared_lines

SCHEMA = "doc_id long, text string, lines int, at int"
NOTICE = "Subscribe to our weekly letter for more of this"


def plain(rows, min_chars, min_docs):
    """Each row's lines before and after dropping."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    holders = {}
    for name, text, *_ in rows:
        for line in (text or "").split("\n"):
            if name is not None:
                holders.setdefault(key(line), set()).add(name)
    for name, text, *_ in rows:
        lines = (text or "").split("\n")
        yield name, lines, [line for line in lines if name is None or len(key(line)) < min_chars
                            or len(holders[key(line)]) < min_docs or name == max(holders[key(line)])]


def test_shared_lines_stay_in_the_last_document_only(spark):
    rows = [(at, f"own {at}\n{NOTICE}\n\n {NOTICE.upper()}\t\nend", 1, 2) for at in range(6)]
    rows += [(10, None, 0, 0), (11, "", 0, 0), (12, "\n", 0, 0), (None, NOTICE, 0, 0), (13, f"{NOTICE} Ä", 0, 0),
             (14, f"{NOTICE} ä", 0, 0), rows[2], (3, f"another text of three\n{NOTICE}", 0, 0)]
    rows += [(20 + at, "\n".join(["a line of four documents, which is too few for that"] * 3), 0, 0) for at in range(4)]
    got = drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = [(name, len(lines), len(lines) - len(kept), "\n".join(kept)) for name, lines, kept in plain(rows, 40, 5)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert ("own 5" in got[5]["kept_text"]) and any(row["n_dropped"] for row in got)


def test_limits_count_characters_and_documents(spark):
    rows = [(at, "ä" * 5 + "\n" + "ö" * 4, 0, 0) for at in range(3)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {row["n_dropped"] for row in drop_shared_lines(frame, min_chars=5, min_docs=3).collect()} == {0, 1}
    assert {row["n_dropped"] for row in drop_shared_lines(frame, min_chars=4, min_docs=4).collect()} == {0}
    assert drop_shared_lines(frame.limit(0)).isEmpty()
