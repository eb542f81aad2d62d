"""Conversation repair against a search through all edits. The chats are made up for the tests."""

import hashlib
import random
import re

from tweetscope.llm.conversations import cheapest_edits, repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, place int"


def every_edit(roles, faults, most):
    """Cost and letters of every way of at most ``most`` letters to make the rows sound."""
    rows = [(0, 0, "", "")]
    while rows:
        cost, at, letters, done = rows.pop()
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", done):
            yield cost, letters
        if len(letters) == most or not re.match("(s?(ua)*u?)?$", done):
            continue
        rows += [(cost + 5, at, letters + "I", done + role) for role in "ua"]
        if at < len(roles):
            rows.append((cost + 2, at + 1, letters + "D", done))
            if faults[at] not in "bd":
                extra = 5 * (faults[at] == "t")
                rows.append((cost + extra, at + 1, letters + "K", done + roles[at]))
                rows += [(cost + 1 + extra, at + 1, letters + "R", done + role) for role in "ua"]


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(2)
    for _ in range(60):
        size = draw.randrange(5)
        roles, faults = "".join(draw.choices("suua-", k=size)), "".join(draw.choices("---bdt", k=size))
        assert cheapest_edits(roles, faults) == min(every_edit(roles, faults, size + 2)), (roles, faults)


def test_long_conversations_are_mended_in_stretches():
    assert cheapest_edits("ua" * 500, "-" * 1000) == (0, "K" * 1000)
    assert cheapest_edits("ua" * 100 + "u" + "ua" * 100, "-" * 401) == (2, "K" * 200 + "D" + "K" * 200)


def test_faults_and_repaired_text(spark):
    rows = [
        (1, 0, "user", "Hello.", 7), (1, 1, "assistant", "Hi!", 7),
        (2, 0, "user", "One?", 7), (2, 0, "user", "One?", 7), (2, 3, "user", "Two.", 7), (2, 4, "assistant", " \n", 7),
        (3, None, "system", "Be kind.", 7), (3, 5, "user", "And then", 7), (3, 6, None, None, 7),
        (None, 2, "assistant", "Alone.", 7)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {row["conv_id"]: row for row in repair_digests(frame).collect()}
    numbers = lambda row: tuple(row[name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert numbers(got[1]) == (0, 0, 0, 0, 0, 0, "KK")
    assert numbers(got[2]) == (2, 1, 1, 0, 2, 5, "KDRD")
    assert numbers(got[3]) == (0, 1, 0, 1, 1, 6, "DDD")
    assert numbers(got[None]) == (0, 0, 0, 0, 0, 2, "D")
    turns = {}
    for row in sorted(repair_conversations(frame, repair_digests(frame)).collect(), key=lambda row: row["place"]):
        turns.setdefault(row["conv_id"], []).append(f"{row['role']}:{row['text']}")
    assert turns == {1: ["user:Hello.", "assistant:Hi!"], 2: ["user:One?", "assistant:Two."]}
    for name, row in got.items():
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(turns.get(name, [])).encode()).hexdigest()
    assert repair_digests(frame.limit(0)).isEmpty()
