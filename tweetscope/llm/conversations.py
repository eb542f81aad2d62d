"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted, each at a whole
cost; the cheapest edits are a shortest path through a lattice of rows and states. An
auction finds it: every node has a price, never above its distance to the end. A path
grows from the start along the arc with the least cost plus price; where that exceeds the
node's own price, the price rises and the path steps back. When the path reaches the end,
its start has its true distance. Every shortest path runs along arcs that the prices make
tight, so among equally cheap edits the least in letter order is read off step by step.

Turns travel by conversation, sorted, and are read as a stream. What a task holds of a
conversation is one letter for each turn, as many as the list of edits has.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ..operators.shipping import ship_by_value
from ..session import work_dir

ship_by_value(__name__)

BLANKS = " \t\n\v\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: States: nothing yet (0), after a system (1), user (2) or assistant turn (3).
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: The state after the next user or assistant turn that may follow.
NEXT = (2, 2, 3, 2)
LEGAL = {"su", "ua", "au"}
#: Rows of a lattice. Longer conversations are priced from the end in stretches, since an
#: auction's steps grow with the square of its length.
STRETCH = 32


class Lattice:
    """A stretch of rows by role and fault; ``leaves`` has the cost of going on from each state, or None."""

    def __init__(self, roles: str, faults: str, leaves: list[int | None], last: bool):
        rows = len(roles)
        self.base = min(cost for cost in leaves if cost is not None)
        self.end = 4 * (rows + 1)
        self.price = [0] * (self.end + 1)
        self.arcs: list[list[tuple[str, int, int]]] = []
        for row in range(rows + 1):
            for state, leave in enumerate(leaves):
                arcs = []
                if row == rows and leave is not None:
                    arcs.append(("", leave - self.base, self.end))
                if row < rows:
                    arcs.append(("D", DELETE, 4 * row + 4 + state))
                if row < rows or last:
                    arcs.append(("I", INSERT, 4 * row + NEXT[state]))
                if row < rows and faults[row] not in "bd":
                    extra = TRUNCATED * (faults[row] == "t")
                    if (state, roles[row]) in KEPT:
                        arcs.append(("K", extra, 4 * row + 4 + KEPT[state, roles[row]]))
                    arcs.append(("R", REROLE + extra, 4 * row + 4 + NEXT[state]))
                self.arcs.append(arcs)

    def settle(self, node: int) -> int:
        """Run the auction from ``node`` until its price is its distance to the end."""
        path, price = [node], self.price
        while path[-1] != self.end:
            at = path[-1]
            least, head = min((cost + price[head], head) for _, cost, head in self.arcs[at])
            if price[at] < least:
                price[at] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(head)
        return price[node]

    def trace(self, node: int) -> tuple[str, int]:
        """The least letters of a shortest path from ``node``, and the state that it ends in."""
        letters, state = [], node % 4
        distance = self.settle(node)
        while node != self.end:
            state = node % 4
            for letter, cost, head in self.arcs[node]:
                if cost + self.price[head] == distance and cost + self.settle(head) == distance:
                    break
            letters.append(letter)
            node, distance = head, distance - cost
        return "".join(letters), state


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest edits, the least in letter order.

    ``roles`` has the first letter of each row's role; ``faults`` has ``b`` or ``d`` for rows
    that must go, ``t`` for truncated ones and ``-`` for the rest.
    """
    starts = range(0, max(len(roles), 1), STRETCH)
    leaves: list[list[int | None]] = [[0, None, None, 0]]
    for start in reversed(starts):
        lattice = Lattice(roles[start:start + STRETCH], faults[start:start + STRETCH], leaves[-1], start == starts[-1])
        leaves.append([lattice.base + lattice.settle(state) for state in range(4)])
    cost, letters, state = leaves.pop()[0], [], 0
    for start in starts:
        lattice = Lattice(roles[start:start + STRETCH], faults[start:start + STRETCH], leaves.pop(), start == starts[-1])
        part, state = lattice.trace(state)
        letters.append(part)
    return cost, "".join(letters)


def by_conversation(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[str | None, Iterator[dict[str, np.ndarray]]]]:
    """Each conversation of sorted rows with its columns, in as many parts as it has batches."""
    def parts() -> Iterator[tuple[str | None, dict[str, np.ndarray]]]:
        for frame in frames:
            columns = {name: frame[name].to_numpy() for name in frame}
            names = columns["conversation"]
            edges = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
            for start, end in zip(edges, edges[1:]):
                if end > start:
                    yield names[start], {name: column[start:end] for name, column in columns.items()}

    for name, group in groupby(parts(), key=lambda part: part[0]):
        yield name, (part for _, part in group)


def _frames(rows: Iterable[tuple], columns: list[str], size: int = 5000) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    yield pd.DataFrame(held, columns=columns)


def _prepared(turns: DataFrame, conversation: str) -> DataFrame:
    """``conversation, turn, role, text, place``; rows of a conversation are ordered by ``place``."""
    text, role = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", "role"))
    rows = turns.select(F.col(conversation).cast("string").alias("conversation"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"))
    return rows.withColumn("place", F.struct("turn", "role", F.left("text", F.lit(64)).alias("head"),
                                             F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("check")))


def audit_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend its structure.

    Reads ``turn, role, text`` and returns ``conversation, gaps, blank, duplicate, truncated,
    illegal, cost, audit``. Rows go by turn, nulls first, and within a turn by role and text.
    A row has one fault at most: it is blank, or repeats role and text of an earlier row, or
    does not end in ``.``, ``!`` or ``?``. ``gaps`` are turn numbers missing between the first
    and the last, ``illegal`` are neighbours whose roles may not follow each other, ``audit`` has
    a letter for each edit. Null roles and texts count as empty, a null conversation is one of
    its own.
    """
    def initial(role: Column) -> Column:
        return F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("-")

    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    rows = _prepared(turns, conversation).withColumn("end", end).drop("text").repartition("conversation")
    repeat = F.expr("row_number() OVER (PARTITION BY conversation, role, place.hash, place.check ORDER BY turn)")
    marked = rows.withColumn("repeat", repeat).select(
        "conversation", "place", "repeat", F.coalesce("turn", F.lit(0)).alias("turn"),
        F.col("turn").isNotNull().alias("timed"), initial(F.col("role")).alias("role"),
        F.when(F.col("end") == "", "b").when(F.col("repeat") > 1, "d")
        .when(F.col("end").isin(".", "!", "?"), "-").otherwise("t").alias("fault"))
    ordered = marked.sortWithinPartitions("conversation", "place", "repeat").drop("place", "repeat")

    def audited(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lru_cache(1 << 16)(cheapest_edits)

        def rows() -> Iterator[tuple]:
            for name, parts in by_conversation(frames):
                roles, faults, first, last, missing = "", "", None, None, 0
                for part in parts:
                    roles += "".join(part["role"])
                    faults += "".join(part["fault"])
                    numbers = part["turn"][part["timed"]]
                    if len(numbers):
                        steps = np.diff(numbers if last is None else np.append(last, numbers))
                        missing, last = missing + int((steps[steps > 0] - 1).sum()), numbers[-1]
                illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
                cost, letters = (known if len(roles) <= STRETCH else cheapest_edits)(roles, faults)
                yield name, missing, *map(faults.count, "bdt"), illegal, cost, letters

        return _frames(rows(), ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    found = ordered.mapInPandas(audited, "conversation string, gaps long, blank long, duplicate long, truncated long, "
                                         "illegal long, cost long, audit string")
    return found.withColumn("conversation", F.col("conversation").cast(turns.schema[conversation].dataType)
                            ).withColumnRenamed("conversation", conversation)


def repair_conversations(turns: DataFrame, audits: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The turns after the edits of :func:`audit_conversations`: ``conversation, place, role, text``.

    ``place`` numbers the turns from 0. Inserted turns have an empty text. The turns of a
    conversation are in one partition and in order. Its edits travel as a row ahead of its turns.
    """
    rows = _prepared(turns, conversation).select("conversation", "role", "text", "place")
    plans = audits.select(F.col(conversation).cast("string").alias("conversation"), F.lit(None).cast("string").alias("role"),
                          F.col("audit").alias("text"), F.lit(None).cast(rows.schema["place"].dataType).alias("place"))
    ordered = plans.unionByName(rows).repartition("conversation").sortWithinPartitions("conversation", "place").drop("place")

    def repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for name, parts in by_conversation(frames):
                place, before, letters = 0, "", iter("")
                for role, text in (turn for part in parts for turn in zip(part["role"], part["text"])):
                    if role is None:
                        letters = iter(text)
                        continue
                    for letter in letters:
                        follows = "assistant" if before[:1] == "u" else "user"
                        if letter != "D":
                            before = role if letter == "K" else follows
                            yield name, place, before, "" if letter == "I" else text
                            place += 1
                        if letter != "I":
                            break
                for _ in letters:
                    before = "assistant" if before[:1] == "u" else "user"
                    yield name, place, before, ""
                    place += 1

        return _frames(rows(), ["conversation", "place", "role", "text"])

    return ordered.mapInPandas(repaired, "conversation string, place long, role string, text string").withColumn(
        "conversation", F.col("conversation").cast(turns.schema[conversation].dataType)
    ).withColumnRenamed("conversation", conversation)


def repair_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """:func:`audit_conversations` with ``repaired_sha256``, the digest of the repaired conversation.

    It is taken over ``role:text`` of all turns, joined by newlines.
    """
    path = work_dir(turns.sparkSession, "conversation-audits")
    audit_conversations(turns, conversation).write.parquet(path)
    audits = turns.sparkSession.read.parquet(path)
    repaired = repair_conversations(turns, audits, conversation).withColumn(
        "conversation", F.col(conversation).cast("string")).select("conversation", "role", "text")

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for name, parts in by_conversation(frames):
                digest, joint = hashlib.sha256(), ""
                for part in parts:
                    for role, text in zip(part["role"], part["text"]):
                        digest.update(f"{joint}{role}:{text}".encode("utf-8", "replace"))
                        joint = "\n"
                yield name, digest.hexdigest()

        return _frames(rows(), ["_conversation", "repaired_sha256"])

    found = repaired.mapInPandas(digests, "_conversation string, repaired_sha256 string")
    same = F.col(conversation).cast("string").eqNullSafe(F.col("_conversation"))
    return audits.join(found, same, "left").drop("_conversation").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
