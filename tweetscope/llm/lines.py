"""Dropping lines that many documents share: menus, notices, signatures.

Texts are split into lines, lines into a normalised key and its hash. Counting the
distinct documents of each hash finds the shared lines; the places of those lines go
back to their documents, where the rest of the text is put together again. Only
hashes and places are exchanged, texts move once.
"""

from pyspark.sql import Column, DataFrame, functions as F

from ..operators.relational import with_column_once

BLANKS = " \t\n\v\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), CAPITALS, CAPITALS.lower())


def shared_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``id, version, at``: the places (from 0) of lines to drop from ``id, version, text``.

    Two 64-bit hashes stand for a key, so that trillions of lines keep apart. A line is
    counted once for each document before the counts meet, so a line that most documents
    have reaches the last count as one row from each task.
    """
    lines = docs.where("id IS NOT NULL").select("id", "version", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    keyed = with_column_once(lines, "key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    hashed = keyed.select("id", "version", "at", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))
    shared = (hashed.select("hash", "check", "id").distinct().groupBy("hash", "check")
              .agg(F.count(F.lit(1)).alias("holders"), F.max("id").alias("last"))
              .where(F.col("holders") >= min_docs).select("hash", "check", "last"))
    return hashed.join(shared, ["hash", "check"]).where("id < last").select("id", "version", "at")


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40,
                      min_docs: int = 5) -> DataFrame:
    """Keep a line that at least ``min_docs`` documents have only in the one with the largest key.

    Lines end at ``\\n`` and are compared by :func:`line_key`; keys under ``min_chars``
    characters are left alone. Returns ``key, n_lines, n_dropped, kept_text`` for every row;
    ``n_lines`` counts the lines before dropping. A null or empty text is one empty line. Rows
    without a key lose nothing and are not counted. Repeated rows count once and are alike; if
    a key stands for several texts, they are one document to the count.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    drops = (shared_lines(rows, min_chars, min_docs).groupBy("id", "version")
             .agg(F.array_sort(F.collect_set("at")).alias("drops")))
    found = rows.join(drops, ["id", "version"], "left").withColumn(
        "drops", F.coalesce("drops", F.array().cast("array<int>")))
    found = with_column_once(found, "lines", F.split("text", "\n", -1))

    def stretch(place: Column) -> Column:
        """The lines between one dropped line and the next."""
        start = F.when(place > 0, F.get("drops", place - 1) + 1).otherwise(0)
        end = F.coalesce(F.get("drops", place), F.size("lines"))
        return F.slice("lines", start + 1, end - start)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("drops")), stretch))
    return found.select(
        F.col("id").alias(key), F.size("lines").cast("long").alias("n_lines"),
        F.size("drops").cast("long").alias("n_dropped"),
        F.when(F.size("drops") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"))
