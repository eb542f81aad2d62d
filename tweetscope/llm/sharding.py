"""Assigning documents to shards by jump consistent hashing.

A key's shard depends on the key and the number of shards alone; no ring or
table is kept. When a shard is added, the keys that move are those that move
into it, on average one in the new number of shards.
"""

from pyspark.sql import Column, DataFrame, functions as F

#: Groups in which rows are numbered; with 40 shards, a trillion rows give 6 million each.
NUMBERING_GROUPS = 4096
#: Jumps made for every key; even with thousands of shards hardly a key in a million needs more.
FIRST_JUMPS = 24


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``.

    The key seeds a sequence of random numbers that says at which shard counts it
    would have jumped to the newest shard; the last such jump below ``shards`` is
    its place. There are about ln(shards) jumps and never more than ``shards``.
    A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1
        target = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / draw)).cast("long")
        return F.when(state["next"] < shards, F.struct(
            state["next"].alias("shard"), F.greatest(target, state["next"] + 1).alias("next"))
        ).otherwise(state)

    def place(state: Column) -> Column:
        return state["shard"].cast("int")

    def rest(state: Column) -> Column:
        """Go on for the few keys that have not jumped past the last shard yet."""
        return F.when(state["next"] >= shards, place(state)).otherwise(
            F.aggregate(F.sequence(F.lit(FIRST_JUMPS + 1), F.lit(shards)), state, jump, place))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, FIRST_JUMPS))), start, jump,
                       rest if shards > FIRST_JUMPS else place)


def assign_shards(docs: DataFrame, key: str, shards: int, out: str = "shard",
                  grown: str | None = None) -> DataFrame:
    """Add ``out``, the shard of each row by its ``key``; no shuffle.

    With ``grown``, add under that name the shard there would be with one more
    shard. Repeated keys share a shard. Columns with these names are replaced.
    """
    docs = docs.withColumn(out, jump_shard(F.col(key), shards))
    return docs.withColumn(grown, jump_shard(F.col(key), shards + 1)) if grown else docs


def number_in_shards(rows: DataFrame, key: str, shard: str = "shard", out: str = "slot") -> DataFrame:
    """Add ``out``, numbering the rows of each shard from 0 without gaps.

    Rows are numbered within hashed groups of a shard, then shifted by the rows in
    the groups before, so no task holds a shard. Keep ``rows`` narrow: they are
    shuffled. Rows that agree in all columns are numbered in any order.
    """
    others = [c for c in rows.columns if c != shard]
    salted = rows.withColumn("_group", F.pmod(F.xxhash64(F.lit(7), *others), F.lit(NUMBERING_GROUPS)))
    sizes = salted.groupBy(shard, "_group").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select(
        F.col(shard).alias("_shard"), F.col("_group").alias("_of"),
        F.expr(f"sum(_rows) OVER (PARTITION BY {shard} ORDER BY _group) - _rows").alias("_before"))
    numbered = salted.withColumn(
        "_row", F.expr(f"row_number() OVER (PARTITION BY {shard}, _group ORDER BY {key}) - 1"))
    return (numbered.join(before, (F.col(shard) == F.col("_shard")) & (F.col("_group") == F.col("_of")))
            .withColumn(out, F.col("_row") + F.col("_before"))
            .drop("_group", "_row", "_shard", "_of", "_before"))


def write_shards(docs: DataFrame, path: str, key: str, shards: int) -> None:
    """Write whole rows into one folder per shard, ``path/shard=N``."""
    assign_shards(docs, key, shards).write.partitionBy("shard").parquet(path)


def shard_plan(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each document goes, with its size and checksum for the shard's index.

    Returns ``key, size, text_crc32, law, shard, slot, grown_shard``: size is the
    text's UTF-8 bytes plus 16, a null text counts as empty, ``law`` names what
    decides the shard (the key), ``slot`` numbers the rows of a shard from 0, and
    ``grown_shard`` is the place with one more shard.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key), (F.octet_length(body) + 16).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = assign_shards(rows, key, shards, grown="grown_shard")
    return number_in_shards(placed, key).select(
        key, "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
