"""Shards of keys against the plain jump loop."""

import time

from pyspark.sql import functions as F

from tweetscope.llm import sharding


def test_shards_equal_the_plain_loop(spark):
    keys, steps = spark.range(300).withColumn("key", F.col("id").cast("string")), 64
    draws = keys.select("key", F.array(*[F.shiftrightunsigned(F.xxhash64("key", F.lit(step)), 33) + 1
                                         for step in range(1, steps + 1)]).alias("draws"))
    draws = {row["key"]: row["draws"] for row in draws.collect()}

    def plain(key, shards):
        shard, after, step = 0, 0, 0
        while after < shards:
            shard = after
            after = max(int((after + 1) * (float(1 << 31) / draws[key][step])), after + 1)
            step += 1
        return shard

    for shards in (1, 2, 40, 5000):
        for first in (3, 24):
            sharding.FIRST_JUMPS, usual = first, sharding.FIRST_JUMPS
            try:
                got = keys.select("key", sharding.jump_shard(F.col("key"), shards).alias("shard")).collect()
            finally:
                sharding.FIRST_JUMPS = usual
            assert all(row["shard"] == plain(row["key"], shards) for row in got), (shards, first)


def test_thousands_of_shards_cost_little_more(spark):
    rows = spark.range(400_000)

    def took(shards):
        start = time.perf_counter()
        rows.agg(F.sum(sharding.jump_shard(F.col("id"), shards))).collect()
        return time.perf_counter() - start

    took(40)
    assert min(took(4000) for _ in range(3)) < 5 * min(took(40) for _ in range(3)) + 0.5
