"""Streams that remember: deletions matched with their tweets, and bursts of posting.

Both read the landing feed (:mod:`tweetscope.streaming.feed`) and give up what they hold once
the watermark on arrival times shows that nothing more can come of it.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.time import parse_tweet_time, utc_epoch_micros, utc_instant, utc_wall_clock
from ..operators.relational import with_column_once
from ..operators.shipping import ship_by_value
from ..plans.feed import first_matches
from ..sources import feed as parser
from .feed import read_batches, run_available

ship_by_value(__name__)

#: How far lines may arrive out of order.
DISORDER = "1 hour"

# Lifetimes of deleted tweets ---------------------------------------------------

MATCH_SCHEMA = ("notice_line_id bigint, notice_ms bigint, tweet_id bigint, tweet_line_id bigint, "
                "created_at string")


def start_tweet_lifetimes(lines: DataFrame, out_path: str, checkpoint: str, horizon_hours: int = 120):
    """Match delete notices with tweet lines that arrive at most ``horizon_hours`` before or after.

    An inner join of two streams: each side waits in state until the watermark is past its horizon.
    Every match is appended once; :func:`tweet_lifetimes` reads them.
    """
    tweets = parser.loaded_tweets(parser.classify(lines)).select(
        F.col("id").alias("tweet_id"), F.col("line_id").alias("tweet_line_id"), "created_at",
        utc_instant("received_at").alias("tweet_received")).withWatermark("tweet_received", DISORDER)
    deletes = parser.notices(parser.parse_lines(lines)).where("kind = 'delete' AND status_id IS NOT NULL").select(
        F.col("line_id").alias("notice_line_id"), "status_id", "notice_ms",
        utc_instant("received_at").alias("notice_received")).withWatermark("notice_received", DISORDER)
    horizon = f"INTERVAL {int(horizon_hours)} HOURS"
    matches = deletes.join(tweets, F.expr(
        f"status_id = tweet_id AND tweet_received >= notice_received - {horizon} AND tweet_received <= notice_received + {horizon}"))
    rows = matches.select("notice_line_id", "notice_ms", "tweet_id", "tweet_line_id", "created_at")
    return run_available(rows.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint)


def tweet_lifetimes(spark: SparkSession, out_path: str) -> DataFrame:
    """How long each deleted tweet lived, from the matches found so far; see :func:`first_matches`."""
    return first_matches(spark.read.schema(MATCH_SCHEMA).parquet(out_path))


# Bursts of posting -------------------------------------------------------------

BURST_SCHEMA = "account_group bigint, user_id bigint, first_us bigint, last_us bigint, tweet_count bigint, settled boolean"
HELD = ["user_id", "tweet_id", "line_id", "at"]


def start_posting_bursts(lines: DataFrame, out_dir: str, checkpoint: str, gap_minutes: int = 30,
                         min_tweets: int = 3, lateness_hours: int = 72, account_groups: int = 1024):
    """Follow when accounts post at least ``min_tweets`` tweets, each at most ``gap_minutes`` after the last.

    Lines that arrive more than ``lateness_hours`` after their tweet was written are left out, so a
    burst is settled when the watermark is that and the gap past its end. Accounts are followed in
    ``account_groups`` groups by a hash of their id, because a call and a state for each account would cost
    far more than its few tweets. The state of a group holds its accounts' tweets of bursts that are not
    settled; a timer wakes it when the first of them can be. Each micro-batch writes newly settled bursts
    and the open ones of groups it touched. A feed with very many open tweets can use more groups;
    a checkpoint must be continued with the number it was begun with.
    """
    hour = 3_600_000_000
    gap, lateness = gap_minutes * 60_000_000, lateness_hours * hour
    tweets = parser.loaded_tweets(parser.classify(lines)).where(F.col("user.id").isNotNull() & F.col("id").isNotNull())
    timed = with_column_once(tweets.select(F.col("user.id").alias("user_id"), F.col("id").alias("tweet_id"), "line_id",
                                           "received_at", "created_at"), "created_ts", parse_tweet_time("created_at"))
    rows = timed.where(F.col("created_ts").isNotNull()).select(
        F.pmod(F.xxhash64("user_id"), F.lit(int(account_groups))).alias("account_group"),
        "user_id", "tweet_id", "line_id", utc_epoch_micros("created_ts").alias("at"), utc_instant("received_at").alias("received"))
    rows = rows.where(F.unix_micros("received") - F.col("at") <= lateness).withWatermark("received", DISORDER)

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame(dict(zip(HELD, state.get if state.exists else [[]] * len(HELD))), dtype="i8")
        held = pd.concat([held, *(frame[HELD] for frame in frames)])
        held = held.sort_values("line_id").drop_duplicates(["user_id", "tweet_id"]).sort_values(["user_id", "at"])
        users, times = held["user_id"].to_numpy("i8"), held["at"].to_numpy("i8")
        starts = np.flatnonzero(np.concatenate([[True], (users[1:] != users[:-1]) | (np.diff(times) > gap)]))
        sizes = np.diff(starts, append=len(times))
        ends = times[starts + sizes - 1]
        final = ends + gap + lateness < state.getCurrentWatermarkMs() * 1000
        found = pd.DataFrame({"user_id": users[starts], "first_us": times[starts], "last_us": ends, "tweet_count": sizes,
                              "settled": final})[sizes >= min_tweets]
        left = held[np.repeat(~final, sizes)]
        if len(left):
            state.update(tuple(left[name].tolist() for name in HELD))
            # The first open burst can be settled just after this moment.
            state.setTimeoutTimestamp(int((ends[~final].min() + gap + lateness) // 1000 + 1))
        else:
            state.remove()
        # A row without a burst tells readers that what was open before is not any more.
        mark = pd.DataFrame({"user_id": [0], "first_us": [0], "last_us": [0], "tweet_count": [0], "settled": [False]})
        yield pd.concat([mark, found]).assign(account_group=key[0])[
            ["account_group", "user_id", "first_us", "last_us", "tweet_count", "settled"]]

    bursts = rows.groupBy("account_group").applyInPandasWithState(
        follow, BURST_SCHEMA, "user_ids array<bigint>, tweet_ids array<bigint>, line_ids array<bigint>, times array<bigint>",
        "update", GroupStateTimeout.EventTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return run_available(bursts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def posting_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Settled bursts and those still open: ``user_id, burst_start, burst_end, tweet_count``."""
    rows = read_batches(spark, out_dir, BURST_SCHEMA)
    newest = rows.groupBy("account_group").agg(F.max("batch_id").alias("newest"))
    current = rows.where("tweet_count > 0").join(newest, "account_group").where("settled OR batch_id = newest")
    return current.select("user_id", *[utc_wall_clock(F.timestamp_micros(source)).alias(name) for source, name in
                                       (("first_us", "burst_start"), ("last_us", "burst_end"))], "tweet_count")
