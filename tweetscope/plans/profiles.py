"""Account state over time, from periodic profile snapshots."""

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.time import parse_tweet_time, utc_epoch_micros
from ..operators.history import asof_lookup, change_versions, extend_versions

# Attributes whose change starts a new version of an account.
TRACKED = ["screen_name", "name", "location", "verified"]


def distinct_snapshots(profiles: DataFrame, *cols: str) -> DataFrame:
    """The given columns of each snapshot once (a snapshot stored twice is one).

    A snapshot is identified by ``user_id`` and ``fetched_at``; projecting
    before deduplicating keeps the scan to the columns a job needs.
    """
    keep = ["user_id", "fetched_at", *[c for c in cols if c not in ("user_id", "fetched_at")]]
    return profiles.select(*keep).dropDuplicates(["user_id", "fetched_at"])


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Each account's most recent snapshot, as stored (also all-null gone accounts)."""
    w = Window.partitionBy("user_id").orderBy(F.desc("fetched_at"))
    return (profiles.where(F.col("user_id").isNotNull())
            .withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n"))


def profile_history(profiles: DataFrame) -> DataFrame:
    """One row per version of an account: a change of handle, name, location or flag."""
    return change_versions(distinct_snapshots(profiles, *TRACKED), "user_id", "fetched_at", TRACKED)


def extend_profile_history(history: DataFrame, profiles: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """Fold a new batch of snapshots into the history table built from ``profiles``."""
    return extend_versions(history, distinct_snapshots(profiles, *TRACKED), distinct_snapshots(new_profiles, *TRACKED),
                           "user_id", "fetched_at", TRACKED)


def tweet_profile_asof(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every tweet with its author's snapshot current when the tweet was written."""
    facts = tweets.select(F.col("id").alias("tweet_id"), F.col("user.id").alias("user_id"),
                          parse_tweet_time("created_at").alias("created_ts"))
    matched = asof_lookup(facts, F.col("user_id"), F.col("created_ts"),
                          distinct_snapshots(profiles, "followers_count", "verified")
                          .where(F.col("fetched_at").isNotNull()),
                          "user_id", "fetched_at", ["followers_count", "verified"])
    return matched.select("tweet_id", "user_id", "created_ts",
                          F.col("_snap.t").alias("fetched_at"),
                          F.col("_snap.followers_count").alias("followers_count"),
                          F.col("_snap.verified").alias("verified"))


def follower_growth(profiles: DataFrame) -> DataFrame:
    """Follower gain between each account's first and last snapshot, and per day."""
    snaps = distinct_snapshots(profiles.where(F.col("followers_count").isNotNull()),
                               "followers_count")
    span = snaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"),
        F.min_by("followers_count", "fetched_at").alias("first_followers"),
        F.max_by("followers_count", "fetched_at").alias("last_followers"))
    seconds = (utc_epoch_micros(F.col("last_at")) - utc_epoch_micros(F.col("first_at"))) / F.lit(1e6)
    return (span.where(F.col("_n") >= 2)
            .select("user_id", "first_at", "last_at", "first_followers", "last_followers",
                    (F.col("last_followers") - F.col("first_followers")).alias("gain"),
                    ((F.col("last_followers") - F.col("first_followers"))
                     / (seconds / F.lit(86400.0))).alias("gain_per_day")))
