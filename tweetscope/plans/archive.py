"""Maintaining the tweet archive: merging the feed, applying deletions, day folders."""

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.time import utc_day
from ..sources.schema import TWEET_SCHEMA
from ..sources.sinks import write_partitions, write_table

ARCHIVE_COLUMNS = ["tweet_id", "created_at", "user_id", "text", "lang", "country",
                   "retweet_count", "favorite_count", "origin"]


def _preference() -> list[Column]:
    """The fields by which the least row of an id is taken, present values before missing ones."""
    fields = [F.col("created_at"), F.col("user.id").alias("user_id"), F.col("text"),
              F.col("lang"), F.col("place.country_code").alias("country")]
    return [c for i, field in enumerate(fields) for c in (field.isNull().alias(f"_missing{i}"), field)]


def archive_table(tweets: DataFrame) -> DataFrame:
    """The keyed archive: one row per tweet id with its greatest counts.

    Descriptive fields come from one of the id's rows; rows of an id normally
    agree, and when they do not, the row that is least in (created_at,
    user_id, text, lang, country) order with present values before missing
    ones is taken, so the choice is deterministic and prefers complete rows.
    ``origin`` is ``archive``.
    """
    return tweets.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("tweet_id")).agg(
        F.min(F.struct(*_preference())).alias("_a"),
        F.max("retweet_count").alias("retweet_count"),
        F.max("favorite_count").alias("favorite_count"),
    ).select("tweet_id", "_a.created_at", "_a.user_id", "_a.text", "_a.lang", "_a.country",
             "retweet_count", "favorite_count", F.lit("archive").alias("origin"))


def merge_feed(archive: DataFrame, feed_tweets: DataFrame) -> DataFrame:
    """Upsert loaded feed tweets into a keyed archive table.

    Counts become the greatest seen in either input (counts only grow);
    descriptive fields and ``origin`` stay as archived, and new ids take them
    from their feed line with the greatest ``line_id`` with origin ``feed``.
    Both sides are aggregated by tweet id and joined on it, so the join reuses
    the aggregation's hash partitioning. Merging the same feed again changes
    nothing.
    """
    feed = feed_tweets.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("tweet_id")).agg(
        F.max_by(F.struct(F.col("created_at"), F.col("user.id").alias("user_id"), F.col("text"),
                          F.col("lang"), F.col("place.country_code").alias("country")),
                 F.col("line_id")).alias("_f"),
        F.max("retweet_count").alias("f_retweet_count"),
        F.max("favorite_count").alias("f_favorite_count"))
    a = archive.alias("a")
    merged = a.join(feed, "tweet_id", "full_outer")
    known = F.col("origin").isNotNull()

    def pick(c):
        return F.when(known, F.col(f"a.{c}")).otherwise(F.col(f"_f.{c}")).alias(c)

    return merged.select(
        "tweet_id", *[pick(c) for c in ["created_at", "user_id", "text", "lang", "country"]],
        F.greatest("a.retweet_count", "f_retweet_count").alias("retweet_count"),
        F.greatest("a.favorite_count", "f_favorite_count").alias("favorite_count"),
        F.coalesce(F.col("origin"), F.lit("feed")).alias("origin"))


def merge_records(tweets: DataFrame, feed_tweets: DataFrame) -> DataFrame:
    """One whole tweet record per id of the archive and the loaded feed.

    Records are chosen as in :func:`archive_table` and :func:`merge_feed`: an archive
    record before those of the feed, and of the feed the one with the greatest
    ``line_id``. Counts are the greatest seen. One aggregation by id.
    """
    counts = ["retweet_count", "favorite_count"]
    record = F.struct(*[name for name in TWEET_SCHEMA.fieldNames() if name not in ("id", *counts)])

    def candidates(rows: DataFrame, origin: int, age: Column) -> DataFrame:
        return rows.where(F.col("id").isNotNull()).select("id", *counts, F.struct(
            F.lit(origin).alias("_origin"), age.cast("bigint").alias("_age"), *_preference(),
            record.alias("record")).alias("_least"))

    both = candidates(tweets, 0, F.lit(0)).unionByName(candidates(feed_tweets, 1, -F.col("line_id")))
    merged = both.groupBy("id").agg(F.min("_least").alias("_least"), *[F.max(c).alias(c) for c in counts])
    return merged.select("id", *counts, "_least.record.*").select(*TWEET_SCHEMA.fieldNames())


def delete_notice_ids(notices: DataFrame) -> DataFrame:
    """(status id, notice line id) of every delete notice naming a status."""
    return (notices.where((F.col("kind") == "delete") & F.col("status_id").isNotNull())
            .select(F.col("status_id").alias("tweet_id"), "line_id"))


def apply_deletions(tweets: DataFrame, deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the archive into kept rows and the removed ids with their notice lines.

    Returns ``(kept, removed)``: ``kept`` are the whole archive rows (repeats
    kept) whose id no delete names; ``removed`` pairs each deleted id present in
    the archive with the notice's ``line_id``. The archive is narrowed to the
    deleted ids before they are made distinct.
    """
    kept = tweets.join(deletes.select(F.col("tweet_id").alias("id")), "id", "left_anti").select(*tweets.columns)
    present = (tweets.select(F.col("id").alias("tweet_id"))
               .join(deletes.select("tweet_id"), "tweet_id", "left_semi").distinct())
    removed = deletes.join(present, "tweet_id", "left_semi").distinct()
    return kept, removed


def archive_by_day(tweets: DataFrame, path: str) -> DataFrame:
    """Write every row unchanged into the folder of its UTC creation day.

    Only the days present in ``tweets`` are replaced; other day folders under
    ``path`` stay. Rows whose time does not read go to the null day. Returns
    the row count of each day folder written, read back from the folders.
    """
    staged = tweets.withColumn("day", utc_day("created_at"))
    write_partitions(staged, path, "day", spread_by="id")
    written = staged.select("day").distinct()
    stored = tweets.sparkSession.read.schema(staged.schema).parquet(path)
    return (stored.join(written, stored["day"].eqNullSafe(written["day"]), "left_semi")
            .groupBy("day").agg(F.count(F.lit(1)).alias("row_count")))


def write_archive(df: DataFrame, path: str) -> None:
    """Write a keyed archive table, replacing the previous version."""
    write_table(df.select(*ARCHIVE_COLUMNS), path)
