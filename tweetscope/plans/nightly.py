"""The nightly job over the archive and the landed feed."""

from pyspark.sql import DataFrame, functions as F

from ..sources.sinks import write_table
from .activity import daily_country_counts
from .archive import delete_notice_ids, merge_records
from .feed import feed_ingest
from .topic import topic_rows


def nightly_refresh(tweets: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge the feed into the archive, drop deleted tweets and count the topic per day and country.

    Writes under ``out_dir``, which must not hold ``tweets`` itself, each replacing
    the last run's table:

    * ``feed/tweets``, ``feed/quarantine``, ``feed/notices``: the parsed feed
    * ``removed``: every id that a delete notice names, with its first notice line
    * ``archive``: one whole record per id, without the removed ids
    * ``daily_counts``: the result, counted from that archive

    A run over the refreshed archive with the same feed gives the same tables.
    """
    spark = tweets.sparkSession
    feed_ingest(lines, f"{out_dir}/feed")
    named = delete_notice_ids(spark.read.parquet(f"{out_dir}/feed/notices"))
    write_table(named.groupBy("tweet_id").agg(F.min("line_id").alias("line_id")), f"{out_dir}/removed")
    removed = spark.read.parquet(f"{out_dir}/removed").select(F.col("tweet_id").alias("id"))
    merged = merge_records(tweets.join(removed, "id", "left_anti"),
                           spark.read.parquet(f"{out_dir}/feed/tweets").join(removed, "id", "left_anti"))
    write_table(merged, f"{out_dir}/archive")
    write_table(daily_country_counts(topic_rows(spark.read.parquet(f"{out_dir}/archive"))), f"{out_dir}/daily_counts")
    return spark.read.parquet(f"{out_dir}/daily_counts")
