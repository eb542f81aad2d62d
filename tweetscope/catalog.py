"""Every job as a function of ``(spark, data_dir)``.

``data_dir`` holds the archive tables as ``<name>.parquet``. Jobs that write
tables put them in a fresh folder under the session's checkpoint folder (see
:mod:`tweetscope.session`) and return what they wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import TOPIC_KEYWORDS
from . import functions as cols
from .operators import relational
from .plans import (activity, archive, audience, batch, density, feed, graphs, learning, locations, nightly, profiles,
                    reports, sketches, topic as topic_plans, trends, upkeep, words)
from .session import work_dir
from .sources import feed as feed_parser, sinks, tables
from .sources.sinks import write_table
from .sources.tables import load_table
from .streaming import feed as streams, matching


def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tweets")


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_plans.topic_rows(_tweets(spark, data_dir))


# Projections ---------------------------------------------------------------

def topic_view(spark, data_dir):
    return topic_plans.topic_view(_tweets(spark, data_dir))


def tweet_times(spark, data_dir):
    return topic_plans.tweet_times(_tweets(spark, data_dir))


def hashtag_uses(spark, data_dir):
    return topic_plans.hashtag_uses(_tweets(spark, data_dir))


# Reports -------------------------------------------------------------------

def tweets_by_country(spark, data_dir):
    return reports.tweets_by_country(_topic(spark, data_dir))


def tweets_by_location(spark, data_dir):
    return reports.tweets_by_location(_topic(spark, data_dir))


def tweets_by_language(spark, data_dir):
    return reports.tweets_by_language(_tweets(spark, data_dir))


def tweets_by_minute(spark, data_dir):
    return reports.tweets_by_minute(_topic(spark, data_dir))


def verified_split(spark, data_dir):
    return reports.verified_split(_topic(spark, data_dir))


def verified_accounts_split(spark, data_dir):
    return reports.verified_split(_topic(spark, data_dir), unit="accounts")


def top_retweets(spark, data_dir):
    return reports.top_retweets(_tweets(spark, data_dir))


def top_authors(spark, data_dir):
    return reports.top_authors(_topic(spark, data_dir))


def top_hashtags(spark, data_dir):
    return reports.top_hashtags(_tweets(spark, data_dir))


def signup_years(spark, data_dir):
    return reports.signup_years(_tweets(spark, data_dir))


def signup_years_accounts(spark, data_dir):
    return reports.signup_years(_tweets(spark, data_dir), unit="accounts")


def top_by_friends(spark, data_dir):
    return reports.top_by_friends(_tweets(spark, data_dir))


def top_by_friends_by_time(spark, data_dir):
    return reports.top_by_friends(_tweets(spark, data_dir), latest_by="time")


def author_retweet_counts(spark, data_dir):
    return reports.author_retweet_counts(_topic(spark, data_dir))


def author_retweet_levels(spark, data_dir):
    return reports.author_retweet_levels(_topic(spark, data_dir))


def top_clients(spark, data_dir):
    return reports.top_clients(_tweets(spark, data_dir))


def geo_points(spark, data_dir):
    return reports.geo_points(_topic(spark, data_dir))


def geo_density(spark, data_dir):
    return reports.geo_density(_topic(spark, data_dir))


def geo_mercator(spark, data_dir):
    return reports.geo_mercator(_topic(spark, data_dir))


# Activity summaries --------------------------------------------------------

def client_usage(spark, data_dir):
    return activity.client_usage(_tweets(spark, data_dir))


def country_language_pairs(spark, data_dir):
    return activity.country_language_pairs(_tweets(spark, data_dir))


def daily_country_counts(spark, data_dir):
    return activity.daily_country_counts(_topic(spark, data_dir))


def dedup_tweets(spark, data_dir):
    return activity.dedup_tweets(_tweets(spark, data_dir))


def full_hashtag_counts(spark, data_dir):
    return activity.full_hashtag_counts(_tweets(spark, data_dir))


def hashtag_by_country(spark, data_dir):
    return activity.hashtag_by_country(_tweets(spark, data_dir))


def hourly_hashtag_trends(spark, data_dir):
    return activity.hourly_hashtag_trends(_tweets(spark, data_dir))


def keyword_variant_counts(spark, data_dir):
    return activity.keyword_variant_counts(_tweets(spark, data_dir))


def latest_tweet_per_user(spark, data_dir):
    return activity.latest_tweet_per_user(_tweets(spark, data_dir))


def locations_per_country(spark, data_dir):
    return activity.locations_per_country(_topic(spark, data_dir))


def retweet_originals(spark, data_dir):
    return activity.retweet_originals(_tweets(spark, data_dir))


def top_originals(spark, data_dir):
    return activity.top_originals(_tweets(spark, data_dir))


def top_mentions(spark, data_dir):
    return activity.top_mentions(_tweets(spark, data_dir))


def topic_share_by_country(spark, data_dir):
    return activity.topic_share_by_country(_tweets(spark, data_dir))


def retweet_share_by_language(spark, data_dir):
    return activity.retweet_share_by_language(_tweets(spark, data_dir))


def signup_cohort_activity(spark, data_dir):
    return activity.signup_cohort_activity(_tweets(spark, data_dir))


def user_activity_summary(spark, data_dir):
    return activity.user_activity_summary(_tweets(spark, data_dir))


def topic_daily_share(spark, data_dir):
    return activity.topic_daily_share(_tweets(spark, data_dir))


def normalized_locations(spark, data_dir):
    return activity.normalized_locations(_topic(spark, data_dir))


def weekday_hour_counts(spark, data_dir):
    return activity.weekday_hour_counts(_topic(spark, data_dir))


def top_places(spark, data_dir):
    return activity.top_places(_topic(spark, data_dir), load_table(spark, data_dir, "places"))


def geo_place_mismatch(spark, data_dir):
    return activity.geo_place_mismatch(_tweets(spark, data_dir), load_table(spark, data_dir, "places"))


def locate_tweets(spark, data_dir):
    return locations.locate_tweets(_tweets(spark, data_dir), load_table(spark, data_dir, "places"))


def distinctive_words(spark, data_dir):
    return words.distinctive_words(_topic(spark, data_dir))


def hashtag_rules(spark, data_dir):
    return words.hashtag_rules(_tweets(spark, data_dir))


# Account histories ---------------------------------------------------------

def latest_profiles(spark, data_dir):
    path = work_dir(spark, "latest_profiles") + "/accounts"
    write_table(profiles.latest_profiles(load_table(spark, data_dir, "profiles")), path)
    return spark.read.parquet(path)


def profile_history(spark, data_dir):
    path = work_dir(spark, "profile_history") + "/history"
    write_table(profiles.profile_history(load_table(spark, data_dir, "profiles")), path)
    return spark.read.parquet(path)


def tweet_profile_asof(spark, data_dir):
    return profiles.tweet_profile_asof(_tweets(spark, data_dir), load_table(spark, data_dir, "profiles"))


def follower_growth(spark, data_dir):
    return profiles.follower_growth(load_table(spark, data_dir, "profiles"))


# Landing feed and archive maintenance --------------------------------------

def _lines(spark, data_dir):
    return load_table(spark, data_dir, "feed_lines")


def feed_ingest(spark, data_dir):
    return feed.feed_ingest(_lines(spark, data_dir), work_dir(spark, "feed_ingest"))


def feed_quarantine(spark, data_dir):
    path = work_dir(spark, "feed_quarantine") + "/quarantine"
    write_table(feed.feed_quarantine(_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def feed_notices(spark, data_dir):
    return feed.feed_notices(_lines(spark, data_dir))


def feed_file_audit(spark, data_dir):
    return feed.feed_file_audit(_lines(spark, data_dir))


def feed_late_arrivals(spark, data_dir):
    return feed.feed_late_arrivals(_lines(spark, data_dir))


def archive_upsert(spark, data_dir):
    out = work_dir(spark, "archive_upsert")
    loaded = feed_parser.loaded_tweets(feed_parser.classify(_lines(spark, data_dir)))
    archive.write_archive(archive.archive_table(_tweets(spark, data_dir)), out + "/archive-v1")
    merged = archive.merge_feed(spark.read.parquet(out + "/archive-v1"), loaded)
    archive.write_archive(merged, out + "/archive-v2")
    return spark.read.parquet(out + "/archive-v2")


def apply_deletions(spark, data_dir):
    out = work_dir(spark, "apply_deletions")
    deletes = archive.delete_notice_ids(feed.feed_notices(_lines(spark, data_dir)))
    kept, removed = archive.apply_deletions(_tweets(spark, data_dir), deletes)
    write_table(removed, out + "/removed")
    write_table(kept, out + "/archive")
    return spark.read.parquet(out + "/archive").select(
        F.col("id").alias("tweet_id"), F.col("user.id").alias("user_id"), "created_at")


def archive_by_day(spark, data_dir):
    return archive.archive_by_day(_tweets(spark, data_dir), work_dir(spark, "archive_by_day") + "/days")


def erase_gone_accounts(spark, data_dir):
    return upkeep.erase_gone_accounts(_tweets(spark, data_dir), load_table(spark, data_dir, "profiles"),
                                      work_dir(spark, "erase_gone_accounts"))


def repair_archive(spark, data_dir):
    return upkeep.repair_archive(_tweets(spark, data_dir), load_table(spark, data_dir, "places"),
                                 work_dir(spark, "repair_archive"))


def nightly_refresh(spark, data_dir):
    return nightly.nightly_refresh(_tweets(spark, data_dir), _lines(spark, data_dir), work_dir(spark, "nightly_refresh"))


# Approximate summaries -----------------------------------------------------

def approx_distinct_users_by_country(spark, data_dir):
    return sketches.approx_distinct_users_by_country(_topic(spark, data_dir))


def approx_hashtag_heavy_hitters(spark, data_dir):
    return sketches.approx_hashtag_heavy_hitters(_tweets(spark, data_dir))


def approx_friends_quantiles(spark, data_dir):
    return sketches.approx_friends_quantiles(_tweets(spark, data_dir))


def approx_distinct_hashtags_by_day(spark, data_dir):
    return sketches.approx_distinct_hashtags_by_day(_tweets(spark, data_dir))


# Graphs --------------------------------------------------------------------

def retweet_rank(spark, data_dir):
    return graphs.retweet_rank(_tweets(spark, data_dir))


def hashtag_cooccurrence_components(spark, data_dir):
    return graphs.hashtag_cooccurrence_components(_tweets(spark, data_dir))


def mention_components(spark, data_dir):
    return graphs.mention_components(_tweets(spark, data_dir))


def mention_cores(spark, data_dir):
    return graphs.mention_cores(_tweets(spark, data_dir))


def mention_triangles(spark, data_dir):
    return graphs.mention_triangles(_tweets(spark, data_dir))


def locate_accounts(spark, data_dir):
    return graphs.locate_accounts(_tweets(spark, data_dir))


def reply_depth(spark, data_dir):
    return graphs.reply_depth(_tweets(spark, data_dir))


# Trends, audience and dense areas -------------------------------------------

def topic_counts_by_level(spark, data_dir):
    return trends.topic_counts_by_level(_topic(spark, data_dir))


def topic_change_points(spark, data_dir):
    return trends.topic_change_points(_topic(spark, data_dir))


def hashtag_sequences(spark, data_dir):
    return trends.hashtag_sequences(_tweets(spark, data_dir))


def audience_sketches(spark, data_dir):
    path = work_dir(spark, "audience_sketches")
    audience.store_audience(_topic(spark, data_dir), path)
    return audience.weekly_audience(audience.stored_audience(spark, path))


def dense_topic_areas(spark, data_dir):
    return density.dense_topic_areas(_topic(spark, data_dir))


# Learning ------------------------------------------------------------------

def lang_identifier(spark, data_dir):
    model_path = work_dir(spark, "lang_identifier") + "/model"
    return learning.lang_identifier(_tweets(spark, data_dir), model_path)


def geo_hotspot_clusters(spark, data_dir):
    return learning.geo_hotspot_clusters(_topic(spark, data_dir))


# Streaming over the feed -----------------------------------------------------

def _feed_stream(spark, data_dir):
    # As a glob, the table is read whether it is one file or a folder of part files.
    return streams.feed_stream(spark, data_dir.rstrip("/") + "/{feed_lines.parquet}")


def feed_stream_ingest(spark, data_dir):
    out = work_dir(spark, "feed_stream_ingest")
    streams.start_ingest(_feed_stream(spark, data_dir), out + "/tables", out + "/checkpoint")
    return streams.ingested_tweets(spark, out + "/tables")


def stream_minute_counts(spark, data_dir):
    out = work_dir(spark, "stream_minute_counts")
    streams.start_minute_counts(_feed_stream(spark, data_dir), out + "/tables", out + "/checkpoint")
    return streams.minute_counts(spark, out + "/tables")


def stream_hashtag_counts(spark, data_dir):
    out = work_dir(spark, "stream_hashtag_counts")
    streams.start_hashtag_counts(_feed_stream(spark, data_dir), out + "/tables", out + "/checkpoint")
    return streams.hashtag_counts(spark, out + "/tables")


def stream_dedup_tweets(spark, data_dir):
    out = work_dir(spark, "stream_dedup_tweets")
    streams.start_dedup(_feed_stream(spark, data_dir), out + "/tables", out + "/checkpoint")
    return streams.first_deliveries(spark, out + "/tables")


def stream_live_tweets(spark, data_dir):
    out = work_dir(spark, "stream_live_tweets")
    streams.start_live_tweets(_feed_stream(spark, data_dir), out + "/tables", out + "/checkpoint")
    return streams.live_tweets(spark, out + "/tables")


def stream_watermark_hourly(spark, data_dir):
    out = work_dir(spark, "stream_watermark_hourly")
    streams.start_watermark_hourly(_feed_stream(spark, data_dir), out + "/hours", out + "/checkpoint")
    return spark.read.schema("hour timestamp_ntz, country string, tweet_count bigint").parquet(out + "/hours")


def stream_tweet_lifetimes(spark, data_dir):
    out = work_dir(spark, "stream_tweet_lifetimes")
    matching.start_tweet_lifetimes(_feed_stream(spark, data_dir), out + "/matches", out + "/checkpoint")
    return matching.tweet_lifetimes(spark, out + "/matches")


def stream_posting_bursts(spark, data_dir):
    out = work_dir(spark, "stream_posting_bursts")
    matching.start_posting_bursts(_feed_stream(spark, data_dir), out + "/bursts", out + "/checkpoint")
    return matching.posting_bursts(spark, out + "/bursts")


# Batch entry point -----------------------------------------------------------

def report_batch(spark, data_dir):
    return batch.report_batch(_tweets(spark, data_dir), work_dir(spark, "report_batch"))


def flatten_tweets(spark, data_dir):
    path = work_dir(spark, "flatten_tweets") + "/flat"
    write_table(topic_plans.flatten_tweets(_tweets(spark, data_dir)), path)
    return spark.read.parquet(path)


# Building blocks over the archive --------------------------------------------
# Each runs one operator of the library over the whole tweets table.

def read_tweets(spark, data_dir):
    """Tweets written as JSON Lines and read back with the declared schema."""
    path = work_dir(spark, "read_tweets") + "/json"
    _tweets(spark, data_dir).write.mode("overwrite").json(path)
    return tables.read_tweets(spark, path, format="json")


TOPIC_SHARE_SQL = """
SELECT c.country, c.tweets, coalesce(t.topic_tweets, 0) AS topic_tweets
FROM (SELECT place.country_code AS country, count(*) AS tweets
      FROM tweetscope_tweets WHERE place.country_code IS NOT NULL GROUP BY place.country_code) c
LEFT JOIN (SELECT country, count(*) AS topic_tweets FROM tweetscope_topic GROUP BY country) t
  ON c.country = t.country
"""


def register_views(spark, data_dir):
    """SQL over the tweets and topic views: tweets and topic tweets per country."""
    tweets = _tweets(spark, data_dir)
    tables.register_views(tweetscope_tweets=tweets, tweetscope_topic=topic_plans.topic_view(tweets))
    return spark.sql(TOPIC_SHARE_SQL)


def write_report(spark, data_dir):
    """The country report written as a table and read back."""
    path = work_dir(spark, "write_report") + "/tweets_by_country"
    sinks.write_report(reports.tweets_by_country(_topic(spark, data_dir)), path)
    return spark.read.parquet(path)


def require_present(spark, data_dir):
    """Tweets whose language and text are both present."""
    rows = _tweets(spark, data_dir).select(F.col("id").alias("tweet_id"), "lang", "text")
    return relational.require_present(rows, "lang", "text")


def in_country(spark, data_dir):
    """US topic tweets with their text and profile location."""
    return topic_plans.in_country(_topic(spark, data_dir), "US").select(
        F.col("id").alias("tweet_id"), "text", F.col("user.location").alias("location"))


def mentions_any(spark, data_dir):
    """Whether each tweet's text mentions the topic."""
    return _tweets(spark, data_dir).select(
        F.col("id").alias("tweet_id"), cols.mentions_any(F.col("text"), TOPIC_KEYWORDS).alias("on_topic"))


def verification_label(spark, data_dir):
    """Each tweet's author verification label."""
    return _tweets(spark, data_dir).select(
        F.col("id").alias("tweet_id"), cols.verification_label(F.col("user.verified")).alias("status"))


def latest_per_key(spark, data_dir):
    """Every tweet at its account's greatest created_at text."""
    rows = _tweets(spark, data_dir).select(F.col("user.id_str").alias("user_id"),
                                          F.col("id").alias("tweet_id"), "created_at")
    return relational.latest_per_key(rows, "user_id", "created_at")


def _language_counts(spark, data_dir):
    return relational.count_by(_tweets(spark, data_dir).select("lang"), "lang", name="tweet_count")


def count_by(spark, data_dir):
    """Tweets per language, null included."""
    return _language_counts(spark, data_dir)


def count_present_by(spark, data_dir):
    """Tweets with a profile location per tagged country."""
    rows = _tweets(spark, data_dir).select(F.col("place.country_code").alias("country"),
                                          F.col("user.location").alias("location"))
    return relational.count_present_by(rows, "country", "location", name="location_count")


def max_per_key(spark, data_dir):
    """Greatest created_at text per account."""
    rows = _tweets(spark, data_dir).select(F.col("user.id_str").alias("user_id"), "created_at")
    return relational.max_per_key(rows, "user_id", "created_at", name="latest_created_at")


def distinct_rows(spark, data_dir):
    """Distinct (country code, language) pairs."""
    rows = _tweets(spark, data_dir).select(F.col("place.country_code").alias("country"), "lang")
    return relational.distinct_rows(rows, "country", "lang")


def with_share(spark, data_dir):
    """Every language's share of all tweets."""
    return relational.with_share(_language_counts(spark, data_dir), "tweet_count", bounded=False)


def sort_rows(spark, data_dir):
    """Languages sorted by tweets, busiest first."""
    return relational.sort_rows(_language_counts(spark, data_dir),
                                F.desc("tweet_count"), F.asc("lang"))


def top_k(spark, data_dir):
    """The five busiest languages."""
    return relational.top_k(_language_counts(spark, data_dir), 5, F.desc("tweet_count"), F.asc("lang"))


def minute_of_day(spark, data_dir):
    """Each tweet's minute-of-day text and its decimal hour."""
    minute = cols.minute_of_day("created_at")
    return _tweets(spark, data_dir).select(F.col("id").alias("tweet_id"), minute.alias("minute"),
                                          cols.decimal_hour(minute).alias("hour"))


def decimal_hour(spark, data_dir):
    """Each tweet's creation time of day in decimal hours."""
    return _tweets(spark, data_dir).select(
        F.col("id").alias("tweet_id"), cols.decimal_hour(cols.minute_of_day("created_at")).alias("hour"))


def signup_year(spark, data_dir):
    """Each tweet's author sign-up year text."""
    return _tweets(spark, data_dir).select(
        F.col("id").alias("tweet_id"), cols.signup_year("user.created_at").alias("year"))


def hashtag_texts(spark, data_dir):
    """Each tweet's hashtag texts, plain and from the full (extended) text."""
    return _tweets(spark, data_dir).select(
        F.col("id").alias("tweet_id"), cols.hashtag_texts(F.col("entities")).alias("hashtags"),
        cols.hashtag_texts(F.col("extended_tweet.entities")).alias("extended_hashtags"))


def explode_hashtags(spark, data_dir):
    """One row per non-null hashtag use."""
    return topic_plans.explode_hashtags(_tweets(spark, data_dir))


def client_name(spark, data_dir):
    """Each tweet's client app name next to its raw source."""
    return _tweets(spark, data_dir).select(F.col("id").alias("tweet_id"), "source",
                                          cols.client_name("source").alias("client"))


def lon_lat(spark, data_dir):
    """Each tweet's point as longitude and latitude."""
    lon, lat = cols.lon_lat(F.col("coordinates.coordinates"))
    return _tweets(spark, data_dir).select(F.col("id").alias("tweet_id"), lon.alias("lon"), lat.alias("lat"))
