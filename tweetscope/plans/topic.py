"""The topic selection and the flat projections every other job builds on."""

from pyspark.sql import DataFrame, functions as F

from .. import TOPIC_KEYWORDS
from ..functions.geo import lon_lat
from ..functions.text import fold_case, hashtag_texts, mentions_any
from ..functions.time import decimal_hour, minute_of_day, parse_tweet_time, signup_year


def topic_rows(tweets: DataFrame, keywords=TOPIC_KEYWORDS) -> DataFrame:
    """Nested tweet rows that are place-tagged and mention the topic.

    A tweet qualifies when ``place.country_code`` is not null (an empty code
    counts) and its ``text`` contains any keyword, case-sensitively. Only
    ``text`` is searched. Repeated rows stay repeated. The predicate on the
    nested country code is pushed into the Parquet scan.
    """
    return tweets.where(F.col("place.country_code").isNotNull()
                        & mentions_any(F.col("text"), keywords))


def in_country(topic: DataFrame, code: str = "US") -> DataFrame:
    """Rows whose tagged country code equals ``code`` exactly (case-sensitive)."""
    return topic.where(F.col("place.country_code") == F.lit(code))


def topic_view(tweets: DataFrame, keywords=TOPIC_KEYWORDS) -> DataFrame:
    """Topic rows flattened to author, place, hashtag and point fields."""
    return topic_rows(tweets, keywords).select(
        F.col("user.name").alias("user_name"),
        F.col("user.location").alias("location"),
        "text", "created_at",
        F.col("user.verified").alias("user_verified"),
        "retweet_count",
        F.col("place.country_code").alias("country"),
        F.col("user.location").alias("state"),
        hashtag_texts(F.col("extended_tweet.entities")).alias("hashtags"),
        F.col("coordinates.coordinates").alias("coordinates"),
        F.col("user.id_str").alias("user_id"),
    )


def topic_tweets(tweets: DataFrame, keywords=TOPIC_KEYWORDS) -> DataFrame:
    """The flat topic view (same as :func:`topic_view`)."""
    return topic_view(tweets, keywords)


def flatten_tweets(tweets: DataFrame) -> DataFrame:
    """One typed flat row per tweet record, no filter; a null parent gives nulls."""
    lon, lat = lon_lat(F.col("coordinates.coordinates"))
    return tweets.select(
        F.col("id").alias("tweet_id"), "created_at", "text", "lang", "source",
        "retweet_count",
        F.col("user.id").alias("user_id"),
        F.col("user.name").alias("user_name"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.location").alias("location"),
        F.col("user.verified").alias("verified"),
        F.col("user.friends_count").alias("friends_count"),
        F.col("place.country_code").alias("country"),
        lon.alias("lon"), lat.alias("lat"),
        hashtag_texts(F.col("entities")).alias("hashtags"),
        F.col("retweeted_status.id").alias("retweeted_id"),
        F.col("retweeted_status.retweet_count").alias("retweeted_count"),
    )


def tweet_times(tweets: DataFrame) -> DataFrame:
    """Typed creation and sign-up times plus the text time keys of the reports."""
    minute = minute_of_day("created_at")
    return tweets.select(
        F.col("id").alias("tweet_id"),
        parse_tweet_time("created_at").alias("created_ts"),
        parse_tweet_time("user.created_at").alias("signup_ts"),
        minute.alias("minute"),
        decimal_hour(minute).alias("hour"),
        signup_year("user.created_at").alias("year"),
    )


def hashtag_uses(tweets: DataFrame) -> DataFrame:
    """One row per element of ``entities.hashtags`` with its 1-based position.

    Null or empty arrays give no rows; a null element text stays as a row with
    a null hashtag. ``extended_tweet`` is not read.
    """
    exploded = tweets.select(
        F.col("id").alias("tweet_id"), F.col("user.id").alias("user_id"),
        F.posexplode(F.col("entities.hashtags")).alias("pos", "tag"))
    return exploded.select(
        "tweet_id", "user_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("tag.text").alias("hashtag"),
        fold_case(F.col("tag.text")).alias("tag_lower"),
    )


def explode_hashtags(tweets: DataFrame, folded: bool = False, extended_first: bool = False) -> DataFrame:
    """Non-null hashtag texts, one row per use, with the row's tweet and user ids.

    Null and empty arrays give no rows; a tag repeated in one tweet gives a row each time.

    ``extended_first`` reads ``extended_tweet.entities`` when ``extended_tweet``
    is present (the full tag list of a truncated tweet), else ``entities``.
    ``folded`` lower-cases the text.
    """
    tags = hashtag_texts(F.col("entities"))
    if extended_first:
        tags = F.when(F.col("extended_tweet").isNotNull(),
                      hashtag_texts(F.col("extended_tweet.entities"))).otherwise(tags)
    uses = tweets.select(F.col("id").alias("tweet_id"), F.col("user.id").alias("user_id"),
                         F.explode(tags).alias("hashtag"))
    uses = uses.where(F.col("hashtag").isNotNull())
    if folded:
        uses = uses.withColumn("hashtag", fold_case("hashtag"))
    return uses
