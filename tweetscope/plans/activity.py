"""Per-country, per-language, per-account and per-hashtag activity summaries."""

from pyspark.sql import Column, DataFrame, functions as F

from .. import TOPIC_KEYWORDS
from ..functions.shares import rounded_pct
from ..functions.text import client_name, fold_case, mentions_any
from ..functions.time import hour_start, parse_tweet_time, utc_day
from ..operators.relational import (latest_per_key, rank_within, top_k,
                                    with_column_once, with_share)
from .topic import explode_hashtags

# Spellings of the topic words whose counts show what the case-sensitive topic
# filter keeps and misses, in report order.
KEYWORD_VARIANTS = ("corona", "Corona", "CORONA", "coronavirus", "Coronavirus",
                    "CoronaVirus", "coronation", "covid", "Covid", "COVID")


def _is_topic(keywords=TOPIC_KEYWORDS):
    return (F.col("place.country_code").isNotNull()
            & F.coalesce(mentions_any(F.col("text"), keywords), F.lit(False)))


def client_usage(tweets: DataFrame) -> DataFrame:
    """Tweets, accounts and distinct anchors per client app name."""
    rows = tweets.where(F.col("source").isNotNull()).select(
        client_name("source").alias("client"), "source", F.col("user.id").alias("user_id"))
    return rows.groupBy("client").agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.countDistinct("source").alias("anchors"))


def country_language_pairs(tweets: DataFrame) -> DataFrame:
    """Tweets per (country code, language); nulls are values of their own."""
    return (tweets.groupBy(F.col("place.country_code").alias("country"), "lang")
            .agg(F.count(F.lit(1)).alias("tweet_count")))


def daily_country_counts(topic: DataFrame) -> DataFrame:
    """Topic tweets and posting accounts per UTC day and country."""
    rows = with_column_once(
        topic.select("created_at", F.col("place.country_code").alias("country"),
                     F.col("user.id").alias("user_id")),
        "day", utc_day("created_at")).where(F.col("day").isNotNull())
    return rows.groupBy("day", "country").agg(
        F.count(F.lit(1)).alias("tweet_count"), F.countDistinct("user_id").alias("user_count"))


def dedup_tweets(tweets: DataFrame) -> DataFrame:
    """One row per tweet id: copies, distinct versions and the greatest counts.

    A version is a distinct whole row. Rows are compared through a 128-bit
    fingerprint of their JSON text (two differently seeded 64-bit hashes), so
    the shuffle carries 16 bytes per row instead of the record. The JSON text,
    unlike a hash of the columns, tells a null struct from one holding empty
    arrays.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in tweets.columns]))
    rows = with_column_once(tweets, "_row_json", text)
    fingerprint = F.struct(F.xxhash64("_row_json").alias("h1"),
                           F.xxhash64(F.lit("salt"), F.col("_row_json")).alias("h2"))
    return rows.groupBy(F.col("id").alias("tweet_id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(fingerprint).alias("versions"),
        F.max("retweet_count").alias("retweet_count"),
        F.max("favorite_count").alias("favorite_count"),
        F.max("user.followers_count").alias("followers_count"),
        F.max("user.friends_count").alias("friends_count"))


def full_hashtag_counts(tweets: DataFrame) -> DataFrame:
    """Case-folded hashtag uses on the full text (extended entities when present)."""
    uses = explode_hashtags(tweets, folded=True, extended_first=True).withColumnRenamed("hashtag", "tag")
    return uses.groupBy("tag").agg(
        F.count(F.lit(1)).alias("use_count"),
        F.countDistinct("tweet_id").alias("tweet_count"),
        F.countDistinct("user_id").alias("user_count"))


def hashtag_by_country(tweets: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` leading case-folded hashtags of each tagged country."""
    placed = tweets.where(F.col("place.country_code").isNotNull())
    uses = (placed.select(F.col("place.country_code").alias("country"),
                          F.explode(F.col("entities.hashtags.text")).alias("tag"))
            .where(F.col("tag").isNotNull())
            .withColumn("tag", fold_case("tag")))
    counts = uses.groupBy("country", "tag").agg(F.count(F.lit(1)).alias("uses"))
    ranked = rank_within(counts, "country", n, F.desc("uses"), F.asc("tag"), name="tag_rank")
    return ranked.select("country", "tag", "uses", F.col("tag_rank").cast("int"))


def hourly_hashtag_trends(tweets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading case-folded hashtags of every UTC hour."""
    timed = with_column_once(tweets.select("created_at", F.col("entities.hashtags.text").alias("_tags")),
                             "_ts", parse_tweet_time("created_at"))
    uses = (timed.where(F.col("_ts").isNotNull())
            .select(hour_start("_ts").alias("hour"), F.explode("_tags").alias("tag"))
            .where(F.col("tag").isNotNull())
            .withColumn("tag", fold_case("tag")))
    counts = uses.groupBy("hour", "tag").agg(F.count(F.lit(1)).alias("uses"))
    ranked = rank_within(counts, "hour", n, F.desc("uses"), F.asc("tag"), name="tag_rank")
    return ranked.select("hour", "tag", "uses", F.col("tag_rank").cast("int"))


def keyword_variant_counts(tweets: DataFrame, variants=KEYWORD_VARIANTS) -> DataFrame:
    """Tweets containing each spelling, placed ones, and those found only in the full text.

    One scan and one global aggregate of conditional counts, unpivoted to a row
    per variant; variants without matches get zeros.
    """
    variants = list(variants)
    aggs = []
    for i, v in enumerate(variants):
        in_text = F.coalesce(F.col("text").contains(F.lit(v)), F.lit(False))
        in_full = F.coalesce(F.col("extended_tweet.full_text").contains(F.lit(v)), F.lit(False))
        aggs += [F.count_if(in_text).alias(f"t{i}"),
                 F.count_if(in_text & F.col("place.country_code").isNotNull()).alias(f"p{i}"),
                 F.count_if(~in_text & in_full).alias(f"f{i}")]
    totals = tweets.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(v).alias("variant"),
                              F.col(f"t{i}").alias("tweets"), F.col(f"p{i}").alias("placed_tweets"),
                              F.col(f"f{i}").alias("full_only"))
                     for i, v in enumerate(variants)])
    return (totals.select(F.inline(rows)).orderBy("pos")
            .select("variant", "tweets", "placed_tweets", "full_only"))


def latest_tweet_per_user(tweets: DataFrame) -> DataFrame:
    """Each account's latest tweet in time (all rows at the maximum), with profile fields."""
    timed = with_column_once(tweets, "created_ts", parse_tweet_time("created_at"))
    rows = timed.select(
        F.col("user.id").alias("user_id"), F.col("id").alias("tweet_id"), "created_ts",
        F.col("user.screen_name").alias("screen_name"), F.col("user.name").alias("name"),
        F.col("user.location").alias("location"), F.col("user.verified").alias("verified"),
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.friends_count").alias("friends_count"))
    return latest_per_key(rows, "user_id", "created_ts")


def locations_per_country(topic: DataFrame) -> DataFrame:
    """Per country: topic tweets, those with a profile location, distinct locations."""
    return topic.groupBy(F.col("place.country_code").alias("country")).agg(
        F.count(F.lit(1)).alias("topic_count"),
        F.count("user.location").alias("location_count"),
        F.countDistinct("user.location").alias("distinct_locations"))


def retweet_originals(tweets: DataFrame) -> DataFrame:
    """Per retweeted original: author, retweet rows, retweeters and highest seen count."""
    rows = tweets.where(F.col("retweeted_status.id").isNotNull())
    return rows.groupBy(F.col("retweeted_status.id").alias("original_id")).agg(
        F.max("retweeted_status.user.id").alias("author_id"),
        F.count(F.lit(1)).alias("retweet_rows"),
        F.countDistinct("user.id").alias("retweeters"),
        F.max("retweeted_status.retweet_count").alias("max_retweet_count"))


def top_originals(tweets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` originals with the greatest highest-seen retweet count."""
    originals = retweet_originals(tweets).where(F.col("max_retweet_count").isNotNull())
    return top_k(originals.select("original_id", "author_id", "max_retweet_count", "retweeters"),
                 n, F.desc("max_retweet_count"), F.asc("original_id"))


def top_mentions(tweets: DataFrame, n: int = 10) -> DataFrame:
    """Accounts mentioned most often, with distinct mentioning accounts."""
    mentions = (tweets.select(F.col("user.id").alias("mentioner"),
                              F.explode(F.col("entities.user_mentions")).alias("m"))
                .where(F.col("m.id").isNotNull()))
    counts = mentions.groupBy(F.col("m.id").alias("user_id")).agg(
        F.max("m.screen_name").alias("screen_name"),
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("mentioner").alias("mentioners"))
    return top_k(counts, n, F.desc("mentions"), F.asc("user_id"))


def topic_share_by_country(tweets: DataFrame, keywords=TOPIC_KEYWORDS) -> DataFrame:
    """Per tagged country, the share of its tweets that mention the topic."""
    placed = tweets.where(F.col("place.country_code").isNotNull())
    counts = placed.groupBy(F.col("place.country_code").alias("country")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_if(F.coalesce(mentions_any(F.col("text"), keywords), F.lit(False))).alias("topic_tweets"))
    return counts.withColumn("topic_pct", rounded_pct("topic_tweets", "tweets"))


def retweet_share_by_language(tweets: DataFrame) -> DataFrame:
    """Per language: tweets, retweets, replies and the retweet percentage."""
    counts = tweets.groupBy("lang").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count("retweeted_status").alias("retweets"),
        F.count("in_reply_to_status_id").alias("replies"))
    return counts.withColumn("retweet_pct", rounded_pct("retweets", "tweets"))


def signup_cohort_activity(tweets: DataFrame) -> DataFrame:
    """Accounts and tweets per sign-up year cohort (year of the parsed sign-up time)."""
    rows = with_column_once(
        tweets.where(F.col("user.id").isNotNull())
        .select(F.col("user.id").alias("user_id"), F.col("user.created_at").alias("signup_at")),
        "signup_year", F.year(parse_tweet_time("signup_at"))).where(F.col("signup_year").isNotNull())
    counts = rows.groupBy("signup_year").agg(
        F.countDistinct("user_id").alias("accounts"), F.count(F.lit(1)).alias("tweets"))
    return counts.select(F.col("signup_year").cast("int"), "accounts", "tweets",
                         (F.col("tweets") / F.col("accounts")).alias("tweets_per_account"))


def user_activity_summary(tweets: DataFrame, keywords=TOPIC_KEYWORDS) -> DataFrame:
    """One activity profile per account, in a single aggregation pass.

    The handle is the one on a row at the account's latest time (greatest text
    on ties), found with a max over (time, handle) pairs rather than a join.
    """
    ts = parse_tweet_time("created_at")
    rows = tweets.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"), ts.alias("created_ts"),
        F.col("user.screen_name").alias("screen_name"), "lang",
        _is_topic(keywords).alias("is_topic"),
        F.col("retweeted_status").isNotNull().alias("is_retweet"))
    summary = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_if("is_topic").alias("topic_tweets"),
        F.count_if("is_retweet").alias("retweets"),
        F.min("created_ts").alias("first_ts"),
        F.max("created_ts").alias("last_ts"),
        F.countDistinct("lang").alias("languages"),
        F.max(F.when(F.col("created_ts").isNotNull(),
                     F.struct("created_ts", "screen_name"))).alias("_latest"))
    return summary.select("user_id", F.col("_latest.screen_name").alias("screen_name"),
                          "tweets", "topic_tweets", "retweets", "first_ts", "last_ts", "languages")


def weekday_hour_counts(topic: DataFrame) -> DataFrame:
    """Topic tweets by ISO weekday (1 = Monday) and UTC hour of the parsed time."""
    rows = (with_column_once(topic.select("created_at"), "ts", parse_tweet_time("created_at"))
            .where(F.col("ts").isNotNull())
            .select((F.weekday("ts") + 1).cast("int").alias("weekday"),
                    F.hour("ts").cast("int").alias("hour")))
    return rows.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("tweet_count"))


def top_places(topic: DataFrame, places: DataFrame, n: int = 20) -> DataFrame:
    """Places with the most topic tweets, named from the place table.

    The cut happens before the lookup, so only ``n`` rows meet the place table.
    """
    counts = topic.groupBy(F.col("place.id").alias("place_id")).agg(
        F.count(F.lit(1)).alias("tweet_count"))
    kept = top_k(counts, n, F.desc("tweet_count"), F.asc("place_id"))
    names = places.select("place_id", "full_name", "place_type", "country_code")
    return (kept.join(names, "place_id", "left")
            .select("place_id", "full_name", "place_type", "country_code", "tweet_count")
            .orderBy(F.desc("tweet_count"), F.asc("place_id")))


def geo_place_mismatch(tweets: DataFrame, places: DataFrame) -> DataFrame:
    """Geotagged tweets whose point lies outside their tagged place's box.

    ``swapped`` tells whether the point with its elements exchanged would be
    inside, the signature of a point stored as ``[latitude, longitude]``.
    """
    points = tweets.select(
        F.col("id").alias("tweet_id"), F.col("place.id").alias("place_id"),
        F.get(F.col("coordinates.coordinates"), 0).alias("lon"),
        F.get(F.col("coordinates.coordinates"), 1).alias("lat"),
    ).where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("place_id").isNotNull())
    boxes = places.select("place_id",
                          F.get("bbox", 0).alias("west"), F.get("bbox", 1).alias("south"),
                          F.get("bbox", 2).alias("east"), F.get("bbox", 3).alias("north"))
    joined = points.join(boxes, "place_id")

    def inside(x, y):
        return ((F.col("west") <= x) & (x <= F.col("east"))
                & (F.col("south") <= y) & (y <= F.col("north")))

    return (joined.where(~inside(F.col("lon"), F.col("lat")))
            .select("tweet_id", "place_id", "lon", "lat",
                    inside(F.col("lat"), F.col("lon")).alias("swapped")))


def topic_daily_share(tweets: DataFrame, keywords=TOPIC_KEYWORDS) -> DataFrame:
    """Per UTC day: all tweets, place-tagged tweets, topic tweets and the topic
    share of the place-tagged ones (null on a day without tagged tweets)."""
    rows = (with_column_once(tweets.select("created_at",
                                           F.col("place.country_code").isNotNull().alias("placed"),
                                           _is_topic(keywords).alias("topic")),
                             "day", utc_day("created_at"))
            .where(F.col("day").isNotNull()))
    counts = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_if("placed").alias("placed_tweets"),
        F.count_if("topic").alias("topic_tweets"))
    return counts.withColumn("topic_pct", F.when(F.col("placed_tweets") > 0,
                                                 rounded_pct("topic_tweets", "placed_tweets")))


def normalized_location(location) -> Column:
    """Profile location with runs of whitespace collapsed, trimmed and case-folded."""
    collapsed = F.regexp_replace(F.col(location) if isinstance(location, str) else location,
                                 r"[ \t\r\n]+", " ")
    return fold_case(F.trim(collapsed))


def normalized_locations(topic: DataFrame, country: str = "US", n: int | None = 12) -> DataFrame:
    """One country's topic tweets per normalised profile location, most frequent first.

    Unlike the raw location report, ' Austin ' and 'austin' count together;
    empty locations are left out. Shares are of the kept rows.
    """
    rows = (topic.where(F.col("place.country_code") == F.lit(country))
            .select(normalized_location(F.col("user.location")).alias("location"))
            .where(F.col("location").isNotNull() & (F.col("location") != "")))
    kept = top_k(rows.groupBy("location").agg(F.count(F.lit(1)).alias("tweet_count")), n,
                 F.desc("tweet_count"), F.asc("location"))
    return (with_share(kept, "tweet_count", bounded=n is not None)
            .orderBy(F.desc("tweet_count"), F.asc("location")))
