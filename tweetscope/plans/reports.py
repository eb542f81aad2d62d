"""The ten chart reports and the analyses that accompany them.

Topic reports take the output of :func:`tweetscope.plans.topic.topic_rows`
(so a batch can derive it once); the others take all tweet rows. Every top-k
breaks ties on the remaining columns so results are deterministic, and shares
are computed after the cut, so the kept rows sum to about 100.
"""

from pyspark.sql import DataFrame, functions as F

from ..functions.geo import grid_cell, lon_lat, mercator_x, mercator_y
from ..functions.shares import verification_label
from ..functions.text import client_name
from ..functions.time import decimal_hour, minute_of_day, parse_tweet_time, signup_year
from ..operators.relational import count_by, latest_per_key, top_k, with_column_once, with_share
from .topic import explode_hashtags, in_country


def tweets_by_country(topic: DataFrame, n: int | None = 15) -> DataFrame:
    """Topic tweets per country code, busiest first."""
    counts = count_by(topic.select(F.col("place.country_code").alias("country")),
                      "country", name="tweet_count")
    return top_k(counts, n, F.desc("tweet_count"), F.asc("country"))


def tweets_by_location(topic: DataFrame, country: str = "US", n: int | None = 12) -> DataFrame:
    """One country's topic tweets per raw profile location, with shares of the kept rows."""
    rows = (in_country(topic, country).where(F.col("user.location").isNotNull())
            .select(F.col("user.location").alias("location")))
    kept = top_k(count_by(rows, "location", name="tweet_count"), n,
                 F.desc("tweet_count"), F.asc("location"))
    return (with_share(kept, "tweet_count", bounded=n is not None)
            .orderBy(F.desc("tweet_count"), F.asc("location")))


def tweets_by_language(tweets: DataFrame, n: int | None = 5) -> DataFrame:
    """All tweets per non-null language code, with shares of the kept rows."""
    rows = tweets.where(F.col("lang").isNotNull()).select("lang")
    kept = top_k(count_by(rows, "lang", name="tweet_count"), n,
                 F.desc("tweet_count"), F.asc("lang"))
    return with_share(kept, "tweet_count", bounded=n is not None).orderBy(F.desc("tweet_count"), F.asc("lang"))


def tweets_by_minute(topic: DataFrame) -> DataFrame:
    """Topic tweets per minute of day (``HH:mm`` text), all dates folded together."""
    counts = count_by(topic.select(minute_of_day("created_at").alias("minute")),
                      "minute", name="tweet_count")
    return (counts.select("minute", decimal_hour("minute").alias("hour"), "tweet_count")
            .orderBy(F.asc_nulls_first("minute")))


def verified_split(topic: DataFrame, unit: str = "tweets") -> DataFrame:
    """Topic tweets (or, with ``unit="accounts"``, distinct accounts) by verification.

    The null flag is its own group. Shares are of all returned rows.
    """
    labelled = topic.select(verification_label(F.col("user.verified")).alias("status"),
                            F.col("user.id_str").alias("account"))
    if unit == "tweets":
        counts = count_by(labelled, "status", name="tweet_count")
        value = "tweet_count"
    elif unit == "accounts":
        counts = labelled.groupBy("status").agg(F.countDistinct("account").alias("account_count"))
        value = "account_count"
    else:
        raise ValueError(f"unit must be 'tweets' or 'accounts', not {unit!r}")
    return with_share(counts, value).orderBy(F.asc_nulls_first("status"))


def top_retweets(tweets: DataFrame, n: int | None = 10) -> DataFrame:
    """Retweeter handles paired with the retweet count of the tweet they repost.

    Rows need a non-null display name; non-retweets stay with a null count and
    sort last. No grouping: a handle can appear several times.
    """
    rows = tweets.where(F.col("user.name").isNotNull()).select(
        F.col("user.screen_name").alias("screen_name"),
        F.col("retweeted_status.retweet_count").alias("retweet_count"))
    return top_k(rows, n, F.desc_nulls_last("retweet_count"), F.asc("screen_name"))


def top_authors(topic: DataFrame, n: int | None = 10) -> DataFrame:
    """Display names with the most topic tweets (accounts sharing a name merge)."""
    rows = topic.where(F.col("user.name").isNotNull()).select(F.col("user.name").alias("user_name"))
    return top_k(count_by(rows, "user_name", name="tweet_count"), n,
                 F.desc("tweet_count"), F.asc("user_name"))


def top_hashtags(tweets: DataFrame, n: int | None = 9) -> DataFrame:
    """Most used hashtags (exact text) with shares of the kept uses."""
    uses = explode_hashtags(tweets).select("hashtag")
    kept = top_k(count_by(uses, "hashtag", name="use_count"), n,
                 F.desc("use_count"), F.asc("hashtag"))
    return (with_share(kept, "use_count", bounded=n is not None)
            .orderBy(F.desc("use_count"), F.asc("hashtag")))


def signup_years(tweets: DataFrame, n: int | None = 10, unit: str = "tweets") -> DataFrame:
    """Tweets (or distinct accounts) per sign-up year text, the ``n`` greatest years."""
    rows = (tweets.where(F.col("text").isNotNull() & F.col("user.created_at").isNotNull())
            .select(signup_year("user.created_at").alias("year"),
                    F.col("user.id_str").alias("account")))
    if unit == "tweets":
        counts = count_by(rows, "year", name="tweet_count")
    elif unit == "accounts":
        counts = rows.groupBy("year").agg(F.countDistinct("account").alias("account_count"))
    else:
        raise ValueError(f"unit must be 'tweets' or 'accounts', not {unit!r}")
    return top_k(counts, n, F.desc("year"))


def top_by_friends(tweets: DataFrame, n: int | None = 10, latest_by: str = "text") -> DataFrame:
    """Friend counts read from each account's latest tweet, most friends first.

    ``latest_by="text"`` takes the greatest ``created_at`` text (so the weekday
    name decides); ``latest_by="time"`` the greatest parsed time. Every row at
    an account's maximum stays, ties and repeats included.
    """
    if latest_by == "text":
        order = F.col("created_at")
    elif latest_by == "time":
        order = parse_tweet_time("created_at")
    else:
        raise ValueError(f"latest_by must be 'text' or 'time', not {latest_by!r}")
    rows = with_column_once(
        tweets.select(F.col("user.id_str").alias("_account"), "created_at",
                      F.col("user.screen_name").alias("screen_name"),
                      F.col("user.friends_count").alias("friends_count")),
        "_order", order)
    latest = latest_per_key(rows, "_account", "_order").select("screen_name", "friends_count")
    return top_k(latest, n, F.desc_nulls_last("friends_count"), F.asc("screen_name"))


def author_retweet_counts(topic: DataFrame) -> DataFrame:
    """Distinct pairs of display name and the tweet's own retweet count."""
    pairs = (topic.where(F.col("user.name").isNotNull())
             .select(F.col("user.name").alias("user_name"), "retweet_count").distinct())
    return pairs.orderBy(F.desc_nulls_last("retweet_count"), F.asc("user_name"))


def author_retweet_levels(topic: DataFrame, n: int | None = 10) -> DataFrame:
    """Per display name, the number of different non-null retweet counts."""
    levels = (topic.where(F.col("user.name").isNotNull())
              .groupBy(F.col("user.name").alias("user_name"))
              .agg(F.countDistinct("retweet_count").alias("level_count")))
    return top_k(levels, n, F.desc("level_count"), F.asc("user_name"))


def top_clients(tweets: DataFrame, n: int | None = 10) -> DataFrame:
    """Tweets per raw source anchor, labelled with the client name."""
    counts = count_by(tweets.where(F.col("source").isNotNull()).select("source"),
                      "source", name="tweet_count")
    kept = top_k(counts, n, F.desc("tweet_count"), F.asc("source"))
    return kept.select("source", client_name("source").alias("client"), "tweet_count")


def geo_points(topic: DataFrame) -> DataFrame:
    """Longitude and latitude of every topic tweet with coordinates, as stored."""
    lon, lat = lon_lat(F.col("coordinates.coordinates"))
    return (topic.where(F.col("coordinates.coordinates").isNotNull())
            .select(lon.alias("lon"), lat.alias("lat")))


def _complete_points(topic: DataFrame) -> DataFrame:
    return geo_points(topic).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def geo_density(topic: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Complete topic points per square grid cell of ``cell_degrees``."""
    cells = _complete_points(topic).select(grid_cell("lon", cell_degrees).alias("cell_x"),
                                           grid_cell("lat", cell_degrees).alias("cell_y"))
    return count_by(cells, "cell_x", "cell_y", name="tweet_count")


def geo_mercator(topic: DataFrame, max_lat: float = 80) -> DataFrame:
    """Mercator projection (unit sphere) of complete points within +/- ``max_lat``."""
    points = _complete_points(topic).where(F.col("lat").between(-max_lat, max_lat))
    return points.select("lon", "lat", mercator_x("lon").alias("x"), mercator_y("lat").alias("y"))

