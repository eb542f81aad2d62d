"""Upkeep of the whole archive: erasing accounts that are gone, repairing rows of other forms."""

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.text import HASHTAG_PATTERN, hashtag_texts
from ..functions.time import parse_tweet_time, tweet_time_text, utc_epoch_micros
from ..sources.schema import ENTITIES
from ..sources.sinks import write_table


def gone_accounts(profiles: DataFrame) -> DataFrame:
    """``user_id`` of every account whose latest snapshot is empty: the lookup no longer found it."""
    told = [F.col(name).isNotNull() for name in profiles.columns if name not in ("user_id", "fetched_at")]
    return (profiles.where(F.col("user_id").isNotNull())
            .select("user_id", "fetched_at", F.array_contains(F.array(*told), True).alias("exists"))
            .groupBy("user_id").agg(F.max_by("exists", "fetched_at").alias("exists"))
            .where(~F.col("exists")).select("user_id"))


def _named_accounts() -> Column:
    """Every account id in a tweet: author, reposted author, the one replied to and those mentioned."""
    mentioned = [F.coalesce(F.col(f"{entities}.user_mentions.id"), F.array().cast("array<bigint>"))
                 for entities in ("entities", "extended_tweet.entities")]
    single = F.array("user.id", "retweeted_status.user.id", "in_reply_to_user_id")
    return F.array_distinct(F.concat(single, *mentioned))


def without_accounts(tweets: DataFrame, gone: DataFrame) -> DataFrame:
    """``tweets`` without what the accounts in ``gone`` (``user_id``) wrote, and without references to them.

    Tweets and reposts of a gone account's tweets are dropped. In the others, mentions
    of gone accounts are taken out and replies to them lose the account replied to; the
    text stays. Only pairs of tweet and gone account are grouped, so the tweets
    themselves are joined once, with the ids that are affected.
    """
    named = tweets.select("id", F.explode(_named_accounts()).alias("user_id")).where("user_id IS NOT NULL")
    affected = (named.join(gone, "user_id", "left_semi").groupBy(F.col("id").alias("_id"))
                .agg(F.collect_set("user_id").alias("_gone")))
    rows = tweets.join(affected, F.col("id").eqNullSafe(F.col("_id")), "left")

    def is_gone(account: Column) -> Column:
        return F.coalesce(F.array_contains("_gone", account), F.lit(False))

    def mentions_left(entities: str) -> Column:
        return F.filter(F.col(f"{entities}.user_mentions"), lambda mention: ~is_gone(mention["id"]))

    replied_to = is_gone(F.col("in_reply_to_user_id"))
    cleaned = {
        "entities": F.col("entities").withField("user_mentions", mentions_left("entities")),
        "extended_tweet": F.col("extended_tweet").withField(
            "entities.user_mentions", mentions_left("extended_tweet.entities")),
        "in_reply_to_user_id": F.when(~replied_to, F.col("in_reply_to_user_id")),
        "in_reply_to_screen_name": F.when(~replied_to, F.col("in_reply_to_screen_name"))}
    return rows.where(~is_gone(F.col("user.id")) & ~is_gone(F.col("retweeted_status.user.id"))).select(
        *[cleaned[name].alias(name) if name in cleaned else F.col(name) for name in tweets.columns])


def erase_gone_accounts(tweets: DataFrame, profiles: DataFrame, out_dir: str) -> DataFrame:
    """Erase the accounts that no longer exist from the archive and the snapshots.

    Writes under ``out_dir``, which must not hold the inputs: ``erased`` (the account
    ids), ``tweets`` (see :func:`without_accounts`) and ``profiles`` without the gone
    accounts. Returns one row per remaining tweet: ``tweet_id, user_id, reply_user_id,
    mention_ids``. A run over its own result erases nothing more.
    """
    spark = tweets.sparkSession
    write_table(gone_accounts(profiles), f"{out_dir}/erased")
    gone = spark.read.parquet(f"{out_dir}/erased")
    write_table(without_accounts(tweets, gone), f"{out_dir}/tweets")
    write_table(profiles.join(gone, "user_id", "left_anti").select(*profiles.columns), f"{out_dir}/profiles")
    return spark.read.parquet(f"{out_dir}/tweets").select(
        F.col("id").alias("tweet_id"), F.col("user.id").alias("user_id"),
        F.col("in_reply_to_user_id").alias("reply_user_id"), F.col("entities.user_mentions.id").alias("mention_ids"))


def _with_swapped(tweets: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``_swapped``: the point lies in its tagged place's box only with its elements exchanged."""
    boxes = places.where("place_id IS NOT NULL").dropDuplicates(["place_id"]).select(
        F.col("place_id").alias("_place"), F.col("bbox").alias("_box"))
    west, south, east, north = (F.get("_box", F.lit(at)) for at in range(4))
    first, second = (F.get("coordinates.coordinates", F.lit(at)) for at in range(2))

    def inside(lon: Column, lat: Column) -> Column:
        return lon.between(west, east) & lat.between(south, north)

    # Tweets without a point look up no place.
    place = F.when(first.isNotNull() & second.isNotNull(), F.col("place.id"))
    return tweets.join(boxes, place == F.col("_place"), "left").withColumn(
        "_swapped", F.coalesce(~inside(first, second) & inside(second, first), F.lit(False))).drop("_place", "_box")


def _repairs() -> dict[str, tuple[Column, str, Column]]:
    """By repair: which rows need it, the column that changes and its new value."""
    time, point = parse_tweet_time("created_at"), F.col("coordinates.coordinates")
    tags = F.filter(F.regexp_extract_all(F.col("text"), F.lit(HASHTAG_PATTERN), F.lit(1)), lambda tag: tag.rlike(r"\p{L}"))
    hashtag = ENTITIES["hashtags"].dataType.elementType
    hashtags = F.transform(F.coalesce(tags, F.array().cast("array<string>")), lambda tag: F.struct(
        tag.alias("text"), F.lit(None).cast(hashtag["indices"].dataType).alias("indices")))
    mentions = F.lit(None).cast(ENTITIES["user_mentions"].dataType)
    return {
        "created_at": (F.col("created_at").contains("T") & F.substring("created_at", 1, 4).rlike("^[0-9]{4}$")
                       & time.isNotNull(), "created_at", tweet_time_text(time)),
        "timestamp_ms": (F.col("timestamp_ms").isNull() & time.isNotNull(), "timestamp_ms",
                         F.floor(utc_epoch_micros(time) / 1000).cast("string")),
        "hashtags": (F.col("entities").isNull(), "entities",
                     F.struct(hashtags.alias("hashtags"), mentions.alias("user_mentions"))),
        "point": (F.col("_swapped"), "coordinates", F.col("coordinates").withField("coordinates", F.concat(
            F.reverse(F.slice(point, 1, 2)), F.slice(point, 3, F.greatest(F.size(point), F.lit(0))))))}


def repair_archive(tweets: DataFrame, places: DataFrame, out_dir: str) -> DataFrame:
    """Bring rows of the older export, and points stored as (latitude, longitude), into the usual form.

    * ISO-8601 creation times get the tweet format, missing ``timestamp_ms`` come from them.
    * Rows without ``entities`` get the hashtags that their text holds. A tag cut off by
      an ellipsis is left out.
    * Points that lie in their tagged place's box only with their elements exchanged are turned.

    Writes under ``out_dir``, which must not hold the inputs: ``tweets``, the archive with
    its whole nested schema, and ``repaired``, the id of each changed row with the names of
    its ``repairs``. Returns ``tweet_id, created_at, timestamp_ms, hashtags, lon, lat`` of
    every row. A run over its own result changes nothing.
    """
    spark, repairs = tweets.sparkSession, _repairs()
    checked = _with_swapped(tweets, places)
    mended = {column: F.when(needed, value).otherwise(F.col(column)) for needed, column, value in repairs.values()}
    write_table(checked.select(*[mended[name].alias(name) if name in mended else F.col(name)
                                 for name in tweets.columns]), f"{out_dir}/tweets")
    names = F.array_compact(F.array(*[F.when(needed, name) for name, (needed, _, _) in repairs.items()]))
    write_table(checked.select(F.col("id").alias("tweet_id"), names.alias("repairs")).where(F.size("repairs") > 0),
                f"{out_dir}/repaired")
    point = F.col("coordinates.coordinates")
    return spark.read.parquet(f"{out_dir}/tweets").select(
        F.col("id").alias("tweet_id"), "created_at", "timestamp_ms", hashtag_texts("entities").alias("hashtags"),
        F.get(point, F.lit(0)).alias("lon"), F.get(point, F.lit(1)).alias("lat"))
