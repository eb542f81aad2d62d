"""Words and hashtags that tell where the topic is heading."""

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.text import fold_case
from ..operators.relational import rank_within
from ..session import checkpoint_base

#: Links, and handles with their @.
NOT_WORDS = r"(?U)https?://\S*|@[\p{L}\p{Nd}_]+"
#: A run of letters, combining marks and digits that has a letter.
WORD = r"[\p{M}\p{Nd}]*\p{L}[\p{L}\p{M}\p{Nd}]*"


def words(text: Column) -> Column:
    """The distinct lower-case words of a text, without links and handles."""
    found = F.regexp_extract_all(F.regexp_replace(text, NOT_WORDS, " "), F.lit(WORD), F.lit(0))
    return F.array_distinct(F.transform(found, fold_case))


def distinctive_words(topic: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of each country that many of its accounts and few other countries use.

    A word scores its accounts in the country times the logarithm of how rare it is
    among countries. Accounts count once, however often they write. A word has at
    most one row per country when countries are counted.
    """
    tagged = topic.where(F.col("place.country_code") != "").select(
        F.col("place.country_code").alias("country"), F.col("user.id").alias("user_id"), "text")
    all_countries = tagged.agg(F.countDistinct("country")).first()[0]
    uses = tagged.where(F.col("user_id").isNotNull()).select(
        "country", "user_id", F.explode(words(F.col("text"))).alias("word"))
    counted = uses.groupBy("country", "word").agg(F.countDistinct("user_id").alias("accounts"))
    countries = F.count(F.lit(1)).over(Window.partitionBy("word"))
    scored = counted.withColumn("countries", countries).withColumn("score", F.round(
        F.col("accounts") * F.log((all_countries + 1) / (F.col("countries") + 1)), 6))
    ranked = rank_within(scored, "country", n, F.desc("score"), F.asc("word"), name="word_rank")
    return ranked.select("country", "word", F.col("word_rank").cast("int"), "accounts", "score")


def hashtag_rules(tweets: DataFrame, min_baskets: int = 5, min_support: float = 0.001,
                  min_confidence: float = 0.1) -> DataFrame:
    """Which hashtags come with which others in original tweets.

    A basket is the distinct lower-case tags of one tweet id. Sets of tags in at least
    ``min_baskets`` baskets and the share ``min_support`` of all are found by Spark's
    FP-growth, which spreads the baskets by tag. Each rule has one implied tag.
    """
    spark = tweets.sparkSession
    uses = (tweets.where(F.col("retweeted_status").isNull() & F.col("id").isNotNull())
            .select("id", F.explode("entities.hashtags.text").alias("tag")).where(F.col("tag").isNotNull()))
    checkpoint_base(spark)
    baskets = uses.groupBy("id").agg(F.collect_set(fold_case("tag")).alias("items")).select("items").checkpoint()
    total = baskets.count()
    least = max(min_baskets, math.ceil(Decimal(str(min_support)) * total))
    # Half a basket below the least count, so that rounding the share cannot raise it.
    share = min(1.0, (least - 0.5) / max(total, 1))
    rules = FPGrowth(minSupport=share, minConfidence=min_confidence).fit(baskets).associationRules
    return rules.select(
        F.array_join(F.array_sort("antecedent"), " ").alias("given_tags"),
        F.get("consequent", F.lit(0)).alias("implied"),
        F.round(F.col("support") * total).cast("bigint").alias("baskets"), "confidence", "lift",
    ).where(F.col("baskets") >= least)
