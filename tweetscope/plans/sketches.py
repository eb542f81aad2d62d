"""Approximate reports that run in bounded memory per task."""

from pyspark.sql import DataFrame, functions as F

from ..functions.text import fold_case
from ..functions.time import utc_day
from ..operators.relational import with_column_once
from ..operators.sketches import approx_distinct, approx_quantiles, heavy_hitters


def approx_distinct_users_by_country(topic: DataFrame) -> DataFrame:
    """Estimated distinct accounts posting topic tweets per country."""
    return topic.groupBy(F.col("place.country_code").alias("country")).agg(
        approx_distinct(F.col("user.id")).alias("approx_users"))


def approx_hashtag_heavy_hitters(tweets: DataFrame, support: float = 0.01,
                                 error: float = 0.001) -> DataFrame:
    """Hashtags (exact text) that may make up ``support`` of all uses, with estimates."""
    uses = tweets.select(F.explode(F.col("entities.hashtags.text")).alias("hashtag"))
    return heavy_hitters(uses, "hashtag", support, error)


def approx_friends_quantiles(tweets: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of authors' friend counts per country."""
    rows = tweets.where(F.col("place.country_code").isNotNull()
                        & F.col("user.friends_count").isNotNull())
    q = rows.groupBy(F.col("place.country_code").alias("country")).agg(
        F.count(F.lit(1)).alias("n"),
        approx_quantiles(F.col("user.friends_count"), [0.5, 0.9]).alias("_q"))
    return q.select("country", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"))


def approx_distinct_hashtags_by_day(tweets: DataFrame) -> DataFrame:
    """Estimated distinct case-folded hashtags per UTC day."""
    dated = with_column_once(tweets.select("created_at", F.col("entities.hashtags.text").alias("_tags")),
                             "day", utc_day("created_at"))
    uses = (dated.where(F.col("day").isNotNull())
            .select("day", F.explode("_tags").alias("tag"))
            .where(F.col("tag").isNotNull()))
    return uses.groupBy("day").agg(approx_distinct(fold_case("tag")).alias("approx_tags"))
