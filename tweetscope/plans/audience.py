"""The topic's audience from stored daily summaries.

Each day's distinct posters are kept as a theta sketch of at most ``2 ** SKETCH_BITS`` hashes.
Sketches can be united and intersected, so any range of days is answered from them without
reading tweets, and a new day adds a file of its own.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.time import utc_day
from ..operators.relational import with_column_once

#: Up to 16,384 accounts are counted exactly; above, the standard error is about 0.8 %.
SKETCH_BITS = 14


def daily_audience(topic: DataFrame) -> DataFrame:
    """One row for each day with topic tweets: ``day, audience``, a sketch of its posters."""
    rows = with_column_once(topic.select("created_at", F.col("user.id").alias("user_id")), "day", utc_day("created_at"))
    return rows.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.theta_sketch_agg("user_id", SKETCH_BITS).alias("audience"))


def store_audience(topic: DataFrame, path: str) -> None:
    """Write the sketches of all days in ``topic`` to ``path/day=...``; folders of other days stay as they are.

    A day in ``topic`` replaces its stored sketch, so pass all of the day's tweets.
    """
    (daily_audience(topic).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def stored_audience(spark: SparkSession, path: str) -> DataFrame:
    """The stored sketches: ``day, audience``."""
    return spark.read.schema("audience binary, day date").parquet(path).select("day", "audience")


def range_audience(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct and returning accounts of each range of days: ``first_day, last_day, accounts, returning``.

    ``returning`` accounts are also in the equally long period before ``first_day``. Days without a
    sketch add nothing. Each range meets only the sketches of its days.
    """
    length = F.datediff("last_day", "first_day") + 1
    days = F.explode(F.sequence(F.date_sub("first_day", length), F.col("last_day")))
    parts = ranges.select("first_day", "last_day").distinct().withColumn("day", days)
    now = F.col("day") >= F.col("first_day")
    united = parts.join(sketches, "day", "left").groupBy("first_day", "last_day").agg(
        F.theta_union_agg(F.when(now, F.col("audience")), SKETCH_BITS).alias("now"),
        F.theta_union_agg(F.when(~now, F.col("audience")), SKETCH_BITS).alias("before"))
    return united.select(
        "first_day", "last_day", F.theta_sketch_estimate("now").cast("double").alias("accounts"),
        F.theta_sketch_estimate(F.theta_intersection("now", "before")).cast("double").alias("returning"))


def weekly_audience(sketches: DataFrame, days: int = 7) -> DataFrame:
    """:func:`range_audience` of the ``days`` days up to each day that has a sketch."""
    return range_audience(sketches, sketches.select(
        F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day")))
