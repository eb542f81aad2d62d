"""How the topic develops: counts at every level, changes of volume, and the order in which tags spread."""

import math
from itertools import accumulate

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, functions as F

from ..functions.text import fold_case, hashtag_texts
from ..functions.time import parse_tweet_time, utc_day
from ..operators.graph import checkpointed
from ..operators.relational import with_column_once
from ..operators.shipping import ship_by_value
from .activity import daily_country_counts

ship_by_value(__name__)

LEVELS = ("day", "country", "lang")


def topic_counts_by_level(topic: DataFrame) -> DataFrame:
    """Topic tweets and accounts for each subset of day, country and language.

    Returns ``level, day, country, lang, tweet_count, user_count``. ``level`` names the columns that
    the row is counted by (``all`` for none); the others are null in it, whereas a null in a column
    of the level stands for tweets without that value. Every level is counted by account first, so
    distinct accounts need no rows beyond one for each account and combination.
    """
    rows = with_column_once(
        topic.select("created_at", F.col("place.country_code").alias("country"), "lang", F.col("user.id").alias("user_id")),
        "day", utc_day("created_at")).select(*LEVELS, "user_id")
    single = rows.groupBy(*LEVELS, "user_id").agg(F.count(F.lit(1)).alias("tweets"))
    sets = [[name for at, name in enumerate(LEVELS) if chosen >> at & 1] for chosen in range(2 ** len(LEVELS))]
    counted = single.groupingSets([[*names, "user_id"] for names in sets], *LEVELS, "user_id").agg(
        F.sum("tweets").alias("tweets"), *[(F.grouping(name) == 0).alias(f"by_{name}") for name in LEVELS])
    names = F.array_compact(F.array(*[F.when(F.col(f"by_{name}"), name) for name in LEVELS]))
    level = F.coalesce(F.nullif(F.array_join(names, ","), F.lit("")), F.lit("all"))
    return counted.groupBy(level.alias("level"), *LEVELS).agg(
        F.sum("tweets").alias("tweet_count"), F.count("user_id").alias("user_count"))


def level_starts(counts: list[int], penalty: float = 3.0, same: float = 1e-9) -> list[int]:
    """Where each level of a series starts: the cut into stretches of the least cost.

    The cost is the squared distance of all counts from the mean of their stretch, and for each cut
    ``penalty * ln(n) * v`` with v half the mean squared step between neighbours. Costs that differ
    by less than the share ``same`` are equal; then fewer cuts win, then earlier ones.
    """
    n = len(counts)
    steps = [(after - before) ** 2 for before, after in zip(counts, counts[1:])]
    price = penalty * math.log(n) * sum(steps) / len(steps) / 2 if steps else 0.0
    sums, squares = [0, *accumulate(counts)], [0, *accumulate(count * count for count in counts)]
    best: list[tuple[float, list[int]]] = [(-price, [])]
    for end in range(1, n + 1):
        chosen = None
        for start in range(end):
            size, total = end - start, sums[end] - sums[start]
            spread = (size * (squares[end] - squares[start]) - total * total) / size
            cost, starts = best[start][0] + price + spread, [*best[start][1], start]
            if chosen is None or cost < chosen[0] - same * abs(chosen[0]) or (
                    abs(cost - chosen[0]) <= same * abs(chosen[0]) and (len(starts), starts) < (len(chosen[1]), chosen[1])):
                chosen = cost, starts
        best.append(chosen)
    return best[n][1]


def topic_change_points(topic: DataFrame) -> DataFrame:
    """Stretches of days in which each country's topic volume kept its level.

    Returns ``country, first_day, last_day, mean_count``. A country's series has every day on which any
    country has topic tweets, with 0 where it has none itself; see :func:`level_starts` for the cuts.
    A task gets the series of one country, one number for each day.
    """
    counts = daily_country_counts(topic).select("day", "country", "tweet_count")
    counts = counts.groupBy("country").agg(F.map_from_entries(F.collect_list(F.struct("day", "tweet_count"))).alias("counts"))
    days = topic.select(utc_day("created_at").alias("day")).where(F.col("day").isNotNull()).distinct().agg(
        F.array_sort(F.collect_list("day")).alias("days"))

    def stretches(frames):
        for frame in frames:
            rows = []
            for country, days, series in zip(frame["country"], frame["days"], frame["series"]):
                series = [int(count) for count in series]
                starts = level_starts(series)
                for start, end in zip(starts, [*starts[1:], len(series)]):
                    rows.append((country, days[start], days[end - 1], sum(series[start:end]) / (end - start)))
            yield pd.DataFrame(rows, columns=["country", "first_day", "last_day", "mean_count"])

    series = F.transform("days", lambda day: F.coalesce(F.try_element_at("counts", day), F.lit(0)))
    # ``days`` is a single row.
    return counts.crossJoin(F.broadcast(days)).select("country", "days", series.alias("series")).mapInPandas(
        stretches, "country string, first_day date, last_day date, mean_count double")


def hashtag_sequences(tweets: DataFrame, min_accounts: int = 5, min_share: float = 0.01) -> DataFrame:
    """Orders in which accounts take up hashtags: ``tags, length, accounts, share``.

    An account takes a tag up when it first uses it, in any case. It follows a sequence of two or more
    tags if it took up each strictly later than the one before. Sequences need at least ``min_accounts``
    followers and the share ``min_share`` of all accounts with a tag. They are grown from frequent
    shorter ones by prefix projection.
    """
    uses = tweets.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"), "created_at", F.explode(hashtag_texts(F.col("entities"))).alias("tag"))
    timed = with_column_once(uses.where(F.col("tag").isNotNull()), "used_at", parse_tweet_time("created_at")).where(
        F.col("used_at").isNotNull())
    firsts = timed.groupBy("user_id", fold_case("tag").alias("tag")).agg(F.min("used_at").alias("used_at"))
    moments = firsts.groupBy("user_id", "used_at").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    sequences = checkpointed(moments.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("used_at", "tags"))).alias("moments")).select(F.col("moments.tags").alias("sequence")))
    accounts = sequences.count()
    least = max(min_accounts, math.ceil(min_share * accounts - 1e-9))
    if least > accounts:
        return tweets.sparkSession.createDataFrame([], "tags string, length int, accounts bigint, share double")
    # Half an account less, so that rounding cannot raise the limit.
    found = PrefixSpan(minSupport=(least - 0.5) / accounts, maxPatternLength=2 ** 31 - 1).findFrequentSequentialPatterns(sequences)
    single = F.forall("sequence", lambda tags: F.size(tags) == 1)
    return found.where(single & (F.size("sequence") > 1)).select(
        F.array_join(F.flatten("sequence"), " ").alias("tags"), F.size("sequence").alias("length"),
        F.col("freq").alias("accounts"), (F.col("freq") / accounts).alias("share"))
