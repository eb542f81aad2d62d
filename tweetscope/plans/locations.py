"""Finding the country of tweets that carry no place tag."""

from pyspark.sql import Column, DataFrame, functions as F

from .. import TOPIC_KEYWORDS
from ..functions.geo import lon_lat
from ..functions.text import fold_case, mentions_any

#: Side of the squares, in degrees, that lead a point to the places near it.
SQUARE = 10


def _square(degrees: Column) -> Column:
    return F.floor(degrees / SQUARE)


def _plain_name(text: Column) -> Column:
    """The text in lower case without outer white space."""
    return fold_case(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def places_by_square(places: DataFrame) -> DataFrame:
    """``square_x, square_y, boxes``: the boxes that reach into each square, smallest first."""
    west, south, east, north = (F.get("bbox", F.lit(at)) for at in range(4))
    boxes = places.select(
        F.struct(((east - west) * (north - south)).alias("area"), "place_id", "country_code",
                 west.alias("west"), south.alias("south"), east.alias("east"), north.alias("north")).alias("box")
    ).where("box.west <= box.east AND box.south <= box.north")
    return (boxes.select("box", F.explode(F.sequence(_square(F.col("box.west")), _square(F.col("box.east"))))
                         .alias("square_x"))
            .select("box", "square_x", F.explode(F.sequence(_square(F.col("box.south")), _square(F.col("box.north"))))
                    .alias("square_y"))
            .groupBy("square_x", "square_y").agg(F.array_sort(F.collect_set("box")).alias("boxes")))


def countries_by_name(places: DataFrame) -> DataFrame:
    """``name, named``: the country code that a country's name or code stands for, if it is only one."""
    names = places.select("country_code", F.explode(F.array("country", "country_code")).alias("name"))
    return (names.groupBy(_plain_name(F.col("name")).alias("name"))
            .agg(F.min("country_code").alias("named"), F.max("country_code").alias("last"))
            .where("named = last").drop("last"))


def locate_tweets(tweets: DataFrame, places: DataFrame, keywords=TOPIC_KEYWORDS) -> DataFrame:
    """The country of every topic tweet and what it was found by.

    The place tag comes first, then the smallest place whose box holds the tweet's
    point, then the last part of the author's profile location. ``found_by`` is
    ``place``, ``point`` or ``profile``; both columns are null where nothing applies.

    Places are gathered by square and by name, so a tweet meets one row of each
    table, and repeated tweets stay repeated. Both tables are as small as the list
    of places, which Spark broadcasts below its size threshold.
    """
    known = places.where(F.col("country_code") != "")
    lon, lat = lon_lat(F.col("coordinates.coordinates"))
    rows = tweets.where(mentions_any(F.col("text"), keywords)).select(
        F.col("id").alias("tweet_id"), F.nullif(F.col("place.country_code"), F.lit("")).alias("tagged"),
        lon.alias("lon"), lat.alias("lat"),
        _plain_name(F.element_at(F.split("user.location", ","), -1)).alias("name"))
    rows = rows.withColumns({"square_x": _square(F.col("lon")), "square_y": _square(F.col("lat"))})
    found = (rows.join(places_by_square(known), ["square_x", "square_y"], "left")
             .join(countries_by_name(known), "name", "left"))
    around = F.filter("boxes", lambda box: F.col("lon").between(box["west"], box["east"])
                      & F.col("lat").between(box["south"], box["north"]))
    found = found.withColumn("pointed", F.get(around, F.lit(0))["country_code"])
    return found.select(
        "tweet_id", F.coalesce("tagged", "pointed", "named").alias("country"),
        F.when(F.col("tagged").isNotNull(), "place").when(F.col("pointed").isNotNull(), "point")
        .when(F.col("named").isNotNull(), "profile").alias("found_by"))
