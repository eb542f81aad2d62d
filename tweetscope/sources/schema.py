"""Declared schemas of the tweet archive, the landing feed, profiles and places.

Declaring the schema avoids an inference pass over the input, makes a missing
nested struct read as null instead of failing analysis, and lets the JSON
reader flag values whose JSON type does not fit their field.
"""

from pyspark.sql import types as T


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, B, D, I = T.StringType(), T.LongType(), T.BooleanType(), T.DoubleType(), T.IntegerType()

USER = _struct(
    ("id", L), ("id_str", S), ("name", S), ("screen_name", S), ("location", S),
    ("verified", B), ("followers_count", L), ("friends_count", L), ("created_at", S),
)
PLACE = _struct(
    ("id", S), ("place_type", S), ("name", S), ("full_name", S),
    ("country_code", S), ("country", S),
)
COORDINATES = _struct(("type", S), ("coordinates", T.ArrayType(D)))
HASHTAG = _struct(("text", S), ("indices", T.ArrayType(I)))
MENTION = _struct(("id", L), ("id_str", S), ("screen_name", S))
ENTITIES = _struct(("hashtags", T.ArrayType(HASHTAG)), ("user_mentions", T.ArrayType(MENTION)))
EXTENDED = _struct(("full_text", S), ("entities", ENTITIES))
RETWEETED = _struct(
    ("id", L), ("created_at", S), ("retweet_count", L), ("favorite_count", L),
    ("user", _struct(("id", L), ("id_str", S), ("screen_name", S))),
)

TWEET_SCHEMA = _struct(
    ("id", L), ("id_str", S), ("created_at", S), ("timestamp_ms", S), ("text", S),
    ("truncated", B), ("source", S), ("lang", S), ("retweet_count", L),
    ("favorite_count", L), ("in_reply_to_status_id", L), ("in_reply_to_user_id", L),
    ("in_reply_to_screen_name", S), ("user", USER), ("place", PLACE),
    ("coordinates", COORDINATES), ("entities", ENTITIES), ("extended_tweet", EXTENDED),
    ("retweeted_status", RETWEETED),
)

FEED_LINE_SCHEMA = _struct(
    ("line_id", L), ("file_name", S), ("line_no", L),
    ("received_at", T.TimestampNTZType()), ("line", S),
)

PROFILE_SCHEMA = _struct(
    ("user_id", L), ("fetched_at", T.TimestampNTZType()), ("screen_name", S), ("name", S),
    ("location", S), ("description", S), ("verified", B), ("protected", B),
    ("followers_count", L), ("friends_count", L), ("statuses_count", L),
    ("created_at", S), ("lang", S),
)

PLACE_TABLE_SCHEMA = _struct(
    ("place_id", S), ("place_type", S), ("name", S), ("full_name", S),
    ("country_code", S), ("country", S), ("bbox", T.ArrayType(D)),
)
