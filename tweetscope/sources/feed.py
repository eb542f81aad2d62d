"""Parsing raw landed feed lines.

Each line gets exactly one kind:

* ``blank``      - empty or only spaces, tabs, CR and LF
* ``unparsable`` - not one valid JSON object (cut-off lines, plain text, arrays); keys may repeat
* ``notice``     - an object with a top-level ``delete``, ``limit`` or ``warning`` key
* ``tweet``      - an object whose ``id`` is a JSON integer
* ``bad_type``   - a tweet with a value whose JSON type its schema field cannot
  hold (a string where a number or boolean belongs)
* ``not_tweet``  - any other object

Tweets are read with the declared nested schema, never an inferred one;
the JSON reader's corrupt-record column flags the type mismatches. All of it
is row-local, so the same functions serve batch loads and streams.
"""

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from ..operators.relational import with_column_once
from .schema import TWEET_SCHEMA

CORRUPT = "_corrupt_record"
PARSE_SCHEMA = T.StructType(TWEET_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType(), True)])
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
NOTICE_KEYS = ("delete", "limit", "warning")
#: The values that are read of an object besides those of a tweet.
READ_OF_OBJECTS = ("id variant, delete struct<status struct<id variant, user_id variant>, timestamp_ms variant>, "
                   "limit struct<track variant, timestamp_ms variant>, warning struct<percent_full variant>")
QUARANTINE_KINDS = ("blank", "unparsable", "not_tweet", "bad_type")


def single_json_value(text: Column) -> Column:
    """The line's JSON value as a variant, or null unless it holds exactly one.

    A parser stops after the first complete value and ignores what follows
    ("{...} {...}", "{...}] junk"). So the line is parsed inside an array that
    ends with the line's hash, and both elements must be there.
    """
    mark = F.xxhash64(text)
    values = F.try_variant_get(F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))), "$", "array<variant>")
    complete = (F.size(values) == 2) & (F.try_variant_get(F.try_element_at(values, F.lit(2)), "$", "bigint") == mark)
    return F.when(complete, F.element_at(values, 1))


def repeated_keys_value(text: Column) -> Column:
    """What the loader reads of an object in which some key occurs twice, as a variant; null for other lines.

    Variants take no repeated keys, so the values in question are read by a schema; of a repeated
    key the last value counts. The line stands inside an object that ends with its hash, to tell
    whether anything follows it.
    """
    mark = F.xxhash64(text).cast("string")
    around = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit(',"'), mark, F.lit('":0}')))
    single = F.json_object_keys(text).isNotNull() & (around == F.array(F.lit("v"), mark))
    return F.when(single, F.to_variant_object(F.from_json(text, READ_OF_OBJECTS)))


def line_value(text: Column) -> Column:
    """The line's JSON value as a variant, null unless the line holds exactly one."""
    return F.coalesce(single_json_value(text), repeated_keys_value(text))


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the line's JSON value as the variant ``_json`` and its top-level keys ``_keys``.

    ``_json`` is null unless the line holds exactly one value, ``_keys`` unless that is an object.
    """
    single = with_column_once(lines, "_single", single_json_value(F.col(line)))
    again = F.when(F.col("_single").isNull(), repeated_keys_value(F.col(line)))
    parsed = with_column_once(single, "_again", again)
    keys = F.when(F.col("_again").isNotNull(), F.json_object_keys(line)).otherwise(
        F.map_keys(F.try_variant_get("_single", "$", "map<string,variant>")))
    return parsed.withColumns({"_json": F.coalesce("_single", "_again"), "_keys": keys}).drop("_single", "_again")


def classify(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``kind``, the parsed variant ``_json``, its top-level keys ``_keys``
    and the typed tweet struct ``tweet`` (null unless the line has an integer id).

    Each line is parsed once into a variant; only lines with an integer id are
    parsed again, with the declared schema.
    """
    text = F.col(line)
    staged = parse_lines(lines, line).withColumn("_id_type", F.schema_of_variant(F.try_variant_get("_json", "$.id", "variant")))
    has_integer_id = F.coalesce(F.col("_id_type") == "BIGINT", F.lit(False))
    notice = notice_kind(F.col("_keys")).isNotNull()
    with_tweet = with_column_once(
        staged, "tweet", F.when(has_integer_id, F.from_json(text, PARSE_SCHEMA, PARSE_OPTIONS)))
    kind = (F.when(text.rlike(r"^[ \t\r\n]*$"), "blank")
            .when(F.col("_json").isNull() | F.col("_keys").isNull(), "unparsable")
            .when(notice, "notice")
            .when(~has_integer_id, "not_tweet")
            .when(F.col("tweet").getField(CORRUPT).isNotNull(), "bad_type")
            .otherwise("tweet"))
    return with_tweet.withColumn("kind", kind).drop("_id_type")


def notice_kind(keys: Column) -> Column:
    """The first of delete, limit, warning present among the top-level keys."""
    out = None
    for k in NOTICE_KEYS:
        out = F.when(F.array_contains(keys, k), F.lit(k)) if out is None else out.when(
            F.array_contains(keys, k), F.lit(k))
    return out


def loaded_tweets(classified: DataFrame) -> DataFrame:
    """Loadable tweet lines as full nested tweet records plus line metadata."""
    fields = [F.col("tweet").getField(f.name).alias(f.name) for f in TWEET_SCHEMA.fields]
    return (classified.where(F.col("kind") == "tweet")
            .select("line_id", "received_at", *fields))


def tweet_rows(loaded: DataFrame) -> DataFrame:
    """The flat load columns of a loaded tweet line."""
    return loaded.select(
        "line_id", "received_at", F.col("id").alias("tweet_id"), "created_at",
        F.col("user.id").alias("user_id"), "text", "lang", "retweet_count",
        F.col("place.country_code").alias("country"),
        F.col("retweeted_status.id").alias("retweeted_id"))


def notices(parsed: DataFrame) -> DataFrame:
    """Typed delete, limit and stall-warning notices among parsed or classified lines."""
    v = F.col("_json")

    def get(path, dtype):
        return F.try_variant_get(v, path, dtype)

    rows = parsed.withColumn("notice", notice_kind(F.col("_keys"))).where(F.col("notice").isNotNull())
    return rows.select(
        "line_id", "received_at", F.col("notice").alias("kind"),
        get("$.delete.status.id", "bigint").alias("status_id"),
        get("$.delete.status.user_id", "bigint").alias("user_id"),
        get("$.limit.track", "bigint").alias("track"),
        F.coalesce(get("$.delete.timestamp_ms", "string"),
                   get("$.limit.timestamp_ms", "string")).try_cast("bigint").alias("notice_ms"),
        get("$.warning.percent_full", "bigint").alias("percent_full"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines that load as neither a tweet nor a notice, with the reason, unchanged."""
    return (classified.where(F.col("kind").isin(*QUARANTINE_KINDS))
            .select("line_id", "file_name", "line_no", F.col("kind").alias("reason"), "line"))
