"""Reading tweet timestamps.

Tweets carry time as text, ``Wed Mar 18 03:04:25 +0000 2020``, and an older
export uses ISO-8601, ``2020-03-18T03:04:25.665Z``. Both are read as UTC wall
clock into ``TIMESTAMP_NTZ``, so results do not depend on the session time zone.
Spark cannot parse the weekday pattern, so the text is validated by one regular
expression and rebuilt as ``yyyy-MM-dd HH:mm:ss`` before a ``try_cast``; an
impossible date gives null instead of an error under ANSI mode.
"""

from pyspark.sql import Column, functions as F

# Month abbreviations in calendar order, as written by the tweet format.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

TWEET_TIME_PATTERN = (
    r"^[A-Za-z]{3} (" + "|".join(MONTHS) + r") \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$"
)
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"
MINUTE_PATTERN = r"^\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_number(abbrev: Column) -> Column:
    # Position of the abbreviation in "JanFeb...Dec" is 1, 4, 7, ...
    return ((F.instr(F.lit("".join(MONTHS)), abbrev) + 2) / 3).cast("int")


def parse_tweet_time(c) -> Column:
    """Creation time as ``TIMESTAMP_NTZ`` (UTC wall clock), or null.

    Accepts ``EEE MMM dd HH:mm:ss +0000 yyyy`` (the weekday is not checked
    against the date) and ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction and
    an optional trailing ``Z``. Anything else, including impossible dates, is null.
    """
    c = _col(c)
    tweet_form = F.concat(
        F.substring(c, 27, 4), F.lit("-"),
        F.lpad(_month_number(F.substring(c, 5, 3)).cast("string"), 2, "0"), F.lit("-"),
        F.substring(c, 9, 2), F.lit(" "), F.substring(c, 12, 8),
    )
    iso_form = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
    text = (F.when(c.rlike(TWEET_TIME_PATTERN), tweet_form)
            .when(c.rlike(ISO_TIME_PATTERN), iso_form))
    return F.try_cast(text, "timestamp_ntz") if hasattr(F, "try_cast") else text.try_cast("timestamp_ntz")


def tweet_time_text(ntz) -> Column:
    """A UTC wall clock as ``EEE MMM dd HH:mm:ss +0000 yyyy``, without its fraction."""
    ntz = _col(ntz)
    text = ntz.cast("string")
    return F.when(ntz.isNotNull(), F.concat_ws(
        " ", F.get(F.array(*map(F.lit, WEEKDAYS)), F.weekday(ntz)),
        F.get(F.array(*map(F.lit, MONTHS)), F.month(ntz) - 1), F.substring(text, 9, 2),
        F.substring(text, 12, 8), F.lit("+0000"), F.substring(text, 1, 4)))


def hour_start(ntz) -> Column:
    """A ``TIMESTAMP_NTZ`` truncated to its hour, from calendar parts (zone-free)."""
    ntz = _col(ntz)
    return F.make_timestamp_ntz(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz),
                                F.lit(0), F.lit(0).cast("decimal(8,6)"))


def utc_day(c) -> Column:
    """UTC calendar date of a tweet time text, or null when it does not read."""
    return F.to_date(parse_tweet_time(c))


def minute_of_day(created_at) -> Column:
    """``HH:mm`` taken as characters 12-16 of the time text (both formats)."""
    return F.substring(_col(created_at), 12, 5)


def decimal_hour(minute) -> Column:
    """``HH:mm`` as hours + minutes / 60; null unless the text is exactly that shape."""
    minute = _col(minute)
    value = (F.substring(minute, 1, 2).cast("int")
             + F.substring(minute, 4, 2).cast("int") / F.lit(60.0))
    return F.when(minute.rlike(MINUTE_PATTERN), value)


def signup_year(created_at) -> Column:
    """Four characters of year (27-30) of the tweet time format, kept as text."""
    return F.substring(_col(created_at), 27, 4)


_DAY_MICROS = 86_400_000_000


def utc_epoch_micros(ntz) -> Column:
    """Microseconds since the epoch of a UTC wall-clock ``TIMESTAMP_NTZ``.

    Built from the calendar parts, which are independent of the session zone
    (timestamp arithmetic on NTZ values would cross daylight-saving gaps of
    the session zone).
    """
    ntz = _col(ntz)
    seconds = F.date_part(F.lit("SECOND"), ntz)
    return (F.unix_date(ntz.cast("date")).cast("bigint") * _DAY_MICROS
            + F.hour(ntz).cast("bigint") * 3_600_000_000
            + F.minute(ntz).cast("bigint") * 60_000_000
            + (seconds * 1_000_000).cast("bigint"))


def utc_instant(ntz) -> Column:
    """The instant (``TIMESTAMP``) of a UTC wall-clock ``TIMESTAMP_NTZ``, whatever the session zone."""
    return F.timestamp_micros(utc_epoch_micros(ntz))


def utc_wall_clock(instant) -> Column:
    """The UTC wall clock (``TIMESTAMP_NTZ``) of an instant, whatever the session zone."""
    micros = F.unix_micros(_col(instant))
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("int")
    rest = micros - days.cast("bigint") * _DAY_MICROS
    day = F.date_from_unix_date(days)
    seconds = (F.pmod(rest, F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                (rest / F.lit(3_600_000_000)).cast("int"),
                                F.pmod((rest / F.lit(60_000_000)).cast("bigint"), F.lit(60)).cast("int"),
                                seconds)
