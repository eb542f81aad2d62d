"""Column expressions built from Spark's own functions, so they stay in codegen."""

from .text import client_name, fold_case, hashtag_texts, mentions_any
from .time import decimal_hour, minute_of_day, parse_tweet_time, signup_year, utc_day
from .geo import lon_lat, mercator_x, mercator_y, grid_cell
from .shares import rounded_pct, verification_label

__all__ = [
    "client_name", "fold_case", "hashtag_texts", "mentions_any", "decimal_hour", "minute_of_day",
    "parse_tweet_time", "signup_year", "utc_day", "lon_lat", "mercator_x", "mercator_y",
    "grid_cell", "rounded_pct", "verification_label",
]
