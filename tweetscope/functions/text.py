"""Text predicates and extractions."""

from functools import reduce

from pyspark.sql import Column, functions as F

# Client name: text after the first '>' up to the first '</a>' after it.
CLIENT_PATTERN = r"(?s)^[^>]*>(.*?)</a>"

# A hashtag in a text: letters, marks, digits and underscores, with single hyphens between
# them, after a '#' that no word runs into. One that an ellipsis cuts off doesn't match.
HASHTAG_PATTERN = r"(?<![\p{L}\p{Nd}_])#((?:[\p{L}\p{M}\p{Nd}_]++(?:-[\p{L}\p{M}\p{Nd}_]++)*+))(?!…)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mentions_any(text, keywords) -> Column:
    """True when ``text`` contains any keyword as a case-sensitive literal substring.

    ``%`` and ``_`` in a keyword are matched literally; a null text never matches.
    """
    text = _col(text)
    return reduce(lambda a, b: a | b, [text.contains(F.lit(k)) for k in keywords])


def client_name(source) -> Column:
    """Client app name from the source anchor, falling back on the raw value.

    No HTML unescaping and no trimming; an empty name or a value without the
    ``>...</a>`` pair gives the source unchanged.
    """
    source = _col(source)
    name = F.regexp_extract(source, CLIENT_PATTERN, 1)
    return F.when(source.isNull(), None).when(name == "", source).otherwise(name)


def fold_case(c) -> Column:
    """Unicode lower case, used to merge hashtag spellings."""
    return F.lower(_col(c))


def hashtag_texts(entities) -> Column:
    """The ``text`` of every element of an entities struct's ``hashtags`` array, in order."""
    return _col(entities).getField("hashtags").getField("text")
