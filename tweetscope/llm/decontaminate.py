"""Finding benchmark items in documents, also with other names and numbers.

Texts are reduced to templates in which numbers, units and names give way to typed
placeholders. Windows of template words are joined by hash; then the values in the
placeholders are compared: if each value of the item always became the same value in
the document, the passage is the item, verbatim or with new parameters. Windows are also
joined by a hash of their own words, so copies are found however many placeholders they have.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ..operators.shipping import ship_by_value
from .words import WordIds, window_hashes, words_of

ship_by_value(__name__)

UNITS = frozenset("""mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces
pound pounds ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week
weeks month months year years dollar dollars cent cents euro euros percent degree degrees kmh mph volt volts watt
watts""".split())
NUMBER, UNIT, NAME = 1, 2, 3
#: Low bits of a word's number that hold its type, 0 for a plain word; the rest is a hash of the word.
TYPE_BITS = 2
#: Words that often open a sentence and are no names.
OPENERS = frozenset("""a an the this that these those there here he she it we you they i his her its our your their my
what which who whom whose when where why how if then than and or but so as at by for from in into of on to with without
about after before during since until while because although each every all some any no not only one both many most
is are was were be do does did has have had can could should would let find solve give given suppose consider
el la los las un una unos unas en de que si cuando como le les une des du et dans quel quelle qui der die das ein eine
und im wie was wer wenn""".split())
#: log2 of the bits in the filter of item windows that goes to the tasks (2 MB).
FILTER_BITS = 24


def classify(word: bytes) -> int:
    """Hash of the bare word in lower case, with its placeholder type in the low bits.

    The type depends on the word alone, so a passage reads the same after any text. A
    capital makes a name, except of words that often open a sentence.
    """
    text, kind = word.decode("utf-8"), 0
    bare = text.strip(".,;:!?()\"'")
    if not bare.isalpha():  # few words need the expressions
        bare = re.sub(r"^[\W_]+|[\W_]+$", "", text)
        if re.fullmatch(r"\d[\d.,:/-]*[^\W\d]{0,3}", bare):
            kind = NUMBER
    plain = bare.lower()
    if plain in UNITS:
        kind = UNIT
    elif not kind and bare[:1].isupper() and plain not in OPENERS:
        kind = NAME
    return xxhash.xxh3_64_intdigest(plain.encode()) >> TYPE_BITS << TYPE_BITS | kind


class Templates:
    """Template words of texts and the values behind their placeholders."""

    def __init__(self):
        self.classes = WordIds(classify)

    def windows(self, text: str | None, sizes: list[int], wanted=None) -> list[tuple]:
        """``size, at, hash, slots`` of all windows by their words, and of templates.

        Windows by their words have no slots. Templates are windows with placeholders and
        at least as many plain words; their slots are the hashed values of the placeholders
        in order. ``wanted`` tells from the hashes which windows to keep.
        """
        marked = self.classes.ids(words_of(text))
        literal, kind = marked >> np.uint64(TYPE_BITS), marked & np.uint64((1 << TYPE_BITS) - 1)
        slot = kind > 0
        ids, before = np.where(slot, kind, literal), np.append(0, np.cumsum(slot))
        found = []
        for size in sizes:
            exact, hashes = window_hashes(literal, size), window_hashes(ids, size)
            slots = (before[size:] - before[:-size])[:len(hashes)]
            same, keep = np.full(len(exact), True), (slots > 0) & (slots * 2 <= size)
            if wanted is not None:
                same, keep = wanted(exact), keep & wanted(hashes)
            found += [(size, at, exact[at].view("i8"), literal[:0].view("i8")) for at in np.flatnonzero(same).tolist()]
            for at in np.flatnonzero(keep).tolist():
                found.append((size, at, hashes[at].view("i8"), literal[at:at + size][slot[at:at + size]].view("i8")))
        return found


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item, size, at, hash, slots``; an item shorter than a window is one window."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates()
        for frame in frames:
            rows = [(item, *row) for item, text in zip(frame["item"], frame["text"])
                    for row in templates.windows(text, [min(window, len(words_of(text)))] if words_of(text) else [])]
            yield pd.DataFrame(rows, columns=["item", "size", "at", "hash", "slots"])

    kind = items.schema["item"].dataType.simpleString()
    return items.mapInPandas(cut, f"item {kind}, size int, at int, hash bigint, slots array<bigint>").distinct()


def _window_filter(windows: DataFrame) -> tuple[list[int], np.ndarray]:
    """The window sizes in use and a bitmap of window hashes, both of bounded size."""
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    cell = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    filled = windows.select(F.shiftright(cell, 3).alias("byte"), F.pow(
        F.lit(2), F.pmod(cell, F.lit(8))).cast("int").alias("bit"))
    bitmap = np.zeros(1 << (FILTER_BITS - 3), "u1")
    for row in filled.groupBy("byte").agg(F.bit_or("bit").alias("bits")).collect():
        bitmap[row["byte"]] = row["bits"]
    return sizes, bitmap


def benchmark_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id",
                    text: str = "text", window: int = 8, coverage: float = 0.5,
                    mixed_coverage: float = 0.6) -> DataFrame:
    """Which documents contain which benchmark items.

    An item is found if windows of ``window`` template words that cover at least
    ``coverage`` of its windows occur in the document, and in each stretch every name,
    number and unit of the item has one value. Of a stretch in which one has several, the
    windows that equal the item's word for word count; an item found only with their help
    needs ``mixed_coverage``. Returns ``key, version, item,
    coverage, verbatim``, one row for each pair found; ``version`` is a hash of the
    document's text, ``verbatim`` says that all those values are the item's own. Null
    and empty texts contain nothing and are found nowhere; rows that repeat an item or
    a document count once.

    Only document windows that pass a bitmap of the items' windows leave the scan. The
    bitmap has a fixed size, so with very many items more windows are joined in vain.
    """
    known = _item_windows(items.select(F.col(item).alias("item"), F.col(text).cast("string").alias("text")), window)
    sizes, bitmap = _window_filter(known)

    def wanted(hashes: np.ndarray) -> np.ndarray:
        cells = hashes >> np.uint64(64 - FILTER_BITS)
        return (bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype("u1") & 1) > 0

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates()
        for frame in frames:
            rows = [(key_, version, *row) for key_, version, body in zip(frame["id"], frame["version"], frame["text"])
                    for row in templates.windows(body, sizes, wanted)]
            yield pd.DataFrame(rows, columns=["id", "version", "size", "place", "hash", "found"])

    rows = docs.select(F.col(key).alias("id"), F.xxhash64(F.col(text).cast("string")).alias("version"),
                       F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    windows = rows.mapInPandas(
        search, f"id {kind}, version bigint, size int, place int, hash bigint, found array<bigint>")
    stretches = (windows.join(known, ["size", "hash"])
                 .groupBy("id", "version", "item", (F.col("place") - F.col("at")).alias("shift"))
                 .agg(F.collect_set("at").alias("at"), F.collect_set(F.when(F.size("slots") == 0, F.col("at"))).alias("same"),
                      F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "found")))).alias("pairs")))
    steady = F.size(F.array_distinct(F.transform("pairs", lambda pair: pair["slots"]))) == F.size("pairs")

    def places(column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(column))))

    totals = known.groupBy("item").agg(F.count_distinct("at").alias("windows"))
    return (stretches.groupBy("id", "version", "item").agg(
                places(F.when(steady, F.col("at"))).alias("steady"),
                places(F.when(steady, F.col("at")).otherwise(F.col("same"))).alias("matched"),
                (places("same") == places("at")).alias("verbatim"))
            .join(totals, "item").withColumn("coverage", F.col("matched") / F.col("windows"))
            .where((F.col("steady") / F.col("windows") >= coverage) | (F.col("coverage") >= mixed_coverage))
            .select(F.col("id").alias(key), "version", F.col("item").alias(item), "coverage", "verbatim"))


def drop_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id",
               text: str = "text", **options) -> DataFrame:
    """The documents in which :func:`benchmark_leaks` finds no item, with all their columns."""
    leaks = benchmark_leaks(docs, items, key, item, text, **options).select(
        F.col(key).alias("_leaked"), F.col("version").alias("_version")).distinct()
    return docs.join(leaks, docs[key].eqNullSafe(F.col("_leaked"))
                     & (F.xxhash64(docs[text].cast("string")) == F.col("_version")), "left_anti")
