"""Ranked search: the best documents for each item, by exact whole-number scores.

The items' words are few, the documents many. Items go into tiles, each with a compact
vocabulary and a matrix of word weights; a task turns its documents into tiles of word
impacts, and one matrix product scores a tile of items against a tile of documents. The
products are whole numbers in double precision. Where a sum could pass 2 ** 53 the
vocabulary is cut into slices that cannot, and the slices are added as integers, so
scores are exact and ties are real.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..operators.shipping import ship_by_value

ship_by_value(__name__)

#: Impacts stay below a million, so weights that add up to this keep sums below 2 ** 53.
EXACT_WEIGHT = 2 ** 53 // 10 ** 6
#: Items searched for in one pass over the documents, by the bytes of their texts.
PASS_BYTES = 1 << 20
#: Cells of a tile of items, and documents of a tile.
TILE_CELLS, TILE_DOCUMENTS = 1 << 18, 256
#: Ranges of documents whose best are merged before those of all.
MERGE_RANGES = 64

#: Letters, digits and all characters beyond ASCII make terms; only A to Z are folded.
TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).translate(
    bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


@dataclass
class ItemTile:
    """Some items, where each term stands in their vocabulary (-1: nowhere), and slices of their weights."""

    items: np.ndarray
    place: np.ndarray
    slices: list[tuple[int, int, np.ndarray]]

    def scores(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, width: int) -> np.ndarray:
        """Items by documents: the score of ``width`` documents, given as sparse impacts."""
        at = self.place[terms]
        known = at >= 0
        tile = np.zeros((self.slices[-1][1], width))
        tile[at[known], documents[known]] = impacts[known]
        total = np.zeros((len(self.items), width), "i8")
        for start, end, weights in self.slices:
            total += (weights @ tile[start:end]).astype("i8")
        return total


def exact_slices(weights: np.ndarray, most: int) -> list[tuple[int, int, np.ndarray]]:
    """Cut columns into slices in which no row adds up to more than ``most``.

    A single weight above ``most`` is split into parts over the same column.
    """
    slices, start, sums = [], 0, np.zeros(len(weights))
    rest = weights.copy()
    for column in range(weights.shape[1]):
        while rest[:, column].max() > most:
            part = np.minimum(rest[:, column:column + 1], most)
            slices.append((column, column + 1, part))
            rest[:, column:column + 1] -= part
        if (sums + rest[:, column]).max() > most:
            slices.append((start, column, rest[:, start:column]))
            start, sums = column, np.zeros(len(weights))
        sums = sums + rest[:, column]
    return slices + [(start, weights.shape[1], rest[:, start:])]


def item_tiles(items: list[dict[int, int]], weight: np.ndarray, most: int = EXACT_WEIGHT) -> list[ItemTile]:
    """Tiles of items, which are given as the number of times each term occurs."""
    groups: list[list[int]] = []
    vocabulary: set[int] = set()
    for at, counts in enumerate(items):
        wider = vocabulary | counts.keys()
        if not groups or (len(groups[-1]) + 1) * len(wider) > TILE_CELLS:
            groups.append([])
            wider = set(counts)
        groups[-1].append(at)
        vocabulary = wider
    tiles = []
    for group in groups:
        known = np.unique(np.fromiter((term for at in group for term in items[at]), "i8"))
        if not len(known):
            continue
        place = np.full(len(weight), -1, "i4")
        place[known] = np.arange(len(known))
        weights = np.zeros((len(group), len(known)))
        for row, at in enumerate(group):
            terms = np.fromiter(items[at], "i8", len(items[at]))
            weights[row, place[terms]] = weight[terms] * np.fromiter(items[at].values(), "i8", len(terms))
        tiles.append(ItemTile(np.array(group), place, exact_slices(weights, most)))
    return tiles


class Best:
    """The best documents of each item so far; equal scores go to the smaller key."""

    def __init__(self, items: int, k: int):
        self.k, self.floor = k, np.ones(items, "i8")
        self.item = self.key = self.score = np.empty(0, "i8")

    def add(self, items: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        """Take in a tile of scores. Whatever equals an item's last place is looked at too."""
        row, column = np.nonzero(scores >= self.floor[items][:, None])
        if not len(row):
            return
        item = np.concatenate((self.item, items[row]))
        key, score = np.concatenate((self.key, keys[column])), np.concatenate((self.score, scores[row, column]))
        order = np.lexsort((key, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.item, kept = item[place < self.k], order[place < self.k]
        self.key, self.score = key[kept], score[kept]
        last = place[place < self.k] == self.k - 1
        self.floor[self.item[last]] = self.score[last]


def term_statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents that have terms, all their terms, and the documents that hold each known term."""
    size = len(vocabulary)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(size + 2, "i8")
        for frame in frames:
            for text in frame["text"]:
                terms = terms_of(text)
                totals[size] += bool(terms)
                totals[size + 1] += len(terms)
                held = set(filter(vocabulary.__contains__, terms))
                totals[np.fromiter(map(vocabulary.__getitem__, held), "i8", len(held))] += 1
        there = np.flatnonzero(totals)
        yield pd.DataFrame({"term": there, "documents": totals[there]})

    totals = np.zeros(size + 2, "i8")
    for row in docs.select("text").mapInPandas(count, "term bigint, documents bigint").groupBy("term").agg(
            F.sum("documents").alias("documents")).collect():
        totals[row["term"]] = row["documents"]
    return int(totals[size]), int(totals[size + 1]), totals[:size]


def _best_documents(docs: DataFrame, names: list, texts: list[str | None], kind: str, k: int, most: int) -> DataFrame:
    """``item, id, score``: each task's best documents for some items, with ``part``, a range of tasks."""
    vocabulary: dict[bytes, int] = {}
    items = []
    for text in texts:
        counts: dict[int, int] = {}
        for term in terms_of(text):
            at = vocabulary.setdefault(term, len(vocabulary))
            counts[at] = counts.get(at, 0) + 1
        items.append(counts)
    documents, terms, holders = term_statistics(docs, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holders.tolist()], "i8")
    tiles = item_tiles(items, weight, most)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(names), k)
        for frame in frames:
            for start in range(0, len(frame), TILE_DOCUMENTS):
                part = frame.iloc[start:start + TILE_DOCUMENTS]
                found, impacts, width = [], [], []
                for text in part["text"]:
                    words = terms_of(text)
                    held = list(filter(vocabulary.__contains__, words))
                    ids, times = np.unique(np.fromiter(map(vocabulary.__getitem__, held), "i8", len(held)), return_counts=True)
                    length = 75 + 25 * len(words) * documents // max(terms, 1)
                    found.append(ids)
                    impacts.append(1_000_000_000 * times // (1000 * times + 12 * length))
                    width.append(len(ids))
                columns = np.repeat(np.arange(len(part)), width)
                keys = part["id"].to_numpy("i8")
                for tile in tiles:
                    best.add(tile.items, keys, tile.scores(np.concatenate(found), columns, np.concatenate(impacts), len(part)))
        yield pd.DataFrame({"item": [names[at] for at in best.item.tolist()], "id": best.key, "score": best.score})

    return docs.mapInPandas(search, f"item {kind}, id bigint, score bigint").withColumn(
        "part", F.spark_partition_id() % MERGE_RANGES)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", item: str = "item_id",
                   text: str = "text", most: int = EXACT_WEIGHT) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item, rank, key, score``.

    A term's weight falls with the documents that hold it; its impact grows with its
    occurrences in a document and falls with the document's length. A score adds weight times
    impact over the item's terms, repeats included. Only scores above 0 count; ranks start at 1
    and equal scores go by ascending key. Keys of documents are whole numbers; rows without one
    are left out, rows that repeat one are documents of their own. Null and empty texts have no
    terms. If an item's key repeats, the least of its texts counts. Items are taken in passes
    of about ``PASS_BYTES`` of text, so no task or driver holds more of them at once.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    asked = items.groupBy(F.col(item).alias("item")).agg(F.min(F.col(text).cast("string")).alias("text"))
    kind = asked.schema["item"].dataType.simpleString()
    passes = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = None
    for at in range(passes):
        some = asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == at).collect()
        part = _best_documents(rows, [row["item"] for row in some], [row["text"] for row in some], kind, k, most)
        found = part if found is None else found.unionByName(part)
    for group in ("item, part", "item"):
        found = found.withColumn("rank", F.expr(
            f"row_number() OVER (PARTITION BY {group} ORDER BY score DESC, id)")).where(F.col("rank") <= k)
    return found.select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")
