"""Removing passages that an earlier document already has.

A passage is a window of consecutive words. Exact grouping of every window would
shuffle the corpus many times over, so a count-min sketch goes first. Each window is
represented by an anchor, the least hash among its short word runs; equal windows
have equal anchors, and neighbouring windows mostly share theirs, so there is about
one anchor for twenty words. Partitions sketch the documents of each anchor, the
merged sketch never counts too low, and only windows whose anchor may occur in two
documents are grouped exactly. The sketch has a fixed size: on a corpus too large for
it, more windows are grouped than need be, and the result is the same.
"""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..operators.shipping import ship_by_value
from .words import WordIds, mixed, window_hashes, words_of

ship_by_value(__name__)

SKETCH_ROWS = 2
SLICE_BITS = 20


def window_anchors(ids: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window: its least hash of runs of a sixth of its words."""
    run = max(1, window // 6)
    hashes = window_hashes(ids, run)
    span, width = window - run + 1, 1
    if len(hashes) < span:
        return np.empty(0, "u8")
    while width * 2 <= span:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    return np.minimum(hashes[:len(hashes) - (span - width)], hashes[span - width:])


def sketch_cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each anchor in every row of the sketch; rows follow each other."""
    return [(mixed(anchors + np.uint64(row + 1)) >> np.uint64(64 - bits)) + np.uint64(row << bits)
            for row in range(SKETCH_ROWS)]


def repeated_anchors(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """Sketch the anchors of ``docs`` (``text``): one bit for each cell that two documents hit.

    A partition sends the cells it has hit, each at most twice, in slices of the
    sketch. Slices are merged as they arrive, so a task holds counts of at most the
    sketch's size however many partitions there are. The merged bits, 2 ** (bits - 2)
    bytes, go to the tasks of the second pass.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, counts = WordIds(), np.zeros(SKETCH_ROWS << bits, "u1")
        for frame in frames:
            anchors = [np.unique(window_anchors(ids.ids(words_of(text)), window)) for text in frame["text"]]
            for cells in sketch_cells(np.concatenate([np.empty(0, "u8"), *anchors]), bits):
                cells, hits = np.unique(cells, return_counts=True)
                counts[cells] = np.minimum(counts[cells] + hits, 2)
        for start in range(0, len(counts), 1 << SLICE_BITS):
            part = counts[start:start + (1 << SLICE_BITS)]
            if part.any():
                yield pd.DataFrame({"slice": [start >> SLICE_BITS], "counts": [zlib.compress(part.tobytes(), 1)]})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, np.ndarray] = {}
        for frame in frames:
            for place, packed in zip(frame["slice"], frame["counts"]):
                part = np.frombuffer(zlib.decompress(packed), "u1")
                merged[place] = np.minimum(merged[place] + part, 2) if place in merged else part
        for place, counts in merged.items():
            yield pd.DataFrame({"slice": [place], "repeated": [np.packbits(counts > 1).tobytes()]})

    slices = max(1, (SKETCH_ROWS << bits) >> SLICE_BITS)
    parts = (docs.select("text").mapInPandas(count, "slice int, counts binary")
             .repartition(slices, "slice").mapInPandas(merge, "slice int, repeated binary"))
    found = np.zeros((SKETCH_ROWS << bits) // 8, "u1")
    for row in parts.collect():
        start = (row["slice"] << SLICE_BITS) // 8
        found[start:start + len(row["repeated"])] = np.frombuffer(row["repeated"], "u1")
    return found


def _candidate_windows(docs: DataFrame, window: int, bits: int, repeated: np.ndarray) -> DataFrame:
    """``id, version, at, hash, anchor`` of each window whose anchor may be in two documents."""
    def joined(frame: pd.DataFrame, held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        row, at, hashes, anchors = map(np.concatenate, zip(*held))
        return frame[["id", "version"]].iloc[row].assign(
            at=at.astype("i4"), hash=hashes.view("i8"), anchor=anchors.view("i8"))

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordIds()
        for frame in frames:
            held, size = [], 0
            for row, text in enumerate(frame["text"]):
                ids = known.ids(words_of(text))
                # Neighbouring windows mostly share their anchor, so each anchor is looked up once.
                anchors, place = np.unique(window_anchors(ids, window), return_inverse=True)
                chosen = np.ones(len(anchors), bool)
                for cells in sketch_cells(anchors, bits):
                    chosen &= (repeated[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype("u1") & 1) > 0
                at = np.flatnonzero(chosen[place])
                if len(at):
                    held.append((np.full(len(at), row), at, window_hashes(ids, window)[at], anchors[place[at]]))
                    size += len(at)
                if size > 200_000:
                    yield joined(frame, held)
                    held, size = [], 0
            if held:
                yield joined(frame, held)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.where("id IS NOT NULL").mapInPandas(
        windows, f"id {kind}, version bigint, at int, hash bigint, anchor bigint")


def covered_words(words: int, starts: Iterable[int], window: int) -> np.ndarray:
    """Which of a document's words lie in one of the windows."""
    edges = np.zeros(words + 1, "i4")
    at = np.unique(np.asarray(starts, "i8"))
    edges[at] += 1
    edges[at + window] -= 1
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50,
                   sketch_bits: int = 25) -> DataFrame:
    """Cut the words covered by a window that a document with a smaller key has too.

    Words lie between ASCII white space and are compared unchanged; windows are
    judged on the input, so what is cut elsewhere does not matter. Returns ``key,
    n_words, n_removed, kept_text`` for every row, with the kept words joined by one
    space. Null texts have no words; a row without a key loses nothing. Repeated rows
    are alike; if a key stands for several texts, each is judged for itself.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").cast("binary").alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    repeated = repeated_anchors(rows, window, sketch_bits)
    windows = _candidate_windows(rows, window, sketch_bits, repeated)
    first = windows.groupBy("hash", "anchor").agg(F.min("id").alias("first"))
    cuts = (windows.join(first, ["hash", "anchor"]).where("id > first")
            .groupBy("id", "version").agg(F.collect_set("at").alias("cuts")))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for value, starts in zip(frame["text"], frame["cuts"]):
                words = kept = words_of(value)
                if starts is not None and len(starts):
                    kept = list(compress(words, (~covered_words(len(words), starts, window)).tolist()))
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"]).assign(
                id=frame["id"].values)[["id", "n_words", "n_removed", "kept_text"]]

    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(cuts, ["id", "version"], "left").select("id", "text", "cuts").mapInPandas(
        cut, f"id {kind}, n_words bigint, n_removed bigint, kept_text binary"
    ).withColumn("kept_text", F.col("kept_text").cast("string")).withColumnRenamed("id", key)
