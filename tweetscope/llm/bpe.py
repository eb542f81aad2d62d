"""Byte-level BPE encoding and decoding of whole documents.

The pre-tokens that a batch of documents brings for the first time are merged
together, laid out in one linked list. Merges wait in a rank queue made of
buckets and a two-level bitmap: the bucket of a rank holds the list positions
where that merge is possible, and a find-first-set on the bitmap gives the lowest
rank waiting. Entries that an earlier merge has overtaken are skipped when they
come up. Every byte joins the list once, so a pre-token of a million bytes costs
as much as a million bytes of short ones, where rescanning would be quadratic.

The rank file (``<base64 token> <rank>`` lines) is read once by the caller and
travels to the tasks with the function; its size is that of the vocabulary.
"""

import base64
import hashlib
import os
import sys
from collections.abc import Iterable, Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from ..operators.shipping import ship_by_value

ship_by_value(__name__)

# The pattern that goes with the rank files: words, contractions, numbers and other
# signs, all but contractions with one leading space, then white space.
SPLIT_PATTERN = (r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_PIECES = 300_000
#: Characters merged at a time where the documents stay beside their ids.
MERGED_CHARS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """List positions waiting in buckets by merge rank, with a bitmap to find the lowest."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}
        self.summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.concatenate(([True], ranks[1:] != ranks[:-1])))
        for rank, start, stop in zip(ranks[starts].tolist(), starts.tolist(),
                                     [*starts[1:].tolist(), len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:stop])
            else:
                self.buckets[rank] = [positions[start:stop]]
                self.words[rank >> 8] = self.words.get(rank >> 8, 0) | 1 << (rank & 255)
                self.summary |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in list order, each once."""
        high = (self.summary & -self.summary).bit_length() - 1
        word = self.words[high]
        rank = high << 8 | (word & -word).bit_length() - 1
        self.words[high] = word & (word - 1)
        if not self.words[high]:
            self.summary &= self.summary - 1
        waiting = self.buckets.pop(rank)
        if len(waiting) == 1 and len(waiting[0]) == 1:
            return rank, waiting[0]
        positions = np.sort(np.concatenate(waiting))
        return rank, positions[np.append(True, positions[1:] != positions[:-1])]


class Merges:
    """Which pairs of token ids merge, and into which id; an id is its token's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        pairs = [(ranks[token[:cut]] * (self.none + 1) + ranks[token[cut:]], rank)
                 for token, rank in ranks.items() for cut in range(1, len(token))
                 if token[:cut] in ranks and token[cut:] in ranks]
        keys, into = np.array(sorted(pairs), "i8").reshape(-1, 2).T
        self.keys, self.into = np.append(keys, np.iinfo("i8").max), np.append(into, -1)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], "i8")
        # Tokens that can at once take part in a merge of lower rank than their own.
        left, right = np.divmod(keys, self.none + 1)
        self.early = {*left[into < left].tolist(), *right[into < right].tolist()}

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, -1 where there is none."""
        wanted = left * (self.none + 1) + right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.into[at], -1)


def merge_pieces(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of each pre-token as little-endian unsigned 32-bit integers.

    In every pre-token the lowest-ranked merge goes first and the leftmost of
    equal ones, as if each were merged alone.
    """
    if not pieces:
        return []
    ends = np.cumsum([len(p) + 1 for p in pieces])
    ids = merges.bytes[np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", "u1")]
    ids[0] = ids[ends] = merges.none
    size = len(ids)
    after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
    merge_at = np.append(merges.find(ids[:-1], ids[1:]), -1)
    queue = RankQueue()
    waiting = np.flatnonzero(merge_at >= 0)
    if len(waiting):
        queue.push(merge_at[waiting], waiting)
    while queue.summary:
        rank, at = queue.pop()
        at = at[merge_at[at] == rank]
        if len(at) > 1:
            chained = after[at[:-1]] == at[1:]
            chosen = at
            if chained.any():  # of overlapping merges, every other one goes
                index = np.arange(len(at))
                head = np.maximum.accumulate(np.where(np.append(False, chained), 0, index))
                chosen = at[(index - head) % 2 == 0]
            if rank in merges.early:
                going = _until_lower(rank, chosen, ids, after, before, ends, merges)
                if not going.all():
                    later = np.setdiff1d(at, chosen[going], assume_unique=True)
                    queue.push(np.full(len(later), rank), later)
                    chosen = chosen[going]
            at = chosen
        if not len(at):
            continue
        gone = after[at]
        end = after[gone]
        ids[at], after[at], before[end] = rank, end, at
        ids[gone] = merge_at[gone] = -1
        changed = np.concatenate((before[at], at))
        found = merges.find(ids[changed], ids[after[changed]])
        merge_at[changed] = found
        possible = found >= 0
        if possible.any():
            queue.push(found[possible], changed[possible])
    kept = np.flatnonzero(ids >= 0)
    tokens = ids[kept].astype("<u4").tobytes()
    stops = (np.searchsorted(kept, ends) * 4).tolist()
    return [tokens[start + 4:stop] for start, stop in zip([0, *stops], stops)]


def _until_lower(rank: int, at: np.ndarray, ids: np.ndarray, after: np.ndarray, before: np.ndarray,
                 ends: np.ndarray, merges: Merges) -> np.ndarray:
    """Which merges of ``rank`` come before one that makes a lower-ranked merge possible.

    True up to and with the first such merge of each pre-token.
    """
    end = after[after[at]]
    left = np.where(np.append(False, end[:-1] == at[1:]), rank, ids[before[at]])
    made = np.full(len(at), rank)
    found = np.stack((merges.find(left, made), merges.find(made, ids[end])))
    lower = ((found >= 0) & (found < rank)).any(axis=0)
    earlier = np.cumsum(lower) - lower
    piece = np.searchsorted(ends, at)
    first = np.searchsorted(piece, piece)
    return earlier == earlier[first]


class Encoder(dict):
    """Pre-tokens seen so far and their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.merges = ranks, Merges(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(SPLIT_PATTERN).findall

    def learn(self, texts: list[list[str]]) -> None:
        """Merge the pre-tokens not seen before."""
        new: set[str] = set()
        for pieces in texts:
            new.update(filterfalse(self.__contains__, pieces))
        if len(self) + len(new) > CACHED_PIECES:
            self.clear()
            new = set().union(*texts)
        listed = list(new)
        raw = [p.encode("utf-8", "replace") for p in listed]
        whole = [self.ranks.get(p) for p in raw]
        merged = iter(merge_pieces([p for p, rank in zip(raw, whole) if rank is None], self.merges))
        for piece, rank in zip(listed, whole):
            self[piece] = next(merged) if rank is None else rank.to_bytes(4, "little")

    def encode(self, texts: Iterable[str | None], chars: int = 4_000_000) -> Iterable[bytes]:
        """The ids of each text, in order; about ``chars`` characters are merged at a time."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append(self.pieces(text) if text else [])
            size += len(text or "")
            if size >= chars:
                yield from self._joined(held)
                held, size = [], 0
        yield from self._joined(held)

    def _joined(self, held: list[list[str]]) -> Iterable[bytes]:
        self.learn(held)
        for pieces in held:
            yield b"".join(map(self.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
                     out: str = "token_ids") -> DataFrame:
    """Add ``out``, the token ids of ``text`` as an array of integers, behind the other columns.

    A null text counts as empty and gives an empty array. All other columns
    stay; a column already named ``out`` is replaced. Rows go to the tasks in
    batches and come back in slices of about ``MERGED_CHARS`` bytes of text, so a
    task holds the ids of one slice, or of one longer text.
    """
    kept = [name for name in docs.columns if name != out]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that ran other tasks before still holds the memory of their batches.
        pa.default_memory_pool().release_unused()
        encoder = Encoder(ranks)
        for batch in batches:
            texts = batch.column(text).cast(pa.string())
            ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype="i8") // MERGED_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                ids = list(encoder.encode(texts[start:stop].to_pylist(), MERGED_CHARS))
                offsets = np.cumsum([0, *(len(one) // 4 for one in ids)], dtype="i4")
                arrays = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4")))
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), arrays], [*kept, out])

    schema = StructType([docs.schema[name] for name in kept]).add(out, ArrayType(IntegerType()))
    return docs.mapInArrow(encoded, schema)


def decode_documents(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids",
                     out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes that the token ids in ``ids`` stand for (null ids: empty)."""
    tokens = {rank: token for token, rank in ranks.items()}

    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([b"" if row is None else b"".join(map(tokens.__getitem__, row.tolist()))
                             for row in batch], dtype=object)

    return docs.withColumn(out, F.pandas_udf(decoded, "binary")(F.col(ids)))


def token_digests(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    Returns ``key, n_tokens, ids_sha256, decoded_sha256``: the number of ids, the
    SHA-256 of the ids as little-endian unsigned 32-bit integers, and that of the
    decoded bytes, which equals the digest of the text. Null texts count as
    empty; repeated rows each give a row. One pass, no shuffle.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def digests(frames: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        encoder = Encoder(ranks)
        for frame in frames:
            counts, encoded, decoded = [], [], []
            for ids in encoder.encode(frame["text"]):
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pd.DataFrame({"key": frame["key"], "n_tokens": counts, "ids_sha256": encoded,
                                "decoded_sha256": decoded})

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(
        digests, f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ).withColumnRenamed("key", key)
