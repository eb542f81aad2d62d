"""Near-duplicate documents by MinHash.

Documents with the same set of word shingles form a class first, so thousands of
copies count once. The classes get many universal hash minima, which are cut into
bands; classes that agree in a band are candidates. Candidates whose minima make
the wanted similarity unlikely are dropped, the others are confirmed on their full
shingle sets, and the confirmed links are joined into components.

A bucket of m candidates is not expanded into its m * m pairs. All members are
compared with the most typical one, which joins most of them. Buckets that still hold
separate components are compared exactly in blocks of bounded size, each pair of blocks
in a task of its own, and a task returns only links that join components.
"""

import hashlib
import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ..operators.graph import star_components
from ..operators.shipping import ship_by_value
from ..session import work_dir
from .words import WordIds, mixed, window_hashes, words_of

ship_by_value(__name__)

BAND_ROWS = 5
#: Probability with which a pair at the threshold shares no band.
MISSED = 1e-5
#: Shingles hashed at a time, so that a very long text takes no more memory than others.
CHUNK = 2048
#: Members of a bucket compared with each other, or with as many others, in one task.
BLOCK = 1024


def band_count(threshold: float) -> int:
    """Bands of ``BAND_ROWS`` minima that catch a pair at the threshold but for ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-threshold ** BAND_ROWS)) if threshold < 1 else 1


def shingle_set(text: str | bytes | None, words: int, ids: WordIds) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    found = ids.ids(words_of(text, lower=True))
    return np.unique(window_hashes(found, min(words, len(found)))) if len(found) else found


def minima(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of every hash function ``factor * x + offset`` (mod 2**64) over the set."""
    least = np.full(len(factors), np.iinfo("u8").max, "u8")
    for start in range(0, len(shingles), CHUNK):
        values = factors[:, None] * shingles[None, start:start + CHUNK] + offsets[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def signatures(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """``id, n, content, minima, bands`` of every row of ``docs`` (``id, text``).

    ``content`` identifies the shingle set, ``minima`` has 32 bits of each minimum
    and ``bands`` a hash of each band. Rows without words have n = 0 and empty arrays.
    """
    def sign(frames: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        ids = WordIds()
        draw = mixed(np.arange(1, 2 * bands * BAND_ROWS + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15))
        factors, offsets = draw[::2] | np.uint64(1), draw[1::2]
        for frame in frames:
            rows = []
            for text in frame["text"]:
                shingles = shingle_set(text, words, ids)
                if not len(shingles):
                    rows.append((0, b"", [], []))
                    continue
                least = minima(shingles, factors, offsets)
                band = np.arange(bands, dtype="u8")
                for column in least.reshape(bands, BAND_ROWS).T:
                    band = mixed(band * np.uint64(0xD6E8FEB86659FD93) + column)
                rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                             (least >> np.uint64(32)).astype("u4").view("i4"), band.view("i8")))
            yield pd.DataFrame(rows, columns=["n", "content", "minima", "bands"]).assign(id=frame["id"].values)[
                ["id", "n", "content", "minima", "bands"]]

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(
        sign, f"id {kind}, n bigint, content binary, minima array<int>, bands array<bigint>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``id, shingles``: the full shingle sets."""
    def full(frames: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        ids = WordIds()
        for frame in frames:
            for start in range(0, len(frame), 256):
                part = frame.iloc[start:start + 256]
                yield pd.DataFrame({"id": part["id"], "shingles": [
                    shingle_set(t, words, ids).view("i8") for t in part["text"]]})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(full, f"id {kind}, shingles array<bigint>")


def _reaches(shared: Column, union: Column, threshold: float) -> Column:
    """``shared / union >= threshold`` in whole numbers."""
    return shared * 1_000_000 >= union * round(threshold * 1_000_000)


def _possible(threshold: float) -> Column:
    """Whether two candidates could be similar enough, by their shingles found nowhere else.

    ``own`` shingles of one side are in the union but never shared; of the others,
    no more can be shared than the smaller side has.
    """
    left, right = F.col("n") - F.col("own"), F.col("other_n") - F.col("other_own")
    return _reaches(F.least(left, right),
                    F.col("own") + F.col("other_own") + F.greatest(left, right), threshold)


def _confirmed(pairs: DataFrame, facts: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``id, other``) that reach the threshold, as ``src, dst``.

    The share of equal minima is compared first; a pair at the threshold falls more
    than five standard deviations short with a probability below one in a million.
    """
    signs = facts.select("id", "minima")
    other = signs.select(F.col("id").alias("other"), F.col("minima").alias("other_minima"))
    count = F.size("minima")
    equal = F.size(F.filter(F.arrays_zip("minima", "other_minima"),
                            lambda pair: pair["minima"] == pair["other_minima"]))
    least = threshold - 5 * F.sqrt(threshold * (1 - threshold) / count)
    likely = pairs.join(signs, "id").join(other, "other").where(equal >= least * count).select("id", "other")
    shared = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    union = F.size("shingles") + F.size("other_shingles") - shared
    return (likely.join(sets, "id")
            .join(sets.select(F.col("id").alias("other"), F.col("shingles").alias("other_shingles")), "other")
            .where(_reaches(shared, union, threshold))
            .select(F.col("id").alias("src"), F.col("other").alias("dst")))


def joining_links(members: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links (``src, dst``) that join the components of ``id, component, shingles``.

    Shared shingles are counted for all pairs at once by products of membership
    matrices, a few thousand shingles at a time.
    """
    count = len(members)
    component = pd.factorize(members["component"])[0]
    none = pd.DataFrame({"src": members["id"][:0], "dst": members["id"][:0]})
    if count < 2 or not component.any():
        return none
    sizes = members["shingles"].map(len).to_numpy()
    owner = np.repeat(np.arange(count), sizes)
    _, column, uses = np.unique(np.concatenate(members["shingles"].tolist()), return_inverse=True, return_counts=True)
    held = uses[column] > 1
    owner, column = owner[held], np.cumsum(uses > 1)[column[held]] - 1
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((count, count))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2 * CHUNK):
        part = slice(*np.searchsorted(column, (start, start + 2 * CHUNK)))
        table = np.zeros((count, 2 * CHUNK), "f4")
        table[owner[part], column[part] - start] = 1
        shared += table @ table.T
    union = sizes[:, None] + sizes - shared
    near = shared * 1_000_000 >= union * round(threshold * 1_000_000)
    left, right = np.nonzero(np.triu(near & (component[:, None] != component)))
    _, first = np.unique(component[left] * count + component[right], return_index=True)
    root, links = list(range(count)), []

    def top(at: int) -> int:
        while root[at] != at:
            root[at] = at = root[root[at]]
        return at

    for one, other in zip(left[first].tolist(), right[first].tolist()):
        a, b = top(component[one]), top(component[other])
        if a != b:
            root[a] = b
            links.append((one, other))
    if not links:
        return none
    ids, (left, right) = members["id"].to_numpy(), np.array(links).T
    return pd.DataFrame({"src": ids[left], "dst": ids[right]})


def separate_buckets(placed: DataFrame) -> DataFrame:
    """The ``band`` of buckets of ``id, band, component`` that hold several components.

    Similar documents meet in many bands. Of buckets with the same members only one is
    returned, as the others would give the same links.
    """
    members = [F.sum(F.xxhash64("id", F.lit(seed)).cast("decimal(20,0)")).alias(f"members_{seed}") for seed in (0, 1)]
    return (placed.groupBy("band").agg(
        (F.min("component") != F.max("component")).alias("apart"), F.count(F.lit(1)).alias("size"), *members)
        .where("apart").groupBy("size", "members_0", "members_1").agg(F.min("band").alias("band")).select("band"))


def _rest(apart: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between the separate components of each band of ``id, band, component``."""
    blocks = apart.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = apart.join(blocks, "band").withColumn("own", own).select(
        "id", "component", "band", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rows = placed.select("id", "component", "band", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high")).join(sets, "id")
    kind = apart.schema["id"].dataType.simpleString()
    return rows.groupBy("band", "low", "high").applyInPandas(
        lambda members: joining_links(members, threshold), f"src {kind}, dst {kind}").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Words are split at ASCII white space with A-Z in lower case; a document's set is
    its distinct runs of ``words`` words, or its whole text if that is shorter.
    Returns ``key, n_shingles, component_id, kept`` for every row: the size of the
    set, the least key that can be reached over links, and whether that is the row's
    own. Null and empty texts are linked with nothing. Rows that share a key are one
    document; a row without a key has no component and is kept.
    """
    spark, base = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").cast("binary").alias("text"))
    signed = stored(signatures(rows, words, band_count(threshold)), "signatures")
    classes = signed.where("n > 0 AND id IS NOT NULL").groupBy("content").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"))
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(banded.join(shared.select("band"), "band"), "members")
    candidates = stored(members.select("id").distinct(), "candidates")
    sets = stored(_sets(rows.join(candidates, "id", "left_semi"), words), "sets")

    own = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count(F.lit(1)).alias("uses"), F.min("id").alias("id")).where("uses = 1")
           .groupBy("id").agg(F.count(F.lit(1)).alias("own")))
    facts = stored(signed.join(candidates, "id", "left_semi").join(own, "id", "left").select(
        "id", "n", F.coalesce("own", F.lit(0)).alias("own"), "minima"), "facts")
    sizes = facts.select("id", "n", "own")
    others = sizes.select(*[F.col(c).alias(f"other_{c}" if c != "id" else "other") for c in sizes.columns])
    # Who has more shingles of its own than the threshold leaves room for is linked with nobody.
    linkable = members.join(sizes.where(_reaches(F.col("n") - F.col("own"), F.col("n"), threshold)), "id")

    typical = linkable.groupBy("band").agg(
        F.min(F.struct(F.col("own") / F.col("n"), "id", "n", "own")).alias("least"))
    stars = (linkable.join(typical, "band").withColumns(
        {"other": F.col("least.id"), "other_n": F.col("least.n"), "other_own": F.col("least.own")})
        .where((F.col("id") != F.col("other")) & _possible(threshold)).select("id", "other").distinct())
    links = stored(_confirmed(stars, facts, sets, threshold), "star-links")
    joined = star_components(links)

    placed = linkable.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = stored(placed.join(separate_buckets(placed), "band").select("id", "band", "component"), "apart")
    links = links.unionByName(_rest(apart, sets, threshold))
    components = star_components(links).withColumnRenamed("component", "least")

    return (signed.select("id", "n", "content")
            .join(classes.select("content", F.col("id").alias("first")), "content", "left")
            .join(components.withColumnRenamed("id", "first"), "first", "left")
            .withColumn("component_id", F.coalesce("least", "first", "id"))
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns.

    Documents are told apart by key and text: if a key stands for several texts, or a row has no
    key, each text is judged for itself. Of rows that agree in key and text one stays.
    """
    content = F.md5(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"))
    texts = docs.groupBy(F.col(key).alias("_key"), content.alias("_content")).agg(F.count(F.lit(1)).alias("rows"))
    keys = texts.groupBy("_key").agg(F.min("_content").alias("first"), F.count(F.lit(1)).alias("texts"), F.sum("rows").alias("rows"))
    least, most_rows, unnamed = keys.agg(F.min("_key"), F.max("rows"), F.bool_or(F.col("_key").isNull())).first()
    if (most_rows or 0) < 2 and not unnamed:
        dropped = near_duplicates(docs, key, text, **options).where(~F.col("kept")).select(key)
        return docs.join(dropped, key, "left_anti").select(*docs.columns)

    # Further texts of a key and those without one get keys of their own, below all others. Both
    # tables are written, so that the numbers hold if a task runs again.
    spark, base = docs.sparkSession, work_dir(docs.sparkSession, "repeated-keys")
    others = texts.join(keys.where("texts > 1 OR _key IS NULL").select(F.col("_key").alias("_same"), "first"),
                        F.col("_key").eqNullSafe(F.col("_same"))).where("_key IS NULL OR _content != first")
    others.select("_key", "_content", (F.lit(min(least or 0, 0) - 1) - F.monotonically_increasing_id()).alias("_own")
                  ).write.parquet(f"{base}/keys")
    own = spark.read.parquet(f"{base}/keys")
    single = docs.withColumn("_content", content).dropDuplicates([key, "_content"])
    single.join(own.withColumnRenamed("_content", "_of"), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_content") == F.col("_of")),
                "left").withColumn("_own", F.coalesce("_own", key)).select(*docs.columns, "_own").write.parquet(f"{base}/documents")
    named = spark.read.parquet(f"{base}/documents")
    dropped = near_duplicates(named, "_own", text, **options).where(~F.col("kept")).select("_own")
    return named.join(dropped, "_own", "left_anti").select(*docs.columns)
