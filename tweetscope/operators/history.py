"""Versioned histories and point-in-time lookups over snapshot tables."""

from pyspark.sql import Column, DataFrame, Window, functions as F


def change_versions(snapshots: DataFrame, key: str, time: str, tracked: list[str]) -> DataFrame:
    """Collapse time-ordered snapshots into versions (type-2 slowly changing rows).

    Per ``key``, a snapshot starts a version when it is the first or when any
    tracked attribute differs null-safely from the previous snapshot. Returns
    one row per version: ``key``, ``valid_from``, ``valid_to`` (next version's
    start, null for the last), the tracked attributes and ``snapshots``.
    """
    w = Window.partitionBy(key).orderBy(time)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(time).over(w).isNull()
    marked = snapshots.select(key, time, *tracked,
                              (first | changed).cast("int").alias("_start"))
    numbered = marked.withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy(key, "_version").agg(
        F.min(time).alias("valid_from"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by(F.struct(*tracked), F.col(time)).alias("_attrs"))
    return versions.select(
        key, "valid_from",
        F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")).alias("valid_to"),
        *[F.col(f"_attrs.{c}").alias(c) for c in tracked],
        F.col("snapshots").cast("bigint"))


def extend_versions(history: DataFrame, snapshots: DataFrame, new_snapshots: DataFrame, key: str,
                    time: str, tracked: list[str]) -> DataFrame:
    """Extend a version table with a batch of new snapshots.

    ``snapshots`` are the ones the history was built from. Keys without new
    snapshots keep their rows; the others are rebuilt from all their snapshots,
    so a batch may be late or repeat what is known.
    """
    touched = new_snapshots.select(key).distinct()
    known = snapshots.join(touched, key, "left_semi").select(key, time, *tracked)
    together = known.unionByName(new_snapshots.select(key, time, *tracked)).dropDuplicates([key, time])
    rebuilt = change_versions(together, key, time, tracked)
    kept = history.join(touched, key, "left_anti")
    return kept.unionByName(rebuilt.select(*history.columns))


def asof_lookup(facts: DataFrame, fact_key: Column, fact_time: Column,
                snapshots: DataFrame, key: str, time: str, fields: list[str]) -> DataFrame:
    """Attach to each fact row the latest snapshot at or before its time (as-of join).

    A snapshot, unique in ``key`` and ``time``, holds until the key's next one, so
    each fact falls into at most one of these intervals and the join adds no rows.
    A key that holds a large share of the facts is split by adaptive skew-join
    handling. Adds ``_snap`` (a struct of ``t``, the snapshot's time, and
    ``fields``, null when nothing matches).
    """
    following = F.lead(time).over(Window.partitionBy(key).orderBy(time))
    held = snapshots.select(F.col(key).alias("_key"), F.struct(F.col(time).alias("t"), *fields).alias("_snap"),
                            following.alias("_until"))
    rows = facts.withColumns({"_fact_key": fact_key, "_at": fact_time})
    current = ((F.col("_fact_key") == F.col("_key")) & (F.col("_at") >= F.col("_snap.t"))
               & (F.col("_until").isNull() | (F.col("_at") < F.col("_until"))))
    return rows.join(held, current, "left").drop("_key", "_fact_key", "_at", "_until")
