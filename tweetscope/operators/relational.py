"""Relational building blocks shared by the reports.

All of them are lazy DataFrame transformations. Counting relies on Spark's
partial (map-side) aggregation, so a hot key is pre-aggregated in every task
before the shuffle; top-k is planned as ``TakeOrderedAndProject``, which keeps
only ``n`` rows per task.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.shares import rounded_pct


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` so that ``value`` is evaluated once per row.

    The value is produced by a generator over a one-element array. The
    optimizer does not copy generator output into later expressions, which it
    does with ordinary projections when it collapses them or pushes filters
    below them; an expensive value (a JSON parse, a timestamp read through
    regular expressions) read several times is then computed once.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def require_present(df: DataFrame, *cols) -> DataFrame:
    """Rows where every given column is not null; empty strings stay."""
    for c in cols:
        df = df.where(_col(c).isNotNull())
    return df


def count_by(df: DataFrame, *keys, name: str = "count") -> DataFrame:
    """Rows per key; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_present_by(df: DataFrame, key, value, name: str = "count") -> DataFrame:
    """Non-null values of ``value`` per key."""
    return df.groupBy(key).agg(F.count(_col(value)).alias(name))


def max_per_key(df: DataFrame, key, value, name: str = "max") -> DataFrame:
    """Greatest value per key (text order for strings)."""
    return df.groupBy(key).agg(F.max(_col(value)).alias(name))


def distinct_rows(df: DataFrame, *cols) -> DataFrame:
    """Distinct combinations of the given columns."""
    return df.select(*cols).distinct()


def sort_rows(df: DataFrame, *order) -> DataFrame:
    """Global sort."""
    return df.orderBy(*order)


def top_k(df: DataFrame, n, *order) -> DataFrame:
    """First ``n`` rows in the given order; ``n=None`` keeps all rows, sorted."""
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(int(n))


def with_share(df: DataFrame, value: str, name: str = "share_pct", bounded: bool = True) -> DataFrame:
    """Add each row's percentage of ``value`` summed over all rows of ``df``.

    For an already-cut result (a top-k or a handful of groups) the total is a
    window over the whole frame, which Spark runs in one task. With
    ``bounded=False`` the total is first computed by a distributed aggregate
    and used as a constant, so no task holds the whole frame.
    """
    if bounded:
        total = F.sum(_col(value)).over(Window.partitionBy())
    else:
        total = F.lit(df.agg(F.sum(_col(value))).first()[0] or 0)
    return df.withColumn(name, rounded_pct(_col(value), total))


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Every row whose ``order`` value is its key's maximum (ties all kept).

    Rows with a null key or order value never qualify. The maxima are found by
    a partially aggregated ``groupBy`` (one small row per key) and joined back
    on (key, maximum). The join, unlike a window over the key, can be split by
    adaptive skew handling when one key's latest rows (for instance many
    copies of one tweet) hold a large share of the table.
    """
    maxima = (df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
              .groupBy(key).agg(F.max(order).alias(order)))
    return df.join(maxima, [key, order], "inner").select(*df.columns)


def rank_within(df: DataFrame, group, n: int, *order, name: str = "rank") -> DataFrame:
    """Number rows 1.. within each group in the given order and keep the first ``n``."""
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= int(n)))
