"""Bounded-memory summaries.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), quantiles
its Greenwald-Khanna summary (``percentile_approx``) and heavy hitters its
frequent-items sketch (``approx_top_k``). All merge partial sketches across tasks,
so memory per task does not grow with the data.
"""

import math

from pyspark.sql import Column, DataFrame, functions as F

# Relative standard deviation asked of HyperLogLog++: 5% error is five of them.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_distinct(c, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of the distinct non-null values, as a double."""
    return F.approx_count_distinct(c, rsd).cast("double")


def approx_quantiles(c, quantiles, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Approximate quantiles of ``c`` (an array, one per quantile)."""
    return F.percentile_approx(c, list(quantiles), accuracy)


def heavy_hitters(df: DataFrame, item: str, support: float, error: float) -> DataFrame:
    """Items whose share of all N non-null items may reach ``support``.

    Returns (item, est_count) with an estimate within ``error * N`` of the item's
    count f. Every item with ``f >= support * N`` is returned and none with
    ``f < (support - 2 * error) * N``. The sketch's error is at most 3.5 / its size,
    and it holds 10 / ``error`` items.
    """
    most = math.ceil(1 / (support - 2 * error))
    found = df.where(F.col(item).isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.call_function("approx_top_k", F.col(item), F.lit(most), F.lit(math.ceil(10 / error))).alias("top"))
    return (found.select("total", F.inline("top").alias(item, "est_count"))
            .where(F.col("est_count") >= F.lit(support - error) * F.col("total"))
            .select(item, F.col("est_count").cast("bigint")))
