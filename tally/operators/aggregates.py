"""Keyed aggregates shared by the jobs.

All are hash aggregates with a partial (map-side) step, so rows are combined in
each task before they are shuffled by key; a key holding a large share of the
rows therefore sends one partial row per task, not all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], out: str = "cnt") -> DataFrame:
    """``(…keys, cnt)``: rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def distinct_count_by(df: DataFrame, keys: Sequence[str | Column], col: str, out: str = "cnt") -> DataFrame:
    """``(…keys, cnt)``: exact number of distinct non-null ``col`` values per key.

    Spark de-duplicates (key, value) pairs first, spread by the pair, then counts
    per key; no per-key set is ever held in memory.
    """
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(out))


def ratio_by(df: DataFrame, keys: Sequence[str | Column], num: str, den: str, out: str = "ratio") -> DataFrame:
    """``(…keys, ratio)``: ``sum(num) / sum(den)`` per key, null when the divisor is 0.

    A ratio of sums, so it does not depend on row order or partitioning.
    """
    return df.groupBy(*keys).agg(
        F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double")).alias(out)
    )
