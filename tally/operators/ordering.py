"""Ordering operators: distributed row numbering and top-k.

``with_row_number`` numbers the rows of a frame in a global order without
funnelling them into one task (which a window with no partition would do): the
frame is range-partitioned by the sort key, each row gets its index inside its
partition, and a per-partition offset (one row per partition, so its size is
bounded by the partition count) turns that into a global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import work_root


def with_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_no") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``.

    Ties in ``order`` are numbered in an arbitrary but fixed way. The sorted,
    position-tagged frame is checkpointed so that the offsets and the rows come
    from the same partitioning even if a task is re-run.
    """
    work_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .checkpoint()
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offset table is bounded by the partition count.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("long"))
        .drop("_pid", "_mid", "_off")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``; optionally numbered 1..k in ``rank``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best ``k`` and
    only those meet in the final merge.
    """
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    # At most k rows reach this window.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int = 10, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def top_distinct_scores(df: DataFrame, key: str, score: str, k: int = 10) -> DataFrame:
    """One row for each of the ``k`` largest distinct scores, with the greatest key.

    Rows with equal scores collapse into one, the greatest key winning, as in a
    top-k keyed by score. Other columns come from the winning row.
    """
    others = [c for c in df.columns if c not in (key, score)]
    best = df.groupBy(score).agg(F.max(F.struct(key, *others)).alias("_w"))
    return best.orderBy(F.desc(score)).limit(k).select(
        F.col(f"_w.{key}").alias(key), score, *[F.col(f"_w.{c}").alias(c) for c in others]
    )
