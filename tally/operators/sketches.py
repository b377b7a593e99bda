"""Small-memory approximate operators built from Spark aggregates.

``heavy_hitters`` finds the keys holding at least a share ``phi`` of all rows with
a count-min style filter: each key is hashed into ``depth`` rows of ``width``
buckets, and only buckets holding at least ``phi`` of the rows can contain a
heavy key. There are at most ``depth / phi`` such buckets, a bound that follows
from the parameters alone, so the heavy-bucket set is collected as a plan
literal. A key survives only if all its buckets are heavy; survivors (the heavy
keys plus rare hash collisions) are then counted exactly, which also rejects
the collisions. Memory per task is ``depth * width`` counters in the first pass
and the survivor set in the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import work_root

_SEEDS = (17, 31, 61, 89, 113)


def heavy_hitters(
    df: DataFrame,
    key: str,
    phi: float = 0.001,
    width: int = 1 << 16,
    depth: int = 3,
    out: str = "cnt",
) -> DataFrame:
    """Keys with count >= ``phi * N`` and their exact counts, where ``N`` is the
    number of non-null keys. Returns an empty frame for empty input."""
    if not 1 <= depth <= len(_SEEDS):
        raise ValueError(f"depth must be between 1 and {len(_SEEDS)}")
    keyed = df.select(key).where(F.col(key).isNotNull())
    cells = F.array(
        *[
            F.pmod(F.xxhash64(F.lit(s), F.col(key)), F.lit(width)) + F.lit(i * width)
            for i, s in enumerate(_SEEDS[:depth])
        ]
    )
    # depth * width rows at most, kept once in the checkpoint folder.
    work_root(df.sparkSession)
    sketch = (
        keyed.select(F.explode(cells).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    # Every key lands in exactly one cell of the first hash row: their sum is N.
    total = sketch.where(F.col("cell") < F.lit(width)).agg(F.sum("n")).first()[0] or 0
    floor = phi * total
    # At most depth / phi cells can hold phi * N rows: a bounded literal set.
    heavy = [r["cell"] for r in sketch.where(F.col("n") >= F.lit(floor)).collect()]
    if not heavy:
        return keyed.where(F.lit(False)).select(key, F.lit(0).cast("long").alias(out))
    survivors = keyed.where(F.forall(cells, lambda c: c.isin(heavy)))
    counted = survivors.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counted.where(F.col(out) >= F.lit(floor))
