"""Contiguous shards of near equal byte size.

Rows are put in id order by range partitioning. Each partition's total size
gives the bytes before it; a running sum inside the partition gives the bytes
before each row. The line of all bytes is then cut at equal targets. No task
holds more than one range partition, and only one total per partition is summed
in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.store import written

#: Rows and bytes of a range partition; they set how many partitions the table is dealt into.
PARTITION_ROWS = 1_000_000
PARTITION_BYTES = 256 << 20


def shard_by_bytes(rows: DataFrame, id_col: str, size_col: str, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Shards hold consecutive ids, null ids first. A row belongs to the shard in
    which the middle of its bytes lies, so a shard misses its target by at most
    half a row at either end. Rows with equal ids keep a fixed order among
    themselves. ``size_col`` must be positive. All columns are passed on; ones
    already named ``shard`` or ``slot`` are replaced.
    """
    whole = rows.select(F.struct("*").alias("whole"), F.col(id_col).alias("id"), F.col(size_col).cast("long").alias("size"))
    # Written first: range partitioning reads its input twice, and ties need a fixed order.
    placed = written(whole.withColumn("place", F.monotonically_increasing_id()), "shard-rows")
    count, size = placed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    parts = max(placed.sparkSession.sparkContext.defaultParallelism, count // PARTITION_ROWS + 1, size // PARTITION_BYTES + 1)
    ranged = written(
        placed.repartitionByRange(parts, "id", "place").withColumn("part", F.spark_partition_id()),
        "shard-ranges",
    )

    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bases = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base_bytes"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("base_rows"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("id", "place")
    before = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    line = (
        ranged.withColumn("before", before)
        .withColumn("row", F.row_number().over(inside) - 1)
        .join(bases, "part")
        .withColumn("row", F.col("row") + F.col("base_rows"))
        .withColumn(
            "shard",
            # decimal, as bytes times shards can exceed 64 bits
            F.expr(f"int(cast(2 * (before + base_bytes) + size as decimal(20)) * {shards} div (2 * all_bytes))"),
        )
    )
    first = line.groupBy("shard").agg(F.min("row").alias("first_row"))
    return line.join(F.broadcast(first), "shard").select(
        *[F.col("whole")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")],
        "shard",
        (F.col("row") - F.col("first_row")).alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole documents, balanced by text bytes, as Parquet folders ``shard=0`` and on.

    A column of the documents already named ``shard`` gives way to the folder's number.
    """
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long") + 1
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), size.alias("size"))
    shard_by_bytes(rows, "id", "size", shards).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"], "shard"
    ).write.partitionBy(
        "shard"
    ).parquet(path)
