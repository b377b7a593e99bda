"""Key/value text files, the storage format the counting jobs hand to each other.

Each line is ``key<TAB>value`` with no quoting or escaping (so a key holding a tab
makes the line ambiguous); a null key writes the value alone. Writing fails when
the output exists unless ``mode="overwrite"`` is asked for, in which case Spark
replaces the folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import split_lines


def kv_line(key: Column, value: Column) -> Column:
    """``key<TAB>value``; the value alone when the key is null."""
    v = value.cast("string")
    return F.when(key.isNull(), v).otherwise(F.concat(key, F.lit("\t"), v))


def java_float_text(x: Column) -> Column:
    """Text of a 32-bit float as its shortest round-tripping decimal, with at least
    one digit after the point (``36.1``, ``-0.6``, ``10.0``)."""
    return x.cast("float").cast("string")


def java_double_text(x: Column) -> Column:
    """Text of a double in the same shortest round-tripping form (``1.0E-4``)."""
    return x.cast("double").cast("string")


def in_file_order(lines: DataFrame, order: Sequence[Column | str] = (), single_file: bool = False) -> DataFrame:
    """Rows sorted across partitions, which become files, or in a single one."""
    if not single_file:
        return lines.orderBy(*order) if order else lines
    # Sorted inside the one partition, as joining sorted ones keeps no order. A plain
    # coalesce would also pull what comes before, such as an aggregation, into one task.
    lines = lines.repartition(1)
    return lines.sortWithinPartitions(*order) if order else lines


def write_lines(
    lines: DataFrame,
    path: str,
    mode: str = "errorifexists",
    order: Sequence[Column | str] = (),
    single_file: bool = False,
) -> None:
    """Write a one-column ``line`` frame as a text folder.

    ``order`` sorts the lines across the part files (range partitioning, so the
    sort itself stays parallel); ``single_file`` also funnels them into one file.
    """
    in_file_order(lines, order, single_file).select("line").write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)`` of every text file under a folder, file or glob; files starting
    with ``_`` or ``.`` are skipped and compressed files are read transparently."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """``(source_file, split_start, place, line)`` of text files of any size.

    Within a file, lines follow each other by ``split_start``, the byte at which the
    part of the file begins that a task read, then by ``place``. Large files are read by
    many tasks, and no line is counted or moved to find the order.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def write_texts_by_group(texts: DataFrame, path: str, group: str, order: Sequence[Column | str]) -> None:
    """Write ``text`` cells as text files, one for each value of ``group``, in ``order``.

    Every cell takes as many lines as it has, whatever its line breaks were; null cells
    take none.
    """
    one_break = F.concat_ws("\n", split_lines("text"))
    rows = texts.where("text IS NOT NULL").withColumn("text", one_break).repartition(group).sortWithinPartitions(group, *order)
    rows.select(group, "text").write.partitionBy(group).text(path)


def read_lines_numbered(spark: SparkSession, path: str) -> DataFrame:
    """``(source_file, line_no, line)`` of text files, line numbers from 1.

    Each file is read whole and cut at LF, CR or CRLF (one final break dropped),
    so line numbers are exact; meant for files that fit in a task's memory.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("source_file"), F.col("value").alias("text")
    )
    from tally.operators.text import to_lines

    return to_lines(whole, "text", keep=["source_file"]).select(
        "source_file", F.col("line_no").cast("long").alias("line_no"), "line"
    )
