"""Exact duplicates: one document of each group of equal texts stays.

Texts are equal when they match after every run of white space is replaced by
one space. Copies are combined in three steps, each of which groups by the full
content and not only by its digest:

1. every input partition keeps one row per distinct text (map-side combine);
2. those rows meet under their digest and a salt, so that a text with very many
   copies is spread over several tasks;
3. the few winners of each text, at most one per salt, are combined.

The groups are then handed back to the documents by digest. Should two different
texts ever share a digest, the content joins the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.store import written

SALTS = 16


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]++", " ")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """``(id_col, keep_id, group_size, kept, digest)``, one row per input row.

    ``keep_id`` is the least id of the group; the row that holds it is kept. Null
    and empty texts form one group. A row with a null id is kept only when its
    whole group has null ids. When rows repeat both id and text, one of them is
    kept. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    winners = (
        rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
        .groupBy("digest", "salt", "content")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
        .groupBy("digest", "content")
        .agg(F.min("id").alias("keep_id"), F.sum("n").alias("group_size"))
    )
    groups = written(winners.select("digest", "keep_id", "group_size"), "exact-groups")
    key = ["digest"]
    if not groups.groupBy("digest").count().where("count > 1").isEmpty():
        key, groups = ["digest", "content"], winners
    marked = rows.select("id", *key).join(groups, key)
    first = F.col("id").eqNullSafe(F.col("keep_id"))
    if _ids_repeat(docs, id_col):
        again = Window.partitionBy(*key, "id").orderBy("id")
        marked = marked.withColumn("again", F.row_number().over(again))
        first = first & (F.col("again") == 1)
    return marked.select(
        F.col("id").alias(id_col), "keep_id", "group_size", first.alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns.

    Of rows that repeat both id and text, one stays.
    """
    kept = mark_copies(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("kept_id"), F.col("digest").alias("kept_digest"))
    whole = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
    same_id = F.col("id").eqNullSafe(F.col("kept_id"))
    if not _ids_repeat(docs, id_col):
        return whole.join(kept, same_id, "left_semi").select("doc.*")
    named = whole.withColumn("content", normalised(F.col("doc")[text_col]))
    stays = named.join(kept, same_id & (sha256(F.col("content")) == F.col("kept_digest")), "left_semi")
    return stays.dropDuplicates(["id", "content"]).select("doc.*")


def _ids_repeat(docs: DataFrame, id_col: str) -> bool:
    return not docs.groupBy(id_col).count().where("count > 1").isEmpty()
