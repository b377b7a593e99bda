"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes ``(spark, docs, base_dir)`` and works on
all that its predecessor kept; its result is written as Parquet and read again as
the next stage's ``docs``. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import exact_dedup, mixing, near_dedup, packing, quality
from tally.llm.jobs import LEVELS, WEIGHTS, domain, vocabulary
from tally.llm.store import written
from tally.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text the quality classifier does not reject."""
    return quality.drop_rejected(docs, read_table(spark, base_dir, "labels", "doc_id", "quality"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """As many tokens as came in, in the target shares; scarce documents may come twice."""
    rows = docs.select(
        F.struct("*").alias("doc"), "doc_id", domain("text"), "lang", "source",
        mixing.word_count(F.col("text")).alias("tokens"),
    )
    return mixing.mix(rows, LEVELS, 1.0, WEIGHTS).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents that fill sequences of 2048 tokens, with their token ids."""
    return packing.pack(docs, vocabulary(), end_id=1)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
