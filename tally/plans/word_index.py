"""Inverted index of text files, stored so that looking up a word reads little of it.

The index is cut into folders by a hash of the word, and each folder's files are
sorted by word. A lookup opens one folder, where Parquet's statistics skip the parts
that can't hold the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import text as X

FOLDERS = 64


def _folder(word, folders: int):
    return F.pmod(F.xxhash64(word), F.lit(folders)).cast("int")


def index_words(lines: DataFrame) -> DataFrame:
    """``(word, source_file, line_nos)``: the lines of each file that hold the word, ascending, each once."""
    return (
        X.words(lines, "line", keep=["source_file", "line_no"])
        .groupBy("word", "source_file")
        .agg(F.array_sort(F.collect_set("line_no")).alias("line_nos"))
    )


def write_index(lines: DataFrame, path: str, folders: int = FOLDERS) -> None:
    """Store the index of ``(source_file, line_no, line)`` rows in a new folder."""
    index = index_words(lines).withColumn("folder", _folder("word", folders))
    index.hint("rebalance", "folder").sortWithinPartitions("folder", "word").write.partitionBy("folder").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored index."""
    schema = "word string, source_file string, line_nos array<bigint>, folder int"
    return spark.read.schema(schema).parquet(path).drop("folder")


def look_up(spark: SparkSession, path: str, word: str, folders: int = FOLDERS) -> DataFrame:
    """The index rows of one word; ``folders`` as when the index was written."""
    schema = "word string, source_file string, line_nos array<bigint>, folder int"
    rows = spark.read.schema(schema).parquet(path)
    return rows.where((F.col("folder") == _folder(F.lit(word), folders)) & (F.col("word") == word)).drop("folder")
