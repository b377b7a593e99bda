"""Table-level text operators: lines, words, space tokens, bigrams, scrubbing.

Each takes a frame and the name of its text column and returns a frame; other
columns ride along so callers keep their keys (file name, line number, post id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import text as T


def to_lines(df: DataFrame, col: str, keep: Sequence[str] = (), line_no: str = "line_no") -> DataFrame:
    """One row per line of a multi-line text cell, ``line_no`` counting from 1.

    One final line break is dropped first; a null text gives no rows and an empty
    text one empty line.
    """
    return df.select(
        *keep, F.posexplode(T.split_lines(col)).alias("_pos", "line")
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias(line_no), "line")


def lowercase(df: DataFrame, col: str) -> DataFrame:
    """Lower-case a text column in place (locale-independent Unicode rules)."""
    return df.withColumn(col, F.lower(F.col(col)))


def scrub(df: DataFrame, col: str, patterns: Sequence[str]) -> DataFrame:
    """Delete every match of each pattern in turn, in list order, inside words too."""
    return df.withColumn(col, T.scrub(col, list(patterns)))


def words(df: DataFrame, col: str, keep: Sequence[str] = (), with_pos: bool = False) -> DataFrame:
    """One row per word of the text column, optionally with its 1-based position."""
    if with_pos:
        return df.select(*keep, F.posexplode(T.words(col)).alias("_pos", "word")).select(
            *keep, (F.col("_pos") + 1).cast("int").alias("pos"), "word"
        )
    return df.select(*keep, F.explode(T.words(col)).alias("word"))


def space_tokens(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Add the space-token array of each line."""
    return df.withColumn(out, T.space_tokens(col))


def bigrams(df: DataFrame, col: str, keep: Sequence[str] = (), with_pos: bool = False) -> DataFrame:
    """One row per adjacent space-token pair of each line: ``(…, [pos,] w1, w2)``.

    The token array is projected once and the pairs come from zipping it with
    itself shifted by one, so long lines stay linear.
    """
    toks = df.select(*keep, T.space_tokens(col).alias("_t"))
    if with_pos:
        return toks.select(*keep, F.posexplode(T.adjacent_pairs("_t")).alias("_pos", "_p")).select(
            *keep, (F.col("_pos") + 1).cast("int").alias("pos"), "_p.w1", "_p.w2"
        )
    return toks.select(*keep, F.inline(T.adjacent_pairs("_t")))


def total_words(df: DataFrame, col: str) -> DataFrame:
    """One row: ``input_words``, the number of words (0 for empty input)."""
    return df.agg(
        F.coalesce(F.sum(F.greatest(F.size(T.words(col)), F.lit(0))), F.lit(0)).cast("long").alias("input_words")
    )
