"""Side inputs: opinion word lists and skip-pattern lists.

Both come either from a table of lines (``lexicon_lines``, ``skip_patterns``) or
from plain text files, one entry per line.

Word lists: a line starting with ``;`` is a note and an empty line is skipped;
entries are exact strings, neither trimmed nor case-folded; a word on both lists
is positive.

Pattern lists: every line is a Java regular expression, kept in file order, a
repeat of an earlier pattern dropped. Patterns become literals of the query plan,
so the list is collected to the driver behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.ordering import with_row_number

# A pattern list longer than this is not a parameter any more; refuse it rather
# than build a plan with that many expressions.
MAX_PATTERNS = 10_000


def lexicon_entries(lines: DataFrame) -> DataFrame:
    """``(word, list_name)`` for every usable line of ``(list_name, line)`` rows."""
    return lines.where((F.col("line") != "") & ~F.startswith(F.col("line"), F.lit(";"))).select(
        F.col("line").alias("word"), "list_name"
    )


def lexicon_table(lines: DataFrame) -> DataFrame:
    """One row per distinct word: polarity 1 if on the positive list, else -1."""
    return (
        lexicon_entries(lines)
        .groupBy("word")
        .agg(
            F.when(F.max((F.col("list_name") == "positive").cast("int")) == 1, F.lit(1))
            .otherwise(F.lit(-1))
            .alias("polarity")
        )
    )


def lexicon_conflicts(lines: DataFrame) -> DataFrame:
    """Words on both lists with the number of lines holding each on each list."""
    return (
        lexicon_entries(lines)
        .groupBy("word")
        .agg(
            F.count_if(F.col("list_name") == "positive").alias("positive_lines"),
            F.count_if(F.col("list_name") == "negative").alias("negative_lines"),
        )
        .where((F.col("positive_lines") > 0) & (F.col("negative_lines") > 0))
    )


def read_word_list_files(
    spark: SparkSession, positive: str, negative: str | None = None
) -> DataFrame:
    """``(list_name, line)`` rows from one or two word-list files.

    A missing file raises; ``negative=None`` stands for an empty negative list.
    """
    pos = spark.read.text(positive).select(F.lit("positive").alias("list_name"), F.col("value").alias("line"))
    if negative is None:
        return pos
    neg = spark.read.text(negative).select(F.lit("negative").alias("list_name"), F.col("value").alias("line"))
    return pos.unionByName(neg)


def pattern_table(patterns: DataFrame) -> DataFrame:
    """``(seq, pattern)``: distinct patterns in ``line_no`` order, 1-based."""
    first = patterns.groupBy("pattern").agg(F.min("line_no").alias("first_line"))
    return with_row_number(first, ["first_line"], "seq").select(
        F.col("seq").cast("int").alias("seq"), "pattern"
    )


def read_pattern_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, pattern)`` rows of a pattern file; a missing file raises."""
    text = spark.read.text(path, wholetext=True).where(F.col("value") != "")
    lines = text.select(
        F.posexplode(F.split(F.regexp_replace("value", r"(?:\r\n|\r|\n)\z", ""), r"\r\n|\r|\n", -1))
    )
    return lines.select((F.col("pos") + 1).cast("long").alias("line_no"), F.col("col").alias("pattern"))


def collect_patterns(patterns: DataFrame) -> list[str]:
    """The ordered distinct pattern list as plan parameters (size-checked).

    One small aggregate finds each pattern's first line; the list is ordered on
    the driver, where it is going anyway.
    """
    first = patterns.groupBy("pattern").agg(F.min("line_no").alias("first_line"))
    rows = first.limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} skip patterns; not a parameter list")
    return [r["pattern"] for r in sorted(rows, key=lambda r: r["first_line"])]
