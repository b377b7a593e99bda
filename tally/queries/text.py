"""Jobs over the plain-text lines table (``text_lines``) and the skip patterns.

Every function takes the session and the folder holding the tables and returns
the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import text as X
from tally.plans import word_index as WI
from tally.plans import words as W
from tally.session import new_work_dir
from tally.sources import kv_text as KV
from tally.sources import side_files as SF
from tally.sources.tables import SKIP_PATTERNS, TEXT_LINES, read_table


def _lines(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, TEXT_LINES, *(cols or ("line",)))


def _patterns(spark: SparkSession, base_dir: str) -> list[str]:
    return SF.collect_patterns(read_table(spark, base_dir, SKIP_PATTERNS, "line_no", "pattern"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated word, case and punctuation kept."""
    return W.word_count(_lines(spark, base_dir))


def word_count_skip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count after deleting every skip-pattern match, case kept."""
    return W.word_count(_lines(spark, base_dir), skip_patterns=_patterns(spark, base_dir))


def word_count_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count after lower-casing each line, with no skip patterns."""
    return W.word_count(_lines(spark, base_dir), case_sensitive=False)


def word_count_lower_skip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count after lower-casing and skip-pattern deletion."""
    return W.word_count(_lines(spark, base_dir), case_sensitive=False, skip_patterns=_patterns(spark, base_dir))


def total_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The configurable word count's total: words after lower-casing and deletion."""
    prepared = W.prepare_lines(_lines(spark, base_dir), "line", True, _patterns(spark, base_dir))
    return X.total_words(prepared, "line")


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word occurrence with its file, line and 1-based position."""
    return W.word_tokens(_lines(spark, base_dir, "source_file", "line_no", "line"))


def word_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word occurrences per source file."""
    return W.word_count_per_file(_lines(spark, base_dir, "source_file", "line"))


def top_words_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent words of each source file, ties broken by word."""
    return W.top_words_per_file(_lines(spark, base_dir, "source_file", "line"))


def word_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files containing each word, and its total occurrences."""
    return W.word_document_frequency(_lines(spark, base_dir, "source_file", "line"))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent words, ties broken by word."""
    return W.top_words(W.word_count(_lines(spark, base_dir)))


def bigram_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacent space-token pairs within a line, counted."""
    return W.bigram_count(_lines(spark, base_dir))


def bigram_count_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bigram counts of lower-cased lines."""
    return W.bigram_count(_lines(spark, base_dir), lowercase=True)


def adjacent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every adjacent space-token pair with its file, line and position."""
    return W.adjacent_pairs(_lines(spark, base_dir, "source_file", "line_no", "line"))


def scrubbed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines lower-cased and with every skip-pattern match deleted."""
    lines = _lines(spark, base_dir, "source_file", "line_no", "line")
    return W.scrubbed_lines(lines, patterns=_patterns(spark, base_dir))


def skip_pattern_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered list of distinct skip patterns."""
    return SF.pattern_table(read_table(spark, base_dir, SKIP_PATTERNS, "line_no", "pattern"))


def approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct words (HLL sketch, under 1% error)."""
    return W.vocabulary_estimate(_lines(spark, base_dir))


def word_count_kv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts written as ``word<TAB>cnt`` text lines sorted by word, read back."""
    counts = W.word_count(_lines(spark, base_dir))
    out = new_work_dir(spark, "word_count_kv")
    lines = counts.select("word", KV.kv_line(F.col("word"), F.col("cnt")).alias("line"))
    KV.write_lines(lines, out, order=["word"])
    return KV.read_lines(spark, out)


def bigram_count_kv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bigram counts written as ``w1<TAB><TAB>+w2<TAB>cnt`` lines, read back."""
    counts = W.bigram_count(_lines(spark, base_dir))
    key = F.concat(F.col("w1"), F.lit("\t\t+"), F.col("w2"))
    lines = counts.select(key.alias("key"), KV.kv_line(key, F.col("cnt")).alias("line"))
    out = new_work_dir(spark, "bigram_count_kv")
    KV.write_lines(lines, out, order=["key"])
    return KV.read_lines(spark, out)


def bigram_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood scores of adjacent tokens, to tell set phrases from frequent pairs."""
    return W.bigram_associations(_lines(spark, base_dir))


def word_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverted index of the text files, stored for lookups by word and read back."""
    out = new_work_dir(spark, "word_index")
    WI.write_index(_lines(spark, base_dir, "source_file", "line_no", "line"), out)
    return WI.read_index(spark, out)
