"""Word and bigram jobs over lines of plain text.

Plan shape of a count: ``scan → project (tokenise) → generate (explode) →
partial hash aggregate → exchange on the key → final hash aggregate``. Rows cross
the network once, already combined per task, and never enter a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import text as T
from tally.operators import text as X
from tally.operators.aggregates import count_by
from tally.operators.ordering import top_k, top_k_per_group
from tally.session import work_root


def prepare_lines(
    lines: DataFrame, col: str = "line", lowercase: bool = False, patterns: Sequence[str] = ()
) -> DataFrame:
    """Optionally lower-case, then delete every skip-pattern match in order."""
    out = lines
    if lowercase:
        out = X.lowercase(out, col)
    if patterns:
        out = X.scrub(out, col, patterns)
    return out


def word_count(
    lines: DataFrame,
    col: str = "line",
    case_sensitive: bool = True,
    skip_patterns: Sequence[str] = (),
) -> DataFrame:
    """``(word, cnt)``: occurrences of every word, after optional lower-casing and
    then skip-pattern deletion."""
    prepared = prepare_lines(lines, col, not case_sensitive, skip_patterns)
    return count_by(X.words(prepared, col), ["word"])


def word_count_with_total(
    lines: DataFrame,
    col: str = "line",
    case_sensitive: bool = True,
    skip_patterns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """The word counts and the one-row ``input_words`` total of the same words."""
    counts = word_count(lines, col, case_sensitive, skip_patterns)
    prepared = prepare_lines(lines, col, not case_sensitive, skip_patterns)
    return counts, X.total_words(prepared, col)


def word_tokens(lines: DataFrame, col: str = "line", keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """``(…keep, pos, word)`` for every word occurrence."""
    return X.words(lines, col, keep=keep, with_pos=True)


def word_count_per_file(lines: DataFrame, col: str = "line", file_col: str = "source_file") -> DataFrame:
    """``(source_file, word, cnt)``."""
    return (
        X.words(lines, col, keep=[file_col])
        .groupBy(file_col, "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def word_document_frequency(lines: DataFrame, col: str = "line", file_col: str = "source_file") -> DataFrame:
    """``(word, files, cnt)``: files containing each word and its occurrences.

    Counted per (file, word) first, so the distinct-file count needs no second
    distinct pass over the occurrences.
    """
    per_file = word_count_per_file(lines, col, file_col)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("cnt").cast("long").alias("cnt")
    )


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, word, cnt)``: the ``k`` most frequent words, ties by word."""
    return top_k(counts, [F.desc("cnt"), F.asc("word")], k).select("rank", "word", "cnt")


def top_words_per_file(lines: DataFrame, col: str = "line", file_col: str = "source_file", k: int = 10) -> DataFrame:
    """``(source_file, rank, word, cnt)``: the ``k`` most frequent words of each
    file, ties by word; each task keeps its best ``k`` per file before the shuffle."""
    per_file = word_count_per_file(lines, col, file_col)
    return top_k_per_group(per_file, [file_col], [F.desc("cnt"), F.asc("word")], k).select(
        file_col, "rank", "word", "cnt"
    )


def bigram_count(lines: DataFrame, col: str = "line", lowercase: bool = False) -> DataFrame:
    """``(w1, w2, cnt)``: adjacent space-token pairs within each line."""
    prepared = X.lowercase(lines, col) if lowercase else lines
    return count_by(X.bigrams(prepared, col), ["w1", "w2"])


def adjacent_pairs(lines: DataFrame, col: str = "line", keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """``(…keep, pos, w1, w2)`` for every adjacent pair of space tokens."""
    return X.bigrams(lines, col, keep=keep, with_pos=True)


def scrubbed_lines(
    lines: DataFrame, col: str = "line", patterns: Sequence[str] = (), lowercase: bool = True
) -> DataFrame:
    """The lines as the configurable word count sees them."""
    return prepare_lines(lines, col, lowercase, patterns)


def vocabulary_estimate(lines: DataFrame, col: str = "line", lg_k: int = 14) -> DataFrame:
    """One row ``distinct_words``: an HLL sketch estimate of distinct words
    (about ``1.04 / sqrt(2**lg_k)`` relative error).

    Each task merges its words into a fixed-size sketch; only sketches travel.
    """
    return X.words(lines, col).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)), F.lit(0)).cast("long").alias("distinct_words")
    )


def token_count_quantiles(
    lines: DataFrame, col: str = "line", quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """``(quantile, n_tokens)``: approximate quantiles of space tokens per line,
    with rank error about ``1 / accuracy``."""
    n = T.space_token_count(col)
    qs = [float(q) for q in quantiles]
    return lines.select(n.alias("n")).agg(
        F.percentile_approx("n", qs, accuracy).alias("v")
    ).select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                F.col("v").alias("n_tokens"),
            )
        )
    ).select(F.col("quantile").cast("double"), F.col("n_tokens").cast("long"))


def _with_total(pairs: DataFrame, word: str, total: str, kinds: int) -> DataFrame:
    """Add the occurrences of all pairs that have the same ``word``.

    Words with over a thousandth of the distinct pairs, a thousand at most, are joined by
    broadcast, so that none of them gathers its pairs in one task.
    """
    totals = pairs.groupBy(word).agg(F.sum("cnt").alias(total), F.count(F.lit(1)).alias("_kinds"))
    hot = F.broadcast(totals.where(F.col("_kinds") * 1000 > kinds).drop("_kinds"))
    rest = pairs.join(hot, word, "left_anti").join(totals.drop("_kinds"), word)
    return pairs.join(hot, word).unionByName(rest)


def bigram_associations(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(w1, w2, cnt, expected, score)``: how strongly adjacent tokens belong together.

    ``expected`` is what chance would give a pair from the occurrences of its tokens;
    ``score`` is the log-likelihood ratio of the pair's two-by-two table, which is high
    for pairs much rarer than chance too.
    """
    work_root(lines.sparkSession)
    pairs = bigram_count(lines, col).checkpoint()
    n, kinds = pairs.agg(F.sum("cnt"), F.count(F.lit(1))).first()
    n = F.lit(float(n or 0))
    both = _with_total(_with_total(pairs, "w1", "r", kinds), "w2", "c", kinds)
    cnt, r, c = (F.col(x).cast("double") for x in ("cnt", "r", "c"))

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / (row * column / n))).otherwise(0.0)

    score = cell(cnt, r, c) + cell(r - cnt, r, n - c) + cell(c - cnt, n - r, c) + cell(n - r - c + cnt, n - r, n - c)
    return both.select("w1", "w2", "cnt", (r * c / n).alias("expected"), (2 * score).alias("score"))
