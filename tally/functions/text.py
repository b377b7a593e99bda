"""Column expressions for cutting text into lines, words, space tokens and hashtags.

Everything here returns a ``Column`` built from Spark built-ins, so it runs inside
whole-stage code generation on the executors and never calls into Python.

Two tokenisers coexist on purpose:

* *words* are maximal runs of characters other than space, tab, LF, CR and form
  feed (vertical tab and no-break space stay inside words); they feed the word
  counts;
* *space tokens* split a line at every single U+0020 after dropping trailing
  spaces, keeping leading and inner empty tokens; they feed bigrams, hashtags and
  lexicon scoring.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at LF, CR or CRLF.
LINE_BREAK = r"\r\n|\r|\n"
# One line break at the very end of a text is dropped before splitting, as a
# file reader does.
FINAL_BREAK = r"(?:\r\n|\r|\n)\z"
# A word: a maximal run of characters other than space, tab, LF, CR, form feed.
WORD = r"[^ \t\n\r\f]+"
# A hashtag token: at most one white-space character, one or more ASCII '#',
# then one or more ASCII letters, digits, '_' or '-', matching the whole token.
HASHTAG_TOKEN = r"\A[ \t\n\x0B\f\r]?#+[A-Za-z0-9_-]+\z"
# The same rule applied to a whole text in one pass: a hashtag token starts at a
# line start or after a space and ends before a space or a line end. Inside one
# line the optional leading white-space character can only be a tab, vertical
# tab or form feed, since spaces cut tokens and CR/LF cut lines.
HASHTAG_IN_TEXT = r"(?<![^ \r\n])[\t\x0B\f]?#+[A-Za-z0-9_-]+(?![^ \r\n])"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text: Column | str) -> Column:
    """Array of the lines of a text; null for a null text, ``[""]`` for ``""``."""
    body = F.regexp_replace(_col(text), FINAL_BREAK, "")
    return F.split(body, LINE_BREAK, -1)


def space_tokens(line: Column | str) -> Column:
    """Space tokens of one line.

    Trailing spaces are dropped, then the line is split at every single space.
    An empty line gives ``[""]``; a line of only spaces gives ``[]``.
    """
    line = _col(line)
    trimmed = F.rtrim(line)
    return F.when((line != "") & (trimmed == ""), _empty_strings()).otherwise(
        F.split(trimmed, " ", -1)
    )


def space_token_count(line: Column | str) -> Column:
    """Number of space tokens of a line without materialising the array."""
    line = _col(line)
    trimmed = F.rtrim(line)
    spaces = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit("")))
    return (
        F.when(line == "", F.lit(1))
        .when(trimmed == "", F.lit(0))
        .otherwise(spaces + 1)
        .cast("long")
    )


def words(line: Column | str) -> Column:
    """Array of the words of a line (never holds an empty word)."""
    return F.regexp_extract_all(_col(line), F.lit(WORD), 0)


def is_hashtag(token: Column) -> Column:
    """True when a whole space token is a hashtag."""
    return token.rlike(HASHTAG_TOKEN)


def hashtags_of_tokens(tokens: Column | str) -> Column:
    """The hashtag tokens of a token array, in order, repeats kept."""
    return F.filter(_col(tokens), is_hashtag)


def hashtags_in_text(text: Column | str) -> Column:
    """Every hashtag occurrence of a text in one regex pass, lines respected.

    Equivalent to cutting the text into lines, then into space tokens, and keeping
    the hashtag tokens; but it needs neither intermediate array.
    """
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG_IN_TEXT), 0)


def adjacent_pairs(tokens: Column | str) -> Column:
    """Array of ``struct(w1, w2)`` for each adjacent pair of a token array.

    Built from two shifted slices zipped together, with no lambda; ``tokens``
    should be a column reference so the array is computed once.
    """
    t = _col(tokens)
    m = F.size(t) - 1
    pairs = F.arrays_zip(F.slice(t, 1, m).alias("w1"), F.slice(t, 2, m).alias("w2"))
    no_pairs = F.array().cast("array<struct<w1:string,w2:string>>")
    return F.when(F.size(t) >= 2, pairs).otherwise(no_pairs)


def scrub(text: Column | str, patterns: list[str]) -> Column:
    """Delete every match of each regular expression in turn, in list order."""
    out = _col(text)
    for p in patterns:
        out = F.regexp_replace(out, F.lit(p), F.lit(""))
    return out
