"""Operators over social posts: hashtags, per-tag sentiment, carried tags, latest
versions of re-delivered posts.

A hashtag is a whole space token made of at most one white-space character, one
or more ASCII ``#`` and one or more ASCII letters, digits, ``_`` or ``-``; it is
kept exactly (case and a leading tab included).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import text as T


def hashtags(df: DataFrame, text_col: str, keep: Sequence[str] = (), out: str = "hashtag") -> DataFrame:
    """One row per hashtag occurrence of a (possibly multi-line) text column."""
    return df.select(*keep, F.explode(T.hashtags_in_text(text_col)).alias(out))


def hashtags_with_pos(df: DataFrame, line_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per hashtag token of a line with its 1-based token index ``pos``."""
    return (
        df.select(*keep, F.posexplode(T.space_tokens(line_col)).alias("_pos", "hashtag"))
        .where(T.is_hashtag(F.col("hashtag")))
        .select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "hashtag")
    )


def distinct_line_tags(line_col: str) -> Column:
    """The distinct hashtags of one line (first-seen order)."""
    return F.array_distinct(T.hashtags_in_text(line_col))


def tag_ratio(
    records: DataFrame,
    tags_col: str = "tags",
    group: Sequence[str] = (),
    num: str = "diff",
    den: str = "n_tokens",
    with_records: bool = False,
) -> DataFrame:
    """Per (group…, hashtag): ``sum(num) / sum(den)`` over the records carrying it.

    A record's measures go once to each distinct tag in ``tags_col``. The ratio is
    of sums, so it is independent of row order; it is null when the divisor is 0.
    """
    exploded = records.select(*group, F.explode(tags_col).alias("hashtag"), num, den)
    aggs = [
        F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double")).alias("sentiment"),
    ]
    if with_records:
        aggs.append(F.count(F.lit(1)).alias("records"))
    return exploded.groupBy(*group, "hashtag").agg(*aggs)


def latest_versions(df: DataFrame, key: str = "post_id", version: str = "ingested_at") -> DataFrame:
    """The row with the greatest ``version`` of each ``key``.

    Planned as a hash aggregate of ``max_by``: partial aggregation keeps one row
    per key and task before the shuffle, so a key delivered many times does not
    pile up in one task.
    """
    cols = [c for c in df.columns if c != key]
    winner = F.max_by(F.struct(*cols), F.col(version))
    return df.groupBy(key).agg(winner.alias("_w")).select(key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def carried_tag_sums(
    records: DataFrame,
    group: str,
    order: Sequence[str],
    chunks: Sequence[Column],
    tags_col: str = "tags",
    measures: Sequence[str] = ("diff", "n_tokens"),
) -> DataFrame:
    """Per (group, hashtag): the sums of ``measures`` over every record of the
    group from the tag's first mention to the group's end.

    ``order`` must be unique within a group. ``chunks`` are coarse keys, the coarsest
    first, each of which never decreases along ``order`` within the one before (for
    example the posting day and the second). They keep a group out of any one task:

    1. within each finest chunk, a running suffix sum over the records;
    2. for each level, the sum of the chunks that come later in the same coarser
       chunk, over one row per chunk.

    A tag's credit is the in-chunk suffix at its first mention plus what comes later on
    every level.
    """
    keys = [f"_chunk{i}" for i in range(len(chunks))]
    recs = records.select(
        group, *[c.alias(k) for c, k in zip(chunks, keys)], F.struct(*order).alias("_ok"), tags_col, *measures
    )
    to_end = Window.unboundedPreceding, Window.currentRow
    in_chunk = Window.partitionBy(group, *keys).orderBy(F.desc("_ok")).rowsBetween(*to_end)
    suffix = recs.select(
        group, *keys, "_ok", tags_col, *[F.sum(m).over(in_chunk).alias(f"_s_{m}") for m in measures]
    )
    first = (
        suffix.select(group, *keys, "_ok", F.explode(F.array_distinct(tags_col)).alias("hashtag"), *[f"_s_{m}" for m in measures])
        .groupBy(group, "hashtag")
        .agg(F.min_by(F.struct(*keys, *[F.col(f"_s_{m}").alias(m) for m in measures]), F.col("_ok")).alias("_f"))
        .select(group, "hashtag", "_f.*")
    )
    # A chunk's total is the in-chunk suffix sum at its earliest record; taking it
    # from the windowed rows reuses their partitioning instead of re-reading input.
    earliest = F.min_by(F.struct(*[F.col(f"_s_{m}").alias(m) for m in measures]), F.col("_ok"))
    totals = suffix.groupBy(group, *keys).agg(earliest.alias("_e")).select(group, *keys, "_e.*")
    for level in reversed(range(len(keys))):
        outer = [group, *keys[:level]]
        later = Window.partitionBy(*outer).orderBy(F.desc(keys[level])).rowsBetween(Window.unboundedPreceding, -1)
        after = totals.select(
            *outer, keys[level], *[F.coalesce(F.sum(m).over(later), F.lit(0)).alias(f"_a_{m}") for m in measures]
        )
        first = first.join(after, [*outer, keys[level]]).select(
            group, "hashtag", *keys[:level], *[(F.col(m) + F.col(f"_a_{m}")).alias(m) for m in measures]
        )
        totals = totals.groupBy(*outer).agg(*[F.sum(m).alias(m) for m in measures])
    return first
