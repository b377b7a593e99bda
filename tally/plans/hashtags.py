"""Hashtag jobs over social posts: counts, rankings, co-occurrence, per-line
tables and lexicon sentiment.

Post texts may span several lines; a line is the record unit. Counting jobs
extract hashtags from the whole text in one regex pass (line boundaries are part
of the pattern), so they need no per-line rows. Jobs that score or group by line
cut texts into lines first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import text as T
from tally.operators import social as S
from tally.operators import text as X
from tally.operators.aggregates import count_by, ratio_by
from tally.operators.graph import connected_components
from tally.operators.lexicon import score_records
from tally.operators.ordering import top_distinct_scores, top_k, top_k_per_group
from tally.operators.sketches import heavy_hitters

US_PER_DAY = 86_400_000_000
US_PER_HOUR = 3_600_000_000


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(US_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(US_PER_HOUR)) * F.lit(US_PER_HOUR))


def _text(posts: DataFrame, col: str, lowercase: bool) -> DataFrame:
    return X.lowercase(posts, col) if lowercase else posts


def hashtag_count(posts: DataFrame, col: str = "text", lowercase: bool = False) -> DataFrame:
    """``(hashtag, cnt)``: every occurrence counted, repeats within a post too."""
    return count_by(S.hashtags(_text(posts, col, lowercase), col), ["hashtag"])


def hashtag_count_latest(posts: DataFrame, col: str = "text") -> DataFrame:
    """Counts over the current version of each post (deleted posts give nothing)."""
    current = S.latest_versions(posts.select("post_id", "ingested_at", col))
    return hashtag_count(current, col)


def hashtag_daily_counts(posts: DataFrame, col: str = "text", ts: str = "posted_at") -> DataFrame:
    """``(day, hashtag, cnt)`` by UTC day of posting."""
    return (
        S.hashtags(posts, col, keep=[utc_day(ts).alias("day")])
        .groupBy("day", "hashtag")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def hashtag_first_seen(posts: DataFrame, col: str = "text") -> DataFrame:
    """``(hashtag, first_posted_at, author_id, post_id, cnt)``: when and by whom each
    tag was first posted (earliest ``posted_at``, then smallest ``post_id``), and
    its occurrences. One hash aggregate: ``min_by`` keeps one candidate per task."""
    occ = S.hashtags(posts, col, keep=["posted_at", "author_id", "post_id"])
    first = F.min_by(F.struct("posted_at", "author_id", "post_id"), F.struct("posted_at", "post_id"))
    return occ.groupBy("hashtag").agg(first.alias("_f"), F.count(F.lit(1)).alias("cnt")).select(
        "hashtag",
        F.col("_f.posted_at").alias("first_posted_at"),
        F.col("_f.author_id").alias("author_id"),
        F.col("_f.post_id").alias("post_id"),
        "cnt",
    )


def hashtag_distinct_authors(posts: DataFrame, col: str = "text") -> DataFrame:
    """``(hashtag, authors, posts, cnt)``.

    Occurrences are first combined per (hashtag, author, post), which is also the
    de-duplication step of both distinct counts, then rolled up per hashtag.
    """
    per_post = (
        S.hashtags(posts, col, keep=["author_id", "post_id"])
        .groupBy("hashtag", "author_id", "post_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_post.groupBy("hashtag").agg(
        F.count_distinct("author_id").alias("authors"),
        F.count(F.lit(1)).alias("posts"),
        F.sum("n").cast("long").alias("cnt"),
    )


def top_hashtags(counts: DataFrame, k: int = 10, ties: str = "collapse") -> DataFrame:
    """Rank a ``(hashtag, cnt)`` table.

    ``ties="collapse"``: one row for each of the ``k`` largest distinct counts,
    carrying the greatest tag with that count. ``ties="keep"``: the usual ``k``
    rows ``(rank, hashtag, cnt)``, ties broken by ascending tag.
    """
    if ties == "collapse":
        return top_distinct_scores(counts.select("hashtag", "cnt"), "hashtag", "cnt", k)
    if ties == "keep":
        return top_k(counts, [F.desc("cnt"), F.asc("hashtag")], k).select("rank", "hashtag", "cnt")
    raise ValueError("ties must be 'collapse' or 'keep'")


def top_hashtags_per_day(daily: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, hashtag, cnt)``: the ``k`` most frequent tags of each day."""
    return top_k_per_group(daily, ["day"], [F.desc("cnt"), F.asc("hashtag")], k).select(
        "day", "rank", "hashtag", "cnt"
    )


def heavy_hashtags(posts: DataFrame, col: str = "text", share: float = 0.001) -> DataFrame:
    """``(hashtag, cnt)`` for tags holding at least ``share`` of all occurrences."""
    return heavy_hitters(S.hashtags(posts, col), "hashtag", phi=share)


def post_lines(posts: DataFrame, col: str = "text", keep: Sequence[str] = ("post_id", "ingested_at")) -> DataFrame:
    """``(…keep, line_no, line)``: one row per line of each post row."""
    return X.to_lines(posts, col, keep=keep)


def post_space_tokens(posts: DataFrame, col: str = "text", keep: Sequence[str] = ("post_id", "ingested_at")) -> DataFrame:
    """``(…keep, line_no, tokens)``."""
    return post_lines(posts, col, keep).select(*keep, "line_no", T.space_tokens("line").alias("tokens"))


def post_hashtags(posts: DataFrame, col: str = "text", keep: Sequence[str] = ("post_id", "ingested_at")) -> DataFrame:
    """``(…keep, line_no, pos, hashtag)`` for every occurrence."""
    return S.hashtags_with_pos(post_lines(posts, col, keep), "line", keep=[*keep, "line_no"])


def post_distinct_hashtags(posts: DataFrame, col: str = "text", keep: Sequence[str] = ("post_id", "ingested_at")) -> DataFrame:
    """``(…keep, line_no, hashtag)``: each line's distinct tags."""
    return post_lines(posts, col, keep).select(
        *keep, "line_no", F.explode(S.distinct_line_tags("line")).alias("hashtag")
    )


def hashtag_cooccurrence(posts: DataFrame, col: str = "text") -> DataFrame:
    """``(tag_a, tag_b, cnt)``: lines holding both of two different tags.

    Each line's distinct tags are sorted (binary order) and every pair inside the
    line is emitted once; the pairs are then counted with partial aggregation.
    """
    tags = X.to_lines(posts, col).select(F.array_sort(S.distinct_line_tags("line")).alias("t"))
    # One row per tag, then one per later tag: a row never holds more than the
    # line's tags, even for a line carrying thousands of them.
    heads = tags.where(F.size("t") >= 2).select(F.posexplode("t").alias("i", "a"), "t")
    pairs = heads.select("a", F.explode(F.slice("t", F.col("i") + 2, F.size("t") - F.col("i") - 1)).alias("b"))
    return pairs.groupBy(F.col("a").alias("tag_a"), F.col("b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def hashtag_components(posts: DataFrame, col: str = "text") -> DataFrame:
    """``(hashtag, component, size)``: clusters of tags linked by shared lines."""
    vertices = S.hashtags(posts, col).select(F.col("hashtag").alias("v")).distinct()
    # Linking a line's first tag to its others connects the same tags as all pairs.
    tags = X.to_lines(posts, col).select(S.distinct_line_tags("line").alias("t")).where(F.size("t") >= 2)
    edges = tags.select(F.get("t", F.lit(0)).alias("a"), F.explode("t").alias("b"))
    return connected_components(vertices, edges).select(
        F.col("v").alias("hashtag"), "component", "size"
    )


# ---------------------------------------------------------------- sentiment


def scored_lines(
    posts: DataFrame,
    lexicon: DataFrame,
    col: str = "text",
    keep: Sequence[str] = ("post_id", "ingested_at"),
    lowercase: bool = False,
) -> DataFrame:
    """``(…keep, line_no, line, diff, n_tokens)`` for every line of every post."""
    lines = post_lines(_text(posts, col, lowercase), col, keep)
    return score_records(lines, "line", lexicon)


def post_sentiment_scores(posts: DataFrame, lexicon: DataFrame, col: str = "text") -> DataFrame:
    """``(post_id, ingested_at, line_no, diff, n_tokens)``."""
    return scored_lines(posts, lexicon, col).select("post_id", "ingested_at", "line_no", "diff", "n_tokens")


def hashtag_sentiment(
    posts: DataFrame,
    lexicon: DataFrame,
    col: str = "text",
    lowercase: bool = False,
    by_day: str | None = None,
) -> DataFrame:
    """``([day,] hashtag, sentiment[, records])``: summed diff over summed tokens of
    the lines carrying each tag, a line counting once per distinct tag in it.

    ``lowercase`` lower-cases the posts (not the word lists) first, so tags merge
    across case. ``by_day`` names a timestamp column whose UTC day becomes a key.
    """
    keep = [by_day] if by_day else []
    recs = scored_lines(posts, lexicon, col, keep=keep, lowercase=lowercase).withColumn(
        "tags", S.distinct_line_tags("line")
    )
    if by_day:
        recs = recs.withColumn("day", utc_day(by_day))
        return S.tag_ratio(recs, group=["day"], with_records=True).select("day", "hashtag", "sentiment", "records")
    return S.tag_ratio(recs)


def hashtag_day_use(posts: DataFrame, lexicon: DataFrame, col: str = "text") -> DataFrame:
    """``(day, hashtag, cnt, authors, sentiment, rank)``: each UTC posting day's use of hashtags.

    ``rank`` is one more than the day's hashtags with a greater count. It comes from the
    day's distinct counts, which are few, so that no task orders all hashtags of a day.
    """
    lines = scored_lines(posts, lexicon, col, keep=["author_id", "posted_at"])
    lines = lines.select(utc_day("posted_at").alias("day"), "author_id", "diff", "n_tokens", T.hashtags_in_text("line").alias("tags"))
    # every mention counts, but a line's words count once for each tag
    none = F.lit(0).cast("long")
    mention = F.transform("tags", lambda t: F.struct(t.alias("hashtag"), F.lit(1).alias("n"), none.alias("diff"), none.alias("tokens")))
    once = F.transform(
        F.array_distinct("tags"),
        lambda t: F.struct(t.alias("hashtag"), F.lit(0).alias("n"), F.col("diff").alias("diff"), F.col("n_tokens").alias("tokens")),
    )
    use = (
        lines.where(F.size("tags") > 0)
        .select("day", "author_id", F.inline(F.concat(mention, once)))
        .groupBy("day", "hashtag")
        .agg(
            F.sum("n").alias("cnt"),
            F.count_distinct("author_id").alias("authors"),
            F.try_divide(F.sum("diff").cast("double"), F.sum("tokens").cast("double")).alias("sentiment"),
        )
    )
    counts = use.groupBy("day", "cnt").agg(F.count(F.lit(1)).alias("tags"))
    greater = Window.partitionBy("day").orderBy(F.desc("cnt")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("day", "cnt", (1 + F.coalesce(F.sum("tags").over(greater), F.lit(0))).alias("rank"))
    return use.join(ranks, ["day", "cnt"]).select("day", "hashtag", "cnt", "authors", "sentiment", "rank")


def hashtag_sentiment_latest(posts: DataFrame, lexicon: DataFrame, col: str = "text") -> DataFrame:
    """Sentiment over the current version of each post."""
    current = S.latest_versions(posts.select("post_id", "ingested_at", col))
    return hashtag_sentiment(current.select(col), lexicon, col)


def hashtag_sentiment_carry(posts: DataFrame, lexicon: DataFrame, col: str = "text") -> DataFrame:
    """Sentiment where a tag is credited with every record of its thread from its
    first mention on (identical rows counted once).

    Records are lines ordered by (posted_at, post_id, ingested_at, line_no)
    within a thread; suffix sums are computed by posting day and second so that a
    very long thread is spread over many tasks.
    """
    # Copies of a delivery are identical rows, so a plain distinct (a hash
    # aggregate on all columns) removes them.
    distinct_posts = posts.select("thread_id", "post_id", "posted_at", "ingested_at", col).distinct()
    recs = scored_lines(
        distinct_posts, lexicon, col, keep=["thread_id", "post_id", "posted_at", "ingested_at"]
    ).withColumn("tags", S.distinct_line_tags("line"))
    second = F.floor(F.unix_micros("posted_at") / F.lit(1_000_000))
    credited = S.carried_tag_sums(
        recs,
        group="thread_id",
        order=["posted_at", "post_id", "ingested_at", "line_no"],
        chunks=[utc_day("posted_at"), second],
    )
    return ratio_by(credited, ["hashtag"], "diff", "n_tokens", "sentiment")


def hashtag_sentiment_carry_files(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment where a tag is credited with every line of its file from its first mention on.

    ``lines`` comes from :func:`tally.sources.kv_text.read_lines_in_order`. A file of any
    length is worked on in parallel, split by split, with the result of reading it whole.
    """
    recs = score_records(lines, "line", lexicon).withColumn("tags", S.distinct_line_tags("line"))
    stretch = F.floor(F.col("place") / F.lit(4096))
    credited = S.carried_tag_sums(recs, group="source_file", order=["split_start", "place"], chunks=[F.col("split_start"), stretch])
    return ratio_by(credited, ["hashtag"], "diff", "n_tokens", "sentiment")


def author_sentiment(posts: DataFrame, lexicon: DataFrame, col: str = "text") -> DataFrame:
    """``(author_id, sentiment, records)`` over all lines of each author."""
    recs = scored_lines(posts, lexicon, col, keep=["author_id", "post_id", "ingested_at"])
    return recs.groupBy("author_id").agg(
        F.try_divide(F.sum("diff").cast("double"), F.sum("n_tokens").cast("double")).alias("sentiment"),
        F.count(F.lit(1)).alias("records"),
    )
