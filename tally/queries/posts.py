"""Jobs over the social posts table (``posts``) and the opinion word lists
(``lexicon_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans import hashtags as H
from tally.plans import words as W
from tally.session import new_work_dir
from tally.sources import kv_text as KV
from tally.sources import side_files as SF
from tally.sources.tables import LEXICON_LINES, POSTS, read_table

def _posts(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, POSTS, *(cols or ("text",)))


def _lexicon_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LEXICON_LINES, "list_name", "line")


def _lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return SF.lexicon_table(_lexicon_lines(spark, base_dir))


# ------------------------------------------------------------------- counts


def hashtag_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every hashtag, case-sensitive, repeats counted."""
    return H.hashtag_count(_posts(spark, base_dir))


def hashtag_count_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag counts of lower-cased posts, so case variants merge."""
    return H.hashtag_count(_posts(spark, base_dir), lowercase=True)


def hashtag_count_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag counts over the current version of each post."""
    return H.hashtag_count_latest(_posts(spark, base_dir, "post_id", "ingested_at", "text"))


def hashtag_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag occurrences per UTC posting day."""
    return H.hashtag_daily_counts(_posts(spark, base_dir, "posted_at", "text"))


def hashtag_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First posting time, author and post of every hashtag, with its occurrences."""
    return H.hashtag_first_seen(_posts(spark, base_dir, "posted_at", "author_id", "post_id", "text"))


def hashtag_distinct_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct authors, distinct posts and occurrences of each hashtag."""
    return H.hashtag_distinct_authors(_posts(spark, base_dir, "author_id", "post_id", "text"))


def top_hashtags_from_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, then one tag for each of the ten largest distinct counts."""
    return H.top_hashtags(H.hashtag_count(_posts(spark, base_dir)), 10, "collapse")


def top_hashtags_keep_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent hashtags, ties broken by ascending tag."""
    return H.top_hashtags(H.hashtag_count(_posts(spark, base_dir)), 10, "keep")


def top_hashtags_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent hashtags of each UTC posting day."""
    return H.top_hashtags_per_day(H.hashtag_daily_counts(_posts(spark, base_dir, "posted_at", "text")))


def hashtag_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines holding both of two different hashtags."""
    return H.hashtag_cooccurrence(_posts(spark, base_dir))


def hashtag_cooccurrence_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected clusters of hashtags that share lines."""
    return H.hashtag_components(_posts(spark, base_dir))


def approx_heavy_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags holding at least 0.1% of all occurrences, found in small memory."""
    return H.heavy_hashtags(_posts(spark, base_dir), share=0.001)


def approx_post_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of space tokens per post line."""
    return W.token_count_quantiles(H.post_lines(_posts(spark, base_dir), keep=()))


# --------------------------------------------------------------- line tables


def post_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line of each post."""
    return H.post_lines(_posts(spark, base_dir, "post_id", "ingested_at", "text"))


def post_space_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space-token array of every post line."""
    return H.post_space_tokens(_posts(spark, base_dir, "post_id", "ingested_at", "text"))


def post_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hashtag occurrence with its post, line and token position."""
    return H.post_hashtags(_posts(spark, base_dir, "post_id", "ingested_at", "text"))


def post_distinct_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct hashtags of each post line."""
    return H.post_distinct_hashtags(_posts(spark, base_dir, "post_id", "ingested_at", "text"))


# ----------------------------------------------------------------- lexicon


def lexicon_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word-to-polarity table of both word lists."""
    return _lexicon(spark, base_dir)


def lexicon_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words on both lists with their line counts on each."""
    return SF.lexicon_conflicts(_lexicon_lines(spark, base_dir))


# --------------------------------------------------------------- sentiment


def post_sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon score and token count of every post line."""
    posts = _posts(spark, base_dir, "post_id", "ingested_at", "text")
    return H.post_sentiment_scores(posts, _lexicon(spark, base_dir))


def hashtag_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hashtag, summed lexicon diff over summed tokens of its lines."""
    posts = _posts(spark, base_dir, "text")
    return H.hashtag_sentiment(posts, _lexicon(spark, base_dir))


def hashtag_sentiment_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag sentiment of lower-cased posts (word lists unchanged)."""
    posts = _posts(spark, base_dir, "text")
    return H.hashtag_sentiment(posts, _lexicon(spark, base_dir), lowercase=True)


def hashtag_sentiment_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag sentiment per UTC posting day, with the records credited."""
    posts = _posts(spark, base_dir, "posted_at", "text")
    return H.hashtag_sentiment(posts, _lexicon(spark, base_dir), by_day="posted_at")


def hashtag_sentiment_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag sentiment over the current version of each post."""
    posts = _posts(spark, base_dir, "post_id", "ingested_at", "text")
    return H.hashtag_sentiment_latest(posts, _lexicon(spark, base_dir))


def hashtag_sentiment_carry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag sentiment with tags carried to every later record of their thread."""
    posts = _posts(spark, base_dir, "thread_id", "post_id", "posted_at", "ingested_at", "text")
    return H.hashtag_sentiment_carry(posts, _lexicon(spark, base_dir))


def author_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon sentiment of each author over all their lines."""
    posts = _posts(spark, base_dir, "author_id", "post_id", "ingested_at", "text")
    return H.author_sentiment(posts, _lexicon(spark, base_dir))


def hashtag_sentiment_kv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag sentiment written as ``hashtag<TAB>value`` text lines, read back."""
    result = hashtag_sentiment(spark, base_dir)
    out = new_work_dir(spark, "hashtag_sentiment_kv")
    lines = result.select("hashtag", KV.kv_line(F.col("hashtag"), KV.java_double_text(F.col("sentiment"))).alias("line"))
    KV.write_lines(lines, out, order=["hashtag"])
    return KV.read_lines(spark, out)


# ------------------------------------------------------------- models, trends


def post_sentiment_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """A classifier trained on lexicon-labelled lines scoring every post line."""
    from tally.plans.models import sentiment_classifier

    posts = _posts(spark, base_dir, "post_id", "ingested_at", "text")
    scored, _ = sentiment_classifier(posts, _lexicon(spark, base_dir))
    return scored


def hashtag_topic_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags clustered by the words of the lines that carry them."""
    from tally.plans.models import hashtag_topic_clusters as clusters

    return clusters(_posts(spark, base_dir))


def hashtag_trend_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag hours whose counts burst far above the previous day's level."""
    from tally.plans.models import hashtag_trend_bursts as bursts

    return bursts(_posts(spark, base_dir, "posted_at", "text"))


def hashtag_sentiment_carry_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carried-tag sentiment over text files: the posts of each day of arrival are written
    as one file, which is then scored by its own line order."""
    arrived = _posts(spark, base_dir, "post_id", "ingested_at", "text").withColumn("day", H.utc_day("ingested_at"))
    out = new_work_dir(spark, "post_files")
    KV.write_texts_by_group(arrived, out, "day", ["ingested_at", "post_id"])
    return H.hashtag_sentiment_carry_files(KV.read_lines_in_order(spark, out), _lexicon(spark, base_dir))
