"""End-to-end runs of the text jobs, file in and file out.

Each runner reads a folder (or file or glob) of text files, runs one job and
writes its result as ``key<TAB>value`` text lines, failing when the output exists
unless ``overwrite`` is set. Job counters (words read, malformed or invalid
lines) are collected in the same pass with an :class:`Observation` and returned
as a dict; malformed lines go to a quarantine folder when one is given.

These are the entry points a scheduled pipeline calls; the job logic itself lives
in :mod:`tally.plans`.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tally.operators import records as R
from tally.operators import text as X
from tally.plans import hashtags as H
from tally.plans import records as P
from tally.plans import words as W
from tally.sources import kv_text as KV
from tally.sources import side_files as SF


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def _counted(counter: Observation, name: str, rows: DataFrame, condition: Column | bool = True) -> int:
    """An observed count of the ``rows`` that meet ``condition``.

    When no row is left after filtering, Spark may drop the observed step from the
    plan and has no metrics to give; the rows are then counted on their own.
    """
    try:
        return int(counter.get[name])
    except (Py4JJavaError, KeyError):
        return rows.where(condition if isinstance(condition, Column) else F.lit(condition)).count()


def _write_kv(df: DataFrame, key, value, path: str, overwrite: bool, sort: bool = True) -> None:
    lines = df.select(key.alias("_k"), KV.kv_line(key, value).alias("line"))
    KV.write_lines(lines, path, mode=_mode(overwrite), order=["_k"] if sort else ())


def run_word_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    case_sensitive: bool = True,
    skip_file: str | None = None,
    overwrite: bool = False,
) -> dict:
    """Count words of text files; optional lower-casing and skip-pattern file.

    Returns ``{"input_words": n}``, the number of words counted.
    """
    patterns = SF.collect_patterns(SF.read_pattern_file(spark, skip_file)) if skip_file else []
    lines = W.prepare_lines(KV.read_lines(spark, input_path), "line", not case_sensitive, patterns)
    occurrences = X.words(lines, "line")
    counter = Observation("word_count")
    observed = occurrences.observe(counter, F.count(F.lit(1)).alias("input_words"))
    counts = observed.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    _write_kv(counts, F.col("word"), F.col("cnt"), output_path, overwrite)
    return {"input_words": _counted(counter, "input_words", occurrences)}


def run_bigram_count(spark: SparkSession, input_path: str, output_path: str, overwrite: bool = False) -> dict:
    """Count adjacent space-token pairs; keys are written as ``w1<TAB><TAB>+w2``."""
    counts = W.bigram_count(KV.read_lines(spark, input_path))
    key = F.concat(F.col("w1"), F.lit("\t\t+"), F.col("w2"))
    _write_kv(counts, key, F.col("cnt"), output_path, overwrite)
    return {}


def run_hashtag_count(spark: SparkSession, input_path: str, output_path: str, overwrite: bool = False) -> dict:
    """Count hashtags of posts stored one per line; output feeds :func:`run_top_ten`."""
    counts = H.hashtag_count(KV.read_lines(spark, input_path), "line")
    _write_kv(counts, F.col("hashtag"), F.col("cnt"), output_path, overwrite)
    return {}


def run_top_ten(
    spark: SparkSession,
    counts_path: str,
    output_path: str,
    k: int = 10,
    quarantine_path: str | None = None,
    overwrite: bool = False,
    on_malformed: str = "drop",
) -> dict:
    """From stored ``tag<TAB>count`` files, keep one line for each of the ``k``
    largest distinct counts, written in descending count order as one file.

    Returns ``{"malformed_lines": n}``; malformed lines are written to
    ``quarantine_path`` when given. ``on_malformed="fail"`` stops at a bad count.
    """
    lines = KV.read_lines(spark, counts_path).withColumn("source_file", F.input_file_name())
    lines = lines.withColumn("line_no", F.lit(None).cast("long"))
    rejects = R.count_rejects(lines)
    malformed = rejects.count()
    if quarantine_path:
        rejects.write.mode(_mode(overwrite)).parquet(quarantine_path)
    top = P.top_ten_hashtags(lines.select("line"), k, on_malformed)
    top.select("cnt", "line").coalesce(1).sortWithinPartitions(F.desc("cnt")).select("line").write.mode(_mode(overwrite)).text(
        output_path
    )
    return {"malformed_lines": malformed}


def run_hashtag_sentiment(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    positive_path: str,
    negative_path: str | None = None,
    lowercase: bool = False,
    overwrite: bool = False,
) -> dict:
    """Score hashtags of posts (one per line) against word-list files.

    ``lowercase`` lower-cases the posts (not the word lists) first, as one chained
    job. A missing word-list file raises; no negative list means an empty one.
    """
    lexicon = SF.lexicon_table(SF.read_word_list_files(spark, positive_path, negative_path))
    posts = KV.read_lines(spark, input_path).select(F.col("line").alias("text"))
    result = H.hashtag_sentiment(posts, lexicon, lowercase=lowercase)
    _write_kv(result, F.col("hashtag"), KV.java_double_text(F.col("sentiment")), output_path, overwrite)
    return {}


def run_extreme_days(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    hot: float = 35.0,
    cold: float = 10.0,
    one_per_day: bool = False,
    on_malformed: str = "drop",
) -> dict:
    """Write ``kind day<TAB>temp`` lines for hot and cold readings, replacing any
    earlier output. Returns ``{"malformed_lines": n}``; malformed lines go to
    ``quarantine_path`` when given, or stop the job with ``on_malformed="fail"``.
    With ``one_per_day`` only the most extreme value per kind and day is written."""
    lines = KV.read_lines(spark, input_path)
    parsed = R.parse_weather(lines)
    malformed = F.col("status").isin("short", "not_number")
    counter = Observation("weather")
    parsed = parsed.observe(counter, F.count_if(malformed).alias("malformed_lines"))
    lines_with_text = parsed.where(F.col("status") != "empty")
    readings = R.valid_records(lines_with_text, F.col("status") == "ok", on_malformed, "weather line")
    events = R.threshold_events(readings.select("day", "t_max", "t_min"), hot=hot, cold=cold)
    if one_per_day:
        events = R.most_extreme_per_day(events)
    key = F.concat_ws(" ", "kind", "day")
    out = events.select(KV.kv_line(key, KV.java_float_text(F.col("temp"))).alias("line"))
    KV.write_lines(out, output_path, mode="overwrite")
    if quarantine_path:
        R.weather_malformed(lines).write.mode("overwrite").parquet(quarantine_path)
    return {"malformed_lines": _counted(counter, "malformed_lines", R.parse_weather(lines), malformed)}


def run_sales_per_country(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    overwrite: bool = False,
    on_malformed: str = "drop",
) -> dict:
    """Count sales records per raw country field. Returns ``{"malformed_lines": n}``;
    lines under eight fields go to ``quarantine_path`` when given, or stop the job
    with ``on_malformed="fail"``."""
    lines = KV.read_lines(spark, input_path)
    if quarantine_path:
        R.parse_sales(lines).where(F.col("fields") < 8).select("line", "fields").write.mode(
            _mode(overwrite)
        ).parquet(quarantine_path)
    parsed = R.parse_sales(lines)
    counter = Observation("sales")
    parsed = parsed.observe(counter, F.count_if(F.col("fields") < 8).alias("malformed_lines"))
    valid = R.valid_records(parsed, F.col("fields") >= 8, on_malformed, "sales line")
    counts = valid.groupBy("country").agg(F.count(F.lit(1)).alias("cnt"))
    _write_kv(counts, F.col("country"), F.col("cnt"), output_path, overwrite)
    return {"malformed_lines": _counted(counter, "malformed_lines", R.parse_sales(lines), F.col("fields") < 8)}


def run_unique_listeners(
    spark: SparkSession, input_path: str, output_path: str, single_file: bool = True, overwrite: bool = False
) -> dict:
    """Distinct listeners per track, written ``track<TAB>listeners`` in numeric
    track order. Returns ``{"invalid_records": n}``."""
    parsed = R.parse_listens(KV.read_lines(spark, input_path))
    counter = Observation("listens")
    parsed = parsed.observe(counter, F.count_if(~F.col("valid")).alias("invalid_records"))
    counts = parsed.where("valid").groupBy("track_id").agg(F.count_distinct("user_id").alias("listeners"))
    lines = counts.select("track_id", KV.kv_line(F.col("track_id").cast("string"), F.col("listeners")).alias("line"))
    KV.write_lines(lines, output_path, mode=_mode(overwrite), order=["track_id"], single_file=single_file)
    return {"invalid_records": _counted(counter, "invalid_records", R.parse_listens(KV.read_lines(spark, input_path)), ~F.col("valid"))}
