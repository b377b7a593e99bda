"""Stored-file round trips and re-runs of the incremental jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.plans import hashtags as H
from tally.plans import records as P
from tally.queries import records, text
from tally.sources import kv_text as KV


def test_count_file_round_trip(spark, sf001, tmp_path):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").select("text")
    counts = H.hashtag_count(posts)
    out = str(tmp_path / "counts")
    KV.write_lines(counts.select(KV.kv_line(F.col("hashtag"), F.col("cnt")).alias("line")), out)
    stored = P.top_ten_hashtags(KV.read_lines(spark, out)).select("hashtag", "cnt")
    direct = H.top_hashtags(counts, 10, "collapse")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))


def test_exports(spark, sf001):
    exported = [r["line"] for r in text.word_count_kv_export(spark, sf001).collect()]
    counts = {r["word"]: r["cnt"] for r in text.word_count(spark, sf001).collect()}
    assert sorted(exported) == sorted(f"{w}\t{c}" for w, c in counts.items())
    listeners = records.unique_listeners_sorted_export(spark, sf001).orderBy("row_no").collect()
    assert [r["row_no"] for r in listeners] == list(range(1, len(listeners) + 1))
    tracks = [int(r["line"].split("\t")[0]) for r in listeners]
    assert tracks == sorted(tracks)


def test_sentiment_export_round_trips(spark, sf001):
    from tally.queries import posts

    want = {r["hashtag"]: r["sentiment"] for r in posts.hashtag_sentiment(spark, sf001).collect()}
    lines = [r["line"] for r in posts.hashtag_sentiment_kv_export(spark, sf001).collect()]
    got = {line.rsplit("\t", 1)[0]: float(line.rsplit("\t", 1)[1]) for line in lines}
    assert got == want
