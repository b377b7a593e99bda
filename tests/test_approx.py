"""Approximate jobs against exact answers computed by the exact jobs."""

from __future__ import annotations


from tally.functions import text as T
from tally.queries import posts, records, text


def test_heavy_hashtags_bounds(spark, sf001):
    exact = {r["hashtag"]: r["cnt"] for r in posts.hashtag_count(spark, sf001).collect()}
    n = sum(exact.values())
    got = {r["hashtag"]: r["cnt"] for r in posts.approx_heavy_hashtags(spark, sf001).collect()}
    must = {t for t, c in exact.items() if c >= 0.001 * n}
    assert must <= set(got)
    assert all(exact[t] >= 0.0009 * n for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.0001 * n for t in got)


def test_heavy_hitters_with_collisions(spark):
    from tally.operators.sketches import heavy_hitters

    # Tiny sketches force hash collisions; survivors are still counted exactly.
    keys = [("hot",)] * 500 + [(f"k{i}",) for i in range(2000)] + [("warm",)] * 30
    df = spark.createDataFrame(keys, "k string")
    got = {r["k"]: r["cnt"] for r in heavy_hitters(df, "k", phi=0.01, width=8, depth=2).collect()}
    assert got == {"hot": 500, "warm": 30}


def test_post_length_quantiles_rank_error(spark, sf001):
    lines = posts.post_lines(spark, sf001).select(T.space_token_count("line").alias("n"))
    values = sorted(r["n"] for r in lines.collect())
    total = len(values)
    for r in posts.approx_post_length_quantiles(spark, sf001).collect():
        q, v = r["quantile"], r["n_tokens"]
        below = sum(1 for x in values if x < v) / total
        at_most = sum(1 for x in values if x <= v) / total
        assert below <= q + 0.01 and at_most >= q - 0.01
        assert v in values


def test_approx_unique_listeners(spark, sf001):
    exact = {r["track_id"]: r["listeners"] for r in records.unique_listeners(spark, sf001).collect()}
    got = {r["track_id"]: r["listeners"] for r in records.approx_unique_listeners(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = sum(1 for t in exact if abs(got[t] - exact[t]) <= 0.05 * exact[t] + 1)
    assert close >= 0.99 * len(exact)
    assert all(abs(got[t] - exact[t]) <= 0.15 * exact[t] + 1 for t in exact)


def test_vocabulary_estimate(spark, sf001):
    exact = text.word_count(spark, sf001).count()
    est = text.approx_vocabulary_size(spark, sf001).first()["distinct_words"]
    assert abs(est - exact) <= 0.03 * exact
