"""Physical plan checks: no Python evaluation anywhere in the counting jobs,
column pruning and predicate pushdown at the scan, and a single shuffle where
one suffices."""

from __future__ import annotations

import inspect

import pytest
from tally.plans import records as P
from tally.plans import words as W
from tally.queries import posts, records, text


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> int:
    return plan_text(df).count("Exchange")


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Every table job except those that write files, train models or iterate.
SKIP = {"track_recommendations", "post_sentiment_classifier", "hashtag_topic_clusters", "hashtag_cooccurrence_components"}
JOBS = [
    (m, n)
    for m in (text, posts, records)
    for n, f in sorted(vars(m).items())
    if inspect.isfunction(f) and f.__module__ == m.__name__ and not n.startswith("_")
    and n not in SKIP and not any(w in n for w in ("export", "weather_malformed", "rejects"))
]


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_evaluation(spark, sf001, mod, name):
    plan = plan_text(getattr(mod, name)(spark, sf001))
    assert not any(n in plan for n in PY_NODES), plan


def test_counts_shuffle_once(spark, sf001):
    for job in (text.word_count, text.bigram_count, posts.hashtag_count):
        assert exchanges(job(spark, sf001)) == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(posts.hashtag_count(spark, sf001))
    assert "ReadSchema: struct<text:string>" in plan
    plan = plan_text(records.unique_listeners(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_top_k_per_day_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(posts.top_hashtags_per_day(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_extreme_days_is_one_scan(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/weather_lines.parquet").select("line")
    assert exchanges(P.extreme_days(lines)) == 0


def test_carried_tag_window_splits_threads_into_chunks(spark, sf001):
    import re

    plan = plan_text(posts.hashtag_sentiment_carry(spark, sf001))
    # The record-level suffix sums are partitioned by (thread, day, second), the seconds' totals by (thread, day).
    assert re.search(r"hashpartitioning\(thread_id#\d+L?, _chunk0#\d+L?, _chunk1#\d+L?", plan), plan
    assert re.search(r"Window \[sum\([^)]*\) windowspecdefinition\(thread_id#\d+L?, _chunk0#\d+L?, _chunk1#\d+L? DESC", plan), plan


def test_global_top_k_keeps_k_per_task(spark, sf001):
    for job in (posts.top_hashtags_keep_ties, posts.top_hashtags_from_posts, text.top_words):
        assert "TakeOrderedAndProject" in plan_text(job(spark, sf001))
