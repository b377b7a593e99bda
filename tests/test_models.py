"""The learned and statistical post jobs, checked by held-out accuracy and by
brute-force recomputation of what they report."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from tally.plans import models as M
from tally.queries import posts as Q
from tally.sources.tables import read_table


def _lines(text):
    for end in ("\r\n", "\r", "\n"):
        if text.endswith(end):
            text = text[: -len(end)]
            break
    return re.split(r"\r\n|\r|\n", text)


def _tags(line):
    t = line.rstrip(" ")
    toks = [] if line != "" and t == "" else t.split(" ")
    return [x for x in toks if re.fullmatch(r"[ \t\n\x0b\f\r]?#+[A-Za-z0-9_-]+", x)]


def test_classifier_beats_majority_on_held_out_lines(spark, sf001):
    posts = Q._posts(spark, sf001, "post_id", "ingested_at", "text")
    scored, metrics = M.sentiment_classifier(posts, Q._lexicon(spark, sf001))
    held = metrics["heldout_lines"]
    assert held > 100
    labels = Counter(r["label"] for r in scored.where("label IS NOT NULL").collect())
    majority = max(labels.values()) / sum(labels.values())
    assert metrics["heldout_accuracy"] > majority
    assert scored.count() == Q.post_lines(spark, sf001).count()


def test_topic_clusters_cover_all_tags(spark, sf001):
    support = Counter()
    for r in read_table(spark, sf001, "posts", "text").collect():
        if r["text"] is None:
            continue
        for line in _lines(r["text"]):
            for t in set(_tags(line)):
                support[t] += 1
    rows = Q.hashtag_topic_clusters(spark, sf001).collect()
    assert {r["hashtag"]: r["lines"] for r in rows} == dict(support)
    for r in rows:
        assert r["cluster"] is not None
        assert len(r["cluster_terms"] or []) <= 5


def test_topic_clusters_separate_topics(spark):
    # Posts on two topics, made up for the test; some tags stand on one line only.
    texts = [f"#sea{i} boat wave sail harbour" for i in range(6)] + [f"#bread{i} flour oven yeast dough" for i in range(6)]
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, text string")
    found = {r["hashtag"]: r["cluster"] for r in M.hashtag_topic_clusters(posts, k=2).collect()}
    sea, bread = ({c for tag, c in found.items() if tag.startswith(name)} for name in ("#sea", "#bread"))
    assert len(found) == 12 and len(sea) == len(bread) == 1 and sea != bread


def test_trend_bursts_match_hourly_counts(spark, sf001):
    hourly = defaultdict(Counter)
    for r in read_table(spark, sf001, "posts", "posted_at", "text").collect():
        if r["text"] is None:
            continue
        h = int(r["posted_at"].timestamp() // 3600)
        for t in (t for line in _lines(r["text"]) for t in _tags(line)):
            hourly[t][h] += 1
    rows = Q.hashtag_trend_bursts(spark, sf001).collect()
    assert rows
    for r in rows:
        h = int(r["hour"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp() // 3600)
        past = [hourly[r["hashtag"]][h - i] for i in range(1, 25)]
        mean = sum(past) / 24
        sd = max(math.sqrt(max(sum(x * x for x in past) / 24 - mean * mean, 0.0)), 1.0)
        assert r["cnt"] == hourly[r["hashtag"]][h]
        assert r["baseline"] == pytest.approx(mean)
        assert r["zscore"] == pytest.approx((r["cnt"] - mean) / sd)
        assert r["cnt"] >= 5 and r["zscore"] >= 3
