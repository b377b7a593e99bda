"""Properties checked on generated text against plain-Python models."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.plans import hashtags as H
from tally.plans import words as W

# Generated lines mix words, hashtags, odd white space and punctuation.
PIECES = st.sampled_from(list("ab#A_- \t\x0b\x0c\xa0,.") + ["#a", "##b", " ", "  ", "x"])
LINES = st.lists(st.lists(PIECES, max_size=10).map("".join), min_size=0, max_size=8)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_words(line):
    return re.findall(r"[^ \t\n\r\f]+", line)


def py_tokens(line):
    t = line.rstrip(" ")
    return [] if line != "" and t == "" else t.split(" ")


@SETTINGS
@given(LINES)
def test_word_counts_match_model(spark, lines_df, lines):
    got = {r["word"]: r["cnt"] for r in W.word_count(lines_df(lines)).collect()}
    assert got == dict(Counter(w for line in lines for w in py_words(line)))


@SETTINGS
@given(LINES)
def test_bigram_law(spark, lines_df, lines):
    got = W.bigram_count(lines_df(lines)).collect()
    want = Counter((t[i], t[i + 1]) for line in lines for t in [py_tokens(line)] for i in range(len(t) - 1))
    assert {(r["w1"], r["w2"]): r["cnt"] for r in got} == dict(want)
    assert sum(r["cnt"] for r in got) == sum(max(len(py_tokens(line)) - 1, 0) for line in lines)


@SETTINGS
@given(LINES)
def test_hashtag_counts_match_model(spark, lines_df, lines):
    text = "\n".join(lines)
    got = {r["hashtag"]: r["cnt"] for r in H.hashtag_count(lines_df([text], "text")).collect()}
    tags = [t for line in lines for t in py_tokens(line) if re.fullmatch(r"[ \t\n\x0b\f\r]?#+[A-Za-z0-9_-]+", t)]
    assert got == dict(Counter(tags))


@SETTINGS
@given(LINES)
def test_lowercase_law_and_repartition(spark, lines_df, lines):
    df = lines_df(lines)
    a = sorted(tuple(r) for r in W.bigram_count(df, lowercase=True).collect())
    b = sorted(tuple(r) for r in W.bigram_count(lines_df([x.lower() for x in lines])).collect())
    c = sorted(tuple(r) for r in W.bigram_count(df.repartition(3), lowercase=True).collect())
    assert a == b == c
