"""Inputs at the edges of what the jobs take: very long fields, long chains,
edits that move a post, and empty tables."""

from __future__ import annotations

import datetime as dt

from tally.functions import records as FR
from tally.operators.graph import connected_components
from tally.plans import hashtags as H

POSTS = "post_id long, author_id long, thread_id long, posted_at timestamp, ingested_at timestamp, lang string, source string, text string"


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12)


def test_very_long_quoted_csv_fields(spark):
    long, doubled = "x," * 100_000, '""' * 50_000
    lines = spark.createDataFrame([(f'a,"{long}",b',), (f'"{doubled}",c',)], "line string")
    got = [r[0] for r in lines.select(FR.csv_fields("line")).collect()]
    assert got == [["a", long, "b"], ['"' * 50_000, "c"]]


def test_a_chain_of_a_thousand_vertices_is_one_component(spark):
    edges = spark.range(999).selectExpr("id as a", "id + 1 as b")
    rows = connected_components(spark.range(1001).selectExpr("id as v"), edges).collect()
    assert {(r.component, r["size"]) for r in rows} == {(0, 1000), (1000, 1)}


def test_chained_hashtags_form_one_cluster(spark):
    posts = spark.createDataFrame([(f"#t{i:03} #t{i + 1:03} #t{i + 2:03}",) for i in range(0, 150, 2)], "text string")
    assert {(r.component, r["size"]) for r in H.hashtag_components(posts).collect()} == {("#t000", 151)}
