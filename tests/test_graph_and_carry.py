"""Jobs checked against plain-Python versions of the same rule."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

import pytest

from tally.queries import posts, records
from tally.sources.tables import read_table


def _lines(text):
    body = text
    for end in ("\r\n", "\r", "\n"):
        if body.endswith(end):
            body = body[: -len(end)]
            break
    import re

    return re.split(r"\r\n|\r|\n", body)


def _tokens(line):
    t = line.rstrip(" ")
    if line != "" and t == "":
        return []
    return t.split(" ")


def _is_tag(tok):
    import re

    return re.fullmatch(r"[ \t\n\x0b\f\r]?#+[A-Za-z0-9_-]+", tok) is not None


def test_components_match_union_find(spark, sf001):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in read_table(spark, sf001, "posts", "text").collect():
        if r["text"] is None:
            continue
        for line in _lines(r["text"]):
            tags = sorted({t for t in _tokens(line) if _is_tag(t)})
            for t in tags:
                parent.setdefault(t, t)
            for a in tags[1:]:
                ra, rb = find(tags[0]), find(a)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    want = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r["hashtag"]: (r["component"], r["size"]) for r in posts.hashtag_cooccurrence_components(spark, sf001).collect()}
    # Python compares str by code point, Spark by UTF-8 bytes; identical on these ASCII-only tags.
    assert got == want


def test_carry_matches_sequential_model(spark, sf001):
    lex = {r["word"]: r["polarity"] for r in posts.lexicon_table(spark, sf001).collect()}
    rows = read_table(spark, sf001, "posts").dropDuplicates(["post_id", "ingested_at"]).collect()
    by_thread = defaultdict(list)
    for r in rows:
        if r["text"] is None:
            continue
        for i, line in enumerate(_lines(r["text"]), 1):
            by_thread[r["thread_id"]].append(((r["posted_at"], r["post_id"], r["ingested_at"], i), line))
    sums = defaultdict(lambda: [0, 0])
    for recs in by_thread.values():
        carried = set()
        for _, line in sorted(recs):
            toks = _tokens(line)
            carried |= {t for t in toks if _is_tag(t)}
            diff = sum(lex.get(t, 0) for t in toks)
            for t in carried:
                sums[t][0] += diff
                sums[t][1] += len(toks)
    want = {t: d / n for t, (d, n) in sums.items() if n}
    got = {r["hashtag"]: r["sentiment"] for r in posts.hashtag_sentiment_carry(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(got[t] == pytest.approx(want[t], rel=1e-9, abs=1e-12) for t in want)


def test_csv_sales_match_csv_module(spark, sf001):
    counts, revenue = defaultdict(int), defaultdict(int)
    for r in read_table(spark, sf001, "sales_csv", "line").collect():
        line = r["line"]
        if line == "":
            continue
        f = next(csv.reader(io.StringIO(line)))
        if len(f) < 8 or f[0] == "Transaction_date":
            continue
        country = f[7].strip() or None
        counts[country] += 1
        price = f[2].replace(",", "")
        if price.lstrip("+-").isdigit() and price.lstrip("+-").isascii():
            revenue[country] += int(price)
    got = {r["country"]: (r["revenue"], r["cnt"]) for r in records.sales_revenue_per_country(spark, sf001).collect()}
    assert got == {c: (revenue[c], n) for c, n in counts.items()}
    got_cnt = {r["country"]: r["cnt"] for r in records.sales_per_country_csv(spark, sf001).collect()}
    assert got_cnt == dict(counts)
