"""Similarity, recommendations, stored tables and file-order jobs on small rows made for each test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tally.operators import overlap
from tally.plans import hashtags as H
from tally.plans import listening, records, sales_table, word_index
from tally.session import new_work_dir
from tally.sources import kv_text as KV


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("block, few", [(1000, 100), (4, 3), (4, 0)])
def test_most_similar_sets(spark, monkeypatch, block, few):
    monkeypatch.setattr(overlap, "BLOCK_SETS", block)
    monkeypatch.setattr(overlap, "FEW_SETS", few)
    rnd = random.Random(3)
    sets = {s: {m for m in range(30) if rnd.random() < rnd.choice([0.05, 0.3])} | ({99} if s % 3 else set()) for s in range(60)}
    rows = [(s, m) for s, members in sets.items() for m in members]
    want = []
    for a in sets:
        found = [(-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b) for b in sets if a != b and sets[a] & sets[b]]
        want += [(a, i + 1, b, len(sets[a] & sets[b]), -s) for i, (s, b) in enumerate(sorted(found)[:3])]
    got = overlap.most_similar(spark.createDataFrame(rows, "set int, member int"), 3).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_pairs_of_sets_never_travel(spark):
    rows = spark.createDataFrame([(s, m) for s in range(9) for m in range(s, 12)], "set int, member int")
    pairs = overlap.shared_members(rows, 3)
    above = plan_text(pairs).split("Generate")[0]
    assert "HashAggregate" in above and "Exchange" not in above
    assert {(min(r.a, r.b), max(r.a, r.b)): r.shared for r in pairs.collect()}[7, 8] == 4


@pytest.mark.parametrize("sent", [1000, 0])
def test_candidates_are_ranked_where_their_user_is(spark, monkeypatch, sent):
    monkeypatch.setattr(listening, "SENT_TRACKS", sent)
    plays = spark.createDataFrame([(u, (u * 7 + i * i) % 40) for u in range(30) for i in range(5)], "user_id int, track_id int")
    out = listening.recommend_tracks(plays, k=4, rank=2, iterations=1, popular=20)
    if sent:
        above = plan_text(out).split("Generate explode(tracks")[0]
        assert "Window" in above and "Exchange" not in above
    got = out.collect()
    assert len({(r.user_id, r.track_id) for r in got}) == len(got) == 30 * 4
    assert not {(r.user_id, r.track_id) for r in got} & set(map(tuple, plays.collect()))


def test_recommendations_follow_tastes(spark):
    """Held-out plays of listeners with tastes rank above a list of what is popular."""
    rnd = random.Random(5)
    plays, held = [], {}
    for user in range(240):
        taste = user % 4
        own = rnd.sample(range(taste * 30, taste * 30 + 30), 12)
        held[user] = own.pop()
        plays += [(user, t) for t in own + rnd.sample(range(120, 130), 3) for _ in range(rnd.randint(1, 3))]
    got = defaultdict(set)
    out = listening.recommend_tracks(spark.createDataFrame(plays, "user_id int, track_id int"), rank=8)
    for r in out.collect():
        got[r.user_id].add(r.track_id)
    played = defaultdict(set)
    for user, track in plays:
        played[user].add(track)
    assert all(len(t) == 10 and not t & played[user] for user, t in got.items()) and set(got) == set(held)
    popular = [t for t, _ in Counter(t for tracks in played.values() for t in tracks).most_common()]
    listed = sum(t in [p for p in popular if p not in played[user]][:10] for user, t in held.items())
    assert sum(t in got[user] for user, t in held.items()) > 2 * listed


def test_spells_cross_year_ends(spark):
    def line(day: str, high: float, low: float) -> str:
        return f"00001 {day}  2.622  -90.00   30.00 {high:7.1f} {low:7.1f}"

    days = [("20241230", 36, 20), ("20241231", 40, 20), ("20241231", 38, 5), ("20250101", 37, 20), ("20250103", 36, 20), ("20250230", 39, 9)]
    rows = spark.createDataFrame([(line(*d),) for d in [*days, days[0]]], "line string")
    d = dt.date
    assert sorted(map(tuple, records.hot_cold_spells(rows).collect())) == [
        ("00001", "Cold Day", d(2024, 12, 31), d(2024, 12, 31), 1, 5.0),
        ("00001", "Hot Day", d(2024, 12, 30), d(2025, 1, 1), 3, 40.0),
        ("00001", "Hot Day", d(2025, 1, 3), d(2025, 1, 3), 1, 36.0),
    ]


def test_sales_table_by_day(spark):
    # Sales made up for the test.
    good = ['1/2/09 6:17,P1,"1,200",Visa,"Doe, ""J""",Rome, ,Italy ,2/30/09 1:00,1/3/2009 7:05,41.9,1e3', "x,P2,12a,,,,,Peru"]
    bad = ["1/2/09 6:17,P1,1200,Visa", 'a,b,c,d,"e,f,g,h,i']
    lines = ["Transaction_date,Product,Price", "", *good, good[0], *bad]
    rows = spark.createDataFrame([("f", 3 if i == 4 else i + 1, x) for i, x in enumerate(lines)], "source_file string, line_no long, line string")
    table, rejected = new_work_dir(spark, "sales"), new_work_dir(spark, "rejected")
    sales_table.load_sales(rows, table, rejected)
    got = {r.line_no: r for r in sales_table.read_sales(spark, table).collect()}
    time = lambda *t: dt.datetime(*t)
    local = lambda t: t and t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert (set(got), local(got[3].sold_at), got[3].price, got[3].name, got[3].state, got[3].country) == ({3, 4}, time(2009, 1, 2, 6, 17), 1200, 'Doe, "J"', None, "Italy")
    assert (got[3].account_created, local(got[3].last_login), got[3].latitude, got[3].longitude) == (None, time(2009, 1, 3, 7, 5), 41.9, None)
    assert (got[4].sold_at, got[4].price, got[4].country) == (None, None, "Peru")
    assert {(r.line, r.reason) for r in spark.read.parquet(rejected).collect()} == {(bad[0], "short"), (bad[1], "quote")}
    one_day = sales_table.read_sales(spark, table).where("sold_on = DATE'2009-01-02'")
    assert "PartitionFilters: [isnotnull(sold_on" in plan_text(one_day) and one_day.count() == 1


def test_word_lookup_reads_little(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    path = new_work_dir(spark, "index")
    word_index.write_index(lines, path)
    word = lines.select(F.explode(F.split("line", " ")).alias("w")).where("w != ''").first().w.strip()
    found = word_index.look_up(spark, path, word)
    plan = plan_text(found)
    assert "PartitionFilters: [isnotnull(folder" in plan and "EqualTo(word," in plan
    want = word_index.index_words(lines).where(F.col("word") == word)
    assert sorted(found.collect()) == sorted(want.collect()) != []
    files = {r.f for r in found.select(F.input_file_name().alias("f")).distinct().collect()}
    assert len({f.rsplit("/", 2)[1] for f in files}) == 1


def test_carried_tags_over_split_files(spark):
    """A file that many tasks read gives what reading it in order gives."""
    rnd = random.Random(2)
    texts = [(f"f{i % 2}", i, " ".join(rnd.choice(["good", "bad", "so", "", f"#t{rnd.randint(0, 40)}"]) for _ in range(8))) for i in range(6000)]
    rows = spark.createDataFrame(texts, "part string, place int, text string")
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, polarity int")
    path = new_work_dir(spark, "carry")
    KV.write_texts_by_group(rows, path, "part", ["place"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = KV.read_lines_in_order(spark, path)
        assert lines.select("source_file", "split_start").distinct().count() > 10
        got = {r.hashtag: r.sentiment for r in H.hashtag_sentiment_carry_files(lines, lexicon).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    sums = defaultdict(lambda: [0, 0])
    for part in ("f0", "f1"):
        carried = set()
        for _, _, text in (t for t in texts if t[0] == part):
            tokens = text.rstrip(" ").split(" ") if text.strip(" ") or not text else []
            carried |= {t for t in tokens if t.startswith("#")}
            for tag in carried:
                sums[tag][0] += tokens.count("good") - tokens.count("bad")
                sums[tag][1] += len(tokens)
    assert got == {t: pytest.approx(d / n, abs=1e-12) for t, (d, n) in sums.items()}


def test_single_file_keeps_the_aggregation_parallel(spark):
    counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    plan = plan_text(KV.in_file_order(counts, ["k"], single_file=True))
    assert "Exchange SinglePartition, REPARTITION_BY_NUM" in plan and "Exchange hashpartitioning(" in plan
