"""Operators on documents against plain Python versions of what they compute."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm import exact_dedup, mixing, near_dedup, packing, personal_data, quality, sharding, token_files
from tally.llm.tokens import WordEncoder
from tally.session import new_work_dir

SPACE = r"[\x20\x09-\x0D]+"


@pytest.fixture(scope="module", params=["given", "odd"])
def docs(request, spark, data_dir, odd_texts):
    if request.param == "given":
        return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = [(i, t, "en", None if i % 3 else "s", 0, 7) for i, t in enumerate(odd_texts)]
    # columns named like the operators' own
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, id int")


def texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def groups(links: list[tuple[int, int]], ids) -> dict[int, int]:
    least = {i: i for i in ids}
    for _ in ids:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return least
    return least


def test_exact_copies(docs):
    same = defaultdict(list)
    for i, t in texts(docs).items():
        same[re.sub(SPACE, " ", t)].append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in same.values() for i in g}
    got = exact_dedup.mark_copies(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    # digests that collide must not join different texts
    weak = exact_dedup.mark_copies(docs, digest=lambda c: F.substring(F.md5(c), 1, 1)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in weak} == want


def test_repeated_rows_leave_one(docs):
    twice = docs.unionByName(docs)
    left = exact_dedup.drop_copies(twice)
    assert left.columns == docs.columns
    assert left.count() == exact_dedup.drop_copies(docs).count() == exact_dedup.mark_copies(twice).where("kept").count()


def shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs):
    sets = {i: shingles(t) for i, t in texts(docs).items()}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    pairs = {(a, b) for h in holders.values() for a in h for b in h if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = groups(links, sets)
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), least[i], least[i] == i) for i, s in sets.items()
    }


@pytest.mark.parametrize("bits", [64, near_dedup.FILTER_BITS])
def test_rows_of_ids_are_exact_when_the_bit_table_is_full(spark, monkeypatch, bits):
    monkeypatch.setattr(near_dedup, "FILTER_BITS", bits)
    ids = spark.range(-300, 300, 3)
    table = spark.range(-500, 500).selectExpr("id", "cast(id as string) as text")
    got = sorted(r.id for r in near_dedup._rows_of(ids, table).collect())
    assert got == list(range(-300, 300, 3))


def test_large_buckets_lose_no_link(docs, monkeypatch):
    want = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 2)
    assert {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()} == want


def test_near_copies_with_a_stranger_in_their_bucket_are_moved_once(spark):
    rows = spark.range(100_000).selectExpr("1L as key", "0 as band", "id", "if(id = 7, 7L, 0L) as component", "50L as n")
    cells = near_dedup._cells(rows)
    assert cells.count() <= 101_000
    assert cells.groupBy("key", "i", "j").agg(F.count("*").alias("n"), F.max(F.when(F.col("id") == 7, 1)).alias("met")).where(
        f"met is null or n > {2 * near_dedup.BLOCK_DOCS}"
    ).isEmpty()


def test_regular_words_are_told_apart(spark):
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    rows = spark.createDataFrame([(1, one), (2, other), (3, one.upper())], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(rows).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_many_shards_of_many_bytes(spark):
    rows = spark.range(1000).withColumn("size", F.lit(10**11))
    got = {r.id: r.shard for r in sharding.shard_by_bytes(rows, "id", "size", 100_000).collect()}
    assert got == {i: i * 100 + 50 for i in range(1000)}


def test_shards_are_contiguous_and_even(docs):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    rows = docs.select("doc_id", size.alias("size"), F.lit("x").alias("slot"))
    got = sorted((r.doc_id, r["size"], r.shard, r.slot) for r in sharding.shard_by_bytes(rows, "doc_id", "size", 4).collect())
    assert [g[2] for g in got] == sorted(g[2] for g in got)
    total, largest = sum(g[1] for g in got), max(g[1] for g in got)
    for shard in {g[2] for g in got}:
        own = [g for g in got if g[2] == shard]
        assert [g[3] for g in own] == list(range(len(own)))
        assert abs(sum(g[1] for g in own) - total / 4) <= largest


def test_shards_on_disk_hold_every_document(docs, spark):
    path = new_work_dir(spark, "shards")
    sharding.write_shards(docs, path, 3)
    assert spark.read.parquet(path).select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0
    assert spark.read.parquet(path).count() == docs.count()


def encoded(vocabulary: str, docs, end: int) -> dict[int, list[int]]:
    whole, found = Tokenizer.from_file(vocabulary), texts(docs)
    return {i: e.ids + [end] for i, e in zip(found, whole.encode_batch(list(found.values()), add_special_tokens=False))}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(docs, spark, vocabulary):
    files = token_files.write_token_files(docs, new_work_dir(spark, "tokens"), vocabulary, 2)
    at, want = 0, []
    for i, ids in sorted(encoded(vocabulary, docs, 2).items()):
        want.append((i, at, len(ids), crc(ids)))
        at += len(ids)
    assert sorted(map(tuple, token_files.read_digests(files).collect())) == want


def test_words_get_the_ids_of_whole_texts(vocabulary):
    some, whole = random.Random(1), Tokenizer.from_file(vocabulary)
    letters = "abcXYZéÉÀßÿþ" * 6 + string.punctuation + "09 \t\n\u0301\u00a0ªµºİ中" * 2
    texts = [None, "", *("".join(some.choices(letters, k=some.randint(0, 60))) for _ in range(3000))]
    ids, at = WordEncoder(vocabulary).encode(pa.array(texts), 2)
    want = whole.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids + [2] for e in want]


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    lengths = token_files.code_lengths(counts, 5)
    assert lengths[0] == 0 and lengths.max() <= 5
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1


@pytest.mark.parametrize("weights", [None, {"src0": 9.0, "s": 3.0}])
def test_packing_cuts_every_token_into_one_place(docs, vocabulary, weights):
    pieces = packing.pack(docs, vocabulary, 1, size=64, weights=weights).collect()
    of, places = defaultdict(list), defaultdict(list)
    for p in pieces:
        of[p.doc_id].append(p)
        places[p.sequence_id].append((p.offset, p.length))
    for i, ids in encoded(vocabulary, docs, 1).items():
        assert b"".join(p.ids for p in sorted(of[i], key=lambda p: p.start)) == np.array(ids, "<u4").tobytes()
    for k, found in places.items():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end == 64 or k == max(places)


def test_queues_keep_their_shares():
    robin = packing.RoundRobin(np.array([1000.0, 500.0, 3.0]), np.array([2.0, 1.0, 0.01]))
    at = np.arange(0, 1504, 10)
    taken = robin.taken(at)
    assert (taken.sum(1) == at).all() and (np.diff(taken, axis=0) >= 0).all()
    assert np.abs(taken[:100, 0] - at[:100] * 2 / 3.01).max() <= 2


def test_budgets_pass_shortage_to_siblings_first():
    available = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    given = mixing.leaf_budgets(available, 400, {}, 1)
    assert given == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    short = mixing.leaf_budgets({**available, ("a", "y"): 50}, 400, {}, 1)
    assert short == {("a", "x"): 10, ("a", "y"): 50, ("b", "z"): 340}


def test_mixing_reaches_its_budgets(docs):
    rows = docs.withColumn("tokens", mixing.word_count(F.col("text")))
    total, largest = rows.agg(F.sum("tokens"), F.max("tokens")).first()
    out = mixing.mix(rows, ["lang"], 0.5, max_epochs=1)
    assert set(out.columns) == {*rows.columns, "epoch"}
    leaves = rows.select("lang").distinct().count()
    assert abs(out.agg(F.sum("tokens")).first()[0] - total / 2) <= largest * leaves
    assert out.groupBy("doc_id").count().where("count > 1").isEmpty()


def test_mixing_agrees_with_a_plain_version(spark):
    rows = [(i, [None, "a", "b"][i % 3], ["x", "y"][i % 2], [None, 0, 3, 8, 40][i % 5]) for i in range(600)]
    rows += rows[:5]
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, tokens int")
    weights, budget = {("a",): 3.0, ("b", "x"): 2.0}, 9000
    out = mixing.mix(table, ["lang", "source"], budget, weights, max_epochs=3, seed=4)
    leaves = defaultdict(list)
    for i, lang, source, n in rows:
        leaves[lang or "", source].append((i, n or 0))
    given = mixing.leaf_budgets({k: sum(n for _, n in v) for k, v in leaves.items()}, budget, weights, 3)
    places = {
        (r.id, r.epoch): r.place
        for r in spark.range(600).crossJoin(spark.range(4).toDF("epoch"))
        .select("id", "epoch", mixing._place(4, F.col("epoch")).alias("place")).collect()
    }
    got = defaultdict(list)
    for r in out.collect():
        got[r.lang or "", r.source].append((r.doc_id, r.epoch))
    for leaf, docs in leaves.items():
        total = sum(n for _, n in docs)
        passes = min(3, int(given[leaf] // total))
        want, spent, rest = [(i, e) for i, _ in docs for e in range(passes)], 0, given[leaf] - passes * total
        for i, n in sorted(docs, key=lambda d: places[d[0], passes]):
            if rest > 0 and spent + n / 2 <= rest:
                want.append((i, passes))
            spent += n
        surplus = set(got[leaf]) ^ set(want)
        assert len(surplus) <= 2, (leaf, surplus)
        assert abs(sum(dict(docs)[i] for i, _ in got[leaf]) - given[leaf]) <= 40


def test_mixing_does_not_move_documents_by_leaf(spark):
    rows = spark.range(1000).selectExpr("id as doc_id", "'one' as source", "1 as tokens", "repeat('x', 99) as text")
    plan = mixing.mix(rows, ["source"], 0.5)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "whole" in line]
    assert "BroadcastHashJoin" in plan


def test_personal_data_by_form(docs):
    forms = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def valid(kind: int, value: str) -> bool:
        digits = [int(d) for d in re.sub("[^0-9]", "", value)]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        parts = kind == 1 and max(map(int, value.split("."))) <= 255
        return [True, parts, 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15][kind]

    want = {
        i: sorted((m.start(), k, m.end()) for k, f in enumerate(forms) for m in re.finditer(f, t) if valid(k, m[0]))
        for i, t in texts(docs).items()
    }
    got = personal_data.find_personal_data(docs).collect()
    assert {r.doc_id: [tuple(s) for s in r.base] for r in got} == want


def test_personal_data_by_context(spark):
    # Addresses and numbers made up for the test.
    rows = [(i, f"please write to user{i}@mail.example.com for help with item {i}") for i in range(6)]
    rows += [(10, "please write to someone@localhost for help"), (11, "the sign x@y stands for nothing"), (12, None)]
    got = {r.doc_id: r.found for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in got.pop(10)] == [(16, 0, 33)]
    assert not any(got.values())


def test_identifiers_found_by_context_bring_new_patterns(spark):
    # Addresses made up for the test.
    rows = [(i, f"please write to user{i}@mail.example.com today") for i in range(20)]
    rows += [(20 + i, f"please write to person{i}@host{i} today") for i in range(5)]
    rows += [(30 + i, f"online my handle is person{i}@host{i} since {i}") for i in range(5)]
    rows += [(40, "online my handle is newcomer@host9 since 9"), (41, "a score of x@y is rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: len(r.found) for r in personal_data.find_personal_data(docs).collect()}
    assert got == {i: int(20 <= i <= 40) for i, _ in rows}


def test_personal_data_in_texts_with_very_many_matches(spark):
    # Addresses made up for the test; those without a dot are no e-mail addresses by form.
    n = 50_000
    parts = [f"u{i}@h.org" if i % 2 else f"é{i}@h" for i in range(n)]
    docs = spark.createDataFrame([(1, " ".join(parts)), (1, None), (None, "a@b.c")], "doc_id long, text string")
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    want = [(int(e) - len(p), 0, int(e)) for p, e in zip(parts, ends) if p.endswith(".org")]
    got = personal_data.find_personal_data(docs).collect()
    assert sorted([tuple(s) for s in r.base] for r in got) == [[], [(0, 0, 5)], want]


def test_quality_on_held_out_documents(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    scores = quality.quality_scores(spark.read.parquet(f"{base}/documents.parquet"), labels)
    assert scores.where("score < 0 or score > 1").isEmpty()
    tested = scores.join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in tested]) >= 0.95


def test_isotonic_fit_pools_what_falls():
    x, y = quality.isotonic(np.arange(4.0), np.array([0.0, 1.0, 0.0, 1.0]), np.ones(4))
    assert (x.tolist(), y.tolist()) == ([0.0, 1.5, 3.0], [0.0, 0.5, 1.0])


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = none.withColumn("tokens", F.lit(1))
    for out in (
        exact_dedup.mark_copies(none), near_dedup.near_duplicates(none), personal_data.find_personal_data(none),
        quality.quality_scores(none, labels), sharding.shard_by_bytes(rows, "doc_id", "tokens", 8),
        mixing.mix(rows, ["lang"], 1.0), packing.pack(none, vocabulary, 1),
        token_files.read_digests(token_files.write_token_files(none, new_work_dir(spark, "tokens"), vocabulary, 2)),
    ):
        assert out.count() == 0
