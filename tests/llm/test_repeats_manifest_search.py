"""Periodic runs, the manifest and vector search against plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import jobs, manifest, repeats, vector_search


def plain_runs(w: list) -> list[tuple[int, int, int]]:
    out = []
    for q in range(1, len(w) // 4 + 1):
        i = q
        while i < len(w):
            j = i
            while j < len(w) and w[j] == w[j - q]:
                j += 1
            start, length = i - q, j - i + q
            shorter = any(all(w[k] == w[k - p] for k in range(start + p, start + length)) for p in range(1, q))
            if length >= max(6, 4 * q) and not shorter:
                out.append((start, length, q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    rnd, some = random.Random(1), 0
    for _ in range(400):
        texts = []
        for _ in range(rnd.randint(1, 4)):
            w = []
            while len(w) < rnd.randint(0, 80):
                part = [rnd.randint(0, rnd.choice([1, 2, 9])) for _ in range(rnd.randint(1, 12))]
                w += (part * rnd.randint(1, 7))[: rnd.randint(1, 70)]
            texts.append(w)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        found = repeats.find_runs(np.array(sum(texts, []), np.int32), bounds)
        want = [(int(at) + s, n, q) for t, at in zip(texts, bounds) for s, n, q in plain_runs(t)]
        assert list(zip(*(x.tolist() for x in found))) == want
        some += len(want)
    assert some > 500


def test_runs_of_texts(spark, odd_texts):
    # Made up for the test: a repeated and a null id, and columns named like the operator's own.
    texts = [*odd_texts, "so on and on and on and on and on it goes", "a a a a a a b\ta  a a a a a", "a a a a a a b\ta  a a a a a"]
    rows = [(None if i == 3 else min(i, len(texts) - 2), t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    want = []
    for i, t, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = plain_runs(w) if len(w) < 1000 else [(0, len(w), 1)]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want.append((i, len(w), runs, " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repeats.periodic_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repeats.periodic_runs(docs.limit(0)).count() == 0


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(level: list[str]) -> tuple[str, list[list]]:
    ways, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, a in enumerate(at):
            ways[i].append((level[a ^ 1], a & 1) if a ^ 1 < len(level) else None)
            at[i] = a >> 1
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


@pytest.mark.parametrize("span", [1, 3, 10])
@pytest.mark.parametrize("groups", [1, 4])
def test_manifest_finds_what_was_changed(spark, monkeypatch, span, groups):
    monkeypatch.setattr(manifest, "SPAN", span)
    # Made up for the test: groups of 1, 2 and more rows, a null group, null values and a repeated row.
    names = [None, "b", "é", "a"][:groups]
    rows = [(i, names[min(i % 7, groups - 1)], None if i % 5 == 0 else f"é{i}", 1) for i in range(40)]
    rows = [r for r in rows if r[1] != "b" or r[0] == 1] + [rows[3]]
    table = spark.createDataFrame(rows, "id long, name string, text string, place int")
    table = table.withColumn("digest", manifest.row_digest("id", "text"))
    stored = manifest.build_manifest(table, "id", "name", "digest", keep=["place", "name"])
    changed = F.when(F.col("id") % 3 == 0, manifest.row_digest("id", F.lit("new"))).otherwise(F.col("digest"))
    got = sorted((r.id, r.digest.hex(), r.subroot.hex(), [s.hex() for s in r.siblings], r.folded.hex(), r.kept.name)
                 for r in manifest.climb(stored, changed).collect())

    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = sorted(set(names), key=lambda n: (n is not None, (n or "").encode()))
    teams = {n: sorted((r for r in rows if r[1] == n), key=lambda r: r[0]) for n in order}
    trees = {n: plain_tree([sha(text(r[0]), text(r[2])) for r in t]) for n, t in teams.items()}
    root, tops = plain_tree([trees[n][0] for n in order])
    want = []
    for n, top in zip(order, tops):
        for r, way in zip(teams[n], trees[n][1]):
            at = sha(text(r[0]), text("new" if r[0] % 3 == 0 else r[2]))
            for s in way + top:
                at = sha(at) if s is None else sha(s[0], at) if s[1] else sha(at, s[0])
            want.append((r[0], sha(text(r[0]), text(r[2])), trees[n][0], [s[0] for s in way + top if s], at, n))
    assert stored.root.hex() == root
    assert sorted(got, key=str) == sorted(want, key=str)


def test_manifest_of_nothing(spark):
    table = spark.createDataFrame([], "id long, name string, digest binary")
    stored = manifest.build_manifest(table, "id", "name", "digest")
    assert stored.root is None
    assert manifest.climb(stored).count() == 0


def test_graph_finds_the_nearest():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))
    x = (centres[rng.integers(0, 40, 4000)] + rng.normal(scale=0.4, size=(4000, 24))).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = vector_search.build_graph(x)
    queries = x[::10]
    true = np.argsort(-(queries @ x.T), axis=1)[:, :20]
    found = vector_search.search_graph(x, graph, queries, 100)
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(true, found)]) >= 0.95
    assert all(len(set(f)) == 100 for f in found)


@pytest.mark.parametrize("values, block", [(1 << 20, 1 << 15), (600, 7)])
def test_search_of_few_vectors_is_exact(spark, monkeypatch, values, block):
    monkeypatch.setattr(vector_search, "SHARD_VALUES", values)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    rng = np.random.default_rng(2)
    # Made up for the test: vectors of unlike lengths, many copies of one, another number of dimensions, unusable ones.
    rows = [(i, (rng.normal(size=6) * (1 + i % 9)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[20][1]) for i in range(60)] + [(400 + i, [1.0, float(i)]) for i in range(3)]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0]]
    bad = [(500 + 5 * i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])]
    table = spark.createDataFrame([(*r, 1) for r in [*rows, *bad, rows[7]]], "vec_id long, embedding array<double>, rank int")
    want = []
    for q, v in rows:
        if q % 5 == 0:
            near = [(-float(sum(a * b for a, b in zip(v, w))), i) for i, w in rows if i != q and len(w) == len(v)]
            want += [(q, k + 1, i, pytest.approx(-s, abs=1e-12)) for k, (s, i) in enumerate(sorted(near)[:20])]
    got = sorted(map(tuple, vector_search.nearest_vectors(table, every=5).collect()))
    assert got == want
    assert vector_search.nearest_vectors(table.limit(0)).count() == 0


def test_recall_on_the_embeddings(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    rows = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in jobs.nearest_embeddings(spark, base).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(found) == {i for i in ids if i % 20 == 0}
    hits = 0
    for q, got in found.items():
        score = np.where(ids == q, -np.inf, x @ x[ids == q][0])
        hits += len(got & set(ids[np.argsort(-score)[:20]]))
    assert hits >= 0.9 * 20 * len(found)
