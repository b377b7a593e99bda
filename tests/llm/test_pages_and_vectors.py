"""The page archive by exact round trip, and vector links against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tally.llm import vector_links, warc
from tally.llm.files import arrow_uri
from tally.session import new_work_dir


def test_archive_round_trip(spark):
    # Pages made up for the test.
    rows = [(3, "http://a/ b\r\n", "same"), (1, None, "same"), (2, "http://é", None), (4, "u", ""), (5, "u", "ü" * 900_000), (6, "u", "x\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_bundles(pages, new_work_dir(spark, "warc")).cache()
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", i)
    read = {int(r.record_id.removeprefix(warc.ID)): r for r in warc.read_bundles(index).collect()}
    assert set(read) == {r[0] for r in rows}
    for i, _, html in rows:
        payload, r = (html or "").encode(), read[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        if first[html or ""] == i:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to) == ("revisit", f"{warc.ID}{first[html or '']}")
    one = warc.read_records(index.where(index.record_id == f"{warc.ID}6")).collect()
    assert [bytes(r.payload) for r in one] == [b"x\r\n\r\nWARC/1.1"]


def test_storage_names_are_those_arrow_knows():
    given = ["s3a://bucket/a", "dbfs:/x/y", "hdfs://host/a", "file:/tmp/a", "gs://b/c"]
    want = ["s3://bucket/a", "file:///dbfs/x/y", "hdfs://host/a", "file:/tmp/a", "gs://b/c"]
    assert [arrow_uri(u) for u in given] == want


def test_vectors_are_copied_into_cells_in_small_batches():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(10_000, 768))
    flat = pa.ListArray.from_arrays(np.arange(0, x.size + 1, 768, dtype=np.int32), pa.array(x.ravel()))
    ids = pa.array(np.arange(len(x)))
    batch = pa.RecordBatch.from_arrays([ids, pa.array(["a"] * len(x)), ids, flat], names=["id", "space", "copies", "vector"])
    run = vector_links._assign(0.37, {"a": vector_links._unit(rng.normal(size=(256, 768)))})
    seen = 0
    for out in run(iter([batch])):
        assert len(out) * 768 <= vector_links.COPIED_VALUES
        seen += sum(out.column(5).to_pylist())
    assert seen == len(x)


@pytest.mark.parametrize("cell, block", [(4096, 2048), (20, 7)])
def test_vector_links(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vector_links, "CELL_ROWS", cell)
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.25, size=6)).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, rows[i % 3][1], rows[i % 3][2]) for i in range(9)]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0]]
    odd = [(300 + i, v, 1) for i, v in enumerate(odd)] + [(310, rows[0][1], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    x, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    ids = np.array([r[0] for r in rows])
    least = ids.copy()
    for _ in ids:
        least = np.where(linked, least, 1000).min(1)
    want = {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(1), least)}
    want |= {r[0]: (0, r[0]) for r in odd}
    got = vector_links.link_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert vector_links.link_vectors(table.limit(0)).count() == 0
