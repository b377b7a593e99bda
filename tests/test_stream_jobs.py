"""Streaming jobs run over files written by the test, in several micro-batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.queries import records
from tally.sources.tables import read_table
from tally.streaming import streams as ST


def test_listener_stream_counts_and_invalid_metric(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "listen_log")
    src = str(tmp_path / "arrivals")
    # Two arrivals: lines up to the middle line number, then the rest.
    half = log.agg(F.max("line_no")).first()[0] // 2
    log.where(F.col("line_no") <= half).write.parquet(src, mode="append")
    log.where(F.col("line_no") > half).write.parquet(src, mode="append")
    stream = ST.read_file_stream(spark, src, log.schema, max_files_per_trigger=1)
    q = ST.unique_listeners_stream(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    ST.await_all(q)
    got = {r["track_id"]: r["listeners"] for r in ST.read_running_table(spark, str(tmp_path / "out"), ["track_id"]).collect()}
    want = {r["track_id"]: r["listeners"] for r in records.unique_listeners(spark, sf001).collect()}
    assert got == want
    invalid = records.invalid_listen_records(spark, sf001).first()["invalid_records"]
    assert ST.invalid_records_seen([q]) == invalid
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 2


def test_listener_state_is_kept_on_disk(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    log = spark.createDataFrame([("1|7|0|0|0",), ("2|7|0|0|0",), ("1|7|0|0|1",), ("1|x",)], "line string")
    log.write.parquet(src)
    before = {k: spark.conf.get(k, None) for k in ST.DISK_STATE}
    q = ST.unique_listeners_stream(ST.read_file_stream(spark, src, log.schema), str(tmp_path / "out"), str(tmp_path / "ck"))
    ST.await_all(q)
    assert all(any(k.startswith("rocksdb") for k in op["customMetrics"]) for op in q.lastProgress["stateOperators"])
    assert {k: spark.conf.get(k, None) for k in ST.DISK_STATE} == before
    assert [tuple(r) for r in ST.read_running_table(spark, str(tmp_path / "out"), ["track_id"]).collect()] == [(7, 2)]


def test_waiting_has_no_limit_of_its_own():
    class Query:
        """Stands for a query that takes longer than any limit it is given."""

        isActive = True

        def awaitTermination(self, timeout=None):
            self.isActive = timeout is not None

        def stop(self):
            self.isActive = False

        def exception(self):
            return None

        name = id = "slow"

    ST.await_all(Query())
    with pytest.raises(TimeoutError):
        ST.await_all(Query(), timeout_s=1)
