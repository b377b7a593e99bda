"""Structured Streaming versions of the counting jobs.

The streaming jobs reuse the batch plans unchanged: a plan written with the
DataFrame API runs on a streaming DataFrame as well, Spark keeping the running
aggregates in its checkpointed state store.

Sinks:

* running tables (update mode) go through ``foreachBatch``: each micro-batch's
  changed rows are appended under ``_batch=<id>``. A replayed batch rewrites the
  same rows, and readers keep, per key, the row of the highest batch id
  (:func:`read_running_table`), so every input row counts exactly once;
* event outputs (append mode) use the file sink, whose commit log makes them
  exactly-once.

Every function returns the started :class:`StreamingQuery`; with the default
``available_now`` trigger it processes what is present and stops.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators import records as R
from tally.operators import social as S
from tally.plans import hashtags as H
from tally.plans import records as P
from tally.plans import words as W

BATCH_COL = "_batch"

#: State with a row for every key ever seen outgrows memory: it is kept on the executors' disks,
#: with a fixed share of memory for all of it, and only changes are written to the checkpoint.
_STATE = "spark.sql.streaming.stateStore"
DISK_STATE = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the files arriving in a folder, oldest first."""
    r = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk; settings made by the user stay.

    A query takes the settings over when it starts, and a restarted one those of its checkpoint.
    """
    added = {k: v for k, v in DISK_STATE.items() if spark.conf.get(k, None) is None}
    for k, v in added.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k in added:
            spark.conf.unset(k)


def _running_table_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            BATCH_COL
        ).parquet(out_dir)

    return write


def start_running_table(
    table: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Maintain a keyed running aggregate as a table under ``out_dir``."""
    w = table.writeStream.outputMode("update").foreachBatch(_running_table_writer(out_dir))
    w = w.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return _trigger(w, available_now, processing_time).start()


def read_running_table(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """The current state of a running table: per key, its row of the latest batch."""
    rows = spark.read.parquet(out_dir)
    values = [c for c in rows.columns if c not in (*keys, BATCH_COL)]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_append(
    events: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream of events to Parquet files (exactly-once file sink)."""
    w = events.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    w = w.option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def run_with_restarts(
    start: Callable[[bool], StreamingQuery], stop_after: Sequence[int], timeout_s: float | None = None
) -> list[int]:
    """Run a query in several lives sharing one checkpoint.

    ``start(final)`` starts the query; for each ``n`` in ``stop_after`` a life is
    stopped once it has completed ``n`` micro-batches with input, then the query
    is started again from its checkpoint. The final life (``final=True``, meant
    to use the available-now trigger) drains the rest. Returns the number of
    micro-batches each life completed.
    """
    done = []
    for n in stop_after:
        q = start(False)
        deadline = None if timeout_s is None else time.time() + timeout_s
        while q.isActive:
            progress = q.recentProgress
            if len([p for p in progress if p["numInputRows"] > 0]) >= n:
                break
            if progress and progress[-1]["numInputRows"] == 0:
                break  # caught up with the source before n batches
            if deadline is not None and time.time() > deadline:
                q.stop()
                raise TimeoutError("streaming query made no progress")
            time.sleep(0.1)
        q.stop()
        if q.exception():
            raise q.exception()
        done.append(len(q.recentProgress))
    q = start(True)
    await_all(q, timeout_s=timeout_s)
    done.append(len(q.recentProgress))
    return done


def await_all(*queries: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for queries started with the available-now trigger; re-raise failures.

    They end by themselves, after a time that depends on the input; ``timeout_s`` sets a limit.
    """
    for q in queries:
        q.awaitTermination(timeout_s)
        if q.isActive:
            q.stop()
            raise TimeoutError(f"streaming query {q.name or q.id} did not finish")
        if q.exception():
            raise q.exception()


# ------------------------------------------------------------------ jobs


def hashtag_count_stream(posts: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running hashtag counts over a post stream."""
    return start_running_table(H.hashtag_count(posts), out_dir, checkpoint, **trigger)


def word_count_stream(lines: DataFrame, out_dir: str, checkpoint: str, col: str = "line", **trigger) -> StreamingQuery:
    """Running word counts over a stream of text lines."""
    return start_running_table(W.word_count(lines, col), out_dir, checkpoint, **trigger)


def sales_per_country_stream(lines: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running record counts per raw country field over a stream of sales lines."""
    return start_running_table(P.sales_per_country(lines), out_dir, checkpoint, **trigger)


def unique_listeners_stream(log: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Exact distinct listeners per track over a stream of listen lines.

    The state holds each distinct (track, user) pair once, on disk and spread by the
    pair's hash, so a hot track never lands in one task. The number of invalid lines of
    every micro-batch is published as the observed metric ``invalid_records``.
    """
    parsed = R.parse_listens(log).observe("invalid_records", F.count_if(~F.col("valid")).alias("invalid_records"))
    pairs = parsed.where("valid").select("track_id", "user_id").dropDuplicates(["track_id", "user_id"])
    counts = pairs.groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners"))
    with state_on_disk(log.sparkSession):
        return start_running_table(counts, out_dir, checkpoint, **trigger)


def invalid_records_seen(query_runs: Sequence[StreamingQuery]) -> int:
    """Sum of the ``invalid_records`` metric over the progress of query runs."""
    total = 0
    for q in query_runs:
        for p in q.recentProgress:
            observed = p["observedMetrics"] or {}
            row = observed.get("invalid_records")
            if row is not None:
                total += int(row["invalid_records"] or 0)
    return total


def extreme_days_stream(
    lines: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str, **trigger
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append hot and cold day events; malformed lines go to a quarantine folder."""
    events = P.extreme_days(lines.select("line"))
    bad = P.weather_malformed_lines(lines)
    return (
        start_append(events, out_dir, f"{checkpoint}/events", **trigger),
        start_append(bad, quarantine_dir, f"{checkpoint}/quarantine", **trigger),
    )


def post_dedup_stream(
    posts: DataFrame, out_dir: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Pass each distinct (post_id, ingested_at) delivery on once.

    Deliveries may arrive in any order, however late, so every key stays in the
    checkpointed state, which is kept on disk.
    """
    unique = posts.dropDuplicates(["post_id", "ingested_at"])
    with state_on_disk(posts.sparkSession):
        return start_append(unique, out_dir, checkpoint, **trigger)


def hashtag_hourly_counts_stream(
    posts: DataFrame, out_dir: str, checkpoint: str, lateness: str = "7 days", **trigger
) -> StreamingQuery:
    """Hashtag counts per posting hour, each hour appended once the watermark on
    ``posted_at`` (the latest posting time seen minus ``lateness``) passes it. ``lateness`` must
    exceed the longest time from posting to arrival, or late posts are not counted."""
    tags = S.hashtags(posts.withWatermark("posted_at", lateness), "text", keep=["posted_at"])
    counts = tags.groupBy(F.window("posted_at", "1 hour"), "hashtag").agg(F.count(F.lit(1)).alias("cnt"))
    hourly = counts.select(F.col("window.start").alias("hour"), "hashtag", "cnt")
    return start_append(hourly, out_dir, checkpoint, **trigger)
