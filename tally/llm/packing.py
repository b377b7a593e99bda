"""Packing token streams into full sequences with a fixed mixture of sources.

Every source is a queue of tokens. A deficit round-robin gives each queue credit
for its share of every sequence; whole tokens are taken, and the fraction that is
owed carries over to the next sequence. After N tokens in all, queue s has given

    taken_s(N) = min(total_s, round(weight_s * t))     with t such that they add up to N

so the deficits at any sequence are known without working through those before
it. Every partition cuts its own documents, starting from the exact state that the
partitions before it leave behind. Once a queue is empty the others share its part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.store import written
from tally.llm.token_files import pack_ids, unpack_ids
from tally.llm.tokens import text_runs, word_encoder

SEQUENCE_TOKENS = 2048
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class RoundRobin:
    """The state of all queues after any number of tokens."""

    totals: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        empty_at = np.unique(np.append(self.totals / self.weights, 0.0))
        self.times = empty_at
        self.tokens = np.minimum(self.totals, self.weights * empty_at[:, None]).sum(1)

    def taken(self, tokens: np.ndarray) -> np.ndarray:
        """Tokens each queue has given when all have given ``tokens``; one row per value."""
        time = np.interp(tokens, self.tokens, self.times)[:, None]
        out = np.minimum(self.totals, np.floor(self.weights * time + 0.5)).astype(np.int64)
        short = tokens - out.sum(1)
        while short.any():  # ties and rounding: at most one token for each queue
            rows = np.flatnonzero(short)
            step = np.sign(short[rows])
            due = (out[rows] + 0.5 * step[:, None]) / self.weights
            due[(step[:, None] > 0) & (out[rows] >= self.totals)] = np.inf
            due[(step[:, None] < 0) & (out[rows] == 0)] = -np.inf
            out[rows, np.where(step > 0, due.argmin(1), due.argmax(1))] += step
            short[rows] -= step
        return out

    def near(self, queue: int, place: np.ndarray) -> np.ndarray:
        """About how many tokens all queues have given when one reaches ``place``."""
        return np.interp((place + 0.5) / self.weights[queue], self.times, self.tokens)


def _tokenize(vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, given, part = word_encoder(vocabulary), {}, TaskContext.get().partitionId()
        for batch in batches:
            for first, texts in text_runs(batch.column(2)):
                ids, at = encoder.encode(texts, end_id)
                queues, before = batch.column(1).slice(first, len(texts)), []
                for queue, n in zip(queues.to_pylist(), np.diff(at).tolist()):
                    before.append(given.get(queue, 0))
                    given[queue] = before[-1] + n
                packed = [pack_ids(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)), queues, pa.array([part] * len(texts), pa.int32()),
                        pa.array(before, pa.int64()), pa.array(np.diff(at)), pa.array(packed, pa.binary()),
                    ],
                    names=["id", "queue", "part", "before", "n", "ids"],
                )

    return run


def _cut(robin: RoundRobin, size: int):
    everything = int(robin.totals.sum())

    def pieces(queue: int, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Document, place in the queue, length, sequence and offset of each piece of one queue's documents."""
        ends = starts + sizes
        place = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        guess = (robin.near(queue, place) // size).astype(np.int64)
        guess = guess[np.flatnonzero(np.diff(guess, prepend=-1))]
        windows = np.unique(np.concatenate([guess - 1, guess, guess + 1]))
        windows = windows[(windows >= 0) & (windows * size < everything)]
        low = robin.taken(windows * size)
        high = robin.taken(np.minimum((windows + 1) * size, everything))
        cuts = np.unique(np.concatenate([starts, ends, low[:, queue]]))
        doc = np.searchsorted(starts, cuts, "right") - 1
        inside = (doc >= 0) & (cuts < ends[doc])
        length = np.append(np.diff(cuts), 0)[inside]
        cuts, doc = cuts[inside], doc[inside]
        row = np.searchsorted(low[:, queue], cuts, "right") - 1
        ahead = (high - low)[:, :queue].sum(1)
        return doc, cuts, length, windows[row], ahead[row] + cuts - low[row, queue]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                ids, queue, start, size_of = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
                for q in np.unique(queue):
                    own = np.flatnonzero(queue == q)
                    own = own[np.argsort(start[own])]
                    doc, place, length, window, offset = pieces(int(q), start[own], size_of[own])
                    within, doc = place - start[own][doc], own[doc]
                    data, last = [], -1
                    for d, a, n in zip(doc.tolist(), within.tolist(), length.tolist()):
                        if d != last:
                            raw, last = memoryview(unpack_ids(batch.column(4)[d].as_buffer())).cast("B"), d
                        data.append(bytes(raw[4 * a : 4 * (a + n)]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(doc)), pa.array(within), pa.array(length),
                            pa.array(data, pa.binary()), pa.array(size_of[doc]), pa.array(window), pa.array(offset),
                        ],
                        names=[c.split()[0] for c in PIECE.split(", ")],
                    )

    return run


def pack(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    size: int = SEQUENCE_TOKENS,
    weights: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``size`` tokens (columns of ``PIECE``).

    ``ids`` holds little-endian 32-bit token ids; each document ends with
    ``end_id``. ``weights`` are the sources' target shares; without them a source
    counts by its tokens, so that all queues end together. Only the last sequence
    can be short. Null texts are empty and have their end id alone. Null sources
    share the queue of the empty name. Documents queue in the order in which the
    table is read, and rows that repeat an id are packed each on its own. The
    number of sources must suit a driver: their totals travel with every task.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("queue"),
        F.col(text_col).alias("text"),
    )
    schema = "id long, queue string, part int, before long, n long, ids binary"
    rows = written(texts.mapInArrow(_tokenize(vocabulary, end_id), schema), "pack-tokens")
    sums = written(rows.groupBy("queue", "part").agg(F.sum("n").alias("n")), "pack-totals")
    totals = sorted(tuple(r) for r in sums.groupBy("queue").agg(F.sum("n")).collect())
    names, counts = [q for q, _ in totals], np.array([n for _, n in totals], np.float64)
    if not names:
        return docs.sparkSession.createDataFrame([], PIECE)
    share = counts if weights is None else np.array([weights.get(q, 1.0) for q in names])
    if (share <= 0).any():
        raise ValueError("weights must be positive")
    number = F.create_map(*[F.lit(x) for pair in zip(names, range(len(names))) for x in pair])
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("queue", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    placed = rows.join(bases, ["queue", "part"]).select(
        "id", number[F.col("queue")].alias("number"), (F.col("base") + F.col("before")).alias("start"), "n", "ids"
    )
    return placed.mapInArrow(_cut(RoundRobin(counts, share / share.sum()), size), PIECE)


def sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS, pad_id: int = 0) -> DataFrame:
    """``(sequence_id, ids, doc_ids)``: the pieces put together, the last one padded to ``size``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), F.lit(size) - F.octet_length("ids") / 4))
    whole = pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
    return whole.withColumn("ids", F.concat("ids", padding))
