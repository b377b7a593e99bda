"""Text quality scores from document statistics.

Each whole text is reduced to ``FEATURES`` numbers: shares of character classes,
repetition of words and lines, and lengths. Random Fourier features of these
numbers approximate a Gaussian kernel. Ridge regression on them needs only sums
over the labelled documents, which every partition makes for itself and which are
then added up. Isotonic regression on out-of-fold predictions turns the ridge
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.store import written
from tally.llm.words import byte_runs, word_bounds, word_hashes

COSINES = 256
FOLDS = 5
RIDGE = 1.0
#: Labelled documents used at most; beyond it a hashed sample of this size is drawn.
MAX_LABELLED = 200_000
#: Tasks that sum the normal equations, each giving one partial sum per fold.
SUM_TASKS = 16
BINS = 1000

#: Character classes, by the bytes they hold.
CLASSES = {
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digit": b"0123456789",
    "space": b" \t\v\f\r",
    "line": b"\n",
    "stop": b".,;:?'\"()-",
    "other": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "high": bytes(range(128, 256)),
}
FEATURES = len(CLASSES) + 9


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each text."""
    texts, size = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(texts), size)
    kind = np.zeros(256, np.int64)
    for k, members in enumerate(CLASSES.values()):
        kind[list(members)] = k + 1
    width = len(CLASSES) + 1
    shares = np.bincount(owner * width + kind[data], minlength=texts * width).reshape(texts, width)[:, 1:]
    starts, ends, first = word_bounds(data, offsets)
    words, count = word_hashes(data, starts, ends), np.diff(first)
    of = np.repeat(np.arange(texts), count)
    length = (ends - starts).astype(np.float64)
    per = np.maximum(count, 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(of, values, texts) / per

    repeat = np.zeros(len(words), bool)
    repeat[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    distinct, most = np.zeros(texts), np.zeros(texts)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b > a:
            ordered = np.sort(words[a:b])
            edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
            distinct[i], most[i] = len(edges) - 1, np.diff(edges).max()
    letters = (kind[data] == 1) | (kind[data] == 2) | (kind[data] == len(CLASSES))
    lettered = np.concatenate([[0], np.cumsum(letters)])
    capital = np.concatenate([[0], np.cumsum(kind[data] == 1)])
    mark = kind[data[ends - 1]] == list(CLASSES).index("other") + 1 if len(ends) else np.zeros(0, bool)
    spread = np.sqrt(np.maximum(mean(length**2) - mean(length) ** 2, 0))
    return np.column_stack(
        [
            np.sqrt(shares / np.maximum(size, 1)[:, None]),
            np.log1p(count),
            np.log1p(mean(length)),
            np.log1p(spread),
            mean(repeat),
            # distinct words against the number that ordinary text of that length has
            np.log1p(distinct) - 0.8 * np.log1p(count),
            most / per,
            mean(lettered[ends] == lettered[starts]),
            mean(capital[ends] - capital[starts] > 1),
            mean(mark),
        ]
    )


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in byte_runs(batch.column(1)):
            rows = pa.array(list(_statistics(data, offsets)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), rows], names=["id", "stats"])


@dataclass
class Model:
    """A fitted scorer; small enough to travel with every task."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.centre) / self.scale, -6, 6)
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / COSINES)
        return np.column_stack([waves, np.ones(len(x))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights[-1], self.raw, self.calibrated)


def _stats(batch: pa.RecordBatch, name: str = "stats") -> np.ndarray:
    return batch.column(name).flatten().to_numpy().reshape(len(batch), -1)


def _partial_sums(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, COSINES + 1, COSINES + 2))
        for batch in batches:
            z, fold = model.features(_stats(batch)), batch.column("fold").to_numpy()
            target = batch.column("label").to_numpy().astype(np.float64)
            for f in range(FOLDS):
                own = fold == f
                sums[f] += z[own].T @ np.column_stack([z[own], target[own]])
        folds = pa.array(range(FOLDS), pa.int32())
        yield pa.RecordBatch.from_arrays([folds, pa.array([s.tobytes() for s in sums])], names=["fold", "sums"])

    return run


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.float64) for x in table["sums"])
    return pa.table({"fold": table["fold"][:1], "sums": [total.tobytes()]})


def _out_of_fold(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = model.weights[batch.column("fold").to_numpy()]
            raw = (model.features(_stats(batch)) * own).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column("label")], names=["raw", "label"])

    return run


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares rising fit through points in order of x: block centres and their values."""
    blocks: list[list[float]] = []
    for point in zip(x, y, weight):
        blocks.append([point[0] * point[2], point[1] * point[2], point[2]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, stats)`` of every whole text, written once; null counts as empty."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return written(texts.mapInArrow(_describe, "id long, stats array<double>"), "quality-stats")


def fit(described: DataFrame, labels: DataFrame) -> Model:
    """Fit on ``labels`` (columns ``id`` and ``label``, 0 or 1), joined to ``describe``'s rows.

    Null labels and ids are left out. Without any labelled document every text
    scores 0.5.
    """
    rows = described.join(labels.where("label is not null").select("id", F.col("label").cast("int")), "id")
    count = rows.count()
    if count > MAX_LABELLED:
        rows = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * MAX_LABELLED / count))
    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold")
    rows = written(rows.select("stats", "label", fold).repartition(SUM_TASKS), "quality-labelled")
    moments = rows.select(
        *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(FEATURES)]
    ).first()
    centre, scale = np.array([x or 0.0 for x in moments]).reshape(2, -1)
    rng = np.random.default_rng(7)
    model = Model(
        centre, np.maximum(scale, 1e-3), rng.normal(0, FEATURES**-0.5, (FEATURES, COSINES)),
        rng.uniform(0, 2 * np.pi, COSINES), np.zeros((FOLDS + 1, COSINES + 1)), np.array([0.0]), np.array([0.5]),
    )
    if not count:
        return model
    sums = rows.mapInArrow(_partial_sums(model), "fold int, sums binary").groupBy("fold")
    by_fold = {r.fold: np.frombuffer(r.sums).reshape(COSINES + 1, -1) for r in sums.applyInArrow(_add_up, "fold int, sums binary").collect()}
    total = sum(by_fold.values())
    for f in range(FOLDS + 1):
        left = total - by_fold[f] if f in by_fold else total
        model.weights[f] = np.linalg.solve(left[:, :-1] + RIDGE * np.eye(COSINES + 1), left[:, -1])
    raw = F.round(F.greatest(F.least("raw", F.lit(1.5)), F.lit(-0.5)) * BINS) / BINS
    points = (
        rows.mapInArrow(_out_of_fold(model), "raw double, label int")
        .groupBy(raw.alias("x"))
        .agg(F.avg("label").alias("y"), F.count(F.lit(1)).alias("n"))
        .orderBy("x")
        .collect()
    )
    model.raw, model.calibrated = isotonic(*np.array([(p.x, p.y, p.n) for p in points], float).T)
    return model


def scored(described: DataFrame, model: Model) -> DataFrame:
    """``(id, score)``: the probability of label 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = pa.array(np.clip(model.score(_stats(batch)), 0, 1))
                yield pa.RecordBatch.from_arrays([batch.column("id"), score], names=["id", "score"])

    return described.mapInArrow(run, "id long, score double")


def held_out(id_col: str | Column) -> Column:
    """Whether a document's label is set aside for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``(id_col, held_out, score, predicted)``, one row per input row.

    ``score`` is the probability that a text is good, ``predicted`` is 1 from 0.5
    on. Labels of held-out documents are never used. Null and empty texts are
    scored as texts without characters. Rows that repeat an id are scored each on
    its own text. Other columns are not read.
    """
    described = describe(docs, id_col, text_col)
    known = labels.where(~held_out(id_col)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    scores = scored(described, fit(described, known))
    return scores.select(
        F.col("id").alias(id_col),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def drop_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not rejected."""
    bad = quality_scores(docs, labels, id_col, text_col).where("predicted = 0").select(id_col)
    return docs.join(bad, id_col, "left_anti")
