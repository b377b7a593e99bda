"""Periodic runs of words: stretches of a text that say the same few words over and over.

The runs are read off the diagonals of a text compared with itself. A diagonal is
a lag: each word that equals the word ``lag`` places before it adds one to the
lag's match length; the first that doesn't ends the diagonal, and a long enough one
is a run. Only few lags are ever active, because a word's earlier occurrences count
by their context. For lags below ``width`` the occurrence is the last earlier place
where the same ``width`` words stood; inside a run of a smaller period no two places
of the same ``width`` words are nearer than the period. So each word has one lag for
each power of two, and a text of n words takes O(n log n) steps even if it is a single
word n times over. Words are kept only while their context recurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.tokens import text_runs

#: Texts are worked on in runs of about this many bytes, whose words fit a processor's cache.
RUN_BYTES = 1 << 20
LEAST_WORDS = 6
LEAST_PERIODS = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each distinct pair."""
    pairs = pa.array(first.astype(np.int64) << 32 | second)
    return pairs.dictionary_encode().indices.to_numpy()


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start, then period.

    ``words`` are the word numbers of several texts end to end, text i being those
    from ``bounds[i]`` to ``bounds[i + 1]``. A run has at least six words and four
    periods, and no neighbouring word continues it.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left = bounds[1:][text] - np.arange(len(words))
    code, width, at, found = words.astype(np.int64), 1, np.arange(len(words)), []
    while True:
        at = at[left[at] >= 2 * width]
        at = at[(code[at] >= 0) & (code[at + width] >= 0)]
        if not len(at):
            break
        wider = np.full(len(words), -1, np.int64)
        wider[at] = _codes(code[at], code[at + width])
        code, width = wider, 2 * width
        if width < 4:
            continue
        order = at[np.argsort(code[at], kind="stable")]
        again = (code[order[1:]] == code[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
        lag = np.zeros(len(words), np.int64)
        lag[order[1:][again]] = (order[1:] - order[:-1])[again]
        found.append(_diagonals(lag, width))
        recurs = np.zeros(len(order), bool)
        recurs[1:] = again
        recurs[:-1] |= again
        code[order[~recurs]] = -1
        at = np.sort(order[recurs])
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _diagonals(lag: np.ndarray, width: int) -> np.ndarray:
    """Runs whose period is too long for half the width, from the lag of each place, 0 where it has none."""
    at = np.flatnonzero((lag < width) & (lag >= (1 if width == 4 else width // 2)))
    if not len(at):
        return np.zeros((3, 0), np.int64)
    ends = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag[at]) != 0))
    first, last = at[np.concatenate([[0], ends + 1])], at[np.concatenate([ends, [len(at) - 1]])]
    period = lag[first]
    length = last - first + width + period
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.stack([first - period, length, period])[:, long]


def _read(texts: pa.Array) -> list[pa.Array]:
    split = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    words, offsets = split.flatten(), split.offsets.to_numpy()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(real)])[offsets - offsets[0]]
    words = words.filter(pa.array(real))
    start, length, period = find_runs(words.dictionary_encode().indices.to_numpy(), bounds)

    # a word goes if a run holds it after that run's first period
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, start + period, 1)
    np.add.at(cover, start + length, -1)
    stays = np.cumsum(cover[:-1]) == 0
    kept = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(stays)])[bounds], words.filter(pa.array(stays)))
    text = np.searchsorted(bounds, start, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - bounds[text]), pa.array(length), pa.array(period)], fields=list(RUN))
    return [
        pa.array(np.diff(bounds)),
        pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(bounds))).astype(np.int32), runs),
        pc.binary_join(kept, pa.scalar(" ", pa.large_string())),
    ]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_runs(batch.column(1), RUN_BYTES):
            ids = batch.column(0).slice(first, len(texts))
            yield pa.RecordBatch.from_arrays([ids, *_read(texts)], names=["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, runs, collapsed)``, one row for each row of ``docs``.

    Words are what stands between spaces and the characters ``\\x09-\\x0D``. ``runs``
    holds ``(start, length, period)``, counted in words from 0, by start, then period.
    ``collapsed`` is the text with the first period of every run only, its words joined
    by single spaces. A null or blank text has no words, no runs and an empty collapsed
    text. Rows that repeat an id are worked on one by one; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(_batches, out).withColumnRenamed("id", id_col)
