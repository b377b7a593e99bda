"""Token ids of a corpus in Huffman-coded files.

One code serves all files. It comes from the counts of every id in the corpus, is
limited to ``LONGEST`` bits and is canonical, so a file only stores the length of
each id's code. Documents lie in ascending id order over all files. A file is a
row of blocks that decode on their own; every ``STEP`` tokens a block notes the bit
offset it has reached. The decoder starts at all noted offsets at once and looks
up one token for each of them per step.

File layout, little-endian: magic, number of code lengths, code lengths, then
blocks of (documents, tokens, checkpoints, bytes), document ids, token counts, bit
offsets and the coded bits.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.files import create, open_file
from tally.llm.store import written
from tally.llm.tokens import text_runs, word_encoder

LONGEST = 20
STEP = 512
BLOCK_TOKENS = 1 << 20
#: Tokens a file should hold.
FILE_TOKENS = 1 << 24
MAGIC = b"TALLYTK1"
BLOCK = "<IQIQ"


def pack_ids(ids: np.ndarray, pack=zstandard.ZstdCompressor(level=1)) -> bytes:
    """Ids as compressed bytes, equal places of all ids side by side."""
    return pack.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_ids(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length of each id, 0 for ids that never occur (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(weights))
        ordered = both[rank]
        packages = ordered[: len(ordered) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(used) - 2
    for single in reversed(levels):
        leaves = int(single[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of each id, and the ids in order of their codes."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    room = np.left_shift(1, LONGEST - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(room) - room) >> (LONGEST - lengths[order].astype(np.int64))
    return codes, order


def encode_block(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Bit offsets of every ``STEP``-th token, and the coded bits."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    place = codes[ids] << (64 - (at & 31) - size).astype(np.uint64)
    word, count = at >> 5, int(at[-1] >> 5) + 2 if len(at) else 0
    # codes never share a bit, so sums below 2**32 put them together exactly
    bits = np.bincount(word, place >> np.uint64(32), count) + np.bincount(word + 1, place & np.uint64(0xFFFFFFFF), count)
    return at[::STEP].astype("<u8"), bits.astype(">u4").tobytes()


class Decoder:
    """Looks up the next token by the next ``LONGEST`` bits."""

    def __init__(self, lengths: np.ndarray):
        _, order = canonical_codes(lengths)
        room = np.left_shift(1, LONGEST - lengths[order].astype(np.int64))
        self.ids = np.repeat(order, room).astype(np.uint32)
        self.sizes = np.repeat(lengths[order], room).astype(np.int64)

    def block(self, count: int, starts: np.ndarray, data: bytes) -> np.ndarray:
        raw = np.frombuffer(data + b"\0\0\0\0", np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at, out = starts.astype(np.int64), np.zeros((len(starts), STEP), np.uint32)
        for k in range(min(STEP, count)):
            if k == count - (len(at) - 1) * STEP:  # the last run ends here
                at = at[:-1]
            key = (window[at >> 3] >> (32 - LONGEST - (at & 7)).astype(np.uint32)) & ((1 << LONGEST) - 1)
            key = np.minimum(key, len(self.ids) - 1)
            out[: len(at), k] = self.ids[key]
            at = at + self.sizes[key]
        return out.ravel()[:count]


def tokenize(docs: DataFrame, vocabulary: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, n, ids)`` of every whole text, written once; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for first, texts in text_runs(batch.column(1)):
                ids, at = encoder.encode(texts, end_id)
                packed = [pack_ids(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(np.diff(at)), pa.array(packed, pa.binary())],
                    names=["id", "n", "ids"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return written(texts.mapInArrow(run, "id long, n long, ids binary"), "token-ids")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for data in batch.column(0).to_pylist():
            one = np.bincount(unpack_ids(data), minlength=len(total))
            one[: len(total)] += total
            total = one
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])


def _write(folder: str, lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, _ = canonical_codes(lengths)
        out, path, total, waiting, size = None, "", 0, [], 0

        def close_block() -> None:
            ids = np.concatenate([x for _, x in waiting])
            marks, bits = encode_block(ids, lengths, codes)
            out.write(struct.pack(BLOCK, len(waiting), len(ids), len(marks), len(bits)))
            out.write(np.array([-1 if i is None else i for i, _ in waiting], "<i8").tobytes())
            out.write(np.array([len(x) for _, x in waiting], "<u8").tobytes() + marks.tobytes() + bits)

        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    path, out = create(folder, ".tok")
                    out.write(MAGIC + struct.pack("<I", len(lengths)) + lengths.tobytes())
                ids = unpack_ids(data.as_buffer())
                waiting.append((doc_id, ids))
                size, total = size + len(ids), total + len(ids)
                if size >= BLOCK_TOKENS:
                    close_block()
                    waiting, size = [], 0
        if out is not None:
            if waiting:
                close_block()
            out.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "tokens": [total]})

    return run


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts into files under ``folder``; returns ``(part, path, tokens)``, in order of ``part``.

    Every document ends with ``end_id``. Null texts are empty. Null ids come first
    and are stored as -1. Rows that repeat an id lie side by side. Ids are
    integers; other columns are not read.
    """
    rows = tokenize(docs, vocabulary, end_id, id_col, text_col)
    counts = rows.select("ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(max((r.token for r in counts), default=0) + 1, np.int64)
    for r in counts:  # at most one row for each id of the vocabulary
        total[r.token] = r.n
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, int(total.sum()) // FILE_TOKENS + 1)
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id").select("id", "ids")
    return written(ordered.mapInArrow(_write(folder, code_lengths(total)), "part int, path string, tokens long"), "token-files")


def read_file(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, token counts and all token ids of each block of a file."""
    with open_file(path) as f:
        if f.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is no token file")
        decoder = Decoder(np.frombuffer(f.read(*struct.unpack("<I", f.read(4))), np.uint8))
        while head := f.read(struct.calcsize(BLOCK)):
            docs, tokens, marks, size = struct.unpack(BLOCK, head)
            ids, counts = np.frombuffer(f.read(8 * docs), "<i8"), np.frombuffer(f.read(8 * docs), "<i8")
            starts = np.frombuffer(f.read(8 * marks), "<u8")
            yield ids, counts, decoder.block(tokens, starts, f.read(size))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for ids, counts, tokens in read_file(path):
                ends = np.cumsum(counts)
                raw = memoryview(tokens.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids < 0), pa.array(start + ends - counts), pa.array(counts), pa.array(crc, pa.int64())],
                    names=["id", "start", "n_tokens", "ids_crc32"],
                )
                start += int(counts.sum())


def read_digests(files: DataFrame) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document, decoded from the files."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        _digest, "id long, start long, n_tokens long, ids_crc32 long"
    )
