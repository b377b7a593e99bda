"""WARC records in seekable Zstandard bundles.

Records are gathered into frames that can be decompressed on their own. After the
last frame a bundle carries the seek table of the public seekable format: a
skippable frame with the compressed and raw size of every frame. The index maps
each record identifier to its frame and to its offset inside the frame, so one
record is read by decompressing one frame. Readers that know nothing of the seek
table see a plain ``.warc.zst`` file.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.files import create, open_file
from tally.llm.store import written
from tally.session import new_work_dir

#: Raw bytes after which a frame is closed; a longer record makes a longer frame.
FRAME_BYTES = 1 << 20
#: Payloads of at least this many bytes are written once and revisited.
REVISIT_BYTES = 0

# Magic numbers of the seekable format: skippable frame, end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
ID = "urn:page:"

INDEX = "record_id string, bundle string, frame_start long, frame_size long, record_start long, record_size long"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; ``refers_to`` makes it a revisit, which carries no payload."""
    fields = {"WARC-Record-ID": f"<{ID}{page_id}>", "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = urllib.parse.quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    fields["WARC-Payload-Digest"] = f"sha1:{payload_digest(payload)}"
    if refers_to is None:
        block = HTTP % len(payload) + payload
        fields = {"WARC-Type": "response"} | fields | {"Content-Type": "application/http; msgtype=response"}
    else:
        block = b""
        fields = {"WARC-Type": "revisit"} | fields | {
            "WARC-Profile": PROFILE,
            "WARC-Refers-To": f"<{ID}{refers_to}>",
            "X-Payload-Length": str(len(payload)),
        }
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(frame: bytes) -> Iterator[dict]:
    """The records of one decompressed frame, in the columns of ``RECORD``."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at) + 4
        version, *lines = frame[at : end - 4].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at} of the frame")
        fields = dict(x.split(": ", 1) for x in lines)
        block = frame[end : end + int(fields["Content-Length"])]
        at = end + len(block) + 4
        row = {
            "record_id": fields["WARC-Record-ID"][1:-1],
            "record_type": fields["WARC-Type"],
            "target_uri": fields.get("WARC-Target-URI"),
            "refers_to": fields.get("WARC-Refers-To", "<>")[1:-1] or None,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        }
        if row["record_type"] == "response":
            row["payload"] = block[block.index(b"\r\n\r\n") + 4 :]
            row["payload_bytes"] = len(row["payload"])
            if payload_digest(row["payload"]) != row["payload_digest"]:
                raise ValueError(f"{row['record_id']}: the payload does not match its digest")
        else:
            row |= {"payload": None, "payload_bytes": int(fields["X-Payload-Length"])}
        yield row


def _write(folder: str, date: str):
    names = [x.split()[0] for x in INDEX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, frames, at = None, [], 0
        pending, waiting = io.BytesIO(), []
        pack = zstandard.ZstdCompressor(level=3, write_content_size=True)

        def close_frame() -> pa.RecordBatch:
            nonlocal at, pending, waiting
            raw = pending.getvalue()
            packed = pack.compress(raw)
            out.write(packed)
            rows = [(r, path, at, len(packed), a, n) for r, a, n in waiting]
            frames.append((len(packed), len(raw)))
            at, pending, waiting = at + len(packed), io.BytesIO(), []
            return pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))))

        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4))):
                page_id, url, html, refers_to = (x.as_py() for x in row)
                if out is None:
                    path, out = create(folder, ".warc.zst")
                data = record(page_id, url, (html or "").encode(), refers_to, date)
                waiting.append((f"{ID}{page_id}", pending.tell(), len(data)))
                pending.write(data)
                if pending.tell() >= FRAME_BYTES:
                    yield close_frame()
        if out is not None:
            if waiting:
                yield close_frame()
            table = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            out.close()

    return run


def write_bundles(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per row into bundles under ``folder``; returns the index (``INDEX``).

    Of rows with equal payloads the one with the least id is a response and the
    others are revisits of it. A null payload counts as empty; a null url leaves
    the target out. Rows that repeat the least id and its payload are responses
    too. A row with a null id revisits a row that has one. Ids are integers; other
    columns are not read.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("html"),
        F.sha1(payload.cast("binary")).alias("digest"),
    )
    shared = (
        rows.where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "least")
    )
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("least")), F.col("least"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    planned = rows.join(shared, "digest", "left").select("id", "url", "html", refers_to)
    return written(planned.mapInArrow(_write(folder, date), INDEX), "warc-index")


def frame_sizes(bundle: pa.NativeFile) -> list[tuple[int, int]]:
    """Compressed and raw size of every frame, from the seek table at the end of a bundle."""
    size = bundle.size()
    count, flags, magic = struct.unpack("<IBI", bundle.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    width = 12 if flags & 0x80 else 8  # with or without checksums
    table = bundle.read_at(count * width, size - 9 - count * width)
    return [struct.unpack_from("<II", table, i * width) for i in range(count)]


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [x.split()[0] for x in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names=names)


def _read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with open_file(path) as bundle:
                at = 0
                for packed, _ in frame_sizes(bundle):
                    yield _batch(list(parse(zstandard.decompress(bundle.read_at(packed, at)))))
                    at += packed


def _read_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            with open_file(r["bundle"]) as bundle:
                frame = zstandard.decompress(bundle.read_at(r["frame_size"], r["frame_start"]))
            yield _batch(list(parse(frame[r["record_start"] : r["record_start"] + r["record_size"]])))


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record (``RECORD``) of the bundles that an index names, one task per bundle."""
    bundles = index.select("bundle").distinct()
    return bundles.repartition(max(1, bundles.count())).mapInArrow(_read_all, RECORD)


def read_records(index: DataFrame) -> DataFrame:
    """Only the records whose index rows are given, each from its own frame."""
    return index.mapInArrow(_read_some, RECORD)


def page_number(record_id: str):
    return F.substring(record_id, len(ID) + 1, 20).try_cast("long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to bundles in the shared folder and read them all back."""
    return read_bundles(write_bundles(pages, new_work_dir(pages.sparkSession, "warc")))
