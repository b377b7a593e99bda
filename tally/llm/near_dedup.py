"""Near duplicates by SetSketch registers, likelihood and full comparison.

A text's set is its distinct five-word shingles (see ``words``). Its sketch has
``REGISTERS`` registers. Register i holds the least of exponentially distributed
values drawn from the set's members, on a logarithmic scale of base ``SCALE``
truncated to 16 bits. Sketches of unions are the register-wise maxima, and equal
registers are about as frequent as the Jaccard similarity.

1. Documents with equal sets are linked to the least of them, which alone goes on.
2. Bands of ``BAND`` register values are bucket keys. A pair at the threshold of
   0.75 shares none of the 32 keys with a probability of 5e-6.
3. In each bucket every document is paired with the least one. The partner that it
   shares most buckets with is compared with it, and what is confirmed is merged into
   components. Large groups of near copies collapse here without all their
   pairs being made.
4. Buckets in which several components still meet are dealt into cells of bounded
   size. A cell compares the sketches of its documents in memory, each pair in the
   first bucket it shares. Only documents with a likely partner have their full sets
   brought to the cell, once each, and a cell returns one link for each two components
   that it joins. So what is moved grows with documents, not with pairs.
5. Estimates come from the joint likelihood of both sketches, given both set sizes.
   They only discard pairs far below the threshold; all others are confirmed on
   the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.store import written
from tally.llm.words import byte_runs, mix, shingle_sets
from tally.operators.graph import component_stars

#: Links need 100 * shared shingles >= 75 * all shingles.
PERCENT = 75
REGISTERS = 128
BAND = 4
#: A power of two; a bucket key holds the number of its band in its lowest bits.
BANDS = REGISTERS // BAND
SCALE, RATE, TOP = 1.001, 20.0, 65535
#: Pairs estimated below this, over five standard errors under the threshold, are not compared.
LEAST_ESTIMATE = 0.55
#: About the most documents, and shingles of documents, that a block of a bucket holds.
BLOCK_DOCS = 1024
BLOCK_SHINGLES = 2_000_000
#: Bits of the table that rows are tested against before a join on ids; it takes 4 MB at most.
FILTER_BITS = 1 << 24

_draw = np.random.Generator(np.random.PCG64(11))
_FACTORS = _draw.integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _draw.integers(1, 1 << 63, REGISTERS, dtype=np.uint64)


def registers(members: np.ndarray, at: np.ndarray) -> np.ndarray:
    """SetSketch registers of the non-empty sets ``members[at[i]:at[i+1]]``, one row each."""
    least = np.empty((len(at) - 1, REGISTERS), np.uint64)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(members * _FACTORS[i] + _SHIFTS[i], at[:-1])
    uniform = (least.astype(np.float64) + 1) / 2.0**64
    with np.errstate(divide="ignore"):
        value = -np.log1p(-uniform) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(SCALE)), 0, TOP).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in byte_runs(batch.column(1)):
            members, at = shingle_sets(data, offsets)
            sizes = np.diff(at)
            some = sizes > 0
            sketch = np.zeros((last - first, REGISTERS), np.uint16)
            digest = np.zeros((2, last - first), np.uint64)
            if some.any():
                sketch[some] = registers(members, np.append(at[:-1][some], at[-1]))
                digest[0, some] = np.add.reduceat(members, at[:-1][some])
                digest[1, some] = np.add.reduceat(mix(members + np.uint64(1)), at[:-1][some])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, last - first),
                    pa.array(sizes, pa.int64()),
                    pa.array([r.tobytes() for r in sketch], pa.binary()),
                    *(pa.array(d.view(np.int64)) for d in digest),
                ],
                names=["id", "n", "sketch", "sum1", "sum2"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in byte_runs(batch.column(1)):
            members, at = shingle_sets(data, offsets)
            sets = pa.LargeListArray.from_arrays(at, members.view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), sets], names=["id", "members"])


def likely(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether the similarity that makes a pair's registers likeliest reaches ``LEAST_ESTIMATE``.

    The likelihood has one peak, so it does where the likelihood still rises there.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = REGISTERS - more - less
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-12, 1)

    def likelihood(j: float) -> np.ndarray:
        up, down = chance(u - v * j), chance(v - u * j)
        return more * np.log(up) + less * np.log(down) + same * np.log(np.clip(1 - up - down, 1e-12, 1))

    return likelihood(LEAST_ESTIMATE) <= likelihood(LEAST_ESTIMATE + 1e-6)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (2, 3))
            n_a, n_b = (batch.column(c).to_numpy().astype(np.float64) for c in (4, 5))
            yield batch.select(["a", "b"]).filter(pa.array(likely(a, b, n_a, n_b)))


def _rows_of(ids: DataFrame, table: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``id`` is among the distinct ``ids``.

    A broadcast table of ``FILTER_BITS`` bits, whatever the number of ids, keeps most
    other rows out of the shuffle; the join on ids drops the rest. That is an inner
    join because Spark would move a semi join before the test.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(slot, 6).alias("word"), (slot % 64).cast("int")
    words = ids.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    near = table.select("*", word).join(F.broadcast(words), "word").where(F.getbit("bits", bit) == 1)
    return near.select(*table.columns).join(ids, "id")


def _sets_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """``(id, members)``: the full shingle sets of the documents ``ids``."""
    return _rows_of(ids, texts).mapInArrow(_sets, "id long, members array<long>")


def _estimated(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches say that they may be similar enough."""
    a = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"), F.col("n").alias("n_a"))
    b = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"), F.col("n").alias("n_b"))
    known = pairs.join(a, "a").join(b, "b").select("a", "b", "sketch_a", "sketch_b", "n_a", "n_b")
    return known.mapInArrow(_likely, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    pairs = written(pairs, "near-likely")

    def sets(side: str) -> DataFrame:
        ids = pairs.select(F.col(side).alias("id")).distinct()
        return _sets_of(ids, texts).toDF(side, f"set_{side}")

    both = F.size(F.array_intersect("set_a", "set_b"))
    full = (
        pairs.join(sets("a"), "a")
        .join(sets("b"), "b")
        .select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    )
    return written(full.where(f"100 * both >= {PERCENT} * (sizes - both)").select("a", "b"), "near-links")


def _cells(rows: DataFrame) -> DataFrame:
    """Documents of the buckets where components still meet, dealt into cells ``(key, i, j)``.

    A small bucket is one cell. In a larger one the component with most documents has
    blocks of its own, which come first and meet only the blocks of the rest. So many
    near copies that share a bucket with a few other documents are moved a few times,
    not once for each of their blocks. The blocks of the rest meet each other and
    themselves.
    """

    def blocks(docs: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(docs / BLOCK_DOCS, shingles / BLOCK_SHINGLES)).cast("int")

    docs, shingles = F.col("docs"), F.col("shingles")
    main_docs, main_shingles = F.col("main.docs"), F.col("main.shingles")
    parts = rows.groupBy("key", "component").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("shingles"))
    stats = (
        parts.groupBy("key")
        .agg(
            F.max(F.struct("docs", "shingles", "component")).alias("main"),
            F.sum("docs").alias("docs"),
            F.sum("shingles").alias("shingles"),
        )
        .where(docs > main_docs)
        .select(
            "key",
            F.col("main.component").alias("main"),
            (blocks(docs, shingles) == 1).alias("small"),
            blocks(main_docs, main_shingles).alias("first"),
            blocks(docs - main_docs, shingles - main_shingles).alias("rest"),
        )
    )
    in_main = F.col("component") == F.col("main")
    block = F.when(in_main, F.pmod(F.hash("id"), "first")).otherwise(F.col("first") + F.pmod(F.hash("id"), "rest"))
    start = F.when(in_main, F.col("first")).otherwise(0)
    others = F.sequence(start, F.col("first") + F.col("rest") - 1)
    return (
        rows.join(stats, "key")
        .withColumn("block", F.when(F.col("small"), 0).otherwise(block))
        .withColumn("other", F.explode(F.when(F.col("small"), F.array(F.lit(0))).otherwise(others)))
        .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "band", "id", "component", "n")
    )


def _partners(cell: pa.Table, component: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's likely partners further down the cell, in other components.

    ``component`` may change between steps. A pair belongs to the first band that its
    documents share and, in a cell of two blocks, has one document of each.
    """
    sketch = np.frombuffer(b"".join(cell["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    bands, band = sketch.view(np.uint64), cell["band"][0].as_py()
    n, block = cell["n"].to_numpy().astype(np.float64), cell["block"].to_numpy()
    alone = cell["i"][0] == cell["j"][0]
    for a in range(len(n) - 1):
        later = slice(a + 1, None)
        able = (component[later] != component[a]) & (100 * np.minimum(n[later], n[a]) >= PERCENT * np.maximum(n[later], n[a]))
        if not alone:
            able &= block[later] != block[a]
        b = np.flatnonzero(able) + a + 1
        b = b[(bands[b] == bands[a]).argmax(1) == band]
        if len(b):
            b = b[likely(sketch[a : a + 1], sketch[b], n[a : a + 1], n[b])]
        if len(b):
            yield a, b


def _with_partner(cell: pa.Table) -> pa.Table:
    """The documents of a cell that have a likely partner in it."""
    some = np.zeros(len(cell), bool)
    for a, b in _partners(cell, cell["component"].to_numpy()):
        some[a] = some[b] = True
    return cell.filter(pa.array(some))


def _joined(cell: pa.Table) -> pa.Table:
    """Confirmed links ``(a, b)`` that join the components of a cell, none of them to spare."""
    cell = cell.combine_chunks()
    ids, component = cell["id"].to_numpy(), cell["component"].to_numpy().copy()
    sets = cell["members"].combine_chunks()
    at = sets.offsets.to_numpy() - sets.offsets[0].as_py()
    shingles, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    inside, sizes, links = np.zeros(len(shingles), bool), np.diff(at), [(ids[:0], ids[:0])]
    for a, b in _partners(cell, component):
        own = codes[at[a] : at[a + 1]]
        inside[own] = True
        both = np.array([np.count_nonzero(inside[codes[at[k] : at[k + 1]]]) for k in b])
        inside[own] = False
        b = b[100 * both >= PERCENT * (sizes[a] + sizes[b] - both)]
        b = b[np.unique(component[b], return_index=True)[1]]
        links.append((np.repeat(ids[a], len(b)), ids[b]))
        component[np.isin(component, component[b])] = component[a]
    return pa.table({"a": np.concatenate([x for x, _ in links]), "b": np.concatenate([x for _, x in links])})


def _links_across(rows: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components that meet in the buckets of ``rows``."""
    cells = _cells(rows).join(sketches.select("id", "sketch"), "id")
    held = written(cells.groupBy("key", "i", "j").applyInArrow(_with_partner, cells.schema), "near-cells")
    ids = held.select("id").distinct()
    full = held.join(_sets_of(ids, texts), "id").groupBy("key", "i", "j")
    return written(full.applyInArrow(_joined, "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)``, one row per input row.

    ``component_id`` is the least id reachable over links between documents that
    share at least 75% of their shingles; the document that has it is kept. Texts
    without words (null, empty, white space) have no shingles and no links. Ids
    are integers; rows that repeat an id count as one document and share its
    component, and a row with a null id stands alone and is kept. Other columns
    are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n long, sketch binary, sum1 long, sum2 long"
    sketches = written(texts.mapInArrow(_sketch, schema), "near-sketches")
    some = sketches.where("n > 0 and id is not null")
    same = ["n", "sum1", "sum2"]
    first = written(some.groupBy(*same, "sketch").agg(F.min("id").alias("first")), "near-distinct")
    copies = some.select("id", *same).join(first.select("first", *same), same).where("id > first")
    copies = written(copies.select(F.col("first").alias("a"), F.col("id").alias("b")), "near-copies")
    some = first.select(F.col("first").alias("id"), "n", "sketch")

    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    values = F.substring("sketch", F.col("band") * 2 * BAND + 1, F.lit(2 * BAND))
    key = F.shiftleft(F.xxhash64(values), BANDS.bit_length() - 1).bitwiseOR(F.col("band").cast("long"))
    keyed = some.select("id", "n", "sketch", band).select("id", "n", key.alias("key"))
    least = keyed.groupBy("key").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("size"))
    shared = written(keyed.join(least.where("size > 1").drop("size"), "key"), "near-buckets")
    some = written(_rows_of(shared.select("id").distinct(), some), "near-shared")
    pairs = shared.where("id > least").groupBy(F.col("id").alias("b"), F.col("least").alias("a")).count()
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a"))
    links = _confirmed(_estimated(best, some), texts)

    stars = written(component_stars(links).withColumnRenamed("v", "id"), "near-stars")
    shared = shared.select("key", F.pmod("key", F.lit(BANDS)).alias("band"), "id", "n")
    rows = shared.join(stars, "id", "left").withColumn("component", F.coalesce("component", "id"))
    links = links.unionByName(_links_across(rows, some, texts)).unionByName(copies)

    stars = component_stars(links).withColumnRenamed("v", "id")
    return (
        sketches.select("id", "n")
        .join(stars, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that are near copies of a kept document."""
    gone = near_duplicates(docs, id_col, text_col).where("not kept").select(id_col)
    return docs.join(gone, id_col, "left_anti")
