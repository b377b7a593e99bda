"""Near-duplicate vectors by an exact metric range join.

Vectors of one label are scaled to length one, where a cosine of 0.93 is a
distance of ``sqrt(2 - 2 * 0.93)``. Pivots taken from the data split each label
into cells, every vector going to its nearest pivot. A vector at most that
distance from the boundary of another cell is copied there: by the triangle
inequality no vector further inside can have a partner beyond it. Each cell is
then joined on its own, in blocks of bounded size, and every pair is compared in
exactly one cell.

Equal vectors are joined once and counted, so a vector with very many copies
costs no more than one. Of each block only the number of links of each vector and
its group inside the block are returned, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.store import written
from tally.operators.graph import component_stars

#: Vectors a cell should hold, cells of one label, and rows on either side of a block.
CELL_ROWS = 4096
MOST_CELLS = 256
BLOCK_ROWS = 2048
#: Values of the vectors that a task copies into cells at a time.
COPIED_VALUES = 1 << 22


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _assign(reach: float, pivots: dict):
    names = ["id", "space", "copies", "vector", "cell", "home"]
    between = {s: np.stack([np.linalg.norm(p - one, axis=1) for one in p]) for s, p in pivots.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            space = np.array(batch.column(1).to_pylist(), object)
            for s in sorted(set(space)):
                part = batch.take(pa.array(np.flatnonzero(space == s)))
                if s not in pivots:  # a label that fits one cell
                    alone = [pa.array(np.zeros(len(part), np.int32)), pa.array(np.ones(len(part), bool))]
                    yield pa.RecordBatch.from_arrays([*part.columns, *alone], names=names)
                    continue
                near = _unit(_matrix(part.column(3))) @ pivots[s].T
                home = near.argmax(1)
                # distance from the plane midway between the own pivot and each other one
                edge = near[np.arange(len(home)), home][:, None] - near
                cells = (edge <= (reach + 1e-9) * between[s][home]) & (np.arange(near.shape[1]) < home[:, None])
                cells[np.arange(len(home)), home] = True
                rows, places = np.nonzero(cells)
                step = max(1, COPIED_VALUES // pivots[s].shape[1])
                for at in range(0, len(rows), step):
                    row, cell = rows[at : at + step], places[at : at + step]
                    out = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [*out.columns, pa.array(cell, pa.int32()), pa.array(home[row] == cell)], names=names
                    )

    return run


def _join(cosine: float):
    def run(key, table):
        low, high = key[1].as_py(), key[2].as_py()
        first = table["block"].to_numpy() == low
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        home, x = table["home"].to_numpy(), _matrix(table["vector"])
        a = np.flatnonzero(first)
        b = a if low == high else np.flatnonzero(~first)
        norm = np.linalg.norm(x, axis=1)
        linked = (x[a] @ x[b].T) / (norm[a][:, None] * norm[b][None, :]) >= cosine
        linked &= home[a][:, None] | home[b][None, :]
        if b is a:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(ids), np.int64)
        links[a] += linked @ copies[b]
        if b is not a:
            links[b] += linked.T @ copies[a]
        group, before = ids.copy(), None
        row, column = np.nonzero(linked)
        while before is None or (group != before).any():
            before = group.copy()
            np.minimum.at(group, a[row], before[b[column]])
            np.minimum.at(group, b[column], group[a[row]])
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "least": group[some]})

    return run


def link_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)``, one row per input row.

    Vectors link when their labels are equal and their cosine is at least
    ``cosine``. Rows whose label or vector is null, or whose vector is empty, zero
    or holds a null, NaN or infinity, link with nothing, and so do vectors of
    different lengths. Vectors that repeat an id share their links. A row is
    kept when its id is the least of its component. Other columns are not read.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    space = F.concat_ws(":", F.col("label").cast("string"), F.size("vector"))
    classes = written(
        rows.where(usable)
        .groupBy(space.alias("space"), "vector")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .select("id", "space", "copies", "vector"),
        "vector-classes",
    )

    # one pivot from each of as many hashed groups as the label should have cells
    wanted = F.least(F.ceil(F.count(F.lit(1)) / CELL_ROWS), F.lit(MOST_CELLS))
    sizes = classes.groupBy("space").agg(wanted.alias("cells")).where("cells > 1")
    taken = (
        classes.join(sizes, "space")
        .groupBy("space", F.pmod(F.xxhash64("id"), F.col("cells")))
        .agg(F.min_by("vector", F.xxhash64("id", "space")).alias("vector"))
    )
    pivots: dict[str, list] = {}
    for r in taken.collect():
        pivots.setdefault(r.space, []).append(r.vector)
    pivots = {k: _unit(np.array(v, np.float64)) for k, v in pivots.items()}

    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    element = classes.schema["vector"].dataType.simpleString()
    celled = written(
        classes.mapInArrow(
            _assign(reach, pivots),
            f"id long, space string, copies long, vector {element}, cell int, home boolean",
        ),
        "vector-cells",
    )
    blocks = celled.groupBy("space", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = celled.join(F.broadcast(blocks), ["space", "cell"]).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.select("*", other.alias("other")).select(
        F.concat_ws(":", "space", "cell").alias("place"),
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "block", "id", "copies", "vector", "home",
    )
    joined = written(
        dealt.groupBy("place", "low", "high").applyInArrow(_join(cosine), "id long, links long, least long"),
        "vector-links",
    )
    links = joined.groupBy("id").agg(F.sum("links").alias("links"))
    stars = component_stars(joined.select(F.col("id").alias("a"), F.col("least").alias("b")))
    of_class = (
        classes.join(links, "id", "left")
        .join(stars.withColumnRenamed("v", "id"), "id", "left")
        .select(
            "space",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    placed = rows.withColumn("space", F.when(usable, space))
    return placed.join(of_class, ["space", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("component_id").isNull() | (F.col("component_id") == F.col("id"))).alias("kept"),
    )
