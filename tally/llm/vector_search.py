"""Nearest neighbours by inner product, from a navigable small-world graph per shard.

The vectors are dealt over shards of bounded size. Each shard becomes one
hierarchical graph: level 0 links every vector to near ones in different
directions, and every higher level does so for one in ``LINKS`` of those below. A
search walks down from the top, keeping the best vectors seen at each level. The
neighbours are flat arrays of places, -1 where a vector has fewer, and the vectors
are ordered so that each level holds the first so many.

Vectors get one more dimension that gives all of a shard the same length, so the
largest inner product is the smallest angle whatever their lengths were. Equal
vectors are one node with several ids. Many queries walk in step, which makes every
step a few array operations. Scores are worked out again in double precision on the
original vectors, and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.store import written
from tally.operators.ordering import top_k_per_group

#: Numbers in the vectors of one shard: 16,384 vectors of 64 dimensions.
SHARD_VALUES = 1 << 20
#: Queries that a task compares with one shard.
QUERY_BLOCK = 1 << 15
#: Neighbours of a vector on the upper levels; the lowest has twice as many.
LINKS = 16
#: Vectors kept in sight while the graph is built, and while it is searched.
BUILD_WIDTH = 64
SEARCH_WIDTH = 160
#: Queries that walk in step.
STEP = 512


def _near(queries: np.ndarray, points: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Inner product of each query with its own row of places."""
    return np.matmul(points[places], queries[:, :, None])[:, :, 0]


def _walk(points, links, queries, entries, width) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best places each query sees in one level, best first, and their nearness; -1 fills up."""
    out = np.full((len(queries), width), -1), np.full((len(queries), width), -np.inf, np.float32)
    rows = np.arange(len(queries))
    place = np.full((len(queries), width + links.shape[1]), -1)
    near = np.full(place.shape, -np.inf, np.float32)
    entries = entries[:, :width]
    place[:, : entries.shape[1]] = entries
    near[:, : entries.shape[1]] = np.where(entries >= 0, _near(queries, points, entries), -np.inf)
    ahead = place >= 0
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    np.put_along_axis(seen, entries, True, 1)
    while len(rows):
        order = np.argpartition(-near, width - 1, axis=1)[:, :width]
        for table in (place, near, ahead):
            table[:, :width] = np.take_along_axis(table, order, 1)
        open_ = np.where(ahead[:, :width], near[:, :width], -np.inf)
        best = open_.argmax(1)
        going = open_[np.arange(len(rows)), best] > -np.inf
        if not going.all():
            out[0][rows[~going]], out[1][rows[~going]] = place[~going, :width], near[~going, :width]
            rows, place, near, ahead, best = rows[going], place[going], near[going], ahead[going], best[going]
            queries, seen = queries[going], seen[going]
        at = np.arange(len(rows))
        ahead[at, best] = False
        following = links[place[at, best]]
        fresh = ~np.take_along_axis(seen, following, 1)
        np.put_along_axis(seen, following, True, 1)
        place[:, width:] = np.where(fresh, following, -1)
        near[:, width:] = np.where(fresh, _near(queries, points, following), -np.inf)
        ahead[:, width:] = fresh
    order = np.argsort(-out[1], axis=1, kind="stable")
    return np.take_along_axis(out[0], order, 1), np.take_along_axis(out[1], order, 1)


def _spread(points: np.ndarray, place: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's places, best first: those nearer to the row's vector than to any place chosen before."""
    order = np.argsort(-near, axis=1, kind="stable")
    place, near = np.take_along_axis(place, order, 1), np.take_along_axis(near, order, 1)
    between = np.matmul(points[place], points[place].transpose(0, 2, 1))
    chosen = np.zeros(place.shape, bool)
    for k in range(place.shape[1]):
        hidden = (chosen & (between[:, k] > near[:, k, None])).any(1)
        chosen[:, k] = ~hidden & (near[:, k] > -np.inf) & (chosen.sum(1) < most)
    # the nearest of the others fill what is left
    rank = np.where(chosen, 0, np.where(near > -np.inf, 1, 2)) * place.shape[1] + np.arange(place.shape[1])
    order = np.argsort(rank, axis=1)[:, :most]
    taken = np.take_along_axis(np.where(near > -np.inf, place, -1), order, 1)
    return np.pad(taken, ((0, 0), (0, most - taken.shape[1])), constant_values=-1)


def _link_back(points: np.ndarray, links: np.ndarray, first: int, last: int) -> None:
    """Offer the new places to the neighbours they chose."""
    most = links.shape[1]
    new, column = np.nonzero(links[first:last] >= 0)
    old, new = links[first:last][new, column], new + first
    near = np.einsum("nd,nd->n", points[old], points[new])
    order = np.lexsort((-near, old))
    old, new = old[order], new[order]
    known, start = np.unique(old, return_index=True)
    rank = np.arange(len(old)) - np.repeat(start, np.diff([*start, len(old)]))
    offered = np.full((len(known), most), -1)
    some = rank < most
    offered[np.searchsorted(known, old[some]), rank[some]] = new[some]
    merged = np.sort(np.concatenate([links[known], offered], axis=1), axis=1)[:, ::-1]
    merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = -1
    merged = np.sort(merged, axis=1)[:, ::-1]
    links[known] = merged[:, :most]
    full = np.flatnonzero(merged[:, most] >= 0)
    for at in range(0, len(full), STEP):
        place, of = merged[full[at : at + STEP]], known[full[at : at + STEP]]
        links[of] = _spread(points, place, np.where(place >= 0, _near(points[of], points, place), -np.inf), most)


def build_graph(points: np.ndarray) -> list[np.ndarray]:
    """Neighbours at each level, the lowest first. ``points`` have one length and come in random order."""
    sizes = [len(points)]
    while sizes[-1] > LINKS:
        sizes.append(sizes[-1] // LINKS)
    graph = [np.full((n, LINKS if level else 2 * LINKS), -1) for level, n in enumerate(sizes)]
    first = 0
    while first < len(points):
        last = min(len(points), first + min(STEP, max(2 * LINKS, first // 2)))
        queries = points[first:last]
        entries = np.zeros((len(queries), 1), int)
        same = np.arange(first, last)
        for links in reversed(graph):
            joins = len(links) > first
            if first:
                place, near = _walk(points, links[:first], queries, entries, BUILD_WIDTH if joins else 1)
                entries = place[:, :1]
            else:
                place, near = np.full((len(queries), 1), -1), np.full((len(queries), 1), -np.inf, np.float32)
            if not joins:
                continue
            end = min(last, len(links))
            own = queries[: end - first] @ queries[: end - first].T
            np.fill_diagonal(own, -np.inf)
            best = np.argsort(-own, axis=1)[:, :BUILD_WIDTH]
            place = np.concatenate([place[: end - first], same[best]], axis=1)
            near = np.concatenate([near[: end - first], np.take_along_axis(own, best, 1)], axis=1)
            links[first:end, :LINKS] = _spread(points, place, near, LINKS)
            _link_back(points, links, first, end)
        first = last
    return graph


def search_graph(points: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """Places of the ``width`` best points found for each query; -1 fills up. Queries that see too few look at all."""
    entries = np.zeros((len(queries), 1), int)
    for links in reversed(graph[1:]):
        entries = _walk(points, links, queries, entries, 1)[0]
    found = _walk(points, graph[0], queries, entries, width)[0]
    few = np.flatnonzero((found >= 0).sum(1) < min(width, len(points)))
    if len(few):
        all_ = np.argsort(-(queries[few] @ points.T), axis=1)[:, :width]
        found[few, : all_.shape[1]] = all_
    return found


def _index(key, table):
    """One shard's graph as a row of flat arrays."""
    dims = key[0].as_py()
    ids = table["id"].to_numpy()
    order = np.argsort(ids)
    vectors, node = np.unique(_matrix(table["vector"], dims)[order], axis=0, return_inverse=True)
    mixed = np.random.default_rng(len(ids)).permutation(len(vectors))
    vectors, node = vectors[mixed], np.argsort(mixed)[node.ravel()]
    length = np.linalg.norm(vectors, axis=1)
    rest = np.sqrt(np.maximum(0, length.max() ** 2 - length**2))
    points = (np.column_stack([vectors, rest]) / length.max()).astype(np.float32)
    graph = build_graph(points)
    by_node = np.argsort(node, kind="stable")
    return pa.table(
        {
            "dims": pa.array([dims], pa.int32()),
            "shard": pa.array([key[1].as_py()], pa.int32()),
            "ids": [ids[order][by_node].tobytes()],
            "nodes": [np.bincount(node, minlength=len(vectors)).astype(np.int64).tobytes()],
            "vectors": [vectors.tobytes()],
            "points": [points.tobytes()],
            "links": [[level.astype(np.int32).tobytes() for level in graph]],
        }
    )


INDEX = "dims int, shard int, ids binary, nodes binary, vectors binary, points binary, links array<binary>"


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _search(k: int):
    def run(key, index, asked):
        none = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(index) or not len(asked):
            return none
        dims, row = key[0].as_py(), {c: index[c][0] for c in ("ids", "nodes", "vectors", "points", "links")}
        ids, copies = (np.frombuffer(row[c].as_py(), np.int64) for c in ("ids", "nodes"))
        vectors = np.frombuffer(row["vectors"].as_py()).reshape(-1, dims)
        points = np.frombuffer(row["points"].as_py(), np.float32).reshape(-1, dims + 1)
        graph = [np.frombuffer(level.as_py(), np.int32).reshape(-1, 2 * LINKS if i == 0 else LINKS) for i, level in enumerate(row["links"])]
        first = np.cumsum(copies) - copies
        out = [none]
        for at in range(0, len(asked), STEP):
            part = asked.slice(at, STEP)
            own, wanted = part["id"].to_numpy(), _matrix(part["vector"], dims)
            scaled = wanted / np.linalg.norm(wanted, axis=1, keepdims=True)
            found = search_graph(points, graph, np.pad(scaled, ((0, 0), (0, 1))).astype(np.float32), max(SEARCH_WIDTH, k + 1))
            query, column = np.nonzero(found >= 0)
            node = found[query, column]
            score = np.zeros(len(node))
            for d in range(dims):  # term by term, so that equal vectors have equal scores
                score += wanted[query, d] * vectors[node, d]
            # of equal vectors the smallest ids count, one more than asked as the query may be among them
            taken = np.minimum(copies[node], k + 1)
            query, score = np.repeat(query, taken), np.repeat(score, taken)
            id_ = ids[np.repeat(first[node] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())]
            other = id_ != own[query]
            query, score, id_ = query[other], score[other], id_[other]
            order = np.lexsort((id_, -score, query))
            query, score, id_ = query[order], score[order], id_[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            out.append(pa.table({"query_id": own[query[best]], "id": id_[best], "score": score[best]}))
        return pa.concat_tables(out)

    return run


def nearest_vectors(
    vectors: DataFrame, every: int = 20, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, id_col, score)``: for each row whose id is divisible by ``every``, the
    ``k`` other rows found with the largest inner product, ties to the smaller id.

    Rows whose id or vector is null, or whose vector is empty, zero or holds a null, NaN
    or infinity take no part. Of rows that repeat an id, the one with the least vector does.
    Vectors are only compared with those of the same length; with fewer than ``k`` others,
    all are returned. Other columns are not read.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dims", F.size("vector"))
    )
    rows = written(rows, "search-vectors")
    asked = F.col("id") % every == 0
    sizes = rows.groupBy("dims").agg(
        F.ceil(F.count(F.lit(1)) * F.col("dims") / SHARD_VALUES).cast("int").alias("shards"),
        F.greatest(F.lit(1), F.ceil(F.count_if(asked) / QUERY_BLOCK)).cast("int").alias("blocks"),
    )
    # Graphs are slow to build for their size, so each group gets a task of its own or nearly so.
    graphs, groups = sizes.agg(F.sum("shards"), F.sum(F.col("shards") * F.col("blocks"))).first()
    sized = rows.join(sizes, "dims")
    shard = F.pmod(F.xxhash64("id"), F.col("shards")).cast("int")
    dealt = sized.select("dims", shard.alias("shard"), "id", "vector").repartition(3 * (graphs or 1), "dims", "shard")
    index = written(dealt.groupBy("dims", "shard").applyInArrow(_index, INDEX), "search-graphs")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    blocks = index.join(sizes, "dims").select(*index.columns, spread("blocks").alias("block"))
    queries = sized.where(asked).select(
        "dims", spread("shards").alias("shard"), F.pmod(F.hash("id"), F.col("blocks")).cast("int").alias("block"), "id", "vector"
    )
    key = ["dims", "shard", "block"]
    blocks, queries = (side.repartition(3 * (groups or 1), *key).groupBy(*key) for side in (blocks, queries))
    found = blocks.cogroup(queries).applyInArrow(_search(k), "query_id long, id long, score double")
    best = top_k_per_group(written(found, "search-results"), ["query_id"], [F.desc("score"), F.asc("id")], k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
