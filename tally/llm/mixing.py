"""Mixing sources to target weights through a tree of budgets.

Sources hang in a tree, such as domain, language, source. A token budget enters at
the root and is split among the children of each node by their weights. A child
can take no more than its texts give in ``max_epochs`` passes. What it lacks goes
to its siblings first; only when all of them are full does the rest reach the
siblings of their parent. Each leaf then gives whole passes over its documents and
a prefix of one more, every pass in a seeded order of its own.

The prefix is found without sorting a leaf: hashed ranges of documents are summed,
and only the range in which the budget ends is put in order.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.store import written

#: Tokens and documents of a hashed range; only one range of each leaf is ever sorted.
RANGE_TOKENS = 1 << 22
#: Characters of leaf names up to which the table of leaves is broadcast.
BROADCAST_CHARS = 1 << 24


def _fill(amount: float, children: dict[str, tuple[float, float]]) -> dict[str, float]:
    """Split ``amount`` by weight among children ``{name: (weight, capacity)}``; the full ones pass on."""
    given: dict[str, float] = {}
    open_ = dict(children)
    while open_:
        per_weight = amount / sum(w for w, _ in open_.values())
        full = {n: c for n, (w, c) in open_.items() if c <= w * per_weight}
        if not full:
            return given | {n: w * per_weight for n, (w, _) in open_.items()}
        given |= full
        amount = max(0.0, amount - sum(full.values()))
        open_ = {n: x for n, x in open_.items() if n not in full}
    return given


def leaf_budgets(
    available: dict[tuple[str, ...], int], budget: float, weights: dict[tuple[str, ...], float], max_epochs: int
) -> dict[tuple[str, ...], float]:
    """Tokens each leaf has to give; nodes that ``weights`` does not name weigh 1."""
    capacity: dict[tuple[str, ...], float] = {}
    for leaf, tokens in available.items():
        for depth in range(len(leaf) + 1):
            capacity[leaf[:depth]] = capacity.get(leaf[:depth], 0) + tokens * max_epochs
    budgets = {(): min(float(budget), capacity.get((), 0))}
    for node in sorted(capacity, key=lambda n: (len(n), n)):
        below = {n[-1]: (weights.get(n, 1.0), capacity[n]) for n in capacity if len(n) == len(node) + 1 and n[:-1] == node}
        budgets |= {(*node, name): amount for name, amount in _fill(budgets[node], below).items()}
    return {leaf: budgets[leaf] for leaf in available}


def word_count(text: Column) -> Column:
    """White-space separated words, the unit of budgets where no tokenizer is named."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]++")).cast("long")


def _place(seed: int, epoch: Column) -> Column:
    """Where a document stands in the order of an epoch, from 0 to 1."""
    return F.pmod(F.xxhash64(F.lit(seed), epoch.cast("int"), F.col("id")), F.lit(1 << 52)) / float(1 << 52)


def mix(
    rows: DataFrame,
    levels: list[str],
    budget: float,
    weights: dict[tuple[str, ...], float] | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    tokens_col: str = "tokens",
) -> DataFrame:
    """``rows`` chosen to the weights, each with its ``epoch`` (0, 1, ...).

    ``budget`` is in tokens, or a share of all tokens when at most 1.
    A leaf misses its budget by at most half a document at the cut. Null levels
    count as an empty name. Rows that repeat an id are chosen together. Rows
    without tokens come along where their place in the order falls inside the
    prefix. The tree's leaves are worked out on the driver, so ``levels`` must name
    columns with few values. All columns are passed on; one already named
    ``epoch`` is replaced.
    """
    leaf = F.to_json(F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in levels]))
    slim = written(
        rows.select(leaf.alias("_leaf"), F.col(id_col).alias("id"), F.coalesce(tokens_col, F.lit(0)).cast("long").alias("n")), "mix-sizes"
    )
    sizes = slim.groupBy("_leaf").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    available = {tuple(json.loads(r._leaf)): r.n for r in sizes}
    amount = budget * sum(available.values()) if budget <= 1 else budget
    budgets = leaf_budgets(available, amount, weights or {}, max_epochs)
    plan = []
    for name, n, count in sizes:
        given = budgets[tuple(json.loads(name))]
        passes = min(max_epochs, int(given // n)) if n else 1
        plan.append((name, passes, float(given - passes * n), (n + count) // RANGE_TOKENS + 1))
    spark = rows.sparkSession
    leaves = spark.createDataFrame(plan, "_leaf string, _passes int, _rest double, _ranges long")
    # A broadcast keeps documents where they are, however many of them one leaf has.
    few = sum(len(r._leaf) for r in sizes) <= BROADCAST_CHARS

    def sent(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    place = _place(seed, F.col("_passes"))
    placed = slim.join(sent(leaves), "_leaf").where("_rest > 0").withColumn("place", place)
    placed = placed.withColumn("range", F.floor(F.col("place") * F.col("_ranges")))
    so_far = Window.partitionBy("_leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = placed.groupBy("_leaf", "range").agg(F.sum("n").alias("sum"))
    ranges = ranges.withColumn("before", F.sum("sum").over(so_far) - F.col("sum"))
    last = placed.join(ranges, ["_leaf", "range"]).where("before <= _rest and _rest <= before + sum")
    in_order = Window.partitionBy("_leaf").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("n").over(in_order) - F.col("n") / 2
    cuts = (
        last.withColumn("middle", middle)
        .groupBy("_leaf")
        .agg(
            F.coalesce(F.max(F.when(F.col("middle") <= F.col("_rest"), F.col("place"))), F.min("range") / F.max("_ranges")).alias("_cut")
        )
    )
    whole = rows.select(F.struct("*").alias("whole"), F.col(id_col).alias("id"), leaf.alias("_leaf"))
    chosen = whole.join(sent(leaves.join(cuts, "_leaf", "left")), "_leaf")
    passes = F.col("_passes") + F.coalesce(place <= F.col("_cut"), F.lit(False)).cast("int")
    epochs = F.explode(F.when(passes > 0, F.sequence(F.lit(0), passes - 1)))
    kept = [F.col("whole")[c].alias(c) for c in rows.columns if c != "epoch"]
    return chosen.select(*kept, epochs.alias("epoch"))
