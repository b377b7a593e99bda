"""Merkle manifest of a dataset, with a recursive query that checks rows against it.

Every row is a leaf. The leaves of a group form a tree in which each two
consecutive digests make a digest of the next level, a last one without a partner
alone. The groups' roots form a tree of the same kind, whose root vouches for the
whole dataset.

The tree is stored as node rows that name their parent. A row carries the sibling
digests of the ``SPAN`` levels up to its parent's row, so a billion leaves are a few
rows deep. A recursive query starts at the leaves, joins each with its parent's row,
appends the siblings found there and folds the leaf's claimed digest with them.
Where the fold differs from the root, the row was changed.

Digests are SHA-256 in binary, taken over the lowercase hexadecimal text of the
digests below.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.store import written
from tally.operators.ordering import with_row_number

#: Levels between a stored node and its parent; 2**SPAN digests are read together.
SPAN = 10
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
NODE = "struct<tree:bigint,level:int,place:bigint>"

#: A digest folded with the siblings above it. The bits of ``place`` tell on which side each stands.
FOLD = """aggregate({siblings}, named_struct('digest', {digest}, 'place', {place}), (below, sibling) -> named_struct(
    'digest', unhex(sha2(lower(CASE WHEN sibling IS NULL THEN hex(below.digest)
                                    WHEN below.place & 1 = 1 THEN hex(sibling) || hex(below.digest)
                                    ELSE hex(below.digest) || hex(sibling) END), 256)),
    'place', shiftright(below.place, 1)), top -> top.digest)"""

CLIMB = f"""
WITH RECURSIVE climb(tree, id, digest, kept, siblings, folded, parent) AS (
    SELECT tree, id, digest, kept, siblings, {FOLD.format(siblings="siblings", digest="claimed", place="place")}, parent FROM {{leaves}}
    UNION ALL
    SELECT c.tree, c.id, c.digest, c.kept, concat(c.siblings, n.siblings),
           {FOLD.format(siblings="n.siblings", digest="c.folded", place="n.place")}, n.parent
    FROM climb c JOIN {{nodes}} n ON c.parent = n.node
)
SELECT id, digest, subroot, kept, filter(siblings, s -> s IS NOT NULL) AS siblings, folded
FROM climb JOIN {{groups}} USING (tree) WHERE parent IS NULL"""


@dataclass
class Manifest:
    """``leaves``: ``(tree, id, digest, kept, place, siblings, parent)``, one row for each
    dataset row, with the columns asked for in ``kept``; ``nodes``: the rows above them;
    ``groups``: ``(tree, subroot)``; ``root``: the digest of the whole dataset, None if it
    has no rows."""

    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame
    root: bytes | None


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def row_digest(*values: str | Column) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and its text; null as ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return _digest(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
    )


def _next_level(digests: Column) -> Column:
    text = lambda i: F.lower(F.hex(F.get(digests, i)))
    pairs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: _digest(F.concat(text(2 * i), F.coalesce(text(2 * i + 1), F.lit("")))))


def _span(nodes: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Rows ``(tree, size, node, place, digest, item, siblings, parent)`` of one stored level, and the nodes above."""
    steps = F.slice(F.sequence(F.lit(0), F.lit(SPAN - 1)), 1, F.least(F.lit(SPAN), F.length(F.bin(F.col("size") - 1))))
    blocks = (
        nodes.groupBy("tree", "size", F.shiftright("place", SPAN).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "node", "item"))).alias("members"))
        .withColumn("steps", steps)
    )
    # every level inside the block, the members' own first
    levels = F.aggregate(
        "steps", F.array(F.col("members.digest")), lambda below, _: F.concat(below, F.array(_next_level(F.element_at(below, -1))))
    )
    blocks = written(blocks.withColumn("levels", levels), "manifest-levels")
    parent = F.struct("tree", F.lit(level + 1).alias("level"), F.col("block").alias("place")).cast(NODE)
    inside = F.col("member.place").bitwiseAND((1 << SPAN) - 1).cast("int")
    sibling = lambda k: F.get(F.get("levels", k), F.call_function("shiftright", inside, k).bitwiseXOR(F.lit(1)))
    rows = blocks.select("*", F.explode("members").alias("member")).select(
        "tree", "size", "member.*", F.transform("steps", sibling).alias("siblings"), parent.alias("parent")
    )
    above = blocks.select(
        "tree",
        F.ceil(F.col("size") / (1 << SPAN)).alias("size"),
        parent.alias("node"),
        F.col("block").alias("place"),
        F.get(F.element_at("levels", -1), F.lit(0)).alias("digest"),
        F.lit(None).cast(nodes.schema["item"].dataType).alias("item"),
    )
    return rows, above


def _grow(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The rows of every stored level of the trees, and the trees' roots."""
    rows, roots = [], [nodes.where("size = 1")]
    while largest > 1:
        here, nodes = _span(nodes.where("size > 1"), len(rows))
        rows.append(here)
        roots.append(nodes.where("size = 1"))
        largest = -(-largest >> SPAN)
    return rows, reduce(DataFrame.unionByName, roots)


def build_manifest(rows: DataFrame, id_col: str, group_col: str, digest_col: str, keep: list[str] | None = None) -> Manifest:
    """Build and store the tree over ``rows``, with one leaf for each.

    The leaves of a group ascend by id, null first, then by digest: rows that repeat
    an id are leaves of their own. Groups ascend by name in binary order; null is a
    group too, the first. ``keep`` names further columns, of sortable types, to store
    with the leaves. An empty table has no leaves and no root.
    """
    kept = F.struct(*keep) if keep else F.struct(F.lit(True).alias("none"))
    given = rows.select(F.col(group_col).alias("team"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), kept.alias("kept"))
    numbered = with_row_number(written(given, "manifest-rows"), ["team", "id", "digest"])
    teams = numbered.groupBy("team").agg(F.min("row_no").alias("first"), F.count(F.lit(1)).alias("size"))
    teams = written(with_row_number(teams, ["team"], "tree").withColumnRenamed("team", "name"), "manifest-groups")
    count, largest = teams.agg(F.count(F.lit(1)), F.max("size")).first()

    place = F.col("row_no") - F.col("first")
    leaves = numbered.join(teams, F.col("team").eqNullSafe(F.col("name"))).select(
        "tree", "size", F.struct("tree", F.lit(0).alias("level"), place.alias("place")).cast(NODE).alias("node"),
        place.alias("place"), "digest", F.struct("id", "kept").alias("item"),
    )
    levels, roots = _grow(leaves, largest or 0)
    roots = written(roots, "manifest-roots")

    # the groups' roots are the leaves of one more tree, number 0
    last, top = _grow(
        roots.select(
            F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), "node",
            (F.col("tree") - 1).alias("place"), "digest", F.lit(None).cast("int").alias("item"),
        ),
        count,
    )
    root = top.first()
    no_siblings = F.array().cast("array<binary>").alias("siblings")
    end = F.lit(None).cast(NODE).alias("parent")
    columns = ["node", "place", "digest", "siblings"]
    upper = [level.select(*columns, "parent") for level in levels[1:]]
    upper += [level.select(*columns, F.when(F.col("size") > 1 << SPAN, F.col("parent")).alias("parent")) for level in last]
    if not last:  # a single group: its root is the dataset's
        upper.append(roots.select("node", "place", "digest", no_siblings, end))
    alone = roots.where("item IS NOT NULL").select("tree", "item", "place", "digest", no_siblings, F.col("node").alias("parent"))
    bottom = [level.select("tree", "item", "place", "digest", "siblings", "parent") for level in levels[:1]]
    return Manifest(
        reduce(DataFrame.unionByName, bottom, alone).select("tree", "item.*", "place", "digest", "siblings", "parent"),
        written(reduce(DataFrame.unionByName, upper), "manifest-nodes"),
        roots.select("tree", F.col("digest").alias("subroot")),
        bytes(root.digest) if root else None,
    )


def climb(manifest: Manifest, claimed: str | Column = "digest") -> DataFrame:
    """``(id, digest, subroot, kept, siblings, folded)``: every leaf with its group's root, the
    siblings on its way to the dataset's root, lowest first, and the root that its ``claimed``
    digest leads to.

    ``claimed`` is an expression over the leaves. A row is as it was when ``folded``
    equals the manifest's root.
    """
    spark = manifest.nodes.sparkSession
    claimed = F.col(claimed) if isinstance(claimed, str) else claimed
    before = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")  # every row of the dataset climbs
    try:
        return written(
            spark.sql(CLIMB, leaves=manifest.leaves.withColumn("claimed", claimed), nodes=manifest.nodes, groups=manifest.groups),
            "manifest-climb",
        )
    finally:
        if before is None:
            spark.conf.unset(ROW_LIMIT)
        else:
            spark.conf.set(ROW_LIMIT, before)
