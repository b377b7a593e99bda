"""The most similar sets of every set, by shared members, without comparing all pairs.

Two sets meet only through a member they share. The sets are dealt over blocks, and every
two blocks meet in a cell of their own. A member sends a cell the list of its sets in either
block, not their pairs; all pairs of two sets are made and counted in one cell, so that they
never travel. A member of very many sets is spread over the cells too.

Before any pair is made, each set gets a floor that its k-th best similarity can't fall
below. Pairs whose sizes alone keep them under the floors of both sets are left out, and
counted pairs under a set's floor are not ranked for it. The result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.ordering import top_k_per_group
from tally.session import work_root

#: Sets of one member that a cell holds on either side, on average.
BLOCK_SETS = 10_000
#: Pairs that the members of a cell make, on average: few enough to be counted in memory.
CELL_PAIRS = 40_000_000
#: The least number of blocks, for enough cells to work side by side.
LEAST_BLOCKS = 8
#: Floors travel as whole numbers of this size, rounded down.
FLOOR_UNIT = 1_000_000_000
#: Members in at most so many sets are counted first, to learn which pairs can be left out.
FEW_SETS = 30


def _floors(members: DataFrame, k: int) -> DataFrame:
    """``(set, floor)``: a similarity that at least ``k`` others of the set reach, where one is known.

    Two ways lead to one, and the greater counts. If a member is in more than k sets of
    at most m members, every set of n members that holds it shares at least one of
    n + m - 1 with k others. And the members that are in few sets, whose pairs are
    quickly counted, already make some sets so similar.
    """
    small = top_k_per_group(members, ["member"], [F.asc("n"), F.asc("set")], k + 1, "place").where(F.col("place") == k + 1)
    reach = members.join(small.select("member", F.col("n").alias("m")), "member")
    by_size = reach.groupBy("set").agg((1 / (F.min("m") + F.first("n") - 1)).alias("floor"))

    few = members.where(F.col("sets") <= FEW_SETS)
    other = few.select("member", F.col("set").alias("other"), F.col("n").alias("m"))
    met = few.join(other, "member").where(F.col("set") != F.col("other")).groupBy("set", "other", "n", "m")
    least = met.agg(F.count(F.lit(1)).alias("s")).select("set", "other", (F.col("s") / (F.col("n") + F.col("m") - F.col("s"))).alias("floor"))
    by_count = top_k_per_group(least, ["set"], [F.desc("floor"), F.asc("other")], k).where(F.col("rank") == k)
    return by_size.unionByName(by_count.select("set", "floor")).groupBy("set").agg(F.max("floor").alias("floor"))


def shared_members(sets: DataFrame, k: int) -> DataFrame:
    """``(a, b, n_a, n_b, floor_a, floor_b, shared)``, once for every two sets that may be among each other's ``k`` most similar.

    ``sets`` holds distinct ``(set, member)`` rows without nulls.
    """
    work_root(sets.sparkSession)
    sets = sets.checkpoint()
    sizes = sets.groupBy("set").agg(F.count(F.lit(1)).alias("n"))
    spread = sets.groupBy("member").agg(F.count(F.lit(1)).alias("sets"))
    members = sets.join(sizes, "set").join(spread, "member").checkpoint()
    rows = members.join(_floors(members, k), "set", "left").na.fill(0.0, ["floor"])

    # one row: the pairs of all members, and the most sets of one
    most = members.agg(F.sum("sets").alias("pairs"), F.max("sets").alias("sets")).first()
    blocks = max(LEAST_BLOCKS, math.ceil(math.sqrt((most.pairs or 0) / CELL_PAIRS)), math.ceil((most.sets or 0) / BLOCK_SETS))

    # size and floor in one number: pairs are counted by few and short keys
    about = F.shiftleft(F.col("n"), 32) + F.floor(F.col("floor") * FLOOR_UNIT)
    lists = (
        rows.select("member", F.pmod(F.hash("set"), F.lit(blocks)).alias("i"), F.struct("set", about.alias("about")).alias("one"))
        .repartition("member").groupBy("member", "i").agg(F.collect_list("one").alias("left"))
    )
    others = lists.select("member", F.col("i").alias("j"), F.col("left").alias("right"))
    cells = lists.join(others, "member").where("i <= j").select(
        F.expr("int(j * (j + 1) / 2 + i)").alias("cell"), (F.col("i") == F.col("j")).alias("inside"), "left", "right"
    )
    pairs = (
        cells.repartitionById(blocks * (blocks + 1) // 2, "cell")
        .select("cell", "inside", "right", F.inline("left").alias("a", "about_a"))
        .select("cell", "inside", "a", "about_a", F.inline("right").alias("b", "about_b"))
    )
    n_a, n_b = (F.shiftright(c, 32) for c in ("about_a", "about_b"))
    floor_a, floor_b = ((F.col(c).bitwiseAND(F.lit(2**32 - 1))) / FLOOR_UNIT for c in ("about_a", "about_b"))
    # inside a block, two sets meet in both orders; a little slack, so that rounding never leaves out a pair on the floor itself
    once = ~F.col("inside") | (F.col("a") < F.col("b"))
    pairs = pairs.where(once & (F.least(n_a, n_b) / F.greatest(n_a, n_b) >= F.least(floor_a, floor_b) - 1e-9))
    counted = pairs.groupBy("cell", "a", "b", "about_a", "about_b").agg(F.count(F.lit(1)).alias("shared"))
    return counted.select("a", "b", n_a.alias("n_a"), n_b.alias("n_b"), floor_a.alias("floor_a"), floor_b.alias("floor_b"), "shared")


def most_similar(sets: DataFrame, k: int = 10) -> DataFrame:
    """``(set, rank, similar, shared, similarity)``: the ``k`` other sets with the greatest
    share of common members among all members of both, ties to the smaller name.

    A set that shares no member with another has no row.
    """
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    pairs = shared_members(sets, k).withColumn("similarity", F.col("shared") / union)

    def way(of: str, to: str) -> Column:
        return F.struct(F.col(of).alias("set"), F.col(to).alias("similar"), "shared", "similarity", F.col(f"floor_{of}").alias("floor"))

    both = pairs.select(F.inline(F.array(way("a", "b"), way("b", "a")))).where(F.col("similarity") >= F.col("floor") - 1e-9)
    best = top_k_per_group(both.drop("floor"), ["set"], [F.desc("similarity"), F.asc("similar")], k)
    return best.select("set", "rank", "similar", "shared", "similarity")
