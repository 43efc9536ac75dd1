"""Connected components and groups of rows that are processed in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.session import cut_lineage


def stars(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ties every node of one task's edges to the smallest node it reaches by them."""
    rows = list(frames)
    if any(map(len, rows)):
        ends = pd.concat(rows)[["a", "b"]].to_numpy()
        nodes, place = np.unique(ends, return_inverse=True)
        forest = Forest(len(nodes))
        forest.tie(*place.reshape(-1, 2).T)
        tied = np.flatnonzero(forest.root != np.arange(len(nodes)))
        yield pd.DataFrame({"a": nodes[tied], "b": nodes[forest.root[tied]]})


def settled(edges: DataFrame) -> bool:
    """Whether every node is tied to one smaller node, which is tied to no other."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def components(edges: DataFrame, share: int = 20_000) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every node of (``a``, ``b``) rows.

    Each task first settles a share of the edges by itself. Then two steps alternate until nothing
    is left to tie: each node ties its larger neighbours, then its smaller ones, to the smallest
    node it knows. A node with very many edges is no hot task: its minimum is summed before it is
    dealt, and the join with it can be split.
    """

    def tie(pairs: DataFrame, smaller: bool) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        if smaller:
            least = cut_lineage(least)
        joined = pairs.join(least, "u")
        if smaller:
            own = joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
            tied = own.union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        else:
            tied = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        return cut_lineage(tied.where("a <> b").distinct())

    edges = cut_lineage(edges.select("a", "b").where("a <> b"))
    tasks = max(1, -(-edges.count() // share))
    edges = cut_lineage(edges.repartition(tasks).mapInPandas(stars, "a long, b long").distinct())
    while not settled(edges):
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = tie(both, smaller=False)
        edges = tie(large.select(F.col("a").alias("u"), F.col("b").alias("v")), smaller=True)
    tied = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tied.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def in_blocks(rows: DataFrame, key: str, row_id: str, most: int = 4096, carried: DataFrame | None = None) -> DataFrame:
    """Deals the rows of each key into groups of at most about ``2 * most`` rows that cover all pairs.

    A key with more rows is cut into blocks; every two blocks meet in one group. Adds ``block`` (the
    row's own) and ``group``, by which the result is partitioned and sorted. Keys with one row go.
    Columns of ``carried``, a row per ``row_id``, join the rows only once these are dealt.
    """
    sizes = cut_lineage(rows.groupBy(key).count().where("count > 1"))
    blocks = F.ceil(F.col("count") / most).cast("int")
    block = F.pmod(F.xxhash64(F.lit(1), row_id), blocks).cast("int")
    met = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = rows.join(sizes, key).withColumn("block", block).withColumn("other", met).drop("count")
    group = F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    dealt = dealt.withColumn("group", group).drop("other")
    if carried is not None:
        dealt = dealt.join(carried, row_id)
    return dealt.repartition("group").sortWithinPartitions("group")


def whole_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroups sorted batches so that no ``group`` is spread over two of them."""
    held: list[pd.DataFrame] = []
    for f in frames:
        if not len(f):
            continue
        last = int(np.searchsorted(f.group.to_numpy(), f.group.iloc[-1]))
        if last or (held and held[-1].group.iloc[-1] != f.group.iloc[0]):
            held.append(f.iloc[:last])
            yield pd.concat(held, ignore_index=True)
            held = []
        held.append(f.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def pairs_within(group: np.ndarray, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) of rows that share a group, once over all groups, in vectors.

    Rows of different blocks meet in the one group of their blocks; rows of the same block would
    meet in several, and count only where the group holds no other block.
    """
    start = np.r_[True, group[1:] != group[:-1]]
    of = np.cumsum(start) - 1
    mixed = np.maximum.reduceat(block, np.flatnonzero(start)) != np.minimum.reduceat(block, np.flatnonzero(start))
    at, step = np.arange(len(group)), 1
    while True:
        at = at[at < len(group) - step]
        at = at[group[at] == group[at + step]]
        if not len(at):
            return
        once = ~mixed[of[at]] | (block[at] != block[at + step])
        yield at[once], at[once] + step
        step += 1


class Forest:
    """Which of n rows hang together, from pairs that arrive in vectors."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def tie(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
