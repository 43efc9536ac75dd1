"""A hash tree over the rows of a data set, so that any row can be checked against one root.

Rows are leaves, numbered within their group. Up to ``FANOUT`` consecutive nodes become one: a grouped
aggregation spreads them into a column per slot, and the parent is the hash of those columns. Leaving
out a node's own slot gives the siblings that its proof needs. The tops of the groups are numbered
and hashed in the same way up to the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlab.session import cut_lineage

FANOUT = 8
SLOTS = [f"slot_{i}" for i in range(FANOUT)]
NO_STEPS = "cast(array() as array<struct<before: string, after: string>>)"


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of the columns as text, each as ``-`` if null and else with its byte count before it."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``place``, the row's number within its group from 0, and ``n``, the rows of the group.

    Rows are sorted into ranges over all groups; each row's number is its place in its range plus
    the rows of its group in earlier ranges. No group has to fit in one task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranged = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ranged = cut_lineage(ranged.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = ranged.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first")
    )
    own = Window.partitionBy("_group")
    before = own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    sizes = sizes.withColumn("n", F.sum("_rows").over(own))
    same = F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part"))
    place = (F.col("_at") - F.col("_first") + F.col("_before")).alias("place")
    return ranged.join(sizes, same).select(*rows.columns, place, "n")


def climb(leaves: DataFrame, group: str) -> list[DataFrame]:
    """The leaves, their parents and so on, until each group has one node left.

    ``leaves`` has ``node`` (a hash) and the columns of ``numbered``. Parents have the hashes of
    their children in the slot columns.
    """
    levels, most = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        children, slot = levels[-1].where("n > 1"), F.col("place") % FANOUT
        spread = children.groupBy(group, F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.ceil(F.max("n") / FANOUT).alias("n"),
            *[F.max(F.when(slot == i, F.col("node"))).alias(s) for i, s in enumerate(SLOTS)],
        )
        levels.append(cut_lineage(spread.withColumn("node", F.sha2(F.concat_ws("", *SLOTS), 256))))
        most = -(-most // FANOUT)
    return levels


def descend(levels: list[DataFrame], group: str, tops: DataFrame) -> DataFrame:
    """The leaves with ``path``, the siblings before and after each node on the way up.

    ``tops`` has a row per group: ``level``, where its last node is, ``path`` above that node, and
    columns to hand down to the leaves.
    """
    handed = [c for c in tops.columns if c not in (group, "level", "path")]
    shared = [group, "place", *SLOTS, "path", *handed]
    slot = F.col("place") % FANOUT
    siblings = F.struct(
        F.concat_ws("", *[F.when(slot > i, F.col(f"up_{s}")) for i, s in enumerate(SLOTS)]).alias("before"),
        F.concat_ws("", *[F.when(slot < i, F.col(f"up_{s}")) for i, s in enumerate(SLOTS)]).alias("after"),
    )
    path = F.when(F.col(f"up_{SLOTS[0]}").isNull(), F.col("up_path"))
    path = path.otherwise(F.concat(F.array(siblings), F.col("up_path")))
    parents = None
    for level in reversed(range(len(levels))):
        ends = tops.where(F.col("level") == level).withColumn("place", F.lit(0).cast("long"))
        ends = ends.withColumns({s: F.lit(None).cast("string") for s in SLOTS}).select(*shared)
        up = ends if parents is None else parents.select(*shared).unionByName(ends)
        up = up.withColumnsRenamed({c: f"up_{c}" for c in shared})
        same = F.col(group).eqNullSafe(F.col(f"up_{group}")) & (F.floor(F.col("place") / FANOUT) == F.col("up_place"))
        parents = levels[level].join(up, same).select(
            *levels[level].columns, path.alias("path"), *[F.col(f"up_{c}").alias(c) for c in handed]
        )
    return parents


def last_nodes(levels: list[DataFrame], group: str) -> DataFrame:
    """The node that each group comes down to, and its level."""
    found = [t.where("n = 1").select(group, "node", F.lit(i).alias("level")) for i, t in enumerate(levels)]
    return reduce(DataFrame.unionByName, found)


def hash_tree(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """Adds ``subroot`` (of the row's group), ``root`` (of the data set) and ``path`` to each row.

    ``leaf`` names the column with the row's hash. Within a group, rows go by the ``order`` columns and
    then by hash, so equal rows are separate leaves in either order. Groups go by their value, null
    first. ``path`` holds, from the leaf up, the concatenated hashes ``before`` and ``after`` each
    node among up to eight siblings. A single row is its own subroot and root. An empty table gives
    an empty one.
    """
    order = [*order, *([] if leaf in order else [leaf])]
    data = rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(leaf).alias("node"),
                       *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)])
    leaves = numbered(data, "group", [f"order_{i}" for i in range(len(order))]).select("row", "group", "node", "place", "n")
    levels = climb(leaves, "group")
    groups = last_nodes(levels, "group").withColumn("all", F.lit(0))
    upper = climb(numbered(groups, "all", ["group"]), "all")
    root = last_nodes(upper, "all").withColumnRenamed("node", "root").withColumn("path", F.expr(NO_STEPS))
    tops = descend(upper, "all", root).select("group", "level", F.col("node").alias("subroot"), "root", "path")
    return descend(levels, "group", tops).select("row.*", "subroot", "root", "path")


def proof_hash(path: str = "path") -> Column:
    """One hash over all siblings of a path, level by level."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"]))), 256)


def folded(leaf: Column | str, path: str = "path") -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
