"""Mixing sources to target weights by capped water-filling.

Every source is given a target number of words. Targets share the corpus's total by weight; a
source whose target would repeat it more than ``max_epochs`` times is clamped there and its excess
is shared out again among the others, until none is above its clamp. The mix then takes every
document of a source as many whole times as its target holds whole epochs, and a seeded sample of
its documents for the remaining fraction of an epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlab.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Seeded positions are cut into this many slices; only one slice per source is ordered row by row.
SLICES = 4096


def words(text: Column) -> Column:
    """Number of words of a text, words being runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Adds ``target`` to one row per source holding ``source``, ``source_size`` and ``weight``.

    Only the water level, one number per round, comes to the driver. Weights must be positive; a
    source without words has the target 0.
    """
    clamp = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        below = F.col("weight") * F.lit(level) < clamp
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(below, 0.0).otherwise(clamp)).alias("held"),
            F.sum(F.when(below, F.col("weight"))).alias("weight"),
            F.count(F.when(~below, 1)).alias("clamped"),
        ).first()
        if not row["weight"] or row["clamped"] == clamped:
            break
        level, clamped = (row["total"] - row["held"]) / row["weight"], row["clamped"]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), clamp))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    max_epochs: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """Adds to every document how much of it the mix takes.

    ``weight`` is a column expression over ``source`` and ``source_rank``, the source's place in
    code point order from 0, null last. ``size_col`` holds the documents' words. The new columns are
    ``source_size``, ``target`` (its source's words in the mix), ``copies`` (0 to ``max_epochs``)
    and ``taken`` (words taken, repeats counted); they replace input columns of these names.

    A source's seeded sample ends with the one document whose size fits the last gap best, so its
    words come within a small document of the target and no text is cut. Null is a source of its
    own; documents without words are taken for whole epochs only. Rows equal in id and size share
    their fate. An empty table gives an empty result.
    """
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    position = F.xxhash64(F.lit(seed), F.col(id_col), size)
    slice_no = F.floor((F.shiftright(position, 32) + 2**31) * SLICES / 2**32)
    sizes = docs.select(
        F.col(source_col).alias("source"), size.alias("size"), position.alias("position"), slice_no.alias("slice")
    )
    slices = cut_lineage(sizes.groupBy("source", "slice").agg(F.sum("size").alias("size")))
    ranked = slices.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    weighted = cut_lineage(ranked.withColumn("weight", weight.cast("double")))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = cut_lineage(
        target_sizes(weighted, max_epochs)
        .withColumn("epochs", F.floor(epochs + 1e-9).cast("int"))
        .withColumn("quota", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
        .select(F.col("source").alias("of"), "source_size", "target", "epochs", "quota")
    )
    own = F.col("source").eqNullSafe(F.col("of"))

    # The sample of a source ends inside one slice of positions; only that slice is ordered by row.
    so_far = Window.partitionBy("source").orderBy("slice")
    last_slices = cut_lineage(
        slices.withColumn("before", F.sum("size").over(so_far) - F.col("size"))
        .join(targets, own)
        .where("before <= quota and before + size > quota")
        .select("of", "quota", "before", F.col("slice").alias("last_slice"))
    )
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("position"))
    ends = cut_lineage(
        sizes.join(last_slices, own & (F.col("slice") == F.col("last_slice")))
        .withColumn("reached", reached)
        .groupBy("of")
        .agg(
            F.min(F.when(F.col("reached") > F.col("quota"), F.col("position"))).alias("end"),
            F.first("quota").alias("quota"),
            F.max(F.when(F.col("reached") <= F.col("quota"), F.col("reached"))).alias("reached"),
            F.first("before").alias("before"),
        )
        .select("of", "end", (F.col("quota") - F.coalesce("reached", "before")).alias("gap"))
    )
    miss = F.abs(F.col("size") - F.col("gap"))
    fillers = (
        sizes.join(ends, own)
        .where((F.col("position") >= F.col("end")) & (miss < F.col("gap")))
        .groupBy("of")
        .agg(F.min(F.struct(miss.alias("miss"), "position")).alias("best"))
        .select("of", F.col("best.position").alias("filler"))
    )
    plan = cut_lineage(
        targets.alias("t")
        .join(ends.alias("e"), F.col("t.of").eqNullSafe(F.col("e.of")), "left")
        .join(fillers.alias("f"), F.col("t.of").eqNullSafe(F.col("f.of")), "left")
        .select(F.struct("t.of", "source_size", "target", "epochs", "end", "filler").alias("mix_plan"))
    )
    sampled = (position < F.col("mix_plan.end")) | (position == F.col("mix_plan.filler"))
    copies = F.col("mix_plan.epochs") + F.when(sampled & (size > 0), 1).otherwise(0)
    return (
        docs.join(plan, F.col(source_col).eqNullSafe(F.col("mix_plan.of")))
        .withColumns(
            {
                "source_size": F.col("mix_plan.source_size"),
                "target": F.col("mix_plan.target"),
                "copies": copies,
                "taken": copies * size,
            }
        )
        .drop("mix_plan")
    )
