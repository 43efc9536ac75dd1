"""Numbering the rows of a whole table without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def numbered(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Adds the row's place from 1 in the given order.

    Rows are cut into ranges, written once, and numbered inside their range; the counts of the
    ranges before it, one row per range, give the offset. Rows equal in ``order`` share a range.
    """
    parts = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = parts.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    placed = parts.join(F.broadcast(sizes.withColumn("_before", before)), "_range")
    row = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return placed.withColumn(name, (F.col("_before") + row).cast("int")).drop("_range", "_n", "_before")
