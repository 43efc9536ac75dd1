"""Choosing the current version of each record from a table that holds several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_versions(rows: DataFrame, key: str, newest_by: str) -> tuple[DataFrame, DataFrame]:
    """(current rows, older versions) of a table without nulls.

    The current row of a key has the largest ``newest_by``; ties go to the greatest row, comparing the
    other columns in table order. It gains ``copies``, the key's rows, and ``versions``, its different
    rows. Older versions are returned once each. Both steps are aggregations that combine before
    the shuffle, so a key that many rows share is no burden.
    """
    order = [newest_by, *[c for c in rows.columns if c != newest_by]]
    distinct = rows.groupBy(*order).agg(F.count(F.lit(1)).alias("copies"))
    row = F.struct(*order)
    latest = distinct.groupBy(F.col(key).alias("_key")).agg(
        F.max(row).alias("row"), F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    current = latest.select(*[F.col(f"row.{c}").alias(c) for c in rows.columns], "copies", "versions")
    several = latest.where("versions > 1").select("_key", F.col("row").alias("_latest"))
    older = distinct.join(several, distinct[key] == several["_key"]).where(row != F.col("_latest"))
    return current, older.select(*rows.columns)
