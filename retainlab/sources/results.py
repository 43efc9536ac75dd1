"""Writing result tables as CSV and JSON and reading them back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage

# Null marker of the CSV files: an empty field could not tell a null from an empty string.
CSV_NULL = "\\N"
_CSV_OPTIONS = {
    "header": True, "escape": '"', "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV keeping surrounding spaces; nulls as the marker, empty strings as a quoted empty
    field."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV written by ``write_csv``; the header is checked against the schema, never read as data."""
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS).option("emptyValue", "").option("mode", "FAILFAST")
        .option("enforceSchema", False).csv(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines; null fields are kept, so a read-back sees every column."""
    df.write.option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same multiset of rows: one aggregation counts each distinct row on
    either side (nulls group together) and looks for a row whose counts differ."""
    tagged = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    diff = tagged.groupBy(*a.columns).agg(F.sum("_side").alias("_d")).filter(F.col("_d") != 0)
    return diff.isEmpty()


def roundtrip(df: DataFrame, folder: str) -> DataFrame:
    """Writes ``df`` as CSV and as JSON lines under ``folder``, reads both back with ``df``'s schema,
    raises if the two read-backs differ, and returns the CSV read-back.

    ``df`` is computed once for both: sums of doubles may differ in their last digits from one
    computation to the next.
    """
    spark, schema = df.sparkSession, df.schema
    df = cut_lineage(df)
    write_csv(df, f"{folder}/csv")
    write_json(df, f"{folder}/json")
    from_csv = read_csv(spark, f"{folder}/csv", schema)
    from_json = read_json(spark, f"{folder}/json", schema)
    if not same_rows(from_csv, from_json):
        raise ValueError(f"CSV and JSON read-backs under {folder} differ")
    return from_csv
