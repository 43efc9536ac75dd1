"""Row validation of a labelled table, and the table contract check.

A row is valid when none of its columns is null and its target is exactly the positive or the
negative value. Invalid rows are set aside with a reason rather than dropped silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..spec import EMPLOYEES, TableSpec
from .tables import read_employees, table_path


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def valid_condition(spec: TableSpec = EMPLOYEES) -> Column:
    """True for rows with every column filled and a target of exactly one of the two classes."""
    return _all_present(spec.names) & F.col(spec.target).isin(spec.positive, spec.negative)


def valid_rows(df: DataFrame, spec: TableSpec = EMPLOYEES) -> DataFrame:
    """The valid rows, unchanged and in the table's column order. The not-null tests reach the
    Parquet scan as pushed filters."""
    return df.filter(valid_condition(spec)).select(*spec.names)


def with_reason(df: DataFrame, spec: TableSpec = EMPLOYEES, keep: list[str] | None = None) -> DataFrame:
    """The table's columns, those in ``keep`` and ``reason``: null for a valid row, else 'null' if a
    column is null, else 'target'."""
    reason = (
        F.when(_any_null(spec.names), F.lit("null"))
        .when(~F.col(spec.target).isin(spec.positive, spec.negative), F.lit("target"))
        .otherwise(F.lit(None).cast("string"))
    )
    return df.select(*spec.names, *(keep or []), reason.alias("reason"))


def load_validated(
    spark: SparkSession, path: str, spec: TableSpec = EMPLOYEES, out_dir: str | None = None
) -> tuple[DataFrame, DataFrame, str]:
    """Read ``path`` with the declared schema and split it into validated and quarantined tables.

    Both tables are written by one job over one scan: rows carry a ``status`` partition column, so
    ``status=valid`` is the validated table and ``status=quarantine`` the quarantine with its reason.
    Returns (validated rows, quarantined rows, run folder), both read back from what was written.
    """
    from .tables import read_declared

    return set_aside(with_reason(read_declared(spark, path, spec.schema()), spec), spec, out_dir)


def set_aside(rows: DataFrame, spec: TableSpec, out_dir: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Writes rows without a ``reason`` as validated and the others as quarantined."""
    spark = rows.sparkSession
    tagged = rows.withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
    folder = run_folder(spark, "load_validated", out_dir)
    tagged.write.partitionBy("status").parquet(folder)
    back = spark.read.schema(tagged.schema).parquet(folder)
    validated = back.filter(F.col("status") == "valid").select(*spec.names)
    quarantined = back.filter(F.col("status") == "quarantine").drop("status")
    return validated, quarantined, folder


CHECKS = ("required_columns", "shape", "no_nulls", "target_values")


def contract_checks(df: DataFrame, spec: TableSpec = EMPLOYEES, expected_rows: int | None = None) -> DataFrame:
    """One row per contract check, in order: (check_order, check, failing, passed, first_failure).

    All counts come from one aggregation over the table as stored.
    """
    present = [c for c in spec.names if c in df.columns]
    missing = len(spec.names) - len(present)
    col_gap = abs(len(df.columns) - len(spec.names))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs.append(F.count_if(_any_null(present)).alias("null_rows") if present else F.lit(0).alias("null_rows"))
    if spec.target in df.columns:
        tgt = F.col(spec.target)
        aggs += [
            F.count_distinct(F.when(~tgt.isin(spec.positive, spec.negative), tgt)).alias("other_values"),
            F.count_if(tgt == spec.positive).alias("n_pos"),
            F.count_if(tgt == spec.negative).alias("n_neg"),
        ]
    else:
        aggs += [F.lit(0).alias("other_values"), F.lit(0).alias("n_pos"), F.lit(0).alias("n_neg")]
    stats = df.agg(*aggs)
    shape = F.lit(col_gap).cast("bigint")
    if expected_rows is not None:
        shape = shape + F.abs(F.col("n") - F.lit(expected_rows))
    target_failing = (
        F.col("other_values")
        + (F.col("n_pos") == 0).cast("bigint")
        + (F.col("n_neg") == 0).cast("bigint")
    )
    failing = [F.lit(missing).cast("bigint"), shape, F.col("null_rows").cast("bigint"), target_failing.cast("bigint")]
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("check_order"), F.lit(name).alias("check"), f.alias("failing"))
            for i, (name, f) in enumerate(zip(CHECKS, failing))
        ]
    )
    first = F.array_min(F.filter(rows, lambda r: r["failing"] > 0)["check_order"])
    return (
        stats.select(F.inline(rows), first.alias("first"))
        .select(
            F.col("check_order").cast("int").alias("check_order"),
            "check",
            "failing",
            (F.col("failing") == 0).alias("passed"),
            F.coalesce(F.col("check_order") == F.col("first"), F.lit(False)).alias("first_failure"),
        )
    )


def enforce_contract(df: DataFrame, spec: TableSpec = EMPLOYEES, expected_rows: int | None = None) -> None:
    """Raise a ValueError naming the first failing contract check."""
    rows = contract_checks(df, spec, expected_rows).filter("first_failure").collect()
    if rows:
        r = rows[0]
        raise ValueError(f"table contract check '{r['check']}' failed: {r['failing']} failing")


def read_valid_employees(spark: SparkSession, data_dir: str, spec: TableSpec = EMPLOYEES) -> DataFrame:
    """The valid employee rows of ``data_dir`` without writing anything (for read-only reports)."""
    return valid_rows(read_employees(spark, data_dir, spec), spec)


def employees_path(data_dir: str) -> str:
    return table_path(data_dir, "employees")
