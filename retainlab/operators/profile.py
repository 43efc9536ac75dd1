"""Profiling a table as stored: column profile, duplicates, rule violations, correlations,
numeric description."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import EMPLOYEES, TableSpec


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: type, exact distinct non-null values, missing count and share,
    and whether it is a unique key.

    Exact distinct counts take one scan: rows are unpivoted to (position, value) and grouped, with
    map-side partial aggregation removing repeats before the shuffle.
    """
    cols = df.columns
    types = dict(df.dtypes)
    wide = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    pairs = wide.unpivot([], cols, "column", "value")
    per_value = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column").agg(
        F.count("value").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing_count"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    meta = df.sparkSession.createDataFrame(
        [(i + 1, c, types[c]) for i, c in enumerate(cols)], "position int, column string, data_type string"
    )
    return meta.join(per_column, "column").select(
        "position", "column", "data_type", "distinct_count", "missing_count",
        (F.lit(100.0) * F.col("missing_count") / F.col("rows")).alias("missing_pct"),
        (F.col("distinct_count") == F.col("rows")).alias("is_unique"),
    )


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As column_profile, with HyperLogLog++ distinct estimates: one aggregation, no shuffle of
    values, memory per column fixed by ``rsd``."""
    cols = df.columns
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [F.approx_count_distinct(c, rsd).alias(f"d{i}"), F.count_if(F.col(c).isNull()).alias(f"m{i}")]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"), F.lit(types[c]).alias("data_type"),
                     F.col(f"d{i}").alias("approx_distinct"), F.col(f"m{i}").alias("missing_count"))
            for i, c in enumerate(cols)
        ]
    )
    return stats.select("__rows", F.inline(rows)).select(
        "position", "column", "data_type", "approx_distinct", "missing_count",
        (F.lit(100.0) * F.col("missing_count") / F.col("__rows")).alias("missing_pct"),
    )


def duplicate_rows(df: DataFrame, id_column: str = "Employee_ID") -> DataFrame:
    """One row: rows, distinct rows, duplicates, distinct ids, repeated ids and ids seen with two or
    more different rows. Two aggregations: distinct rows (copies collapse map-side), then per id."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct.groupBy(id_column).agg(F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("rows"))
    return per_id.agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("variants").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("variants") >= 2).alias("conflicting_ids"),
    ).select(
        "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("repeated_ids"), "conflicting_ids",
    )


def rule_violations(df: DataFrame, spec: TableSpec = EMPLOYEES, examples: int = 5) -> DataFrame:
    """Count, share and smallest example ids of rows breaking the tenure rule or a range rule.

    Counts are one conditional aggregation. Examples: breaking (rule, id) pairs are deduplicated,
    then ``row_number() <= examples`` per rule, which Spark plans with a per-partition group limit
    before the shuffle, so a rule broken by most rows still moves only a few ids per partition.
    """
    rules = [("role_tenure_anomaly", F.col("Years_in_Current_Role") > F.col("Years_at_Company"))]
    for c in spec.numeric_inputs:
        lo, hi = spec.domains[c]
        rules.append((f"{c}_range", (F.col(c) < lo) | (F.col(c) > hi)))
    order = {name: i for i, (name, _) in enumerate(rules)}
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(cond).alias(name) for name, cond in rules])
    counts_long = counts.select(
        "__rows",
        F.inline(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name, _ in rules])),
    )
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    pairs = (
        df.select(spec.id_column, F.explode(F.array_compact(broken)).alias("rule"))
        .distinct()
    )
    w = Window.partitionBy("rule").orderBy(spec.id_column)
    firsts = pairs.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= examples)
    ex = firsts.groupBy("rule").agg(F.sort_array(F.collect_list(spec.id_column)).alias("example_ids"))
    order_df = df.sparkSession.createDataFrame(list(order.items()), "rule string, _o int")
    return (
        counts_long.join(ex, "rule", "left").join(order_df, "rule")
        .select(
            "rule", "violations",
            (F.col("violations") / F.col("__rows")).alias("share"),
            F.coalesce(F.col("example_ids"), F.array().cast("array<bigint>")).alias("example_ids"),
            "_o",
        )
        .orderBy("_o").drop("_o")
    )


def target_correlation(df: DataFrame, columns: list[str] | None = None, target: str = "Attrition",
                       positive: str = "Yes") -> DataFrame:
    """Pearson r of each numeric column with the 0/1 outcome, from one aggregation of sample
    covariances and deviations; r is null for a constant column."""
    columns = columns or EMPLOYEES.numeric_inputs
    y = (F.col(target) == positive).cast("double")
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs.append(F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"r{i}"))
    stats = df.agg(*aggs)
    long = stats.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"r{i}").alias("r")) for i, c in enumerate(columns)]))
    ).withColumn("abs_r", F.abs("r"))
    w = Window.orderBy(F.col("abs_r").desc_nulls_last(), F.col("column").asc())
    return long.select(F.row_number().over(w).alias("rank"), "column", "r", "abs_r")


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, linear-interpolation quartiles and max per column, in one
    aggregation; nulls are skipped."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"q{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"),
                F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return stats.select(F.inline(rows))
