"""Feature steps over employee rows: engineered columns, target encoding, anomaly treatments.

All of them are projections or filters, so they fuse into the scan's whole-stage codegen and never
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.features import clamp_column, engineered_columns
from ..functions.labels import outcome_label
from ..spec import CLAMPED, LEAKAGE_SUSPECTS

TREATMENTS = ("flag_only", "clamp_and_flag", "exclude")


def build_features(df: DataFrame) -> DataFrame:
    """Appends the five engineered columns; recomputes them in place if already present, so the
    step is idempotent."""
    return df.withColumns(engineered_columns())


def add_clamp(df: DataFrame) -> DataFrame:
    """Adds Years_in_Current_Role_Clamped, the lesser of role and company tenure."""
    return df.withColumns(clamp_column())


def target_values(df: DataFrame, target: str = "Attrition", positive: str = "Yes", negative: str = "No") -> DataFrame:
    """One row per distinct target value (null included): its 0/1 label, row count and validity."""
    label = outcome_label(F.col("attrition"), positive, negative)
    return (
        df.groupBy(F.col(target).alias("attrition"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("attrition", label.alias("label"), "rows", label.isNotNull().alias("valid"))
    )


def encode_target(df: DataFrame, target: str = "Attrition", positive: str = "Yes", negative: str = "No",
                  enforce: bool = False) -> DataFrame:
    """Adds ``label`` (1/0). With ``enforce`` it first raises if any non-null value other than the
    two classes occurs; a table holding a single class is allowed."""
    if enforce:
        bad = (
            df.filter(F.col(target).isNotNull() & ~F.col(target).isin(positive, negative))
            .select(target).distinct().limit(10).collect()
        )
        if bad:
            raise ValueError(f"unmappable target values: {[r[0] for r in bad]}")
    return df.withColumn("label", outcome_label(F.col(target), positive, negative))


def drop_columns(df: DataFrame, columns: tuple[str, ...] | list[str] = LEAKAGE_SUSPECTS) -> DataFrame:
    """Removes the named columns; names that are not present are ignored."""
    return df.drop(*columns)


def clamp_and_flag(df: DataFrame) -> DataFrame:
    """Keeps role tenure and its anomaly flag and adds the clamped role tenure."""
    if "Role_Tenure_Anomaly" not in df.columns:
        df = df.withColumns({"Role_Tenure_Anomaly": engineered_columns()["Role_Tenure_Anomaly"]})
    return add_clamp(df)


def exclude_anomalies(df: DataFrame) -> DataFrame:
    """Keeps rows whose role tenure does not exceed company tenure. For training rows only."""
    return df.filter(F.col("Years_in_Current_Role") <= F.col("Years_at_Company"))


def apply_treatment(df: DataFrame, treatment: str) -> DataFrame:
    """Applies an anomaly treatment by name to featured rows; requires the anomaly flag."""
    if treatment not in TREATMENTS:
        raise ValueError(f"unknown treatment {treatment!r}; expected one of {TREATMENTS}")
    if "Role_Tenure_Anomaly" not in df.columns:
        raise ValueError("treatment needs the Role_Tenure_Anomaly column; run build_features first")
    if treatment == "flag_only":
        return df
    if treatment == "clamp_and_flag":
        return add_clamp(df)
    return df.filter(F.col("Role_Tenure_Anomaly") == 0)


def treated_union(df: DataFrame, treatments: tuple[str, ...] = TREATMENTS) -> DataFrame:
    """Every treatment's rows, labelled, as one table with the clamped column null where unused."""
    parts = []
    for t in treatments:
        out = apply_treatment(df, t)
        if CLAMPED not in out.columns:
            out = out.withColumn(CLAMPED, F.lit(None).cast("bigint"))
        parts.append(out.withColumn("treatment", F.lit(t)))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
