"""The feature encoder: fitted on training rows, applied to any rows.

A fitted encoder is a list of terms in the same layout as a saved scorecard's (position, feature,
source, kind, levels, center, scale), so encoding reuses the scorecard's column expressions.
Fitting takes three small aggregations: distinct category values, and mean and population
deviation of the scaled columns. Only those statistics reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import BINARY_LEVELS, CLAMPED, LEAKAGE_SUSPECTS, ONE_HOT_COLUMNS, ORDINAL_COLUMNS, SCALED_COLUMNS
from .features import add_clamp, build_features
from .scorecard import Term, encode

VARIANTS = ("clamp", "base", "reduced")


def one_hot_levels(df: DataFrame, columns: tuple[str, ...] = ONE_HOT_COLUMNS) -> DataFrame:
    """Per column, its distinct exact values sorted by code point with the first dropped:
    (source, level, feature, level_rank)."""
    vals = df.select(*columns).unpivot([], list(columns), "source", "level").filter(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("source").orderBy("level")
    ranked = vals.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") > 1)
    return ranked.select(
        "source", "level", F.concat(F.col("source"), F.lit("_"), F.col("level")).alias("feature"),
        (F.col("_r") - 1).cast("int").alias("level_rank"),
    )


def binary_codes(df: DataFrame, levels: dict = BINARY_LEVELS) -> DataFrame:
    """Per column and exact value found: its position in the fixed list, or -1; with row counts."""
    cols = list(levels)
    long = df.select(*cols).unpivot([], cols, "source", "value")
    counts = long.groupBy("source", "value").agg(F.count(F.lit(1)).alias("rows"))
    code = F.lit(-1)
    for c, lv in levels.items():
        for i, v in enumerate(lv):
            code = F.when((F.col("source") == c) & (F.col("value") == v), F.lit(i)).otherwise(code)
    return counts.select("source", "value", code.cast("int").alias("code"), "rows")


def scale_stats(featured: DataFrame, columns: tuple[str, ...] = SCALED_COLUMNS) -> DataFrame:
    """count, mean and population deviation (1.0 when 0) of each column, nulls skipped, in one
    aggregation: (position, feature, count, mean, scale) with 1-based positions in list order."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    stats = featured.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), F.col(f"n{i}").alias("count"),
                 F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"s{i}").isNull() | (F.col(f"s{i}") == 0), F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"))
        for i, c in enumerate(columns)
    ])
    return stats.select(F.inline(rows))


def featured(df: DataFrame) -> DataFrame:
    """Rows with the engineered features and the clamped role tenure the encoder may read."""
    return add_clamp(build_features(df))


def variant_columns(variant: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """(ordinal columns, scaled columns) of an encoder variant."""
    if variant not in VARIANTS:
        raise ValueError(f"unknown variant {variant!r}; expected one of {VARIANTS}")
    ordinal, scaled = ORDINAL_COLUMNS, SCALED_COLUMNS
    if variant in ("base", "reduced"):
        scaled = tuple(c for c in scaled if c != CLAMPED)
    if variant == "reduced":
        ordinal = tuple(c for c in ordinal if c not in LEAKAGE_SUSPECTS)
        scaled = tuple(c for c in scaled if c not in LEAKAGE_SUSPECTS)
    return ordinal, scaled


def fit_encoder(rows: DataFrame, variant: str = "clamp") -> list[Term]:
    """Fits the encoder on ``rows`` (valid training rows) and returns its terms in block order:
    one-hot, binary, unscaled ordinals, scaled."""
    ordinal, scaled = variant_columns(variant)
    data = featured(rows)
    levels = one_hot_levels(data).collect()
    by_source = {c: sorted((r for r in levels if r["source"] == c), key=lambda r: r["level_rank"]) for c in ONE_HOT_COLUMNS}
    stats = {r["feature"]: r for r in scale_stats(data, scaled).collect()}
    terms: list[Term] = []

    def add(feature, source, kind, lv=None, center=None, scale=None):
        terms.append(Term(len(terms), feature, source, kind, lv, center, scale, 0.0))

    for c in ONE_HOT_COLUMNS:
        for r in by_source[c]:
            add(r["feature"], c, "onehot", (r["level"],))
    for c, lv in BINARY_LEVELS.items():
        add(c, c, "binary", tuple(lv))
    for c in ordinal:
        add(c, c, "ordinal")
    for c in scaled:
        s = stats[c]
        add(c, c, "scaled", None, s["mean"], s["scale"])
    return terms


FEATURE_INDEX_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("levels", T.ArrayType(T.StringType())), T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])


def feature_index(spark: SparkSession, terms: list[Term]) -> DataFrame:
    """The fitted encoder as a table, one row per output feature."""
    rows = [(t.position, t.feature, t.source, t.kind, list(t.levels) if t.levels else None, t.center, t.scale) for t in terms]
    return spark.createDataFrame(rows, FEATURE_INDEX_SCHEMA)


def encode_wide(rows: DataFrame, terms: list[Term], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``features``: the encoded values as an array in term order."""
    return featured(rows).select(*keep, F.array(*[encode(t) for t in terms]).alias("features"))


def encode_long(rows: DataFrame, terms: list[Term], id_column: str = "Employee_ID") -> DataFrame:
    """One row per input row and feature: (id, position, feature, value). A projection and an
    inline; no shuffle."""
    items = F.array(*[
        F.struct(F.lit(t.position).alias("position"), F.lit(t.feature).alias("feature"), encode(t).alias("value"))
        for t in terms
    ])
    return featured(rows).select(id_column, F.inline(items))
