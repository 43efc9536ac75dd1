"""Outcome rates and descriptive statistics by segment.

Every report is one scan with map-side partial aggregation; reports over several columns first
unpivot the row into (column, value) pairs so all columns are grouped in the same pass. Windows run
only on the aggregated tables, whose size is the number of distinct values, not the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .ranking import numbered

from ..spec import (
    OUTCOME_COUNT_COLUMNS,
    OUTCOME_STAT_COLUMNS,
    RATE_GROUP_COLUMNS,
    SURVEY_SCALES,
    VALUE_COUNT_COLUMNS,
)


def is_positive(target: str = "Attrition", positive: str = "Yes") -> Column:
    return F.col(target) == positive


def as_text(c: str) -> Column:
    """Plain decimal text for numbers, the value itself for strings."""
    return F.col(c).cast("string")


def long_form(df: DataFrame, columns: tuple[str, ...] | list[str], keep: list[str] | None = None) -> DataFrame:
    """Rows unpivoted to (column, value) with values as text, one output row per input row and column."""
    keep = keep or []
    wide = df.select(*keep, *[as_text(c).alias(c) for c in columns])
    return wide.unpivot(keep, list(columns), "column", "value")


def rate_columns(count: str, hits: str) -> Column:
    return F.try_divide(F.col(hits).cast("double"), F.col(count).cast("double"))


def value_counts(df: DataFrame, columns: tuple[str, ...] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Rows per exact value of each column; rank 1 is the most frequent, ties by value."""
    counts = long_form(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    return counts.select("column", "value", "count", F.row_number().over(w).alias("rank"))


def attrition_summary(df: DataFrame, target: str = "Attrition", positive: str = "Yes") -> DataFrame:
    """One row: total, leavers, retained, attrition rate and retention rate."""
    agg = df.agg(F.count(F.lit(1)).alias("total_employees"), F.count_if(is_positive(target, positive)).alias("attrition_count"))
    rate = rate_columns("total_employees", "attrition_count")
    return agg.select(
        "total_employees",
        "attrition_count",
        (F.col("total_employees") - F.col("attrition_count")).alias("retained_count"),
        rate.alias("attrition_rate"),
        (F.lit(1.0) - rate).alias("retention_rate"),
    )


def rate_by_group(df: DataFrame, column: str = "Department", target: str = "Attrition", positive: str = "Yes") -> DataFrame:
    """Rows, leavers and attrition rate per exact value of ``column``; rank 1 is the highest rate."""
    if column not in df.columns:
        raise ValueError(f"no column {column!r}")
    g = df.groupBy(as_text(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count"), F.count_if(is_positive(target, positive)).alias("attrition_count")
    )
    g = g.withColumn("attrition_rate", rate_columns("count", "attrition_count"))
    ranked = numbered(g, F.desc("attrition_rate"), F.asc("value"))
    return ranked.select("value", "count", "attrition_count", "attrition_rate", "rank")


def rate_by_all_groups(df: DataFrame, columns: tuple[str, ...] = RATE_GROUP_COLUMNS, target: str = "Attrition",
                       positive: str = "Yes") -> DataFrame:
    """Attrition rate per value of every grouping column, all in one scan."""
    flagged = df.withColumn("_hit", is_positive(target, positive).cast("int"))
    g = long_form(flagged, columns, keep=["_hit"]).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("count"), F.sum("_hit").cast("bigint").alias("attrition_count")
    )
    return g.select("column", "value", "count", "attrition_count", rate_columns("count", "attrition_count").alias("attrition_rate"))


def segment_summary(df: DataFrame, target: str = "Attrition", positive: str = "Yes") -> DataFrame:
    """Totals and rates by department (ranked by leavers) and by job role (ranked by size)."""
    flagged = df.select(F.col("Department"), F.col("Job_Role"), is_positive(target, positive).cast("int").alias("_hit"))
    g = (
        flagged.unpivot(["_hit"], ["Department", "Job_Role"], "segment_type", "value")
        .groupBy("segment_type", "value")
        .agg(F.count(F.lit(1)).alias("total"), F.sum("_hit").cast("bigint").alias("leavers"))
    )
    key = F.when(F.col("segment_type") == "Department", F.col("leavers")).otherwise(F.col("total"))
    w = Window.partitionBy("segment_type").orderBy(key.desc(), F.col("value").asc())
    return g.select(
        "segment_type",
        "value",
        "total",
        "leavers",
        (F.col("total") - F.col("leavers")).alias("retained"),
        rate_columns("total", "leavers").alias("attrition_rate"),
        F.try_divide((F.col("total") - F.col("leavers")).cast("double"), F.col("total").cast("double")).alias("retention_rate"),
        F.row_number().over(w).alias("rank"),
    )


def staff_kpis(df: DataFrame) -> DataFrame:
    """One row of headline indicators. Medians are exact (``median`` keeps a value-to-count map,
    which stays small for these integer columns)."""
    return df.agg(
        F.median("Age").cast("double").alias("median_age"),
        F.median("Years_at_Company").cast("double").alias("median_tenure"),
        F.median("Monthly_Income").cast("double").alias("median_income"),
        F.avg((F.col("Overtime") == "Yes").cast("double")).alias("overtime_share"),
        F.avg("Job_Satisfaction").alias("avg_job_satisfaction"),
        F.avg("Work_Life_Balance").alias("avg_work_life_balance"),
        F.avg("Relationship_with_Manager").alias("avg_relationship_with_manager"),
        F.avg("Job_Involvement").alias("avg_job_involvement"),
    )


def counts_by_outcome(df: DataFrame, columns: tuple[str, ...] = OUTCOME_COUNT_COLUMNS, target: str = "Attrition") -> DataFrame:
    """Rows per (column, value, outcome) that occur together."""
    return (
        long_form(df, columns, keep=[target])
        .groupBy("column", "value", F.col(target).alias("attrition"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def means_by_outcome(df: DataFrame, scales: tuple[str, ...] = SURVEY_SCALES, target: str = "Attrition") -> DataFrame:
    """Mean of each scale for each outcome value: one grouped aggregate, then unpivoted."""
    g = df.groupBy(F.col(target).alias("attrition")).agg(*[F.avg(c).alias(c) for c in scales])
    return g.unpivot(["attrition"], list(scales), "column", "mean")


def _stats_long(df: DataFrame, group: Column, grouping: str, columns: tuple[str, ...]) -> DataFrame:
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.median(c).cast("double").alias(f"{c}__median"),
                 F.stddev_samp(c).alias(f"{c}__std")]
    g = df.groupBy(group.alias("group_value")).agg(*aggs)
    parts = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__median").alias("median"), F.col(f"{c}__std").alias("std"))
            for c in columns
        ]
    )
    return g.select(F.lit(grouping).alias("grouping"), "group_value", F.inline(parts))


def stats_by_group(df: DataFrame, columns: tuple[str, ...] = OUTCOME_STAT_COLUMNS, target: str = "Attrition") -> DataFrame:
    """Mean, median and sample deviation per outcome for each column, and of income per job level,
    rounded to 2 decimals half to even."""
    by_outcome = _stats_long(df, F.col(target), "Attrition", columns)
    by_level = _stats_long(df, as_text("Job_Level"), "Job_Level", ("Monthly_Income",))
    out = by_outcome.unionByName(by_level)
    return out.select(
        "grouping", "group_value", "column",
        F.bround("mean", 2).alias("mean"), F.bround("median", 2).alias("median"), F.bround("std", 2).alias("std"),
    )


def rate_crosstab(df: DataFrame, x: str = "Department", y: str = "Job_Role", target: str = "Attrition",
                  positive: str = "Yes") -> DataFrame:
    """Attrition percentage for each (x, y) pair that occurs, 1 decimal half to even."""
    if x == y:
        raise ValueError("x and y must be different columns")
    g = df.groupBy(as_text(x).alias("x_value"), as_text(y).alias("y_value")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_positive(target, positive)).alias("attrited")
    )
    pct = F.bround(F.lit(100.0) * F.col("attrited") / F.col("total"), 1)
    return g.select("x_value", "y_value", "total", "attrited", pct.alias("attrition_pct"))


def histogram(df: DataFrame, column: str = "Average_Hours_Worked_Per_Week", nbins: int = 20,
              target: str = "Attrition") -> DataFrame:
    """Equal-width bin counts over [min, max] of the column, for 'all' rows and per outcome value.

    One scan: rows are counted per (outcome, exact value) with map-side partial aggregation, and
    that table (at most distinct values x outcomes rows) is written to the checkpoint folder. The
    range, the bins, the 'all' series and the list of series all come from it. Empty bins are
    filled from a generated bin list.
    """
    v = F.col(column).cast("double")
    per_value = cut_lineage(
        df.filter(v.isNotNull()).groupBy(F.col(target).alias("series"), v.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    )
    rng = per_value.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    span = F.col("hi") - F.col("lo")
    bin_of = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.lit(nbins), (F.lit(1) + F.floor((F.col("v") - F.col("lo")) * F.lit(nbins) / span)).cast("int"))
    )
    binned = per_value.crossJoin(F.broadcast(rng)).select("series", bin_of.cast("int").alias("bin"), "n")
    per_outcome = binned.groupBy("series", "bin").agg(F.sum("n").alias("count"))
    overall = binned.groupBy("bin").agg(F.sum("n").alias("count")).select(F.lit("all").alias("series"), "bin", "count")
    counts = overall.unionByName(per_outcome)
    series = per_value.select("series").distinct().unionByName(
        df.sparkSession.range(1).select(F.lit("all").alias("series"))
    )
    grid = series.crossJoin(
        rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(nbins))).alias("bin"))
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(nbins)
    return grid.join(counts, ["series", "bin"], "left").select(
        "series",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


BOX_KEYS = ["grouping", "department", "attrition"]


def _box_groups() -> Column:
    """A row's two groupings: by outcome, and by department and outcome."""
    return F.explode(F.array(
        F.struct(F.lit("Attrition").alias("grouping"), F.lit(None).cast("string").alias("department")),
        F.struct(F.lit("Department,Attrition").alias("grouping"), F.col("Department").alias("department")),
    ))


def _box_counts(df: DataFrame, column: str, target: str) -> DataFrame:
    """Rows per grouping and value, counted in one scan before they go to both groupings."""
    counts = df.groupBy("Department", F.col(target).alias("attrition"), F.col(column).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    both = counts.select(_box_groups().alias("g"), "attrition", "v", "c").select("g.*", "attrition", "v", "c")
    return _value_counts(both, BOX_KEYS)


def _value_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The number ``c`` of each non-null value ``v`` per group. Written to the checkpoint folder, because
    quartiles and what follows from them both read it."""
    return cut_lineage(rows.where("v is not null").groupBy(*keys, "v").agg(F.sum("c").alias("c")))


def _quartiles(counts: DataFrame, keys: list[str], slices: int = 1024) -> DataFrame:
    """``n``, ``q1``, ``median`` and ``q3`` per group of ``_value_counts``, interpolated at (n - 1) q.

    Running totals per value are taken inside slices of each group's range
    of values, so no task holds a whole group."""
    own = [F.coalesce(F.col(k), F.lit("")) for k in keys] + [F.col(k).isNull() for k in keys]
    tagged = counts.withColumn("_g", F.xxhash64(*own))
    spans = tagged.groupBy("_g").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"), F.sum("c").alias("n"))
    place = F.floor(F.coalesce(F.try_divide(F.col("v") - F.col("_lo"), F.col("_hi") - F.col("_lo")), F.lit(0.0)) * slices)
    sliced = cut_lineage(tagged.join(spans, "_g").withColumn("_s", place))
    before = sliced.groupBy("_g", "_s").agg(F.sum("c").alias("_c"))
    before = before.withColumn("_before", F.sum("_c").over(Window.partitionBy("_g").orderBy("_s")) - F.col("_c"))
    upto = F.col("_before") + F.sum("c").over(Window.partitionBy("_g", "_s").orderBy("v"))
    ranked = sliced.join(before.drop("_c"), ["_g", "_s"]).withColumn("_upto", upto)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("c") <= rank), F.col("v")))

    picks, names = [], {"q1": 0.25, "median": 0.5, "q3": 0.75}
    for name, q in names.items():
        position = (F.col("n") - 1) * F.lit(q)
        picks += [at(F.floor(position)).alias(f"_{name}0"), at(F.ceil(position)).alias(f"_{name}1")]
    found = ranked.groupBy(*keys, "n").agg(*picks)
    shares = {name: (F.col("n") - 1) * F.lit(q) - F.floor((F.col("n") - 1) * F.lit(q)) for name, q in names.items()}
    return found.select(
        *keys, "n", *[(F.col(f"_{k}0") + (F.col(f"_{k}1") - F.col(f"_{k}0")) * share).alias(k) for k, share in shares.items()]
    )


def _with_fences(quartiles: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns(
        {"lower_fence": F.col("q1") - F.lit(1.5) * iqr, "upper_fence": F.col("q3") + F.lit(1.5) * iqr}
    )


def _box_from_quartiles(rows: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Fences, whiskers and outliers per group; ``rows`` are values with their number ``c``."""
    keys = BOX_KEYS
    stats = ["n", "q1", "median", "q3", "lower_fence", "upper_fence"]
    fenced = _with_fences(quartiles).select(*[F.col(k).alias(f"_{k}") for k in keys], *stats)
    # The fence table has one row per group. eqNullSafe keeps the null department of the
    # outcome-only grouping; AQE broadcasts the fence side when its measured size is small.
    cond = [rows[k].eqNullSafe(fenced[f"_{k}"]) for k in keys]
    joined = rows.join(fenced, cond, "inner")
    inside = (F.col("v") >= F.col("lower_fence")) & (F.col("v") <= F.col("upper_fence"))
    return joined.groupBy(*keys, *stats).agg(
        F.min(F.when(F.col("v") >= F.col("lower_fence"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("upper_fence"), F.col("v"))).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("c"))), F.lit(0)).alias("outliers"),
    )


def box_stats(df: DataFrame, column: str = "Monthly_Income", target: str = "Attrition") -> DataFrame:
    """Exact quartiles (linear interpolation), 1.5 IQR fences, whiskers and outlier counts, per
    outcome and per department and outcome."""
    counts = _box_counts(df, column, target)
    return _box_from_quartiles(counts, _quartiles(counts, BOX_KEYS))


def approx_box_stats(df: DataFrame, column: str = "Monthly_Income", target: str = "Attrition", sketch_size: int = 16_384) -> DataFrame:
    """As box_stats with approximate quartiles: within 0.001 in level, and exact for groups of up to
    ``sketch_size`` rows.

    One quantile sketch per department and outcome is built where the rows are and merged, so large
    groups are not shuffled. Small groups need interpolation between neighbouring values, which a
    sketch can't give; their few rows are aggregated as they are.
    """
    rows = df.select("Department", F.col(target).alias("attrition"), F.col(column).cast("double").alias("v")).where("v is not null")
    size, levels = F.lit(sketch_size), [0.25, 0.5, 0.75]
    sketches = rows.groupBy("Department", "attrition").agg(F.kll_sketch_agg_double("v", size).alias("s"), F.count(F.lit(1)).alias("n"))
    merged = cut_lineage(sketches.select(_box_groups().alias("g"), "attrition", "s", "n").groupBy("g.grouping", "g.department", "attrition").agg(
        F.kll_merge_agg_double("s", size).alias("s"), F.sum("n").alias("n")))
    both = rows.select(_box_groups().alias("g"), "attrition", "v").select("g.*", "attrition", "v", F.lit(1).alias("c"))
    small = merged.where(F.col("n") <= size).select(*[F.col(k).alias(f"_{k}") for k in BOX_KEYS], "n")
    exact = both.join(small, [both[k].eqNullSafe(small[f"_{k}"]) for k in BOX_KEYS]).groupBy(*BOX_KEYS, "n").agg(
        F.percentile("v", levels).alias("q"))
    sketched = merged.where(F.col("n") > size).select(*BOX_KEYS, "n", F.kll_sketch_get_quantile_double("s", F.lit(levels)).alias("q"))
    found = exact.unionByName(sketched).select(*BOX_KEYS, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    return _box_from_quartiles(both, cut_lineage(found))


def box_outliers(df: DataFrame, column: str = "Monthly_Income", target: str = "Attrition") -> DataFrame:
    """Rows beyond their outcome group's fences, with side 'low' or 'high'."""
    rows = cut_lineage(df.select("Employee_ID", F.col(target).alias("attrition"), F.col(column).cast("double").alias("value")))
    q = _quartiles(_value_counts(rows.select("attrition", F.col("value").alias("v"), F.lit(1).alias("c")), ["attrition"]), ["attrition"])
    fenced = _with_fences(q).select("attrition", "lower_fence", "upper_fence")
    side = F.when(F.col("value") < F.col("lower_fence"), F.lit("low")).when(F.col("value") > F.col("upper_fence"), F.lit("high"))
    return rows.join(fenced, "attrition").select("Employee_ID", "attrition", "value", side.alias("side")).filter(
        F.col("side").isNotNull()
    )
