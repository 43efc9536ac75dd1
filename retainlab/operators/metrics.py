"""Binary classification metrics over a table of (group..., label, score) rows.

Every metric is computed for all groups (model configuration, split, fold) in one job. Curves are
built from per-(group, score) counts; the descending running totals they need are computed in
score buckets: bucket totals (a table of groups x buckets, independent of the row count) give each
bucket's offset, and the window then runs inside each (group, bucket), so no group's curve is
funnelled through a single task however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

DEFAULT_THRESHOLDS = tuple(round(0.10 + 0.05 * i, 2) for i in range(17))
GROUPS = ["config_id", "split", "fold"]


def labelled_scores(score_log: DataFrame, pooled: bool = False, groups: list[str] | None = None) -> DataFrame:
    """Rows with a known label and score, each logged line once (redelivered lines are copies).

    With ``pooled`` the folds of a split form one group, with fold null.
    """
    groups = groups if groups is not None else GROUPS
    rows = score_log.filter(F.col("label").isNotNull() & F.col("score").isNotNull()).dropDuplicates(["score_id"])
    cols = [F.lit(None).cast("int").alias("fold") if (pooled and g == "fold") else F.col(g) for g in groups]
    return rows.select(*cols, F.col("label").cast("int").alias("label"), F.col("score").cast("double").alias("score"))


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))


def _prf(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    p = _safe_ratio(tp, tp + fp)
    r = _safe_ratio(tp, tp + fn)
    return p, r, _f1(p, r)


def confusion(scores: DataFrame, groups: list[str], threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp and precision, recall, F1 per group; positive means score >= threshold."""
    pred = F.col("score") >= F.lit(float(threshold))
    pos = F.col("label") == 1
    g = scores.groupBy(*groups).agg(
        F.count_if(~pos & ~pred).alias("tn"), F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(pos & pred).alias("tp"),
    )
    p, r, f = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return g.select(*groups, "tn", "fp", "fn", "tp", p.alias("precision"), r.alias("recall"), f.alias("f1"))


def classification_report(scores: DataFrame, groups: list[str], threshold: float = 0.5) -> DataFrame:
    """Per group: rows 'No', 'Yes', 'accuracy', 'macro avg', 'weighted avg'."""
    c = confusion(scores, groups, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1, f1 = _prf(tp, fp, fn)
    p0, r0, f0 = _prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    acc = _safe_ratio(tp + tn, n)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("No", p0, r0, f0, s0),
        row("Yes", p1, r1, f1, s1),
        row("accuracy", none, none, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _safe_ratio(p0 * s0 + p1 * s1, n), _safe_ratio(r0 * s0 + r1 * s1, n),
            _safe_ratio(f0 * s0 + f1 * s1, n), n),
    )
    return c.select(*groups, F.inline(rows))


def score_counts(scores: DataFrame, groups: list[str]) -> DataFrame:
    """Positives and negatives at each distinct score of each group."""
    return scores.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )


def checkpointed_counts(scores: DataFrame, groups: list[str]) -> DataFrame:
    """``score_counts`` materialised in the shared checkpoint folder."""
    return cut_lineage(score_counts(scores, groups))


def confusion_from_counts(counts: DataFrame, groups: list[str], threshold: float = 0.5) -> DataFrame:
    """``confusion`` computed from per-(group, score) counts instead of the rows."""
    pred = F.col("score") >= F.lit(float(threshold))
    g = counts.groupBy(*groups).agg(
        F.sum(F.when(~pred, F.col("neg")).otherwise(0)).alias("tn"), F.sum(F.when(pred, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred, F.col("pos")).otherwise(0)).alias("fn"), F.sum(F.when(pred, F.col("pos")).otherwise(0)).alias("tp"),
    )
    g = g.select(*groups, *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")])
    p, r, f = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return g.select(*groups, "tn", "fp", "fn", "tp", p.alias("precision"), r.alias("recall"), f.alias("f1"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def curve(scores: DataFrame, groups: list[str], buckets: int = 1024, counts: DataFrame | None = None) -> DataFrame:
    """Per group and distinct score s (descending): pos, neg at s, running tp and fp (rows with
    score >= s) and the group's totals P and N.

    The per-(group, score) counts are written once to the checkpoint folder: the scores are read
    and shuffled once, and both the bucket offsets and the running totals read the (much smaller)
    count table. Scores are probabilities in [0, 1]; values outside are clamped into the end
    buckets, which keeps the bucket order consistent with the score order.
    """
    counts = counts if counts is not None else checkpointed_counts(scores, groups)
    counts = counts.withColumn(
        "_b", F.least(F.lit(buckets - 1), F.greatest(F.lit(0), F.floor(F.col("score") * buckets).cast("int")))
    )
    per_bucket = counts.groupBy(*groups, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*groups).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = per_bucket.select(
        *groups, "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"),
    )
    joined = _null_safe_join(counts, offsets, [*groups, "_b"])
    inside = Window.partitionBy(*groups, "_b").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *groups, "score", "pos", "neg",
        (F.col("_op") + F.sum("pos").over(inside)).cast("bigint").alias("tp"),
        (F.col("_on") + F.sum("neg").over(inside)).cast("bigint").alias("fp"),
        F.col("P").cast("bigint").alias("P"), F.col("N").cast("bigint").alias("N"),
    )


def pr_curve(scores: DataFrame, groups: list[str]) -> DataFrame:
    """Precision and recall with every distinct score as threshold; recall is 1 when P is 0."""
    c = curve(scores, groups)
    return c.select(
        *groups, F.col("score").alias("threshold"), "tp", "fp",
        _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.when(F.col("P") == 0, F.lit(1.0)).otherwise(F.col("tp") / F.col("P")).alias("recall"),
    )


def _auc_ap_from_curve(c: DataFrame, groups: list[str]) -> DataFrame:
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    return c.groupBy(*groups).agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc_num"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") * prec)).alias("_ap_num"),
    ).select(
        *groups, "positives", "negatives",
        F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("_auc_num") / (F.col("positives").cast("double") * F.col("negatives"))).alias("roc_auc"),
        F.when(F.col("positives") == 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.col("_ap_num"), F.lit(0.0)) / F.col("positives")).alias("average_precision"),
    )


def roc_auc(scores: DataFrame, groups: list[str]) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting one half."""
    return _auc_ap_from_curve(curve(scores, groups), groups).select(*groups, "positives", "negatives", "roc_auc")


def average_precision(scores: DataFrame, groups: list[str]) -> DataFrame:
    """Step sum over distinct scores of (positives at s / P) x precision at s."""
    return _auc_ap_from_curve(curve(scores, groups), groups).select(*groups, "positives", "average_precision")


def threshold_table(scores: DataFrame, groups: list[str], thresholds: tuple[float, ...] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Confusion metrics and flagged share at each threshold: one conditional aggregation for all
    thresholds, then unpivoted."""
    pos = F.col("label") == 1
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(pos).alias("_P")]
    for i, t in enumerate(thresholds):
        pred = F.col("score") >= F.lit(float(t))
        aggs += [F.count_if(pos & pred).alias(f"tp{i}"), F.count_if(~pos & pred).alias(f"fp{i}")]
    g = scores.groupBy(*groups).agg(*aggs)
    per_t = F.array(
        *[
            F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"))
            for i, t in enumerate(thresholds)
        ]
    )
    long = g.select(*groups, "_n", "_P", F.inline(per_t)).withColumns(
        {"fn": F.col("_P") - F.col("tp"), "tn": F.col("_n") - F.col("_P") - F.col("fp")}
    )
    p, r, f = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return long.select(
        *groups, "threshold", p.alias("precision"), r.alias("recall"), f.alias("f1"),
        _safe_ratio(F.col("tp") + F.col("fp"), F.col("_n")).alias("predicted_positive_rate"),
        "tp", "fp", "fn", "tn",
    )


def optimal_threshold(scores: DataFrame, groups: list[str], optimise_for: str = "f1",
                      min_recall: float | None = None, min_precision: float | None = None) -> DataFrame:
    """The observed score maximising F1, precision or recall, preferring thresholds that meet the
    floors (all of them if none does); ties go to the lowest threshold. One aggregation over the
    curve picks the winner per group with ``max_by``."""
    if optimise_for not in ("f1", "precision", "recall"):
        raise ValueError("optimise_for must be 'f1', 'precision' or 'recall'")
    c = curve(scores, groups)
    tp, fp, P, N = F.col("tp"), F.col("fp"), F.col("P"), F.col("N")
    # F1 from the counts by one division, so that equal values compare as equal.
    f1 = _safe_ratio(2 * tp, tp + fp + P)
    c = c.withColumns({"precision": _safe_ratio(tp, tp + fp), "recall": _safe_ratio(tp, P), "f1": f1})
    feasible = F.lit(True)
    if min_recall is not None:
        feasible = feasible & (F.col("recall") >= F.lit(float(min_recall)))
    if min_precision is not None:
        feasible = feasible & (F.col("precision") >= F.lit(float(min_precision)))
    key = F.struct(feasible.alias("k0"), F.col(optimise_for).alias("k1"), (-F.col("score")).alias("k2"))
    pick = F.struct(
        F.col("score").alias("optimal_threshold"), "precision", "recall", "f1", "tp", "fp",
        (P - tp).alias("fn"), (N - fp).alias("tn"), _safe_ratio(tp + fp, P + N).alias("predicted_positive_rate"),
    )
    best = c.groupBy(*groups).agg(
        F.max_by(pick, key).alias("b"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc_num"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap_num"),
        F.first("P").alias("_P"), F.first("N").alias("_N"),
    )
    return best.select(
        *groups, "b.optimal_threshold", "b.precision", "b.recall", "b.f1",
        F.when(F.col("_P") == 0, F.lit(None).cast("double")).otherwise(F.coalesce(F.col("_ap_num"), F.lit(0.0)) / F.col("_P")).alias("pr_auc"),
        F.when((F.col("_P") == 0) | (F.col("_N") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("_auc_num") / (F.col("_P").cast("double") * F.col("_N"))).alias("roc_auc"),
        "b.predicted_positive_rate", "b.tp", "b.fp", "b.fn", "b.tn",
    )
