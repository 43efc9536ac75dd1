"""Comparing how a model treats groups of people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import metrics as M


def only_value(column: Column) -> Column:
    """The one non-null value of a group's rows; null if there is none or more than one."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def fairness_audit(score_log: DataFrame, employees: DataFrame) -> DataFrame:
    """Flagged share and error rates on hold-out rows per configuration and demographic group.

    Rows are flagged at the configuration's F1-optimal threshold on its own out-of-fold scores. Ages
    count by decade. An employee whose records disagree about an attribute is in its null group. Scores
    are added up per employee before the join, so one often-scored employee is no burden.
    """
    oof = M.labelled_scores(score_log.where("split = 'oof'"), groups=["config_id"])
    chosen = M.optimal_threshold(oof, ["config_id"], "f1").select("config_id", "optimal_threshold")
    test = M.labelled_scores(score_log.where("split = 'test'"), groups=["config_id", "Employee_ID"])
    flagged, leaver = F.col("score") >= F.coalesce("optimal_threshold", F.lit(0.5)), F.col("label") == 1
    scored = test.join(chosen, "config_id", "left").groupBy("config_id", "Employee_ID").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(leaver).alias("leavers"),
        F.count_if(flagged).alias("flagged"), F.count_if(flagged & leaver).alias("hits"),
    )
    decade = (F.floor(F.col("Age") / 10) * 10).cast("string")
    groups = {"Gender": F.col("Gender"), "Marital_Status": F.col("Marital_Status"), "Age": decade}
    people = employees.groupBy("Employee_ID").agg(*[only_value(v).alias(name) for name, v in groups.items()])
    named = F.explode(F.array(*[F.struct(F.lit(g).alias("attribute"), F.col(g).alias("group_value")) for g in groups]))
    counts = scored.join(people, "Employee_ID", "left").withColumn("g", named).groupBy("config_id", "g.attribute", "g.group_value").agg(
        *[F.sum(c).alias(c) for c in ("scored", "leavers", "flagged", "hits")])
    whole = Window.partitionBy("config_id", "attribute")
    rate, overall = F.col("flagged") / F.col("scored"), F.sum("flagged").over(whole) / F.sum("scored").over(whole)
    return counts.select(
        "config_id", "attribute", "group_value", "scored", "leavers", rate.alias("flagged_rate"),
        M._safe_ratio(F.col("hits"), F.col("flagged")).alias("precision"), M._safe_ratio(F.col("hits"), F.col("leavers")).alias("recall"),
        F.try_divide(F.col("flagged") - F.col("hits"), F.col("scored") - F.col("leavers")).alias("false_positive_rate"),
        F.try_divide(rate, overall).alias("impact_ratio"),
    )
