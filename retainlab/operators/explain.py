"""Explanations of linear scorecards: global rankings, background baseline, exact per-row
attributions (coefficient x deviation from the background mean), risk tiers and batch explanation.

Per-row work is a projection over the scored table; global work is one aggregation. Nothing is
exploded and re-shuffled to rank a row's features: each row sorts its own attribution array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import global_direction, local_direction
from . import scorecard as SC
from ..session import cut_lineage
from .quantiles import exact_percentiles


def coefficient_importance(scorecards: DataFrame, absolute: bool = True, top_n: int | None = None) -> DataFrame:
    """Each model's terms ranked by |coefficient| (or signed coefficient), ties by position."""
    terms = scorecards.select("model_name", F.inline("terms"))
    key = F.abs("coefficient") if absolute else F.col("coefficient")
    w = Window.partitionBy("model_name").orderBy(key.desc(), F.col("position").asc())
    out = terms.select(
        "model_name", F.row_number().over(w).alias("rank"), "feature", "coefficient",
        F.abs("coefficient").alias("abs_coef"), global_direction(F.col("coefficient")).alias("direction"),
    )
    return out.filter(F.col("rank") <= top_n) if top_n else out


def attribution_baseline(background: DataFrame, cards: list[SC.Scorecard]) -> DataFrame:
    """Per card and term: coefficient, background mean of the encoded value and the card's base
    value (intercept + sum of coefficient x mean). One aggregation for all cards; its single row
    (one mean per term) comes to the driver, which lays out the table of terms."""
    baselines = SC.fit_baselines(background, cards)
    rows = [
        (c.model_name, t.position, t.feature, t.coefficient, m, b.base_value)
        for c, b in zip(cards, baselines) for t, m in zip(c.terms, b.means)
    ]
    schema = "model_name string, position int, feature string, coefficient double, mean_value double, base_value double"
    return background.sparkSession.createDataFrame(rows, schema)


def shap_values(rows: DataFrame, card: SC.Scorecard, base: SC.Baseline, id_column: str = "Employee_ID") -> DataFrame:
    """One row per input row and term: encoded value and attribution coefficient x (value - mean)."""
    framed = SC.scored(SC.scoring_frame(rows), card).select(id_column, SC.contributions(card, base).alias("c"))
    return framed.select(id_column, F.inline("c")).select(
        id_column, "position", "feature", F.col("value").alias("transformed_value"), F.col("contribution").alias("shap_value")
    )


def shap_importance(rows: DataFrame, card: SC.Scorecard, base: SC.Baseline) -> DataFrame:
    """Terms ranked by mean |attribution| over the rows (ties by position), with the signed mean."""
    framed = SC.scored(SC.scoring_frame(rows), card).select(SC.contributions(card, base).alias("c"))
    aggs = []
    for i, _ in enumerate(card.terms):
        aggs += [F.avg(F.abs(F.col("c")[i]["contribution"])).alias(f"a{i}"), F.avg(F.col("c")[i]["contribution"]).alias(f"s{i}")]
    stats = framed.agg(*aggs)
    long = stats.select(F.inline(F.array(*[
        F.struct(F.lit(t.position).alias("position"), F.lit(t.feature).alias("feature"),
                 F.col(f"a{i}").alias("mean_abs_shap"), F.col(f"s{i}").alias("mean_signed_shap"))
        for i, t in enumerate(card.terms)
    ])))
    w = Window.orderBy(F.col("mean_abs_shap").desc_nulls_last(), F.col("position").asc())
    return long.select(
        F.row_number().over(w).alias("rank"), "feature", "mean_abs_shap", "mean_signed_shap",
        global_direction(F.col("mean_signed_shap")).alias("direction"),
    )


def local_top_features(rows: DataFrame, card: SC.Scorecard, base: SC.Baseline, top_n: int = 10,
                       id_column: str = "Employee_ID") -> DataFrame:
    """Per row, its ``top_n`` terms by |attribution|, one output row each."""
    top = SC.ranked(SC.contributions(card, base), top_n)
    framed = SC.scored(SC.scoring_frame(rows), card).select(id_column, top.alias("t"))
    return framed.select(id_column, F.posexplode("t").alias("i", "e")).select(
        id_column, (F.col("i") + 1).cast("int").alias("feature_rank"), F.col("e.feature").alias("feature"),
        F.col("e.contribution").alias("shap_value"), F.abs("e.contribution").alias("abs_shap"),
        local_direction(F.col("e.contribution")).alias("direction"), F.col("e.value").alias("transformed_value"),
    )


def local_coef_deviation(rows: DataFrame, card: SC.Scorecard, base: SC.Baseline, top_n: int = 10,
                         id_column: str = "profile_id") -> DataFrame:
    """Per row, its ``top_n`` terms by |coefficient x deviation from the background mean|."""
    top = SC.ranked(SC.contributions(card, base), top_n)
    framed = SC.scored(SC.scoring_frame(rows), card).select(id_column, top.alias("t"))
    return framed.select(id_column, F.posexplode("t").alias("i", "e")).select(
        id_column, (F.col("i") + 1).cast("int").alias("feature_rank"), F.col("e.feature").alias("feature"),
        F.col("e.coef").alias("coef"), F.col("e.value").alias("transformed_value"), F.col("e.mean").alias("background_mean"),
        (F.col("e.value") - F.col("e.mean")).alias("deviation"), F.col("e.contribution").alias("contribution"),
        local_direction(F.col("e.contribution")).alias("direction"),
    )


def risk_tiers(rows: DataFrame, cards: list[SC.Scorecard]) -> DataFrame:
    """Rows per scorecard and risk tier: every card scores the same scan, then one aggregation."""
    framed = SC.scoring_frame(rows)
    for i, c in enumerate(cards):
        framed = SC.scored(framed, c, str(i))
    per_card = F.array(*[F.struct(F.lit(c.model_name).alias("model_name"), SC.tier(c, str(i)).alias("risk_label"))
                         for i, c in enumerate(cards)])
    return (
        framed.select(F.inline(per_card))
        .groupBy("model_name", "risk_label").agg(F.count(F.lit(1)).alias("employees"))
    )


def explain_batch(rows: DataFrame, card: SC.Scorecard, base: SC.Baseline, id_column: str = "Employee_ID") -> DataFrame:
    """Per row: probability, risk tier and the three largest attributions, padded with '' and 0.0."""
    framed = SC.scored(SC.scoring_frame(rows), card).select(
        id_column, F.col("_p").alias("attrition_probability"), SC.tier(card).alias("risk_label"),
        SC.ranked(SC.contributions(card, base), 3).alias("t"),
    )
    out = [id_column, "attrition_probability", "risk_label"]
    feats = [F.coalesce(F.try_element_at("t", F.lit(i + 1))["feature"], F.lit("")).alias(f"top_feature_{i + 1}") for i in range(3)]
    shaps = [F.coalesce(F.try_element_at("t", F.lit(i + 1))["contribution"], F.lit(0.0)).alias(f"top_shap_{i + 1}") for i in range(3)]
    return framed.select(*out, *feats, *shaps)


PERCENTILES = (10, 30, 50, 70, 90)


def representative_rows(rows: DataFrame, card: SC.Scorecard, base: SC.Baseline, percentiles=PERCENTILES,
                        top_n: int = 5, id_column: str = "Employee_ID") -> DataFrame:
    """The rows scoring nearest each percentile of the probabilities, with their top attributions.

    Probabilities are written once to the checkpoint folder; percentile targets are exact
    (distributed rank search over that column); the nearest row per target is one aggregation with
    ``min_by`` keyed on (distance, id), ties to the lowest id. Attributions are then computed for
    the chosen rows only, found again by a hash of their values through a broadcast of five keys.
    """
    framed = SC.scored(SC.scoring_frame(rows), card).withColumn("_rk", F.xxhash64(*[F.col(c) for c in rows.columns]))
    probs = cut_lineage(framed.select(id_column, F.col("_p").alias("p"), "_rk").filter(F.col("p").isNotNull()))
    targets = exact_percentiles(probs, "p", [q / 100.0 for q in percentiles])
    picks = []
    for i, (q, target) in enumerate(zip(percentiles, targets)):
        key = F.struct(F.abs(F.col("p") - F.lit(target)).alias("d"), F.col(id_column).alias("id"), F.col("_rk").alias("rk"))
        picks.append(F.min_by(F.struct(F.lit(f"sample_{i + 1}_pct{q}").alias("employee_sample"),
                                       F.col(id_column).alias("_id"), F.col("_rk").alias("_key")), key).alias(f"s{i}"))
    chosen = probs.agg(*picks).select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(percentiles))])).alias("s")).select("s.*")
    detail = framed.join(F.broadcast(chosen), (framed["_rk"] == chosen["_key"]) & (framed[id_column] == chosen["_id"]))
    one = detail.select("employee_sample", id_column, F.col("_p").alias("predicted_probability"),
                        SC.tier(card).alias("risk_label"), SC.ranked(SC.contributions(card, base), top_n).alias("t"))
    one = one.dropDuplicates(["employee_sample"])
    return one.select("employee_sample", id_column, "predicted_probability", "risk_label",
                      F.posexplode("t").alias("i", "e")).select(
        "employee_sample", id_column, "predicted_probability", "risk_label",
        (F.col("i") + 1).cast("int").alias("feature_rank"), F.col("e.feature").alias("feature"),
        F.col("e.contribution").alias("shap_value"), local_direction(F.col("e.contribution")).alias("direction"),
        F.col("e.value").alias("transformed_value"),
    )


def score_profile_rows(profiles: DataFrame, card: SC.Scorecard, base: SC.Baseline, top_n: int = 10,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Per profile row: probability, risk tier, base value and the largest contributions; all null
    when an encoded value is null. A projection only, so it also runs on a stream."""
    framed = SC.scored(SC.scoring_frame(profiles), card)
    return framed.select(
        "profile_id",
        F.col("_p").alias("attrition_probability"),
        SC.tier(card).alias("risk_label"),
        F.lit(base.base_value).alias("base_value"),
        F.when(F.col("_z").isNull(), F.lit(None)).otherwise(SC.top_features(card, base, top_n)).alias("top_features"),
        *keep,
    )


def score_profiles(profiles: DataFrame, card: SC.Scorecard, base: SC.Baseline, top_n: int = 10,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Scores each profile_id once (redelivered copies are identical rows)."""
    return score_profile_rows(profiles.dropDuplicates(["profile_id"]), card, base, top_n, keep)
