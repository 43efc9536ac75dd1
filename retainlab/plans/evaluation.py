"""Evaluation reports over the score log: metrics per configuration, split and fold, threshold
choice, cross-validation summaries, model selection and hold-out evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import fairness
from ..operators import metrics as M
from ..operators import selection as S
from ..session import run_folder
from ..sources.tables import read_employees, read_table

GROUPS = M.GROUPS


def _scores(spark: SparkSession, data_dir: str, pooled: bool = False) -> DataFrame:
    return M.labelled_scores(read_table(spark, data_dir, "score_log"), pooled=pooled)


def confusion_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5, pooled: bool = False) -> DataFrame:
    """Confusion counts, precision, recall and F1 at a threshold per configuration, split and fold."""
    return M.confusion(_scores(spark, data_dir, pooled), GROUPS, threshold)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5, pooled: bool = False) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return M.classification_report(_scores(spark, data_dir, pooled), GROUPS, threshold)


def pr_curve(spark: SparkSession, data_dir: str, pooled: bool = False) -> DataFrame:
    """Precision and recall at every distinct score."""
    return M.pr_curve(_scores(spark, data_dir, pooled), GROUPS)


def roc_auc(spark: SparkSession, data_dir: str, pooled: bool = False) -> DataFrame:
    """Area under the ROC curve, ties counting one half."""
    return M.roc_auc(_scores(spark, data_dir, pooled), GROUPS)


def average_precision(spark: SparkSession, data_dir: str, pooled: bool = False) -> DataFrame:
    """Average precision (the reported PR-AUC)."""
    return M.average_precision(_scores(spark, data_dir, pooled), GROUPS)


def threshold_table(spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = M.DEFAULT_THRESHOLDS,
                    pooled: bool = False) -> DataFrame:
    """Confusion metrics and flagged share at a sweep of thresholds."""
    return M.threshold_table(_scores(spark, data_dir, pooled), GROUPS, thresholds)


def optimal_threshold(spark: SparkSession, data_dir: str, optimise_for: str = "f1", min_recall: float | None = None,
                      min_precision: float | None = None, pooled: bool = False) -> DataFrame:
    """The observed score maximising a metric under optional floors."""
    return M.optimal_threshold(_scores(spark, data_dir, pooled), GROUPS, optimise_for, min_recall, min_precision)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_catalog")


def compare_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1-optimal threshold per configuration over its pooled out-of-fold scores."""
    return S.compare_thresholds(read_table(spark, data_dir, "score_log"), _catalog(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation over folds of five metrics per configuration."""
    return S.cv_summary(read_table(spark, data_dir, "score_log"), _catalog(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations ranked by mean cross-validated PR-AUC."""
    return S.leaderboard(cv_summary(spark, data_dir))


def select_winner(spark: SparkSession, data_dir: str, margin: float = 0.01) -> DataFrame:
    """The simplest model family within ``margin`` PR-AUC of the best."""
    return S.select_winner(cv_summary(spark, data_dir), margin)


def leakage_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated quality with and without the leakage-suspect inputs."""
    return S.leakage_sensitivity(cv_summary(spark, data_dir))


def holdout_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold-out metrics at 0.5 and at each configuration's own out-of-fold F1-optimal threshold.
    The test threshold sweep is written as a table into a new run folder."""
    result, sweep = S.holdout_evaluation(read_table(spark, data_dir, "score_log"))
    sweep.write.parquet(run_folder(spark, "holdout_threshold_sweep", out_dir))
    return result


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each configuration treats groups by gender, marital status and age on hold-out rows."""
    return fairness.fairness_audit(read_table(spark, data_dir, "score_log"), read_employees(spark, data_dir))


# ---- the same results in SQL ----

_G = "config_id, split, fold"


def _scores_sql(where: str = "", fold: str = "fold") -> str:
    extra = f" AND {where}" if where else ""
    return (
        f"SELECT DISTINCT score_id, config_id, split, {fold} AS fold, label, score FROM score_log "
        f"WHERE label IS NOT NULL AND score IS NOT NULL{extra}"
    )


def _curve_sql(groups: str, scores: str) -> str:
    return f"""
s AS ({scores}),
c AS (SELECT {groups}, score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY ALL),
r AS (SELECT *, SUM(pos) OVER (PARTITION BY {groups} ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
             SUM(neg) OVER (PARTITION BY {groups} ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
             SUM(pos) OVER (PARTITION BY {groups}) AS P, SUM(neg) OVER (PARTITION BY {groups}) AS N FROM c),
auc AS (SELECT {groups}, P, N,
        CASE WHEN P = 0 OR N = 0 THEN NULL ELSE SUM(neg * (tp - pos / 2.0)) / (P * N) END AS roc_auc,
        CASE WHEN P = 0 THEN NULL ELSE COALESCE(SUM(pos * tp / (tp + fp)) FILTER (WHERE pos > 0), 0) / P END AS ap
        FROM r GROUP BY {groups}, P, N)"""


def _prf_sql(tp: str, fp: str, fn: str) -> str:
    p = f"CASE WHEN {tp} + {fp} = 0 THEN 0.0 ELSE {tp} / ({tp} + {fp}) END"
    r = f"CASE WHEN {tp} + {fn} = 0 THEN 0.0 ELSE {tp} / ({tp} + {fn}) END"
    f = f"CASE WHEN ({p}) + ({r}) = 0 THEN 0.0 ELSE 2.0 * ({p}) * ({r}) / (({p}) + ({r})) END"
    return f"{p} AS precision, {r} AS recall, {f} AS f1"


CONFUSION_METRICS_SQL = f"""
WITH s AS ({_scores_sql()}),
c AS (SELECT {_G},
  COUNT(*) FILTER (WHERE label <> 1 AND score < 0.5) AS tn, COUNT(*) FILTER (WHERE label <> 1 AND score >= 0.5) AS fp,
  COUNT(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, COUNT(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
  FROM s GROUP BY ALL)
SELECT {_G}, tn, fp, fn, tp, {_prf_sql('tp', 'fp', 'fn')} FROM c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({_scores_sql()}),
c AS (SELECT {_G},
  COUNT(*) FILTER (WHERE label <> 1 AND score < 0.5) AS tn, COUNT(*) FILTER (WHERE label <> 1 AND score >= 0.5) AS fp,
  COUNT(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, COUNT(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
  FROM s GROUP BY ALL),
k AS (SELECT {_G}, tn, fp, fn, tp, tp + fp + fn + tn AS n,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0
  FROM c),
m AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2.0 * p1 * r1 / (p1 + r1) END AS f1,
             CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2.0 * p0 * r0 / (p0 + r0) END AS f0 FROM k)
SELECT {_G}, 'No' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, (tn + fp)::BIGINT AS support FROM m UNION ALL
SELECT {_G}, 'Yes', p1, r1, f1, (tp + fn)::BIGINT FROM m UNION ALL
SELECT {_G}, 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END, n::BIGINT FROM m UNION ALL
SELECT {_G}, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM m UNION ALL
SELECT {_G}, 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n, (r0 * (tn + fp) + r1 * (tp + fn)) / n,
       (f0 * (tn + fp) + f1 * (tp + fn)) / n, n::BIGINT FROM m
"""

PR_CURVE_SQL = f"""
WITH {_curve_sql(_G, _scores_sql())}
SELECT {_G}, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       CASE WHEN P = 0 THEN 1.0 ELSE tp / P END AS recall FROM r
"""

ROC_AUC_SQL = f"""
WITH {_curve_sql(_G, _scores_sql())}
SELECT {_G}, P::BIGINT AS positives, N::BIGINT AS negatives, roc_auc FROM auc
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_curve_sql(_G, _scores_sql())}
SELECT {_G}, P::BIGINT AS positives, ap AS average_precision FROM auc
"""

_THRESHOLD_LIST = ", ".join(f"{t:.2f}" for t in M.DEFAULT_THRESHOLDS)

THRESHOLD_TABLE_SQL = f"""
WITH s AS ({_scores_sql()}),
t AS (SELECT CAST(unnest([{_THRESHOLD_LIST}]) AS DOUBLE) AS threshold),
c AS (SELECT {_G}, threshold, COUNT(*) AS n,
  COUNT(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp, COUNT(*) FILTER (WHERE label <> 1 AND score >= threshold) AS fp,
  COUNT(*) FILTER (WHERE label = 1 AND score < threshold) AS fn, COUNT(*) FILTER (WHERE label <> 1 AND score < threshold) AS tn
  FROM s, t GROUP BY ALL)
SELECT {_G}, threshold, {_prf_sql('tp', 'fp', 'fn')}, (tp + fp) / n AS predicted_positive_rate, tp, fp, fn, tn FROM c
"""


def _optimal_sql(groups: str, scores: str) -> str:
    return f"""
WITH {_curve_sql(groups, scores)},
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec,
             CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS rec FROM r),
f AS (SELECT *, CASE WHEN tp + fp + P = 0 THEN 0.0 ELSE 2.0 * tp / (tp + fp + P) END AS f1 FROM m),
b AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY {groups} ORDER BY f1 DESC, score ASC) AS k FROM f)
SELECT {', '.join('b.' + g.strip() for g in groups.split(','))}, b.score AS optimal_threshold, b.prec AS precision, b.rec AS recall, b.f1,
       auc.ap AS pr_auc, auc.roc_auc, (b.tp + b.fp) / (b.P + b.N) AS predicted_positive_rate,
       b.tp::BIGINT AS tp, b.fp::BIGINT AS fp, (b.P - b.tp)::BIGINT AS fn, (b.N - b.fp)::BIGINT AS tn
FROM b JOIN auc ON {' AND '.join(f'b.{g.strip()} IS NOT DISTINCT FROM auc.{g.strip()}' for g in groups.split(','))}
WHERE b.k = 1
"""


OPTIMAL_THRESHOLD_SQL = _optimal_sql(_G, _scores_sql())

COMPARE_THRESHOLDS_SQL = f"""
WITH o AS ({_optimal_sql('config_id', _scores_sql("split = 'oof'"))})
SELECT o.config_id, m.model_name, m.treatment, o.optimal_threshold, o.precision, o.recall, o.f1, o.pr_auc, o.roc_auc,
       o.predicted_positive_rate, o.tp, o.fp, o.fn, o.tn
FROM o LEFT JOIN model_catalog m USING (config_id)
"""

CV_SUMMARY_SQL = f"""
WITH {_curve_sql('config_id, fold', _scores_sql("split = 'oof'"))},
cm AS (SELECT config_id, fold,
  COUNT(*) FILTER (WHERE label <> 1 AND score >= 0.5) AS fp,
  COUNT(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, COUNT(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
  FROM s GROUP BY ALL),
k AS (SELECT config_id, fold, {_prf_sql('tp', 'fp', 'fn')} FROM cm),
pf AS (SELECT k.config_id, k.fold, auc.ap AS pr_auc, auc.roc_auc, k.f1, k.precision, k.recall
       FROM k JOIN auc ON k.config_id = auc.config_id AND k.fold IS NOT DISTINCT FROM auc.fold),
g AS (SELECT config_id, COUNT(*)::INTEGER AS n_folds,
  AVG(pr_auc) AS mean_pr_auc, stddev_samp(pr_auc) AS std_pr_auc, AVG(roc_auc) AS mean_roc_auc, stddev_samp(roc_auc) AS std_roc_auc,
  AVG(f1) AS mean_f1, stddev_samp(f1) AS std_f1, AVG(precision) AS mean_precision, stddev_samp(precision) AS std_precision,
  AVG(recall) AS mean_recall, stddev_samp(recall) AS std_recall FROM pf GROUP BY config_id)
SELECT g.config_id, m.model_name, m.treatment, m.imbalance_strategy, m.feature_set, n_folds,
  mean_pr_auc, std_pr_auc, mean_roc_auc, std_roc_auc, mean_f1, std_f1, mean_precision, std_precision, mean_recall, std_recall
FROM g LEFT JOIN model_catalog m USING (config_id)
"""

LEADERBOARD_SQL = f"""
WITH cv AS ({CV_SUMMARY_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY mean_pr_auc DESC NULLS LAST, config_id) AS rank FROM cv WHERE feature_set = 'full')
SELECT rank::INTEGER AS rank, config_id, model_name, treatment, imbalance_strategy, mean_pr_auc, std_pr_auc,
  COALESCE(rank = (SELECT MIN(rank) FROM r WHERE treatment = 'flag_only' AND imbalance_strategy <> 'SMOTE'), FALSE) AS best_flag_only,
  COALESCE(rank = (SELECT MIN(rank) FROM r WHERE treatment = 'flag_only' AND imbalance_strategy = 'class_weight=balanced'), FALSE)
    AS best_balanced_flag_only
FROM r
"""

SELECT_WINNER_SQL = f"""
WITH cv AS ({CV_SUMMARY_SQL}),
f AS (SELECT * FROM cv WHERE feature_set = 'full'),
t AS (SELECT MAX(mean_pr_auc) AS top_pr_auc FROM f),
c AS (SELECT f.*, t.top_pr_auc,
  CASE regexp_replace(model_name, '_SMOTE$', '') WHEN 'LR' THEN 1 WHEN 'LR_balanced' THEN 1 WHEN 'RF' THEN 2
    WHEN 'RF_balanced' THEN 2 WHEN 'GB' THEN 3 WHEN 'XGB' THEN 4 WHEN 'XGB_balanced' THEN 4 ELSE 99 END AS simplicity
  FROM f, t WHERE mean_pr_auc >= top_pr_auc - 0.01)
SELECT config_id, model_name, treatment, imbalance_strategy, mean_pr_auc, top_pr_auc, simplicity::INTEGER AS simplicity
FROM c ORDER BY simplicity, mean_pr_auc DESC, config_id LIMIT 1
"""

LEAKAGE_SENSITIVITY_SQL = f"""
WITH cv AS ({CV_SUMMARY_SQL}),
p AS (SELECT r.config_id AS r_id, f.config_id AS f_id, f.mean_pr_auc - r.mean_pr_auc AS gap
      FROM cv r JOIN cv f ON r.model_name = f.model_name AND r.treatment = f.treatment
      WHERE r.feature_set = 'reduced' AND f.feature_set = 'full'),
s AS (SELECT f_id AS config_id, gap FROM p UNION ALL SELECT r_id, gap FROM p)
SELECT cv.feature_set, cv.config_id, cv.model_name, cv.mean_pr_auc, cv.std_pr_auc, cv.mean_roc_auc, cv.mean_f1,
       cv.mean_recall, cv.mean_precision, s.gap AS pr_auc_gap, abs(s.gap) <= 0.02 AS marginal
FROM s JOIN cv USING (config_id)
"""

HOLDOUT_EVALUATION_SQL = f"""
WITH o AS ({_optimal_sql('config_id', _scores_sql("split = 'oof'"))}),
{_curve_sql('config_id', _scores_sql("split = 'test'"))},
x AS (SELECT s.*, COALESCE(o.optimal_threshold, 0.5) AS t FROM s LEFT JOIN o USING (config_id)),
cm AS (SELECT config_id, ANY_VALUE(t) AS t, COUNT(*) AS n, COUNT(*) FILTER (WHERE label = 1) AS Ptest,
  COUNT(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp5, COUNT(*) FILTER (WHERE label <> 1 AND score >= 0.5) AS fp5,
  COUNT(*) FILTER (WHERE label = 1 AND score >= t) AS tpo, COUNT(*) FILTER (WHERE label <> 1 AND score >= t) AS fpo
  FROM x GROUP BY config_id),
k AS (SELECT cm.*, auc.ap, auc.roc_auc,
  CASE WHEN tp5 + fp5 = 0 THEN 0.0 ELSE tp5 / (tp5 + fp5) END AS p5, CASE WHEN Ptest = 0 THEN 0.0 ELSE tp5 / Ptest END AS r5,
  CASE WHEN tpo + fpo = 0 THEN 0.0 ELSE tpo / (tpo + fpo) END AS po, CASE WHEN Ptest = 0 THEN 0.0 ELSE tpo / Ptest END AS ro
  FROM cm JOIN auc USING (config_id))
SELECT config_id, t AS optimal_threshold, n AS n_test, ap AS pr_auc, roc_auc,
  p5 AS precision_050, r5 AS recall_050, CASE WHEN p5 + r5 = 0 THEN 0.0 ELSE 2.0 * p5 * r5 / (p5 + r5) END AS f1_050,
  po AS precision_opt, ro AS recall_opt, CASE WHEN po + ro = 0 THEN 0.0 ELSE 2.0 * po * ro / (po + ro) END AS f1_opt,
  (tpo + fpo) / n AS flagged_rate_opt
FROM k
"""

_ONLY = "CASE WHEN MIN({0}) = MAX({0}) THEN MIN({0}) END"
FAIRNESS_AUDIT_SQL = f"""
WITH o AS ({_optimal_sql('config_id', _scores_sql("split = 'oof'"))}),
test AS (SELECT DISTINCT score_id, config_id, Employee_ID, label, score FROM score_log
         WHERE split = 'test' AND label IS NOT NULL AND score IS NOT NULL),
people AS (SELECT Employee_ID, {_ONLY.format("Gender")} AS Gender, {_ONLY.format("Marital_Status")} AS Marital_Status,
           {_ONLY.format("(floor(Age / 10) * 10)::BIGINT::VARCHAR")} AS Age FROM employees GROUP BY Employee_ID),
x AS (SELECT t.*, p.* EXCLUDE (Employee_ID), score >= COALESCE(optimal_threshold, 0.5) AS flagged
      FROM test t LEFT JOIN o USING (config_id) LEFT JOIN people p USING (Employee_ID)),
long AS (SELECT config_id, label, flagged, 'Gender' AS attribute, Gender AS group_value FROM x UNION ALL
         SELECT config_id, label, flagged, 'Marital_Status', Marital_Status FROM x UNION ALL
         SELECT config_id, label, flagged, 'Age', Age FROM x),
c AS (SELECT config_id, attribute, group_value, COUNT(*) AS scored, COUNT(*) FILTER (WHERE label = 1) AS leavers,
      COUNT(*) FILTER (WHERE flagged) AS f, COUNT(*) FILTER (WHERE flagged AND label = 1) AS hits FROM long GROUP BY ALL),
w AS (SELECT *, SUM(f) OVER g / SUM(scored) OVER g AS overall FROM c WINDOW g AS (PARTITION BY config_id, attribute))
SELECT config_id, attribute, group_value, scored, leavers, f / scored AS flagged_rate,
  CASE WHEN f = 0 THEN 0.0 ELSE hits / f END AS precision, CASE WHEN leavers = 0 THEN 0.0 ELSE hits / leavers END AS recall,
  CASE WHEN scored > leavers THEN (f - hits) / (scored - leavers) END AS false_positive_rate,
  CASE WHEN overall > 0 THEN f / scored / overall END AS impact_ratio
FROM w
"""
