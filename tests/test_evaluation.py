import pytest
from pyspark.sql import functions as F

from retainlab.operators import metrics as M
from retainlab.plans import evaluation as e

from .oracle import assert_matches

CASES = [
    (e.confusion_metrics, e.CONFUSION_METRICS_SQL),
    (e.classification_report, e.CLASSIFICATION_REPORT_SQL),
    (e.pr_curve, e.PR_CURVE_SQL),
    (e.roc_auc, e.ROC_AUC_SQL),
    (e.average_precision, e.AVERAGE_PRECISION_SQL),
    (e.threshold_table, e.THRESHOLD_TABLE_SQL),
    (e.optimal_threshold, e.OPTIMAL_THRESHOLD_SQL),
    (e.compare_thresholds, e.COMPARE_THRESHOLDS_SQL),
    (e.cv_summary, e.CV_SUMMARY_SQL),
    (e.leaderboard, e.LEADERBOARD_SQL),
    (e.select_winner, e.SELECT_WINNER_SQL),
    (e.leakage_sensitivity, e.LEAKAGE_SENSITIVITY_SQL),
    (e.holdout_evaluation, e.HOLDOUT_EVALUATION_SQL),
    (e.fairness_audit, e.FAIRNESS_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql):
    assert_matches(query(spark, sf), sf, sql)


@pytest.mark.parametrize("query,sql", [*CASES[:7], CASES[-1]], ids=[c[0].__name__ for c in [*CASES[:7], CASES[-1]]])
def test_matches_sql_on_dirty_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_matches(query(spark, odd), odd, sql)


def _scores(spark, labels, scores):
    rows = [(1, "oof", 0, l, s) for l, s in zip(labels, scores)]
    return spark.createDataFrame(rows, "config_id long, split string, fold int, label int, score double")


def test_perfect_and_inverted_predictions(spark):
    good = M.confusion(_scores(spark, [1, 0, 1, 0, 1], [.9, .1, .85, .15, .8]), M.GROUPS).first()
    assert (good.precision, good.recall, good.f1) == (1.0, 1.0, 1.0)
    bad = M.confusion(_scores(spark, [1, 0, 1, 0], [.1, .05, .15, .1]), M.GROUPS).first()
    assert (bad.precision, bad.recall, bad.f1) == (0.0, 0.0, 0.0)
    assert good.tp + good.fp + good.fn + good.tn == 5


def test_ranking_metrics_on_small_cases(spark):
    s = _scores(spark, [0, 0, 1, 1], [.1, .4, .35, .8])
    assert M.roc_auc(s, M.GROUPS).first().roc_auc == pytest.approx(0.75)
    assert M.average_precision(s, M.GROUPS).first().average_precision == pytest.approx(0.833333, abs=1e-6)
    best = M.optimal_threshold(s, M.GROUPS).first()
    assert best.optimal_threshold == pytest.approx(0.35) and best.f1 == pytest.approx(0.8)
    tied = _scores(spark, [1, 0, 1, 0], [.5, .5, .5, .5])
    assert M.roc_auc(tied, M.GROUPS).first().roc_auc == pytest.approx(0.5)
    assert M.average_precision(tied, M.GROUPS).first().average_precision == pytest.approx(0.5)


def test_f1_tie_goes_to_lowest_threshold(spark):
    s = _scores(spark, [1, 0, 0, 1], [.9, .7, .5, .3])
    assert M.optimal_threshold(s, M.GROUPS).first().optimal_threshold == pytest.approx(0.3)


def test_equal_f1_from_different_counts_is_a_tie(spark):
    # 2 of 3 positives in 3 and 3 of 3 in 6 rows both have F1 = 2/3; made-up scores.
    s = _scores(spark, [1, 0, 1, 0, 0, 1], [.9, .8, .7, .6, .5, .4])
    assert M.optimal_threshold(s, M.GROUPS).first().optimal_threshold == pytest.approx(0.4)


def test_floors_fall_back_to_all_candidates(spark):
    s = _scores(spark, [1, 0, 0, 1], [.9, .7, .5, .3])
    best = M.optimal_threshold(s, M.GROUPS, "f1", min_precision=1.01).first()
    assert best.optimal_threshold == pytest.approx(0.3)
    floor = M.optimal_threshold(s, M.GROUPS, "f1", min_precision=0.9).first()
    assert floor.optimal_threshold == pytest.approx(0.9)


def test_single_class_gives_null_auc(spark):
    s = _scores(spark, [0, 0, 0], [.2, .4, .6])
    row = M.roc_auc(s, M.GROUPS).first()
    assert row.roc_auc is None and row.positives == 0


def test_curve_is_independent_of_bucket_count(spark, sf):
    from retainlab.sources.tables import read_table
    s = M.labelled_scores(read_table(spark, sf, "score_log"))
    a = M.curve(s, M.GROUPS, buckets=1).select(*M.GROUPS, "score", "tp", "fp")
    b = M.curve(s, M.GROUPS, buckets=4096).select(*M.GROUPS, "score", "tp", "fp")
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
