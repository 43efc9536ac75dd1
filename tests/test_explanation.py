import pytest

from retainlab.plans import explanation as x

from .oracle import assert_matches

CASES = [
    (x.coefficient_importance, x.COEFFICIENT_IMPORTANCE_SQL),
    (x.attribution_baseline, x.ATTRIBUTION_BASELINE_SQL),
    (x.shap_values, x.SHAP_VALUES_SQL),
    (x.local_top_features, x.LOCAL_TOP_FEATURES_SQL),
    (x.local_coef_deviation, x.LOCAL_COEF_DEVIATION_SQL),
    (x.risk_tier, x.RISK_TIER_SQL),
    (x.explain_batch, x.EXPLAIN_BATCH_SQL),
    (x.representative_rows, x.REPRESENTATIVE_ROWS_SQL),
    (x.score_profiles, x.SCORE_PROFILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql):
    assert_matches(query(spark, sf), sf, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_dirty_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_matches(query(spark, odd), odd, sql)
