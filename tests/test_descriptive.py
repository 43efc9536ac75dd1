import pytest

from retainlab.plans import descriptive as d

from .oracle import assert_matches

CASES = [
    (d.attrition_summary, d.ATTRITION_SUMMARY_SQL),
    (d.rate_by_group, d.RATE_BY_DEPARTMENT_SQL),
    (d.rate_by_all_groups, d.RATE_BY_ALL_GROUPS_SQL),
    (d.segment_summary, d.SEGMENT_SUMMARY_SQL),
    (d.staff_kpis, d.STAFF_KPIS_SQL),
    (d.counts_by_outcome, d.COUNTS_BY_OUTCOME_SQL),
    (d.means_by_outcome, d.MEANS_BY_OUTCOME_SQL),
    (d.stats_by_group, d.STATS_BY_GROUP_SQL),
    (d.rate_crosstab, d.RATE_CROSSTAB_SQL),
    (d.histogram, d.HISTOGRAM_SQL),
    (d.box_stats, d.BOX_STATS_SQL),
    (d.box_outliers, d.BOX_OUTLIERS_SQL),
    (d.value_counts, d.VALUE_COUNTS_SQL),
    (d.column_profile, d.COLUMN_PROFILE_SQL),
    (d.duplicate_rows, d.DUPLICATE_ROWS_SQL),
    (d.rule_violations, d.RULE_VIOLATIONS_SQL),
    (d.target_correlation, d.TARGET_CORRELATION_SQL),
    (d.describe_numeric, d.DESCRIBE_NUMERIC_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql):
    assert_matches(query(spark, sf), sf, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_dirty_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_matches(query(spark, odd), odd, sql)
