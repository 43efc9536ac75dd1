"""Descriptive reports over the employee table of a data folder.

Each function takes (spark, data_dir), reads the tables it needs with their declared schemas and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL over views
named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import features as feat
from ..operators import profile as prof
from ..operators import segments as seg
from ..sources.tables import read_employees
from ..sources.validated import read_valid_employees
from ..spec import EMPLOYEES, ENGINEERED

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in EMPLOYEES.names)
# The valid employee rows: every column filled and the outcome exactly Yes or No.
VALID_EMPLOYEES_SQL = f"SELECT * FROM employees WHERE {_NOT_NULL} AND Attrition IN ('Yes', 'No')"

# The five engineered features over the valid rows.
FEATURED_EMPLOYEES_SQL = f"""
SELECT *,
  CAST(Years_in_Current_Role > Years_at_Company AS INTEGER) AS Role_Tenure_Anomaly,
  (Job_Satisfaction + Work_Life_Balance + Work_Environment_Satisfaction + Relationship_with_Manager
   + Job_Involvement) / 5.0 AS Satisfaction_Composite,
  CASE WHEN Years_Since_Last_Promotion + 1 = 0 THEN NULL
       ELSE Years_at_Company / (Years_Since_Last_Promotion + 1) END AS Tenure_Promotion_Ratio,
  Average_Hours_Worked_Per_Week - 40 AS Hours_Overload,
  CASE WHEN Job_Level = 0 THEN NULL ELSE Monthly_Income / Job_Level END AS Income_to_Role_Ratio
FROM ({VALID_EMPLOYEES_SQL})
"""


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_employees(spark, data_dir)


def attrition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts and rates of the valid employees."""
    return seg.attrition_summary(_valid(spark, data_dir))


ATTRITION_SUMMARY_SQL = f"""
SELECT COUNT(*) AS total_employees,
       COUNT(*) FILTER (WHERE Attrition = 'Yes') AS attrition_count,
       COUNT(*) - COUNT(*) FILTER (WHERE Attrition = 'Yes') AS retained_count,
       (COUNT(*) FILTER (WHERE Attrition = 'Yes')) / COUNT(*) AS attrition_rate,
       1 - (COUNT(*) FILTER (WHERE Attrition = 'Yes')) / COUNT(*) AS retention_rate
FROM ({VALID_EMPLOYEES_SQL})
"""


def rate_by_group(spark: SparkSession, data_dir: str, column: str = "Department") -> DataFrame:
    """Attrition rate per value of one column, highest first."""
    return seg.rate_by_group(_valid(spark, data_dir), column)


RATE_BY_DEPARTMENT_SQL = f"""
WITH g AS (
  SELECT CAST(Department AS VARCHAR) AS value, COUNT(*) AS count,
         COUNT(*) FILTER (WHERE Attrition = 'Yes') AS attrition_count
  FROM ({VALID_EMPLOYEES_SQL}) GROUP BY 1)
SELECT value, count, attrition_count, attrition_count / count AS attrition_rate,
       CAST(ROW_NUMBER() OVER (ORDER BY attrition_count / count DESC, value) AS INTEGER) AS rank
FROM g
"""


def rate_by_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition rate per value of the seven dashboard grouping columns, in one pass."""
    return seg.rate_by_all_groups(_valid(spark, data_dir))


RATE_BY_ALL_GROUPS_SQL = f"""
WITH v AS ({VALID_EMPLOYEES_SQL}),
u AS (
  SELECT 'Department' AS "column", CAST(Department AS VARCHAR) AS value, Attrition FROM v UNION ALL
  SELECT 'Job_Role', CAST(Job_Role AS VARCHAR), Attrition FROM v UNION ALL
  SELECT 'Gender', CAST(Gender AS VARCHAR), Attrition FROM v UNION ALL
  SELECT 'Marital_Status', CAST(Marital_Status AS VARCHAR), Attrition FROM v UNION ALL
  SELECT 'Overtime', CAST(Overtime AS VARCHAR), Attrition FROM v UNION ALL
  SELECT 'Job_Level', CAST(Job_Level AS VARCHAR), Attrition FROM v UNION ALL
  SELECT 'Performance_Rating', CAST(Performance_Rating AS VARCHAR), Attrition FROM v)
SELECT "column", value, COUNT(*) AS count, COUNT(*) FILTER (WHERE Attrition = 'Yes') AS attrition_count,
       (COUNT(*) FILTER (WHERE Attrition = 'Yes')) / COUNT(*) AS attrition_rate
FROM u GROUP BY "column", value
"""


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and rates by department and by job role."""
    return seg.segment_summary(_valid(spark, data_dir))


SEGMENT_SUMMARY_SQL = f"""
WITH v AS ({VALID_EMPLOYEES_SQL}),
g AS (
  SELECT 'Department' AS segment_type, Department AS value, COUNT(*) AS total,
         COUNT(*) FILTER (WHERE Attrition = 'Yes') AS leavers FROM v GROUP BY Department
  UNION ALL
  SELECT 'Job_Role', Job_Role, COUNT(*), COUNT(*) FILTER (WHERE Attrition = 'Yes') FROM v GROUP BY Job_Role)
SELECT segment_type, value, total, leavers, total - leavers AS retained,
       leavers / total AS attrition_rate, (total - leavers) / total AS retention_rate,
       CAST(ROW_NUMBER() OVER (PARTITION BY segment_type
            ORDER BY CASE WHEN segment_type = 'Department' THEN leavers ELSE total END DESC, value) AS INTEGER) AS rank
FROM g
"""


def staff_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median age, tenure and income, overtime share and four survey means."""
    return seg.staff_kpis(_valid(spark, data_dir))


STAFF_KPIS_SQL = f"""
SELECT CAST(median(Age) AS DOUBLE) AS median_age,
       CAST(median(Years_at_Company) AS DOUBLE) AS median_tenure,
       CAST(median(Monthly_Income) AS DOUBLE) AS median_income,
       AVG(CASE WHEN Overtime = 'Yes' THEN 1.0 ELSE 0.0 END) AS overtime_share,
       AVG(Job_Satisfaction) AS avg_job_satisfaction,
       AVG(Work_Life_Balance) AS avg_work_life_balance,
       AVG(Relationship_with_Manager) AS avg_relationship_with_manager,
       AVG(Job_Involvement) AS avg_job_involvement
FROM ({VALID_EMPLOYEES_SQL})
"""


def counts_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value and outcome for overtime, survey scales and categories."""
    return seg.counts_by_outcome(_valid(spark, data_dir))


def _union_text(columns, extra: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, {extra} FROM v" for c in columns
    )


COUNTS_BY_OUTCOME_SQL = f"""
WITH v AS ({VALID_EMPLOYEES_SQL}),
u AS ({_union_text(seg.OUTCOME_COUNT_COLUMNS, 'Attrition AS attrition')})
SELECT "column", value, attrition, COUNT(*) AS count FROM u GROUP BY "column", value, attrition
"""


def means_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each survey scale for leavers and stayers."""
    return seg.means_by_outcome(_valid(spark, data_dir))


MEANS_BY_OUTCOME_SQL = f"""
WITH v AS ({VALID_EMPLOYEES_SQL})
""" + " UNION ALL ".join(
    f"SELECT Attrition AS attrition, '{c}' AS \"column\", AVG({c}) AS mean FROM v GROUP BY Attrition"
    for c in seg.SURVEY_SCALES
)


def stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and deviation per outcome of eleven columns, and of income per job level."""
    return seg.stats_by_group(_valid(spark, data_dir))


STATS_BY_GROUP_SQL = f"""
WITH v AS ({VALID_EMPLOYEES_SQL})
""" + " UNION ALL ".join(
    f"SELECT 'Attrition' AS grouping, Attrition AS group_value, '{c}' AS \"column\", round_even(AVG({c}), 2) AS mean, "
    f"round_even(CAST(median({c}) AS DOUBLE), 2) AS median, round_even(stddev_samp({c}), 2) AS std FROM v GROUP BY Attrition"
    for c in seg.OUTCOME_STAT_COLUMNS
) + """ UNION ALL SELECT 'Job_Level', CAST(Job_Level AS VARCHAR), 'Monthly_Income', round_even(AVG(Monthly_Income), 2),
 round_even(CAST(median(Monthly_Income) AS DOUBLE), 2), round_even(stddev_samp(Monthly_Income), 2) FROM v GROUP BY Job_Level"""


def rate_crosstab(spark: SparkSession, data_dir: str, x: str = "Department", y: str = "Job_Role") -> DataFrame:
    """Attrition percentage for each occurring (x, y) pair."""
    return seg.rate_crosstab(_valid(spark, data_dir), x, y)


RATE_CROSSTAB_SQL = f"""
SELECT CAST(Department AS VARCHAR) AS x_value, CAST(Job_Role AS VARCHAR) AS y_value, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE Attrition = 'Yes') AS attrited,
       round_even(100.0 * (COUNT(*) FILTER (WHERE Attrition = 'Yes')) / COUNT(*), 1) AS attrition_pct
FROM ({VALID_EMPLOYEES_SQL}) GROUP BY 1, 2
"""


def histogram(spark: SparkSession, data_dir: str, column: str = "Average_Hours_Worked_Per_Week", nbins: int = 20) -> DataFrame:
    """Equal-width bin counts, overall and per outcome on shared bins."""
    return seg.histogram(_valid(spark, data_dir), column, nbins)


HISTOGRAM_SQL = f"""
WITH v AS ({VALID_EMPLOYEES_SQL}),
r AS (SELECT MIN(Average_Hours_Worked_Per_Week)::DOUBLE AS lo, MAX(Average_Hours_Worked_Per_Week)::DOUBLE AS hi FROM v),
b AS (
  SELECT Attrition AS series,
         CASE WHEN hi = lo THEN 1 ELSE LEAST(20, 1 + FLOOR((Average_Hours_Worked_Per_Week - lo) * 20 / (hi - lo)))::INTEGER END AS bin
  FROM v, r),
s AS (SELECT 'all' AS series UNION SELECT DISTINCT Attrition FROM v),
grid AS (SELECT series, bin::INTEGER AS bin, lo, hi FROM s, r, range(1, 21) t(bin)),
c AS (SELECT series, bin, COUNT(*) AS n FROM b GROUP BY ALL
      UNION ALL SELECT 'all', bin, COUNT(*) FROM b GROUP BY bin)
SELECT g.series, g.bin, lo + (g.bin - 1) * (hi - lo) / 20 AS bin_lo, lo + g.bin * (hi - lo) / 20 AS bin_hi,
       COALESCE(c.n, 0)::BIGINT AS count
FROM grid g LEFT JOIN c ON g.series = c.series AND g.bin = c.bin
"""


def _box_sql(q_expr: str) -> str:
    return f"""
WITH v AS ({VALID_EMPLOYEES_SQL}),
rows AS (
  SELECT 'Attrition' AS grouping, NULL::VARCHAR AS department, Attrition AS attrition, Monthly_Income::DOUBLE AS v FROM v
  UNION ALL
  SELECT 'Department,Attrition', Department, Attrition, Monthly_Income::DOUBLE FROM v),
q AS (
  SELECT grouping, department, attrition, COUNT(*) AS n, {q_expr}
  FROM rows GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.grouping, f.department, f.attrition, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       MIN(r.v) FILTER (WHERE r.v >= f.lower_fence) AS whisker_low,
       MAX(r.v) FILTER (WHERE r.v <= f.upper_fence) AS whisker_high,
       COUNT(*) FILTER (WHERE r.v < f.lower_fence OR r.v > f.upper_fence) AS outliers
FROM f JOIN rows r ON f.grouping = r.grouping AND f.department IS NOT DISTINCT FROM r.department
     AND f.attrition = r.attrition
GROUP BY ALL
"""


def box_stats(spark: SparkSession, data_dir: str, column: str = "Monthly_Income") -> DataFrame:
    """Box-plot statistics per outcome and per department and outcome."""
    return seg.box_stats(_valid(spark, data_dir), column)


BOX_STATS_SQL = _box_sql(
    "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3"
)


def approx_box_stats(spark: SparkSession, data_dir: str, column: str = "Monthly_Income") -> DataFrame:
    """Box-plot statistics with sketch quartiles, for tables too large for exact ones."""
    return seg.approx_box_stats(_valid(spark, data_dir), column)


def box_outliers(spark: SparkSession, data_dir: str, column: str = "Monthly_Income") -> DataFrame:
    """Rows beyond their outcome group's box-plot fences."""
    return seg.box_outliers(_valid(spark, data_dir), column)


BOX_OUTLIERS_SQL = f"""
WITH v AS ({VALID_EMPLOYEES_SQL}),
q AS (SELECT Attrition, quantile_cont(Monthly_Income, 0.25) AS q1, quantile_cont(Monthly_Income, 0.75) AS q3
      FROM v GROUP BY Attrition),
f AS (SELECT Attrition, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT v.Employee_ID, v.Attrition AS attrition, v.Monthly_Income::DOUBLE AS value,
       CASE WHEN v.Monthly_Income < f.lo THEN 'low' ELSE 'high' END AS side
FROM v JOIN f USING (Attrition)
WHERE v.Monthly_Income < f.lo OR v.Monthly_Income > f.hi
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of the outcome and each category column, most frequent first."""
    return seg.value_counts(_valid(spark, data_dir))


VALUE_COUNTS_SQL = f"""
WITH v AS ({VALID_EMPLOYEES_SQL}),
u AS ({_union_text(seg.VALUE_COUNT_COLUMNS, '1 AS one')}),
g AS (SELECT "column", value, COUNT(*) AS count FROM u GROUP BY "column", value)
SELECT "column", value, count,
       CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS INTEGER) AS rank
FROM g
"""


# ---- profiling of the table as stored ----

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, distinct and missing values, and uniqueness of every stored column."""
    return prof.column_profile(read_employees(spark, data_dir))


COLUMN_PROFILE_SQL = "WITH e AS (SELECT * FROM employees), n AS (SELECT COUNT(*) AS rows FROM e)\n" + " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS \"column\", '{t}' AS data_type, COUNT(DISTINCT {c}) AS distinct_count, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS missing_count, 100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*) AS missing_pct, "
    f"COUNT(DISTINCT {c}) = COUNT(*) AS is_unique FROM e"
    for i, (c, t) in enumerate(EMPLOYEES.columns)
)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile with approximate distinct counts."""
    return prof.approx_column_profile(read_employees(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully repeated rows and repeated ids of the stored table."""
    return prof.duplicate_rows(read_employees(spark, data_dir))


DUPLICATE_ROWS_SQL = f"""
WITH d AS (SELECT {', '.join(EMPLOYEES.names)}, COUNT(*) AS copies FROM employees GROUP BY ALL),
i AS (SELECT Employee_ID, COUNT(*) AS variants, SUM(copies) AS rows FROM d GROUP BY Employee_ID)
SELECT SUM(rows)::BIGINT AS rows, SUM(variants)::BIGINT AS distinct_rows, (SUM(rows) - SUM(variants))::BIGINT AS duplicate_rows,
       COUNT(*) AS distinct_ids, (SUM(rows) - COUNT(*))::BIGINT AS repeated_ids,
       COUNT(*) FILTER (WHERE variants >= 2) AS conflicting_ids
FROM i
"""


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the tenure rule or a numeric column's range."""
    return prof.rule_violations(read_employees(spark, data_dir))


def _rule_sql(name: str, cond: str) -> str:
    return (
        f"SELECT '{name}' AS rule, COUNT(*) FILTER (WHERE {cond}) AS violations, "
        f"(COUNT(*) FILTER (WHERE {cond})) / COUNT(*) AS share, "
        f"COALESCE((SELECT list(Employee_ID ORDER BY Employee_ID) FROM (SELECT DISTINCT Employee_ID FROM employees "
        f"WHERE {cond} ORDER BY Employee_ID LIMIT 5)), []::BIGINT[]) AS example_ids FROM employees"
    )


RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    [_rule_sql("role_tenure_anomaly", "Years_in_Current_Role > Years_at_Company")]
    + [
        _rule_sql(f"{c}_range", f"({c} < {EMPLOYEES.domains[c][0]} OR {c} > {EMPLOYEES.domains[c][1]})")
        for c in EMPLOYEES.numeric_inputs
    ]
)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric column with the outcome."""
    return prof.target_correlation(_valid(spark, data_dir))


TARGET_CORRELATION_SQL = f"""
WITH v AS (SELECT *, CASE WHEN Attrition = 'Yes' THEN 1.0 ELSE 0.0 END AS y FROM ({VALID_EMPLOYEES_SQL})),
r AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CASE WHEN stddev_samp({c}) = 0 OR stddev_samp(y) = 0 THEN NULL "
    f"ELSE covar_samp({c}, y) / (stddev_samp({c}) * stddev_samp(y)) END AS r FROM v"
    for c in EMPLOYEES.numeric_inputs
) + """)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY abs(r) DESC NULLS LAST, "column") AS INTEGER) AS rank, "column", r, abs(r) AS abs_r FROM r
"""


DESCRIBE_COLUMNS = tuple(EMPLOYEES.numeric_inputs) + ENGINEERED


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, deviation, min, quartiles and max of numeric and engineered columns."""
    return prof.describe_numeric(feat.build_features(_valid(spark, data_dir)), list(DESCRIBE_COLUMNS))


DESCRIBE_NUMERIC_SQL = f"WITH v AS ({FEATURED_EMPLOYEES_SQL})\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", COUNT({c}) AS count, AVG({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
    f"MIN({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS p75, MAX({c})::DOUBLE AS max FROM v"
    for c in DESCRIBE_COLUMNS
)
