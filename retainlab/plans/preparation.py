"""Preparing employee rows for modelling: validation, the table contract, engineered features,
anomaly treatments, target encoding, the feature encoder, splits, folds, samples and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import features as fx
from ..functions.labels import outcome_label
from ..operators import encoding as E
from ..operators import features as feat
from ..operators import sampling as smp
from ..operators import versions
from ..session import run_folder
from ..sources.published import publish
from ..sources.tables import read_employees, table_path
from ..sources.validated import contract_checks, enforce_contract, load_validated as _load_validated
from ..sources.validated import read_valid_employees
from ..spec import CLAMPED, EMPLOYEES, LEAKAGE_SUSPECTS
from .descriptive import FEATURED_EMPLOYEES_SQL, VALID_EMPLOYEES_SQL


def load_validated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads the employee export with its declared schema, writes validated and quarantined
    tables, and returns the validated rows as written."""
    validated, _, _ = _load_validated(spark, table_path(data_dir, "employees"), EMPLOYEES, out_dir)
    return validated


LOAD_VALIDATED_SQL = VALID_EMPLOYEES_SQL


def current_employees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current record per employee, so that nobody counts twice or is in both training and test
    data; older versions go to a history table beside the current one."""
    current, history = versions.split_versions(read_valid_employees(spark, data_dir), "Employee_ID", "Years_at_Company")
    folder = run_folder(spark, "current_employees", out_dir)
    history.write.parquet(f"{folder}/history")
    current.write.parquet(f"{folder}/current")
    publish(spark, folder)
    return spark.read.parquet(f"{folder}/current")


_LATEST_FIRST = ", ".join(f"{c} DESC" for c in ["Years_at_Company", *[c for c in EMPLOYEES.names if c != "Years_at_Company"]])
CURRENT_EMPLOYEES_SQL = f"""
WITH valid AS ({VALID_EMPLOYEES_SQL}),
counted AS (SELECT *, COUNT(*) AS same FROM valid GROUP BY ALL)
SELECT * EXCLUDE (same), SUM(same) OVER (PARTITION BY Employee_ID)::BIGINT AS copies,
       COUNT(*) OVER (PARTITION BY Employee_ID) AS versions
FROM counted QUALIFY ROW_NUMBER() OVER (PARTITION BY Employee_ID ORDER BY {_LATEST_FIRST}) = 1
"""


def schema_contract(spark: SparkSession, data_dir: str, expected_rows: int | None = None,
                    enforce: bool = False) -> DataFrame:
    """One row per contract check of the employee table as stored; with ``enforce``, raises on
    the first failing check."""
    stored = spark.read.parquet(table_path(data_dir, "employees"))
    if enforce:
        enforce_contract(stored, EMPLOYEES, expected_rows)
    return contract_checks(stored, EMPLOYEES, expected_rows)


_NULL_ROWS = " OR ".join(f"{c} IS NULL" for c in EMPLOYEES.names)
SCHEMA_CONTRACT_SQL = f"""
WITH a AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE {_NULL_ROWS}) AS null_rows,
  COUNT(DISTINCT Attrition) FILTER (WHERE Attrition NOT IN ('Yes', 'No')) AS other_values,
  COUNT(*) FILTER (WHERE Attrition = 'Yes') AS n_pos, COUNT(*) FILTER (WHERE Attrition = 'No') AS n_neg FROM employees),
c AS (SELECT 1 AS check_order, 'required_columns' AS "check", 0::BIGINT AS failing FROM a UNION ALL
      SELECT 2, 'shape', 0::BIGINT FROM a UNION ALL
      SELECT 3, 'no_nulls', null_rows::BIGINT FROM a UNION ALL
      SELECT 4, 'target_values', (other_values + (n_pos = 0)::INT + (n_neg = 0)::INT)::BIGINT FROM a)
SELECT check_order::INTEGER AS check_order, "check", failing, failing = 0 AS passed,
       COALESCE(check_order = (SELECT MIN(check_order) FROM c WHERE failing > 0), FALSE) AS first_failure
FROM c
"""


def _per_row(spark: SparkSession, data_dir: str, name: str, expr) -> DataFrame:
    return read_employees(spark, data_dir).select("Employee_ID", expr.alias(name))


def role_tenure_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where role tenure exceeds company tenure, for every stored row."""
    return _per_row(spark, data_dir, "Role_Tenure_Anomaly", fx.role_tenure_anomaly())


def satisfaction_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null survey scores, for every stored row."""
    return _per_row(spark, data_dir, "Satisfaction_Composite", fx.satisfaction_composite())


def tenure_promotion_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company tenure per year since promotion plus one, for every stored row."""
    return _per_row(spark, data_dir, "Tenure_Promotion_Ratio", fx.tenure_promotion_ratio())


def hours_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly hours minus 40, for every stored row."""
    return _per_row(spark, data_dir, "Hours_Overload", fx.hours_overload())


def income_to_role_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly income per job level, for every stored row."""
    return _per_row(spark, data_dir, "Income_to_Role_Ratio", fx.income_to_role_ratio())


ROLE_TENURE_ANOMALY_SQL = "SELECT Employee_ID, CAST(Years_in_Current_Role > Years_at_Company AS INTEGER) AS Role_Tenure_Anomaly FROM employees"
_SCALES = ("Job_Satisfaction", "Work_Life_Balance", "Work_Environment_Satisfaction", "Relationship_with_Manager", "Job_Involvement")
SATISFACTION_COMPOSITE_SQL = (
    "SELECT Employee_ID, CASE WHEN " + " + ".join(f"({c} IS NOT NULL)::INT" for c in _SCALES) + " = 0 THEN NULL ELSE ("
    + " + ".join(f"COALESCE({c}, 0)" for c in _SCALES) + ")::DOUBLE / ("
    + " + ".join(f"({c} IS NOT NULL)::INT" for c in _SCALES) + ") END AS Satisfaction_Composite FROM employees"
)
TENURE_PROMOTION_RATIO_SQL = (
    "SELECT Employee_ID, CASE WHEN Years_Since_Last_Promotion + 1 = 0 THEN NULL "
    "ELSE Years_at_Company / (Years_Since_Last_Promotion + 1) END AS Tenure_Promotion_Ratio FROM employees"
)
HOURS_OVERLOAD_SQL = "SELECT Employee_ID, Average_Hours_Worked_Per_Week - 40 AS Hours_Overload FROM employees"
INCOME_TO_ROLE_RATIO_SQL = (
    "SELECT Employee_ID, CASE WHEN Job_Level = 0 THEN NULL ELSE Monthly_Income / Job_Level END AS Income_to_Role_Ratio FROM employees"
)


def _featured_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.build_features(read_valid_employees(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid rows with the five engineered features appended."""
    return _featured_valid(spark, data_dir)


BUILD_FEATURES_SQL = FEATURED_EMPLOYEES_SQL


def encode_target(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """Each distinct outcome value with its 0/1 label, row count and validity."""
    rows = read_employees(spark, data_dir)
    if enforce:
        feat.encode_target(rows, enforce=True)
    return feat.target_values(rows)


ENCODE_TARGET_SQL = """
SELECT Attrition AS attrition, CASE WHEN Attrition = 'Yes' THEN 1 WHEN Attrition = 'No' THEN 0 END::INTEGER AS label,
       COUNT(*) AS rows, Attrition IN ('Yes', 'No') IS TRUE AS valid
FROM employees GROUP BY Attrition
"""


def drop_columns(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = LEAKAGE_SUSPECTS) -> DataFrame:
    """The featured valid rows without the named columns."""
    return feat.drop_columns(_featured_valid(spark, data_dir), columns)


DROP_COLUMNS_SQL = f"SELECT * EXCLUDE ({', '.join(LEAKAGE_SUSPECTS)}) FROM ({FEATURED_EMPLOYEES_SQL})"


def clamp_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role tenure, its anomaly flag and the clamped role tenure of every valid row."""
    out = feat.clamp_and_flag(read_valid_employees(spark, data_dir))
    return out.select("Employee_ID", "Years_at_Company", "Years_in_Current_Role", "Role_Tenure_Anomaly", CLAMPED)


CLAMP_AND_FLAG_SQL = f"""
SELECT Employee_ID, Years_at_Company, Years_in_Current_Role,
       CAST(Years_in_Current_Role > Years_at_Company AS INTEGER) AS Role_Tenure_Anomaly,
       LEAST(Years_in_Current_Role, Years_at_Company) AS {CLAMPED}
FROM ({VALID_EMPLOYEES_SQL})
"""


def exclude_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows whose role tenure does not exceed company tenure."""
    out = feat.exclude_anomalies(read_valid_employees(spark, data_dir))
    return out.select("Employee_ID", "Years_at_Company", "Years_in_Current_Role", "Attrition")


EXCLUDE_ANOMALIES_SQL = f"""
SELECT Employee_ID, Years_at_Company, Years_in_Current_Role, Attrition FROM ({VALID_EMPLOYEES_SQL})
WHERE Years_in_Current_Role <= Years_at_Company
"""


def apply_treatment(spark: SparkSession, data_dir: str, treatments: tuple[str, ...] = feat.TREATMENTS) -> DataFrame:
    """The featured valid rows under each anomaly treatment."""
    out = feat.treated_union(_featured_valid(spark, data_dir), treatments)
    return out.select("treatment", "Employee_ID", "Years_in_Current_Role", "Role_Tenure_Anomaly", CLAMPED)


APPLY_TREATMENT_SQL = f"""
WITH f AS ({FEATURED_EMPLOYEES_SQL})
SELECT 'flag_only' AS treatment, Employee_ID, Years_in_Current_Role, Role_Tenure_Anomaly, NULL::BIGINT AS {CLAMPED} FROM f
UNION ALL
SELECT 'clamp_and_flag', Employee_ID, Years_in_Current_Role, Role_Tenure_Anomaly, LEAST(Years_in_Current_Role, Years_at_Company) FROM f
UNION ALL
SELECT 'exclude', Employee_ID, Years_in_Current_Role, Role_Tenure_Anomaly, NULL FROM f WHERE Role_Tenure_Anomaly = 0
"""


# ---- encoder ----

def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted one-hot levels of department, job role and marital status."""
    return E.one_hot_levels(read_valid_employees(spark, data_dir))


ONE_HOT_SQL = f"""
WITH v AS ({VALID_EMPLOYEES_SQL}),
d AS (SELECT DISTINCT 'Department' AS source, Department AS level FROM v UNION
      SELECT DISTINCT 'Job_Role', Job_Role FROM v UNION SELECT DISTINCT 'Marital_Status', Marital_Status FROM v),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source ORDER BY level) AS k FROM d)
SELECT source, level, source || '_' || level AS feature, (k - 1)::INTEGER AS level_rank FROM r WHERE k > 1
"""


def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 codes of gender and overtime by their fixed lists, -1 for other values."""
    return E.binary_codes(read_valid_employees(spark, data_dir))


BINARY_ENCODE_SQL = f"""
WITH v AS ({VALID_EMPLOYEES_SQL})
SELECT 'Gender' AS source, Gender AS value, (CASE Gender WHEN 'Female' THEN 0 WHEN 'Male' THEN 1 ELSE -1 END)::INTEGER AS code,
       COUNT(*) AS rows FROM v GROUP BY Gender
UNION ALL
SELECT 'Overtime', Overtime, (CASE Overtime WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 ELSE -1 END)::INTEGER, COUNT(*) FROM v GROUP BY Overtime
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted mean and population deviation of every scaled column."""
    return E.scale_stats(E.featured(read_valid_employees(spark, data_dir)))


STANDARD_SCALE_SQL = f"WITH v AS (SELECT *, LEAST(Years_in_Current_Role, Years_at_Company) AS {CLAMPED} FROM ({FEATURED_EMPLOYEES_SQL}))\n" + " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS feature, COUNT({c}) AS count, AVG({c}::DOUBLE) AS mean, "
    f"CASE WHEN stddev_pop({c}::DOUBLE) = 0 OR stddev_pop({c}::DOUBLE) IS NULL THEN 1.0 ELSE stddev_pop({c}::DOUBLE) END AS scale FROM v"
    for i, c in enumerate(E.SCALED_COLUMNS)
)


def feature_index(spark: SparkSession, data_dir: str, variant: str = "clamp") -> DataFrame:
    """The fitted encoder as a table of output features."""
    return E.feature_index(spark, E.fit_encoder(read_valid_employees(spark, data_dir), variant))


def preprocess(spark: SparkSession, data_dir: str, variant: str = "clamp") -> DataFrame:
    """Every valid row encoded into the model's features, one row per row and feature."""
    valid = read_valid_employees(spark, data_dir)
    return E.encode_long(valid, E.fit_encoder(valid, variant))


# ---- splits, folds, samples, weights ----

def _labelled_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = read_valid_employees(spark, data_dir)
    return valid.withColumn("label", outcome_label(F.col("Attrition")))


def stratified_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.20, seed: int = 42) -> DataFrame:
    """Seeded train/test split of the valid rows with exact class quotas."""
    out = smp.stratified_split(_labelled_valid(spark, data_dir), "label", test_fraction, seed)
    return out.select("Employee_ID", F.col("label").cast("int").alias("label"), "split")


def stratified_folds(spark: SparkSession, data_dir: str, treatment: str = "flag_only", k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded class-balanced fold of every treated featured row."""
    rows = feat.apply_treatment(feat.build_features(_labelled_valid(spark, data_dir)), treatment)
    out = smp.stratified_folds(rows, "label", k, seed)
    return out.select("Employee_ID", F.col("label").cast("int").alias("label"), "fold")


def fixed_size_sample(spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 42) -> DataFrame:
    """Seeded uniform sample of at most ``size`` valid rows."""
    return smp.fixed_size_sample(read_valid_employees(spark, data_dir), size, seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and fixed positive class weights."""
    return smp.class_weights(_labelled_valid(spark, data_dir), "label").select(
        "scheme", F.col("label").cast("int").alias("label"), "rows", "weight")


CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT CASE WHEN Attrition = 'Yes' THEN 1 ELSE 0 END AS label, COUNT(*) AS rows FROM ({VALID_EMPLOYEES_SQL}) GROUP BY 1)
SELECT 'balanced' AS scheme, label::INTEGER AS label, rows, (SELECT SUM(rows) FROM c) / (2.0 * rows) AS weight FROM c
UNION ALL
SELECT 'scale_pos_weight', label::INTEGER, rows, CASE WHEN label = 1 THEN 4.0 ELSE 1.0 END FROM c
"""


def _feature_index_sql() -> str:
    from ..spec import BINARY_LEVELS, ORDINAL_COLUMNS

    fixed = []
    for i, (c, lv) in enumerate(BINARY_LEVELS.items()):
        fixed.append(f"SELECT '{c}' AS feature, '{c}' AS source, 'binary' AS kind, ['{lv[0]}', '{lv[1]}'] AS levels, "
                     f"NULL::DOUBLE AS center, NULL::DOUBLE AS scale, {4000 + i} AS ord")
    for i, c in enumerate(ORDINAL_COLUMNS):
        fixed.append(f"SELECT '{c}', '{c}', 'ordinal', NULL::VARCHAR[], NULL::DOUBLE, NULL::DOUBLE, {5000 + i}")
    for i, c in enumerate(E.SCALED_COLUMNS):
        fixed.append(
            f"SELECT '{c}', '{c}', 'scaled', NULL::VARCHAR[], AVG({c}::DOUBLE), "
            f"CASE WHEN stddev_pop({c}::DOUBLE) = 0 OR stddev_pop({c}::DOUBLE) IS NULL THEN 1.0 "
            f"ELSE stddev_pop({c}::DOUBLE) END, {6000 + i} FROM f")
    return f"""
WITH v AS ({VALID_EMPLOYEES_SQL}),
f AS (SELECT *, LEAST(Years_in_Current_Role, Years_at_Company) AS {CLAMPED} FROM ({FEATURED_EMPLOYEES_SQL})),
d AS (SELECT DISTINCT 'Department' AS source, 1 AS so, Department AS level FROM v UNION
      SELECT DISTINCT 'Job_Role', 2, Job_Role FROM v UNION SELECT DISTINCT 'Marital_Status', 3, Marital_Status FROM v),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source ORDER BY level) AS k FROM d),
t AS (SELECT source || '_' || level AS feature, source, 'onehot' AS kind, [level] AS levels, NULL::DOUBLE AS center,
             NULL::DOUBLE AS scale, so * 1000 + k AS ord FROM r WHERE k > 1
      UNION ALL {' UNION ALL '.join(fixed)})
SELECT (ROW_NUMBER() OVER (ORDER BY ord) - 1)::INTEGER AS position, feature, source, kind, levels, center, scale FROM t
"""


# The fitted encoder (clamp variant): one-hot levels, binary lists, ordinals and scaling statistics.
FEATURE_INDEX_SQL = _feature_index_sql()


def _preprocess_sql() -> str:
    from .explanation import _encoded_sql

    return f"""
WITH t AS ({FEATURE_INDEX_SQL}),
v AS (SELECT *, LEAST(Years_in_Current_Role, Years_at_Company) AS {CLAMPED} FROM ({FEATURED_EMPLOYEES_SQL}))
SELECT v.Employee_ID, t.position, t.feature, {_encoded_sql('v', 't')} AS value FROM v, t
"""


# Every valid row encoded by the fitted encoder, one row per row and feature.
PREPROCESS_SQL = _preprocess_sql()
