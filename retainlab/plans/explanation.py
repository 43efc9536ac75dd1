"""Scoring and explanation reports for saved linear scorecards over the employee table and the
submitted what-if profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import explain as X
from ..operators import scorecard as SC
from ..session import run_folder
from ..sources.tables import read_table, table_path
from ..sources.validated import read_valid_employees
from ..spec import CLAMPED, DEFAULT_SCORECARD, EMPLOYEES, ENGINEERED
from .descriptive import FEATURED_EMPLOYEES_SQL


def _card_and_baseline(spark: SparkSession, data_dir: str, name: str):
    card = SC.load_scorecard(read_table(spark, data_dir, "scorecards"), name)
    valid = read_valid_employees(spark, data_dir)
    base = SC.fit_baselines(valid, [card])[0]
    return card, base, valid


def coefficient_importance(spark: SparkSession, data_dir: str, absolute: bool = True, top_n: int | None = None) -> DataFrame:
    """Each saved model's terms ranked by coefficient magnitude."""
    return X.coefficient_importance(read_table(spark, data_dir, "scorecards"), absolute, top_n)


def attribution_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Background mean of each encoded term and each model's base value."""
    cards = SC.load_scorecards(read_table(spark, data_dir, "scorecards"))
    return X.attribution_baseline(read_valid_employees(spark, data_dir), cards)


def shap_values(spark: SparkSession, data_dir: str, scorecard: str = DEFAULT_SCORECARD) -> DataFrame:
    """Exact linear attributions for every valid employee and term."""
    card, base, valid = _card_and_baseline(spark, data_dir, scorecard)
    return X.shap_values(valid, card, base)


def shap_importance(spark: SparkSession, data_dir: str, scorecard: str = DEFAULT_SCORECARD) -> DataFrame:
    """Terms ranked by mean absolute attribution over all valid employees."""
    card, base, valid = _card_and_baseline(spark, data_dir, scorecard)
    return X.shap_importance(valid, card, base)


def local_top_features(spark: SparkSession, data_dir: str, scorecard: str = DEFAULT_SCORECARD, top_n: int = 10) -> DataFrame:
    """Each valid employee's largest attributions."""
    card, base, valid = _card_and_baseline(spark, data_dir, scorecard)
    return X.local_top_features(valid, card, base, top_n)


PROFILE_INPUTS = [c for c in EMPLOYEES.names if c not in ("Employee_ID", "Attrition")]


def complete_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with all 24 inputs filled and a non-zero job level, one row per profile_id."""
    cond = F.col("Job_Level") != 0
    for c in PROFILE_INPUTS:
        cond = cond & F.col(c).isNotNull()
    return profiles.filter(cond).dropDuplicates(["profile_id"])


def local_coef_deviation(spark: SparkSession, data_dir: str, scorecard: str = DEFAULT_SCORECARD, top_n: int = 10) -> DataFrame:
    """Each complete submitted profile explained against the employee background."""
    card, base, _ = _card_and_baseline(spark, data_dir, scorecard)
    profiles = complete_profiles(read_table(spark, data_dir, "profiles"))
    return X.local_coef_deviation(profiles, card, base, top_n)


def risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid employees per risk tier under each saved scorecard and its threshold."""
    cards = SC.load_scorecards(read_table(spark, data_dir, "scorecards"))
    return X.risk_tiers(read_valid_employees(spark, data_dir), cards)


def explain_batch(spark: SparkSession, data_dir: str, scorecard: str = DEFAULT_SCORECARD) -> DataFrame:
    """Probability, tier and top three attributions of every valid employee."""
    card, base, valid = _card_and_baseline(spark, data_dir, scorecard)
    return X.explain_batch(valid, card, base)


def representative_rows(spark: SparkSession, data_dir: str, scorecard: str = DEFAULT_SCORECARD) -> DataFrame:
    """Employees nearest the 10th to 90th score percentiles with their top five attributions."""
    card, base, valid = _card_and_baseline(spark, data_dir, scorecard)
    return X.representative_rows(valid, card, base)


def score_profiles(spark: SparkSession, data_dir: str, scorecard: str = DEFAULT_SCORECARD,
                   out_dir: str | None = None) -> DataFrame:
    """Scores every submitted profile, writes the scored table into a new run folder and returns
    it as read back."""
    card, base, _ = _card_and_baseline(spark, data_dir, scorecard)
    scored = X.score_profiles(read_table(spark, data_dir, "profiles"), card, base)
    folder = run_folder(spark, "scored_profiles", out_dir)
    scored.write.parquet(folder)
    return spark.read.schema(scored.schema).parquet(folder)


# ---- the same results in SQL: rows x unnested terms, each term encoded by its kind ----

_NUMERIC_SOURCES = EMPLOYEES.numeric_inputs + list(ENGINEERED) + [CLAMPED]
_TEXT_SOURCES = EMPLOYEES.string_inputs


def _encoded_sql(row: str = "v", term: str = "t") -> str:
    num = "CASE " + " ".join(f"WHEN {term}.source = '{c}' THEN {row}.{c}::DOUBLE" for c in _NUMERIC_SOURCES) + " END"
    txt = "CASE " + " ".join(f"WHEN {term}.source = '{c}' THEN {row}.{c}" for c in _TEXT_SOURCES) + " END"
    return f"""CASE {term}.kind
      WHEN 'onehot' THEN CASE WHEN ({txt}) IS NULL THEN NULL WHEN ({txt}) = {term}.levels[1] THEN 1.0 ELSE 0.0 END
      WHEN 'binary' THEN CASE WHEN ({txt}) IS NULL THEN NULL WHEN ({txt}) = {term}.levels[1] THEN 0.0
                              WHEN ({txt}) = {term}.levels[2] THEN 1.0 ELSE -1.0 END
      WHEN 'ordinal' THEN {num}
      WHEN 'scaled' THEN (({num}) - {term}.center) / {term}.scale END"""


def _clamped(rows_sql: str) -> str:
    return (
        f"SELECT *, CASE WHEN Years_in_Current_Role IS NULL OR Years_at_Company IS NULL THEN NULL "
        f"ELSE LEAST(Years_in_Current_Role, Years_at_Company) END AS {CLAMPED} FROM ({rows_sql})"
    )


_TERMS_SQL = "SELECT model_name, intercept, threshold, UNNEST(terms, recursive := true) FROM scorecards"

# Background mean of every term of every scorecard, and each scorecard's base value.
ATTRIBUTION_BASELINE_SQL = f"""
WITH v AS ({_clamped(FEATURED_EMPLOYEES_SQL)}),
t AS ({_TERMS_SQL}),
m AS (SELECT t.model_name, t.intercept, t.position, t.feature, t.coefficient, AVG({_encoded_sql()}) AS mean_value
      FROM t, v GROUP BY ALL)
SELECT model_name, position, feature, coefficient, mean_value,
       intercept + SUM(coefficient * COALESCE(mean_value, 0)) OVER (PARTITION BY model_name) AS base_value
FROM m
"""


def _attributions_sql(card: str, rows_sql: str, id_column: str) -> str:
    return f"""
v AS (SELECT row_number() OVER () AS rid, * FROM ({_clamped(rows_sql)})),
bg AS ({_clamped(FEATURED_EMPLOYEES_SQL)}),
t AS (SELECT * FROM ({_TERMS_SQL}) WHERE model_name = '{card}'),
m AS (SELECT t.position, AVG({_encoded_sql('bg')}) AS mean_value FROM t, bg GROUP BY ALL),
e AS (SELECT v.rid, v.{id_column} AS id, t.position, t.feature, t.coefficient, t.intercept, t.threshold,
             {_encoded_sql()} AS x, m.mean_value
      FROM v, t JOIN m USING (position)),
a AS (SELECT *, coefficient * (x - mean_value) AS contribution FROM e),
sc AS (SELECT rid, ANY_VALUE(id) AS id, ANY_VALUE(threshold) AS threshold,
              ANY_VALUE(intercept) + SUM(coefficient * x) AS z, COUNT(*) FILTER (WHERE x IS NULL) AS nulls
       FROM e GROUP BY rid),
pr AS (SELECT *, CASE WHEN nulls > 0 THEN NULL ELSE z END AS log_odds,
              CASE WHEN nulls > 0 THEN NULL ELSE 1 / (1 + exp(-z)) END AS prob FROM sc),
tier AS (SELECT *, CASE WHEN prob IS NULL THEN NULL WHEN prob >= threshold THEN 'High Risk'
                        WHEN prob >= 0.2 THEN 'Moderate Risk' ELSE 'Low Risk' END AS risk_label FROM pr)"""


SHAP_VALUES_SQL = f"""
WITH {_attributions_sql(DEFAULT_SCORECARD, FEATURED_EMPLOYEES_SQL, 'Employee_ID')}
SELECT id AS Employee_ID, position, feature, x AS transformed_value, contribution AS shap_value FROM a
"""

LOCAL_TOP_FEATURES_SQL = f"""
WITH {_attributions_sql(DEFAULT_SCORECARD, FEATURED_EMPLOYEES_SQL, 'Employee_ID')},
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rid ORDER BY abs(contribution) DESC, position) AS k
      FROM a WHERE contribution IS NOT NULL)
SELECT id AS Employee_ID, k::INTEGER AS feature_rank, feature, contribution AS shap_value, abs(contribution) AS abs_shap,
       CASE WHEN contribution > 0 THEN '(+) increases risk' ELSE '(-) decreases risk' END AS direction,
       x AS transformed_value
FROM r WHERE k <= 10
"""

_PROFILE_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in PROFILE_INPUTS)
_PROFILES_FEATURED = f"""
SELECT *, CAST(Years_in_Current_Role > Years_at_Company AS INTEGER) AS Role_Tenure_Anomaly,
  (Job_Satisfaction + Work_Life_Balance + Work_Environment_Satisfaction + Relationship_with_Manager + Job_Involvement) / 5.0
    AS Satisfaction_Composite,
  CASE WHEN Years_Since_Last_Promotion + 1 = 0 THEN NULL ELSE Years_at_Company / (Years_Since_Last_Promotion + 1) END
    AS Tenure_Promotion_Ratio,
  Average_Hours_Worked_Per_Week - 40 AS Hours_Overload,
  CASE WHEN Job_Level = 0 THEN NULL ELSE Monthly_Income / Job_Level END AS Income_to_Role_Ratio
FROM (SELECT DISTINCT * FROM profiles WHERE {_PROFILE_NOT_NULL} AND Job_Level <> 0)
"""

LOCAL_COEF_DEVIATION_SQL = f"""
WITH {_attributions_sql(DEFAULT_SCORECARD, _PROFILES_FEATURED, 'profile_id')},
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rid ORDER BY abs(contribution) DESC, position) AS k FROM a)
SELECT id AS profile_id, k::INTEGER AS feature_rank, feature, coefficient AS coef, x AS transformed_value,
       mean_value AS background_mean, x - mean_value AS deviation, contribution,
       CASE WHEN contribution > 0 THEN '(+) increases risk' ELSE '(-) decreases risk' END AS direction
FROM r WHERE k <= 10
"""


def _scores_sql(card_filter: str) -> str:
    return f"""
v AS (SELECT row_number() OVER () AS rid, * FROM ({_clamped(FEATURED_EMPLOYEES_SQL)})),
t AS (SELECT * FROM ({_TERMS_SQL}) {card_filter}),
z AS (SELECT v.rid, t.model_name, ANY_VALUE(t.threshold) AS threshold,
             ANY_VALUE(t.intercept) + SUM(t.coefficient * ({_encoded_sql()})) AS log_odds,
             COUNT(*) FILTER (WHERE ({_encoded_sql()}) IS NULL) AS nulls
      FROM v, t GROUP BY v.rid, t.model_name),
p AS (SELECT *, CASE WHEN nulls > 0 THEN NULL ELSE 1 / (1 + exp(-log_odds)) END AS prob FROM z),
tier AS (SELECT *, CASE WHEN prob IS NULL THEN NULL WHEN prob >= threshold THEN 'High Risk'
                        WHEN prob >= 0.2 THEN 'Moderate Risk' ELSE 'Low Risk' END AS risk_label FROM p)"""


RISK_TIER_SQL = f"""
WITH {_scores_sql('')}
SELECT model_name, risk_label, COUNT(*) AS employees FROM tier GROUP BY ALL
"""

EXPLAIN_BATCH_SQL = f"""
WITH {_attributions_sql(DEFAULT_SCORECARD, FEATURED_EMPLOYEES_SQL, 'Employee_ID')},
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rid ORDER BY abs(contribution) DESC, position) AS k
      FROM a WHERE contribution IS NOT NULL),
w AS (SELECT rid, ANY_VALUE(id) AS id,
        COALESCE(MAX(feature) FILTER (WHERE k = 1), '') AS f1, COALESCE(MAX(feature) FILTER (WHERE k = 2), '') AS f2,
        COALESCE(MAX(feature) FILTER (WHERE k = 3), '') AS f3,
        COALESCE(MAX(contribution) FILTER (WHERE k = 1), 0.0) AS s1, COALESCE(MAX(contribution) FILTER (WHERE k = 2), 0.0) AS s2,
        COALESCE(MAX(contribution) FILTER (WHERE k = 3), 0.0) AS s3
      FROM (SELECT rid, id, k, feature, contribution FROM r UNION ALL SELECT rid, id, 99, NULL, NULL FROM a) GROUP BY rid)
SELECT tier.id AS Employee_ID, tier.prob AS attrition_probability, tier.risk_label,
       f1 AS top_feature_1, f2 AS top_feature_2, f3 AS top_feature_3, s1 AS top_shap_1, s2 AS top_shap_2, s3 AS top_shap_3
FROM w JOIN tier USING (rid)
"""

MODEL_ROUNDTRIP_SQL = f"""
WITH {_attributions_sql(DEFAULT_SCORECARD, FEATURED_EMPLOYEES_SQL, 'Employee_ID')},
b AS (SELECT ANY_VALUE(intercept) + SUM(coefficient * COALESCE(mean_value, 0)) AS base_value
      FROM (SELECT DISTINCT position, coefficient, intercept, mean_value FROM e))
SELECT id AS Employee_ID, log_odds, prob AS attrition_probability, b.base_value FROM tier, b
"""

REPRESENTATIVE_ROWS_SQL = f"""
WITH {_attributions_sql(DEFAULT_SCORECARD, FEATURED_EMPLOYEES_SQL, 'Employee_ID')},
s AS (SELECT rid, id, prob, risk_label FROM tier WHERE prob IS NOT NULL),
qs AS (SELECT quantile_cont(prob, [0.1, 0.3, 0.5, 0.7, 0.9]) AS qv FROM s),
tg AS (SELECT unnest([1, 2, 3, 4, 5]) AS i, unnest([10, 30, 50, 70, 90]) AS pct, unnest(qv) AS target FROM qs),
pick AS (SELECT i, pct, arg_min(rid, (abs(prob - target), id, prob)) AS rid FROM tg, s GROUP BY i, pct),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rid ORDER BY abs(contribution) DESC, position) AS k
      FROM a WHERE contribution IS NOT NULL)
SELECT 'sample_' || pick.i || '_pct' || pick.pct AS employee_sample, s.id AS Employee_ID, s.prob AS predicted_probability,
       s.risk_label, r.k::INTEGER AS feature_rank, r.feature, r.contribution AS shap_value,
       CASE WHEN r.contribution > 0 THEN '(+) increases risk' ELSE '(-) decreases risk' END AS direction, r.x AS transformed_value
FROM pick JOIN s USING (rid) JOIN r USING (rid) WHERE r.k <= 5
"""

COEFFICIENT_IMPORTANCE_SQL = f"""
WITH t AS ({_TERMS_SQL})
SELECT model_name, ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY abs(coefficient) DESC, position)::INTEGER AS rank,
       feature, coefficient, abs(coefficient) AS abs_coef,
       CASE WHEN coefficient > 0 THEN '(+) higher attrition risk' ELSE '(-) lower attrition risk' END AS direction
FROM t
"""


def score_profiles_stream(spark: SparkSession, data_dir: str, scorecard: str = DEFAULT_SCORECARD,
                          out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Scores the profiles as a stream until everything that has arrived is consumed, then
    returns every scored row committed so far. Rerunning resumes from the checkpoint."""
    from ..streaming import profiles as stream

    card, base, _ = _card_and_baseline(spark, data_dir, scorecard)
    src = source or table_path(data_dir, "profiles")
    location = stream.stream_location(spark, src, card.model_name, out_dir)
    query = stream.start(spark, src, card, base, location)
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"profile scoring stream failed: {query.exception()}")
    return stream.output(spark, location)


def score_profiles_window(spark: SparkSession, data_dir: str, scorecard: str = DEFAULT_SCORECARD,
                          out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Counts scored profiles per hour of submission and risk tier as a stream until everything that
    has arrived is consumed. Rerunning resumes from the checkpoint."""
    from ..streaming import profiles as stream

    card, base, _ = _card_and_baseline(spark, data_dir, scorecard)
    src = source or table_path(data_dir, "profiles")
    location = stream.stream_location(spark, src, card.model_name, out_dir, "score_profiles_window")
    stream.start_hourly_counts(spark, src, card, base, location).awaitTermination()
    return stream.hourly_counts(spark, location)


_SCALES_PRESENT = " + ".join(f"({c} IS NOT NULL)::INT" for c in (
    "Job_Satisfaction", "Work_Life_Balance", "Work_Environment_Satisfaction", "Relationship_with_Manager", "Job_Involvement"))
_SCALES_SUM = " + ".join(f"COALESCE({c}, 0)" for c in (
    "Job_Satisfaction", "Work_Life_Balance", "Work_Environment_Satisfaction", "Relationship_with_Manager", "Job_Involvement"))
# Every distinct profile with the engineered features; nulls propagate, the composite skips them.
_ALL_PROFILES_FEATURED = f"""
SELECT *, CAST(Years_in_Current_Role > Years_at_Company AS INTEGER) AS Role_Tenure_Anomaly,
  CASE WHEN {_SCALES_PRESENT} = 0 THEN NULL ELSE ({_SCALES_SUM})::DOUBLE / ({_SCALES_PRESENT}) END AS Satisfaction_Composite,
  CASE WHEN Years_Since_Last_Promotion + 1 = 0 THEN NULL ELSE Years_at_Company / (Years_Since_Last_Promotion + 1) END
    AS Tenure_Promotion_Ratio,
  Average_Hours_Worked_Per_Week - 40 AS Hours_Overload,
  CASE WHEN Job_Level = 0 THEN NULL ELSE Monthly_Income / Job_Level END AS Income_to_Role_Ratio
FROM (SELECT DISTINCT * FROM profiles)
"""

# Each distinct profile scored by the production scorecard with its ten largest contributions.
SCORE_PROFILES_SQL = f"""
WITH {_attributions_sql(DEFAULT_SCORECARD, _ALL_PROFILES_FEATURED, 'profile_id')},
b AS (SELECT ANY_VALUE(intercept) + SUM(coefficient * COALESCE(mean_value, 0)) AS base_value
      FROM (SELECT DISTINCT position, coefficient, intercept, mean_value FROM e)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rid ORDER BY abs(contribution) DESC, position) AS k FROM a),
tf AS (SELECT rid, list({{'feature': feature, 'contribution': contribution,
                          'direction': CASE WHEN contribution > 0 THEN '(+) increases risk' ELSE '(-) decreases risk' END}}
                        ORDER BY k) FILTER (WHERE k <= 10) AS top FROM r GROUP BY rid)
SELECT tier.id AS profile_id, tier.prob AS attrition_probability, tier.risk_label, b.base_value,
       CASE WHEN tier.nulls > 0 THEN NULL ELSE tf.top END AS top_features
FROM tier JOIN tf USING (rid), b
"""

SCORE_PROFILES_WINDOW_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', submitted_at)) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       risk_label, COUNT(*) AS profiles
FROM ({SCORE_PROFILES_SQL}) JOIN (SELECT DISTINCT profile_id, submitted_at FROM profiles) USING (profile_id)
GROUP BY ALL
"""
