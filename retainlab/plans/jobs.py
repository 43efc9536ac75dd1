"""Jobs that write tables: result round-trips, saving and reloading a scorecard, the dashboard
refresh and the explanation tables.

Every run writes into a new folder and publishes it when all its tables are written, so a rerun
replaces what readers see (``sources.published.read_published``) without touching what an earlier
run made, and a run that fails changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import explain as X
from ..operators import scorecard as SC
from ..operators import segments as seg
from ..session import run_folder
from ..sources import results, scorecard_store
from ..sources.published import publish
from ..sources.tables import read_table, table_path
from ..sources.validated import load_validated
from ..spec import DEFAULT_SCORECARD, EMPLOYEES
from . import evaluation, explanation


def result_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cross-validation summary written as CSV and as JSON lines and read back from CSV."""
    summary = evaluation.cv_summary(spark, data_dir)
    folder = run_folder(spark, "result_roundtrip", out_dir)
    back = results.roundtrip(summary, folder)
    publish(spark, folder)
    return back


def model_roundtrip(spark: SparkSession, data_dir: str, scorecard: str = DEFAULT_SCORECARD,
                    out_dir: str | None = None) -> DataFrame:
    """Saves a scorecard and its baseline, reloads both in a separate session and scores the valid
    employees with the reloaded model: log-odds, probability and base value."""
    folder = run_folder(spark, "model_roundtrip", out_dir)
    card, base, _ = explanation._card_and_baseline(spark, data_dir, scorecard)
    scorecard_store.save(spark, card, base, folder)

    later = spark.newSession()
    card2, base2 = scorecard_store.load(later, folder)
    valid = explanation.read_valid_employees(later, data_dir)
    return SC.scored(SC.scoring_frame(valid), card2).select(
        "Employee_ID", F.col("_z").alias("log_odds"), F.col("_p").alias("attrition_probability"),
        F.lit(base2.base_value).alias("base_value"),
    )


def _write_all(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Writes the tables under ``folder`` at the same time, publishes them and returns (table_name,
    rows), counted while writing."""
    spark = next(iter(tables.values())).sparkSession

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, seen = item[0], Observation()
        item[1].observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/{name}")
        return name, seen.get["rows"]

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(write, tables.items()))
    publish(spark, folder)
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates the employees once (the validated table is written and every report reads it, so
    no report replays the raw scan) and writes every descriptive dashboard table."""
    folder = run_folder(spark, "dashboard", out_dir)
    valid, _, _ = load_validated(spark, table_path(data_dir, "employees"), EMPLOYEES, folder + "/validated")
    tables = {
        "attrition_summary": seg.attrition_summary(valid),
        "rate_by_all_groups": seg.rate_by_all_groups(valid),
        "segment_summary": seg.segment_summary(valid),
        "staff_kpis": seg.staff_kpis(valid),
        "counts_by_outcome": seg.counts_by_outcome(valid),
        "means_by_outcome": seg.means_by_outcome(valid),
        "stats_by_group": seg.stats_by_group(valid),
        "rate_crosstab": seg.rate_crosstab(valid),
        "histogram": seg.histogram(valid),
        "box_stats": seg.box_stats(valid),
        "box_outliers": seg.box_outliers(valid),
    }
    return _write_all(tables, folder)


def explanation_tables(spark: SparkSession, data_dir: str, scorecard: str = DEFAULT_SCORECARD,
                       out_dir: str | None = None) -> DataFrame:
    """Writes the coefficient ranking, attribution baseline, attribution ranking and
    representative rows of one scorecard."""
    folder = run_folder(spark, "explanation", out_dir)
    card, base, valid = explanation._card_and_baseline(spark, data_dir, scorecard)
    cards = read_table(spark, data_dir, "scorecards").filter(F.col("model_name") == scorecard)
    tables = {
        "coefficient_importance": X.coefficient_importance(cards),
        "attribution_baseline": X.attribution_baseline(valid, [card]),
        "shap_importance": X.shap_importance(valid, card, base),
        "representative_rows": X.representative_rows(valid, card, base),
    }
    return _write_all(tables, folder)


# ---- the same results in SQL ----

RESULT_ROUNDTRIP_SQL = evaluation.CV_SUMMARY_SQL
MODEL_ROUNDTRIP_SQL = explanation.MODEL_ROUNDTRIP_SQL


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM ({sql})"


def _dashboard_sql() -> str:
    from . import descriptive as d

    parts = {
        "attrition_summary": d.ATTRITION_SUMMARY_SQL, "rate_by_all_groups": d.RATE_BY_ALL_GROUPS_SQL,
        "segment_summary": d.SEGMENT_SUMMARY_SQL, "staff_kpis": d.STAFF_KPIS_SQL,
        "counts_by_outcome": d.COUNTS_BY_OUTCOME_SQL, "means_by_outcome": d.MEANS_BY_OUTCOME_SQL,
        "stats_by_group": d.STATS_BY_GROUP_SQL, "rate_crosstab": d.RATE_CROSSTAB_SQL, "histogram": d.HISTOGRAM_SQL,
        "box_stats": d.BOX_STATS_SQL, "box_outliers": d.BOX_OUTLIERS_SQL,
    }
    return " UNION ALL ".join(_count_sql(k, v) for k, v in parts.items())


# Rows written per dashboard table.
DASHBOARD_REFRESH_SQL = _dashboard_sql()

# Rows written per explanation table: one per term for three tables, 5 x 5 representative rows.
EXPLANATION_TABLES_SQL = f"""
WITH t AS (SELECT len(terms) AS n FROM scorecards WHERE model_name = '{DEFAULT_SCORECARD}')
SELECT 'coefficient_importance' AS table_name, n::BIGINT AS rows FROM t UNION ALL
SELECT 'attribution_baseline', n::BIGINT FROM t UNION ALL
SELECT 'shap_importance', n::BIGINT FROM t UNION ALL
SELECT 'representative_rows', 25::BIGINT
"""
