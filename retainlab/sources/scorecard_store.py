"""Saving a scorecard with its attribution baseline, and reloading both in a later job."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.scorecard import Baseline, Scorecard, load_scorecard
from .tables import SCORECARD_SCHEMA

BASELINE_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()), T.StructField("mean_value", T.DoubleType()),
    T.StructField("base_value", T.DoubleType()),
])


def save(spark: SparkSession, card: Scorecard, base: Baseline, folder: str, fitted_at=None) -> None:
    """Writes the scorecard (one row, its terms nested) and the baseline (one row per term)."""
    import datetime

    terms = [
        (t.position, t.feature, t.source, t.kind, list(t.levels) if t.levels else None, t.center, t.scale, t.coefficient)
        for t in card.terms
    ]
    when = fitted_at or datetime.datetime.now(datetime.timezone.utc)
    spark.createDataFrame(
        [(card.model_name, card.config_id, card.intercept, card.threshold, when, terms)], SCORECARD_SCHEMA
    ).write.parquet(f"{folder}/scorecard")
    spark.createDataFrame(
        [(card.model_name, t.position, t.feature, m, base.base_value) for t, m in zip(card.terms, base.means)],
        BASELINE_SCHEMA,
    ).write.parquet(f"{folder}/baseline")


def load(spark: SparkSession, folder: str) -> tuple[Scorecard, Baseline]:
    """Reloads a saved scorecard and baseline; raises if a term lacks its baseline or the reverse."""
    cards = spark.read.schema(SCORECARD_SCHEMA).parquet(f"{folder}/scorecard")
    name = cards.select("model_name").first()["model_name"]
    card = load_scorecard(cards, name)
    rows = spark.read.schema(BASELINE_SCHEMA).parquet(f"{folder}/baseline").filter(F.col("model_name") == name).collect()
    by_pos = {r["position"]: r for r in rows}
    term_pos = {t.position for t in card.terms}
    if term_pos != set(by_pos):
        raise ValueError(f"saved baseline does not match the scorecard's terms: missing {sorted(term_pos ^ set(by_pos))}")
    means = tuple(by_pos[t.position]["mean_value"] for t in card.terms)
    return card, Baseline(name, means, rows[0]["base_value"])
