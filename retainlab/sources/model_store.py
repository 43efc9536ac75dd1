"""Saving a fitted classifier with its encoder, and reloading both in a later job."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..operators.encoding import feature_index
from ..operators.models import FittedModel, model_spec
from ..operators.scorecard import Term

LINEAR = "position int, coefficient double, center double, scale double"


def save(spark: SparkSession, model: FittedModel, terms: list[Term], threshold: float, folder: str) -> None:
    """Writes the encoder's terms, the model's name and threshold, and its coefficients or trees."""
    feature_index(spark, terms).write.parquet(f"{folder}/encoder")
    spark.createDataFrame([(model.spec.name, float(threshold))], "model string, threshold double").write.parquet(f"{folder}/model")
    if model.linear is None:
        model.table.write.parquet(f"{folder}/trees")
        return
    values = zip(*(model.linear[c].tolist() for c in ("coefficients", "center", "scale")), strict=True)
    rows = [(-1, float(model.linear["intercept"]), 0.0, 1.0)] + [(i, *v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, LINEAR).write.parquet(f"{folder}/coefficients")


def load(spark: SparkSession, folder: str) -> tuple[FittedModel, list[Term], float]:
    """The model, its encoder's terms and its threshold; raises if a coefficient is missing."""
    import numpy as np

    about = spark.read.parquet(f"{folder}/model").first()
    encoder = spark.read.parquet(f"{folder}/encoder").orderBy("position").collect()
    terms = [Term(r.position, r.feature, r.source, r.kind, tuple(r.levels) if r.levels else None, r.center, r.scale, 0.0) for r in encoder]
    spec = model_spec(about.model)
    if spec.family != "LR":
        return FittedModel(spec, None, spark.read.parquet(f"{folder}/trees")), terms, about.threshold
    rows = spark.read.schema(LINEAR).parquet(f"{folder}/coefficients").orderBy(F.col("position")).collect()
    if [r.position for r in rows] != list(range(-1, len(terms))):
        raise ValueError(f"the saved coefficients under {folder} do not match the encoder's terms")
    linear = {c: np.array([r[i] for r in rows[1:]]) for i, c in enumerate(("coefficients", "center", "scale"), 1)}
    return FittedModel(spec, linear | {"intercept": rows[0].coefficient}), terms, about.threshold
