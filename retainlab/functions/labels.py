"""Label expressions shared by reports: outcome label, risk tiers, direction of an effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import MODERATE_RISK_FLOOR

HIGH, MODERATE, LOW = "High Risk", "Moderate Risk", "Low Risk"

# Direction wording of global rankings and of per-row explanations.
GLOBAL_UP, GLOBAL_DOWN = "(+) higher attrition risk", "(-) lower attrition risk"
LOCAL_UP, LOCAL_DOWN = "(+) increases risk", "(-) decreases risk"


def outcome_label(target: Column, positive: str = "Yes", negative: str = "No") -> Column:
    """1 for exactly the positive value, 0 for exactly the negative one, null for anything else."""
    return F.when(target == positive, F.lit(1)).when(target == negative, F.lit(0)).otherwise(F.lit(None).cast("int"))


def risk_tier(probability: Column, threshold: Column | float, floor: float = MODERATE_RISK_FLOOR) -> Column:
    """'High Risk' at or above the threshold, else 'Moderate Risk' at or above the floor, else
    'Low Risk'; null for a null probability."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (
        F.when(probability.isNull(), F.lit(None).cast("string"))
        .when(probability >= t, F.lit(HIGH))
        .when(probability >= F.lit(floor), F.lit(MODERATE))
        .otherwise(F.lit(LOW))
    )


def global_direction(value: Column) -> Column:
    return F.when(value > 0, F.lit(GLOBAL_UP)).otherwise(F.lit(GLOBAL_DOWN))


def local_direction(value: Column) -> Column:
    return F.when(value > 0, F.lit(LOCAL_UP)).otherwise(F.lit(LOCAL_DOWN))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
