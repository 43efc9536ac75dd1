"""Column expressions for the engineered employee features.

Each returns a Column; nulls propagate, and divisions that would divide by zero give null
(``try_divide``) instead of failing the query under ANSI mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import CLAMPED, SATISFACTION_SCALES


def role_tenure_anomaly(role: str = "Years_in_Current_Role", company: str = "Years_at_Company") -> Column:
    """1 when role tenure exceeds company tenure, 0 otherwise (equal gives 0); null if either is null."""
    return (F.col(role) > F.col(company)).cast("int")


def satisfaction_composite(scales: tuple[str, ...] = SATISFACTION_SCALES) -> Column:
    """Mean of the non-null survey scores; null when all are null."""
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in scales])
    present = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in scales])
    return F.try_divide(total.cast("double"), present.cast("double"))


def tenure_promotion_ratio(company: str = "Years_at_Company", since: str = "Years_Since_Last_Promotion") -> Column:
    """Years at the company per year since the last promotion plus one."""
    return F.try_divide(F.col(company).cast("double"), (F.col(since) + 1).cast("double"))


def hours_overload(hours: str = "Average_Hours_Worked_Per_Week", standard: int = 40) -> Column:
    """Weekly hours above (positive) or below (negative) a standard week."""
    return F.col(hours) - F.lit(standard)


def income_to_role_ratio(income: str = "Monthly_Income", level: str = "Job_Level") -> Column:
    """Monthly income per job level; null when the level is 0."""
    return F.try_divide(F.col(income).cast("double"), F.col(level).cast("double"))


def clamped_role_tenure(role: str = "Years_in_Current_Role", company: str = "Years_at_Company") -> Column:
    """The lesser of role and company tenure; null if either is null (``least`` alone skips nulls)."""
    return F.when(F.col(role).isNull() | F.col(company).isNull(), F.lit(None)).otherwise(
        F.least(F.col(role), F.col(company))
    )


def engineered_columns() -> dict[str, Column]:
    """The five engineered features in their append order."""
    return {
        "Role_Tenure_Anomaly": role_tenure_anomaly(),
        "Satisfaction_Composite": satisfaction_composite(),
        "Tenure_Promotion_Ratio": tenure_promotion_ratio(),
        "Hours_Overload": hours_overload(),
        "Income_to_Role_Ratio": income_to_role_ratio(),
    }


def clamp_column() -> dict[str, Column]:
    return {CLAMPED: clamped_role_tenure()}
