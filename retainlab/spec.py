"""Column roles of a labelled entity table, with the employee table as the shipped preset.

Operators take column names as arguments; only this module knows the employee layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """Roles of the columns of one labelled table.

    ``columns`` is the export's column order with each column's Spark type name.
    ``domains`` gives the intended inclusive range of each numeric input.
    """

    id_column: str
    target: str
    positive: str
    negative: str
    columns: tuple[tuple[str, str], ...]
    domains: dict[str, tuple[int, int]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def numeric_inputs(self) -> list[str]:
        """Numeric columns other than the id, in table order."""
        return [c for c, t in self.columns if t == "bigint" and c != self.id_column]

    @property
    def string_inputs(self) -> list[str]:
        return [c for c, t in self.columns if t == "string" and c != self.target]

    def schema(self) -> T.StructType:
        kinds = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType()}
        return T.StructType([T.StructField(c, kinds[t], True) for c, t in self.columns])


# The employee export: 26 columns in the export's order, numbers as bigint, the rest string.
EMPLOYEE_COLUMNS = (
    ("Employee_ID", "bigint"),
    ("Age", "bigint"),
    ("Gender", "string"),
    ("Marital_Status", "string"),
    ("Department", "string"),
    ("Job_Role", "string"),
    ("Job_Level", "bigint"),
    ("Monthly_Income", "bigint"),
    ("Hourly_Rate", "bigint"),
    ("Years_at_Company", "bigint"),
    ("Years_in_Current_Role", "bigint"),
    ("Years_Since_Last_Promotion", "bigint"),
    ("Work_Life_Balance", "bigint"),
    ("Job_Satisfaction", "bigint"),
    ("Performance_Rating", "bigint"),
    ("Training_Hours_Last_Year", "bigint"),
    ("Overtime", "string"),
    ("Project_Count", "bigint"),
    ("Average_Hours_Worked_Per_Week", "bigint"),
    ("Absenteeism", "bigint"),
    ("Work_Environment_Satisfaction", "bigint"),
    ("Relationship_with_Manager", "bigint"),
    ("Job_Involvement", "bigint"),
    ("Distance_From_Home", "bigint"),
    ("Number_of_Companies_Worked", "bigint"),
    ("Attrition", "string"),
)

# Intended inclusive domains of the numeric employee inputs.
EMPLOYEE_DOMAINS = {
    "Age": (20, 59),
    "Job_Level": (1, 5),
    "Monthly_Income": (3000, 19999),
    "Hourly_Rate": (15, 99),
    "Years_at_Company": (1, 29),
    "Years_in_Current_Role": (1, 14),
    "Years_Since_Last_Promotion": (0, 9),
    "Work_Life_Balance": (1, 4),
    "Job_Satisfaction": (1, 5),
    "Performance_Rating": (1, 4),
    "Training_Hours_Last_Year": (0, 99),
    "Project_Count": (1, 9),
    "Average_Hours_Worked_Per_Week": (30, 59),
    "Absenteeism": (0, 19),
    "Work_Environment_Satisfaction": (1, 4),
    "Relationship_with_Manager": (1, 4),
    "Job_Involvement": (1, 4),
    "Distance_From_Home": (1, 49),
    "Number_of_Companies_Worked": (1, 4),
}

EMPLOYEES = TableSpec(
    id_column="Employee_ID",
    target="Attrition",
    positive="Yes",
    negative="No",
    columns=EMPLOYEE_COLUMNS,
    domains=EMPLOYEE_DOMAINS,
)

# The five engineered features, in the order they are appended.
ENGINEERED = (
    "Role_Tenure_Anomaly",
    "Satisfaction_Composite",
    "Tenure_Promotion_Ratio",
    "Hours_Overload",
    "Income_to_Role_Ratio",
)
CLAMPED = "Years_in_Current_Role_Clamped"

# Survey scales averaged into Satisfaction_Composite.
SATISFACTION_SCALES = (
    "Job_Satisfaction",
    "Work_Life_Balance",
    "Work_Environment_Satisfaction",
    "Relationship_with_Manager",
    "Job_Involvement",
)

# Inputs suspected of leaking the outcome; the reduced feature set leaves them out.
LEAKAGE_SUSPECTS = (
    "Absenteeism",
    "Training_Hours_Last_Year",
    "Performance_Rating",
    "Years_Since_Last_Promotion",
)

# Encoder layout: one-hot, binary (with fixed category lists), unscaled ordinals, scaled columns.
ONE_HOT_COLUMNS = ("Department", "Job_Role", "Marital_Status")
BINARY_LEVELS = {"Gender": ("Female", "Male"), "Overtime": ("No", "Yes")}
ORDINAL_COLUMNS = (
    "Job_Level",
    "Work_Life_Balance",
    "Job_Satisfaction",
    "Performance_Rating",
    "Work_Environment_Satisfaction",
    "Relationship_with_Manager",
    "Job_Involvement",
    "Number_of_Companies_Worked",
    "Role_Tenure_Anomaly",
)
SCALED_COLUMNS = (
    "Age",
    "Monthly_Income",
    "Hourly_Rate",
    "Years_at_Company",
    "Years_in_Current_Role",
    "Years_Since_Last_Promotion",
    "Training_Hours_Last_Year",
    "Project_Count",
    "Average_Hours_Worked_Per_Week",
    "Absenteeism",
    "Distance_From_Home",
    "Satisfaction_Composite",
    "Tenure_Promotion_Ratio",
    "Hours_Overload",
    "Income_to_Role_Ratio",
    CLAMPED,
)

# Dashboard groupings.
RATE_GROUP_COLUMNS = (
    "Department",
    "Job_Role",
    "Gender",
    "Marital_Status",
    "Overtime",
    "Job_Level",
    "Performance_Rating",
)
VALUE_COUNT_COLUMNS = ("Attrition", "Department", "Job_Role", "Marital_Status", "Gender", "Overtime")
OUTCOME_COUNT_COLUMNS = (
    "Overtime",
    "Job_Satisfaction",
    "Work_Life_Balance",
    "Work_Environment_Satisfaction",
    "Relationship_with_Manager",
    "Job_Involvement",
    "Performance_Rating",
    "Department",
    "Job_Role",
    "Job_Level",
    "Gender",
    "Marital_Status",
)
SURVEY_SCALES = (
    "Job_Satisfaction",
    "Work_Life_Balance",
    "Work_Environment_Satisfaction",
    "Relationship_with_Manager",
    "Job_Involvement",
    "Performance_Rating",
)
OUTCOME_STAT_COLUMNS = (
    "Age",
    "Monthly_Income",
    "Years_at_Company",
    "Years_in_Current_Role",
    "Years_Since_Last_Promotion",
    "Distance_From_Home",
    "Average_Hours_Worked_Per_Week",
    "Training_Hours_Last_Year",
    "Absenteeism",
    "Project_Count",
    "Number_of_Companies_Worked",
)
CROSSTAB_COLUMNS = (
    "Department",
    "Job_Role",
    "Gender",
    "Marital_Status",
    "Overtime",
    "Job_Level",
    "Performance_Rating",
    "Work_Life_Balance",
)

# Risk tiers: at or above the model's threshold is high, at or above this floor is moderate.
MODERATE_RISK_FLOOR = 0.20
DEFAULT_SCORECARD = "LR_balanced/clamp_and_flag"
