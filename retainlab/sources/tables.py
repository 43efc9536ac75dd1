"""Reading the project's tables with declared schemas.

A declared schema keeps the types fixed whatever a file's writer chose, and a missing required
column fails the read instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..spec import EMPLOYEES, TableSpec

EMPLOYEE_SCHEMA = EMPLOYEES.schema()

_PROFILE_INPUTS = [f for f in EMPLOYEE_SCHEMA.fields if f.name not in ("Employee_ID", "Attrition")]
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        *_PROFILE_INPUTS,
    ]
)

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType(), False),
        T.StructField("Employee_ID", T.LongType(), False),
        T.StructField("config_id", T.LongType(), False),
        T.StructField("split", T.StringType(), False),
        T.StructField("fold", T.IntegerType(), True),
        T.StructField("label", T.IntegerType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampType(), False),
        T.StructField("logged_at", T.TimestampType(), False),
    ]
)

MODEL_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("config_id", T.LongType(), False),
        T.StructField("model_name", T.StringType(), False),
        T.StructField("family", T.StringType(), False),
        T.StructField("treatment", T.StringType(), False),
        T.StructField("imbalance_strategy", T.StringType(), False),
        T.StructField("feature_set", T.StringType(), False),
    ]
)

TERM_TYPE = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("levels", T.ArrayType(T.StringType())),
        T.StructField("center", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)

SCORECARD_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType(), False),
        T.StructField("config_id", T.LongType(), False),
        T.StructField("intercept", T.DoubleType(), False),
        T.StructField("threshold", T.DoubleType(), False),
        T.StructField("fitted_at", T.TimestampType(), False),
        T.StructField("terms", T.ArrayType(TERM_TYPE), False),
    ]
)

SCHEMAS = {
    "employees": EMPLOYEE_SCHEMA,
    "profiles": PROFILE_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "model_catalog": MODEL_CATALOG_SCHEMA,
    "scorecards": SCORECARD_SCHEMA,
}


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``; raise if the stored data lacks one of its columns.

    The stored column list comes from the file footers only (no data is scanned).
    """
    if fmt == "parquet":
        present = set(spark.read.parquet(path).columns)
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise ValueError(f"{path}: required columns missing: {missing}")
        return spark.read.schema(_nullable(schema)).parquet(path)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise ValueError(f"{path}: required columns missing: {missing}")
        ordered = T.StructType([next(f for f in schema.fields if f.name == c) for c in header if c in schema.fieldNames()])
        if len(ordered.fields) != len(header):
            extra = [c for c in header if c not in schema.fieldNames()]
            raise ValueError(f"{path}: unexpected columns: {extra}")
        df = spark.read.option("header", True).option("mode", "FAILFAST").schema(_nullable(ordered)).csv(path)
        return df.select(*schema.fieldNames())
    raise ValueError(f"unsupported format {fmt}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the project's tables from ``data_dir``, with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), SCHEMAS[name])


def read_employees(spark: SparkSession, data_dir: str, spec: TableSpec = EMPLOYEES) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "employees"), spec.schema())
