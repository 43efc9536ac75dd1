"""Reading a table from headed CSV exports whose files may list the columns in different orders.

Types are declared, never inferred. An empty field is a null, a quoted empty field an empty text, and
quoted text keeps its line breaks, quotes, backslashes and outer white space. Because a record may
span lines, a file is read by one task; large exports should come in many files.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import EMPLOYEES, TableSpec
from .validated import set_aside, with_reason

#: What an empty field reads as before it becomes a null; a quoted empty field does not.
NO_VALUE = "\x00"
OPTIONS = {
    "header": True, "multiLine": True, "escape": '"', "nullValue": NO_VALUE, "emptyValue": "", "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "columnNameOfCorruptRecord": "record",
}


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` grouped by their header line; only first lines are read."""

    def header(file: str) -> tuple[str, ...]:
        line = spark.read.text(file).head()
        return tuple(next(csv.reader([line.value.lstrip("\ufeff")]))) if line and line.value else ()

    found, files = defaultdict(list), spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, names in zip(files, pool.map(header, files), strict=True):
            if names:
                found[names].append(file)
    return dict(found)


def read_csv_export(spark: SparkSession, path: str, spec: TableSpec = EMPLOYEES) -> DataFrame:
    """Every record of the files: the declared columns, and ``record``, the raw text of a record that
    doesn't fit them (null for one that does). Columns that are not declared are left out. A file
    without a required column fails the read, as does a missing path."""
    types, parts = {f.name: f.dataType for f in spec.schema().fields}, []
    for names, files in files_by_header(spark, path).items():
        missing = [c for c in types if c not in names]
        if missing:
            raise ValueError(f"{files[0]}: required columns missing: {missing}")
        stored = [T.StructField(c, types.get(c, T.StringType())) for c in names]
        schema = T.StructType([*stored, T.StructField("record", T.StringType())])
        parts.append(spark.read.options(**OPTIONS).schema(schema).csv(files).select(*spec.names, "record"))
    if not parts:
        raise ValueError(f"{path}: no file with a header")
    return reduce(DataFrame.unionByName, parts)


def load_csv_export(
    spark: SparkSession, path: str, spec: TableSpec = EMPLOYEES, out_dir: str | None = None
) -> tuple[DataFrame, DataFrame, str]:
    """Validates CSV exports like any other source: (validated rows, quarantined records, folder).

    A record that doesn't fit the declared columns is quarantined as 'malformed' with its raw text.
    """
    rows = read_csv_export(spark, path, spec)
    malformed = F.when(F.col("record").isNotNull(), F.lit("malformed"))
    judged = with_reason(rows, spec, ["record"]).withColumn("reason", F.coalesce(malformed, "reason"))
    return set_aside(judged, spec, out_dir)
