"""Job results under a stable name: readers always see the tables of the last finished run.

Each run writes into a folder of its own. When all its tables are written, one small file that names
the folder is added to the job's ``published`` folder, and readers follow the newest such file. A run
that fails publishes nothing, and no run touches another's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _names(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().getName() for f in found)


def publish(spark: SparkSession, run: str) -> None:
    """Makes ``run``, a finished folder below its job's folder, the one that readers see."""
    job, _, name = run.rstrip("/").rpartition("/")
    while True:
        last = _names(spark, f"{job}/published/*")
        number = int(last[-1].split(".")[0]) + 1 if last else 1
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{job}/published/{number:012d}.{name}")
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(path):
            return


def published_run(spark: SparkSession, job: str) -> str:
    """The folder of the last run that ``job`` (a folder) published."""
    last = _names(spark, f"{job.rstrip('/')}/published/*")
    if not last:
        raise FileNotFoundError(f"{job} has published nothing yet")
    return f"{job.rstrip('/')}/{last[-1].split('.', 1)[1]}"


def read_published(spark: SparkSession, job: str, table: str) -> DataFrame:
    """A table of the last published run."""
    return spark.read.parquet(f"{published_run(spark, job)}/{table}")
