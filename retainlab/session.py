"""Session settings and the shared folder where jobs write their tables.

Jobs write into the folder the cluster names in ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory). Each run takes a new sub-folder, so a job never removes files it did not
make in the same run. Only a local session without a checkpoint directory gets a private scratch
folder; on a cluster that setting is required, because a machine-local folder is not shared.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``cut_lineage`` has written for the innermost ``only_result``.
WRITTEN: ContextVar[list | None] = ContextVar("WRITTEN", default=None)


def builder(app_name: str = "retainlab", master: str | None = None, shuffle_partitions: int | None = None):
    """A session builder with the settings the library's plans are written for.

    AQE re-plans joins at runtime: a side is broadcast only when its measured size is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``, otherwise the join shuffles. The number of
    shuffle partitions is the cluster's unless given.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        try:
            found = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            found = None
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    scratch = tempfile.mkdtemp(prefix="retainlab-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``: under ``out_dir`` when given, else the shared root."""
    base = (out_dir or shared_root(spark) + "/tables").rstrip("/")
    return f"{base}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared checkpoint folder and reads it back.

    The result has no lineage to replay, so a lost executor re-reads these files instead of
    recomputing the work that produced them. Unlike ``checkpoint()`` on an unpersisted frame,
    the rows are computed once: the write is the only job. The table is deleted when the Spark
    driver that made it ends.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.deleteOnExit(folder)
    if (written := WRITTEN.get()) is not None:
        written.append((files, folder))
    return spark.read.schema(df.schema).parquet(path)


def only_result(make: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``make()`` as a table, like ``cut_lineage``.

    Tables that ``cut_lineage`` wrote while ``make`` ran are deleted as soon as the result is
    written, so a long job needs disk for one step at a time.
    """
    written: list = []
    try:
        outer = WRITTEN.set(written)
        try:
            found = make()
        finally:
            WRITTEN.reset(outer)
        return cut_lineage(found)
    finally:
        for files, folder in written:
            files.delete(folder, True)
