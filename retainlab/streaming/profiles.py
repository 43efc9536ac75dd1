"""Scoring what-if profiles continuously as they arrive.

The profiles folder (or file) is read as a file stream in arrival order. Redelivered copies of a
profile are dropped by profile_id. Files may be delivered in any order and arbitrarily late, so no
watermark is set, which would discard late profiles; the state holds every id seen and lives in the
checkpoint, in RocksDB where ``session.builder`` made the session. The file sink commits
each micro-batch exactly once through its metadata log, and the checkpoint records which input
files were consumed, so a stopped and restarted query neither loses nor repeats a profile.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..operators import explain as X
from ..operators.scorecard import Baseline, Scorecard
from ..session import shared_root
from ..sources.published import publish, read_published
from ..sources.tables import PROFILE_SCHEMA


def stream_location(spark: SparkSession, source: str, model_name: str, out_dir: str | None = None,
                    job: str = "score_profiles") -> str:
    """A stable folder per job, source and model: a restart must find the same checkpoint and output."""
    tag = hashlib.sha1(f"{source}|{model_name}".encode()).hexdigest()[:16]
    base = (out_dir or shared_root(spark) + "/streams").rstrip("/")
    return f"{base}/{job}/{tag}"


def arriving(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The profiles of ``source`` as a stream, each once."""
    # Files are not skipped for their age: a late delivery keeps its old timestamp.
    reader = spark.readStream.schema(PROFILE_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = source.rstrip("/")
    if path.endswith(".parquet"):
        # A single file. Partition discovery needs the folder holding it as base path, and the
        # file source only keeps a given base path for a glob, so the name is written as a glob
        # that matches exactly this file.
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path).dropDuplicates(["profile_id"])


def run(writer: DataStreamWriter, location: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{location}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start(spark: SparkSession, source: str, card: Scorecard, base: Baseline, location: str,
          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the scoring stream from ``source`` into ``location``/output."""
    unique = arriving(spark, source, files_per_batch)
    scored = X.score_profile_rows(unique, card, base, keep=("submitted_at", "received_at"))
    writer = scored.writeStream.format("parquet").outputMode("append").option("path", f"{location}/output")
    return run(writer, location, available_now)


def start_hourly_counts(spark: SparkSession, source: str, card: Scorecard, base: Baseline, location: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts counting scored profiles per hour of submission and risk tier.

    A profile counts in its own hour however late it comes. Every batch publishes the whole table of
    counts, which has one row per hour and tier, so hours reported earlier are corrected.
    """
    scored = X.score_profile_rows(arriving(spark, source, files_per_batch), card, base, keep=("submitted_at",))
    hour = F.window("submitted_at", "1 hour")
    counts = scored.groupBy(hour.alias("hour"), "risk_label").agg(F.count(F.lit(1)).alias("profiles"))

    def store(table: DataFrame, batch: int) -> None:
        folder = f"{location}/counts/{batch}-{uuid.uuid4().hex[:8]}"
        named = table.select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "risk_label", "profiles")
        # One small file, but counted by many tasks: coalesce would put all the counting in one.
        named.repartition(1).write.parquet(f"{folder}/hourly")
        publish(table.sparkSession, folder)

    return run(counts.writeStream.outputMode("complete").foreachBatch(store), location, available_now)


def hourly_counts(spark: SparkSession, location: str) -> DataFrame:
    """The counts as last published."""
    return read_published(spark, f"{location}/counts", "hourly")


def output(spark: SparkSession, location: str) -> DataFrame:
    """The scored rows committed so far (the sink's metadata log hides uncommitted files)."""
    return spark.read.parquet(f"{location}/output")
