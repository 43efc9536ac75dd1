import os

from pyspark.sql import functions as F

from retainlab.operators import explain as X
from retainlab.plans import explanation
from retainlab.sources.results import same_rows
from retainlab.sources.tables import read_table
from retainlab.streaming import profiles as stream

from .oracle import assert_matches


def test_restarts_neither_lose_nor_repeat(spark, sf, tmp_path):
    card, base, _ = explanation._card_and_baseline(spark, sf, "LR_balanced/clamp_and_flag")
    profiles = read_table(spark, sf, "profiles")
    # arrival-ordered chunks; every fourth profile is delivered again in the next chunk
    ordered = profiles.withColumn("_k", F.ntile(4).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "profile_id")))
    src = str(tmp_path / "incoming")
    os.makedirs(src)
    loc = str(tmp_path / "state")
    for k in range(1, 5):
        chunk = ordered.filter(F.col("_k") == k).drop("_k")
        again = ordered.filter((F.col("_k") == k - 1) & (F.col("profile_id") % 4 == 0)).drop("_k")
        chunk.unionByName(again).coalesce(1).write.parquet(f"{src}/part-{k}")
        q = stream.start(spark, f"{src}/*", card, base, loc, files_per_batch=1)
        q.awaitTermination()
        assert q.exception() is None
        got = stream.output(spark, loc)
        assert got.count() == got.select("profile_id").distinct().count()
    final = stream.output(spark, loc)
    batch = X.score_profiles(profiles, card, base, keep=("submitted_at", "received_at"))
    assert sorted(map(str, final.select(*batch.columns).collect())) == sorted(map(str, batch.collect()))


def test_newest_first_delivery_loses_nothing(spark, tiny, tmp_path):
    card, base, _ = explanation._card_and_baseline(spark, tiny, "LR_balanced/clamp_and_flag")
    profiles = read_table(spark, tiny, "profiles")
    middle = profiles.approxQuantile("profile_id", [0.5], 0.0)[0]
    cut = profiles.selectExpr("percentile_approx(received_at, 0.5) AS t").first().t
    src, loc = str(tmp_path / "incoming"), str(tmp_path / "state")
    for name, part in (("a", F.col("received_at") >= cut), ("b", F.col("received_at") < cut)):
        profiles.filter(part | (F.col("profile_id") == middle)).coalesce(1).write.parquet(f"{src}/{name}")
        stream.start(spark, f"{src}/*", card, base, loc, files_per_batch=1).awaitTermination()
    got = stream.output(spark, loc)
    want = X.score_profiles(profiles, card, base, keep=("submitted_at", "received_at"))
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_hourly_counts_are_corrected_by_late_profiles(spark, tiny, tmp_path):
    whole = explanation.score_profiles_window(spark, tiny, out_dir=str(tmp_path / "whole"))
    assert_matches(whole, tiny, explanation.SCORE_PROFILES_WINDOW_SQL)
    card, base, _ = explanation._card_and_baseline(spark, tiny, "LR_balanced/clamp_and_flag")
    profiles = read_table(spark, tiny, "profiles")
    src, loc = str(tmp_path / "incoming"), str(tmp_path / "state")
    cuts = profiles.selectExpr("percentile_approx(received_at, array(0.3, 0.7)) AS t").first().t
    late, middle = F.col("received_at") >= cuts[1], F.col("received_at") >= cuts[0]
    seen = []
    for name, part in (("a", late), ("b", middle), ("c", ~middle | (F.col("profile_id") % 4 == 0))):
        profiles.filter(part).coalesce(1).write.parquet(f"{src}/{name}")
        stream.start_hourly_counts(spark, f"{src}/*", card, base, loc, files_per_batch=1).awaitTermination()
        seen.append(stream.hourly_counts(spark, loc).agg(F.sum("profiles")).first()[0])
    assert seen == sorted(seen) and seen[0] < seen[-1] == profiles.select("profile_id").distinct().count()
    assert same_rows(stream.hourly_counts(spark, loc), whole)


def test_hourly_counts_are_made_by_many_tasks(spark, tiny, tmp_path):
    card, base, _ = explanation._card_and_baseline(spark, tiny, "LR_balanced/clamp_and_flag")
    query = stream.start_hourly_counts(spark, f"{tiny}/profiles.parquet", card, base, str(tmp_path))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for s in stages if (info := tracker.getStageInfo(s))]
    # Dropping copies and counting are a stage each.
    assert tasks.count(int(spark.conf.get("spark.sql.shuffle.partitions"))) >= 2
