import random

import pytest
from pyspark.sql import functions as F

from retainlab.operators import scorecard as SC
from retainlab.plans import explanation, jobs
from retainlab.sources import results, scorecard_store
from retainlab.sources.tables import read_table

from .oracle import assert_matches

CASES = [
    (jobs.result_roundtrip, jobs.RESULT_ROUNDTRIP_SQL),
    (jobs.model_roundtrip, jobs.MODEL_ROUNDTRIP_SQL),
    (jobs.dashboard_refresh, jobs.DASHBOARD_REFRESH_SQL),
    (jobs.explanation_tables, jobs.EXPLANATION_TABLES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_matches(query(spark, odd), odd, sql)


def test_roundtrip_keeps_text_nulls_and_doubles(spark, tmp_path):
    # odd text made up for the test: commas, quotes, spaces, an empty string, Unicode and a null
    rows = [("a,b", 0.1 + 0.2, 1), ('say "hi"', 1e-300, None), (" Ｓａｌｅｓ ", None, 3), ("", -0.0, 4), (None, 2.5, 5)]
    df = spark.createDataFrame(rows, "s string, x double, n int")
    back = results.roundtrip(df, str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_roundtrip_computes_the_table_once(spark, tmp_path):
    # A value that differs each time it is computed stands for sums whose last digits do.
    changing = spark.range(20).withColumn("x", F.udf(lambda: random.SystemRandom().random(), "double").asNondeterministic()())
    assert results.roundtrip(changing, str(tmp_path / "out")).count() == 20


def test_reloaded_scorecard_scores_the_same(spark, sf, tmp_path):
    card, base, valid = explanation._card_and_baseline(spark, sf, "LR_balanced/clamp_and_flag")
    scorecard_store.save(spark, card, base, str(tmp_path / "m"))
    card2, base2 = scorecard_store.load(spark.newSession(), str(tmp_path / "m"))
    assert card2 == card and base2.means == base.means and base2.base_value == base.base_value


def test_missing_term_fails_on_reload(spark, sf, tmp_path):
    card, base, _ = explanation._card_and_baseline(spark, sf, "LR_balanced/clamp_and_flag")
    short = SC.Scorecard(card.model_name, card.config_id, card.intercept, card.threshold, card.terms)
    fewer = SC.Baseline(base.model_name, base.means, base.base_value)
    scorecard_store.save(spark, short, fewer, str(tmp_path / "m"))
    partial = SC.Scorecard(card.model_name, card.config_id, card.intercept, card.threshold, card.terms[:-1])
    scorecard_store.save(spark, partial, SC.Baseline(base.model_name, base.means[:-1], base.base_value), str(tmp_path / "n"))
    import shutil
    shutil.rmtree(tmp_path / "n" / "scorecard")
    shutil.copytree(tmp_path / "m" / "scorecard", tmp_path / "n" / "scorecard")
    with pytest.raises(ValueError):
        scorecard_store.load(spark, str(tmp_path / "n"))


def test_attributions_add_up_to_log_odds(spark, sf):
    card, base, valid = explanation._card_and_baseline(spark, sf, "LR_balanced/clamp_and_flag")
    framed = SC.scored(SC.scoring_frame(valid), card).select(
        F.col("_z").alias("z"),
        F.aggregate(F.transform(SC.contributions(card, base), lambda e: e["contribution"]), F.lit(0.0), lambda a, b: a + b).alias("s"))
    worst = framed.filter("z is not null").select(F.max(F.abs(F.col("z") - F.col("s") - F.lit(base.base_value)))).first()[0]
    assert worst < 1e-9
