import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlab.operators import quantiles as Q
from retainlab.plans import descriptive as d
from retainlab.sources.validated import read_valid_employees


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    # made-up values: a continuous spread plus one value repeated a third of the time
    values = np.concatenate([rng.random(3000), np.full(1500, 0.4242)])
    df = spark.createDataFrame([(float(v),) for v in values], "p double")
    qs = [0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0]
    got = Q.exact_percentiles(df, "p", qs)
    assert got == pytest.approx(list(np.quantile(values, qs)), abs=1e-12)


def test_small_buckets_are_narrowed(spark, monkeypatch):
    values = np.linspace(0, 1, 2001) ** 3
    df = spark.createDataFrame([(float(v),) for v in values], "p double")
    orig = Q.kth_values
    monkeypatch.setattr(Q, "kth_values", lambda v, r, buckets=4096, small=20000: orig(v, r, buckets=8, small=10))
    got = Q.exact_percentiles(df, "p", [0.25, 0.5, 0.75])
    assert got == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])), abs=1e-12)


def test_approx_quartiles_stay_within_rank_tolerance(spark, sf):
    approx = d.approx_box_stats(spark, sf).collect()
    valid = read_valid_employees(spark, sf).select("Department", "Attrition", F.col("Monthly_Income").cast("double").alias("v")).collect()
    for row in approx:
        vals = np.array([r.v for r in valid if r.Attrition == row.attrition
                         and (row.department is None or r.Department == row.department)])
        for q, got in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            lo, hi = np.quantile(vals, [max(0.0, q - 0.001), min(1.0, q + 0.001)])
            assert lo - 1e-9 <= got <= hi + 1e-9


def test_quartiles_of_large_groups_stay_within_rank_tolerance(spark, data_root):
    from retainlab.operators.segments import approx_box_stats

    valid = read_valid_employees(spark, f"{data_root}/sf0.1")
    approx = approx_box_stats(valid).filter("n > 2000").collect()
    rows = valid.select("Department", "Attrition", F.col("Monthly_Income").cast("double").alias("v")).collect()
    assert approx
    for row in approx:
        vals = np.array([r.v for r in rows if r.Attrition == row.attrition
                         and (row.department is None or r.Department == row.department)])
        for q, got in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            lo, hi = np.quantile(vals, [q - 0.001, q + 0.001])
            assert lo - 1e-9 <= got <= hi + 1e-9
