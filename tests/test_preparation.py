import pytest
from pyspark.sql import functions as F

from retainlab.operators import encoding as E
from retainlab.plans import preparation as p

from .oracle import assert_matches

CASES = [
    (p.load_validated, p.LOAD_VALIDATED_SQL),
    (p.schema_contract, p.SCHEMA_CONTRACT_SQL),
    (p.role_tenure_anomaly, p.ROLE_TENURE_ANOMALY_SQL),
    (p.satisfaction_composite, p.SATISFACTION_COMPOSITE_SQL),
    (p.tenure_promotion_ratio, p.TENURE_PROMOTION_RATIO_SQL),
    (p.hours_overload, p.HOURS_OVERLOAD_SQL),
    (p.income_to_role_ratio, p.INCOME_TO_ROLE_RATIO_SQL),
    (p.build_features, p.BUILD_FEATURES_SQL),
    (p.encode_target, p.ENCODE_TARGET_SQL),
    (p.drop_columns, p.DROP_COLUMNS_SQL),
    (p.clamp_and_flag, p.CLAMP_AND_FLAG_SQL),
    (p.exclude_anomalies, p.EXCLUDE_ANOMALIES_SQL),
    (p.apply_treatment, p.APPLY_TREATMENT_SQL),
    (p.one_hot, p.ONE_HOT_SQL),
    (p.binary_encode, p.BINARY_ENCODE_SQL),
    (p.standard_scale, p.STANDARD_SCALE_SQL),
    (p.class_weights, p.CLASS_WEIGHTS_SQL),
    (p.feature_index, p.FEATURE_INDEX_SQL),
    (p.preprocess, p.PREPROCESS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_matches(query(spark, odd), odd, sql)


def test_folds_are_balanced_within_class(spark, data_root):
    odd = f"{data_root}/odd"
    out = p.stratified_folds(spark, odd)
    sizes = out.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        s = [r["count"] for r in sizes if r["label"] == label]
        assert len(s) == 5 and max(s) - min(s) <= 1


def test_encoder_layout_and_unseen_values(spark, sf):
    valid = p.read_valid_employees(spark, sf)
    terms = E.fit_encoder(valid, "clamp")
    kinds = [t.kind for t in terms]
    assert kinds == sorted(kinds, key=["onehot", "binary", "ordinal", "scaled"].index)
    assert [t.position for t in terms] == list(range(len(terms)))
    assert len(E.fit_encoder(valid, "base")) == len(terms) - 1
    assert len(E.fit_encoder(valid, "reduced")) == len(terms) - 5
    row = valid.limit(1).withColumn("Department", F.lit("Unheard Of")).withColumn("Gender", F.lit("female"))
    enc = {r["feature"]: r["value"] for r in E.encode_long(row, terms).collect()}
    assert all(v == 0.0 for f, v in enc.items() if f.startswith("Department_"))
    assert enc["Gender"] == -1.0


def test_scale_of_one_to_four(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "Age double")
    r = E.scale_stats(df, ("Age",)).first()
    assert r["mean"] == 2.5 and r["scale"] == pytest.approx(1.118034, abs=1e-6)


def test_preprocess_matches_feature_index(spark, tiny):
    idx = p.feature_index(spark, tiny)
    enc = p.preprocess(spark, tiny)
    n_valid = p.read_valid_employees(spark, tiny).count()
    assert enc.count() == n_valid * idx.count()
    scaled = enc.join(idx.filter("kind = 'scaled'"), ["position", "feature"]).groupBy("feature").agg(F.avg("value").alias("m"))
    assert all(abs(r["m"]) < 1e-9 for r in scaled.collect())
