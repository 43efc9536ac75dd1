"""Model fitting, cross-validation and the whole training job over the employee table.

A comparison encodes the training rows once. Folds and anomaly treatments are conditions on those
rows, so all models of a family are fitted together. The scores of each (model, treatment, fold)
are stored as they come, and a job that is run again fits only what is missing.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import outcome_label
from ..operators import features as feat
from ..operators import metrics as M
from ..operators import models as ML
from ..operators import sampling as smp
from ..operators import selection as S
from ..operators.encoding import encode_wide, fit_encoder, variant_columns
from ..operators.scorecard import Scorecard, Term, fit_baselines
from ..operators.smote import smote as add_synthetic
from ..session import cut_lineage, run_folder, shared_root
from ..sources import model_store, scorecard_store
from ..sources.ledger import Ledger
from ..sources.published import publish
from ..sources.tables import table_path
from ..sources.validated import load_validated, read_valid_employees
from ..spec import EMPLOYEES

KEEP = ["Employee_ID", "label"]


@dataclass(frozen=True)
class Config:
    """A model configuration: what is fitted, on which rows and with which features."""

    model: str
    treatment: str = "flag_only"
    feature_set: str = "full"
    smote: bool = False

    @property
    def variant(self) -> str:
        return "reduced" if self.feature_set == "reduced" else "clamp" if self.treatment == "clamp_and_flag" else "base"

    @property
    def fold(self) -> str:
        return "fold_kept" if self.treatment == "exclude" else "fold"

    @property
    def label(self) -> str:
        return self.model + ("_SMOTE" if self.smote else "")

    @property
    def strategy(self) -> str:
        return "SMOTE" if self.smote else ML.model_spec(self.model).imbalance_strategy


GRID = tuple(Config(m.name, t) for t in feat.TREATMENTS for m in ML.CATALOGUE)


def labelled_featured(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = read_valid_employees(spark, data_dir)
    return feat.build_features(valid.withColumn("label", outcome_label(F.col(EMPLOYEES.target))))


def split_rows(spark: SparkSession, data_dir: str, test_fraction: float = 0.20, seed: int = 42) -> DataFrame:
    """The labelled, featured valid rows with their seeded stratified split, written once to the
    checkpoint folder."""
    rows = labelled_featured(spark, data_dir)
    return cut_lineage(smp.stratified_split(rows, "label", test_fraction, seed))


@dataclass
class Encoded:
    """Encoded rows for every treatment: ``features`` (all inputs, the clamped role tenure among them,
    not yet scaled), ``key``, ``split``, and for training rows ``fold`` and, without the anomalous rows,
    ``fold_kept``."""

    rows: DataFrame
    terms: list[Term]

    def positions(self, variant: str) -> tuple[int, ...]:
        """The features that an encoder variant has."""
        named = {c for columns in variant_columns(variant) for c in columns}
        return tuple(t.position for t in self.terms if t.kind in ("onehot", "binary") or t.source in named)

    @property
    def scaled(self) -> list[int]:
        return [t.position for t in self.terms if t.kind == "scaled"]


def unscaled(terms: list[Term]) -> list[Term]:
    return [replace(t, center=0.0, scale=1.0) if t.kind == "scaled" else t for t in terms]


def encode_rows(rows: DataFrame, terms: list[Term], keep: list[str]) -> DataFrame:
    """``keep``, ``features`` and ``key``, which decides in which random samples a row is."""
    return encode_wide(rows, terms, keep).withColumn("key", F.xxhash64(*KEEP, "features"))


def encoded_split(split: DataFrame, k: int = 5, seed: int = 42) -> Encoded:
    """Encodes the split rows. Category levels come from training rows alone; scaling is left to each
    fit. Folds are balanced by class among all training rows and among those not anomalous."""
    train = smp.stratified_folds(split.where("split = 'train'"), "label", k, seed)
    normal = F.col("Role_Tenure_Anomaly") == 0
    kept = smp.stratified_folds(train.where(normal).withColumnRenamed("fold", "all_folds"), "label", k, seed)
    kept = kept.withColumnsRenamed({"fold": "fold_kept", "all_folds": "fold"})
    no_fold = F.lit(None).cast("int")
    folded = kept.unionByName(train.where(~normal).withColumn("fold_kept", no_fold))
    rows = folded.unionByName(split.where("split = 'test'").withColumns({"fold": no_fold, "fold_kept": no_fold}))
    terms = unscaled(fit_encoder(train, "clamp"))
    return Encoded(cut_lineage(encode_rows(rows, terms, [*KEEP, "split", "fold", "fold_kept"])), terms)


def fit_on(data: Encoded, config: Config, settings: ML.ModelSettings) -> ML.FittedModel:
    """The configuration's model on all its training rows."""
    if config.smote:
        return fit_with_synthetic(data, config, F.col(config.fold).isNotNull(), settings)
    fit = ML.Fit(ML.model_spec(config.model), F.col(config.fold).isNotNull(), data.positions(config.variant))
    return ML.fit_models(data.rows, [fit], data.scaled, settings)[0]


def fit_with_synthetic(data: Encoded, config: Config, training, settings: ML.ModelSettings) -> ML.FittedModel:
    """The configuration's model on the given training rows and synthetic minority rows.

    Neighbours are found on standardised features; the rows are then turned back, so that the model
    scores encoded rows as they are.
    """
    positions, part = data.positions(config.variant), data.rows.where(training & F.forall("features", lambda v: v.isNotNull()))
    value = lambda i: F.get("features", F.lit(i))
    stats = part.agg(*[f(value(i)).alias(f"{n}{i}") for i in data.scaled for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    center = {i: stats[f"m{i}"] or 0.0 for i in data.scaled}
    scale = {i: stats[f"s{i}"] or 1.0 for i in data.scaled}
    standard = F.array(*[(value(i) - center.get(i, 0.0)) / scale.get(i, 1.0) for i in positions])
    balanced = add_synthetic(part.select(*KEEP, standard.alias("features")), "label", "Employee_ID", seed=settings.seed)
    place = {p: i for i, p in enumerate(positions)}
    back = [
        value(place[t.position]) * scale.get(t.position, 1.0) + center.get(t.position, 0.0) if t.position in place else F.lit(0.0)
        for t in data.terms
    ]
    rows = balanced.select("label", F.array(*back).alias("features"), F.xxhash64("base_id", "u", *KEEP, "features").alias("key"))
    fit = ML.Fit(ML.unweighted(ML.model_spec(config.model)), F.lit(True), positions)
    return ML.fit_models(cut_lineage(rows), [fit], data.scaled, settings)[0]


SCORE_COLUMNS = ["model", "treatment", "feature_set", "imbalance_strategy", "fold", *KEEP, "score"]


def out_of_fold(data: Encoded, configs: list[Config], k: int, settings: ML.ModelSettings, ledger: Ledger) -> DataFrame:
    """Every training row scored by each configuration's model that was fitted without its fold.

    The scores of each configuration and fold go to the ledger; what it holds is not fitted again.
    """
    name = lambda c, fold: f"{c.label}-{c.treatment}-{c.feature_set}-{fold}"
    wanted, finished = [(c, fold) for c in configs for fold in range(k)], ledger.finished()
    missing = [(c, fold) for c, fold in wanted if name(c, fold) not in finished]

    def store(job: tuple[Config, int], model: ML.FittedModel) -> None:
        config, fold = job
        scores = model.score(data.rows.where(F.col(config.fold) == fold), KEEP)
        about = {"model": config.label, "treatment": config.treatment, "feature_set": config.feature_set,
                 "imbalance_strategy": config.strategy, "fold": fold}
        ledger.store(name(config, fold), scores.withColumns({c: F.lit(v) for c, v in about.items()}).select(*SCORE_COLUMNS))

    def fit_and_store(job: tuple[Config, int]) -> None:
        store(job, fit_with_synthetic(data, job[0], F.col(job[0].fold) != job[1], settings))

    # Few at a time: each may hold a model's trees in the driver.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for family in ("LR", "RF", "GB", "XGB"):
            jobs = [(c, fold) for c, fold in missing if not c.smote and ML.model_spec(c.model).family == family]
            fits = [ML.Fit(ML.model_spec(c.model), F.col(c.fold) != fold, data.positions(c.variant)) for c, fold in jobs]
            if fits:
                list(pool.map(store, jobs, ML.fit_models(data.rows, fits, data.scaled, settings)))
        list(pool.map(fit_and_store, [job for job in missing if job[0].smote]))
    return ledger.read([name(c, fold) for c, fold in wanted])


def summarised(scores: DataFrame) -> DataFrame:
    """Mean and sample deviation over the folds of five metrics at 0.5, per configuration."""
    groups = ["model", "treatment", "feature_set", "imbalance_strategy"]
    per_fold = S.fold_metrics(scores.where("score is not null"), [*groups, "fold"])
    return per_fold.groupBy(*groups).agg(*[f(m).alias(f"{s}_{m}") for m in S.METRICS for s, f in (("mean", F.avg), ("std", F.stddev_samp))])


def new_ledger(spark: SparkSession, job: str) -> Ledger:
    return Ledger(spark, run_folder(spark, job))


def job_ledger(split: DataFrame, k: int, settings: ML.ModelSettings) -> Ledger:
    """The ledger of all jobs that compare models on these rows with these settings."""
    rows = split.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*split.columns) % (1 << 40))).first()
    name = hashlib.sha256(repr((*rows, k, settings)).encode()).hexdigest()[:16]
    return Ledger(split.sparkSession, f"{shared_root(split.sparkSession)}/tables/model_scores/{name}")


def best_of(table: DataFrame, treatment: str = "flag_only") -> str:
    """The model with the highest mean PR-AUC under a treatment; ties go to the first name."""
    return table.where(F.col("treatment") == treatment).orderBy(F.desc("mean_pr_auc"), "model").first()["model"]


def experiment_grid(spark: SparkSession, data_dir: str, k: int = 5, settings: ML.ModelSettings = ML.ModelSettings()) -> DataFrame:
    """Cross-validated comparison of every model under every anomaly treatment, labelled by imbalance
    strategy, plus synthetic minority rows for the unweighted form of the best flag-only model."""
    split = split_rows(spark, data_dir)
    data, ledger = encoded_split(split, k), job_ledger(split, k, settings)
    table = cut_lineage(summarised(out_of_fold(data, list(GRID), k, settings, ledger)))
    resampled = Config(ML.unweighted(ML.model_spec(best_of(table))).name, smote=True)
    return table.unionByName(summarised(out_of_fold(data, [resampled], k, settings, ledger))).drop("feature_set")


def oof_scores(spark: SparkSession, data_dir: str, model: str = "LR_balanced", treatment: str = "flag_only",
               k: int = 5, settings: ML.ModelSettings = ML.ModelSettings()) -> DataFrame:
    """Every treated training row scored by the model fitted without its fold."""
    data = encoded_split(split_rows(spark, data_dir), k)
    scores = out_of_fold(data, [Config(model, treatment)], k, settings, new_ledger(spark, "oof_scores"))
    return scores.select("Employee_ID", "fold", F.col("label").cast("int").alias("label"), "score")


def cross_validate(spark: SparkSession, data_dir: str, model: str = "LR_balanced", treatment: str = "flag_only",
                   k: int = 5, settings: ML.ModelSettings = ML.ModelSettings(), smote: bool = False) -> DataFrame:
    """Per-fold PR-AUC, ROC-AUC, F1, precision and recall of one configuration at 0.5, then their
    mean and sample deviation ('mean' and 'std' rows, fold null)."""
    data = encoded_split(split_rows(spark, data_dir), k)
    config = Config(ML.unweighted(ML.model_spec(model)).name if smote else model, treatment, smote=smote)
    scores = out_of_fold(data, [config], k, settings, new_ledger(spark, "cross_validate"))
    folds = cut_lineage(S.fold_metrics(scores.where("score is not null"), ["model", "treatment", "fold"]))
    rows = folds.select("model", "treatment", F.lit("fold").alias("statistic"), F.col("fold").cast("int"), *S.METRICS)
    for name, statistic in (("mean", F.avg), ("std", F.stddev_samp)):
        over = folds.groupBy("model", "treatment").agg(*[statistic(m).alias(m) for m in S.METRICS])
        rows = rows.unionByName(over.withColumns({"statistic": F.lit(name), "fold": F.lit(None).cast("int")}))
    return rows


def cross_validate_smote(spark: SparkSession, data_dir: str, model: str = "RF", treatment: str = "flag_only",
                         k: int = 5, settings: ML.ModelSettings = ML.ModelSettings()) -> DataFrame:
    """Cross-validation with synthetic minority rows added to each fold's training part only."""
    return cross_validate(spark, data_dir, model, treatment, k, settings, smote=True)


def fit_all(spark: SparkSession, data_dir: str, model: str, settings: ML.ModelSettings) -> tuple[ML.FittedModel, list[Term]]:
    """A named model on all valid rows, and the encoder's terms."""
    rows = labelled_featured(spark, data_dir)
    terms = unscaled(fit_encoder(rows, "base"))
    encoded = cut_lineage(encode_rows(rows, terms, KEEP))
    fit = ML.Fit(ML.model_spec(model), F.lit(True), tuple(range(len(terms))))
    return ML.fit_models(encoded, [fit], [t.position for t in terms if t.kind == "scaled"], settings)[0], terms


def fit_logistic(spark: SparkSession, data_dir: str, balanced: bool = False) -> DataFrame:
    """L2-regularised logistic regression on all encoded valid rows: intercept and coefficients."""
    model, terms = fit_all(spark, data_dir, "LR_balanced" if balanced else "LR", ML.ModelSettings())
    rows = [(-1, "intercept", float(model.linear["intercept"]))]
    rows += [(t.position, t.feature, float(c)) for t, c in zip(terms, model.linear["coefficients"], strict=True)]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def feature_importances(spark: SparkSession, data_dir: str, model: str, settings: ML.ModelSettings) -> DataFrame:
    fitted, terms = fit_all(spark, data_dir, model, settings)
    rows = [(t.position, t.feature, v) for t, v in zip(terms, fitted.importances(len(terms)), strict=True)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def fit_random_forest(spark: SparkSession, data_dir: str, balanced: bool = False,
                      settings: ML.ModelSettings = ML.ModelSettings()) -> DataFrame:
    """A random forest on all encoded valid rows: its feature importances."""
    return feature_importances(spark, data_dir, "RF_balanced" if balanced else "RF", settings)


def fit_gradient_boosting(spark: SparkSession, data_dir: str, settings: ML.ModelSettings = ML.ModelSettings()) -> DataFrame:
    """Gradient-boosted trees on all encoded valid rows: their feature importances."""
    return feature_importances(spark, data_dir, "GB", settings)


def fit_weighted_boosting(spark: SparkSession, data_dir: str, positive_weight: bool = True,
                          settings: ML.ModelSettings = ML.ModelSettings()) -> DataFrame:
    """Second-order boosted trees with row and column sampling and an optional weight on positive
    rows: their feature importances."""
    return feature_importances(spark, data_dir, "XGB_balanced" if positive_weight else "XGB", settings)


def fitted_model_score(spark: SparkSession, data_dir: str, model: str = "LR_balanced", treatment: str = "flag_only",
                       settings: ML.ModelSettings = ML.ModelSettings()) -> DataFrame:
    """Fits a named model behind the encoder on the treated training rows and scores every valid
    row: probability of leaving and class at 0.5 (score >= 0.5)."""
    data = encoded_split(split_rows(spark, data_dir))
    scores = fit_on(data, Config(model, treatment), settings).score(data.rows, [*KEEP, "split"])
    return scores.select("Employee_ID", "split", F.col("label").cast("int").alias("label"),
                         F.col("score").alias("attrition_probability"), (F.col("score") >= 0.5).cast("int").alias("predicted_class"))


def smote(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The valid rows encoded by the base encoder (rows with a null feature left out) plus the
    synthetic minority rows that balance the classes."""
    rows = labelled_featured(spark, data_dir)
    terms = fit_encoder(rows, "base")
    encoded = encode_wide(rows, terms, KEEP).filter(F.forall("features", lambda x: x.isNotNull()))
    return add_synthetic(encoded, "label", "Employee_ID", seed=seed)


def scorecard_of(model: ML.FittedModel, data: Encoded, config: Config, threshold: float) -> Scorecard:
    """A fitted logistic regression as a scorecard."""
    used, terms = data.positions(config.variant), []
    for p in used:
        term, (weight, center, scale) = data.terms[p], (float(model.linear[c][p]) for c in ("coefficients", "center", "scale"))
        terms.append(replace(term, position=len(terms), coefficient=weight, **({"center": center, "scale": scale} if term.kind == "scaled" else {})))
    return Scorecard(f"{config.label}/{config.treatment}", 0, float(model.linear["intercept"]), float(threshold), tuple(terms))


def train_and_select(spark: SparkSession, data_dir: str, k: int = 5, settings: ML.ModelSettings = ML.ModelSettings(),
                     out_dir: str | None = None) -> DataFrame:
    """The whole training job.

    Validates, builds features, splits, cross-validates every model under every treatment, with
    synthetic minority rows and with the reduced features, picks the simplest model within 0.01 PR-AUC
    of the best, chooses its F1-optimal threshold on its own out-of-fold scores, refits it on all its
    training rows, evaluates it once on the untouched test rows, and saves model and results. A job
    that was stopped goes on where it was: scores that are in the ledger are not computed again.

    Returns the comparison table with the winner marked and its threshold and test metrics.
    """
    folder = run_folder(spark, "training", out_dir)
    load_validated(spark, table_path(data_dir, "employees"), EMPLOYEES, folder + "/validated")
    split = split_rows(spark, data_dir)
    data, ledger = encoded_split(split, k), job_ledger(split, k, settings)
    scores = out_of_fold(data, list(GRID), k, settings, ledger)
    best = best_of(summarised(scores))
    more = [Config(ML.unweighted(ML.model_spec(best)).name, smote=True), Config(best, feature_set="reduced")]
    scores = scores.unionByName(out_of_fold(data, more, k, settings, ledger))
    table = cut_lineage(summarised(scores))

    full = table.where("feature_set = 'full'").withColumns({"model_name": F.col("model"), "config_id": F.monotonically_increasing_id()})
    winner = S.select_winner(full).first()
    config = next(c for c in [*GRID, *more] if (c.label, c.treatment, c.feature_set) == (winner["model_name"], winner["treatment"], "full"))
    own = (F.col("model") == config.label) & (F.col("treatment") == config.treatment) & (F.col("feature_set") == "full")
    threshold = float(M.optimal_threshold(scores.where(own), ["model"], "f1").first()["optimal_threshold"])

    model = fit_on(data, config, settings)
    tested = cut_lineage(model.score(data.rows.where("split = 'test'"), KEEP).withColumn("model", F.lit(config.label)))
    ranking = M._auc_ap_from_curve(M.curve(tested, ["model"]), ["model"]).first()
    at = {"050": M.confusion(tested, ["model"], 0.5).first(), "opt": M.confusion(tested, ["model"], threshold).first()}
    M.threshold_table(tested, ["model"]).write.parquet(folder + "/test_threshold_sweep")
    model_store.save(spark, model, data.terms, threshold, folder + "/model")
    if model.linear is not None:
        card = scorecard_of(model, data, config, threshold)
        trained = feat.apply_treatment(split.where("split = 'train'"), config.treatment)
        scorecard_store.save(spark, card, fit_baselines(trained, [card])[0], folder + "/scorecard")

    found = {"threshold": threshold, "test_pr_auc": ranking["average_precision"], "test_roc_auc": ranking["roc_auc"]}
    found |= {f"test_{m}_{name}": at[name][m] for name in at for m in ("f1", "precision", "recall", "tp", "fp", "fn", "tn")}
    result = table.withColumn("selected", own).withColumns({c: F.when(own, F.lit(v)) for c, v in found.items()})
    result.write.parquet(folder + "/comparison")
    publish(spark, folder)
    return spark.read.parquet(folder + "/comparison")
