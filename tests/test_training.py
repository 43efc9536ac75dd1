import inspect
import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from retainlab.operators.encoding import encode_wide, fit_encoder
from retainlab.plans import training
from retainlab.sources.validated import read_valid_employees


@pytest.fixture(scope="module")
def data(spark, tiny):
    return training.encoded_split(training.split_rows(spark, tiny))


def _newton(X, y, w):
    Xb = np.hstack([np.ones((len(y), 1)), X])
    beta = np.zeros(Xb.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-(Xb @ beta)))
        g = Xb.T @ (w * (p - y))
        g[1:] += beta[1:]
        H = (Xb * (w * p * (1 - p))[:, None]).T @ Xb
        H[1:, 1:] += np.eye(len(beta) - 1)
        beta -= np.linalg.solve(H, g)
    return beta


@pytest.mark.parametrize("balanced", [False, True])
def test_logistic_matches_newton(spark, tiny, balanced):
    got = {r.position: r.coefficient for r in training.fit_logistic(spark, tiny, balanced).collect()}
    rows = training.labelled_featured(spark, tiny)
    terms = fit_encoder(rows, "base")
    data = encode_wide(rows, terms, ["label"]).filter(F.forall("features", lambda x: x.isNotNull())).collect()
    X = np.array([r.features for r in data])
    y = np.array([r.label for r in data], float)
    n = len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum()))) if balanced else np.ones(n)
    beta = _newton(X, y, w)
    mine = np.array([got[-1]] + [got[i] for i in range(len(beta) - 1)])
    assert np.all(np.abs(mine - beta) <= 1e-3 * (1 + np.abs(beta)))


def made_rows(spark, n=400, n_fits=1):
    """A made-up table whose label follows the first feature; each feature has 20 equally frequent
    values."""
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.permutation(np.arange(n) % 20) for _ in range(4)]).astype(float)
    y = (x[:, 0] + rng.normal(0, 4, n) > 10).astype(int)
    rows = [(i, int(y[i]), x[i].tolist(), [float((i + f) % 3 > 0) * (1 + f) for f in range(n_fits)]) for i in range(n)]
    return x, y, spark.createDataFrame(rows, "key long, label int, features array<double>, weights array<double>")


def boosted_plainly(x, y, w, rounds, rate, depth, penalty, least):
    """Second-order boosting by trying every split of every node."""
    share = (w * y).sum() / w.sum()
    z = np.full(len(y), np.log(share / (1 - share)))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-z))
        g, h = w * (p - y), w * p * (1 - p)
        score = lambda m: g[m].sum() ** 2 / (h[m].sum() + penalty)

        def grow(rows, below, step):
            best = max(
                ((score(rows & low) + score(rows & ~low) - score(rows), -f, -cut)
                 for f in range(x.shape[1]) for cut in np.unique(x[:, f])[:-1]
                 for low in [x[:, f] <= cut] if min(h[rows & low].sum(), h[rows & ~low].sum()) >= least),
                default=(0, 0, 0),
            )
            if below == 0 or best[0] <= 1e-9:
                step[rows] = -rate * g[rows].sum() / (h[rows].sum() + penalty)
                return
            low = x[:, -best[1]] <= -best[2]
            grow(rows & low, below - 1, step)
            grow(rows & ~low, below - 1, step)

        step = np.zeros(len(y))
        grow(np.ones(len(y), bool), depth, step)
        z = z + step
    return 1 / (1 + np.exp(-z))


def test_cross_validation_summarises_its_folds(spark, tiny):
    table = training.cross_validate(spark, tiny, "LR", "exclude").toPandas()
    folds = table[table.statistic == "fold"]
    assert sorted(folds.fold) == [0, 1, 2, 3, 4]
    for metric in ("pr_auc", "roc_auc", "f1", "precision", "recall"):
        assert table[table.statistic == "mean"][metric].item() == pytest.approx(folds[metric].mean())
        assert table[table.statistic == "std"][metric].item() == pytest.approx(folds[metric].std())


def test_smote_neighbours_are_exact(spark, tiny):
    out = training.smote(spark, tiny).collect()
    orig = [r for r in out if not r.is_synthetic]
    syn = [r for r in out if r.is_synthetic]
    pos = sum(r.label for r in orig)
    assert len(syn) == (len(orig) - pos) - pos
    X = np.array([r.features for r in orig if r.label == 1])
    ids = np.array([r.Employee_ID for r in orig if r.label == 1])
    for s in syn:
        assert 0 <= s.u < 1
        ok = False
        for b in np.where(ids == s.base_id)[0]:
            d = np.sqrt(((X - X[b]) ** 2).sum(1))
            d[b] = np.inf
            fifth = np.sort(d)[4]
            for nb in np.where(ids == s.neighbour_id)[0]:
                if nb != b and d[nb] <= fifth + 1e-9 and np.allclose(X[b] + s.u * (X[nb] - X[b]), s.features):
                    ok = True
        assert ok
