import hashlib
import math
import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators.features import FittedFeatures
from churnlens.plans import customer, modeling


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


def brute_split(rows, test_size=0.2, seed=42):
    """The holdout rule written out row by row over (key, target) pairs."""
    n = len(rows)
    n_test = math.ceil(Fraction(str(test_size)) * n)
    n_train = n - n_test
    counts = {}
    for _, t in rows:
        counts[t] = counts.get(t, 0) + 1
    train = {c: n_train * k // n for c, k in counts.items()}
    rest = n_train - sum(train.values())
    for c in sorted(counts, key=lambda c: (-((n_train * counts[c]) % n), c))[:rest]:
        train[c] += 1
    out = []
    for c, k in counts.items():
        keys = sorted(
            (hashlib.md5(f"{seed}:{key}".encode()).hexdigest(), key) for key, t in rows if t == c
        )
        n_test_c = k - train[c]
        out += [(key, c, "test" if i < n_test_c else "train") for i, (_, key) in enumerate(keys)]
    return sorted(out)


def test_split_matches_rule(spark, sf):
    table = customer.customer_table(spark, sf)
    rows = [(r.customerid, r.target) for r in table.select("customerid", "target").collect()]
    got = sorted(tuple(r) for r in modeling.stratified_split(spark, sf).collect())
    assert got == brute_split(rows)


def test_split_ignores_partitioning(spark, sf):
    from churnlens.operators import split

    table = customer.customer_table(spark, sf)
    a = sorted(tuple(r) for r in split.stratified_split(table).select("customerid", "target", "split").collect())
    b = sorted(
        tuple(r) for r in split.stratified_split(table.repartition(7)).select("customerid", "target", "split").collect()
    )
    assert a == b


def test_equal_rows_are_split_without_moving_whole_rows(spark, capsys):
    from churnlens.operators import split

    rows = spark.range(20).selectExpr("'a' AS customerid", "CAST(id % 2 AS int) AS target", "repeat('x', 9) AS note")
    got = split.stratified_split(rows)
    for _ in range(2):  # every read finds the same rows on each side
        assert sorted((r.target, r.split) for r in got.collect()) == [(t, s) for t in (0, 1) for s in ["test"] * 2 + ["train"] * 8]
    got.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_folds_are_stratified(spark, sf):
    folds = modeling.stratified_cv_folds(spark, sf)
    per = {(r.fold, r.target): r["count"] for r in folds.groupBy("fold", "target").count().collect()}
    for t in (0, 1):
        sizes = [per.get((f, t), 0) for f in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1


def newton_logistic(x, y, w, iters=100):
    """Minimise 0.5 * |beta|^2 + sum w * log(1 + exp(-y' (x beta + b))), b free."""
    n, p = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(p + 1)
    pen = np.ones(p + 1)
    pen[-1] = 0.0
    ys = np.where(y == 1, 1.0, -1.0)
    for _ in range(iters):
        z = xb @ theta
        s = 1.0 / (1.0 + np.exp(ys * z))
        grad = pen * theta - xb.T @ (w * ys * s)
        h = xb.T @ (xb * (w * s * (1 - s))[:, None]) + np.diag(pen)
        step = np.linalg.solve(h, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta


def test_logistic_matches_independent_solver(spark, data_root, scratch_dir):
    sf = os.path.join(data_root, "sf0.001")
    feats = modeling.feature_table_build(spark, sf, scratch_dir).where(F.col("split") == "train")
    rows = feats.select("features", "target").collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.target for r in rows])
    n1 = int((y == 1).sum())
    n0 = len(y) - n1
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * n0))
    theta = newton_logistic(x, y, w)
    coefs = {r.position: r.coefficient for r in modeling.logistic_baseline(spark, sf).collect()}
    assert coefs[0] == pytest.approx(theta[-1], abs=1e-3, rel=1e-3)
    for i in range(x.shape[1]):
        assert coefs[i + 1] == pytest.approx(theta[i], abs=1e-3, rel=1e-3)


def test_saved_model_scores_like_the_fitted_one(spark, data_root, scratch_dir):
    sf = os.path.join(data_root, "sf0.001")
    rows = modeling.model_save_reload(spark, sf, scratch_dir).collect()
    assert rows
    assert all(abs(r.score_saved - r.score_reloaded) <= 1e-12 for r in rows)
    example = spark.read.parquet(scratch_dir + "/input_example")
    assert example.count() == 5 and "target" not in example.columns


def test_daily_scores_replace_only_their_day(spark, data_root, scratch_dir):
    from datetime import date

    sf = os.path.join(data_root, "sf0.001")
    model_dir, table = scratch_dir + "/run", scratch_dir + "/scores"
    modeling.baseline_training_run(spark, sf, model_dir)
    n = modeling.daily_batch_scoring(spark, sf, model_dir, table, date(2025, 1, 1)).count()
    modeling.daily_batch_scoring(spark, sf, model_dir, table, date(2025, 1, 2)).count()
    modeling.daily_batch_scoring(spark, sf, model_dir, table, date(2025, 1, 1)).count()
    per_day = {str(r.score_date): r["count"] for r in spark.read.parquet(table).groupBy("score_date").count().collect()}
    assert per_day == {"2025-01-01": n, "2025-01-02": n}
    assert n == customer.customer_table(spark, sf).count()


def test_champion_ranks_by_pr_auc_then_f1(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    rows = sorted(modeling.champion_selection(spark, sf).collect(), key=lambda r: r["rank"])
    assert [r.model_name for r in rows if r.is_champion] == [rows[0].model_name]
    assert {r.model_name for r in rows} == {"dummy_classifier", "logistic_regression", "mlp"}
    keys = [(-r.pr_auc, -r.f1) for r in rows]
    assert keys == sorted(keys)


def test_mlp_stops_early_on_validation_loss(spark, data_root):
    from churnlens.plans.modeling import split_table, train_mlp

    sf = os.path.join(data_root, "sf0.001")
    _, history = train_mlp(split_table(spark, sf))
    losses = [h[2] for h in history]
    best = losses.index(min(losses))
    assert len(history) <= best + 1 + 3


def test_later_folds_start_from_the_first_model(spark, monkeypatch):
    folds = spark.createDataFrame([(str(i), i % 2, i % 5 + 1) for i in range(10)], "customerid string, target int, fold int")
    starts = []

    def train(table, spec, rows, start=None):
        starts.append(start)
        return FittedFeatures(), None

    monkeypatch.setattr(modeling, "train_logistic", train)
    monkeypatch.setattr(modeling, "_scored", lambda model, held, spec: held)
    monkeypatch.setattr(modeling.models, "coefficients", lambda model, catalog: [(0, "intercept", 0.5)])
    assert modeling.score_folds(folds, 5, lambda fold, held: (fold, held.count())) == [(fold, 2) for fold in range(1, 6)]
    assert starts == [None] + [{"intercept": 0.5}] * 4
