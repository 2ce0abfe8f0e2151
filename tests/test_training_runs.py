import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnlens.operators import models
from churnlens.plans import customer, training_runs
from churnlens.plans.modeling import load_model


def test_majority_model_saves_within_a_pipeline(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 0), (5, 1)], "id int, target int")
    fitted = models.MajorityClassifier().fit(rows)
    PipelineModel(stages=[fitted]).save(scratch_dir + "/model")
    scored = models.score_rows(PipelineModel.load(scratch_dir + "/model"), rows.drop("target"))
    assert {(r.score, r.prediction) for r in scored.collect()} == {(1.0, 1)}
    tie = models.MajorityClassifier(labelCol="y").fit(spark.createDataFrame([(0,), (1,)], "y int"))
    assert {(r.score, r.prediction) for r in models.score_rows(PipelineModel(stages=[tie]), rows).collect()} == {(0.0, 0)}


def counts_of(rows):
    """Metrics of (label, score) pairs in plain Python, pair by pair."""
    tp = sum(label and score > 0.5 for label, score in rows)
    fp = sum(not label and score > 0.5 for label, score in rows)
    pos = [s for label, s in rows if label]
    neg = [s for label, s in rows if not label]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return {
        "accuracy": (tp + len(neg) - fp) / len(rows),
        "precision": tp / (tp + fp) if tp + fp else 0.0,
        "recall": tp / len(pos),
        "f1": 2 * tp / (tp + fp + len(pos)) if tp else 0.0,
        "roc_auc": wins / (len(pos) * len(neg)),
    }


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_call_adds_its_runs_and_keeps_earlier_ones(spark, data_root, scratch_dir, name):
    sf, runs = os.path.join(data_root, name), scratch_dir + "/runs"
    first = training_runs.record_baselines(spark, sf, scratch_dir + "/a", runs)
    got = {r.model_name: r for r in first.collect()}
    before = {tuple(map(str, r)) for r in spark.read.parquet(runs).collect()}
    spark.newSession()
    training_runs.record_baselines(spark, sf, scratch_dir + "/b", runs, seed=7)
    after = {tuple(map(str, r)) for r in spark.read.parquet(runs).collect()}
    assert len(before) == 2 and len(after) == 4 and before < after

    table = customer.customer_table(spark, sf)
    for model_name, row in got.items():
        folder = f"{scratch_dir}/a/{model_name}"
        scores = spark.read.parquet(folder + "/test_scores").collect()
        expected = counts_of([(r.label, r.score) for r in scores])
        assert {k: row[k] for k in expected} == pytest.approx(expected)
        assert row.run_name == "baseline-" + model_name and row.n_rows == table.count() and row.n_features == 48
        # The saved model takes raw columns, as in its stored example.
        example = spark.read.parquet(folder + "/input_example")
        assert example.count() == 5 and models.score_rows(load_model(folder), example).count() == 5
        cells = spark.read.json(folder + "/confusion_matrix").agg(F.sum("n")).first()[0]
        assert cells == len(scores)
        assert spark.read.json(folder + "/manifest").first()["dataset_version"] == row.dataset_version
    majority = got["dummy_classifier"]
    assert (majority.recall, majority.roc_auc) == (0.0, 0.5)
    kept = {r.model_name: r.parameters for r in spark.read.parquet(runs).collect()}
    assert kept["dummy_classifier"]["constantClass"] == "0" and float(kept["logistic_regression"]["regParam"]) > 0


def test_unknown_baseline_is_an_error(spark):
    with pytest.raises(ValueError, match="unknown model"):
        training_runs.fit_baseline(spark.range(1), None, "forest")
