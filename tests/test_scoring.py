import os

import pytest
from pyspark.sql import functions as F

from churnlens.operators import evaluation
from churnlens.plans import scoring
from tests.oracle import assert_same, duck

NAMES = [
    "confusion_matrix",
    "classification_metrics",
    "roc_auc",
    "roc_curve",
    "pr_curve",
    "pr_auc",
    "threshold_sweep",
    "threshold_value_sweep",
    "risk_deciles",
    "retention_queue",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf, con, name):
    df = getattr(scoring, name)(spark, sf)
    assert_same(df, con, getattr(scoring, name.upper() + "_SQL"))


def test_curve_area_and_sweep_laws(spark, sf):
    auc = scoring.roc_auc(spark, sf).collect()[0].roc_auc
    pts = sorted((r.fpr, r.tpr) for r in scoring.roc_curve(spark, sf).collect())
    area, prev = 0.0, (0.0, 0.0)
    for p in pts:
        area += (p[0] - prev[0]) * (p[1] + prev[1]) / 2
        prev = p
    assert area == pytest.approx(auc, abs=1e-9)
    cm = {(r.actual, r.predicted): r.n for r in scoring.confusion_matrix(spark, sf).collect()}
    at_half = [r for r in scoring.threshold_sweep(spark, sf).collect() if r.threshold == 0.5][0]
    assert (at_half.tp, at_half.fp, at_half.tn, at_half.fn) == (cm[1, 1], cm[0, 1], cm[0, 0], cm[1, 0])


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_small_scores_against_brute_force(spark):
    # Made-up scores with ties, repeated rows and one class-absent case.
    rows = [(0.9, 1), (0.9, 0), (0.7, 1), (0.7, 1), (0.5, 0), (0.3, 1), (0.3, 0), (0.3, 0), (0.1, 0), (0.9, 1)]
    df = spark.createDataFrame(rows, "score double, label int").withColumn(
        "prediction", (F.col("score") > 0.5).cast("int")
    )
    n_pos, n_neg, auc = evaluation.roc_auc_value(df)
    assert (n_pos, n_neg) == (5, 5)
    assert auc == pytest.approx(_brute_auc(rows))
    # Monotone transform leaves the area unchanged.
    squared = df.withColumn("score", F.col("score") * F.col("score") + 3)
    assert evaluation.roc_auc_value(squared)[2] == pytest.approx(auc)
    only_pos = df.where("label = 1")
    assert evaluation.roc_auc_value(only_pos)[2] is None


def test_running_totals_across_slices(spark):
    from churnlens.operators.ordered import row_numbers, running_totals

    df = spark.range(0, 1000).withColumn("g", (F.col("id") % 7).cast("int"))
    got = running_totals(df, [F.col("id").desc()], {"s": F.col("id")}, slices=5).collect()
    by_id = {r.id: r.s for r in got}
    assert all(by_id[i] == sum(range(i, 1000)) for i in range(0, 1000, 37))
    ranks = row_numbers(df, [F.col("g"), F.col("id")], name="r").collect()
    assert sorted(r.r for r in ranks) == list(range(1, 1001))
    order = sorted(ranks, key=lambda r: r.r)
    assert [(r.g, r.id) for r in order] == sorted((r.g, r.id) for r in ranks)


def _rule(contract, tenure):
    # The documented rule, written out case by case.
    base = {"Month-to-Month": 0.6, "One Year": 0.25, "Two Year": 0.1}.get(contract, 0.4)
    if tenure is None or tenure > 24:
        factor = 0.45
    elif tenure <= 6:
        factor = 1.0
    elif tenure <= 12:
        factor = 0.85
    else:
        factor = 0.65
    return base * factor


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fallback_rule_matches_cases(spark, data_root, name):
    rows = scoring.fallback_rule_score(spark, os.path.join(data_root, name)).collect()
    assert rows
    for r in rows:
        want = _rule(r.contract, r.tenureinmonths)
        assert r.score == pytest.approx(want, abs=1e-12)
        assert r.prediction == int(want > 0.5)


def test_incremental_scores_follow_the_deciding_upsert(spark, data_root, scratch_dir):
    from churnlens.operators import changefeed as cf
    from churnlens.plans.changefeed import read_feed
    from churnlens.plans.customer import customer_table

    sf = os.path.join(data_root, "sf0.001")
    got = scoring.incremental_scoring_stream(spark, sf, scratch_dir).collect()
    latest = cf.latest_per_customer(cf.valid_messages(read_feed(spark, sf))).where("op = 'upsert'").collect()
    deciding = {r.customerid: r.update_id for r in latest}
    known = {r.customerid for r in customer_table(spark, sf).select("customerid").collect()}
    assert {r.customerid for r in got} == set(deciding)
    for r in got:
        assert r.update_id == deciding[r.customerid]
        assert r.scored_by == ("model" if r.customerid in known else "rule")
        assert 0.0 <= r.score <= 1.0
