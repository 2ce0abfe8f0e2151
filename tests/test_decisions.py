"""Cut-offs, probabilities, budget plans and monthly performance against plain Python."""

import os
import random

import pytest
from pyspark.sql import functions as F

from churnlens.operators import evaluation
from churnlens.plans.customer import customer_table
from churnlens.plans.history import event_window_training_set


def average_precision(rows):
    """Of (label, score) pairs, score by score from the top."""
    positives, area, before = sum(label for label, _ in rows), 0.0, 0.0
    if not positives:
        return None
    for cut in sorted({score for _, score in rows}, reverse=True):
        above = [label for label, score in rows if score >= cut]
        area += (sum(above) / positives - before) * sum(above) / len(above)
        before = sum(above) / positives
    return area


def pooled(rows):
    """Shares of label 1 that never fall with the score: neighbours merge until they rise."""
    pools = []
    for cut in sorted({score for _, score in rows}):
        labels = [label for label, score in rows if score == cut]
        pools.append([sum(labels), len(labels), [cut]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            ones, n, cuts = pools.pop()
            pools[-1] = [pools[-1][0] + ones, pools[-1][1] + n, pools[-1][2] + cuts]
    return {cut: ones / n for ones, n, cuts in pools for cut in cuts}


@pytest.fixture(scope="module")
def scored():
    draw = random.Random(4)
    scores = [round(draw.random(), 2) for _ in range(900)]
    return [(draw.choice("aaaaaabc"), int(draw.random() < s * s), s) for s in scores] + [("d", 0, 0.7), ("d", 0, 0.2)]


def test_groups_are_measured_as_if_alone(spark, scored):
    df = spark.createDataFrame(scored, "g string, label int, score double").withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    got = {r.g: r for r in evaluation.grouped_performance(df.repartition(6), "g").collect()}
    for group, r in got.items():
        rows = [(label, score) for g, label, score in scored if g == group]
        ones, zeros = ([s for label, s in rows if label == value] for value in (1, 0))
        assert (r.n, r.n_pos, r.pr_auc) == (len(rows), len(ones), pytest.approx(average_precision(rows)))
        assert r.recall == pytest.approx(sum(s > 0.5 for s in ones) / len(ones) if ones else 0)
        assert r.fpr == pytest.approx(sum(s > 0.5 for s in zeros) / len(zeros))
    assert set(got) == set("abcd")
