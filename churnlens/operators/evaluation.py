"""Evaluating a churn score against the observed outcome.

Every function takes a *scored table*: one row per scored customer with an
int ``label`` (1 churned, 0 stayed), an int ``prediction`` and a double
``score`` (higher means more likely to churn). The same functions evaluate
the operator's own score, a trained model's test predictions or a rule.

Counts at fixed cut-offs are one aggregation with a conditional count per
cell, so a single scan answers the whole grid. Curves and areas first reduce
the rows to one per distinct score (combined inside each task before the
shuffle), then take running totals over the distinct scores in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import class_name, ratio_or_null, ratio_or_zero
from churnlens.operators.ordered import row_numbers, running_totals
from churnlens.spec import DEFAULT_SPEC

CLASS_NAMES = DEFAULT_SPEC.class_names
# Probability cut-offs 0.05, 0.10, ..., 0.95.
SWEEP_THRESHOLDS = tuple(round(0.05 * k, 2) for k in range(1, 20))


def _one_row(df: DataFrame) -> dict:
    """Collect a one-row aggregate; its size does not depend on the data."""
    return df.collect()[0].asDict()


def confusion_matrix(scored: DataFrame, names=CLASS_NAMES) -> DataFrame:
    """(actual, predicted, actual_name, predicted_name, n): all four cells, empty ones as 0."""
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    one = scored.agg(
        *(F.count_if((F.col("label") == a) & (F.col("prediction") == p)).alias(f"n{a}{p}") for a, p in cells)
    )
    structs = [
        F.struct(
            F.lit(a).cast("int").alias("actual"),
            F.lit(p).cast("int").alias("predicted"),
            F.col(f"n{a}{p}").alias("n"),
        )
        for a, p in cells
    ]
    out = one.select(F.inline(F.array(*structs)))
    return out.select(
        "actual",
        "predicted",
        class_name(F.col("actual"), names).alias("actual_name"),
        class_name(F.col("predicted"), names).alias("predicted_name"),
        "n",
    )


def score_histogram(scored: DataFrame) -> DataFrame:
    """One row per distinct score: score, pos, neg (rows of each class at that score)."""
    return scored.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"),
    )


def _curve_points(scored: DataFrame) -> tuple[DataFrame, int, int]:
    """Per distinct score t: pos, neg at t and tp, fp over scores >= t; and the class totals."""
    hist = score_histogram(scored)
    totals = _one_row(hist.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")))
    n_pos, n_neg = int(totals["p"] or 0), int(totals["n"] or 0)
    points = running_totals(hist, [F.col("score").desc()], {"tp": F.col("pos"), "fp": F.col("neg")})
    return points, n_pos, n_neg


def roc_curve(scored: DataFrame) -> DataFrame:
    """One row per distinct score: threshold, tp, fp, tpr, fpr (rows with score >= threshold)."""
    points, n_pos, n_neg = _curve_points(scored)
    return points.select(
        F.col("score").alias("threshold"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        ratio_or_null(F.col("tp"), F.lit(n_pos) if n_pos else F.lit(None)).alias("tpr"),
        ratio_or_null(F.col("fp"), F.lit(n_neg) if n_neg else F.lit(None)).alias("fpr"),
    )


def pr_curve(scored: DataFrame) -> DataFrame:
    """One row per distinct score: threshold, tp, fp, precision, recall."""
    points, n_pos, _ = _curve_points(scored)
    return points.select(
        F.col("score").alias("threshold"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        ratio_or_null(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_null(F.col("tp"), F.lit(n_pos) if n_pos else F.lit(None)).alias("recall"),
    )


def roc_auc_value(scored: DataFrame) -> tuple[int, int, float | None]:
    """(n_pos, n_neg, area): the share of (positive, negative) pairs ordered
    correctly by score, ties counting one half; None when a class is absent.

    Each positive at score s beats every negative below s and ties with the
    negatives at s; the negatives below s are n_neg minus the running count
    of negatives from the top down to s.
    """
    points, n_pos, n_neg = _curve_points(scored)
    if n_pos == 0 or n_neg == 0:
        return n_pos, n_neg, None
    wins = F.col("pos") * (F.lit(n_neg) - F.col("fp") + F.lit(0.5) * F.col("neg"))
    total = _one_row(points.agg(F.sum(wins.cast("double")).alias("w")))["w"]
    return n_pos, n_neg, float(total) / (float(n_pos) * float(n_neg))


def roc_auc(scored: DataFrame) -> DataFrame:
    n_pos, n_neg, auc = roc_auc_value(scored)
    spark = scored.sparkSession
    return spark.createDataFrame([(n_pos, n_neg, auc)], "n_pos bigint, n_neg bigint, roc_auc double")


def pr_auc(scored: DataFrame) -> DataFrame:
    """Average precision: sum over distinct scores (high to low) of the recall
    gained at that score times the precision there."""
    points, n_pos, n_neg = _curve_points(scored)
    if n_pos == 0:
        area = None
    else:
        gain = F.col("pos") / F.lit(float(n_pos)) * (F.col("tp") / (F.col("tp") + F.col("fp")))
        area = _one_row(points.agg(F.sum(gain).alias("a")))["a"]
    spark = scored.sparkSession
    return spark.createDataFrame([(n_pos, n_pos + n_neg, area)], "n_pos bigint, n bigint, pr_auc double")


def grouped_performance(scored: DataFrame, group: str) -> DataFrame:
    """Per group: n, n_pos, pr_auc, recall and fpr, all groups in one pass.

    Average precision is that of :func:`pr_auc`, NULL without positives. The
    running counts go through all groups in one order, so a group may hold any
    share of the rows; what earlier groups added is taken off again.
    """
    lab, pred = F.col("label"), F.col("prediction")
    hist = scored.groupBy(group, "score").agg(
        F.count_if(lab == 1).alias("pos"),
        F.count_if(lab != 1).alias("neg"),
        F.count_if((lab == 1) & (pred == 1)).alias("hits"),
        F.count_if((lab != 1) & (pred == 1)).alias("alarms"),
    )
    points = running_totals(hist, [F.col(group), F.col("score").desc()], {"tp": F.col("pos"), "fp": F.col("neg")})
    totals = points.groupBy(group).agg(
        *(F.sum(c).alias(f"all_{c}") for c in ("pos", "neg", "hits", "alarms")),
        F.min(F.col("tp") - F.col("pos")).alias("tp_before"),
        F.min(F.col("fp") - F.col("neg")).alias("fp_before"),
    )
    own = points.where("pos > 0").join(totals, group)
    tp, fp = F.col("tp") - F.col("tp_before"), F.col("fp") - F.col("fp_before")
    areas = own.groupBy(group).agg(F.sum(F.col("pos") / F.col("all_pos") * (tp / (tp + fp))).alias("pr_auc"))
    return totals.join(areas, group, "left").select(
        group,
        (F.col("all_pos") + F.col("all_neg")).alias("n"),
        F.col("all_pos").alias("n_pos"),
        "pr_auc",
        ratio_or_zero(F.col("all_hits"), F.col("all_pos")).alias("recall"),
        ratio_or_zero(F.col("all_alarms"), F.col("all_neg")).alias("fpr"),
    )


def classification_metrics(scored: DataFrame) -> DataFrame:
    """One row: n, accuracy, precision, recall, f1 and roc_auc."""
    lab, pred = F.col("label"), F.col("prediction")
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab != 1) & (pred == 1)).alias("fp"),
        F.count_if((lab != 1) & (pred != 1)).alias("tn"),
        F.count_if((lab == 1) & (pred != 1)).alias("fn"),
    )
    _, _, auc = roc_auc_value(scored)
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    return counts.select(
        n,
        ratio_or_null(tp + tn, n).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.lit(auc).cast("double").alias("roc_auc"),
    )


def threshold_sweep(scored: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Per cut-off t (predict 1 when score > t): counts, precision, recall, f1,
    fpr and the share of rows acted on. One scan for the whole grid."""
    lab, score = F.col("label"), F.col("score")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, t in enumerate(thresholds):
        hit = score > F.lit(t)
        aggs += [
            F.count_if(hit & (lab == 1)).alias(f"tp{i}"),
            F.count_if(hit & (lab != 1)).alias(f"fp{i}"),
            F.count_if(~hit & (lab != 1)).alias(f"tn{i}"),
            F.count_if(~hit & (lab == 1)).alias(f"fn{i}"),
        ]
    one = scored.agg(*aggs)
    structs = [
        F.struct(
            F.lit(t).cast("double").alias("threshold"),
            F.col(f"tp{i}").alias("tp"),
            F.col(f"fp{i}").alias("fp"),
            F.col(f"tn{i}").alias("tn"),
            F.col(f"fn{i}").alias("fn"),
            F.col("n").alias("n"),
        )
        for i, t in enumerate(thresholds)
    ]
    grid = one.select(F.inline(F.array(*structs)))
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    return grid.select(
        "threshold",
        "tp",
        "fp",
        "tn",
        "fn",
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ratio_or_zero(fp, fp + tn).alias("fpr"),
        ratio_or_zero(tp + fp, n).alias("intervention_rate"),
    )


def threshold_value_sweep(
    scored: DataFrame,
    value: Column,
    contact_cost: float = 50.0,
    save_rate: float = 0.3,
    thresholds=SWEEP_THRESHOLDS,
) -> DataFrame:
    """Per cut-off: rows targeted (score > t), their contact cost, the share of
    churners' value a campaign keeps, and the net of the two."""
    lab, score = F.col("label"), F.col("score")
    kept = F.when(lab == 1, F.coalesce(value.cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))
    aggs = []
    for i, t in enumerate(thresholds):
        hit = score > F.lit(t)
        aggs += [
            F.count_if(hit).alias(f"k{i}"),
            F.coalesce(F.sum(F.when(hit, kept)), F.lit(0.0)).alias(f"v{i}"),
        ]
    one = scored.agg(*aggs)
    structs = [
        F.struct(
            F.lit(t).cast("double").alias("threshold"),
            F.col(f"k{i}").alias("n_targeted"),
            (F.lit(contact_cost) * F.col(f"k{i}")).alias("cost"),
            (F.lit(save_rate) * F.col(f"v{i}")).alias("retained_value"),
        )
        for i, t in enumerate(thresholds)
    ]
    grid = one.select(F.inline(F.array(*structs)))
    return grid.withColumn("net_value", F.col("retained_value") - F.col("cost"))


def _ceil_div(a: Column, b: int) -> Column:
    return F.floor((a + F.lit(b - 1)) / F.lit(b)).cast("long")


def risk_deciles(scored: DataFrame, key: str, buckets: int = 10) -> DataFrame:
    """Outcome per score decile, highest scores first.

    Rows are ranked by score (descending), then ``key``; rank r of n falls in
    decile floor((r - 1) * 10 / n) + 1. Rows equal in score, key and label are
    interchangeable, so they are counted once with a multiplicity; a group
    that straddles a decile boundary is split by how many of its ranks fall
    on each side, so no group is ever expanded row by row.
    """
    groups = scored.groupBy("score", F.col(key).alias("__key"), "label").agg(F.count(F.lit(1)).alias("c"))
    n = int(_one_row(groups.agg(F.sum("c").alias("n")))["n"] or 0)
    if n == 0:
        spark = scored.sparkSession
        return spark.createDataFrame(
            [], "decile int, n_rows bigint, n_churned bigint, churn_rate double, min_score double, max_score double"
        )
    ranked = running_totals(
        groups, [F.col("score").desc(), F.col("__key").asc(), F.col("label").asc()], {"end": F.col("c")}
    )
    first = F.col("end") - F.col("c") + 1

    def decile_of(rank: Column) -> Column:
        return (F.floor((rank - 1) * F.lit(buckets) / F.lit(n)) + 1).cast("int")

    spread = ranked.select(
        "score",
        "label",
        "end",
        first.alias("first"),
        F.explode(F.sequence(decile_of(first), decile_of(F.col("end")))).alias("decile"),
    )
    # Ranks of decile d run from ceil((d - 1) n / 10) + 1 to ceil(d n / 10).
    lo = _ceil_div((F.col("decile") - 1) * F.lit(n), buckets) + 1
    hi = _ceil_div(F.col("decile") * F.lit(n), buckets)
    part = (F.least(F.col("end"), hi) - F.greatest(F.col("first"), lo) + 1).alias("k")
    pieces = spread.select("decile", "score", "label", part)
    return (
        pieces.groupBy("decile")
        .agg(
            F.sum("k").cast("long").alias("n_rows"),
            F.sum(F.when(F.col("label") == 1, F.col("k")).otherwise(0)).cast("long").alias("n_churned"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .select(
            "decile",
            "n_rows",
            "n_churned",
            ratio_or_null(F.col("n_churned"), F.col("n_rows")).alias("churn_rate"),
            "min_score",
            "max_score",
        )
    )


def top_share(candidates: DataFrame, key: str, share: float = 0.05, rank_name: str = "queue_rank") -> DataFrame:
    """The first ceil(share * m) of the m candidate rows by score (descending),
    then ``key``, numbered from 1.

    Only rows at or above the cut score are sorted: the cut comes from running
    counts over the distinct scores, so ranking touches about ``share`` of the
    rows (plus the rows tied at the cut) rather than all of them.
    """
    spark = candidates.sparkSession
    m = candidates.count()
    k = math.ceil(share * m)
    schema = f"{rank_name} int, {key} string, score double"
    if k == 0:
        return spark.createDataFrame([], schema)
    hist = candidates.groupBy("score").agg(F.count(F.lit(1)).alias("c"))
    above = running_totals(hist, [F.col("score").desc()], {"upto": F.col("c")})
    cut = _one_row(above.where(F.col("upto") - F.col("c") < F.lit(k)).agg(F.min("score").alias("s")))["s"]
    short = candidates.where(F.col("score") >= F.lit(cut))
    ranked = row_numbers(short, [F.col("score").desc(), F.col(key).asc()], name=rank_name)
    return ranked.where(F.col(rank_name) <= F.lit(k)).select(
        F.col(rank_name).cast("int").alias(rank_name), F.col(key), F.col("score")
    )
