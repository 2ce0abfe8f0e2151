"""Churn counts and rates per group.

A grouped rate is one aggregation: Spark combines partial counts inside each
task before the shuffle, so a group holding a third of all rows (a hot zip
code, a popular reason) still travels as one small row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import binary_label, col, ratio_or_null, ratio_or_zero


def churn_rate_by(df: DataFrame, group: Column, label: Column, extra: list[Column] | None = None) -> DataFrame:
    """(group, n_rows, n_churned, churn_rate [, extra aggregates]) for every group present."""
    return (
        df.groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(label).cast("long").alias("n_churned"),
            *(extra or []),
        )
        .withColumn("churn_rate", ratio_or_null(F.col("n_churned"), F.col("n_rows")))
    )


def churn_by_zip(customers: DataFrame, zip_col: str = "zipcode", target: str = "target") -> DataFrame:
    out = churn_rate_by(customers, col(zip_col).alias("zip_code"), col(target))
    return out.select("zip_code", "n_rows", "n_churned", "churn_rate")


def tenure_cohort(months: Column, months_per_cohort: int = 12) -> Column:
    """ceil(months / 12) for positive tenure, 0 for tenure 0 or below, NULL for NULL."""
    return F.when(months <= 0, F.lit(0)).otherwise(F.ceil(months / F.lit(months_per_cohort))).cast("int")


def churn_by_cohort(
    customers: DataFrame, tenure: str = "tenureinmonths", charge: str = "monthlycharge", target: str = "target"
) -> DataFrame:
    out = churn_rate_by(
        customers,
        tenure_cohort(col(tenure)).alias("cohort"),
        col(target),
        [F.avg(col(charge)).alias("avg_monthly_charge")],
    )
    return out.select("cohort", "n_rows", "n_churned", "churn_rate", "avg_monthly_charge")


def satisfaction_churn_rates(
    churn_status: DataFrame, score: str = "satisfactionscore", label: str = "churnvalue"
) -> DataFrame:
    out = churn_rate_by(churn_status, col(score).alias("satisfaction_score"), binary_label(col(label)))
    return out.select("satisfaction_score", "n_rows", "n_churned", "churn_rate")


def churn_reason_summary(
    churn_status: DataFrame,
    category: str = "churncategory",
    reason: str = "churnreason",
    label: str = "churnvalue",
) -> DataFrame:
    """Churned rows per (category, reason) with their share of all churned rows.

    The total is one scalar counted first and added as a literal, so the
    groups (as many as there are distinct free-text reasons) stay spread
    over their shuffle partitions instead of meeting in one window task.
    """
    churned = churn_status.where(col(label) > 0)
    n_total = churned.count()
    groups = churned.groupBy(col(category).alias("churn_category"), col(reason).alias("churn_reason")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return groups.select(
        "churn_category",
        "churn_reason",
        "n_rows",
        (F.lit(100.0) * F.col("n_rows") / F.lit(float(n_total) if n_total else None)).alias("pct"),
    )


def segment_metrics(
    outcomes: DataFrame,
    members: DataFrame,
    key: str = "customerid",
    segment: str = "seniorcitizen",
    outcome: str = "churnvalue",
    score: str = "churnscore",
) -> DataFrame:
    """Per segment of ``members``: n_rows, churn_rate, intervention_rate,
    precision and recall of (score / 100 > 0.5) against (outcome > 0).

    The result is over every pairing of the inner join on ``key``, but no
    pairing is built: each side is first reduced to counts per key (and per
    segment on the member side), so a key repeated many times on both sides
    costs one row per side, and the per-segment sums weight each key's
    outcome counts by its member count.
    """
    scored = outcomes.where(col(score).isNotNull()).select(
        col(key).alias("k"),
        F.when(col(outcome) > 0, 1).otherwise(0).alias("label"),
        F.when(col(score) / 100 > 0.5, 1).otherwise(0).alias("pred"),
    )
    per_key = scored.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("label").alias("n_pos"),
        F.sum("pred").alias("n_pred"),
        F.sum(F.col("label") * F.col("pred")).alias("n_tp"),
    )
    seg = members.groupBy(col(key).alias("k"), col(segment).alias("segment")).agg(F.count(F.lit(1)).alias("m"))
    pairs = seg.join(per_key, "k")
    sums = pairs.groupBy("segment").agg(
        *(F.sum(F.col("m") * F.col(c)).alias(c) for c in ("n", "n_pos", "n_pred", "n_tp"))
    )
    return sums.select(
        "segment",
        F.col("n").alias("n_rows"),
        (F.col("n_pos") / F.col("n")).alias("churn_rate"),
        (F.col("n_pred") / F.col("n")).alias("intervention_rate"),
        ratio_or_zero(F.col("n_tp"), F.col("n_pred")).alias("precision"),
        ratio_or_zero(F.col("n_tp"), F.col("n_pos")).alias("recall"),
    )


def revenue_at_risk(
    customers: DataFrame, group: str = "contract", charge: str = "monthlycharge", score: str = "churnscore"
) -> DataFrame:
    """Per ``group`` value: n_rows, monthly_revenue, churned_revenue and the
    score-weighted expected_loss (sums over no values are 0)."""
    m = col(charge)
    return customers.groupBy(col(group).alias(group)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(m), F.lit(0.0)).alias("monthly_revenue"),
        F.coalesce(F.sum(F.when(F.col("target") == 1, m)), F.lit(0.0)).alias("churned_revenue"),
        F.coalesce(F.sum(m * col(score) / 100), F.lit(0.0)).alias("expected_loss"),
    )
