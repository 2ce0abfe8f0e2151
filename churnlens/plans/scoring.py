"""Jobs that judge the operator's churn score against the observed outcome.

The churn_status sheet carries the operator's own churn score (0 to 100).
These jobs treat score / 100 as a churn probability and evaluate it with the
same functions that evaluate a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import binary_label, col
from churnlens.operators import evaluation
from churnlens.operators.models import rule_scores
from churnlens.plans.customer import customer_table
from churnlens.plans.modeling import baseline_training_run, store
from churnlens.session import run_folder
from churnlens.sources.tables import clean_source, read_source
from churnlens.streaming.scoring import latest_scores, run_incremental_scoring

DECISION_THRESHOLD = 0.5


def operator_scores(status: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Every churn_status row with a score, repeated rows included.

    Columns: customer_id, customer_status, cltv, label, score, prediction.
    """
    score = (col("churn_score").cast("double") / F.lit(100.0)).alias("score")
    cltv = col("cltv").cast("double")
    return (
        status.where(col("churn_score").isNotNull())
        .select(
            col("customer_id"),
            col("customer_status"),
            F.when(~F.isnan(cltv), cltv).alias("cltv"),
            binary_label(col("churn_value")).alias("label"),
            score,
        )
        .withColumn("prediction", (F.col("score") > F.lit(threshold)).cast("int"))
    )


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_scores(read_source(spark, data_dir, "churn_status"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_scored(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(_scored(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_curve(_scored(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_auc(_scored(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_sweep(_scored(spark, data_dir))


def threshold_value_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_value_sweep(_scored(spark, data_dir), F.col("cltv"))


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.risk_deciles(_scored(spark, data_dir), "customer_id")


def retention_queue(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Customers not yet churned with the highest scores: the first 5 percent."""
    scored = _scored(spark, data_dir)
    open_cases = scored.where(~F.col("customer_status").eqNullSafe("Churned"))
    candidates = open_cases.select("customer_id", "score").distinct()
    return evaluation.top_share(candidates, "customer_id", share)


# Reference statements in DuckDB SQL over the raw churn_status view, used by tests.
SCORED_SQL = """
SELECT customer_id, customer_status,
       CASE WHEN lower(CAST(cltv AS VARCHAR)) = 'nan' THEN NULL ELSE CAST(cltv AS DOUBLE) END AS cltv,
       CASE WHEN churn_value > 0 THEN 1 ELSE 0 END AS label,
       CAST(churn_score AS DOUBLE) / 100.0 AS score,
       CASE WHEN CAST(churn_score AS DOUBLE) / 100.0 > 0.5 THEN 1 ELSE 0 END AS prediction
FROM churn_status WHERE churn_score IS NOT NULL
"""
_S = f"WITH scored AS ({SCORED_SQL})"

CONFUSION_MATRIX_SQL = f"""{_S}
SELECT a.actual, p.predicted,
       CASE a.actual WHEN 0 THEN 'Stayed' ELSE 'Churned' END AS actual_name,
       CASE p.predicted WHEN 0 THEN 'Stayed' ELSE 'Churned' END AS predicted_name,
       count(s.label) AS n
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN scored s ON s.label = a.actual AND s.prediction = p.predicted
GROUP BY ALL
"""

# Mann-Whitney form: positives' mid-ranks among all rows in ascending score.
ROC_AUC_SQL = f"""{_S},
r AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS mid FROM scored),
c AS (SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
             sum(mid) FILTER (WHERE label = 1) AS rank_sum FROM r)
SELECT n_pos, n_neg,
       CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL
            ELSE (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS roc_auc
FROM c
"""

CLASSIFICATION_METRICS_SQL = f"""{_S},
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn FROM scored)
SELECT n, (tp + tn) / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       (SELECT roc_auc FROM ({ROC_AUC_SQL})) AS roc_auc
FROM c
"""

_CURVE = f"""{_S},
t AS (SELECT DISTINCT score AS threshold FROM scored),
k AS (SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM scored),
pts AS (SELECT t.threshold, count(*) FILTER (WHERE s.label = 1) AS tp, count(*) FILTER (WHERE s.label = 0) AS fp
        FROM t JOIN scored s ON s.score >= t.threshold GROUP BY t.threshold)
"""

ROC_CURVE_SQL = f"""{_CURVE}
SELECT threshold, tp, fp, CASE WHEN n_pos > 0 THEN tp / n_pos END AS tpr,
       CASE WHEN n_neg > 0 THEN fp / n_neg END AS fpr
FROM pts, k
"""

PR_CURVE_SQL = f"""{_CURVE}
SELECT threshold, tp, fp, tp / (tp + fp) AS precision, CASE WHEN n_pos > 0 THEN tp / n_pos END AS recall
FROM pts, k
"""

PR_AUC_SQL = f"""WITH c AS ({PR_CURVE_SQL}),
d AS (SELECT recall - coalesce(lag(recall) OVER (ORDER BY threshold DESC), 0) AS step, precision FROM c),
k AS (SELECT count(*) FILTER (WHERE churn_value > 0) AS n_pos, count(*) AS n FROM churn_status
      WHERE churn_score IS NOT NULL)
SELECT n_pos, n, CASE WHEN n_pos > 0 THEN (SELECT sum(step * precision) FROM d) END AS pr_auc FROM k
"""

_GRID = "(SELECT CAST(CAST(k AS DECIMAL(4, 2)) * 0.05 AS DOUBLE) AS threshold FROM range(1, 20) r(k))"

THRESHOLD_SWEEP_SQL = f"""{_S},
g AS (SELECT g.threshold, count(s.label) AS n,
             count(*) FILTER (WHERE s.score > g.threshold AND s.label = 1) AS tp,
             count(*) FILTER (WHERE s.score > g.threshold AND s.label = 0) AS fp,
             count(*) FILTER (WHERE s.score <= g.threshold AND s.label = 0) AS tn,
             count(*) FILTER (WHERE s.score <= g.threshold AND s.label = 1) AS fn
      FROM {_GRID} g LEFT JOIN scored s ON true GROUP BY g.threshold)
SELECT threshold, tp, fp, tn, fn,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN fp + tn = 0 THEN 0 ELSE fp / (fp + tn) END AS fpr,
       CASE WHEN n = 0 THEN 0 ELSE (tp + fp) / n END AS intervention_rate
FROM g
"""

THRESHOLD_VALUE_SWEEP_SQL = f"""{_S},
g AS (SELECT g.threshold, count(*) FILTER (WHERE s.score > g.threshold) AS n_targeted,
             coalesce(sum(CASE WHEN s.score > g.threshold AND s.label = 1 THEN coalesce(s.cltv, 0) END), 0)
               AS v
      FROM {_GRID} g LEFT JOIN scored s ON true GROUP BY g.threshold)
SELECT threshold, n_targeted, 50.0 * n_targeted AS cost, 0.3 * v AS retained_value,
       0.3 * v - 50.0 * n_targeted AS net_value
FROM g
"""

RISK_DECILES_SQL = f"""{_S},
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, customer_id, label) AS rk, count(*) OVER () AS n
      FROM scored),
d AS (SELECT CAST(floor((rk - 1) * 10 / n) + 1 AS INTEGER) AS decile, label, score FROM r)
SELECT decile, count(*) AS n_rows, sum(label) AS n_churned, sum(label) / count(*) AS churn_rate,
       min(score) AS min_score, max(score) AS max_score
FROM d GROUP BY decile
"""

RETENTION_QUEUE_SQL = f"""{_S},
c AS (SELECT DISTINCT customer_id, score FROM scored WHERE customer_status IS DISTINCT FROM 'Churned'),
r AS (SELECT CAST(row_number() OVER (ORDER BY score DESC, customer_id) AS INTEGER) AS queue_rank, customer_id,
             score, count(*) OVER () AS m FROM c)
SELECT queue_rank, customer_id, score FROM r WHERE queue_rank <= ceil(0.05 * m)
"""


def fallback_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule scores of every services row, for when the model is unavailable:
    customerid, contract, tenureinmonths, score, prediction."""
    services = clean_source(read_source(spark, data_dir, "services"))
    return rule_scores(services.select("customerid", "contract", "tenureinmonths"))


def incremental_scoring_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save the baseline, then re-score customers from the change
    feed stream; returns each customer's newest score."""
    out_dir = out_dir or run_folder(spark, "incremental_scoring")
    model_dir = out_dir + "/baseline"
    baseline_training_run(spark, data_dir, model_dir)
    profiles = store(customer_table(spark, data_dir), out_dir + "/profiles")
    run_incremental_scoring(spark, data_dir, profiles, model_dir, out_dir)
    return latest_scores(spark, out_dir)
