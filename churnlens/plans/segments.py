"""Churn rates per segment: zip code, tenure cohort, satisfaction, reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import rates
from churnlens.plans.customer import CUSTOMER_TABLE_SQL, customer_table
from churnlens.sources.tables import clean_source, read_source


def _churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_source(read_source(spark, data_dir, "churn_status"))


def churn_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.churn_by_zip(customer_table(spark, data_dir))


def churn_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.churn_by_cohort(customer_table(spark, data_dir))


def satisfaction_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.satisfaction_churn_rates(_churn_status(spark, data_dir))


def churn_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.churn_reason_summary(_churn_status(spark, data_dir))


# Reference statements in DuckDB SQL over the raw source views, used by tests.
_C = f"WITH customer AS ({CUSTOMER_TABLE_SQL})"

CHURN_BY_ZIP_SQL = f"""{_C}
SELECT zipcode AS zip_code, count(*) AS n_rows, sum(target) AS n_churned, sum(target) / count(*) AS churn_rate
FROM customer GROUP BY zipcode
"""

CHURN_BY_COHORT_SQL = f"""{_C}
SELECT CAST(CASE WHEN tenureinmonths <= 0 THEN 0 ELSE ceil(tenureinmonths / 12) END AS INTEGER) AS cohort,
       count(*) AS n_rows, sum(target) AS n_churned, sum(target) / count(*) AS churn_rate,
       avg(monthlycharge) AS avg_monthly_charge
FROM customer GROUP BY 1
"""

SATISFACTION_CHURN_RATES_SQL = """
SELECT satisfaction_score, count(*) AS n_rows, sum(CASE WHEN churn_value > 0 THEN 1 ELSE 0 END) AS n_churned,
       sum(CASE WHEN churn_value > 0 THEN 1 ELSE 0 END) / count(*) AS churn_rate
FROM churn_status GROUP BY satisfaction_score
"""

CHURN_REASON_SUMMARY_SQL = """
SELECT churn_category, churn_reason, count(*) AS n_rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM churn_status WHERE churn_value > 0 GROUP BY churn_category, churn_reason
"""


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, intervention rate, precision and recall per senior-citizen
    segment of churn_status joined with demographics."""
    demographics = clean_source(read_source(spark, data_dir, "demographics"))
    return rates.segment_metrics(_churn_status(spark, data_dir), demographics)


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.revenue_at_risk(customer_table(spark, data_dir))


SEGMENT_METRICS_SQL = """
WITH j AS (
    SELECT d.senior_citizen AS segment,
           CASE WHEN c.churn_value > 0 THEN 1 ELSE 0 END AS label,
           CASE WHEN c.churn_score / 100 > 0.5 THEN 1 ELSE 0 END AS pred
    FROM churn_status c JOIN demographics d ON c.customer_id = d.customer_id
    WHERE c.churn_score IS NOT NULL
)
SELECT segment, count(*) AS n_rows, avg(label) AS churn_rate, avg(pred) AS intervention_rate,
       coalesce(sum(label * pred) / nullif(sum(pred), 0), 0) AS precision,
       coalesce(sum(label * pred) / nullif(sum(label), 0), 0) AS recall
FROM j GROUP BY segment
"""

REVENUE_AT_RISK_SQL = f"""{_C}
SELECT contract, count(*) AS n_rows,
       coalesce(sum(monthlycharge), 0) AS monthly_revenue,
       coalesce(sum(monthlycharge) FILTER (WHERE target = 1), 0) AS churned_revenue,
       coalesce(sum(monthlycharge * churnscore / 100), 0) AS expected_loss
FROM customer GROUP BY contract
"""
