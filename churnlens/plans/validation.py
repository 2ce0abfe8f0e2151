"""Validation jobs: domain rules checked over the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import unsigned_zero
from churnlens.operators import rules
from churnlens.operators.joins import joined_row_counts
from churnlens.operators.ordered import large_groups, mark_repeated
from churnlens.plans.customer import CUSTOMER_TABLE_SQL, customer_table, write_customer_table
from churnlens.session import run_folder
from churnlens.sources.tables import load_tables
from churnlens.spec import DEFAULT_SPEC


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.range_violations(customer_table(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.domain_violations(customer_table(spark, data_dir))


def flag_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.flag_violations(customer_table(spark, data_dir))


def yes_no_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.yes_no_encode(customer_table(spark, data_dir))


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.anomaly_report(customer_table(spark, data_dir))


def cleaned_customer_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a customer table fit for training, and a log of what was taken out.

    Values that break a domain rule become NULL, and rows equal in every
    column are kept once. The folder holds the ``customers`` and, for each
    value taken out, its customer, column and rule under ``blanked_values``.

    Equal rows belong to one customer, so only customers with several rows are
    compared. They are marked while the joins still hold each customer's rows together.
    """
    out_dir = out_dir or run_folder(spark, "cleaned_customer_table")
    key, repeated = DEFAULT_SPEC.key, "__repeated"
    keyed = [source.select(key) for source in load_tables(spark, data_dir).values() if key in source.columns]
    large = {customer for source in keyed for customer in large_groups(source, key)}
    table = write_customer_table(mark_repeated(customer_table(spark, data_dir), key, repeated, [*large]), out_dir + "/before")
    rules.broken_values(table).write.mode("overwrite").parquet(out_dir + "/blanked_values")
    cleaned = rules.without_broken_values(table)
    single = unsigned_zero(cleaned.where(~F.col(repeated)))
    return write_customer_table(single.union(cleaned.where(repeated).distinct()).drop(repeated), out_dir + "/customers")


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain per customer which source makes the joined table lose or multiply rows."""
    return joined_row_counts(load_tables(spark, data_dir))


# Reference statements in DuckDB SQL over the raw source views, used by tests.
_C = f"WITH customer AS ({CUSTOMER_TABLE_SQL})"
_FLAGS = DEFAULT_SPEC.flag_columns


def _in(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


RANGE_VIOLATIONS_SQL = f"""{_C}
SELECT customerid, 'age_range' AS rule, 'age' AS column_name, age AS value FROM customer
WHERE age < 0 OR age > 120
UNION ALL
SELECT customerid, 'satisfaction_range', 'satisfactionscore', satisfactionscore FROM customer
WHERE satisfactionscore < 1 OR satisfactionscore > 5
"""

DOMAIN_VIOLATIONS_SQL = f"""{_C}
""" + "\nUNION ALL\n".join(
    f"SELECT customerid, '{rule}' AS rule, '{name}' AS column_name, {name} AS value FROM customer "
    f"WHERE {name} IS NOT NULL AND {name} NOT IN ({_in(allowed)})"
    for rule, name, allowed in DEFAULT_SPEC.domain_rules
)

FLAG_VIOLATIONS_SQL = f"""{_C}
""" + "\nUNION ALL\n".join(
    f"SELECT customerid, '{name}' AS column_name, {name} AS value FROM customer "
    f"WHERE {name} IS NOT NULL AND {name} NOT IN ('Yes', 'No')"
    for name in _FLAGS
)

YES_NO_ENCODE_SQL = f"""{_C}
SELECT customerid, """ + ", ".join(
    f"CAST(CASE {name} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS {name}" for name in _FLAGS
) + " FROM customer"

ANOMALY_REPORT_SQL = f"""{_C}
SELECT 'age_range' AS rule, 'age' AS column_name, count(*) FILTER (WHERE age < 0 OR age > 120) AS n_violations,
       false AS skipped FROM customer
UNION ALL SELECT 'satisfaction_range', 'satisfactionscore',
       count(*) FILTER (WHERE satisfactionscore < 1 OR satisfactionscore > 5), false FROM customer
""" + "".join(
    f"UNION ALL SELECT '{rule}', '{name}', count(*) FILTER (WHERE {name} NOT IN ({_in(allowed)})), false "
    "FROM customer\n"
    for rule, name, allowed in DEFAULT_SPEC.domain_rules
) + "".join(
    f"UNION ALL SELECT 'flag_{name}', '{name}', count(*) FILTER (WHERE {name} NOT IN ('Yes', 'No')), false "
    "FROM customer\n"
    for name in _FLAGS
)

_BROKEN = {"age": "age < 0 OR age > 120", "satisfactionscore": "satisfactionscore < 1 OR satisfactionscore > 5"}
_BROKEN |= {name: f"{name} NOT IN ({_in(allowed)})" for _, name, allowed in DEFAULT_SPEC.domain_rules}
_BROKEN |= {name: f"{name} NOT IN ('Yes', 'No')" for name in _FLAGS}

CLEANED_CUSTOMER_TABLE_SQL = f"""{_C}
SELECT DISTINCT * REPLACE ({', '.join(f'CASE WHEN {broken} THEN NULL ELSE {name} END AS {name}' for name, broken in _BROKEN.items())})
FROM customer
"""

SOURCE_RECONCILIATION_SQL = f"""{_C},
ids AS (
    SELECT customer_id FROM demographics UNION SELECT customer_id FROM locations
    UNION SELECT customer_id FROM services UNION SELECT customer_id FROM churn_status
),
counts AS (
    SELECT customer_id,
           (SELECT count(*) FROM demographics t WHERE t.customer_id = i.customer_id) AS n_demographics,
           (SELECT count(*) FROM locations t WHERE t.customer_id = i.customer_id) AS n_locations,
           (SELECT count(*) FROM services t WHERE t.customer_id = i.customer_id) AS n_services,
           (SELECT count(*) FROM locations t JOIN population p USING (zip_code) WHERE t.customer_id = i.customer_id) AS n_population,
           (SELECT count(*) FROM churn_status t WHERE t.customer_id = i.customer_id) AS n_churn_status,
           (SELECT count(*) FROM customer t WHERE t.customerid = i.customer_id) AS n_joined
    FROM ids i
)
SELECT *, CASE 0 WHEN n_demographics THEN 'demographics' WHEN n_locations THEN 'locations' WHEN n_services THEN 'services'
               WHEN n_population THEN 'population' WHEN n_churn_status THEN 'churn_status' END AS lost_at
FROM counts
"""
