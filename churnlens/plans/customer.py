"""Jobs that assemble the customer table from the raw sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.joins import customer_360
from churnlens.session import run_folder
from churnlens.sources.tables import header_map, load_tables, table_summary
from churnlens.spec import DEFAULT_SPEC, DatasetSpec


def customer_table(spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """The labelled customer table, built lazily from the five sources."""
    return customer_360(load_tables(spark, data_dir, spec), spec)


def write_customer_table(df: DataFrame, path: str) -> DataFrame:
    """Write the customer table as Parquet and read it back.

    Later jobs start from the written table, so its lineage (five scans and
    four joins) is cut and a lost executor never recomputes the joins.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def customer_360_build(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Turn the five raw sheets into the customer table and write it."""
    path = out_path or run_folder(spark, "customer_table")
    return write_customer_table(customer_table(spark, data_dir), path)


def load_tables_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and cleaned column names of each source."""
    return table_summary(load_tables(spark, data_dir))


def clean_column_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw header to cleaned name, for every column of every source."""
    return header_map(spark, data_dir)


def _nan(c: str) -> str:
    # NaN is recognised by its text form: DuckDB may fold isnan() to false
    # from Parquet column statistics that leave NaN out.
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END"


# The customer table in DuckDB SQL over the raw sources (views named after the
# tables), used by tests as an independent statement of the join rules.
CUSTOMER_TABLE_SQL = f"""
SELECT d.customer_id AS customerid, d.gender, d.age, d.under_30 AS under30, d.senior_citizen AS seniorcitizen,
       d.married, d.dependents, d.number_of_dependents AS numberofdependents,
       l.country, l.state, l.city, l.zip_code AS zipcode, l.lat_long AS latlong,
       {_nan('l.latitude')} AS latitude, {_nan('l.longitude')} AS longitude,
       s.quarter AS quarter_x, s.referred_a_friend AS referredafriend, s.number_of_referrals AS numberofreferrals,
       s.tenure_in_months AS tenureinmonths, s.offer, s.phone_service AS phoneservice,
       {_nan('s.avg_monthly_long_distance_charges')} AS avgmonthlylongdistancecharges,
       s.multiple_lines AS multiplelines, s.internet_service AS internetservice, s.internet_type AS internettype,
       {_nan('s.avg_monthly_gb_download')} AS avgmonthlygbdownload,
       s.online_security AS onlinesecurity, s.online_backup AS onlinebackup,
       s.device_protection_plan AS deviceprotectionplan, s.premium_tech_support AS premiumtechsupport,
       s.streaming_tv AS streamingtv, s.streaming_movies AS streamingmovies, s.streaming_music AS streamingmusic,
       s.unlimited_data AS unlimiteddata, s.contract, s.paperless_billing AS paperlessbilling,
       s.payment_method AS paymentmethod, {_nan('s.monthly_charge')} AS monthlycharge,
       {_nan('s.total_charges')} AS totalcharges, {_nan('s.total_refunds')} AS totalrefunds,
       {_nan('s.total_extra_data_charges')} AS totalextradatacharges,
       {_nan('s.total_long_distance_charges')} AS totallongdistancecharges,
       {_nan('s.total_revenue')} AS totalrevenue,
       p.population, c.quarter AS quarter_y, c.satisfaction_score AS satisfactionscore,
       c.satisfaction_score_label AS satisfactionscorelabel, c.customer_status AS customerstatus,
       c.churn_label AS churnlabel, c.churn_value AS churnvalue, c.churn_score AS churnscore,
       c.churn_score_category AS churnscorecategory, {_nan('c.cltv')} AS cltv, c.cltv_category AS cltvcategory,
       c.churn_category AS churncategory, c.churn_reason AS churnreason,
       CAST(CASE WHEN c.churn_value > 0 THEN 1 ELSE 0 END AS INTEGER) AS target
FROM demographics d
JOIN locations l ON l.customer_id = d.customer_id
JOIN services s ON s.customer_id = d.customer_id
JOIN population p ON p.zip_code = l.zip_code
JOIN churn_status c ON c.customer_id = d.customer_id
"""

CUSTOMER_360_BUILD_SQL = CUSTOMER_TABLE_SQL

LOAD_TABLES_SQL = """
SELECT 'demographics' AS table_name, count(*) AS n_rows FROM demographics
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'services', count(*) FROM services
UNION ALL SELECT 'population', count(*) FROM population
UNION ALL SELECT 'churn_status', count(*) FROM churn_status
"""
