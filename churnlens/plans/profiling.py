"""Exploratory profiling jobs over the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnlens.functions.columns import quote
from churnlens.operators import profile, rules
from churnlens.plans.customer import CUSTOMER_TABLE_SQL, customer_table, write_customer_table
from churnlens.session import run_folder
from churnlens.spec import DEFAULT_SPEC


def _stored_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of the customer table, joined once and stored for several passes."""
    table = customer_table(spark, data_dir)
    numeric = table.select(*(quote(f.name) for f in table.schema.fields if isinstance(f.dataType, NumericType)))
    path = run_folder(spark, "customer-measures")
    numeric.write.parquet(path)
    return spark.read.parquet(path)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_info(customer_table(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(_stored_measures(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_describe_numeric(customer_table(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_report(customer_table(spark, data_dir))


def missing_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_ranked(profile.missing_report(customer_table(spark, data_dir)))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_distribution(customer_table(spark, data_dir))


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.imbalance_ratio(profile.class_distribution(customer_table(spark, data_dir)))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.zscore_outliers(_stored_measures(spark, data_dir))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.boxplot_stats(_stored_measures(spark, data_dir))


def outlier_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outlier_capping(_stored_measures(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_rows(customer_table(spark, data_dir))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.categorical_summary(customer_table(spark, data_dir))


def approx_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_categories(customer_table(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.head_rows(customer_table(spark, data_dir), DEFAULT_SPEC.key)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_roles(customer_table(spark, data_dir))


# Reference statements in DuckDB SQL, used by tests. Each reads the raw
# source views through the customer-table statement.
_C = f"WITH customer AS ({CUSTOMER_TABLE_SQL})"

CLASS_DISTRIBUTION_SQL = f"""{_C}
SELECT target, CASE target WHEN 0 THEN 'Stayed' WHEN 1 THEN 'Churned' END AS class_name,
       count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM customer GROUP BY target
"""

IMBALANCE_RATIO_SQL = f"""{_C}, d AS (SELECT target, count(*) AS n FROM customer GROUP BY target)
SELECT min(n) AS n_minority, max(n) AS n_majority, min(n) / max(n) AS ratio, min(n) / max(n) < 0.5 AS imbalanced
FROM d
"""

DUPLICATE_ROWS_SQL = f"""{_C}
SELECT count(*) AS n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer)) AS n_duplicates
FROM customer
"""

HEAD_ROWS_SQL = f"""{_C}
SELECT * FROM customer ORDER BY customerid LIMIT 5
"""

# Columns of the customer table by type, as the statements below need them.
MEASURE_COLUMNS = (
    "age", "numberofdependents", "zipcode", "latitude", "longitude", "numberofreferrals", "tenureinmonths",
    "avgmonthlylongdistancecharges", "avgmonthlygbdownload", "monthlycharge", "totalcharges", "totalrefunds",
    "totalextradatacharges", "totallongdistancecharges", "totalrevenue", "population", "satisfactionscore",
    "churnvalue", "churnscore", "cltv",
)
TEXT_COLUMNS = (
    "customerid", "gender", "under30", "seniorcitizen", "married", "dependents", "country", "state", "city",
    "latlong", "quarter_x", "referredafriend", "offer", "phoneservice", "multiplelines", "internetservice",
    "internettype", "onlinesecurity", "onlinebackup", "deviceprotectionplan", "premiumtechsupport", "streamingtv",
    "streamingmovies", "streamingmusic", "unlimiteddata", "contract", "paperlessbilling", "paymentmethod",
    "quarter_y", "satisfactionscorelabel", "customerstatus", "churnlabel", "churnscorecategory", "cltvcategory",
    "churncategory", "churnreason",
)
ALL_COLUMNS = MEASURE_COLUMNS + TEXT_COLUMNS + ("target",)


def _long(columns, cast="DOUBLE", nulls=False) -> str:
    sel = ", ".join(f"CAST({c} AS {cast}) AS {c}" for c in columns)
    inc = "INCLUDE NULLS " if nulls else ""
    return f"(SELECT * FROM (SELECT {sel} FROM customer) UNPIVOT {inc}(value FOR column_name IN ({', '.join(columns)})))"


TABLE_INFO_SQL = f"""{_C}
SELECT column_name, count(value) AS n_non_null, count(*) AS n_rows FROM {_long(ALL_COLUMNS, 'VARCHAR', True)}
GROUP BY column_name
"""

DESCRIBE_NUMERIC_SQL = f"""{_C}
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM {_long(MEASURE_COLUMNS + ('target',))} GROUP BY column_name
"""

MISSING_REPORT_SQL = f"""{_C}
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS n_missing,
       round_even(100.0::DOUBLE * (count(*) FILTER (WHERE value IS NULL))::DOUBLE / count(*) * 100, 0) / 100 AS pct
FROM {_long(ALL_COLUMNS, 'VARCHAR', True)} GROUP BY column_name HAVING count(*) FILTER (WHERE value IS NULL) > 0
"""

MISSING_RANKED_SQL = f"""WITH r AS ({MISSING_REPORT_SQL})
SELECT row_number() OVER (ORDER BY pct DESC, column_name) AS rank, column_name, n_missing, pct FROM r
"""

ZSCORE_OUTLIERS_SQL = f"""{_C}, long AS {_long(MEASURE_COLUMNS)},
s AS (SELECT column_name, count(value) AS n, avg(value) AS m, stddev_pop(value) AS sd FROM long GROUP BY 1)
SELECT s.column_name, s.n AS n_values, s.m AS mean, s.sd AS std_pop,
       count(*) FILTER (WHERE s.sd > 0 AND abs(l.value - s.m) / s.sd > 3) AS n_outliers
FROM long l JOIN s USING (column_name) GROUP BY s.column_name, s.n, s.m, s.sd
"""

BOXPLOT_STATS_SQL = f"""{_C}, long AS {_long(MEASURE_COLUMNS)},
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, q1, median, q3, iqr, min(value) FILTER (WHERE value >= lo) AS lower_whisker,
       max(value) FILTER (WHERE value <= hi) AS upper_whisker,
       count(*) FILTER (WHERE value < lo OR value > hi) AS n_beyond
FROM long l JOIN f USING (column_name) GROUP BY f.column_name, q1, median, q3, iqr
"""

OUTLIER_CAPPING_SQL = f"""{_C}, long AS {_long(MEASURE_COLUMNS)},
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, lo AS lower_fence, hi AS upper_fence, count(*) FILTER (WHERE value < lo) AS n_capped_low,
       count(*) FILTER (WHERE value > hi) AS n_capped_high, avg(value) AS mean_before,
       avg(CASE WHEN value IS NOT NULL THEN least(greatest(value, lo), hi) END) AS mean_after
FROM long l JOIN f USING (column_name) GROUP BY f.column_name, lo, hi
"""

CATEGORICAL_SUMMARY_SQL = f"""{_C}, long AS {_long(TEXT_COLUMNS, 'VARCHAR', True)},
g AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL)
SELECT column_name, coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS n_non_null,
       count(value) AS n_distinct, arg_min(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS mode,
       max(n) FILTER (WHERE value IS NOT NULL) AS mode_count
FROM g GROUP BY column_name
"""


# --- the whole exploratory report ------------------------------------------


def _long_section(section: str, df: DataFrame) -> DataFrame:
    """section, item (first column as text), metric, value, value_text: one
    row per other column of each section row."""
    item, *rest = df.schema.fields
    cells = []
    for f in rest:
        numeric = isinstance(f.dataType, NumericType)
        c = F.col(quote(f.name))
        cells.append(
            F.struct(
                F.lit(f.name).alias("metric"),
                (c.cast("double") if numeric else F.lit(None).cast("double")).alias("value"),
                (F.lit(None).cast("string") if numeric else c.cast("string")).alias("value_text"),
            )
        )
    return df.select(
        F.lit(section).alias("section"),
        F.col(quote(item.name)).cast("string").alias("item"),
        F.inline(F.array(*cells)),
    )


def report_sections(table: DataFrame) -> dict[str, DataFrame]:
    """Every section of the exploratory report over one customer table."""
    distribution = profile.class_distribution(table)
    return {
        "overview": profile.table_info(table),
        "numeric_summary": profile.describe_numeric(table),
        "missing_values": profile.missing_ranked(profile.missing_report(table)),
        "class_balance": distribution,
        "imbalance": profile.imbalance_ratio(distribution),
        "zscore_outliers": profile.zscore_outliers(table),
        "boxplot": profile.boxplot_stats(table),
        "categorical_summary": profile.categorical_summary(table),
        "domain_rules": rules.anomaly_report(table),
        "duplicates": profile.duplicate_rows(table),
    }


def exploratory_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole exploratory report: overview, numeric summary, missing
    values, class balance, outliers, categorical summary, domain rules and
    duplicates.

    The customer table is written once and every section reads the written
    table, so the joins run once; each section is written as its own table
    under ``out_dir`` and the report returns all of them in one long table
    (section, item, metric, value, value_text).
    """
    out_dir = out_dir or run_folder(spark, "exploratory_profile")
    table = write_customer_table(customer_table(spark, data_dir), out_dir + "/customer_table")
    parts = []
    for name, section in report_sections(table).items():
        section.write.mode("overwrite").parquet(f"{out_dir}/sections/{name}")
        parts.append(_long_section(name, spark.read.parquet(f"{out_dir}/sections/{name}")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
