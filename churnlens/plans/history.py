"""Jobs over the history of each customer's services: periods and training rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.history import known_states, service_periods
from churnlens.plans.changefeed import read_feed, read_services
from churnlens.plans.modeling import store
from churnlens.session import run_folder
from churnlens.sources.tables import clean_source, read_source
from churnlens.spec import DEFAULT_SPEC

# Month starts at which training rows are taken, and how far their labels look ahead.
CUTOFFS = tuple(datetime(2025, month, 1, tzinfo=timezone.utc) for month in (10, 11, 12))
HORIZON = timedelta(days=30)


def service_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the full history of each customer's service state, with validity periods."""
    periods = service_periods(read_services(spark, data_dir), read_feed(spark, data_dir))
    return store(periods, out_path or run_folder(spark, "service_history"))


def event_window_training_set(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    cutoffs: tuple[datetime, ...] = CUTOFFS,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Write training rows from what was known at each month's start, labelled by cancellation soon after.

    Customers that the snapshot reports as lost already are left out.
    """
    rows = known_states(read_services(spark, data_dir), read_feed(spark, data_dir), cutoffs, horizon)
    status = clean_source(read_source(spark, data_dir, "churn_status"))
    lost = status.where(F.col("customerstatus") == "Churned").select(DEFAULT_SPEC.key)
    return store(rows.join(lost, DEFAULT_SPEC.key, "left_anti").select(*rows.columns), out_path or run_folder(spark, "event_window_training_set"))


# --- reference SQL over the raw tables, for checking the jobs above ---------

_NAMES = ", ".join(clean for _, clean in DEFAULT_SPEC.feed_columns)


def _values(table: str) -> str:
    """The service columns under their cleaned names; NaN is recognised by its text form."""
    return ", ".join(
        f"CASE WHEN CAST({table}.{raw} AS VARCHAR) = 'nan' THEN NULL ELSE {table}.{raw} END AS {clean}" if raw == "monthly_charge" else f"{table}.{raw} AS {clean}"
        for raw, clean in DEFAULT_SPEC.feed_columns
    )


_BASE_SQL = f"""
valid AS (
    SELECT DISTINCT update_id, customer_id AS customerid, op, effective_at, loaded_at, {_values('u')}
    FROM service_updates u
    WHERE customer_id IS NOT NULL AND op IN ('upsert', 'delete') AND effective_at IS NOT NULL
),
snapshot AS (
    SELECT DISTINCT ON (customerid) * FROM (SELECT customer_id AS customerid, {_values('s')} FROM services s)
    ORDER BY customerid, {', '.join(f'{clean} NULLS LAST' for _, clean in DEFAULT_SPEC.feed_columns)}
)"""

SERVICE_HISTORY_SQL = f"""
WITH {_BASE_SQL},
events AS (
    SELECT customerid, CAST(NULL AS TIMESTAMPTZ) AS valid_from, CAST(NULL AS BIGINT) AS update_id, 'upsert' AS op, {_NAMES}
    FROM snapshot
    UNION ALL
    SELECT customerid, effective_at, update_id, op, {_NAMES} FROM valid
    QUALIFY row_number() OVER (PARTITION BY customerid, effective_at ORDER BY update_id DESC) = 1
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customerid ORDER BY valid_from NULLS FIRST) AS valid_to FROM events
)
SELECT customerid, valid_from, valid_to, update_id, {_NAMES} FROM periods WHERE op = 'upsert'
"""

EVENT_WINDOW_TRAINING_SET_SQL = f"""
WITH {_BASE_SQL},
cutoffs AS (SELECT unnest([{', '.join(f"TIMESTAMPTZ '{t:%Y-%m-%d} 00:00:00+00'" for t in CUTOFFS)}]) AS cutoff),
known AS (
    SELECT cutoff, v.* FROM cutoffs JOIN valid v ON effective_at <= cutoff AND loaded_at <= cutoff
    QUALIFY row_number() OVER (PARTITION BY cutoff, customerid ORDER BY effective_at DESC, update_id DESC) = 1
),
states AS (
    SELECT cutoff, customerid, {_NAMES} FROM known WHERE op = 'upsert'
    UNION ALL
    SELECT cutoff, customerid, {_NAMES} FROM cutoffs, snapshot s
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.cutoff = cutoffs.cutoff AND k.customerid = s.customerid)
)
SELECT s.*, CAST(EXISTS (
           SELECT 1 FROM valid v WHERE v.customerid = s.customerid AND op = 'delete'
           AND effective_at > cutoff AND effective_at <= cutoff + INTERVAL 30 DAY) AS INTEGER) AS label
FROM states s
WHERE customerid NOT IN (SELECT customer_id FROM churn_status WHERE customer_status = 'Churned')
"""
