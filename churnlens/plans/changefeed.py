"""Jobs over the service change feed: quarantine, reports, state and refresh.

The feed is read with its declared schema; every job first splits it into
valid and quarantined messages and drops redelivered copies, then works on
the valid ones. The stream versions of quarantine, merge and hourly counts
live in :mod:`churnlens.streaming.feed`; the batch forms here give the same
results over the whole feed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.operators import changefeed as cf
from churnlens.operators.joins import customer_360
from churnlens.plans.customer import CUSTOMER_TABLE_SQL, write_customer_table
from churnlens.session import run_folder
from churnlens.sources.tables import clean_source, load_tables, read_source
from churnlens.spec import DEFAULT_SPEC, DatasetSpec
from churnlens.streaming import feed

# The instant at which service_state_as_of reads the state by default.
AS_OF_DEFAULT = datetime(2025, 11, 15, 0, 0, 0, tzinfo=timezone.utc)

STATE_COLUMNS = (
    "customerid",
    "contract",
    "tenureinmonths",
    "monthlycharge",
    "internettype",
    "paymentmethod",
    "paperlessbilling",
    "offer",
    "unlimiteddata",
    "last_update_id",
    "last_effective_at",
)


def read_feed(spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """The change feed as stored, with its declared schema."""
    return read_source(spark, data_dir, spec.feed_table, spec=spec)


def read_services(spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    return clean_source(read_source(spark, data_dir, "services", spec=spec), spec)


def service_updates_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the feed stream and return its quarantine side table."""
    out_dir = out_dir or run_folder(spark, "service_updates")
    feed.run_feed_merge(spark, data_dir, out_dir)
    return feed.quarantine_table(spark, out_dir)


def service_updates_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the feed stream into the written state table and return the
    customers present after it."""
    out_dir = out_dir or run_folder(spark, "service_updates")
    feed.run_feed_merge(spark, data_dir, out_dir)
    return cf.visible(feed.latest_state(spark, out_dir)).select(*STATE_COLUMNS)


def hourly_update_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the windowed count stream and return the counts after the feed."""
    out_dir = out_dir or run_folder(spark, "hourly_update_counts")
    feed.run_hourly_counts(spark, data_dir, out_dir)
    return feed.final_hourly_counts(spark, data_dir, out_dir)


def service_updates_quarantine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages over the whole feed, in one batch."""
    return cf.quarantined(read_feed(spark, data_dir))


def service_updates_merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service state after the whole feed, in one batch."""
    state = cf.apply_feed(read_services(spark, data_dir), read_feed(spark, data_dir))
    return state.select(*STATE_COLUMNS)


def service_state_as_of(spark: SparkSession, data_dir: str, instant: datetime = AS_OF_DEFAULT) -> DataFrame:
    """Service state per customer as known at ``instant``: only messages
    effective and loaded by then take part."""
    feed = cf.known_by(read_feed(spark, data_dir), instant)
    return cf.apply_feed(read_services(spark, data_dir), feed).select(*STATE_COLUMNS)


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.lateness_by_day(cf.valid_messages(read_feed(spark, data_dir)))


def most_updated_customers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` customers by number of valid messages (ties: customer_id).

    The per-customer counts are combined before the shuffle; the ranking is
    a top-k over one row per customer, which Spark keeps as a bounded heap
    per task rather than a full sort.
    """
    activity = cf.customer_activity(cf.valid_messages(read_feed(spark, data_dir)))
    best = activity.orderBy(F.col("n_messages").desc(), F.col("customer_id").asc()).limit(top)
    order = Window.orderBy(F.col("n_messages").desc(), F.col("customer_id").asc())
    return best.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_id",
        "n_messages",
        "n_deletes",
        "first_effective_at",
        "last_effective_at",
    )


def contract_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    per = cf.first_last_contract(cf.valid_upserts(read_feed(spark, data_dir)))
    return per.groupBy("from_contract", "to_contract").agg(F.count(F.lit(1)).alias("n_customers"))


def refreshed_customer_table(spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """The customer table built from services with the feed applied."""
    tables = load_tables(spark, data_dir, spec)
    tables["services"] = cf.refresh_services(tables["services"], read_feed(spark, data_dir, spec), spec)
    return customer_360(tables, spec)


def current_customer_360(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the refreshed customer table for the next scoring run."""
    path = out_path or run_folder(spark, "current_customer_table")
    return write_customer_table(refreshed_customer_table(spark, data_dir), path)


# --- drift between the snapshot and the feed --------------------------------

# monthlycharge bins: below 20, ten-wide bins from 20 to 120, then 120 and up.
CHARGE_BIN_LOW = 20
CHARGE_BIN_HIGH = 120
CHARGE_BIN_WIDTH = 10
SHARE_FLOOR = 0.0001


def charge_bin(c) -> F.Column:
    lower = (F.floor(c / CHARGE_BIN_WIDTH) * CHARGE_BIN_WIDTH).cast("bigint").cast("string")
    return (
        F.when(c.isNull() | F.isnan(c), F.lit("missing"))
        .when(c < CHARGE_BIN_LOW, F.lit(f"lt{CHARGE_BIN_LOW}"))
        .when(c >= CHARGE_BIN_HIGH, F.lit(f"ge{CHARGE_BIN_HIGH}"))
        .otherwise(lower)
    )


def _bins(df: DataFrame, charge: str, contract: str, side: str) -> DataFrame:
    binned = df.select(
        F.inline(
            F.array(
                F.struct(F.lit("monthlycharge").alias("feature"), charge_bin(F.col(charge).cast("double")).alias("bin")),
                F.struct(F.lit("contract").alias("feature"), F.coalesce(F.col(contract), F.lit("missing")).alias("bin")),
            )
        )
    )
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("feature"))
    return counts.select("feature", "bin", (F.col("n") / total).alias(side))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and bin: base and current shares and the PSI term.

    Both sides shrink to one row per (feature, bin) before the join, so the
    join and the per-feature totals run over a handful of rows.
    """
    base = _bins(read_services(spark, data_dir), "monthlycharge", "contract", "base_share")
    current = _bins(cf.valid_upserts(read_feed(spark, data_dir)), "monthly_charge", "contract", "current_share")
    both = base.join(current, ["feature", "bin"], "full_outer").fillna(0.0, ["base_share", "current_share"])
    b = F.greatest(F.col("base_share"), F.lit(SHARE_FLOOR))
    c = F.greatest(F.col("current_share"), F.lit(SHARE_FLOOR))
    return both.select("feature", "bin", "base_share", "current_share", ((c - b) * F.log(c / b)).alias("psi_term"))


def _missing_pcts(df: DataFrame, names: list[tuple[str, str]], side: str) -> DataFrame:
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, (src, _) in enumerate(names):
        miss = F.col(src).isNull()
        if types[src] in ("double", "float"):
            miss = miss | F.isnan(F.col(src))
        aggs.append(F.count(F.when(miss, 1)).alias(f"m{i}"))
    row = df.agg(*aggs)
    pairs = [
        F.struct(F.lit(clean).alias("column_name"), (F.lit(100.0) * F.col(f"m{i}") / F.col("__n")).alias(side))
        for i, (_, clean) in enumerate(names)
    ]
    return row.select(F.inline(F.array(*pairs)))


def missing_rate_drift(spark: SparkSession, data_dir: str, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Missing-value rate of each service field in the snapshot and the feed.

    Each side is one aggregation pass producing one row; the eight columns
    then unfold into rows.
    """
    base = _missing_pcts(read_services(spark, data_dir), [(c, c) for _, c in spec.feed_columns], "base_missing_pct")
    current = _missing_pcts(cf.valid_upserts(read_feed(spark, data_dir)), list(spec.feed_columns), "current_missing_pct")
    both = base.join(current, "column_name")
    return both.select(
        "column_name",
        "base_missing_pct",
        "current_missing_pct",
        (F.col("current_missing_pct") - F.col("base_missing_pct")).alias("change"),
    )


# --- reference SQL over the raw tables, for checking the jobs above ---------

_VALID_SQL = """
valid AS (
    SELECT DISTINCT ON (update_id) *
    FROM service_updates
    WHERE customer_id IS NOT NULL AND op IN ('upsert', 'delete') AND effective_at IS NOT NULL
    ORDER BY update_id
)"""

SERVICE_UPDATES_QUARANTINE_SQL = """
SELECT DISTINCT update_id, customer_id, op,
       CASE WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
            ELSE 'missing_effective_at' END AS reason,
       loaded_at
FROM service_updates
WHERE customer_id IS NULL OR op IS NULL OR op NOT IN ('upsert', 'delete') OR effective_at IS NULL
"""

_MERGE_SQL = """
WITH {valid},
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY effective_at DESC, update_id DESC) AS rn
        FROM valid {known}
    ) WHERE rn = 1
),
snapshot AS (
    SELECT customer_id AS customerid,
           max(struct_pack(contract := contract, tenureinmonths := tenure_in_months,
                           monthlycharge := CASE WHEN isnan(monthly_charge) THEN NULL ELSE monthly_charge END,
                           internettype := internet_type, paymentmethod := payment_method,
                           paperlessbilling := paperless_billing, offer := offer,
                           unlimiteddata := unlimited_data)) AS s
    FROM services GROUP BY customer_id
)
SELECT coalesce(s.customerid, l.customer_id) AS customerid,
       CASE WHEN l.update_id IS NULL THEN s.s.contract ELSE l.contract END AS contract,
       CASE WHEN l.update_id IS NULL THEN s.s.tenureinmonths ELSE l.tenure_in_months END AS tenureinmonths,
       CASE WHEN l.update_id IS NULL THEN s.s.monthlycharge
            WHEN isnan(l.monthly_charge) THEN NULL ELSE l.monthly_charge END AS monthlycharge,
       CASE WHEN l.update_id IS NULL THEN s.s.internettype ELSE l.internet_type END AS internettype,
       CASE WHEN l.update_id IS NULL THEN s.s.paymentmethod ELSE l.payment_method END AS paymentmethod,
       CASE WHEN l.update_id IS NULL THEN s.s.paperlessbilling ELSE l.paperless_billing END AS paperlessbilling,
       CASE WHEN l.update_id IS NULL THEN s.s.offer ELSE l.offer END AS offer,
       CASE WHEN l.update_id IS NULL THEN s.s.unlimiteddata ELSE l.unlimited_data END AS unlimiteddata,
       l.update_id AS last_update_id,
       l.effective_at AS last_effective_at
FROM snapshot s FULL OUTER JOIN latest l ON s.customerid = l.customer_id
WHERE l.op IS NULL OR l.op = 'upsert'
"""

SERVICE_UPDATES_MERGE_SQL = _MERGE_SQL.format(valid=_VALID_SQL, known="")

SERVICE_STATE_AS_OF_SQL = _MERGE_SQL.format(
    valid=_VALID_SQL,
    known="WHERE effective_at <= TIMESTAMPTZ '2025-11-15 00:00:00+00' AND loaded_at <= TIMESTAMPTZ '2025-11-15 00:00:00+00'",
)

LATE_UPDATE_REPORT_SQL = f"""
WITH {_VALID_SQL},
lat AS (
    SELECT CAST(effective_at AT TIME ZONE 'UTC' AS DATE) AS day,
           epoch_us(loaded_at) - epoch_us(effective_at) AS us
    FROM valid
)
SELECT day, count(*) AS n_messages,
       count(*) FILTER (WHERE us > 86400000000) AS n_late,
       count(*) FILTER (WHERE us > 30 * 86400000000) AS n_very_late,
       max(us) / 3600000000.0 AS max_lateness_hours
FROM lat GROUP BY day
"""

MOST_UPDATED_CUSTOMERS_SQL = f"""
WITH {_VALID_SQL},
per AS (
    SELECT customer_id, count(*) AS n_messages, count(*) FILTER (WHERE op = 'delete') AS n_deletes,
           min(effective_at) AS first_effective_at, max(effective_at) AS last_effective_at
    FROM valid GROUP BY customer_id
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY n_messages DESC, customer_id COLLATE "C" ASC) AS INTEGER) AS rank, *
    FROM per
) WHERE rank <= 10
"""

HOURLY_UPDATE_COUNTS_SQL = f"""
WITH {_VALID_SQL},
w AS (
    SELECT time_bucket(INTERVAL 1 HOUR, effective_at) AS window_start, op, customer_id, loaded_at FROM valid
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, op,
       count(*) AS n_messages, count(DISTINCT customer_id) AS n_customers
FROM w WHERE loaded_at <= window_start + INTERVAL 1 HOUR + INTERVAL 7 DAY
GROUP BY ALL
"""

CONTRACT_TRANSITIONS_SQL = f"""
WITH {_VALID_SQL},
ordered AS (
    SELECT customer_id, contract,
           row_number() OVER (PARTITION BY customer_id ORDER BY effective_at, update_id) AS first_rn,
           row_number() OVER (PARTITION BY customer_id ORDER BY effective_at DESC, update_id DESC) AS last_rn
    FROM valid WHERE op = 'upsert'
)
SELECT f.contract AS from_contract, l.contract AS to_contract, count(*) AS n_customers
FROM ordered f JOIN ordered l ON f.customer_id = l.customer_id AND f.first_rn = 1 AND l.last_rn = 1
GROUP BY ALL
"""

FEATURE_DRIFT_SQL = f"""
WITH {_VALID_SQL},
sides AS (
    SELECT 'base' AS side, monthly_charge AS mc, contract FROM services
    UNION ALL
    SELECT 'current', monthly_charge, contract FROM valid WHERE op = 'upsert'
),
binned AS (
    SELECT side, 'monthlycharge' AS feature,
           CASE WHEN mc IS NULL OR isnan(mc) THEN 'missing'
                WHEN mc < 20 THEN 'lt20' WHEN mc >= 120 THEN 'ge120'
                ELSE CAST(CAST(floor(mc / 10) * 10 AS BIGINT) AS VARCHAR) END AS bin
    FROM sides
    UNION ALL
    SELECT side, 'contract', coalesce(contract, 'missing') FROM sides
),
shares AS (
    SELECT side, feature, bin,
           count(*) / sum(count(*)) OVER (PARTITION BY side, feature) AS share
    FROM binned GROUP BY side, feature, bin
),
both_sides AS (
    SELECT feature, bin,
           coalesce(max(share) FILTER (WHERE side = 'base'), 0) AS base_share,
           coalesce(max(share) FILTER (WHERE side = 'current'), 0) AS current_share
    FROM shares GROUP BY feature, bin
)
SELECT feature, bin, base_share, current_share,
       (greatest(current_share, 0.0001) - greatest(base_share, 0.0001))
       * ln(greatest(current_share, 0.0001) / greatest(base_share, 0.0001)) AS psi_term
FROM both_sides
"""

_MISSING_COLUMNS = (
    ("contract", "contract", "contract IS NULL"),
    ("tenureinmonths", "tenure_in_months", "tenure_in_months IS NULL"),
    ("monthlycharge", "monthly_charge", "monthly_charge IS NULL OR isnan(monthly_charge)"),
    ("internettype", "internet_type", "internet_type IS NULL"),
    ("paymentmethod", "payment_method", "payment_method IS NULL"),
    ("paperlessbilling", "paperless_billing", "paperless_billing IS NULL"),
    ("offer", "offer", "offer IS NULL"),
    ("unlimiteddata", "unlimited_data", "unlimited_data IS NULL"),
)

MISSING_RATE_DRIFT_SQL = f"WITH {_VALID_SQL},\nrates AS (\n" + "\nUNION ALL\n".join(
    f"""    SELECT '{clean}' AS column_name,
           (SELECT 100.0 * count(*) FILTER (WHERE {miss}) / count(*) FROM services) AS base_missing_pct,
           (SELECT 100.0 * count(*) FILTER (WHERE {miss}) / count(*) FROM valid WHERE op = 'upsert')
               AS current_missing_pct"""
    for clean, _, miss in _MISSING_COLUMNS
) + "\n)\nSELECT *, current_missing_pct - base_missing_pct AS change FROM rates\n"

_REFRESHED_SERVICES = ", ".join(
    f"CASE WHEN l.op = 'upsert' THEN l.{raw} ELSE s.{raw} END AS {raw}" for raw, _ in DEFAULT_SPEC.feed_columns
)

CURRENT_CUSTOMER_360_SQL = f"""
WITH {_VALID_SQL},
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY effective_at DESC, update_id DESC) AS rn
        FROM valid
    ) WHERE rn = 1
),
refreshed AS (
    SELECT s.* REPLACE ({_REFRESHED_SERVICES})
    FROM services s LEFT JOIN latest l ON s.customer_id = l.customer_id
    WHERE l.op IS NULL OR l.op <> 'delete'
)
""" + CUSTOMER_TABLE_SQL.replace("JOIN services s ON", "JOIN refreshed s ON")
