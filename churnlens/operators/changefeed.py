"""Change-feed operators: message validity, redelivery, and applying changes.

A feed message carries ``update_id``, ``customer_id``, ``op`` ('upsert' or
'delete'), ``effective_at``, ``loaded_at`` and the after-image of the eight
service columns. Redelivered copies share an ``update_id`` and are equal, so
dropping repeated ids is exact. The message that decides a customer's state
is the one with the latest ``effective_at`` (ties: the larger ``update_id``),
whatever order or delay the messages arrive with.

Applying the feed is a keyed merge: the latest message per customer comes
from a ``max`` over a struct that orders by (effective_at, update_id), an
aggregate Spark combines inside each task before the shuffle, so a customer
with millions of messages sends one partial row per task, not its messages.
The merge with the current state is one join on the customer key. State rows
keep their last (effective_at, update_id) and a deleted flag, so applying a
message twice or out of order gives the same state (the merge is idempotent
and order-free), which is what lets a stream restart from its checkpoint.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import col, utc_day
from churnlens.spec import DEFAULT_SPEC, DatasetSpec

# Quarantine reasons, checked in this order; a message gets the first it fails.
MISSING_CUSTOMER = "missing_customer"
BAD_OP = "bad_op"
MISSING_EFFECTIVE_AT = "missing_effective_at"


def rejection_reason(spec: DatasetSpec = DEFAULT_SPEC) -> Column:
    """The first rule a message fails, or NULL for a valid message.

    ``op`` must equal one of the declared operations exactly; 'UPSERT' or
    'Delete' fail.
    """
    op_ok = F.col("op").isin(*spec.feed_ops)
    return (
        F.when(F.col("customer_id").isNull(), F.lit(MISSING_CUSTOMER))
        .when(F.col("op").isNull() | ~op_ok, F.lit(BAD_OP))
        .when(F.col("effective_at").isNull(), F.lit(MISSING_EFFECTIVE_AT))
    )


def one_per_update(feed: DataFrame) -> DataFrame:
    """Drop redelivered copies (equal rows sharing an ``update_id``)."""
    return feed.dropDuplicates(["update_id"])


def quarantined(feed: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """update_id, customer_id, op, reason, loaded_at of every message that
    cannot be applied, once per ``update_id``."""
    rejected = feed.withColumn("reason", rejection_reason(spec)).where(F.col("reason").isNotNull())
    return one_per_update(rejected.select("update_id", "customer_id", "op", "reason", "loaded_at"))


def valid_messages(feed: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Messages that pass every rule, once per ``update_id``."""
    return one_per_update(feed.where(rejection_reason(spec).isNull()))


def valid_upserts(feed: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    return valid_messages(feed, spec).where(F.col("op") == "upsert")


def instant_literal(instant: datetime) -> Column:
    """A timestamp literal for an aware datetime (naive means UTC),
    independent of the session time zone."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def known_by(feed: DataFrame, instant: datetime) -> DataFrame:
    """Messages effective and loaded no later than ``instant``: what the
    system knew at that time."""
    t = instant_literal(instant)
    return feed.where((F.col("effective_at") <= t) & (F.col("loaded_at") <= t))


def service_columns(spec: DatasetSpec = DEFAULT_SPEC) -> list[str]:
    return [clean for _, clean in spec.feed_columns]


def after_image(messages: DataFrame, spec: DatasetSpec = DEFAULT_SPEC, *more: str) -> DataFrame:
    """customerid, op, effective_at, update_id, ``more`` columns and the eight
    service columns under their cleaned names; NaN becomes NULL."""
    types = dict((f.name, f.dataType.simpleString()) for f in messages.schema.fields)
    values = []
    for raw, clean in spec.feed_columns:
        c = col(raw)
        if types.get(raw) in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        values.append(c.alias(clean))
    return messages.select(
        F.col("customer_id").alias(spec.key), "op", "effective_at", "update_id", *more, *values
    )


def latest_per_customer(messages: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """The deciding message of each customer among valid, deduplicated
    messages: latest ``effective_at``, ties broken by the larger ``update_id``."""
    image = after_image(messages, spec)
    fields = ["effective_at", "update_id", "op", *service_columns(spec)]
    best = image.groupBy(spec.key).agg(F.max(F.struct(*fields)).alias("m"))
    return best.select(spec.key, *(F.col("m." + f).alias(f) for f in fields))


def initial_state(services: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """One state row per customer of the cleaned services table.

    A customer with several differing services rows keeps one of them (the
    largest by column order), so the result is deterministic.
    """
    cols = service_columns(spec)
    one = services.groupBy(spec.key).agg(F.max(F.struct(*(col(c) for c in cols))).alias("s"))
    return one.select(
        spec.key,
        *(F.col("s." + c).alias(c) for c in cols),
        F.lit(None).cast("bigint").alias("last_update_id"),
        F.lit(None).cast("timestamp").alias("last_effective_at"),
        F.lit(False).alias("is_deleted"),
    )


def merge_state(state: DataFrame, latest: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Apply each customer's deciding message to the state.

    A message wins when the state holds no message for the customer or an
    earlier one by (effective_at, update_id). An upsert sets all eight
    columns (NULLs included); a delete keeps a tombstone (``is_deleted``) so
    that an older message arriving later cannot bring the customer back.
    """
    cols = service_columns(spec)
    s, m = state.alias("s"), latest.alias("m")
    joined = s.join(m, F.col("s." + spec.key) == F.col("m." + spec.key), "full_outer")
    has_msg = F.col("m.update_id").isNotNull()
    state_key = F.struct(F.col("s.last_effective_at"), F.col("s.last_update_id"))
    msg_key = F.struct(F.col("m.effective_at"), F.col("m.update_id"))
    newer = has_msg & (F.col("s.last_update_id").isNull() | (msg_key > state_key))

    def pick(msg_col: Column, state_col: Column) -> Column:
        return F.when(newer, msg_col).otherwise(state_col)

    return joined.select(
        F.coalesce(F.col("s." + spec.key), F.col("m." + spec.key)).alias(spec.key),
        *(pick(F.col("m." + c), F.col("s." + c)).alias(c) for c in cols),
        pick(F.col("m.update_id"), F.col("s.last_update_id")).alias("last_update_id"),
        pick(F.col("m.effective_at"), F.col("s.last_effective_at")).alias("last_effective_at"),
        pick(F.col("m.op") == "delete", F.col("s.is_deleted")).alias("is_deleted"),
    )


def visible(state: DataFrame) -> DataFrame:
    """Customers present in the state (tombstones removed)."""
    return state.where(~F.col("is_deleted")).drop("is_deleted")


def apply_feed(services: DataFrame, feed: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Service state after every valid message of ``feed``, in one batch."""
    # Copies of a message can't change which one is latest, so they stay.
    latest = latest_per_customer(feed.where(rejection_reason(spec).isNull()), spec)
    return visible(merge_state(initial_state(services, spec), latest, spec))


def refresh_services(services: DataFrame, feed: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """The cleaned services rows with each customer's deciding message applied.

    Every services row of a customer whose deciding message is a delete is
    removed; an upsert replaces the eight service columns of each of the
    customer's rows; other rows stay as they are. Upserts for customers
    without a services row add nothing, since the other sources have no row
    for them either.
    """
    cols = service_columns(spec)
    # Copies of a message can't change which one is latest, so they stay.
    latest = latest_per_customer(feed.where(rejection_reason(spec).isNull()), spec)
    r, m = services.alias("r"), latest.alias("m")
    joined = r.join(m, F.col("r." + spec.key) == F.col("m." + spec.key), "left")
    kept = joined.where(F.col("m.op").isNull() | (F.col("m.op") != "delete"))
    upsert = F.col("m.op") == "upsert"
    out = []
    for c in services.columns:
        if c in cols:
            out.append(F.when(upsert, F.col("m." + c)).otherwise(F.col("r." + c)).alias(c))
        else:
            out.append(F.col("r." + c).alias(c))
    return kept.select(*out)


# --- reports over the valid messages ----------------------------------------

DAY = 24 * 3600


def lateness_by_day(valid: DataFrame) -> DataFrame:
    """day, n_messages, n_late (> 1 day), n_very_late (> 30 days) and
    max_lateness_hours, per UTC day of ``effective_at``."""
    lateness = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("effective_at"))
    rows = valid.select(utc_day(F.col("effective_at")).alias("day"), lateness.alias("late_us"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("late_us") > DAY * 10**6, 1)).alias("n_late"),
        F.count(F.when(F.col("late_us") > 30 * DAY * 10**6, 1)).alias("n_very_late"),
        (F.max("late_us") / F.lit(3600.0 * 10**6)).alias("max_lateness_hours"),
    )


def customer_activity(valid: DataFrame) -> DataFrame:
    """customer_id, n_messages, n_deletes, first_effective_at, last_effective_at."""
    return valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("n_deletes"),
        F.min("effective_at").alias("first_effective_at"),
        F.max("effective_at").alias("last_effective_at"),
    )


def first_last_contract(upserts: DataFrame) -> DataFrame:
    """customer_id, from_contract (first upsert), to_contract (last upsert),
    ordering by (effective_at, update_id); both map-side combinable."""
    key = F.struct("effective_at", "update_id", "contract")
    per = upserts.groupBy("customer_id").agg(F.min(key).alias("a"), F.max(key).alias("b"))
    return per.select("customer_id", F.col("a.contract").alias("from_contract"), F.col("b.contract").alias("to_contract"))
