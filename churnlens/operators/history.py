"""The change feed over time: validity periods, and states as known at several instants.

Both start from the snapshot's services rows. A customer with differing rows
is taken at the one that sorts first by the service columns, nulls last.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import col
from churnlens.operators.changefeed import after_image, instant_literal, rejection_reason, service_columns
from churnlens.operators.ordered import following, large_groups
from churnlens.spec import DEFAULT_SPEC, DatasetSpec


def first_services(services: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Key and service columns, one row per customer of the cleaned services table."""
    cols = service_columns(spec)
    ranked = F.struct(*(x for i, c in enumerate(cols) for x in (col(c).isNull().alias(f"no{i}"), col(c).alias(c))))
    return services.groupBy(spec.key).agg(F.min(ranked).alias("s")).select(spec.key, *(F.col(f"s.{c}").alias(c) for c in cols))


def service_periods(services: DataFrame, feed: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per period in which a customer's service columns held.

    A customer of the snapshot starts with a period without ``valid_from``.
    Every valid message ends the period before it, and an upsert starts one of
    its own. Of messages equal in customer and time only the largest
    ``update_id`` counts. ``valid_to`` is exclusive and null while open.

    Messages are partitioned by customer once, for all steps. The few customers
    with more messages than a task should hold are cut into slices of time.
    """
    cols = service_columns(spec)
    fields = ["update_id", "op", *cols]
    changes = after_image(feed.where(rejection_reason(spec).isNull()), spec).withColumnRenamed("effective_at", "valid_from")
    start = first_services(services, spec).select(
        spec.key,
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit("upsert").alias("op"),
        *cols,
    )

    def periods(start: DataFrame, changes: DataFrame, whole_groups: bool) -> DataFrame:
        # Only the start of a customer has no time, so it is never grouped with a message.
        events = start.unionByName(changes).groupBy(spec.key, "valid_from").agg(F.max(F.struct(*fields)).alias("m"))
        events = events.select(spec.key, "valid_from", *(F.col(f"m.{c}").alias(c) for c in fields))
        events = following(events, [spec.key], ["valid_from"], "valid_from", "valid_to", whole_groups=whole_groups)
        return events.where("op != 'delete'").select(spec.key, "valid_from", "valid_to", "update_id", *cols)

    busy = large_groups(changes, spec.key)
    if not busy:
        return periods(start, changes.repartition(spec.key), True)
    is_busy = F.coalesce(F.col(spec.key).isin(busy), F.lit(False))
    others = periods(start.where(~is_busy), changes.where(~is_busy).repartition(spec.key), True)
    # Copies and ties of a busy customer's messages are combined in each task, before any move.
    return others.union(periods(start.where(is_busy), changes.where(is_busy), False))


def known_states(
    services: DataFrame,
    feed: DataFrame,
    instants: tuple[datetime, ...],
    horizon: timedelta,
    spec: DatasetSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The service state at each instant, as far as it was known by then, with what followed.

    One row per instant (``cutoff``) and customer present at it. ``label`` is 1
    when a delete takes effect after the instant and up to ``horizon`` later,
    whenever it arrives. All instants are answered by one aggregation, which
    sends one row per customer and task.
    """
    cols = service_columns(spec)
    fields = ["effective_at", "update_id", "op", *cols]
    valid = feed.where(rejection_reason(spec).isNull())
    image = after_image(valid, spec, "loaded_at")
    aggregates: list[Column] = []
    for i, instant in enumerate(instants):
        t, end = instant_literal(instant), instant_literal(instant + horizon)
        known = (F.col("effective_at") <= t) & (F.col("loaded_at") <= t)
        left = (F.col("op") == "delete") & (F.col("effective_at") > t) & (F.col("effective_at") <= end)
        aggregates += [F.max(F.when(known, F.struct(*fields))).alias(f"m{i}"), F.max(left.cast("int")).alias(f"l{i}")]
    latest = image.groupBy(F.col(spec.key).alias("__key")).agg(*aggregates)
    start = first_services(services, spec).select(spec.key, F.struct(*cols).alias("s"))
    both = start.join(latest, F.col(spec.key) == F.col("__key"), "full_outer")

    def state(i: int) -> Column:
        message = F.struct(*(F.col(f"m{i}.{c}").alias(c) for c in cols))
        held = F.when(F.col(f"m{i}").isNull(), F.col("s")).when(F.col(f"m{i}.op") == "upsert", message)
        return F.struct(instant_literal(instants[i]).alias("cutoff"), held.alias("s"), F.coalesce(f"l{i}", F.lit(0)).alias("label"))

    rows = both.select(F.coalesce(spec.key, "__key").alias(spec.key), F.inline(F.array(*(state(i) for i in range(len(instants))))))
    return rows.where("s is not null").select("cutoff", spec.key, *(F.col(f"s.{c}").alias(c) for c in cols), "label")
