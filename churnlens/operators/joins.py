"""Assembling the entity table: one labelled row per joined customer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import binary_label, col, quote
from churnlens.sources.tables import drop_exact
from churnlens.spec import DEFAULT_SPEC, DatasetSpec

# A lookup table is broadcast only below this many rows; above it the join
# shuffles both sides.
BROADCAST_ROW_LIMIT = 2_000_000


def entity_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
    broadcast_right: bool = False,
) -> DataFrame:
    """Inner equi-join on one column.

    Keys match only when exactly equal; NULL keys never match; a key repeated
    on both sides yields every pairing. Shared non-key names get ``_x`` /
    ``_y``. The key keeps its place among the left columns, followed by the
    remaining right columns, so column order follows the sources.

    Without ``broadcast_right`` both sides are merged by key at every size:
    Spark may take a few columns of a large table for a small table, and a
    broadcast of those would pass all its keys through the driver.
    """
    shared = (set(left.columns) & set(right.columns)) - {key}
    lcols = [c + suffixes[0] if c in shared else c for c in left.columns]
    rcols = [c + suffixes[1] if c in shared else c for c in right.columns]
    for new in lcols + rcols:
        if new != key and lcols.count(new) + rcols.count(new) > 1:
            raise ValueError(f"column {new!r} would appear twice after the join")
    rk = "__right_key"
    l_sel = left.select(*(col(c).alias(n) for c, n in zip(left.columns, lcols)))
    r_sel = right.select(*(col(c).alias(rk if c == key else n) for c, n in zip(right.columns, rcols)))
    r_sel = F.broadcast(r_sel) if broadcast_right else r_sel.hint("merge")
    joined = l_sel.join(r_sel, l_sel[quote(key)] == r_sel[rk], "inner")
    return joined.select(*(col(c) for c in lcols), *(col(n) for c, n in zip(right.columns, rcols) if c != key))


def lookup_join(
    left: DataFrame, dim: DataFrame, key: str, row_limit: int = BROADCAST_ROW_LIMIT, suffixes=("_x", "_y")
) -> DataFrame:
    """Many-to-one enrichment from a dimension, broadcast only after its size is checked.

    Broadcasting keeps the left side's partitioning (by customer) for the
    joins that follow, and a hot dimension key (one zip code holding a large
    share of customers) then never concentrates in one task.
    """
    n = dim.count()
    return entity_join(left, dim, key, suffixes, broadcast_right=n <= row_limit)


def with_target(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    if spec.label_source not in df.columns:
        raise ValueError(f"label column {spec.label_source!r} is absent")
    return df.withColumn(spec.target, binary_label(col(spec.label_source)))


def customer_360(tables: dict[str, DataFrame], spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Fold the join plan over the cleaned sources, drop ``id``, add ``target``.

    The per-customer joins all use the same key, so Spark shuffles each
    source once and reuses that partitioning for every following join.
    """
    if spec.label_source not in tables[spec.joins[-1].table].columns and not any(
        spec.label_source in t.columns for t in tables.values()
    ):
        raise ValueError(f"label column {spec.label_source!r} is absent")
    out = tables[spec.base_table]
    for step in spec.joins:
        right = tables[step.table]
        if step.lookup:
            out = lookup_join(out, right, step.key)
        else:
            out = entity_join(out, right, step.key)
    out = drop_exact(out, spec.dropped_after_join)
    return with_target(out, spec)


def joined_row_counts(tables: dict[str, DataFrame], spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """How many rows of each source a customer has, and how many the joined table gives it.

    One row per key found in any keyed source: ``n_<source>`` per source (for
    a lookup table, the pairs with the rows that lead to it), ``n_joined``, and
    ``lost_at``, the first source in join order without a row. The join itself
    never runs: each source is reduced to counts per key, and a customer's
    joined rows are the product of its counts.
    """
    names = [spec.base_table, *(step.table for step in spec.joins)]
    lookups = {step.table: step.key for step in spec.joins if step.lookup}
    keyed = [name for name in names if name not in lookups]
    # The source that holds a lookup's key stands for both: its rows count as pairs.
    leads = {next(name for name in keyed if key in tables[name].columns): (lookup, key) for lookup, key in lookups.items()}
    parts = []
    for name in keyed:
        rows = tables[name].groupBy(spec.key, *([leads[name][1]] if name in leads else [])).agg(F.count(F.lit(1)).alias("n"))
        counts = {name: F.col("n")}
        if name in leads:
            lookup, key = leads[name]
            matches = tables[lookup].where(col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("matches"))
            rows = rows.join(matches, key, "left")
            counts[lookup] = F.col("n") * F.coalesce("matches", F.lit(0))
        parts.append(rows.select(col(spec.key).alias(spec.raw_key), *(counts.get(c, F.lit(0)).cast("bigint").alias(f"n_{c}") for c in names)))
    total = reduce(DataFrame.union, parts).groupBy(spec.raw_key).agg(*(F.sum(f"n_{c}").alias(f"n_{c}") for c in names))
    joined = reduce(Column.__mul__, (F.col(f"n_{c}") for c in names if c not in leads))
    lost = F.coalesce(*(F.when(F.col(f"n_{c}") == 0, F.lit(c)) for c in names))
    return total.select("*", joined.alias("n_joined"), lost.alias("lost_at"))
