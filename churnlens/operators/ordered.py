"""Running totals in a global sort order, computed in parallel.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Here the rows are range-partitioned on the sort key instead, so each
task holds one contiguous slice of the order. The slice boundaries are pinned
by a reliable checkpoint (a lost executor recomputes the same slices), each
slice's totals are summed (one row per slice), the totals of all earlier
slices are added as an offset (a table with one row per slice, so its size is
bounded by the slice count), and a window within each slice finishes the sum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import quote

_SLICE = "__slice"


def slice_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    df: DataFrame,
    order_by: list[Column],
    totals: dict[str, Column],
    slices: int | None = None,
) -> DataFrame:
    """``df`` with one column per entry of ``totals``: the inclusive running sum
    of that expression over all rows in ``order_by`` order.

    Rows equal in every sort key are summed in an arbitrary but fixed order,
    so callers pass keys that are unique, or only read the last of equal rows.
    """
    n = slices or slice_count(df)
    parts = {name: f"__part_{name}" for name in totals}
    ranged = (
        df.select("*", *(F.coalesce(expr, F.lit(0)).alias(parts[name]) for name, expr in totals.items()))
        .repartitionByRange(n, *order_by)
        .withColumn(_SLICE, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_slice = ranged.groupBy(_SLICE).agg(*(F.sum(p).alias(p) for p in parts.values()))
    before = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        _SLICE, *(F.coalesce(F.sum(p).over(before), F.lit(0)).alias(f"__off_{name}") for name, p in parts.items())
    )
    within = Window.partitionBy(_SLICE).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    # One row per slice: the offsets table is bounded by the slice count.
    out = ranged.join(F.broadcast(offsets), _SLICE)
    out = out.select(
        *(F.col(c) for c in df.columns),
        *((F.col(f"__off_{name}") + F.sum(p).over(within)).alias(name) for name, p in parts.items()),
    )
    return out


def row_numbers(df: DataFrame, order_by: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with a 1-based position in ``order_by`` order (ties broken arbitrarily)."""
    return running_totals(df, order_by, {name: F.lit(1).cast("long")})


def large_groups(df: DataFrame, group: str, slices: int | None = None) -> list:
    """The values of ``group`` that hold more rows than one of ``slices`` equal parts of ``df``.

    There are fewer of them than slices, at any data size. Each task counts in
    a sketch of bounded size, so a group close to the limit may fall on either side.
    """
    n = slices or slice_count(df)
    found = df.agg(F.count(F.lit(1)).alias("n_rows"), F.expr(f"approx_top_k({quote(group)}, {n}, {4 * n})").alias("top")).first()
    return [g["item"] for g in found["top"] or [] if g["count"] * n > found["n_rows"]]


def mark_repeated(df: DataFrame, key: str, name: str, large: list) -> DataFrame:
    """``df`` with ``name``: whether the row shares its ``key`` with another one.

    Rows that are already partitioned and sorted by key, as after a merge join,
    stay where they are. Keys in ``large`` are marked without a look at their rows,
    since a task would have to hold all rows of a key.
    """
    several = F.count(F.lit(1)).over(Window.partitionBy(key)) > 1
    if not large:
        return df.select("*", several.alias(name))
    is_large = F.coalesce(F.col(key).isin(large), F.lit(False))
    return df.where(~is_large).select("*", several.alias(name)).union(df.where(is_large).select("*", F.lit(True).alias(name)))


def following(
    df: DataFrame, group_by: list[str], order_by: list[str], value: str, name: str, slices: int | None = None, whole_groups: bool = False
) -> DataFrame:
    """``df`` with ``name``: the ``value`` of the next row of the same group.

    Rows of a group follow each other by ``order_by`` (ascending, nulls
    first); the last one gets NULL. A group may hold any share of the rows,
    since slices of the order cut through it: a slice's last row takes its
    value from the first row of the next slice that has any.

    With ``whole_groups`` a task reads each group whole. Rows that are already
    partitioned by group then stay where they are, but no group may be large.
    """
    if whole_groups:
        return df.select("*", F.lead(value).over(Window.partitionBy(*group_by).orderBy(*order_by)).alias(name))
    keys = [*group_by, *order_by]
    ranged = (
        df.repartitionByRange(slices or slice_count(df), *keys).withColumn(_SLICE, F.spark_partition_id()).checkpoint(eager=True)
    )
    found = F.struct(F.col(value).alias("value"))
    # Nulls come first in a struct's order too, so this is each slice's first row.
    starts = ranged.groupBy(_SLICE).agg(F.min(F.struct(*keys, found.alias("found"))).alias("__start"))
    after = starts.select(_SLICE, F.lead("__start").over(Window.orderBy(_SLICE)).alias("__start"))
    within = Window.partitionBy(_SLICE, *group_by).orderBy(*order_by)
    same_group = [F.col(f"__start.{c}").eqNullSafe(F.col(c)) for c in group_by]
    across = F.when(reduce(Column.__and__, same_group), F.col("__start.found"))
    # One row per slice: the table of starts is bounded by the slice count.
    out = ranged.withColumn("__next", F.lead(found).over(within)).join(F.broadcast(after), _SLICE, "left")
    return out.select(*df.columns, F.coalesce("__next", across)["value"].alias(name))
