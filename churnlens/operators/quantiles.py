"""Exact quantiles of many columns, computed in parallel."""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import as_double
from churnlens.operators.ordered import running_totals


def exact_quantiles(df: DataFrame, columns: list[str], shares: tuple[float, ...]) -> dict[str, list[float]]:
    """Interpolated quantiles of each column's non-null values; columns with none are absent.

    A quantile lies at rank ``(n - 1) * share`` between its two neighbours.
    Each column is reduced to its distinct values and their counts, running
    counts over (column, value) give every value's ranks, and only the values
    at the ranks asked for are fetched. No task holds a column's values.
    """
    if not columns:
        return {}
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    pairs = F.array(*(F.struct(F.lit(i).alias("i"), as_double(c, types[c]).alias("v")) for i, c in enumerate(columns)))
    counts = df.select(F.inline(pairs)).where(F.col("v").isNotNull()).groupBy("i", "v").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_totals(counts, [F.col("i"), F.col("v")], {"end": F.col("c")})
    ends = {r["i"]: (r["first"], r["last"]) for r in ranked.groupBy("i").agg(F.min(F.col("end") - F.col("c")).alias("first"), F.max("end").alias("last")).collect()}
    places = {(i, share): first + (last - first - 1) * share for i, (first, last) in ends.items() for share in shares}
    wanted = sorted({rank for place in places.values() for rank in (floor(place), ceil(place))})
    if not wanted:
        return {}
    held = F.filter(F.array(*(F.lit(rank).cast("long") for rank in wanted)), lambda r: (r >= F.col("end") - F.col("c")) & (r < F.col("end")))
    at = {row["rank"]: row["v"] for row in ranked.select("v", F.explode(held).alias("rank")).collect()}

    def value(place: float) -> float:
        low, high = floor(place), ceil(place)
        return at[low] if low == high else (high - place) * at[low] + (place - low) * at[high]

    return {columns[i]: [value(places[i, share]) for share in shares] for i in sorted(ends)}
