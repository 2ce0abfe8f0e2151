"""Column-level helpers shared by the operators.

All of them build JVM-side expressions from ``pyspark.sql.functions`` so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column, keeping column order."""
    cols = []
    for f in df.schema.fields:
        c = F.col(quote(f.name))
        if is_floating(f.dataType):
            c = F.when(~F.isnan(c), c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def unsigned_zero(df: DataFrame) -> DataFrame:
    """Turn -0.0 into 0.0 in every floating-point column, as grouping and ``distinct`` do."""
    return df.select(
        *(F.when(col(f.name) == 0, F.lit(0).cast(f.dataType)).otherwise(col(f.name)).alias(f.name) if is_floating(f.dataType) else col(f.name) for f in df.schema.fields)
    )


def quote(name: str) -> str:
    """Back-quote a column name so that dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def is_missing(name: str, dtype: DataType) -> Column:
    """NULL, or NaN in a floating-point column."""
    c = col(name)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def binary_label(c: Column) -> Column:
    """1 when the outcome value is positive, else 0 (NULL and NaN included)."""
    return F.when(c > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the ratio is undefined."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the ratio is undefined."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Scale, round half to even on the scaled double, scale back (0.125 -> 0.12)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def class_name(c: Column, names: Iterable[tuple[int, str]]) -> Column:
    expr = None
    for value, name in names:
        expr = F.when(c == value, F.lit(name)) if expr is None else expr.when(c == value, F.lit(name))
    return expr


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC, independent of the session time zone.

    The format is ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``: the fraction is shown
    only when the instant has microseconds.
    """
    micros = F.unix_micros(ts)
    day_us = F.lit(86_400_000_000)
    days = F.floor(micros / day_us).cast("int")
    in_day = micros - days.cast("long") * day_us
    secs = (in_day / 1_000_000).cast("long")
    frac = in_day % 1_000_000
    clock = F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("long"),
        ((secs % 3600) / 60).cast("long"),
        secs % 60,
    )
    frac_text = F.when(frac == 0, F.lit("")).otherwise(F.format_string(".%06d", frac))
    return F.concat(
        F.date_from_unix_date(days).cast("string"), F.lit("T"), clock, frac_text, F.lit("+00:00")
    )


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def numeric_fields(df: DataFrame, include_bool: bool = False) -> list[str]:
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NumericType) or (include_bool and isinstance(f.dataType, BooleanType)):
            out.append(f.name)
    return out


def string_fields(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def as_double(name: str, dtype: DataType) -> Column:
    """The column as a double with NaN turned into NULL."""
    c = col(name).cast("double")
    if is_floating(dtype):
        c = F.when(~F.isnan(col(name)), c)
    return c
