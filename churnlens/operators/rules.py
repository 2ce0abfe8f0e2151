"""Domain rules over the customer table: ranges, allowed sets and Yes/No flags.

Every rule is a column expression, so all checks of one report run in a
single scan of the table; violations are listed by exploding only the cells
that fail, never by collecting rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import col
from churnlens.spec import DEFAULT_SPEC, DatasetSpec

FLAG_TRUE, FLAG_FALSE = "Yes", "No"


def range_failure(name: str, low: int, high: int) -> Column:
    """True when the value lies outside ``[low, high]``; NULL passes."""
    c = col(name)
    return c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high)))


def domain_failure(name: str, allowed: tuple[str, ...]) -> Column:
    """True when the value is not exactly one of ``allowed``; NULL passes."""
    c = col(name)
    return c.isNotNull() & ~c.isin(*allowed)


def flag_failure(name: str) -> Column:
    """True when a flag holds anything but exactly Yes or No; NULL passes."""
    return domain_failure(name, (FLAG_TRUE, FLAG_FALSE))


def _explode_failures(df: DataFrame, key: str, checks: list[tuple[str, str, Column]], value_type: str) -> DataFrame:
    """One row per (row, rule) that fails: key, rule, column_name, value."""
    if not checks:
        return df.sparkSession.createDataFrame(
            [], f"{key} string, rule string, column_name string, value {value_type}"
        )
    cells = F.array(
        *(
            F.when(
                failed,
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(name).alias("column_name"),
                    col(name).cast(value_type).alias("value"),
                ),
            )
            for rule, name, failed in checks
        )
    )
    exploded = df.select(col(key).alias(key), F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("v"))
    return exploded.select(key, "v.rule", "v.column_name", "v.value")


def range_violations(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    checks = [
        (rule, name, range_failure(name, low, high))
        for rule, name, low, high in spec.range_rules
        if name in df.columns
    ]
    return _explode_failures(df, spec.key, checks, "bigint")


def domain_violations(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    checks = [
        (rule, name, domain_failure(name, allowed)) for rule, name, allowed in spec.domain_rules if name in df.columns
    ]
    return _explode_failures(df, spec.key, checks, "string")


def flag_violations(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    checks = [(f"flag_{name}", name, flag_failure(name)) for name in spec.flag_columns if name in df.columns]
    return _explode_failures(df, spec.key, checks, "string").drop("rule")


def broken_values(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Every value that breaks a rule: key, rule, column_name and the value as text."""
    checks = [(rule, name, build()) for rule, name, build in all_rules(spec) if name in df.columns]
    return _explode_failures(df, spec.key, checks, "string")


def without_broken_values(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """``df`` with every value that breaks a rule turned into NULL.

    All rules are expressions over one row, so this is a single projection.
    NULL passes every rule, so a second pass changes nothing.
    """
    failures: dict[str, Column] = {}
    for _, name, build in all_rules(spec):
        failures[name] = failures[name] | build() if name in failures else build()
    return df.select(*(F.when(~failures[c], col(c)).alias(c) if c in failures else col(c) for c in df.columns))


def yes_no(c: Column) -> Column:
    """Exactly Yes gives 1, exactly No gives 0, anything else NULL."""
    return F.when(c == F.lit(FLAG_TRUE), F.lit(1)).when(c == F.lit(FLAG_FALSE), F.lit(0)).cast("int")


def yes_no_encode(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    flags = [name for name in spec.flag_columns if name in df.columns]
    return df.select(col(spec.key), *(yes_no(col(name)).alias(name) for name in flags))


def all_rules(spec: DatasetSpec = DEFAULT_SPEC) -> list[tuple[str, str, object]]:
    """(rule, column, failure builder) for every declared rule, in report order."""
    out: list[tuple[str, str, object]] = []
    for rule, name, low, high in spec.range_rules:
        out.append((rule, name, lambda n=name, lo=low, hi=high: range_failure(n, lo, hi)))
    for rule, name, allowed in spec.domain_rules:
        out.append((rule, name, lambda n=name, a=allowed: domain_failure(n, a)))
    for name in spec.flag_columns:
        out.append((f"flag_{name}", name, lambda n=name: flag_failure(n)))
    return out


def anomaly_report(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Violations per rule, every rule counted in one aggregation pass."""
    rules = all_rules(spec)
    present = [(i, rule, name, build) for i, (rule, name, build) in enumerate(rules) if name in df.columns]
    counts = df.agg(
        F.lit(0).alias("_none"), *(F.count_if(build()).cast("long").alias(f"r{i}") for i, _, _, build in present)
    )
    structs = []
    for i, (rule, name, _) in enumerate(rules):
        skipped = name not in df.columns
        structs.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(name).alias("column_name"),
                (F.lit(0).cast("long") if skipped else F.col(f"r{i}")).alias("n_violations"),
                F.lit(skipped).alias("skipped"),
            )
        )
    return counts.select(F.inline(F.array(*structs)))
