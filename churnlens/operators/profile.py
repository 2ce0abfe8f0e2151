"""Profiling the customer table: overview, statistics, missing values, outliers.

Each profile is one wide aggregation over all columns at once, reshaped into
one row per column with ``inline``; none of them runs a job per column.
Where a second pass needs statistics from the first (z-scores, fences), the
one-row result of the first pass is brought to the driver and used as
literals: its size is bounded by the number of columns, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType

from churnlens.functions.columns import (
    as_double,
    class_name,
    col,
    is_missing,
    numeric_fields,
    ratio_or_null,
    round_half_even,
    string_fields,
)
from churnlens.operators.quantiles import exact_quantiles
from churnlens.spec import DEFAULT_SPEC, DatasetSpec

QUANTILES = (0.25, 0.5, 0.75)


def _reshape(one_row: DataFrame, structs: list) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def measure_columns(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC, with_target: bool = False) -> list[str]:
    """The bigint and double columns (plus the target when asked)."""
    cols = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (LongType, DoubleType, FloatType)) and f.name != spec.target
    ]
    if with_target and spec.target in df.columns:
        cols.append(spec.target)
    return cols


def table_info(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, non-missing count, and the row count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(~is_missing(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("n_non_null"),
            F.col("n_rows").alias("n_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return _reshape(one, structs)


def describe_numeric(df: DataFrame, columns: list[str] | None = None, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Quartiles are exact and interpolate between order statistics by the usual
    ``(n - 1) * q`` rule. ``approx_describe_numeric`` is the one-pass
    alternative. The table is read several times, so pass a stored one.
    """
    columns = columns if columns is not None else measure_columns(df, spec, with_target=True)
    quart = exact_quantiles(df, columns, QUANTILES)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = []
    for i, c in enumerate(columns):
        v = as_double(c, types[c])
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
            F.col(f"min{i}").alias("min"),
            F.lit(quart[c][0] if c in quart else None).cast("double").alias("p25"),
            F.lit(quart[c][1] if c in quart else None).cast("double").alias("p50"),
            F.lit(quart[c][2] if c in quart else None).cast("double").alias("p75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return _reshape(one, structs)


def approx_describe_numeric(
    df: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Exact count and mean with sketch-based quantiles (rank error about 1 / accuracy).

    Memory per column is bounded by ``accuracy`` whatever the data size.
    """
    columns = columns if columns is not None else measure_columns(df, spec)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    aggs = []
    for i, c in enumerate(columns):
        v = as_double(c, types[c])
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.percentile_approx(v, probs, accuracy).alias(f"q{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            *(F.col(f"q{i}")[k].alias(name) for k, name in enumerate(["p01", "p25", "p50", "p75", "p99"])),
        )
        for i, c in enumerate(columns)
    ]
    return _reshape(one, structs)


def missing_report(df: DataFrame) -> DataFrame:
    """Missing count and percentage (2 decimals, half to even) of columns with gaps."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"m{i}").alias("n_missing"),
            round_half_even(ratio_or_null(F.lit(100.0) * F.col(f"m{i}"), F.col("n_rows")), 2).alias("pct"),
        )
        for i, f in enumerate(fields)
    ]
    return _reshape(one, structs).where(F.col("n_missing") > 0)


def missing_ranked(report: DataFrame) -> DataFrame:
    """The missing report with rank 1 for the worst column (ties by name).

    The report has one row per column, so the unpartitioned window runs over
    at most as many rows as the table has columns.
    """
    w = Window.orderBy(F.col("pct").desc(), F.col("column_name").asc())
    return report.select(
        F.row_number().over(w).cast("int").alias("rank"), "column_name", "n_missing", "pct"
    )


def class_distribution(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Count and share of each target value present."""
    counts = df.groupBy(col(spec.target).alias("target")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))  # over the two grouped rows only
    return counts.select(
        F.col("target").cast("int").alias("target"),
        class_name(F.col("target"), spec.class_names).alias("class_name"),
        F.col("n"),
        (F.lit(100.0) * F.col("n") / total).alias("pct"),
    )


def imbalance_ratio(distribution: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Minority / majority class count; imbalanced when strictly below ``threshold``."""
    return distribution.agg(F.min("n").alias("n_minority"), F.max("n").alias("n_majority")).select(
        "n_minority",
        "n_majority",
        ratio_or_null(F.col("n_minority"), F.col("n_majority")).alias("ratio"),
        (ratio_or_null(F.col("n_minority"), F.col("n_majority")) < threshold).alias("imbalanced"),
    )


def _moments(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = []
    for i, c in enumerate(columns):
        v = as_double(c, types[c])
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"n{i}"], row[f"a{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def zscore_outliers(
    df: DataFrame, columns: list[str] | None = None, limit: float = 3.0, spec: DatasetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Values more than ``limit`` population standard deviations from the column mean."""
    columns = columns if columns is not None else measure_columns(df, spec)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    stats = _moments(df, columns)
    aggs = []
    for i, c in enumerate(columns):
        n, mean, std = stats[c]
        v = as_double(c, types[c])
        if std is None or std == 0 or mean is None:
            aggs.append(F.lit(0).cast("long").alias(f"o{i}"))
        else:
            aggs.append(F.count_if(F.abs(v - F.lit(mean)) / F.lit(std) > F.lit(limit)).alias(f"o{i}"))
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(stats[c][0]).cast("long").alias("n_values"),
            F.lit(stats[c][1]).cast("double").alias("mean"),
            F.lit(stats[c][2]).cast("double").alias("std_pop"),
            F.col(f"o{i}").alias("n_outliers"),
        )
        for i, c in enumerate(columns)
    ]
    return _reshape(one, structs)


def _quartiles(df: DataFrame, columns: list[str]) -> dict[str, list | None]:
    return dict.fromkeys(columns) | exact_quantiles(df, columns, QUANTILES)


def _fences(q: list | None, k: float = 1.5):
    if q is None or q[0] is None:
        return None
    iqr = q[2] - q[0]
    return q[0] - k * iqr, q[2] + k * iqr


def boxplot_stats(df: DataFrame, columns: list[str] | None = None, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values inside the 1.5 IQR fences, count beyond."""
    columns = columns if columns is not None else measure_columns(df, spec)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    quart = _quartiles(df, columns)
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = as_double(c, types[c])
        fences = _fences(quart[c])
        if fences is None:
            aggs += [F.lit(None).cast("double").alias(f"lw{i}"), F.lit(None).cast("double").alias(f"uw{i}")]
            aggs.append(F.lit(0).cast("long").alias(f"b{i}"))
            q = [None, None, None]
        else:
            lo, hi = fences
            aggs += [
                F.min(F.when(v >= F.lit(lo), v)).alias(f"lw{i}"),
                F.max(F.when(v <= F.lit(hi), v)).alias(f"uw{i}"),
                F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"b{i}"),
            ]
            q = quart[c]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(q[0]).cast("double").alias("q1"),
                F.lit(q[1]).cast("double").alias("median"),
                F.lit(q[2]).cast("double").alias("q3"),
                F.lit(None if q[0] is None else q[2] - q[0]).cast("double").alias("iqr"),
                F.col(f"lw{i}").alias("lower_whisker"),
                F.col(f"uw{i}").alias("upper_whisker"),
                F.col(f"b{i}").alias("n_beyond"),
            )
        )
    return _reshape(df.agg(*aggs), structs)


def outlier_capping(df: DataFrame, columns: list[str] | None = None, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Effect of capping each value at the box-plot fences: counts capped and means before/after."""
    columns = columns if columns is not None else measure_columns(df, spec)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    quart = _quartiles(df, columns)
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = as_double(c, types[c])
        fences = _fences(quart[c])
        if fences is None:
            lo = hi = None
            aggs += [F.lit(0).cast("long").alias(f"l{i}"), F.lit(0).cast("long").alias(f"h{i}")]
            aggs += [F.avg(v).alias(f"mb{i}"), F.avg(v).alias(f"ma{i}")]
        else:
            lo, hi = fences
            # greatest/least skip NULL, so the guard keeps a NULL value NULL.
            capped = F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(lo)), F.lit(hi)))
            aggs += [
                F.count_if(v < F.lit(lo)).alias(f"l{i}"),
                F.count_if(v > F.lit(hi)).alias(f"h{i}"),
                F.avg(v).alias(f"mb{i}"),
                F.avg(capped).alias(f"ma{i}"),
            ]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(lo).cast("double").alias("lower_fence"),
                F.lit(hi).cast("double").alias("upper_fence"),
                F.col(f"l{i}").alias("n_capped_low"),
                F.col(f"h{i}").alias("n_capped_high"),
                F.col(f"mb{i}").alias("mean_before"),
                F.col(f"ma{i}").alias("mean_after"),
            )
        )
    return _reshape(df.agg(*aggs), structs)


def cap_at_fences(df: DataFrame, columns: list[str] | None = None, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """The table with every numeric value capped at its column's box-plot fences."""
    columns = columns if columns is not None else measure_columns(df, spec)
    quart = _quartiles(df, columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = []
    for f in df.schema.fields:
        fences = _fences(quart.get(f.name)) if f.name in columns else None
        if fences is None:
            out.append(col(f.name))
        else:
            v = as_double(f.name, types[f.name])
            capped = F.least(F.greatest(v, F.lit(fences[0])), F.lit(fences[1]))
            out.append(F.when(v.isNotNull(), capped).alias(f.name))
    return df.select(*out)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in every column (NULL equals NULL)."""
    groups = df.groupBy(*(col(c) for c in df.columns)).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("n_duplicates"),
    )


def _long_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), col(c).alias("value")) for c in columns)))
    )


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n) for every text column, NULL kept as its own value.

    One shuffle for all columns; the partial aggregation before the shuffle
    collapses a hot value to one row per task.
    """
    return _long_strings(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def mode_of_counts(counts: DataFrame) -> DataFrame:
    """Per column from value_counts: non-null count, distinct count, mode (ties: smallest), mode count."""
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))))
    return counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_non_null"),
        F.count("value").cast("long").alias("n_distinct"),
        best.alias("best"),
    ).select(
        "column_name",
        "n_non_null",
        "n_distinct",
        F.col("best.v").alias("mode"),
        (-F.col("best.neg")).cast("long").alias("mode_count"),
    )


def categorical_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = columns if columns is not None else string_fields(df)
    return mode_of_counts(value_counts(df, columns))


def approx_distinct_categories(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of every text column in one pass.

    The columns are stacked into (column, value) pairs and grouped by column,
    so each task keeps one sketch per column. A single row of one sketch per
    column would hold tens of thousands of buffer fields at this accuracy,
    which is too wide for generated code.
    """
    columns = columns if columns is not None else string_fields(df)
    pairs = F.array(*(F.struct(F.lit(i).alias("i"), col(c).alias("v")) for i, c in enumerate(columns)))
    stacked = df.select(F.inline(pairs))
    counts = stacked.groupBy("i").agg(F.approx_count_distinct("v", rsd).cast("long").alias("approx_distinct"))
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "i int, column_name string")
    # One row per column: the name table's size is bounded by the schema.
    return names.join(F.broadcast(counts), "i", "left").select(
        "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("long").alias("approx_distinct")
    )


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key (a top-k per task, then one merge)."""
    return df.orderBy(col(key).asc()).limit(n)


def column_roles(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> DataFrame:
    """Role of each column: id, leakage, target, numeric_feature or categorical_feature."""
    numeric = set(numeric_fields(df, include_bool=True))
    rows = []
    for i, f in enumerate(df.schema.fields):
        if f.name in spec.id_columns:
            role = "id"
        elif f.name in spec.leakage_columns:
            role = "leakage"
        elif f.name == spec.target:
            role = "target"
        elif f.name in numeric:
            role = "numeric_feature"
        else:
            role = "categorical_feature"
        rows.append((i + 1, f.name, f.dataType.simpleString(), role))
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string, role string")


def feature_columns(df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> tuple[list[str], list[str]]:
    """(numeric features, categorical features) in column order."""
    numeric = set(numeric_fields(df, include_bool=True))
    skip = set(spec.id_columns) | set(spec.leakage_columns) | {spec.target}
    feats = [c for c in df.columns if c not in skip]
    return [c for c in feats if c in numeric], [c for c in feats if c not in numeric]
