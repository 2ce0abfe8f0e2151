"""Fitting and applying the feature preprocessing on training rows.

Numeric features: NULL filled with the exact training median, then centred
and divided by the population standard deviation (1 when it is 0).
Categorical features: NULL filled with the training mode (ties: smallest in
code point order), then one indicator per training category; a value not
seen in training sets no indicator. Features with no training value at all
are dropped.

All statistics are fitted with distributed aggregations over the training
rows: the medians from running counts over the distinct values of each
column (no column is gathered into one task), the moments in one pass, the
category counts in one grouped pass whose partial aggregation collapses
repeated values inside each task. The fitted state is small per numeric
column. The category vocabulary takes one of two forms: models hold it in a
Spark ML ``StringIndexerModel``, which ships to every executor, and the
feature table reads it from a dictionary table by joins, whatever its size.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import as_double, col, quote
from churnlens.operators.ordered import row_numbers
from churnlens.operators.quantiles import exact_quantiles
from churnlens.operators.profile import feature_columns, mode_of_counts, value_counts
from churnlens.spec import DEFAULT_SPEC, DatasetSpec


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Median of the non-null values of each column; columns with none are absent."""
    return {c: q[0] for c, q in exact_quantiles(df, columns, (0.5,)).items()}


def moments_after_fill(df: DataFrame, medians: dict[str, float]) -> dict[str, tuple[float, float]]:
    """(mean, population std) of each column after filling NULL with its median."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    names = list(medians)
    filled = [F.coalesce(as_double(c, types[c]), F.lit(medians[c])) for c in names]
    aggs = []
    for i, v in enumerate(filled):
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (float(row[f"m{i}"]), float(row[f"s{i}"])) for i, c in enumerate(names)}


def category_counts(df: DataFrame, columns: list[str]) -> dict[str, list[tuple[str, int]]]:
    """Non-null (value, count) pairs of each text column, values in code point order.

    The pairs form the fitted vocabulary, so they are brought to the driver
    as the model's state; they hold one row per distinct category.
    """
    if not columns:
        return {}
    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    out: dict[str, list[tuple[str, int]]] = {}
    for r in counts.orderBy("column_name", "value").collect():
        out.setdefault(r.column_name, []).append((r.value, int(r.n)))
    return out


def training_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, mode, mode_count over the non-null values of each text column."""
    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    return mode_of_counts(counts).select("column_name", "mode", "mode_count")


@dataclass
class FittedFeatures:
    """Everything fitted on the training rows, in output order."""

    numeric: list[tuple[str, float, float, float, float]] = field(default_factory=list)
    # (column, median, mean, std_pop, scale)
    categorical: list[tuple[str, str, int, list[str]]] = field(default_factory=list)
    # (column, mode, mode_count, categories in code point order)

    def catalog(self) -> list[tuple[int, str, str, str | None]]:
        rows, pos = [], 1
        for c, *_ in self.numeric:
            rows.append((pos, f"numeric__{c}", c, None))
            pos += 1
        for c, _, _, cats in self.categorical:
            for v in cats:
                rows.append((pos, f"categorical__{c}_{v}", c, v))
                pos += 1
        return rows

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "categorical": self.categorical}, sort_keys=True)


def fit_numeric(train: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> list[tuple[str, float, float, float, float]]:
    """(column, median, mean, std_pop, scale) of each numeric feature with a training value."""
    numeric, _ = feature_columns(train, spec)
    medians = exact_medians(train, numeric)
    kept = [c for c in numeric if c in medians]
    moments = moments_after_fill(train, {c: medians[c] for c in kept}) if kept else {}
    return [(c, medians[c], *moments[c], moments[c][1] or 1.0) for c in kept]


def fit_features(train: DataFrame, spec: DatasetSpec = DEFAULT_SPEC) -> FittedFeatures:
    _, categorical = feature_columns(train, spec)
    fitted = FittedFeatures(numeric=fit_numeric(train, spec))
    counts = category_counts(train, categorical)
    for c in categorical:
        pairs = counts.get(c)
        if not pairs:
            continue
        best = min(pairs, key=lambda p: (-p[1], p[0]))
        fitted.categorical.append((c, best[0], best[1], [v for v, _ in pairs]))
    return fitted


def sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    return f"CAST('{value!r}' AS DOUBLE)"


def preprocessing_stages(df: DataFrame, fitted: FittedFeatures, out_col: str = "features_vec") -> list:
    """Spark ML stages that fill, scale and one-hot encode into ``out_col``.

    Filling and scaling are one ``SQLTransformer`` of column expressions; the
    category lookup is a ``StringIndexerModel`` built from the fitted
    vocabulary, with unseen values sent to an extra index that the one-hot
    step drops, so they set no indicator. Every stage saves and loads with
    ``PipelineModel``. The stages add helper columns (prefixed ``__``)
    next to the input ones; callers select what they need.
    """
    exprs, num_cols = [], []
    for c, median, mean, _, scale in fitted.numeric:
        v = f"coalesce(nanvl(CAST({quote(c)} AS DOUBLE), NULL), {sql_double(median)})"
        exprs.append(f"({v} - {sql_double(mean)}) / {sql_double(scale)} AS {quote('__num_' + c)}")
        num_cols.append(f"__num_{c}")
    for c, mode, _, _ in fitted.categorical:
        exprs.append(f"coalesce(CAST({quote(c)} AS STRING), {sql_text(mode)}) AS {quote('__cat_' + c)}")
    stages: list = [SQLTransformer(statement="SELECT *" + "".join(", " + e for e in exprs) + " FROM __THIS__")]
    vec_cols: list[str] = []
    if fitted.categorical:
        cats = [c for c, *_ in fitted.categorical]
        indexer = StringIndexerModel.from_arrays_of_labels(
            [list(v) for *_, v in fitted.categorical],
            inputCols=[f"__cat_{c}" for c in cats],
            outputCols=[f"__idx_{c}" for c in cats],
            handleInvalid="keep",
        )
        # Index k (one past the k known categories) marks an unseen value.
        # The indexes are re-emitted without their label metadata and the
        # encoder learns each size k from one row holding the largest known
        # index k - 1; it sends index k to an extra slot that dropLast
        # removes, so an unseen value sets no indicator.
        plain = SQLTransformer(
            statement="SELECT *"
            + "".join(f", {quote('__idx_' + c)} + 0.0 AS {quote('__ix_' + c)}" for c in cats)
            + " FROM __THIS__"
        )
        ix_cols = [f"__ix_{c}" for c in cats]
        vec_cols = [f"__ohe_{c}" for c in cats]
        sizes = df.sparkSession.createDataFrame(
            [tuple(float(len(v) - 1) for *_, v in fitted.categorical)], ", ".join(f"`{c}` double" for c in ix_cols)
        )
        onehot = OneHotEncoder(inputCols=ix_cols, outputCols=vec_cols, dropLast=True, handleInvalid="keep")
        onehot = onehot.fit(sizes)
        stages += [indexer, plain, onehot]
    stages.append(VectorAssembler(inputCols=num_cols + vec_cols, outputCol=out_col))
    return stages


# --- encoding with a dictionary table, for vocabularies of any size -------------

# A value held by this share of the training rows or more is looked up in each
# task. There are at most 1 / HOT_SHARE such values per column, so their table
# has a fixed bound; all others are joined by value, and none of them is hot.
HOT_SHARE = 0.001


def category_dictionary(train: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, value, n and position of every category in the training rows.

    Positions count from 1 over the columns in the given order and, within
    one, over the values in code point order. They come from parallel running
    totals, so neither the driver nor any one task holds a column's values.
    """
    place = F.create_map(*(F.lit(x) for i, c in enumerate(columns) for x in (c, i)))
    counts = value_counts(train, columns).where(F.col("value").isNotNull())
    placed = counts.withColumn("__place", F.element_at(place, F.col("column_name")))
    return row_numbers(placed, [F.col("__place"), F.col("value")], "position").drop("__place")


def category_positions(rows: DataFrame, row_id: str, dictionary: DataFrame, modes: dict[str, str], n_train: int) -> DataFrame:
    """``row_id`` and ``positions``: where the row's categories stand in the dictionary.

    Gaps count as the column's mode; values that the dictionary lacks have no
    position, and rows without any position are absent.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.coalesce(col(c), F.lit(mode)).alias("value")) for c, mode in modes.items()))
    long = rows.select(row_id, F.inline(cells))
    keys = ["column_name", "value"]
    is_hot = F.col("n") >= HOT_SHARE * n_train
    hot = F.broadcast(dictionary.where(is_hot).select(*keys, "position"))
    rare = dictionary.where(~is_hot).select(*keys, "position")
    found = long.join(hot, keys).union(long.join(hot.drop("position"), keys, "left_anti").join(rare, keys))
    return found.groupBy(row_id).agg(F.array_sort(F.collect_list("position")).alias("positions"))


def indicators(positions: Column, size: int) -> Column:
    """An array of ``size`` zeros with ones at the given sorted positions (from 1)."""
    ends = F.concat(F.array(F.lit(0).cast("long")), positions, F.array(F.lit(size + 1).cast("long")))
    gap = lambda i: F.array_repeat(F.lit(0.0), (ends[i] - ends[i - 1] - 1).cast("int"))
    ones = F.transform(F.sequence(F.lit(1), F.size(positions)), lambda i: F.concat(gap(i), F.array(F.lit(1.0))))
    filled = F.when(F.size(positions) > 0, F.flatten(ones)).otherwise(F.array().cast("array<double>"))
    return F.concat(filled, gap(F.size(positions) + 1))


def scaled_numeric(fitted: list[tuple[str, float, float, float, float]]) -> Column:
    """The numeric features, filled, centred and scaled, as one array."""
    filled = ((F.coalesce(F.nanvl(col(c).cast("double"), F.lit(None)), F.lit(median)), mean, scale) for c, median, mean, _, scale in fitted)
    return F.array(*((value - F.lit(mean)) / F.lit(scale) for value, mean, scale in filled)).cast("array<double>")
