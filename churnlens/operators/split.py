"""Seeded stratified holdout and cross-validation folds.

Within each class, rows are ordered by a keyed hash of the customer id (the
MD5 of ``"<seed>:<id>"``), so the assignment depends only on the data and the
seed, never on partitioning or row order. Positions within a class come from
parallel running counts over (class, hash, id): a class that holds most of
the rows is spread over many tasks instead of one window partition.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import col
from churnlens.operators.ordered import running_totals
from churnlens.session import run_folder
from churnlens.spec import DEFAULT_SPEC, DatasetSpec

ROW = "__row"


def seeded_hash(key: Column, seed: int) -> Column:
    """Lower-case hex MD5 of the UTF-8 text '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def class_counts(df: DataFrame, target: str) -> dict[int, int]:
    """Rows per class; one small row per class reaches the driver."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(col(target)).count().collect()}


def holdout_sizes(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class.

    n_test = ceil(test_size * n) in exact arithmetic; the training rows are
    shared out by floor(n_train * n_c / n), and rows left over go one each to
    the classes with the largest remainders (ties: the smaller class value).
    """
    n = sum(counts.values())
    if n == 0:
        return {}
    frac = Fraction(str(test_size))
    n_test = -((-frac.numerator * n) // frac.denominator)
    n_train = n - n_test
    train = {c: (n_train * k) // n for c, k in counts.items()}
    rest = n_train - sum(train.values())
    by_remainder = sorted(counts, key=lambda c: (-((n_train * counts[c]) % n), c))
    for c in by_remainder[:rest]:
        train[c] += 1
    return {c: counts[c] - train[c] for c in counts}


def class_positions(df: DataFrame, key: str, target: str, seed: int, name: str = "__pos") -> DataFrame:
    """``df`` with the 1-based position of each row within its class, in
    (hash of key, key) order; rows of one key tie and take the order of their
    numbers, or any order if they have none."""
    counts = class_counts(df, target)
    offsets, run = {}, 0
    for c in sorted(counts):
        offsets[c] = run
        run += counts[c]
    order = [col(target).asc(), seeded_hash(col(key), seed).asc(), col(key).asc(), *([F.col(ROW).asc()] if ROW in df.columns else [])]
    ranked = running_totals(df, order, {name: F.lit(1).cast("long")})
    offset = F.lit(0)
    for c, o in offsets.items():
        offset = F.when(col(target) == c, F.lit(o)).otherwise(offset)
    return ranked.withColumn(name, F.col(name) - offset)


def numbered(df: DataFrame) -> DataFrame:
    """``df``, written once, with a number in ``__row`` that tells equal rows apart at every later read."""
    path = run_folder(df.sparkSession, "numbered_rows")
    df.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stratified_split(
    df: DataFrame,
    spec: DatasetSpec = DEFAULT_SPEC,
    test_size: float | None = None,
    seed: int | None = None,
    split_col: str = "split",
) -> DataFrame:
    """``df``, written once, with ``split`` = 'test' or 'train', keeping class shares exactly.

    Only the keys are put in order. The last test row of each class then tells
    the side of every other row, so whole rows are never moved.
    """
    test_size = spec.test_size if test_size is None else test_size
    seed = spec.seed if seed is None else seed
    rows = numbered(df)
    sizes = holdout_sizes(class_counts(rows, spec.target), test_size)
    pos = class_positions(rows.select(col(spec.key), col(spec.target), ROW), spec.key, spec.target, seed)
    is_last = F.lit(False)
    for c, k in sizes.items():
        is_last = is_last | ((col(spec.target) == c) & (F.col("__pos") == k))
    place = F.struct(seeded_hash(col(spec.key), seed).alias("hash"), col(spec.key).alias("key"), F.col(ROW).alias("row"))
    is_test = F.lit(False)
    for r in pos.where(is_last).select(col(spec.target).alias("target"), place.alias("place")).collect():
        last = F.struct(*(F.lit(v).cast(t).alias(n) for (n, t), v in zip(rows.select(place.alias("p")).select("p.*").dtypes, r["place"])))
        is_test = F.when(col(spec.target) == r["target"], place <= last).otherwise(is_test)
    return rows.select(*(col(c) for c in df.columns), F.when(is_test, "test").otherwise("train").alias(split_col))


def stratified_folds(
    df: DataFrame, spec: DatasetSpec = DEFAULT_SPEC, k: int = 5, seed: int | None = None, fold_col: str = "fold"
) -> DataFrame:
    """``df`` with ``fold`` in 1..k, dealt round-robin within each class."""
    seed = spec.seed if seed is None else seed
    pos = class_positions(df, spec.key, spec.target, seed)
    return pos.withColumn(fold_col, ((F.col("__pos") - 1) % k + 1).cast("int")).drop("__pos")


def balanced_weights(train: DataFrame, target: str = "target") -> DataFrame:
    """target, n_class, weight = n_train / (classes present * n_class)."""
    counts = train.groupBy(col(target).alias("target")).agg(F.count(F.lit(1)).alias("n_class"))
    totals = class_counts(train, target)
    n_train, k = sum(totals.values()), len(totals)
    return counts.select(
        "target", "n_class", (F.lit(float(n_train)) / (F.lit(float(k)) * F.col("n_class"))).alias("weight")
    )


def weight_column(train: DataFrame, target: str = "target") -> Column:
    """The balanced class weight of each row as an expression (two literals)."""
    totals = class_counts(train, target)
    n_train, k = sum(totals.values()), len(totals)
    expr = F.lit(None).cast("double")
    for c, n_c in totals.items():
        expr = F.when(col(target) == c, F.lit(n_train / (k * n_c))).otherwise(expr)
    return expr
