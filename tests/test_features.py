"""Split weights, fitted statistics and encoding against plain Python."""

import os
import statistics
from collections import Counter

import pytest

from churnlens.operators import features
from churnlens.plans import customer, modeling
from churnlens.operators.profile import feature_columns
from tests.test_modeling import brute_split


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def table(spark, sf):
    """All customer-table rows as dictionaries with their split, and the feature names."""
    df = modeling.split_table(spark, sf)
    rows = [r.asDict() for r in df.collect()]
    assert sorted((r["customerid"], r["target"], r["split"]) for r in rows) == brute_split([(r["customerid"], r["target"]) for r in rows])
    return rows, *feature_columns(df.drop("split"))


@pytest.fixture(scope="module")
def fitted(table):
    """Median, mean and deviation of the numeric features, mode and values of the others."""
    rows, numeric, categorical = table
    train = [r for r in rows if r["split"] == "train"]
    numbers, texts = {}, {}
    for c in numeric:
        held = [float(r[c]) for r in train if r[c] is not None]
        if held:
            median = statistics.median(held)
            filled = held + [median] * (len(train) - len(held))
            numbers[c] = (median, statistics.fmean(filled), statistics.pstdev(filled))
    for c in categorical:
        counts = Counter(r[c] for r in train if r[c] is not None)
        if counts:
            mode = min(counts, key=lambda v: (-counts[v], v))
            texts[c] = (mode, counts[mode], sorted(counts))
    return train, numbers, texts


def test_fitted_statistics(spark, sf, fitted):
    train, numbers, texts = fitted
    medians = {r.column_name: r.median for r in modeling.impute_median(spark, sf).collect()}
    assert medians == pytest.approx({c: v[0] for c, v in numbers.items()})
    scales = {r.column_name: (r.mean, r.std_pop, r.scale) for r in modeling.standard_scale(spark, sf).collect()}
    assert scales.keys() == numbers.keys()
    for c, (_, mean, std) in numbers.items():
        assert scales[c] == pytest.approx((mean, std, std or 1.0), rel=1e-9, abs=1e-9)
    modes = {r.column_name: (r["mode"], r.mode_count) for r in modeling.impute_mode(spark, sf).collect()}
    assert modes == {c: v[:2] for c, v in texts.items()}


def test_balanced_weights_and_majority(spark, sf, table, fitted):
    counts = Counter(r["target"] for r in fitted[0])
    got = {r.target: (r.n_class, r.weight) for r in modeling.balanced_weights(spark, sf).collect()}
    assert got == {t: (n, pytest.approx(len(fitted[0]) / (2 * n))) for t, n in counts.items()}
    majority = 1 if counts[1] > counts[0] else 0
    test = [r["target"] for r in table[0] if r["split"] == "test"]
    row = modeling.majority_baseline(spark, sf).first()
    assert (row.majority_class, row.n_test, row.roc_auc) == (majority, len(test), 0.5)
    assert row.accuracy == pytest.approx(test.count(majority) / len(test))


def test_feature_table_follows_its_catalog(spark, sf, table, fitted, scratch_dir):
    _, numbers, texts = fitted
    names = [(f"numeric__{c}", c, None) for c in numbers] + [(f"categorical__{c}_{v}", c, v) for c in texts for v in texts[c][2]]
    catalog = sorted(tuple(r) for r in modeling.feature_catalog(spark, sf).collect())
    assert catalog == [(i, *name) for i, name in enumerate(names, 1)]

    def encoded(row):
        values = [((float(row[c]) if row[c] is not None else median) - mean) / (std or 1.0) for c, (median, mean, std) in numbers.items()]
        return values + [float((row[c] if row[c] is not None else texts[c][0]) == v) for _, c, v in names[len(numbers):]]

    got = modeling.feature_table_build(spark, sf, scratch_dir).collect()
    key = lambda r: (r[0], r[1], r[2], [round(x, 6) for x in r[3]])
    want = sorted(((r["customerid"], r["split"], r["target"], encoded(r)) for r in table[0]), key=key)
    for a, b in zip(sorted(map(tuple, got), key=key), want, strict=True):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], abs=1e-8)
    written = spark.read.json(scratch_dir + "/feature_catalog").select("position", "feature_name", "source_column", "category")
    assert sorted(tuple(r) for r in written.collect()) == catalog


def test_dictionary_encodes_very_many_categories(spark):
    n = 60_000
    # One column with a value per row, one with a hot value, one without values.
    rows = spark.range(n).selectExpr("id", "concat('v', lpad(id, 6, '0')) as wide", "if(id % 3 = 0, concat('r', lpad(id div 30, 5, '0')), 'hot') as mixed", "cast(null as string) as empty")
    dictionary = features.category_dictionary(rows, ["wide", "mixed", "empty"]).cache()
    mixed = sorted({f"r{i // 30:05d}" for i in range(0, n, 3)} | {"hot"})
    assert dictionary.count() == n + len(mixed)
    new = spark.createDataFrame([(0, "v000007", None, None), (1, "unseen", "r00003", "x"), (2, "unseen", "unseen", None)], "id long, wide string, mixed string, empty string")
    got = {r.id: r.positions for r in features.category_positions(new, "id", dictionary, {"wide": "v000000", "mixed": "hot"}, n).collect()}
    assert got == {0: [8, n + 1 + mixed.index("hot")], 1: [n + 1 + mixed.index("r00003")]}
    shown = spark.range(1).select(*(features.indicators(features.F.array(*map(features.F.lit, p)).cast("array<bigint>"), 4) for p in ([], [1], [2, 4], [1, 2, 3, 4])))
    assert list(map(list, shown.first())) == [[0.0] * 4, [1.0, 0, 0, 0], [0, 1.0, 0, 1.0], [1.0] * 4]
