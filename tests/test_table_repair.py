import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.functions.columns import unsigned_zero
from churnlens.operators import profile, rules
from churnlens.operators.joins import joined_row_counts
from churnlens.operators.ordered import mark_repeated
from churnlens.plans import customer, validation
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


def test_cleaned_table_matches_sql_and_stays_clean(spark, sf, scratch_dir):
    cleaned = validation.cleaned_customer_table(spark, sf, scratch_dir)
    assert_same(cleaned, duck(sf), validation.CLEANED_CUSTOMER_TABLE_SQL)
    before = customer.customer_table(spark, sf)
    assert cleaned.columns == before.columns
    assert rules.anomaly_report(cleaned).agg(F.sum("n_violations")).first()[0] == 0
    assert profile.duplicate_rows(cleaned).first()["n_duplicates"] == 0
    assert rules.without_broken_values(cleaned).distinct().exceptAll(cleaned).isEmpty()
    assert before.select("customerid").exceptAll(before.select("customerid").join(cleaned, "customerid", "left_semi")).isEmpty()


def test_cleaned_table_with_one_large_customer(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    for name in ("demographics", "locations", "population", "churn_status"):
        os.symlink(f"{source}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    # Made up for the test: one customer has as many services rows as all others together, in three
    # forms. Two are equal once the unknown offer is taken out, and zeros have both signs.
    services = pd.read_parquet(f"{source}/services.parquet")
    one = services.merge(pd.read_parquet(f"{source}/demographics.parquet")[["customer_id"]]).iloc[[0]]
    forms = [one.assign(offer="unknown", total_refunds=0.0), one.assign(offer=None, total_refunds=-0.0), one.assign(total_refunds=7.0)]
    pd.concat([services, *forms * (len(services) // 3)]).to_parquet(f"{scratch_dir}/services.parquet")
    before = customer.customer_table(spark, scratch_dir)
    cleaned = validation.cleaned_customer_table(spark, scratch_dir, scratch_dir + "/out")
    want = rules.without_broken_values(before).distinct()
    text = lambda df: df.select(*(F.col(c).cast("string") for c in df.columns))
    assert text(cleaned).exceptAll(text(want)).isEmpty() and cleaned.count() == want.count() < before.count()
    assert spark.read.parquet(scratch_dir + "/out/blanked_values").count() == rules.broken_values(before).count()


def test_repeated_customers_are_marked_without_a_move(spark, data_root, capsys):
    table = customer.customer_table(spark, os.path.join(data_root, "sf0.001"))
    steps = []
    for df in (table, mark_repeated(table, "customerid", "again", [])):
        df.explain()
        plan = capsys.readouterr().out
        steps.append((plan.count("Exchange "), plan.count("Sort ")))
    assert steps[0] == steps[1]


@pytest.mark.parametrize("large", [[], ["b"], ["b", "c"]])
def test_mark_repeated(spark, large):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3), (None, 4), ("B", 5)], "k string, v int")
    got = sorted((r.v, r.again) for r in mark_repeated(rows, "k", "again", large).collect())
    assert got == [(1, False), (2, True), (2, True), (3, True), (4, True), (5, False)]


def test_zeros_get_one_sign(spark):
    rows = spark.createDataFrame([(-0.0, "-0.0"), (0.0, None), (None, ""), (-1.5, "x")], "x double, s string")
    assert [str(r.x) for r in unsigned_zero(rows).collect()] == ["0.0", "0.0", "None", "-1.5"]
    assert [r.s for r in unsigned_zero(rows).collect()] == ["-0.0", None, "", "x"]


def test_log_lists_every_value_taken_out(spark, sf, scratch_dir):
    validation.cleaned_customer_table(spark, sf, scratch_dir)
    log = spark.read.parquet(scratch_dir + "/blanked_values")
    got = {r.rule: r["count"] for r in log.groupBy("rule").count().collect()}
    report = validation.anomaly_report(spark, sf).where("n_violations > 0").collect()
    assert got == {r.rule: r.n_violations for r in report}
    assert log.where("value is null or customerid is null").isEmpty()


def test_reconciliation_matches_sql_and_the_joined_table(spark, sf):
    got = validation.source_reconciliation(spark, sf)
    assert_same(got, duck(sf), validation.SOURCE_RECONCILIATION_SQL)
    assert got.agg(F.sum("n_joined")).first()[0] == customer.customer_table(spark, sf).count()
    assert got.where("(lost_at is null) != (n_joined > 0)").isEmpty()


def test_counts_of_repeated_keys(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    tables = {
        "demographics": table([("a",), ("a",), ("b",), ("A",)], "customerid string"),
        "locations": table([("a", 1), ("a", 2), ("b", None), ("c", 9)], "customerid string, zipcode long"),
        "services": table([("a",)] * 3 + [("c",)], "customerid string"),
        "population": table([(1,), (1,), (2,), (None,)], "zipcode long"),
        "churn_status": table([("a",), ("b",)], "customerid string"),
    }
    got = {r.customer_id: tuple(r)[1:] for r in joined_row_counts(tables).collect()}
    assert got == {
        "a": (2, 2, 3, 3, 1, 18, None),
        "b": (1, 1, 0, 0, 1, 0, "services"),
        "A": (1, 0, 0, 0, 0, 0, "locations"),
        "c": (0, 1, 1, 0, 0, 0, "demographics"),
    }
