import os

import pytest
from pyspark.sql import functions as F

from churnlens.plans import customer, profiling
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


def test_customer_table_matches_sql(spark, sf, con):
    df = customer.customer_table(spark, sf)
    assert len(df.columns) == 57 and df.columns[-1] == "target"
    assert "quarter_x" in df.columns and "quarter_y" in df.columns and "id" not in df.columns
    assert_same(df, con, customer.CUSTOMER_TABLE_SQL)


def test_customer_build_writes_table(spark, sf, scratch_dir):
    out = os.path.join(scratch_dir, "customers")
    df = customer.customer_360_build(spark, sf, out)
    assert os.path.isdir(out)
    assert df.count() == customer.customer_table(spark, sf).count()


def test_load_tables_counts(spark, sf, con):
    df = customer.load_tables_report(spark, sf)
    assert_same(df, con, customer.LOAD_TABLES_SQL, ["table_name", "n_rows"])
    cols = {r.table_name: r.column_names for r in df.collect()}
    assert "recordcount" not in cols["demographics"] and cols["population"] == ["id", "zipcode", "population"]


def test_clean_names(spark, sf):
    rows = customer.clean_column_names_report(spark, sf).collect()
    m = {(r.table_name, r.raw_name): r.clean_name for r in rows}
    assert m[("services", "tenure_in_months")] == "tenureinmonths"
    assert m[("demographics", "number_of_dependents")] == "numberofdependents"


@pytest.mark.parametrize(
    "name",
    ["class_distribution", "imbalance_ratio", "duplicate_rows", "head_rows"],
)
def test_profile_matches_sql(spark, sf, con, name):
    df = getattr(profiling, name)(spark, sf)
    assert_same(df, con, getattr(profiling, name.upper() + "_SQL"))


@pytest.mark.parametrize(
    "name",
    ["table_info", "describe_numeric", "missing_report", "missing_ranked", "zscore_outliers", "boxplot_stats",
     "outlier_capping", "categorical_summary"],
)
def test_wide_profile_matches_sql(spark, sf, con, name):
    df = getattr(profiling, name)(spark, sf)
    sql = getattr(profiling, name.upper() + "_SQL")
    cols = [c for c in con.sql(sql).columns if c in df.columns]
    assert_same(df, con, sql, cols)


def test_column_roles_counts(spark, sf):
    roles = [r.role for r in profiling.column_roles(spark, sf).collect()]
    assert roles.count("numeric_feature") == 18 and roles.count("categorical_feature") == 30
    assert roles.count("leakage") == 7 and roles.count("id") == 1 and roles.count("target") == 1


def test_approx_describe_rank_error(spark, sf):
    df = customer.customer_table(spark, sf)
    approx = {r.column_name: r for r in profiling.approx_describe_numeric(spark, sf).collect()}
    for c in ["age", "monthlycharge", "cltv"]:
        vals = sorted(v[0] for v in df.select(c).collect() if v[0] is not None)
        n = len(vals)
        for q, name in [(0.01, "p01"), (0.5, "p50"), (0.99, "p99")]:
            v = approx[c][name]
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n


def test_approx_distinct_within_five_percent(spark, sf):
    exact = {r.column_name: r.n_distinct for r in profiling.categorical_summary(spark, sf).collect()}
    for r in profiling.approx_distinct_categories(spark, sf).collect():
        e = exact[r.column_name]
        assert abs(r.approx_distinct - e) <= 0.05 * e


def test_exploratory_report_holds_each_section(spark, data_root, scratch_dir):
    from churnlens.plans import profiling

    sf = os.path.join(data_root, "odd")
    report = profiling.exploratory_profile(spark, sf, scratch_dir)
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert {"overview", "missing_values", "class_balance", "zscore_outliers", "domain_rules", "duplicates"} <= sections
    dup = report.where("section = 'duplicates'").collect()
    want = profiling.duplicate_rows(spark, sf).collect()[0]
    got = {r.metric: r.value for r in dup}
    for name, value in want.asDict().items():
        if name in got and isinstance(value, (int, float)):
            assert got[name] == value
