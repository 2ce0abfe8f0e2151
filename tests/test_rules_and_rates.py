import os

import pytest

from churnlens.plans import segments, validation
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize(
    "plan, name",
    [
        (validation, "range_violations"),
        (validation, "domain_violations"),
        (validation, "flag_violations"),
        (validation, "yes_no_encode"),
        (validation, "anomaly_report"),
        (segments, "churn_by_zip"),
        (segments, "churn_by_cohort"),
        (segments, "satisfaction_churn_rates"),
        (segments, "churn_reason_summary"),
        (segments, "segment_metrics"),
        (segments, "revenue_at_risk"),
    ],
)
def test_matches_sql(spark, sf, con, plan, name):
    df = getattr(plan, name)(spark, sf)
    assert_same(df, con, getattr(plan, name.upper() + "_SQL"))


def test_anomaly_counts_equal_listings(spark, sf):
    report = {r.rule: r.n_violations for r in validation.anomaly_report(spark, sf).collect()}
    assert len(report) == 21
    listed = validation.range_violations(spark, sf).groupBy("rule").count().collect()
    listed += validation.domain_violations(spark, sf).groupBy("rule").count().collect()
    for r in listed:
        assert report[r.rule] == r["count"]
    flags = validation.flag_violations(spark, sf).groupBy("column_name").count().collect()
    for r in flags:
        assert report["flag_" + r.column_name] == r["count"]
