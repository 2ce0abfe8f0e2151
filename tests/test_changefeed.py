import os

import pytest

from churnlens.plans import changefeed
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize(
    "job, sql",
    [
        (changefeed.service_updates_quarantine, changefeed.SERVICE_UPDATES_QUARANTINE_SQL),
        (changefeed.service_updates_merge, changefeed.SERVICE_UPDATES_MERGE_SQL),
        (changefeed.hourly_update_counts, changefeed.HOURLY_UPDATE_COUNTS_SQL),
        (changefeed.service_updates_quarantine_batch, changefeed.SERVICE_UPDATES_QUARANTINE_SQL),
        (changefeed.service_updates_merge_batch, changefeed.SERVICE_UPDATES_MERGE_SQL),
        (changefeed.service_state_as_of, changefeed.SERVICE_STATE_AS_OF_SQL),
        (changefeed.late_update_report, changefeed.LATE_UPDATE_REPORT_SQL),
        (changefeed.current_customer_360, changefeed.CURRENT_CUSTOMER_360_SQL),
        (changefeed.most_updated_customers, changefeed.MOST_UPDATED_CUSTOMERS_SQL),
        (changefeed.contract_transitions, changefeed.CONTRACT_TRANSITIONS_SQL),
        (changefeed.feature_drift, changefeed.FEATURE_DRIFT_SQL),
        (changefeed.missing_rate_drift, changefeed.MISSING_RATE_DRIFT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_sql(spark, sf, con, job, sql):
    assert_same(job(spark, sf), con, sql)


def test_quarantine_and_valid_partition_the_ids(spark, sf):
    from churnlens.operators import changefeed as cf

    feed = changefeed.read_feed(spark, sf)
    bad = {r.update_id for r in cf.quarantined(feed).collect()}
    good = {r.update_id for r in cf.valid_messages(feed).collect()}
    every = {r.update_id for r in feed.select("update_id").distinct().collect()}
    assert not bad & good
    assert bad | good == every


def test_late_instant_equals_full_merge(spark, sf):
    from datetime import datetime, timezone

    late = changefeed.service_state_as_of(spark, sf, datetime(2100, 1, 1, tzinfo=timezone.utc))
    full = changefeed.service_updates_merge_batch(spark, sf)
    assert late.exceptAll(full).count() == 0 and full.exceptAll(late).count() == 0


def test_stream_resumes_without_reapplying(spark, sf, scratch_dir):
    from churnlens.streaming import feed

    first = changefeed.service_updates_merge(spark, sf, scratch_dir)
    rows = sorted(map(tuple, first.collect()), key=str)
    again = changefeed.service_updates_merge(spark, sf, scratch_dir)
    assert sorted(map(tuple, again.collect()), key=str) == rows
    assert len(feed._committed_versions(spark, scratch_dir + "/state")) == 1


def test_hourly_stream_counts_once_after_restart(spark, sf, scratch_dir):
    first = changefeed.hourly_update_counts(spark, sf, scratch_dir)
    n = first.count()
    again = changefeed.hourly_update_counts(spark, sf, scratch_dir)
    assert again.count() == n
    assert again.groupBy("window_start", "op").count().where("count > 1").count() == 0
