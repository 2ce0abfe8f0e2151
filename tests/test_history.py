import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from churnlens.operators import history
from churnlens.operators.ordered import following, large_groups
from churnlens.plans import changefeed
from churnlens.plans import history as jobs
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "job, sql",
    [(jobs.service_history, jobs.SERVICE_HISTORY_SQL), (jobs.event_window_training_set, jobs.EVENT_WINDOW_TRAINING_SET_SQL)],
    ids=["service_history", "event_window_training_set"],
)
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_next_values_cross_task_borders(spark, slices):
    draw = random.Random(slices)
    # Group "b" holds most rows, so every border but the outer ones cuts through it.
    rows = sorted({(draw.choice("abbbbbbbbc"), draw.randint(0, 500)) for _ in range(300)}) + [("d", None), ("d", 4), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, t int").repartition(5)
    got = {(r.g, r.t): r.after for r in following(df, ["g"], ["t"], "t", "after", slices).collect()}
    want = {}
    for group in {g for g, _ in rows}:
        times = sorted((t for g, t in rows if g == group), key=lambda t: (t is not None, t))
        want |= {(group, t): after for t, after in zip(times, [*times[1:], None])}
    assert got == want


def test_open_periods_are_the_merged_state(spark, sf):
    open_periods = jobs.service_history(spark, sf).where("valid_to is null")
    merged = changefeed.service_updates_merge_batch(spark, sf)
    ids = lambda df, c: df.select("customerid", F.col(c).alias("id"))
    assert ids(open_periods, "update_id").exceptAll(ids(merged, "last_update_id")).isEmpty()
    assert open_periods.count() == merged.count()


FEED = "update_id long, customer_id string, op string, effective_at timestamp, loaded_at timestamp, contract string, tenure_in_months long, monthly_charge double, internet_type string, payment_method string, paperless_billing string, offer string, unlimited_data string"
SERVICES = "customerid string, contract string, tenureinmonths long, monthlycharge double, internettype string, paymentmethod string, paperlessbilling string, offer string, unlimiteddata string"


def test_one_busy_customer_and_late_messages(spark):
    start = datetime(2025, 10, 1)
    # Made up for the test: customer "busy" changes every hour, "late" cancels but the message arrives weeks later.
    feed = [(i, "busy", "upsert", start + timedelta(hours=i), start + timedelta(hours=i), f"c{i}", *[None] * 7) for i in range(1, 2_000)]
    feed += [(9_000, "late", "delete", datetime(2025, 11, 3), datetime(2025, 12, 20), *[None] * 8)]
    feed += [(9_001, "late", "upsert", datetime(2025, 11, 5), datetime(2025, 12, 21), "back", *[None] * 7)]
    messages = spark.createDataFrame(feed, FEED)
    services = spark.createDataFrame([("late", None, *[None] * 7), ("late", "first", *[None] * 7), ("busy", "c0", *[None] * 7)], SERVICES)
    periods = history.service_periods(services, messages).where("customerid = 'busy'").orderBy(F.col("valid_from").asc_nulls_first()).collect()
    assert [p.contract for p in periods] == [f"c{i}" for i in range(2_000)]
    assert [p.valid_to for p in periods] == [*(p.valid_from for p in periods[1:]), None]

    cutoffs = (datetime(2025, 11, 1, tzinfo=timezone.utc), datetime(2025, 12, 1, tzinfo=timezone.utc))
    known = history.known_states(services, messages, cutoffs, timedelta(days=30))
    got = {(r.cutoff.month, r.customerid): (r.contract, r.label) for r in known.collect()}
    assert got == {(11, "late"): ("first", 1), (12, "late"): ("first", 0), (11, "busy"): ("c744", 0), (12, "busy"): ("c1464", 0)}
    # What arrives after the instants changes labels only.
    earlier = history.known_states(services, messages.where("loaded_at <= '2025-12-01'"), cutoffs, timedelta(days=30))
    assert known.drop("label").exceptAll(earlier.drop("label")).isEmpty() and earlier.agg(F.max("label")).first()[0] == 0


# Made up for the test: ids that repeat or are missing, ties, copies, and messages that break a rule.
ODD_SERVICES = [(None, "x", *[None] * 7), ("a", "z", *[None] * 7), ("a", "b", *[None] * 7), ("a", None, *[None] * 7), ("c", None, *[None] * 7)]
ODD_MESSAGES = [
    (1, "a", "upsert", 5, "one"), (2, "a", "upsert", 5, "two"), (2, "a", "upsert", 5, "two"), (3, "a", "delete", 2, None), (4, "c", "delete", 1, None),
    (5, "new", "upsert", 3, None), (6, None, "upsert", 3, "lost"), (7, "c", "UPSERT", 3, "bad"), (8, "c", "upsert", None, "never"), (9, "A", "delete", 3, None),
]
ODD_PERIODS = {(None, None, None, None, "x"), ("a", None, 2, None, "b"), ("a", 5, None, 2, "two"), ("c", None, 1, None, None), ("new", 3, None, 5, None)}


@pytest.mark.parametrize("busy", [0, 3_000])
def test_odd_rows_with_and_without_a_busy_customer(spark, busy):
    day = lambda n: None if n is None else datetime(2025, 10, 1) + timedelta(days=n)
    many = [(100 + i, f"id{i}", "upsert", 1, None) for i in range(500)] + [(1_000 + i, "busy", "upsert", i, None) for i in range(busy)]
    feed = spark.createDataFrame([(i, who, op, day(at), day(at), contract, *[None] * 7) for i, who, op, at, contract in ODD_MESSAGES + many], FEED)
    periods = history.service_periods(spark.createDataFrame(ODD_SERVICES, SERVICES), feed)
    rows = [(r.customerid, r.valid_from, r.valid_to, r.update_id, r.contract) for r in periods.collect()]
    assert len(rows) == len(set(rows)) == len(ODD_PERIODS) + len(many)
    assert {r for r in rows if r[3] is None or r[3] < 100} == {(who, day(start), day(end), i, contract) for who, start, end, i, contract in ODD_PERIODS}
    assert {r[1:3] for r in rows if r[0] == "busy"} == {(day(i), day(i + 1) if i + 1 < busy else None) for i in range(busy)}


def test_messages_move_once(spark, capsys):
    start = datetime(2025, 10, 1)
    feed = spark.createDataFrame([(i, f"id{i}", "upsert", start, start, *[None] * 8) for i in range(500)], FEED)
    periods = history.service_periods(spark.createDataFrame(ODD_SERVICES, SERVICES), feed)
    periods.explain()
    plan = capsys.readouterr().out
    # One exchange for the messages and one for the snapshot, both by customer.
    assert plan.count("Exchange hashpartitioning(customerid") == plan.count("Exchange ") == 2


def test_large_groups(spark):
    rows = [("big",)] * 400 + [(None,)] * 10 + [(f"small{i}",) for i in range(600)]
    assert large_groups(spark.createDataFrame(rows, "`a b` string").repartition(7), "a b", 4) == ["big"]
    assert large_groups(spark.createDataFrame(rows, "g string"), "g", 2) == []
    assert large_groups(spark.createDataFrame([], "g string"), "g") == []
