"""Live windows and sessions: one run, and many runs over parts of the feed, end alike."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest

from brook.plans import live_activity as live
from brook.session import new_work_dir
from tests.oracle import assert_same
from tests.test_streams import feed_in_rounds, split_by_arrival

CASES = [
    (live.stream_trending_activities, live.STREAM_TRENDING_ACTIVITIES_SQL),
    (live.stream_user_sessions, live.STREAM_USER_SESSIONS_SQL),
    (live.stream_province_top_payments, live.STREAM_PROVINCE_TOP_PAYMENTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_one_run(spark, sf001, odd_dir, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_stopped_and_resumed(spark, sf001, job, sql):
    paths = split_by_arrival(spark, sf001, "activity_logs", 3, "arrival_ts")
    assert_same(feed_in_rounds(spark, paths, lambda src, work: job(spark, sf001, source=src, work=work)), sql, sf001)


def test_sessions_over_batches(spark):
    """Made-up activity: rows that arrive together in two batches, a bridge between sessions, and a late row."""
    hour = 3_600_000
    source, work = new_work_dir(spark, "made-log"), new_work_dir(spark, "sessions")

    def deliver(*rows):
        made = spark.createDataFrame(
            [(uid, None, "view", event_ms, second, None, None, None) for uid, event_ms, second in rows],
            "uid string, activity_id string, event_type string, event_ms long, second long, province string, city string, amount double",
        )
        made = made.selectExpr("uid", "activity_id", "event_type", "event_ms", "timestamp_seconds(second) arrival_ts",
                               "province", "city", "amount")
        made.coalesce(1).write.mode("append").parquet(source)
        out = live.stream_user_sessions(spark, log, source=source, work=work, end=False)
        return sorted(map(tuple, out.collect()))

    log = new_work_dir(spark, "made-schema")
    spark.createDataFrame([], live.LATE_SCHEMA).write.parquet(f"{log}/activity_logs.parquet")
    assert deliver(("a", 0, 1), ("a", hour, 1), ("b", 10 * hour, 2)) == []
    # It arrived together with b's row, so only the rows of second 1 came before it: it joins both of a's.
    assert deliver(("a", hour // 2, 2)) == []
    # No row to come can be without b's row before it, so a's session is complete.
    complete = [("a", 0, hour + hour // 2, 3)]
    assert deliver(("c", 11 * hour, 3)) == complete
    assert deliver(("a", hour, 4)) == complete
    late = spark.read.parquet(f"{work}/late/*").select("uid", "event_ms").collect()
    assert [tuple(row) for row in late] == [("a", hour)]


@pytest.fixture(scope="module")
def busy_log(spark):
    """Made-up activity of ten hours: many rows a minute, some about as late as allowed, repeated ones and nulls."""
    pick, start, rows = random.Random(5), datetime(2026, 3, 2, tzinfo=UTC), []
    for i in range(6000):
        arrival = start + timedelta(seconds=6 * i - i % 3 * 2)
        lag = pick.uniform(7000, 9600) if i % 40 == 0 else pick.expovariate(0.1)
        event_ms = int((arrival.timestamp() - lag) * 1000)
        rows.append((pick.choice(["a", "b", "c", None]), pick.choice(["x", "y", None]), "view", event_ms, arrival, None, None, None))
    rows += rows[::50] + [("a", "x", "view", 0, None, None, None, None)] * 2
    folder = new_work_dir(spark, "busy-log")
    spark.createDataFrame(rows, live.LATE_SCHEMA).coalesce(1).write.parquet(f"{folder}/activity_logs.parquet")
    return folder


def test_sessions_are_read_once_for_the_result(spark, sf001):
    plan = live.stream_user_sessions(spark, sf001)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1
