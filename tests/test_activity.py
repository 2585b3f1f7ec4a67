"""Activity-log jobs against their reference SQL, plus the approximate-count bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brook.plans import activity as ac
from tests.oracle import assert_same, duck

CASES = [
    (ac.activity_user_event_counts, ac.ACTIVITY_USER_EVENT_COUNTS_SQL),
    (ac.province_city_running_totals, ac.PROVINCE_CITY_RUNNING_TOTALS_SQL),
    (ac.running_max, ac.RUNNING_MAX_SQL),
    (ac.running_max_by_earliest, ac.RUNNING_MAX_BY_EARLIEST_SQL),
    (ac.running_max_by_latest, ac.RUNNING_MAX_BY_LATEST_SQL),
    (ac.province_smoothed_payments, ac.PROVINCE_SMOOTHED_PAYMENTS_SQL),
    (ac.hourly_activity_counts, ac.HOURLY_ACTIVITY_COUNTS_SQL),
    (ac.activity_late_rows, ac.ACTIVITY_LATE_ROWS_SQL),
    (ac.processing_tumbling_window, ac.PROCESSING_TUMBLING_WINDOW_SQL),
    (ac.processing_sliding_window, ac.PROCESSING_SLIDING_WINDOW_SQL),
    (ac.processing_session_window, ac.PROCESSING_SESSION_WINDOW_SQL),
    (ac.user_session_stats, ac.USER_SESSION_STATS_SQL),
    (ac.id_info_db_lookup, ac.ID_INFO_DB_LOOKUP_SQL),
    (ac.activity_conversion_funnel, ac.ACTIVITY_CONVERSION_FUNNEL_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_distinct_users_estimate_within_bound(spark, sf001, odd_dir, which):
    data = sf001 if which == "sf" else odd_dir
    got = {
        (r.activity_id, r.event_type): (r.users, r.events)
        for r in ac.activity_distinct_users_approx(spark, data).collect()
    }
    exact = duck(data).execute(
        f"WITH a AS (SELECT *, {ac.ETYPE_SQL} AS etype FROM activity_logs) "
        "SELECT activity_id, etype, count(DISTINCT uid), count(*) FROM a "
        "WHERE activity_id IS NOT NULL AND etype IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for act, et, users, events in exact:
        est, ev = got[(act, et)]
        assert ev == events
        if users <= 100:
            assert est == users
        else:
            assert abs(est - users) <= 0.05 * users


def test_partition_by_key_keeps_rows_and_colocates(spark, sf001):
    out = ac.partition_by_key(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/activity_logs.parquet").count()
    per_key = out.groupBy("activity_id").agg(F.countDistinct("part").alias("parts")).collect()
    assert all(r.parts == 1 for r in per_key)
    assert out.agg(F.max("part")).first()[0] < 200


def test_sessions_carry_only_the_columns_they_need(spark, sf001, monkeypatch):
    """Rows are sorted in memory, so each column more makes every task larger."""
    carried = []
    whole = ac.sessions_ms
    monkeypatch.setattr(ac, "sessions_ms", lambda df, *rest: carried.append(df.columns) or whole(df, *rest))
    ac.user_session_stats(spark, sf001)
    assert carried == [["uid", "event_ms", "activity_id", "pay"]]


def test_funnel_reads_the_log_once(spark, sf001):
    plan = ac.activity_conversion_funnel(spark, sf001)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1
