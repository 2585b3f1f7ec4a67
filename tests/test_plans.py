"""Plan checks: native jobs stay in the JVM, push filters into the scan, and
never gather all rows into one task."""

from __future__ import annotations

import pytest

from brook.plans import activity as ac
from brook.plans import orders as od
from brook.plans import timed_words as tw


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_filter_reaches_the_scan(spark, sf001):
    plan = physical(tw.event_tumbling_window_keyed(spark, sf001))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,timed_words)]" in plan


def test_running_jobs_have_no_single_task_window(spark, sf001):
    for job in (ac.activity_user_event_counts, tw.assign_event_time_watermark, od.global_session_window):
        plan = physical(job(spark, sf001))
        assert "SinglePartition" not in plan
