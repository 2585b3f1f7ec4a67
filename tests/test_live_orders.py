"""Live alerts, rewards and window joins: one run, and many runs over parts of the feed, end alike."""

from __future__ import annotations

import os

import pytest

from brook.plans import live_orders as live
from brook.session import new_work_dir
from tests.oracle import assert_same
from tests.test_streams import feed_in_rounds, split_by_arrival

CASES = [
    (live.unpaid_order_alerts, live.UNPAID_ORDER_ALERTS_SQL),
    (live.stream_buyer_rewards, live.STREAM_BUYER_REWARDS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", [*CASES, (live.stream_order_detail_window_join, live.STREAM_ORDER_DETAIL_WINDOW_JOIN_SQL)],
                         ids=[*IDS, "window_join"])
def test_one_run(spark, sf001, odd_dir, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001)
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_stopped_and_resumed(spark, sf001, job, sql):
    paths = split_by_arrival(spark, sf001, "order_events", 4, "arrival_ts")
    assert_same(feed_in_rounds(spark, paths, lambda src, work: job(spark, sf001, source=src, work=work)), sql, sf001)


def test_net_revenue(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(live.stream_category_net_revenue(spark, folder), live.STREAM_CATEGORY_NET_REVENUE_SQL, folder)


def test_net_revenue_over_batches(spark, sf001):
    """Later parts bring refunds of orders that earned before, and lines of orders paid before."""
    parts = {t: split_by_arrival(spark, sf001, t, 3, "arrival_ts") for t in ("order_events", "order_lines")}
    work, watched = new_work_dir(spark, "revenue"), {t: new_work_dir(spark, t) for t in parts}
    for turn in range(3):
        for table, paths in parts.items():
            os.link(paths[turn], f"{watched[table]}/{turn}.parquet")
        out = live.stream_category_net_revenue(spark, sf001, watched["order_events"], watched["order_lines"], work)
    assert_same(out, live.STREAM_CATEGORY_NET_REVENUE_SQL, sf001)


def test_window_join_over_batches(spark, sf001):
    """The feeds come in parts of their own, so one is ahead of the other."""
    parts = {t: split_by_arrival(spark, sf001, t, n, "arrival_ts") for t, n in (("order_events", 3), ("order_lines", 2))}
    work, watched = new_work_dir(spark, "join"), {t: new_work_dir(spark, t) for t in parts}
    for turn in range(3):
        for table, paths in parts.items():
            if turn < len(paths):
                os.link(paths[turn], f"{watched[table]}/{turn}.parquet")
        out = live.stream_order_detail_window_join(spark, sf001, watched["order_events"], watched["order_lines"], work)
    assert_same(out, live.STREAM_ORDER_DETAIL_WINDOW_JOIN_SQL, sf001)
    # Both feeds are at their end, so only windows that end after the first of them are still open.
    assert spark.read.parquet(f"{work}/open/2").count() < spark.read.parquet(sf001 + "/order_lines.parquet").count() / 100


# Made-up rows: (order_id, status, uid, second of arrival, total).
def deliver(spark, source: str, *rows: tuple) -> None:
    made = spark.createDataFrame(rows, "order_id string, status string, uid string, second long, total double")
    made.selectExpr("order_id", "second * 1000 AS event_ms", "timestamp_seconds(second) AS arrival_ts", "total", "status", "uid").coalesce(
        1).write.mode("append").parquet(source)


@pytest.fixture
def feed(spark):
    tables, source, work = (new_work_dir(spark, name) for name in ("tables", "feed", "work"))
    deliver(spark, f"{tables}/order_events.parquet")

    def run(job, *rows):
        deliver(spark, source, *rows)
        return sorted(map(tuple, job(spark, tables, source=source, work=work, end=False).collect()), key=repr)

    return run


def test_alerts_over_batches(feed):
    alerts = lambda *rows: [row[0] for row in feed(live.unpaid_order_alerts, *rows)]
    assert alerts(("a", "created", "u", 0, 1.0), ("b", " CREATED", "u", 0, 1.0), ("c", "paid", "u", 0, 1.0)) == []
    assert alerts(("b", "paid", "u", 599, 1.0), ("c", "created", "u", 599, 1.0), ("d", "created", "u", 599, 1.0)) == []
    # At the deadline a payment is too late; a repeated row of an order already told about changes nothing.
    assert alerts(("a", "paid", "u", 600, 1.0)) == ["a"]
    assert alerts(("a", "created", "u", 700, 1.0), ("e", "created", "u", 5000, 1.0)) == ["a", "d"]


def test_rewards_over_batches(feed):
    rewards = lambda *rows: [row[1:4] for row in feed(live.stream_buyer_rewards, *rows)]
    assert rewards(*[(f"o{i}", "paid", "u", i, 1.5) for i in range(4)], ("z", "paid", "u", 9, 2.0)) == []
    # It arrived with z, which therefore comes after it: z belongs to the next window.
    assert rewards(("o9", "paid", "u", 9, float("inf")), ("o0", "paid", "u", 10, 7.0)) == [(0, 600, "o9")]
    assert rewards(*[(f"p{i}", "paid", "u", 11 + i, 1.0) for i in range(5)]) == [(0, 600, "o9"), (1, 600, "p3")]
