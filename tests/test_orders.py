"""Order jobs against their reference SQL, and the layout laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brook.plans import orders as od
from tests.oracle import assert_same

CASES = [
    (od.connect_map, od.CONNECT_MAP_SQL),
    (od.project_columns, od.PROJECT_COLUMNS_SQL),
    (od.running_sum, od.RUNNING_SUM_SQL),
    (od.category_running_top3, od.CATEGORY_RUNNING_TOP3_SQL),
    (od.order_detail_window_join, od.ORDER_DETAIL_WINDOW_JOIN_SQL),
    (od.order_detail_window_left_join, od.ORDER_DETAIL_WINDOW_LEFT_JOIN_SQL),
    (od.order_detail_interval_join, od.ORDER_DETAIL_INTERVAL_JOIN_SQL),
    (od.order_category_enrich, od.ORDER_CATEGORY_ENRICH_SQL),
    (od.category_revenue_daily, od.CATEGORY_REVENUE_DAILY_SQL),
    (od.order_total_audit, od.ORDER_TOTAL_AUDIT_SQL),
    (od.global_session_window, od.GLOBAL_SESSION_WINDOW_SQL),
    (od.keyed_upsert_sink, od.KEYED_UPSERT_SINK_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def _multiset(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job,tolerance", [(od.rebalance, 0.02), (od.random_partition, 0.05)])
def test_layout_keeps_rows_and_balances(spark, sf01, job, tolerance):
    out = job(spark, sf01)
    src = spark.read.parquet(f"{sf01}/order_lines.parquet")
    assert _multiset(out.drop("part")) == _multiset(src.select(*od.LINE_COLUMNS))
    sizes = {r.part: r["count"] for r in out.groupBy("part").count().collect()}
    total = sum(sizes.values())
    assert total >= 64_000
    assert set(sizes) <= set(range(64))
    mean = total / 64
    assert max(sizes.values()) <= mean * (1 + tolerance)


def test_random_partition_is_reproducible(spark, sf001):
    a = od.random_partition(spark, sf001).select(*od.LINE_COLUMNS, "part")
    b = od.random_partition(spark, sf001).select(*od.LINE_COLUMNS, "part")
    assert _multiset(a) == _multiset(b)


def test_writer_commits_every_row_once(spark, sf001):
    out = od.partition_writer_sink(spark, sf001)
    src = spark.read.parquet(f"{sf001}/order_lines.parquet")
    assert _multiset(out.drop("writer")) == _multiset(src.select(*od.LINE_COLUMNS))
    assert out.where(F.col("writer").isNull()).count() == 0


def test_map_with_resource_maps_one_to_one(spark, sf001):
    out = od.map_with_resource(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/order_lines.parquet").count()
