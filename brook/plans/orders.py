"""Jobs over order status rows (``order_events``) and order lines (``order_lines``):
stream-style joins, category enrichment, running totals, global sessions,
redistribution, per-task writers and the latest-status store.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brook.functions.text import cents, strip_space
from brook.functions.time import floor_to, ms_to_ts, ts_to_ms
from brook.operators.joins import as_of_join, interval_join, window_join
from brook.operators.layout import random_partition as scatter
from brook.operators.layout import rebalance as round_robin
from brook.operators.resource import map_opened
from brook.operators.scan import Agg, running
from brook.operators.union import connect_map as merge_mapped
from brook.operators.windows import sessions_ms, tumbling_ms, tumbling_ts
from brook.session import new_work_dir, prepare
from brook.sinks.upsert import UpsertTable, last_per_key
from brook.sinks.writer import TaskLog, write_partitions
from brook.sources.tables import read_table
from brook.plans.sql import utc_naive

LINE_COLUMNS = ["order_id", "event_ms", "category_id", "price", "quantity", "arrival_ts"]


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "order_events")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "order_lines")


def connect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows and order lines mapped, each by its own function, into one
    stream of order activity (order_id, event_ms, kind, amount)."""
    return merge_mapped(
        orders(spark, data_dir), lines(spark, data_dir),
        lambda o: o.select("order_id", "event_ms", F.col("status").alias("kind"), F.col("total").alias("amount")),
        lambda d: d.select("order_id", "event_ms", F.lit("line").alias("kind"),
                           (F.col("price") * F.col("quantity")).alias("amount")),
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The third field of each order line first, then the first."""
    return lines(spark, data_dir).select("category_id", "order_id")


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running quantity total per category in arrival order, with the category's first order id."""
    rows = lines(spark, data_dir).where(F.col("category_id").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in ["arrival_ts", "event_ms", "order_id", "price", "quantity"]]
    out = running(
        rows, ["category_id"], order,
        [Agg("first", "order_id", "first_order_id"), Agg("sum", "quantity", "quantity_total")],
    )
    return out.select("category_id", "first_order_id", "quantity_total")


def category_running_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each priced order line, the three largest line amounts (cents of
    price times quantity) seen so far in its category, largest first, in
    arrival order. Categories are skewed; the running top-n scan splits a hot
    category across tasks."""
    rows = lines(spark, data_dir).where(
        F.col("category_id").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
    ).withColumn("amount_cents", cents("price") * F.col("quantity"))
    order = [F.col(c).asc_nulls_first() for c in ["arrival_ts", "event_ms", "order_id", "price", "quantity"]]
    topped = running(rows, ["category_id"], order, [Agg("top", "amount_cents", "top", n=3)])
    return topped.select("order_id", "category_id", "amount_cents", "top")


def order_detail_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status row and order line of the same order in the same 10 s arrival window."""
    o = tumbling_ts(orders(spark, data_dir), "arrival_ts", "10 seconds").select(
        "order_id", "status", "window_start")
    d = tumbling_ts(lines(spark, data_dir), "arrival_ts", "10 seconds").select(
        "order_id", "category_id", "price", "quantity", "window_start")
    return window_join(o, d, ["order_id"], ["window_start"]).select(
        "order_id", "status", "category_id", "price", "quantity", "window_start"
    )


def order_detail_window_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line with the status rows of its order in the same 5 s event-time
    window, or one row with a null status when there is none."""
    o = tumbling_ms(orders(spark, data_dir), "event_ms", 5_000).select(
        "order_id", "status", "window_start_ms")
    d = tumbling_ms(lines(spark, data_dir), "event_ms", 5_000).select(
        "order_id", "category_id", "price", "quantity", "window_start_ms")
    return window_join(d, o, ["order_id"], ["window_start_ms"], "left").select(
        "order_id", "status", "category_id", "price", "quantity", "window_start_ms"
    )


def order_detail_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line with the status rows of its order from 1 s before to just
    under 1 s after it (lower bound included, upper excluded)."""
    d = lines(spark, data_dir).select(
        "order_id", "category_id", "price", "quantity", F.col("event_ms").alias("detail_ms"))
    o = orders(spark, data_dir).select("order_id", "status", F.col("event_ms").alias("order_ms"))
    return interval_join(d, o, "order_id", "detail_ms", "order_ms", -1_000, 1_000).select(
        "order_id", "status", "category_id", "price", "quantity", "detail_ms", "order_ms"
    )


def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "category_updates")


def order_category_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line with the category name in force at its event time.

    The name in force has the greatest update time not after the line's
    event time (same millisecond applies); ties go to the greatest name.
    """
    enriched = as_of_join(
        lines(spark, data_dir), _categories(spark, data_dir),
        key="category_id", fact_time="event_ms", dim_time="update_ms", value="name", out="name",
    )
    return enriched.select("order_id", "category_id", "name", "price", "quantity", "event_ms")


def category_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines and revenue in cents per category and the name in force."""
    rows = lines(spark, data_dir).where(
        F.col("category_id").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
    )
    enriched = as_of_join(
        rows, _categories(spark, data_dir),
        key="category_id", fact_time="event_ms", dim_time="update_ms", value="name", out="name",
    )
    return enriched.groupBy(
        F.to_date(ms_to_ts("event_ms")).alias("day"), "category_id", strip_space("name").alias("name")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(cents("price") * F.col("quantity")).cast("bigint").alias("revenue_cents"),
    )


def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose announced total differs from the sum of their lines, or that lack one of them.

    The total is that of the order's latest status row with one. Rows delivered again
    count once. Returns (order_id, total_cents, lines_cents), both null where missing.
    """
    # Repeated status rows cannot change a maximum, so only lines are reduced to distinct rows.
    known = F.when(F.col("total").isNotNull(), F.struct("event_ms", "total"))
    totals = orders(spark, data_dir).groupBy("order_id").agg(F.max(known)["total"].alias("total"))
    sums = lines(spark, data_dir).distinct().groupBy("order_id").agg(
        F.sum(cents("price") * F.col("quantity")).alias("lines_cents"))
    both = totals.select("order_id", cents("total").alias("total_cents")).join(sums, "order_id", "full")
    return both.where(~F.coalesce(F.col("total_cents") == F.col("lines_cents"), F.lit(False)))


def global_session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole status stream split into arrival-time sessions closed by more
    than 5 s without any row.

    A global session has no key, so instead of one task sorting everything,
    the ordered scan over the whole table finds the session starts.
    """
    rows = orders(spark, data_dir).select("order_id", ts_to_ms("arrival_ts").alias("_ms"))
    sessions = sessions_ms(
        rows, [], "_ms", 5_000,
        [F.count(F.lit(1)).alias("events"), F.countDistinct("order_id").alias("orders")],
    )
    return sessions.select(
        ms_to_ts("session_start_ms").alias("session_start"),
        ms_to_ts("session_end_ms").alias("session_end"),
        "events", "orders",
    )


def rebalance(spark: SparkSession, data_dir: str, partitions: int = 64) -> DataFrame:
    """Order lines spread round-robin over ``partitions`` partitions."""
    return round_robin(lines(spark, data_dir), partitions).select(*LINE_COLUMNS, "part")


def random_partition(spark: SparkSession, data_dir: str, partitions: int = 64, seed: int = 42) -> DataFrame:
    """Order lines scattered over ``partitions`` partitions by a seeded content hash."""
    return scatter(lines(spark, data_dir), partitions, seed).select(*LINE_COLUMNS, "part")


def partition_writer_sink(spark: SparkSession, data_dir: str,
                          factory: Callable[[int, int], object] = TaskLog) -> DataFrame:
    """Every order line handed to a per-task writer; returns the rows that the
    writers received, with the index of the task that wrote each."""
    out = new_work_dir(spark, "order-lines-writer") + "/received"
    write_partitions(lines(spark, data_dir).select(*LINE_COLUMNS), factory, out)
    return spark.read.parquet(out)


def map_with_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their amount in cents, priced by a decimal context that
    each task opens once, uses for every row and closes.

    Half cents are rounded up. Null prices or quantities give a null amount.
    """
    def price(context: decimal.Context, batch: pd.DataFrame) -> pd.DataFrame:
        cents = [
            None if pd.isna(p) or pd.isna(q) else int(context.quantize(Decimal(repr(float(p))) * 100, Decimal(1))) * int(q)
            for p, q in zip(batch["price"], batch["quantity"])
        ]
        return batch.assign(line_cents=pd.array(cents, "Int64"))

    rows = lines(spark, data_dir).select(*LINE_COLUMNS)
    schema = T.StructType([*rows.schema.fields, T.StructField("line_cents", T.LongType())])
    return map_opened(
        rows, lambda: decimal.Context(prec=38, rounding=decimal.ROUND_HALF_UP), price, schema, close=decimal.Context.clear_flags
    )


def keyed_upsert_sink(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """The latest status per order kept in an upsert table.

    Status rows are replayed in arrival order as ``batches`` micro-batches;
    each batch writes only the orders it changed, reduced to their last
    status. Rewriting a batch replaces it, so replays leave the same content.
    Returns the table's final content.
    """
    rows = orders(spark, data_dir).where(F.col("status").isNotNull())
    order = [F.col("arrival_ts"), F.col("event_ms"), F.col("status")]
    table = UpsertTable(new_work_dir(spark, "order-status-store"), "order_id", "status")
    bounds = rows.select(ts_to_ms("arrival_ts").alias("t")).agg(F.min("t"), F.max("t")).first()
    if bounds[0] is None:
        return table.read(spark)
    lo, hi = bounds
    width = max(1, (hi - lo) // batches + 1)
    batch_of = F.floor((ts_to_ms("arrival_ts") - lo) / width).cast("int")
    for b in range(batches):
        batch = rows.where(batch_of == b)
        table.upsert(last_per_key(batch, "order_id", "status", order), b)
    return table.read(spark)


# Reference SQL (DuckDB dialect), used by the tests to check the jobs above.

CONNECT_MAP_SQL = """
SELECT order_id, event_ms, status AS kind, total AS amount FROM order_events
UNION ALL SELECT order_id, event_ms, 'line', price * quantity FROM order_lines"""

PROJECT_COLUMNS_SQL = "SELECT category_id, order_id FROM order_lines"

RUNNING_SUM_SQL = """
SELECT category_id,
  first_value(order_id) OVER w AS first_order_id,
  sum(coalesce(quantity, 0)) OVER w AS quantity_total
FROM (SELECT *, row_number() OVER () AS rid FROM order_lines WHERE category_id IS NOT NULL)
WINDOW w AS (PARTITION BY category_id ORDER BY arrival_ts, event_ms NULLS FIRST, order_id NULLS FIRST,
             price NULLS FIRST, quantity NULLS FIRST, rid ROWS UNBOUNDED PRECEDING)"""

ORDER_DETAIL_WINDOW_JOIN_SQL = """
SELECT o.order_id, o.status, d.category_id, d.price, d.quantity, epoch_ms(o.w) AS window_start
FROM (SELECT *, CAST(floor(epoch_ms(arrival_ts) / 10000.0) AS BIGINT) * 10000 AS w FROM order_events) o
JOIN (SELECT *, CAST(floor(epoch_ms(arrival_ts) / 10000.0) AS BIGINT) * 10000 AS w FROM order_lines) d
  ON o.order_id = d.order_id AND o.w = d.w"""

ORDER_DETAIL_WINDOW_LEFT_JOIN_SQL = """
SELECT d.order_id, o.status, d.category_id, d.price, d.quantity, d.w AS window_start_ms
FROM (SELECT *, CAST(floor(event_ms / 5000.0) AS BIGINT) * 5000 AS w FROM order_lines) d
LEFT JOIN (SELECT *, CAST(floor(event_ms / 5000.0) AS BIGINT) * 5000 AS w FROM order_events) o
  ON o.order_id = d.order_id AND o.w = d.w"""

def _on_time_sql(table: str) -> str:
    """``table`` without rows whose 5 s window ended before they arrived; ``w`` is the window's start."""
    return f"""(SELECT * FROM (SELECT *, event_ms - ((event_ms % 5000) + 5000) % 5000 AS w, max(event_ms) OVER (
    ORDER BY arrival_ts, event_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ms FROM {table})
  WHERE before_ms IS NULL OR w + 5000 > before_ms)"""


STREAM_ORDER_DETAIL_LEFT_JOIN_SQL = f"""
SELECT d.order_id, o.status, d.category_id, d.price, d.quantity, d.w AS window_start_ms
FROM {_on_time_sql("order_lines")} d LEFT JOIN {_on_time_sql("order_events")} o
  ON o.order_id = d.order_id AND o.w = d.w"""

ORDER_DETAIL_INTERVAL_JOIN_SQL = """
SELECT d.order_id, o.status, d.category_id, d.price, d.quantity, d.event_ms AS detail_ms, o.event_ms AS order_ms
FROM order_lines d JOIN order_events o ON o.order_id = d.order_id
  AND o.event_ms >= d.event_ms - 1000 AND o.event_ms < d.event_ms + 1000"""

ORDER_CATEGORY_ENRICH_SQL = """
SELECT l.order_id, l.category_id,
  (SELECT name FROM category_updates c WHERE c.category_id = l.category_id AND c.update_ms <= l.event_ms
   ORDER BY c.update_ms DESC, c.name DESC LIMIT 1) AS name,
  l.price, l.quantity, l.event_ms
FROM order_lines l"""

CATEGORY_REVENUE_DAILY_SQL = """
SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, category_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
  count(*) AS lines, sum(CAST(round(price * 100) AS BIGINT) * quantity) AS revenue_cents
FROM (""" + ORDER_CATEGORY_ENRICH_SQL + """) WHERE category_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL"""

ORDER_TOTAL_AUDIT_SQL = """
WITH o AS (SELECT order_id, CAST(round(last(total ORDER BY event_ms, total) FILTER (total IS NOT NULL) * 100) AS BIGINT)
             AS total_cents FROM order_events GROUP BY order_id),
  l AS (SELECT order_id, CAST(sum(CAST(round(price * 100) AS BIGINT) * quantity) AS BIGINT) AS lines_cents
        FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
SELECT order_id, total_cents, lines_cents FROM o FULL JOIN l USING (order_id)
WHERE total_cents IS NULL OR lines_cents IS NULL OR total_cents <> lines_cents"""

GLOBAL_SESSION_WINDOW_SQL = """
SELECT min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 5 SECOND AS session_end,
  count(*) AS events, count(DISTINCT order_id) AS orders
FROM (SELECT *, sum(new_s) OVER (ORDER BY arrival_ts, rid ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, CASE WHEN arrival_ts - lag(arrival_ts) OVER (ORDER BY arrival_ts, rid) <= INTERVAL 5 SECOND
                      THEN 0 ELSE 1 END AS new_s
            FROM (SELECT *, row_number() OVER () AS rid FROM order_events)))
GROUP BY sid"""

KEYED_UPSERT_SINK_SQL = """
SELECT order_id, arg_max(status, (arrival_ts, event_ms, status)) AS status
FROM order_events WHERE status IS NOT NULL GROUP BY order_id"""

STREAM_CATEGORY_ENRICH_SQL = """
SELECT l.order_id, l.category_id,
  (SELECT name FROM category_updates c WHERE c.category_id = l.category_id
     AND c.update_ms <= epoch_ms(l.arrival_ts) ORDER BY c.update_ms DESC, c.name DESC LIMIT 1) AS name,
  l.arrival_ts
FROM order_lines l"""

GLOBAL_SESSION_WINDOW_SQL = utc_naive(GLOBAL_SESSION_WINDOW_SQL, ['session_start', 'session_end'])

STREAM_CATEGORY_ENRICH_SQL = utc_naive(STREAM_CATEGORY_ENRICH_SQL, ['arrival_ts'])

CATEGORY_RUNNING_TOP3_SQL = """
SELECT order_id, category_id, amount_cents,
  list_slice(list_reverse_sort(list(amount_cents) OVER (
    PARTITION BY category_id ORDER BY arrival_ts, event_ms NULLS FIRST, order_id NULLS FIRST, price NULLS FIRST,
      quantity NULLS FIRST, rid ROWS UNBOUNDED PRECEDING)), 1, 3) AS top
FROM (SELECT *, CAST(round(price * 100) AS BIGINT) * quantity AS amount_cents, row_number() OVER () AS rid
      FROM order_lines WHERE category_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL)"""
