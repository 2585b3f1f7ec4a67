"""Alerts, rewards and a window join over the order feeds while they are read as streams.

The clock is the arrival time of the rows, and rows come in its order; those that
arrived together may be in two micro-batches. So results depend neither on how the
stream is cut nor on where a job was stopped.

Each job takes ``(spark, data_dir)`` and optionally folders of Parquet files to stream
in place of the tables, ``work`` (the folder with the job's state and output; pass it
again to resume) and ``end``: whether the input is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.text import cents, normalize_label
from brook.operators.scan import Agg, running
from brook.plans.activity import label_sql
from brook.plans.sql import utc_naive
from brook.session import new_work_dir, prepare
from brook.sinks.upsert import UpsertTable
from brook.streaming.runner import source_stream
from brook.streaming.tables import BatchTables, Before, Save


def _move_clock(batch: DataFrame, seen: str, before: Before, save: Save) -> tuple[Column, Column]:
    """The latest arrival before this batch (null at first) and the latest one now, kept as table ``clock``."""
    old = before("clock").first()
    new = save("clock", batch.select(F.col(seen).alias("arrival_ts")).unionByName(before("clock")).agg(F.max("arrival_ts").alias("arrival_ts")))
    return tuple(F.lit(row[0] if row else None).cast("timestamp") for row in (old, new.first()))


def unpaid_order_alerts(
    spark: SparkSession, data_dir: str, source: str | None = None, work: str | None = None, end: bool = True, minutes: int = 10,
) -> DataFrame:
    """An alert for every order neither paid nor cancelled within ``minutes`` of being created.

    Returns (order_id, uid, alert_ts). What is known of an order, its first created row
    and its first paid or cancelled one, is streaming aggregation state. Only orders
    whose deadline is still ahead are looked at again: they form a table from which
    payments take orders, and the clock fires the rest.
    """
    tables = BatchTables(spark, work or new_work_dir(prepare(spark), "unpaid-orders"), {
        "clock": "arrival_ts timestamp", "waiting": "order_id string, uid string, alert_ts timestamp",
        "alerts": "order_id string, uid string, alert_ts timestamp",
        "changed": "order_id string, created struct<arrival_ts: timestamp, uid: string>, settled_ts timestamp, seen_ts timestamp",
    }, state=("clock", "waiting", "changed"))
    rows = source_stream(spark, data_dir, "order_events", source).where("order_id is not null")
    known = rows.withColumn("status", normalize_label("status")).groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "created", F.struct("arrival_ts", "uid"))).alias("created"),
        F.min(F.when(F.col("status").isin("paid", "cancelled"), F.col("arrival_ts"))).alias("settled_ts"),
        F.max("arrival_ts").alias("seen_ts"),
    )

    def step(changed: DataFrame, before: Before, save: Save) -> None:
        changed = save("changed", changed)
        then, now = _move_clock(changed, "seen_ts", before, save)
        deadline = F.col("created.arrival_ts") + F.make_dt_interval(mins=F.lit(minutes))
        open_ = changed.select("order_id", "created.uid", deadline.alias("alert_ts"), "settled_ts").where(
            (F.coalesce(F.col("alert_ts") > then, F.col("alert_ts").isNotNull()))
            & (F.col("settled_ts").isNull() | (F.col("settled_ts") >= F.col("alert_ts"))))
        held = before("waiting").join(changed, "order_id", "left_anti").unionByName(open_.drop("settled_ts")).persist()
        save("alerts", held.where(F.col("alert_ts") <= now))
        save("waiting", held.where(F.col("alert_ts") > now))
        held.unpersist()

    tables.run(known, step, mode="update")
    alerts = tables.every("alerts")
    return alerts.unionByName(tables.latest("waiting")) if end else alerts


def stream_buyer_rewards(
    spark: SparkSession, data_dir: str, source: str | None = None, work: str | None = None, end: bool = True, size: int = 5,
) -> DataFrame:
    """A reward for every ``size`` paid orders of a buyer, with the money they came to.

    Returns (uid, window_index, total_cents, last_order_id, reward_ts). An order's first
    payment is streaming aggregation state. Beside it, a buyer is one row: the number of
    paid orders so far and those of the unfinished window. Payments that arrived at the
    latest moment wait until a later row shows that the moment is complete.
    """
    item = "order_id string, paid_ts timestamp, event_ms bigint, uid string, cents bigint"
    tables = BatchTables(spark, work or new_work_dir(prepare(spark), "buyer-rewards"), {
        "clock": "arrival_ts timestamp", "waiting": item,
        "buyers": "uid string, paid bigint, held array<struct<number: bigint, order_id: string, paid_ts: timestamp, cents: bigint>>",
        "windows": "uid string, window_index bigint, orders array<struct<number: bigint, order_id: string, paid_ts: timestamp, cents: bigint>>",
        "changed": "order_id string, first struct<arrival_ts: timestamp, event_ms: bigint, uid: string, total: double>, seen_ts timestamp",
    }, state=("clock", "waiting", "buyers", "changed"))
    paid = source_stream(spark, data_dir, "order_events", source).where(normalize_label("status") == "paid")
    first = paid.where("order_id is not null and uid is not null").groupBy("order_id").agg(
        F.min(F.struct("arrival_ts", "event_ms", "uid", "total")).alias("first"), F.max("arrival_ts").alias("seen_ts"))

    def count(fresh: DataFrame, before: Before, save: Save) -> None:
        """Number newly paid orders within their buyers and put them into windows."""
        numbered = running(fresh, ["uid"], ["paid_ts", "event_ms", "order_id"], [Agg("count", None, "place")])
        known = before("buyers").join(fresh.select("uid").distinct(), "uid", "left_semi")
        numbered = numbered.join(known.select("uid", "paid"), "uid", "left").withColumn(
            "number", F.coalesce("paid", F.lit(0)) + F.col("place") - 1)
        columns = ["uid", "number", "order_id", "paid_ts", "cents"]
        rows = numbered.select(*columns).unionByName(known.select("uid", F.inline("held")).select(*columns))
        windows = save("windows", rows.groupBy("uid", F.floor(F.col("number") / size).alias("window_index")).agg(
            F.sort_array(F.collect_list(F.struct(*columns[1:]))).alias("orders")))
        latest = windows.groupBy("uid").agg(F.max_by("orders", "window_index").alias("orders"))
        left = F.when(F.element_at("orders", -1)["number"] % size < size - 1, F.col("orders")).otherwise(F.array())
        changed = latest.select("uid", (F.element_at("orders", -1)["number"] + 1).alias("paid"), left.alias("held"))
        save("buyers", before("buyers").join(changed, "uid", "left_anti").unionByName(changed))

    def step(changed: DataFrame, before: Before, save: Save) -> None:
        changed = save("changed", changed)
        then, now = _move_clock(changed, "seen_ts", before, save)
        unseen = changed.where(F.coalesce(F.col("first.arrival_ts") >= then, F.lit(True))).select(
            "order_id", F.col("first.arrival_ts").alias("paid_ts"), "first.event_ms", "first.uid",
            F.coalesce(cents("first.total"), F.lit(0)).alias("cents"))
        held = before("waiting").join(unseen, "order_id", "left_anti").unionByName(unseen).persist()
        save("waiting", held.where(F.col("paid_ts") >= now))
        count(held.where(F.col("paid_ts") < now), before, save)
        held.unpersist()

    tables.run(first, step, mode="update")
    windows = tables.every("windows")
    if end:
        final: dict[str, DataFrame] = {}

        def keep(name: str, table: DataFrame) -> DataFrame:
            return final.setdefault(name, table)

        count(tables.latest("waiting"), tables.latest, keep)
        windows = windows.unionByName(final["windows"])
    last = F.element_at("orders", -1)
    return windows.where(F.size("orders") == size).select(
        "uid", "window_index", F.aggregate("orders", F.lit(0).cast("bigint"), lambda total, order: total + order["cents"]).alias("total_cents"),
        last["order_id"].alias("last_order_id"), last["paid_ts"].alias("reward_ts"))


def stream_order_detail_window_join(
    spark: SparkSession, data_dir: str, orders_source: str | None = None, lines_source: str | None = None, work: str | None = None,
    size_ms: int = 10_000,
) -> DataFrame:
    """Order status rows joined with lines of the same order that arrived in the same ``size_ms`` window.

    Returns (order_id, status, category_id, price, quantity, window_start). Rows stay in
    a table until both feeds have passed the end of their window, so a window may span
    micro-batches, and one feed may run ahead of the other.
    """
    row = "order_id string, arrival_ts timestamp, window_start timestamp, side string, status string, category_id string, price double, quantity int"
    out = ["order_id", "status", "category_id", "price", "quantity", "window_start"]
    tables = BatchTables(spark, work or new_work_dir(prepare(spark), "order-window-join"), {
        "clock": "side string, arrival_ts timestamp", "open": row,
        "pairs": "order_id string, status string, category_id string, price double, quantity int, window_start timestamp",
    }, state=("clock", "open"))
    start = F.timestamp_millis(F.unix_millis("arrival_ts") - F.pmod(F.unix_millis("arrival_ts"), F.lit(size_ms)))
    empty = lambda name, kind: F.lit(None).cast(kind).alias(name)
    common = ["order_id", "arrival_ts", start.alias("window_start")]
    events = source_stream(spark, data_dir, "order_events", orders_source).select(
        *common, F.lit("event").alias("side"), "status", empty("category_id", "string"), empty("price", "double"), empty("quantity", "int"))
    lines = source_stream(spark, data_dir, "order_lines", lines_source).select(
        *common, F.lit("line").alias("side"), empty("status", "string"), "category_id", "price", "quantity")

    def pairs(events: DataFrame, lines: DataFrame) -> DataFrame:
        one = events.where("side = 'event'").select("order_id", "window_start", "status")
        return one.join(lines.where("side = 'line'").drop("status"), ["order_id", "window_start"]).select(*out)

    def step(batch: DataFrame, before: Before, save: Save) -> None:
        held = before("open")
        save("pairs", pairs(batch, batch.unionByName(held)).unionByName(pairs(held, batch)))
        clock = save("clock", batch.select("side", "arrival_ts").unionByName(before("clock")).groupBy("side").agg(
            F.max("arrival_ts").alias("arrival_ts")))
        sides, passed = clock.agg(F.count("*"), F.min("arrival_ts")).first()
        closes = F.col("window_start") + F.make_dt_interval(secs=F.lit(size_ms / 1000))
        rows = held.unionByName(batch)
        save("open", rows.where(closes > F.lit(passed)) if sides == 2 else rows)

    tables.run(events.unionByName(lines), step)
    return tables.every("pairs")


def stream_category_net_revenue(
    spark: SparkSession, data_dir: str, orders_source: str | None = None, lines_source: str | None = None, work: str | None = None,
) -> DataFrame:
    """Revenue of each category from orders that stand at paid or shipped, kept up to date.

    Returns (category_id, orders, revenue_cents). An order's last status and its lines
    are streaming aggregation state. What each changed order earned before is taken back
    from its categories and what it earns now is added, so refunds correct earlier
    revenue; only changed categories are written after a micro-batch.
    """
    work = work or new_work_dir(prepare(spark), "net-revenue")
    earned = "order_id string, lines array<struct<category_id: string, cents: bigint>>"
    tables = BatchTables(spark, work, {"changed": earned}, state=("changed",))
    earnings = UpsertTable(f"{work}/earnings", "order_id", "lines", schema=earned)
    categories = UpsertTable(f"{work}/categories", "category_id", ["orders", "revenue_cents"],
                             schema="category_id string, orders bigint, revenue_cents bigint")
    no = lambda kind: F.lit(None).cast(kind)
    status = F.struct("event_ms", "arrival_ts", normalize_label("status").alias("status"))
    events = source_stream(spark, data_dir, "order_events", orders_source).select(
        "order_id", F.when(F.col("status").isNotNull(), status).alias("stands"),
        no("struct<event_ms: bigint, arrival_ts: timestamp, category_id: string, price: double, quantity: int>").alias("line"))
    lines = source_stream(spark, data_dir, "order_lines", lines_source).where("quantity is not null").where(cents("price").isNotNull()).select(
        "order_id", no("struct<event_ms: bigint, arrival_ts: timestamp, status: string>").alias("stands"),
        F.struct("event_ms", "arrival_ts", "category_id", "price", "quantity").alias("line"))
    # A set of whole rows holds a redelivered line once.
    orders = events.unionByName(lines).where("order_id is not null").groupBy("order_id").agg(
        F.max("stands").alias("stands"), F.collect_set("line").alias("lines"))
    earning = F.when(F.col("stands.status").isin("paid", "shipped"), F.transform("lines", lambda x: F.struct(
        x["category_id"].alias("category_id"), (cents(x["price"]) * x["quantity"]).alias("cents")))).otherwise(F.array())

    def step(changed: DataFrame, before: Before, save: Save) -> None:
        now = save("changed", changed.select("order_id", earning.alias("lines")))
        batch_id, session = tables.batch_id, changed.sparkSession
        old = earnings.read(session, before=batch_id).join(now.select("order_id"), "order_id", "left_semi")
        moved = now.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
        sums = moved.select("order_id", "sign", F.inline("lines")).groupBy("order_id", "sign", "category_id").agg(F.sum("cents").alias("cents"))
        change = sums.groupBy("category_id").agg(
            F.sum("sign").cast("bigint").alias("orders"), F.sum(F.col("sign") * F.col("cents")).alias("revenue_cents"))
        kept = categories.read(session, before=batch_id).withColumn("changed", F.lit(False))
        both = kept.unionByName(change.withColumn("changed", F.lit(True))).groupBy("category_id").agg(
            F.sum("orders").alias("orders"), F.sum("revenue_cents").alias("revenue_cents"), F.max("changed").alias("changed"))
        categories.upsert(both.where("changed"), batch_id)
        earnings.upsert(now, batch_id)

    tables.run(orders, step, mode="update")
    return categories.read(spark).where("orders > 0")


# Reference SQL (DuckDB dialect), used by the tests to check the jobs above.
_EVENTS = f"WITH e AS (SELECT *, {label_sql('status')} AS state FROM order_events) "

UNPAID_ORDER_ALERTS_SQL = utc_naive(_EVENTS + """
, c AS (SELECT order_id, min(arrival_ts) + INTERVAL 10 MINUTE AS alert_ts, arg_min(uid, {'a': arrival_ts, 'b': uid}) AS uid
        FROM e WHERE state = 'created' GROUP BY order_id)
SELECT order_id, uid, alert_ts FROM c
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.order_id = c.order_id AND state IN ('paid', 'cancelled') AND arrival_ts < alert_ts)""", ["alert_ts"])

STREAM_BUYER_REWARDS_SQL = utc_naive(_EVENTS + """
, p AS (SELECT * FROM e WHERE state = 'paid'
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_ts, event_ms, uid, total NULLS FIRST) = 1)
, n AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY arrival_ts, event_ms, order_id) - 1 AS number FROM p)
SELECT uid, number // 5 AS window_index, sum(coalesce(TRY_CAST(round(total * 100) AS BIGINT), 0)) AS total_cents,
  arg_max(order_id, number) AS last_order_id, max(arrival_ts) AS reward_ts
FROM n GROUP BY uid, number // 5 HAVING count(*) = 5""", ["reward_ts"])

STREAM_ORDER_DETAIL_WINDOW_JOIN_SQL = """
SELECT order_id, status, category_id, price, quantity, epoch_ms(epoch_ms(e.arrival_ts) // 10000 * 10000) AS window_start
FROM order_events e JOIN order_lines l USING (order_id)
WHERE epoch_ms(e.arrival_ts) // 10000 = epoch_ms(l.arrival_ts) // 10000"""

STREAM_CATEGORY_NET_REVENUE_SQL = _EVENTS + """
, s AS (SELECT order_id, state FROM e WHERE status IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ms DESC, arrival_ts DESC, state DESC) = 1)
, l AS (SELECT DISTINCT * FROM order_lines WHERE quantity IS NOT NULL AND isfinite(price))
SELECT category_id, count(DISTINCT order_id) AS orders, sum(CAST(round(price * 100) AS BIGINT) * quantity) AS revenue_cents
FROM l JOIN s USING (order_id) WHERE state IN ('paid', 'shipped') GROUP BY category_id"""
