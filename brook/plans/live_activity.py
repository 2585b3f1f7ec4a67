"""Windows, sessions and leading payments over the activity log while it is read as a stream.

A window or session is emitted once, when no row that is still on time can change
it. A row's lateness follows from the rows that arrived before it alone, so it does
not depend on how the stream is cut into micro-batches or where a job was stopped.

Each job takes ``(spark, data_dir)`` and optionally ``source`` (a folder of Parquet
files to stream in place of the table), ``work`` (the folder with the job's state and
output; pass it again to resume) and ``end``: whether the input is complete, so that
what is still open counts as closed. Late rows are in ``late`` under ``work``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.functions.text import cents, normalize_label
from brook.functions.time import floor_to
from brook.operators.fold import Fold, fold
from brook.operators.windows import sessions_ms, sliding_ms
from brook.plans.activity import _ORDER, _PAID, ACTIVITY_COLUMNS, arrival_order
from brook.session import new_work_dir, prepare
from brook.streaming.runner import source_stream
from brook.streaming.tables import CLOCK_TABLES, BatchTables, Before, Save, advance_clock

LATE_SCHEMA = (
    "uid string, activity_id string, event_type string, event_ms bigint, arrival_ts timestamp, "
    "province string, city string, amount double"
)


def _missed(end: Column, delay_ms: int, clock: Column | str = "before_ms") -> Column:
    """Whether a window with this end had closed before the row arrived."""
    return F.coalesce(end <= F.try_subtract(clock, F.lit(delay_ms)), F.lit(False))


def _closed(end: Column, clock_ms: int | None, delay_ms: int) -> Column:
    """Whether a window with this end is closed for all rows to come."""
    return F.lit(False) if clock_ms is None else end <= F.lit(clock_ms - delay_ms)


def _busiest(windows: DataFrame, most: int) -> DataFrame:
    ranked = windows.selectExpr(
        "window_start_ms", "row_number() over (partition by window_start_ms order by events desc, activity_id) as rank",
        "activity_id", "events",
    )
    return ranked.where(F.col("rank") <= most)


def stream_trending_activities(
    spark: SparkSession, data_dir: str, source: str | None = None, work: str | None = None, end: bool = True,
    size_ms: int = 600_000, slide_ms: int = 300_000, delay_ms: int = 7_200_000, most: int = 3,
) -> DataFrame:
    """The ``most`` busiest activities of every sliding event-time window of the live log.

    Returns (window_start_ms, rank, activity_id, events), ties going to the lower id.
    Rows may be ``delay_ms`` out of order; those that miss all their windows are late.
    Only counts by window and activity are kept between micro-batches.
    """
    tables = BatchTables(spark, work or new_work_dir(prepare(spark), "trending-activities"), {
        **CLOCK_TABLES, "late": LATE_SCHEMA,
        "windows": "window_start_ms bigint, activity_id string, events bigint, closed boolean",
        "busiest": "window_start_ms bigint, rank int, activity_id string, events bigint",
    }, state=(*CLOCK_TABLES, "windows"))

    def step(batch: DataFrame, before: Before, save: Save) -> None:
        ends = [F.col("last_end") - shift for shift in range(0, size_ms, slide_ms)]
        rows, clock_ms = advance_clock(
            batch.withColumn("last_end", floor_to("event_ms", slide_ms) + size_ms), before, save,
            lambda clock: F.array(*[_missed(end, delay_ms, clock) for end in ends]))
        save("late", rows.where(_missed(F.col("last_end"), delay_ms)).select(*ACTIVITY_COLUMNS))
        placed = sliding_ms(rows.where("activity_id is not null"), "event_ms", size_ms, slide_ms)
        fresh = placed.where(~_missed(F.col("window_end_ms"), delay_ms)).select(
            "window_start_ms", "activity_id", F.lit(1).cast("bigint").alias("events"))
        counts = before("windows").where("not closed").drop("closed").unionByName(fresh)
        counts = counts.groupBy("window_start_ms", "activity_id").agg(F.sum("events").alias("events"))
        windows = save("windows", counts.withColumn("closed", _closed(F.col("window_start_ms") + size_ms, clock_ms, delay_ms)))
        save("busiest", _busiest(windows.where("closed"), most))

    tables.run(source_stream(spark, data_dir, "activity_logs", source), step)
    done = tables.every("busiest")
    return done.unionByName(_busiest(tables.latest("windows").where("not closed"), most)) if end else done


def stream_user_sessions(
    spark: SparkSession, data_dir: str, source: str | None = None, work: str | None = None, end: bool = True,
    gap_ms: int = 1_800_000, delay_ms: int = 7_200_000,
) -> DataFrame:
    """Each user's sessions on the live log, ended by more than ``gap_ms`` without activity.

    Returns (uid, session_start_ms, session_end_ms, events); a session ends ``gap_ms``
    after its last row. Rows may be ``delay_ms`` out of order. Between micro-batches a
    session is one row, however many it has taken in.
    """
    schema = "uid string, session_start_ms bigint, session_end_ms bigint, events bigint"
    tables = BatchTables(spark, work or new_work_dir(prepare(spark), "user-sessions"), {
        **CLOCK_TABLES, "late": LATE_SCHEMA, "sessions": f"{schema}, closed boolean",
    }, state=tuple(CLOCK_TABLES))

    def step(batch: DataFrame, before: Before, save: Save) -> None:
        end = F.col("event_ms") + gap_ms
        rows, clock_ms = advance_clock(batch, before, save, lambda clock: _missed(end, delay_ms, clock))
        late = _missed(end, delay_ms)
        save("late", rows.where(late).select(*ACTIVITY_COLUMNS))
        fresh = rows.where(~late & F.col("uid").isNotNull()).select("uid", "event_ms", F.lit(1).cast("bigint").alias("events"))
        # An open session comes back as moments at most one gap apart, the first with all its events.
        last = F.col("session_end_ms") - gap_ms
        moments = F.array_union(F.sequence("session_start_ms", last, F.lit(gap_ms).cast("bigint")), F.array(last))
        held = before("sessions").where("not closed").withColumn("event_ms", F.explode(moments)).select(
            "uid", "event_ms", F.when(F.col("event_ms") == F.col("session_start_ms"), F.col("events")).otherwise(0).alias("events"))
        sessions = sessions_ms(held.unionByName(fresh), ["uid"], "event_ms", gap_ms, [F.sum("events").alias("events")])
        # A row on time may lie up to a gap before the clock's limit, and still join.
        save("sessions", sessions.select(
            "uid", "session_start_ms", "session_end_ms", "events",
            _closed(F.col("session_end_ms") + gap_ms, clock_ms, delay_ms).alias("closed")))

    tables.run(source_stream(spark, data_dir, "activity_logs", source), step)
    done = tables.closed_or_latest("sessions") if end else tables.every("sessions").where("closed")
    return done.drop("closed")


def _largest(most: int) -> Fold:
    """The ``most`` largest payments so far, equal ones in their order, and the number of all."""
    keep = lambda payments: sorted(payments, key=lambda payment: -payment["cents"])[:most]
    return Fold(
        "number bigint, best array<struct<cents: bigint, city: string>>", ("cents", "city"),
        start=lambda cents, city: (1, [{"cents": cents, "city": city}]),
        step=lambda state, cents, city: (state[0] + 1, keep([*state[1], {"cents": cents, "city": city}])),
        merge=lambda before, state: (before[0] + state[0], keep([*before[1], *state[1]])),
    )


def stream_province_top_payments(
    spark: SparkSession, data_dir: str, source: str | None = None, work: str | None = None, most: int = 3,
) -> DataFrame:
    """After each payment on the live log, the ``most`` largest of its province so far, with their cities.

    Returns (province, top_cents, top_cities), a row a payment; of equal amounts the
    earlier comes first. A province's leaders and number of payments are all that is
    kept between micro-batches. Payments without a province or a finite amount are left out.
    """
    leaders = "array<struct<cents: bigint, city: string>>"
    tables = BatchTables(spark, work or new_work_dir(prepare(spark), "top-payments"), {
        "payments": f"province string, number bigint, best {leaders}", "leaders": f"province string, best {leaders}",
    }, state=("leaders",))

    def step(batch: DataFrame, before: Before, save: Save) -> None:
        finite = F.col("province").isNotNull() & (F.abs("amount") < F.lit(float("inf")))
        paid = batch.where(finite).where(normalize_label("event_type") == "pay").select(*ACTIVITY_COLUMNS)
        # Larger amounts than 64 bits of cents can hold count as the largest that they can.
        exact = F.coalesce(cents("amount"), F.when(F.col("amount") > 0, (1 << 63) - 1).otherwise(-(1 << 63)))
        ranked = fold(paid.withColumn("cents", exact), ["province"], arrival_order(), _largest(most))
        # The leaders so far came first, so they stand before equal amounts of this batch.
        both = F.transform(F.concat(F.coalesce("held", F.array()), "best"), lambda p, i: F.struct(p["cents"].alias("cents"), -i, p["city"].alias("city")))
        best = F.transform(F.slice(F.sort_array(both, asc=False), 1, most), lambda p: F.struct(p["cents"], p["city"]))
        held = before("leaders").withColumnRenamed("best", "held")
        done = save("payments", ranked.join(held, "province", "left").select("province", "number", best.alias("best")))
        fresh = done.groupBy("province").agg(F.max_by("best", "number").alias("best"))
        save("leaders", before("leaders").join(fresh, "province", "left_anti").unionByName(fresh))

    tables.run(source_stream(spark, data_dir, "activity_logs", source), step)
    return tables.every("payments").select("province", F.col("best.cents").alias("top_cents"), F.col("best.city").alias("top_cities"))


# Reference SQL (DuckDB dialect), used by the tests to check the jobs above.
_LOG = """
WITH t AS (SELECT arrival_ts, max(m) OVER (ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
           FROM (SELECT arrival_ts, max(event_ms) AS m FROM activity_logs GROUP BY arrival_ts)),
  a AS (SELECT l.*, coalesce(before - 7200000, -9000000000000000000) AS passed FROM activity_logs l JOIN t USING (arrival_ts))
"""

STREAM_TRENDING_ACTIVITIES_SQL = _LOG + """
, w AS (SELECT (event_ms // 300000 - k) * 300000 AS window_start_ms, activity_id, passed
        FROM a, (VALUES (0), (1)) AS o(k) WHERE activity_id IS NOT NULL)
, c AS (SELECT window_start_ms, activity_id, count(*) AS events FROM w WHERE window_start_ms + 600000 > passed GROUP BY ALL)
SELECT window_start_ms, row_number() OVER (PARTITION BY window_start_ms ORDER BY events DESC, activity_id) AS rank,
  activity_id, events
FROM c QUALIFY rank <= 3"""

STREAM_USER_SESSIONS_SQL = _LOG + """
, s AS (SELECT uid, event_ms, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY uid ORDER BY event_ms) <= 1800000
                                   THEN 0 ELSE 1 END AS first
        FROM a WHERE uid IS NOT NULL AND event_ms + 1800000 > passed)
, n AS (SELECT *, sum(first) OVER (PARTITION BY uid ORDER BY event_ms, first DESC ROWS UNBOUNDED PRECEDING) AS number FROM s)
SELECT uid, min(event_ms) AS session_start_ms, max(event_ms) + 1800000 AS session_end_ms, count(*) AS events
FROM n GROUP BY uid, number"""

STREAM_PROVINCE_TOP_PAYMENTS_SQL = _PAID + f"""
, r AS (SELECT province, city, CAST(round(amount * 100) AS BIGINT) AS cents,
          row_number() OVER (PARTITION BY province {_ORDER}) AS number FROM p WHERE isfinite(amount))
, b AS (SELECT province, max({{'cents': cents, 'turn': -number, 'city': city}}, 3)
          OVER (PARTITION BY province ORDER BY number ROWS UNBOUNDED PRECEDING) AS best FROM r)
SELECT province, list_transform(best, lambda x: x.cents) AS top_cents, list_transform(best, lambda x: x.city) AS top_cities
FROM b"""
