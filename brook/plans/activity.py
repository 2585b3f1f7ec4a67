"""Jobs over the activity log: running counts and maxima, windows, sessions,
late rows, distinct users and profile lookups.

The event type is compared in canonical form: NFKC, trimmed, lower-cased
(``' VIEW'``, ``'view\\t'`` and full-width ``'ｖｉｅｗ'`` are all ``'view'``).
Arrival order is arrival_ts, then every other column, nulls first; rows
that tie on all of them are identical and interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.text import cents, normalize_label
from brook.functions.time import floor_to, ms_to_ts, ts_to_ms
from brook.operators import layout
from brook.operators.fold import Fold, fold
from brook.operators.joins import latest_per_key
from brook.operators.lateness import mark_late
from brook.operators.scan import Agg, running
from brook.operators.windows import session_ts, sessions_ms, sliding_ts, tumbling_ts
from brook.plans.feeds import write_side_output
from brook.session import prepare
from brook.sources.tables import read_table
from brook.plans.sql import utc_naive

ACTIVITY_COLUMNS = ["uid", "activity_id", "event_type", "event_ms", "arrival_ts",
                    "province", "city", "amount"]
HOUR_MS = 3_600_000


def arrival_order() -> list[Column]:
    cols = ["arrival_ts", "event_ms", "uid", "activity_id", "event_type", "province", "city", "amount"]
    return [F.col(c).asc_nulls_first() for c in cols]


def activity(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """The activity log with ``etype``, the canonical event type.

    ``where`` filters raw columns before the event type is computed: the
    normalizer is a reflective call, which Spark does not push filters
    through, so filters given here reach the Parquet scan.
    """
    prepare(spark)
    rows = read_table(spark, data_dir, "activity_logs")
    if where is not None:
        rows = rows.where(where)
    return rows.withColumn("etype", normalize_label("event_type"))


def _paid(spark: SparkSession, data_dir: str, *required: str) -> DataFrame:
    present = F.col("province").isNotNull() & F.col("amount").isNotNull()
    for c in required:
        present = present & F.col(c).isNotNull()
    return activity(spark, data_dir, present).where(F.col("etype") == "pay")


def activity_user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each row, distinct users and events so far for its activity and event type.

    A user counts from its first row in the group: a running count per
    (activity, type, user) marks first rows, and a running sum of those
    marks per (activity, type) gives the distinct users. Both scans are
    range-partitioned, so a hot activity or heavy user is split across tasks.
    """
    rows = activity(spark, data_dir, F.col("activity_id").isNotNull()).where(F.col("etype").isNotNull())
    order = arrival_order()
    firsts = running(rows, ["activity_id", "etype", "uid"], order, [Agg("count", None, "_seen")])
    marked = firsts.withColumn(
        "_new_user", (F.col("uid").isNotNull() & (F.col("_seen") == 1)).cast("int")
    )
    # Equal rows must keep the order in which the first scan counted them.
    counted = running(
        marked, ["activity_id", "etype"], [*order, F.col("_seen")],
        [Agg("sum", "_new_user", "users"), Agg("count", None, "events")],
    )
    return counted.select("activity_id", F.col("etype").alias("event_type"), "users", "events")


def province_city_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each paid row, the running total of paid amount of its province and city."""
    rows = _paid(spark, data_dir, "city")
    totals = running(rows, ["province", "city"], arrival_order(), [Agg("sum", "amount", "city_total")])
    return totals.select("province", "city", "city_total")


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum paid amount per province; city kept from the province's first row."""
    rows = _paid(spark, data_dir)
    out = running(
        rows, ["province"], arrival_order(),
        [Agg("max", "amount", "amount_max"), Agg("first", "city", "first_city")],
    )
    return out.select("province", F.col("first_city").alias("city"), "amount_max")


def _running_max_by(spark: SparkSession, data_dir: str, ties_to_latest: bool) -> DataFrame:
    """The whole row holding each province's largest amount so far.

    A row takes over when its amount beats the best so far (or equals it,
    when ties go to the latest). The holder's city is carried forward as the
    last value among rows that took over; it is wrapped so a null city is
    still a value.
    """
    rows = _paid(spark, data_dir)
    order = arrival_order()
    first = running(
        rows, ["province"], order,
        [Agg("max_before", "amount", "_best_before"), Agg("max", "amount", "_best")],
    )
    beats = (F.col("amount") >= F.col("_best_before")) if ties_to_latest else (
        F.col("amount") > F.col("_best_before")
    )
    takes_over = F.col("_best_before").isNull() | beats
    wrapped = F.when(takes_over, F.when(F.col("city").isNull(), F.lit("~")).otherwise(
        F.concat(F.lit("="), F.col("city"))))
    # Equal rows must keep the order in which the first scan compared them.
    second = running(first.withColumn("_holder", wrapped), ["province"], [*order, F.col("_best_before")],
                     [Agg("last", "_holder", "_holder_city")])
    city = F.when(F.col("_holder_city").startswith("="), F.expr("substring(_holder_city, 2)"))
    return second.select("province", city.alias("city"), F.col("_best").alias("amount"))


def running_max_by_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each paid row, the row with its province's largest amount so far; ties to the earliest."""
    return _running_max_by(spark, data_dir, ties_to_latest=False)


def running_max_by_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each paid row, the row with its province's largest amount so far; ties to the latest."""
    return _running_max_by(spark, data_dir, ties_to_latest=True)


def smoothing(weight: float) -> Fold:
    """Exponential smoothing of amounts, a new one counting ``weight``.

    Beside the value, the state holds what makes it mergeable: the stretch's first amount,
    and how much of a value before the stretch is left at its end.
    """
    stays = 1 - weight
    return Fold(
        "smoothed double, first double, rest double", ("amount",),
        start=lambda amount: (amount, amount, stays),
        step=lambda state, amount: (stays * state[0] + weight * amount, state[1], stays * state[2]),
        merge=lambda before, state: (state[0] + state[2] * (before[0] - state[1]), before[1], before[2] * state[2]),
    )


def province_smoothed_payments(spark: SparkSession, data_dir: str, how: Fold = smoothing(0.1)) -> DataFrame:
    """After each payment, the smoothed size of its province's payments so far.

    ``how`` is the function that folds them: any fold over the activity log's columns
    with a state column ``smoothed``. Payments of no finite amount are left out.
    """
    finite = F.abs("amount") < F.lit(float("inf"))
    rows = _paid(spark, data_dir).where(finite).select(*ACTIVITY_COLUMNS)
    return fold(rows, ["province"], arrival_order(), how).select("province", "arrival_ts", "amount", "smoothed")


def hourly_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type and UTC hour of event time: events, distinct users and paid cents."""
    rows = activity(spark, data_dir).withColumn("hour_start", ms_to_ts(floor_to("event_ms", HOUR_MS)))
    return rows.groupBy(F.col("etype").alias("event_type"), "hour_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("uid").alias("users"),
        F.coalesce(F.sum(cents("amount")), F.lit(0)).cast("bigint").alias("amount_cents"),
    )


def activity_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type and hourly event-time window, rows on time and rows that
    arrive after a 2 hour allowance; late rows are also written to a late table."""
    rows = activity(spark, data_dir).withColumn("_ws", floor_to("event_ms", HOUR_MS))
    marked = mark_late(rows, "event_ms", arrival_order(), F.col("_ws") + HOUR_MS, 2 * HOUR_MS)
    write_side_output(marked.where(F.col("late")).select(*ACTIVITY_COLUMNS), "activity-late")
    return marked.groupBy(F.col("etype").alias("event_type"), ms_to_ts("_ws").alias("window_start")).agg(
        F.count(F.when(~F.col("late"), 1)).alias("on_time"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )


def processing_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount per activity in 10 s processing-time (arrival) windows."""
    rows = tumbling_ts(
        activity(spark, data_dir, F.col("activity_id").isNotNull()), "arrival_ts", "10 seconds"
    )
    return rows.groupBy("activity_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount")
    )


def processing_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per event type in 10 s arrival windows sliding every 5 s."""
    rows = sliding_ts(activity(spark, data_dir), "arrival_ts", "10 seconds", "5 seconds")
    return rows.groupBy(F.col("etype").alias("event_type"), "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("uid").alias("users")
    )


def processing_session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, arrival-time sessions closed by more than 10 s of silence."""
    rows = activity(spark, data_dir, F.col("uid").isNotNull()).select("uid", "arrival_ts")
    return session_ts(rows, ["uid"], "arrival_ts", 10_000, [F.count(F.lit(1)).alias("events")]) \
        .select("uid", "session_start", "session_end", "events")


def user_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, event-time sessions closed by more than 30 minutes of inactivity:
    events, distinct activities and paid cents of each."""
    rows = activity(spark, data_dir, F.col("uid").isNotNull())
    pay = F.when((F.col("etype") == "pay") & F.col("amount").isNotNull(), cents("amount"))
    sessions = sessions_ms(
        rows.select("uid", "event_ms", "activity_id", pay.alias("pay")), ["uid"], "event_ms", 1_800_000,
        [
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("activity_id").alias("activities"),
            F.coalesce(F.sum("pay"), F.lit(0)).cast("bigint").alias("pay_cents"),
        ],
    )
    return sessions.select("uid", "session_start_ms", "session_end_ms", "events", "activities", "pay_cents")


def activity_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users (as a double) and events per activity and event type.

    Sketches such as HyperLogLog give estimates that change with the order of
    rows or are off by one in small groups. So each group's users are told
    apart by a hash aggregation on (activity, type, user) that is spread over
    all tasks and spills: no group is held in memory, and the count is exact.
    """
    rows = activity(spark, data_dir, F.col("activity_id").isNotNull()).where(F.col("etype").isNotNull())
    users = rows.groupBy("activity_id", "etype", "uid").agg(F.count(F.lit(1)).alias("events"))
    return users.groupBy("activity_id", F.col("etype").alias("event_type")).agg(
        F.count("uid").cast("double").alias("users"), F.sum("events").alias("events")
    )


def activity_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each activity, the users who viewed it, those who then joined, and those who then paid.

    A step counts at or after the earliest time of the step before it. The log is read
    once, and each user's steps in an activity are followed in order of time.
    """
    rows = activity(spark, data_dir, F.col("activity_id").isNotNull() & F.col("uid").isNotNull())
    user = ["activity_id", "uid"]
    place = F.when(F.col("etype") == "view", 1).when(F.col("etype") == "join", 2).when(F.col("etype") == "pay", 3)
    steps = rows.select(*user, "event_ms", place.alias("step")).where("step is not null")
    so_far = Window.partitionBy(*user).orderBy("event_ms", "step")
    viewed = steps.withColumn("viewed", F.max(F.col("step") == 1).over(so_far))
    joined = viewed.withColumn("joined", F.max((F.col("step") == 2) & F.col("viewed")).over(so_far))
    paid = joined.withColumn("paid", (F.col("step") == 3) & F.col("joined"))
    users = paid.where("viewed").groupBy(*user).agg(F.max("joined").alias("joined"), F.max("paid").alias("paid"))
    return users.groupBy("activity_id").agg(
        F.count("*").alias("viewers"), F.count_if("joined").alias("joiners"), F.count_if("paid").alias("payers")
    )


def partition_by_key(spark: SparkSession, data_dir: str, partitions: int = 200) -> DataFrame:
    """Every row, placed by hash of activity_id into one of ``partitions`` partitions.

    Rows with the same activity (nulls together) share a partition; ``part``
    is the partition each row landed in.
    """
    prepare(spark)
    rows = read_table(spark, data_dir, "activity_logs")
    return layout.partition_by_key(rows, partitions, "activity_id").select(*ACTIVITY_COLUMNS, "part")


def id_info_db_lookup(spark: SparkSession, data_dir: str, profiles: DataFrame | None = None) -> DataFrame:
    """Each activity row's user id with the info of its latest profile row,
    in input (arrival) order.

    ``profiles`` is the profile table (``id``, ``info``, ``updated_ms``), for
    example read with ``brook.sources.jdbc.read_table_jdbc``; by default the
    ``user_info`` table. The latest row per id is chosen by a partial
    aggregate, then left-joined; AQE splits heavy users' join partitions.
    """
    rows = activity(spark, data_dir, F.col("uid").isNotNull())
    table = profiles if profiles is not None else read_table(spark, data_dir, "user_info")
    latest = latest_per_key(table.where(F.col("id").isNotNull()).dropDuplicates(), "id", "updated_ms", ["info"])
    joined = rows.join(latest, rows["uid"] == latest["id"], "left")
    return joined.orderBy(*arrival_order()).select(F.col("uid").alias("id"), "info", "arrival_ts")


# Reference SQL (DuckDB dialect), used by the tests to check the jobs above.
# DuckDB lacks NFKC; on these tables the full-width forms and the ideographic
# space are the only compatibility characters, so a translation covers it.
_FULLWIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_ASCII = "".join(chr(c) for c in range(0x21, 0x7F)) + " "


def label_sql(column: str) -> str:
    quoted = [text.replace("'", "''") for text in (_FULLWIDTH, _ASCII)]
    return f"lower(regexp_replace(translate({column}, '{quoted[0]}', '{quoted[1]}'), '^\\s+|\\s+$', '', 'g'))"


ETYPE_SQL = label_sql("event_type")
# Identical rows are interchangeable, but every window must break their tie
# the same way, hence one row id fixed up front.
_A = f"WITH a AS (SELECT *, {ETYPE_SQL} AS etype, row_number() OVER () AS rid FROM activity_logs) "
_ORDER = "ORDER BY arrival_ts, event_ms NULLS FIRST, uid NULLS FIRST, activity_id NULLS FIRST, " \
         "event_type NULLS FIRST, province NULLS FIRST, city NULLS FIRST, amount NULLS FIRST, rid"
_PAID = _A + ", p AS (SELECT * FROM a WHERE etype = 'pay' AND province IS NOT NULL AND amount IS NOT NULL) "

ACTIVITY_USER_EVENT_COUNTS_SQL = _A + f"""
SELECT activity_id, etype AS event_type,
  sum(CASE WHEN uid IS NOT NULL AND seen = 1 THEN 1 ELSE 0 END)
    OVER (PARTITION BY activity_id, etype {_ORDER} ROWS UNBOUNDED PRECEDING) AS users,
  count(*) OVER (PARTITION BY activity_id, etype {_ORDER} ROWS UNBOUNDED PRECEDING) AS events
FROM (SELECT *, row_number() OVER (PARTITION BY activity_id, etype, uid {_ORDER}) AS seen
      FROM a WHERE activity_id IS NOT NULL AND etype IS NOT NULL)"""

PROVINCE_CITY_RUNNING_TOTALS_SQL = _PAID + f"""
SELECT province, city, sum(amount) OVER (PARTITION BY province, city {_ORDER} ROWS UNBOUNDED PRECEDING) AS city_total
FROM p WHERE city IS NOT NULL"""

RUNNING_MAX_SQL = _PAID + f"""
SELECT province, first_value(city) OVER (PARTITION BY province {_ORDER} ROWS UNBOUNDED PRECEDING) AS city,
  max(amount) OVER (PARTITION BY province {_ORDER} ROWS UNBOUNDED PRECEDING) AS amount_max
FROM p"""

PROVINCE_SMOOTHED_PAYMENTS_SQL = _PAID + f"""
, l AS (SELECT *, list(amount) OVER (PARTITION BY province {_ORDER} ROWS UNBOUNDED PRECEDING) AS amounts FROM p WHERE isfinite(amount))
SELECT province, arrival_ts, amount, list_reduce(amounts, lambda v, a: 0.9 * v + 0.1 * a) AS smoothed FROM l"""


def _max_by_sql(tie_op: str) -> str:
    return _PAID + f"""
, seq AS (SELECT *, row_number() OVER (PARTITION BY province {_ORDER}) AS rn FROM p)
, b AS (SELECT *, max(amount) OVER (PARTITION BY province ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM seq)
, h AS (SELECT *, max(CASE WHEN before IS NULL OR amount {tie_op} before THEN rn END)
          OVER (PARTITION BY province ORDER BY rn ROWS UNBOUNDED PRECEDING) AS holder FROM b)
SELECT h.province, s.city, s.amount FROM h JOIN seq s ON s.province = h.province AND s.rn = h.holder"""


RUNNING_MAX_BY_EARLIEST_SQL = _max_by_sql(">")
RUNNING_MAX_BY_LATEST_SQL = _max_by_sql(">=")

HOURLY_ACTIVITY_COUNTS_SQL = _A + """
SELECT etype AS event_type, epoch_ms(CAST(floor(event_ms / 3600000.0) AS BIGINT) * 3600000) AS hour_start,
  count(*) AS events, count(DISTINCT uid) AS users, coalesce(sum(CAST(round(amount * 100) AS BIGINT)), 0) AS amount_cents
FROM a GROUP BY ALL"""

ACTIVITY_LATE_ROWS_SQL = _A + f"""
SELECT etype AS event_type, epoch_ms(ws) AS window_start,
  count(*) FILTER (WHERE NOT late) AS on_time, count(*) FILTER (WHERE late) AS late
FROM (SELECT *, CAST(floor(event_ms / 3600000.0) AS BIGINT) * 3600000 AS ws,
        coalesce(CAST(floor(event_ms / 3600000.0) AS BIGINT) * 3600000 + 3600000
          <= max(event_ms) OVER ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7200000, false) AS late
      FROM a)
GROUP BY ALL"""

PROCESSING_TUMBLING_WINDOW_SQL = """
SELECT activity_id, epoch_ms(w) AS window_start, epoch_ms(w + 10000) AS window_end,
  count(*) AS events, sum(amount) AS amount
FROM (SELECT *, CAST(floor(epoch_ms(arrival_ts) / 10000.0) AS BIGINT) * 10000 AS w FROM activity_logs
      WHERE activity_id IS NOT NULL)
GROUP BY ALL"""

PROCESSING_SLIDING_WINDOW_SQL = _A + """
SELECT etype AS event_type, epoch_ms(w) AS window_start, epoch_ms(w + 10000) AS window_end,
  count(*) AS events, count(DISTINCT uid) AS users
FROM (SELECT etype, uid, CAST(floor(epoch_ms(arrival_ts) / 5000.0) AS BIGINT) * 5000 AS w FROM a
      UNION ALL
      SELECT etype, uid, CAST(floor(epoch_ms(arrival_ts) / 5000.0) AS BIGINT) * 5000 - 5000 AS w FROM a)
GROUP BY ALL"""

PROCESSING_SESSION_WINDOW_SQL = """
SELECT uid, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 10 SECOND AS session_end,
  count(*) AS events
FROM (SELECT *, sum(new_s) OVER (PARTITION BY uid ORDER BY arrival_ts, rid ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, CASE WHEN arrival_ts - lag(arrival_ts) OVER (PARTITION BY uid ORDER BY arrival_ts, rid)
                               <= INTERVAL 10 SECOND THEN 0 ELSE 1 END AS new_s
            FROM (SELECT *, row_number() OVER () AS rid FROM activity_logs) WHERE uid IS NOT NULL))
GROUP BY uid, sid"""

USER_SESSION_STATS_SQL = _A + """
SELECT uid, min(event_ms) AS session_start_ms, max(event_ms) + 1800000 AS session_end_ms,
  count(*) AS events, count(DISTINCT activity_id) AS activities,
  coalesce(sum(CASE WHEN etype = 'pay' AND amount IS NOT NULL THEN CAST(round(amount * 100) AS BIGINT) END), 0)
    AS pay_cents
FROM (SELECT *, sum(new_s) OVER (PARTITION BY uid ORDER BY event_ms, rid ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY uid ORDER BY event_ms, rid) <= 1800000
                           THEN 0 ELSE 1 END AS new_s
            FROM a WHERE uid IS NOT NULL))
GROUP BY uid, sid"""

ID_INFO_DB_LOOKUP_SQL = """
SELECT l.uid AS id, u.info, l.arrival_ts FROM activity_logs l
LEFT JOIN (SELECT id, arg_max_null(info, updated_ms) AS info FROM (SELECT DISTINCT * FROM user_info) GROUP BY id) u
  ON l.uid = u.id
WHERE l.uid IS NOT NULL"""

ACTIVITY_DISTINCT_COUNTS_SQL = _A + """
SELECT activity_id, etype AS event_type, count(DISTINCT uid) AS users, count(*) AS events
FROM a WHERE activity_id IS NOT NULL AND etype IS NOT NULL GROUP BY ALL"""

ACTIVITY_CONVERSION_FUNNEL_SQL = _A + """
, u AS (SELECT * FROM a WHERE uid IS NOT NULL AND activity_id IS NOT NULL)
, v AS (SELECT activity_id, uid, min(event_ms) AS t FROM u WHERE etype = 'view' GROUP BY ALL)
, j AS (SELECT activity_id, uid, min(event_ms) AS t FROM u JOIN v USING (activity_id, uid)
        WHERE etype = 'join' AND event_ms >= t GROUP BY activity_id, uid)
, p AS (SELECT DISTINCT activity_id, uid FROM u JOIN j USING (activity_id, uid) WHERE etype = 'pay' AND event_ms >= t)
SELECT activity_id, count(*) AS viewers, count(j.uid) AS joiners, count(p.uid) AS payers
FROM v LEFT JOIN j USING (activity_id, uid) LEFT JOIN p USING (activity_id, uid) GROUP BY activity_id"""

PROCESSING_SESSION_WINDOW_SQL = utc_naive(PROCESSING_SESSION_WINDOW_SQL, ['session_start', 'session_end'])

ID_INFO_DB_LOOKUP_SQL = utc_naive(ID_INFO_DB_LOOKUP_SQL, ['arrival_ts'])
