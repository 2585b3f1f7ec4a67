"""What live activities lead to: sales credited to them, their largest audience, and related ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.text import cents, normalize_label
from brook.operators.joins import as_of_join
from brook.operators.pairs import pair_weights
from brook.operators.scan import Agg, running
from brook.plans.activity import activity, label_sql
from brook.session import prepare
from brook.sources.tables import read_table

DAY_MS, PRESENT_MS = 86_400_000, 1_800_000


def activity_sales_attribution(spark: SparkSession, data_dir: str, within_ms: int = DAY_MS) -> DataFrame:
    """Paid orders and their money, credited to the activity the buyer last took part in before paying.

    Returns (activity_id, orders, total_cents); orders of buyers without activity in the
    ``within_ms`` before have a null activity. An order is paid once, at its first
    payment. Payments and activity are merged in one ordered scan per buyer, which
    splits buyers with very many rows over several tasks.
    """
    paid = read_table(prepare(spark), data_dir, "order_events").where(normalize_label("status") == "paid")
    first = F.min(F.struct("event_ms", F.col("uid").isNull(), "uid", F.col("total").isNull(), "total"))
    payments = paid.groupBy("order_id").agg(first.alias("first")).select("first.event_ms", "first.uid", cents("first.total").alias("cents"))
    seen = read_table(spark, data_dir, "activity_logs").where("uid is not null and activity_id is not null")
    seen = seen.groupBy("uid", "event_ms").agg(F.min("activity_id").alias("activity_id")).select(
        "uid", "event_ms", F.concat_ws(":", "event_ms", "activity_id").alias("visit"))
    credited = as_of_join(payments, seen, "uid", "event_ms", "event_ms", "visit", "visit")
    visit_ms = F.substring_index("visit", ":", 1).cast("bigint")
    recent = F.when(F.col("event_ms") - visit_ms <= within_ms, F.regexp_replace("visit", "^[^:]*:", ""))
    return credited.groupBy(recent.alias("activity_id")).agg(
        F.count("*").alias("orders"), F.sum(F.coalesce("cents", F.lit(0))).alias("total_cents"))


def activity_peak_audience(spark: SparkSession, data_dir: str, present_ms: int = PRESENT_MS) -> DataFrame:
    """The largest number of users present at one time in each live activity, and when that first was.

    Returns (activity_id, peak_users, peak_ms). A row makes its user present until their
    next one there, for ``present_ms`` at most; an exit makes them absent. The running
    total takes the goings of a millisecond before its comings, so it never exceeds the
    number present at its end; it splits busy activities.
    """
    rows = activity(spark, data_dir, F.col("uid").isNotNull() & F.col("activity_id").isNotNull())
    moments = rows.select("activity_id", "uid", "event_ms", F.coalesce(F.col("etype") == "exit", F.lit(False)).alias("left"))
    # An exit comes last in its millisecond: stays that begin there too have no length.
    following = F.lead("event_ms").over(Window.partitionBy("activity_id", "uid").orderBy("event_ms", "left"))
    stays = moments.withColumn("end_ms", F.least(following, F.col("event_ms") + present_ms)).where("not left and end_ms > event_ms")
    change = lambda at, by: F.struct(F.col(at).alias("ms"), F.lit(by).cast("bigint").alias("change"))
    changes = stays.select("activity_id", F.inline(F.array(change("event_ms", 1), change("end_ms", -1))))
    present = running(changes, ["activity_id"], ["ms", "change"], [Agg("sum", "change", "users")])
    first = present.groupBy("activity_id", "users").agg(F.min("ms").alias("ms"))
    peak = first.groupBy("activity_id").agg(F.max(F.struct("users", (-F.col("ms")).alias("ms"))).alias("peak"))
    return peak.select("activity_id", F.col("peak.users").alias("peak_users"), (-F.col("peak.ms")).alias("peak_ms"))


def related_activities(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """For each activity the ``most`` others whose users overlap most with its own.

    Returns (activity_id, rank, related_id, shared_users, likeness): shared users over
    users of either. Users who took part in the same activities are counted together
    before pairs of activities are formed, so pairs grow with the different choices of
    activities, not with the users.
    """
    log = read_table(prepare(spark), data_dir, "activity_logs").where("uid is not null and activity_id is not null")
    users = log.groupBy("uid").agg(F.sort_array(F.collect_set("activity_id")).alias("chosen"))
    choices = users.groupBy("chosen").agg(F.count("*").alias("users"))
    sizes = choices.select(F.explode("chosen").alias("id"), "users").groupBy("id").agg(F.sum("users").alias("size"))
    # Each pair is formed once, then mirrored.
    once = pair_weights(choices, "chosen", "users").toDF("activity_id", "related_id", "shared_users")
    shared = once.unionByName(once.select(F.col("related_id").alias("activity_id"), F.col("activity_id").alias("related_id"), "shared_users"))
    both = shared.join(sizes.withColumnsRenamed({"id": "activity_id", "size": "own"}), "activity_id").join(
        sizes.withColumnsRenamed({"id": "related_id", "size": "other"}), "related_id")
    liked = both.withColumn("likeness", F.col("shared_users") / (F.col("own") + F.col("other") - F.col("shared_users")))
    rank = F.row_number().over(Window.partitionBy("activity_id").orderBy(F.desc("likeness"), "related_id"))
    return liked.withColumn("rank", rank).where(F.col("rank") <= most).select("activity_id", "rank", "related_id", "shared_users", "likeness")


# Reference SQL (DuckDB dialect), used by the tests to check the jobs above.
ACTIVITY_SALES_ATTRIBUTION_SQL = f"""
WITH p AS (SELECT * FROM order_events WHERE {label_sql('status')} = 'paid'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ms, uid NULLS LAST, total NULLS LAST) = 1)
, c AS (SELECT p.order_id, any_value(p.total) AS total, arg_max(a.activity_id, (a.event_ms, -a.place)) AS activity_id
        FROM p LEFT JOIN (SELECT *, dense_rank() OVER (ORDER BY activity_id) AS place FROM activity_logs WHERE activity_id IS NOT NULL) a
          ON a.uid = p.uid AND a.event_ms BETWEEN p.event_ms - 86400000 AND p.event_ms GROUP BY p.order_id)
SELECT activity_id, count(*) AS orders,
  sum(CASE WHEN isfinite(total) THEN CAST(round(total * 100) AS BIGINT) ELSE 0 END) AS total_cents
FROM c GROUP BY activity_id"""

ACTIVITY_PEAK_AUDIENCE_SQL = f"""
WITH m AS (SELECT activity_id, uid, event_ms AS t, coalesce(bool_or({label_sql('event_type')} = 'exit'), false) AS gone
           FROM activity_logs WHERE uid IS NOT NULL AND activity_id IS NOT NULL GROUP BY ALL)
, s AS (SELECT *, least(t + 1800000, lead(t) OVER (PARTITION BY activity_id, uid ORDER BY t)) AS stop FROM m)
, c AS (SELECT activity_id, t, sum(d) AS d FROM (SELECT activity_id, t, 1 AS d FROM s WHERE NOT gone
          UNION ALL SELECT activity_id, stop, -1 FROM s WHERE NOT gone) GROUP BY ALL)
, r AS (SELECT activity_id, t, sum(d) OVER (PARTITION BY activity_id ORDER BY t) AS users FROM c)
SELECT activity_id, users AS peak_users, t AS peak_ms FROM r
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY users DESC, t) = 1"""

RELATED_ACTIVITIES_SQL = """
WITH u AS (SELECT DISTINCT uid, activity_id FROM activity_logs WHERE uid IS NOT NULL AND activity_id IS NOT NULL)
, n AS (SELECT activity_id, count(*) AS n FROM u GROUP BY ALL)
, s AS (SELECT a.activity_id, b.activity_id AS related_id, count(*) AS shared_users FROM u a JOIN u b USING (uid)
        WHERE a.activity_id <> b.activity_id GROUP BY ALL)
, l AS (SELECT s.*, shared_users / (x.n + y.n - shared_users) AS likeness
        FROM s JOIN n x ON x.activity_id = s.activity_id JOIN n y ON y.activity_id = related_id)
SELECT activity_id, row_number() OVER (PARTITION BY activity_id ORDER BY likeness DESC, related_id) AS rank,
  related_id, shared_users, likeness FROM l QUALIFY rank <= 5"""
