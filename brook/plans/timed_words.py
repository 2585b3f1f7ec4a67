"""Jobs over the timed-word feed (``event_ms,word,n`` lines).

Every job takes ``(spark, data_dir)`` and returns its main output as a
lazy DataFrame. Jobs with side outputs (quarantined or late rows) write
them to a fresh folder under the checkpoint folder before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.functions.time import floor_to, ms_to_ts, next_boundary, ts_to_ms
from brook.operators import layout
from brook.operators.lateness import mark_late, with_max_before, with_watermark
from brook.operators.records import split_good_bad
from brook.operators.scan import Agg, running
from brook.operators.windows import count_windows, sessions_ms, sliding_ms, tumbling_ms
from brook.plans.feeds import (
    arrival_order,
    classify_timed_words,
    feed,
    timed_words,
    write_side_output,
    write_split,
)
from brook.plans.sql import utc_naive

SMALL_WINDOW_MS = 5_000
DISORDER_MS = 2_000


def parse_timed_word_lines(spark: SparkSession, data_dir: str,
                           on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Typed rows of the timed-word feed and its bad lines with a reason.

    ``on_error='fail'`` makes the job fail on the first bad line instead.
    """
    classified = classify_timed_words(feed(spark, data_dir, "timed_words"))
    return split_good_bad(
        classified,
        ["line_no", "event_ms", "word", "n"],
        ["line_no", "line", "reason"],
        on_error,
    )


def _quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid timed-word rows (with arrival_ts); in the same pass, bad lines go
    with their line_no and a reason to the quarantine (``_ok=false``)."""
    classified = classify_timed_words(feed(spark, data_dir, "timed_words")).drop("_parts")
    kept, _ = write_split(
        classified.select("line_no", "arrival_ts", "line", "event_ms", "word", "n", "reason", "_ok"),
        "_ok", "timed-words-by-validity",
    )
    return kept.drop("line", "reason")


def parse_delimited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid timed-word lines as (line_no, event_ms, word, n); bad lines are
    written, with their line_no and a reason, to a quarantine table."""
    return _quarantined(spark, data_dir).select("line_no", "event_ms", "word", "n")


def assign_event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's event time as a timestamp and the watermark after it
    (2 s of tolerated disorder), replayed in arrival order."""
    rows = timed_words(spark, data_dir).select("line_no", "arrival_ts", "event_ms")
    marked = with_watermark(rows, "event_ms", arrival_order(), DISORDER_MS)
    return marked.select("line_no", ms_to_ts("event_ms").alias("event_ts"), "watermark_ms")


def checkpointed_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of n per word after every row, in arrival order (batch form
    of the checkpointed streaming job in ``brook.streaming.word_sum``)."""
    rows = timed_words(spark, data_dir).select("line_no", "arrival_ts", "word", "n")
    summed = running(rows, ["word"], arrival_order(), [Agg("sum", "n", "total")])
    return summed.select("line_no", "word", "total")


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each word's rows in arrival order: keep the first row's event time, add n."""
    rows = timed_words(spark, data_dir).select("line_no", "arrival_ts", "event_ms", "word", "n")
    folded = running(
        rows, ["word"], arrival_order(),
        [Agg("first", "event_ms", "first_event_ms"), Agg("sum", "n", "total")],
    )
    return folded.select("line_no", "word", "first_event_ms", "total")


def word_running_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each row, the three largest n seen so far for its word, largest first."""
    rows = timed_words(spark, data_dir).select("line_no", "arrival_ts", "word", "n")
    topped = running(rows, ["word"], arrival_order(), [Agg("top", "n", "top", n=3)])
    return topped.select("line_no", "word", "top")


def count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of n over each complete run of five consecutive rows of a word."""
    rows = timed_words(spark, data_dir).select("line_no", "arrival_ts", "word", "n")
    return count_windows(
        rows, ["word"], arrival_order(), 5, [F.sum("n").cast("bigint").alias("total")]
    ).select("word", "window_index", "total")


def global_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of n over each complete run of five consecutive rows of the whole feed."""
    rows = timed_words(spark, data_dir).select("line_no", "arrival_ts", "n")
    return count_windows(
        rows, [], arrival_order(), 5, [F.sum("n").cast("bigint").alias("total")]
    ).select("window_index", "total")


def _window_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "window_start_ms", "window_end_ms").agg(
        F.sum("n").cast("bigint").alias("total"), F.count(F.lit(1)).alias("rows")
    )


def event_tumbling_window_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of n per word in 5 s tumbling event-time windows."""
    rows = tumbling_ms(timed_words(spark, data_dir), "event_ms", SMALL_WINDOW_MS)
    return _window_sums(rows, ["word"]).select(
        "word", "window_start_ms", "window_end_ms", "total", "rows"
    )


def event_tumbling_window_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of n over all words in 5 s tumbling event-time windows."""
    rows = tumbling_ms(timed_words(spark, data_dir), "event_ms", SMALL_WINDOW_MS)
    return _window_sums(rows, []).select("window_start_ms", "window_end_ms", "total", "rows")


def event_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of n per word in 10 s event-time windows starting every 5 s."""
    rows = sliding_ms(timed_words(spark, data_dir), "event_ms", 10_000, 5_000)
    return _window_sums(rows, ["word"]).select(
        "word", "window_start_ms", "window_end_ms", "total", "rows"
    )


def event_session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, event-time sessions closed by more than 5 s of silence."""
    sessions = sessions_ms(
        timed_words(spark, data_dir), ["word"], "event_ms", 5_000,
        [F.sum("n").cast("bigint").alias("total"), F.count(F.lit(1)).alias("rows")],
    )
    return sessions.select("word", "session_start_ms", "session_end_ms", "total", "rows")


def _first_in_arrival(col: str):
    return F.min_by(F.col(col), F.struct("arrival_ts", "line_no"))


def window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest n per word and 5 s window; event time taken from the window's first row."""
    rows = tumbling_ms(timed_words(spark, data_dir), "event_ms", SMALL_WINDOW_MS)
    return rows.groupBy("word", "window_start_ms").agg(
        _first_in_arrival("event_ms").alias("first_event_ms"),
        F.max("n").alias("n_max"),
    )


def window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold of each word's 5 s window: first row's event time and the sum of n."""
    rows = tumbling_ms(timed_words(spark, data_dir), "event_ms", SMALL_WINDOW_MS)
    return rows.groupBy("word", "window_start_ms").agg(
        _first_in_arrival("event_ms").alias("first_event_ms"),
        F.sum("n").cast("bigint").alias("total"),
    )


def window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """A function over all rows of each word's 5 s window: count, sum and the
    values of n in arrival order."""
    rows = tumbling_ms(timed_words(spark, data_dir), "event_ms", SMALL_WINDOW_MS)
    grouped = rows.groupBy("word", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("n").cast("bigint").alias("total"),
        F.sort_array(F.collect_list(F.struct("arrival_ts", "line_no", "n"))).alias("_ordered"),
    )
    return grouped.select(
        "word", "window_start_ms", "window_end_ms", "rows", "total",
        F.transform("_ordered", lambda r: r["n"]).alias("values"),
    )


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three words with the largest summed n in each hourly event-time window."""
    rows = tumbling_ms(timed_words(spark, data_dir), "event_ms", 3_600_000)
    totals = rows.groupBy("window_start_ms", "word").agg(F.sum("n").cast("bigint").alias("total"))
    rank = F.row_number().over(
        Window.partitionBy("window_start_ms").orderBy(F.col("total").desc(), F.col("word").asc())
    )
    return (
        totals.withColumn("rank", rank)
        .where(F.col("rank") <= 3)
        .select("window_start_ms", F.col("rank").cast("int").alias("rank"), "word", "total")
    )


def late_data_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row marked on time or late for 5 s windows with 2 s of disorder.

    Late rows are also written to their own table; the windowed sums of
    ``late_window_word_sum`` use only the on-time rows.
    """
    rows = tumbling_ms(timed_words(spark, data_dir), "event_ms", SMALL_WINDOW_MS)
    marked = mark_late(
        rows, "event_ms", arrival_order(), F.col("window_end_ms"), DISORDER_MS
    ).select("line_no", "word", "n", "window_start_ms", "late")
    write_side_output(marked.where(F.col("late")), "timed-words-late")
    return marked


def late_window_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of n per word in 5 s windows over on-time rows only.

    Lines that do not parse go to a quarantine table and late rows, with
    their line_no, to a late table.
    """
    rows = tumbling_ms(_quarantined(spark, data_dir), "event_ms", SMALL_WINDOW_MS)
    marked = mark_late(rows, "event_ms", arrival_order(), F.col("window_end_ms"), DISORDER_MS)
    write_side_output(
        marked.where(F.col("late")).select("line_no", "event_ms", "word", "n", "window_start_ms"),
        "timed-words-late",
    )
    on_time = marked.where(~F.col("late"))
    return on_time.groupBy("word", "window_start_ms", "window_end_ms").agg(
        F.sum("n").cast("bigint").alias("total")
    )


def delayed_row_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row released once, ten seconds of processing time after it arrived."""
    rows = timed_words(spark, data_dir)
    return rows.select(
        "line_no", "word", "n",
        (F.col("arrival_ts") + F.expr("INTERVAL 10 SECONDS")).alias("release_ts"),
    )


def processing_time_buffer_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row released at the first 10 s processing-time boundary after its arrival."""
    rows = timed_words(spark, data_dir)
    return rows.select(
        "line_no", "word", "n",
        ms_to_ts(next_boundary(ts_to_ms("arrival_ts"), 10_000)).alias("release_ts"),
    )


def event_time_buffer_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows released when event time passes their next 10 s boundary.

    A row is late when its boundary is below the largest event time among
    earlier-arriving rows (its timer already fired); late rows go to a late
    table, the rest are released at their boundary.
    """
    rows = timed_words(spark, data_dir).withColumn("release_ms", next_boundary("event_ms", 10_000))
    scanned = with_max_before(rows, "event_ms", arrival_order(), "_max_before")
    late = F.coalesce(F.col("release_ms") < F.col("_max_before"), F.lit(False))
    marked = scanned.withColumn("_late", late)
    write_side_output(
        marked.where("_late").select("line_no", "event_ms", "word", "n", "release_ms"),
        "timed-words-late-timers",
    )
    return marked.where(~F.col("_late")).select("line_no", "word", "n", "release_ms")


def ttl_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per word that restarts from one when the word's previous row arrived
    30 s or more earlier (state expiring 30 s after its last write)."""
    rows = timed_words(spark, data_dir).select("line_no", "arrival_ts", "word")
    rows = rows.withColumn("_arr_ms", ts_to_ms("arrival_ts"))
    first = running(
        rows, ["word"], arrival_order(),
        [Agg("max_before", "_arr_ms", "_prev_ms"), Agg("count", None, "_n")],
    )
    restart = F.col("_prev_ms").isNull() | (F.col("_arr_ms") - F.col("_prev_ms") >= 30_000)
    marked = first.withColumn("_restart_n", F.when(restart, F.col("_n")))
    second = running(marked, ["word"], arrival_order(), [Agg("max", "_restart_n", "_since")])
    return second.select("line_no", "word", (F.col("_n") - F.col("_since") + 1).alias("count"))


def partition_by_rule(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Route rows by the word's first letter: h to 1, f to 2, s to 3, else 0.

    Rows are physically placed in partition ``part`` of a ``partitions``-way
    layout; fewer than four partitions cannot hold the rule and is an error.
    """
    if partitions < 4:
        raise ValueError("the routing rule needs at least 4 partitions")
    rows = timed_words(spark, data_dir).select("line_no", "word")
    rule = (
        F.when(F.col("word").startswith("h"), 1)
        .when(F.col("word").startswith("f"), 2)
        .when(F.col("word").startswith("s"), 3)
        .otherwise(0)
    )
    return layout.partition_by_rule(rows, partitions, rule).select("line_no", "word", "part")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to
# check the jobs above. Each constant states what its job returns.

VALID_TIMED_WORDS_SQL = """
WITH split_lines AS (
  SELECT line_no, arrival_ts, string_split(line, ',') AS p
  FROM feed_lines WHERE feed = 'timed_words'
), typed AS (
  SELECT line_no, arrival_ts,
    CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS event_ms,
    p[2] AS word,
    CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS n
  FROM split_lines WHERE len(p) >= 3
)
SELECT * FROM typed WHERE event_ms IS NOT NULL AND n IS NOT NULL
"""

_TW = "WITH tw AS (" + VALID_TIMED_WORDS_SQL + ") "
_ARRIVAL = "ORDER BY arrival_ts, line_no"

PARSE_DELIMITED_LINES_SQL = _TW + "SELECT line_no, event_ms, word, n FROM tw"

ASSIGN_EVENT_TIME_WATERMARK_SQL = _TW + f"""
SELECT line_no, epoch_ms(event_ms) AS event_ts,
  max(event_ms) OVER ({_ARRIVAL} ROWS UNBOUNDED PRECEDING) - 2001 AS watermark_ms
FROM tw"""

CHECKPOINTED_WORD_SUM_SQL = _TW + f"""
SELECT line_no, word, sum(n) OVER (PARTITION BY word {_ARRIVAL} ROWS UNBOUNDED PRECEDING) AS total
FROM tw"""

RUNNING_REDUCE_SQL = _TW + f"""
SELECT line_no, word,
  first_value(event_ms) OVER (PARTITION BY word {_ARRIVAL} ROWS UNBOUNDED PRECEDING) AS first_event_ms,
  sum(n) OVER (PARTITION BY word {_ARRIVAL} ROWS UNBOUNDED PRECEDING) AS total
FROM tw"""

WORD_RUNNING_TOP3_SQL = _TW + f"""
SELECT line_no, word,
  list_slice(list_reverse_sort(list(n) OVER (PARTITION BY word {_ARRIVAL} ROWS UNBOUNDED PRECEDING)), 1, 3) AS top
FROM tw"""

COUNT_WINDOW_SQL = _TW + f"""
SELECT word, (row_number() OVER (PARTITION BY word {_ARRIVAL}) - 1) // 5 AS window_index, n FROM tw
"""
COUNT_WINDOW_SQL = f"""
SELECT word, window_index, sum(n) AS total FROM ({COUNT_WINDOW_SQL})
GROUP BY word, window_index HAVING count(*) = 5"""

GLOBAL_COUNT_WINDOW_SQL = _TW + f"""
SELECT window_index, sum(n) AS total FROM (
  SELECT (row_number() OVER ({_ARRIVAL}) - 1) // 5 AS window_index, n FROM tw)
GROUP BY window_index HAVING count(*) = 5"""

_W5 = "(event_ms - ((event_ms % 5000) + 5000) % 5000)"

EVENT_TUMBLING_WINDOW_KEYED_SQL = _TW + f"""
SELECT word, {_W5} AS window_start_ms, {_W5} + 5000 AS window_end_ms, sum(n) AS total, count(*) AS rows
FROM tw GROUP BY ALL"""

EVENT_TUMBLING_WINDOW_GLOBAL_SQL = _TW + f"""
SELECT {_W5} AS window_start_ms, {_W5} + 5000 AS window_end_ms, sum(n) AS total, count(*) AS rows
FROM tw GROUP BY ALL"""

EVENT_SLIDING_WINDOW_SQL = _TW + f"""
SELECT word, s AS window_start_ms, s + 10000 AS window_end_ms, sum(n) AS total, count(*) AS rows FROM (
  SELECT word, n, {_W5} AS s FROM tw UNION ALL SELECT word, n, {_W5} - 5000 AS s FROM tw)
GROUP BY word, s"""

EVENT_SESSION_WINDOW_SQL = _TW + """
SELECT word, min(event_ms) AS session_start_ms, max(event_ms) + 5000 AS session_end_ms,
  sum(n) AS total, count(*) AS rows
FROM (
  SELECT *, sum(new_session) OVER (PARTITION BY word ORDER BY event_ms, line_no ROWS UNBOUNDED PRECEDING) AS sid
  FROM (
    SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY word ORDER BY event_ms, line_no) <= 5000
                   THEN 0 ELSE 1 END AS new_session
    FROM tw))
GROUP BY word, sid"""

WINDOW_MAX_SQL = _TW + f"""
SELECT word, {_W5} AS window_start_ms, first(event_ms {_ARRIVAL}) AS first_event_ms, max(n) AS n_max
FROM tw GROUP BY ALL"""

WINDOW_REDUCE_SQL = _TW + f"""
SELECT word, {_W5} AS window_start_ms, first(event_ms {_ARRIVAL}) AS first_event_ms, sum(n) AS total
FROM tw GROUP BY ALL"""

WINDOW_APPLY_SQL = _TW + f"""
SELECT word, {_W5} AS window_start_ms, {_W5} + 5000 AS window_end_ms, count(*) AS rows, sum(n) AS total,
  list(n {_ARRIVAL}) AS "values"
FROM tw GROUP BY ALL"""

TOP_WORDS_PER_WINDOW_SQL = _TW + """
SELECT window_start_ms, rank, word, total FROM (
  SELECT window_start_ms, word, total,
    row_number() OVER (PARTITION BY window_start_ms ORDER BY total DESC, word) AS rank
  FROM (SELECT CAST(floor(event_ms / 3600000.0) AS BIGINT) * 3600000 AS window_start_ms, word, sum(n) AS total
        FROM tw GROUP BY ALL))
WHERE rank <= 3"""

_LATE = _TW + f"""
, marked AS (
  SELECT *, {_W5} AS window_start_ms,
    coalesce({_W5} + 5000 <= max(event_ms) OVER ({_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000,
             false) AS late
  FROM tw)
"""

LATE_DATA_SPLIT_SQL = _LATE + "SELECT line_no, word, n, window_start_ms, late FROM marked"

LATE_WINDOW_WORD_SUM_SQL = _LATE + """
SELECT word, window_start_ms, window_start_ms + 5000 AS window_end_ms, sum(n) AS total
FROM marked WHERE NOT late GROUP BY ALL"""

DELAYED_ROW_RELEASE_SQL = _TW + """
SELECT line_no, word, n, arrival_ts + INTERVAL 10 SECOND AS release_ts FROM tw"""

PROCESSING_TIME_BUFFER_FLUSH_SQL = _TW + """
SELECT line_no, word, n,
  epoch_ms(CAST(floor(epoch_ms(arrival_ts) / 10000.0) AS BIGINT) * 10000 + 10000) AS release_ts FROM tw"""

EVENT_TIME_BUFFER_FLUSH_SQL = _TW + f"""
SELECT line_no, word, n, release_ms FROM (
  SELECT *, CAST(floor(event_ms / 10000.0) AS BIGINT) * 10000 + 10000 AS release_ms,
    max(event_ms) OVER ({_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM tw)
WHERE before IS NULL OR release_ms >= before"""

TTL_WORD_COUNT_SQL = _TW + f"""
SELECT line_no, word, row_number() OVER (PARTITION BY word, seg {_ARRIVAL}) AS count FROM (
  SELECT *, sum(restart) OVER (PARTITION BY word {_ARRIVAL} ROWS UNBOUNDED PRECEDING) AS seg FROM (
    SELECT *, CASE WHEN epoch_ms(arrival_ts) - lag(epoch_ms(arrival_ts)) OVER (PARTITION BY word {_ARRIVAL}) < 30000
                   THEN 0 ELSE 1 END AS restart
    FROM tw))"""

PARTITION_BY_RULE_SQL = _TW + """
SELECT line_no, word, CASE WHEN starts_with(word, 'h') THEN 1 WHEN starts_with(word, 'f') THEN 2
  WHEN starts_with(word, 's') THEN 3 ELSE 0 END AS part FROM tw"""

DELAYED_ROW_RELEASE_SQL = utc_naive(DELAYED_ROW_RELEASE_SQL, ['release_ts'])
