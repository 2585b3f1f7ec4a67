"""Streaming jobs: the tables read as streams, with checkpoints so a stopped
job resumes where it stopped.

Every job takes ``(spark, data_dir)`` plus optional ``source`` (a folder of
Parquet files to stream instead of the table, for instance one file per
delivery) and ``work`` (the folder holding the checkpoint and the output;
pass the same folder again to resume). Each runs its query to the end of
the available input and returns the output table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from brook.functions.text import cents, normalize_label
from brook.functions.time import floor_to, ms_to_ts, next_boundary, ts_to_ms
from brook.operators.fold import Fold, fold
from brook.operators.joins import as_of_join, interval_join
from brook.operators.lateness import with_max_before
from brook.operators.records import classify_delimited
from brook.operators.scan import Agg, running
from brook.plans.feeds import TIMED_WORD_FIELDS
from brook.session import new_work_dir, prepare, state_rows_uncounted
from brook.sinks.upsert import ClientStore, UpsertTable
from brook.sources.records import POSITION, decode_records, tokens
from brook.sources.tail import tail_stream
from brook.streaming.processors import BoundaryRelease
from brook.streaming.runner import parquet_stream, run_available_now, source_stream
from brook.streaming.tables import BatchTables, Before, Save


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    return work or new_work_dir(spark, name)


def stream_hourly_activity_counts(spark: SparkSession, data_dir: str, source: str | None = None,
                                  work: str | None = None) -> DataFrame:
    """Hourly events, distinct users and paid cents per event type, kept up to
    date while the activity log streams in.

    No watermark: late rows still count, so every hour stays open. Distinct
    users are streaming de-duplication state, one entry per (type, hour,
    user); update mode emits only changed hours after each micro-batch, and
    they are upserted into the output table.
    """
    work = _work(spark, work, "stream-hourly-activity")
    rows = source_stream(spark, data_dir, "activity_logs", source).select(
        normalize_label("event_type").alias("event_type"),
        ms_to_ts(floor_to("event_ms", 3_600_000)).alias("hour_start"),
        "uid",
        cents("amount").alias("cents"),
    )
    keys = ["event_type", "hour_start"]
    first_rows = rows.where(F.col("uid").isNotNull()).dropDuplicates([*keys, "uid"])
    marks = first_rows.select(*keys, F.lit(1).alias("new_user"), F.lit(0).alias("event"),
                              F.lit(None).cast("bigint").alias("cents"))
    events = rows.select(*keys, F.lit(0).alias("new_user"), F.lit(1).alias("event"), "cents")
    counts = marks.unionByName(events).groupBy(*keys).agg(
        F.sum("event").cast("bigint").alias("events"),
        F.sum("new_user").cast("bigint").alias("users"),
        F.coalesce(F.sum("cents"), F.lit(0)).cast("bigint").alias("amount_cents"),
    )
    table = UpsertTable(f"{work}/table", keys, ["events", "users", "amount_cents"])
    writer = counts.writeStream.outputMode("update").foreachBatch(table.foreach_batch())
    run_available_now(writer, f"{work}/checkpoint")
    return table.read(spark)


def stream_activity_distinct_counts(spark: SparkSession, data_dir: str, source: str | None = None,
                                    work: str | None = None) -> DataFrame:
    """Exact distinct users and events per activity and event type over the
    streamed activity log.

    Each group's user set is kept as streaming de-duplication state, one
    RocksDB entry per (activity, type, user), so a hot activity never holds
    one big set; the first row of each user in a group counts as a new user.
    New users and all rows are then summed per group in one update-mode
    aggregation, and changed groups are upserted after each micro-batch.
    """
    work = _work(spark, work, "stream-activity-distinct")
    rows = source_stream(spark, data_dir, "activity_logs", source).where(F.col("activity_id").isNotNull()).select(
        "activity_id", normalize_label("event_type").alias("event_type"), "uid"
    ).where(F.col("event_type").isNotNull())
    first_rows = rows.where(F.col("uid").isNotNull()).dropDuplicates(["activity_id", "event_type", "uid"])
    marks = first_rows.select("activity_id", "event_type", F.lit(1).alias("new_user"), F.lit(0).alias("event"))
    events = rows.select("activity_id", "event_type", F.lit(0).alias("new_user"), F.lit(1).alias("event"))
    counted = marks.unionByName(events).groupBy("activity_id", "event_type").agg(
        F.sum("new_user").cast("bigint").alias("users"), F.sum("event").cast("bigint").alias("events")
    )
    table = UpsertTable(f"{work}/table", ["activity_id", "event_type"], ["users", "events"])
    with state_rows_uncounted(spark):
        run_available_now(counted.writeStream.outputMode("update").foreachBatch(table.foreach_batch()),
                          f"{work}/checkpoint")
    return table.read(spark)


def _timed_word_stream(spark: SparkSession, data_dir: str, source: str | None) -> DataFrame:
    lines = source_stream(spark, data_dir, "feed_lines", source).where(F.col("feed") == "timed_words")
    classified = classify_delimited(lines.select("line_no", "arrival_ts", "line"), "line", TIMED_WORD_FIELDS)
    return classified.where(F.col("_ok")).select("line_no", "arrival_ts", "event_ms", "word", "n")


def checkpointed_word_sum_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                                 work: str | None = None) -> DataFrame:
    """Running sum of n per word after every timed-word row, as a stream.

    Returns (line_no, word, total). Between micro-batches only the total of each word is
    kept, so a stopped and restarted run gives every row once, with the same sums.
    """
    tables = BatchTables(spark, _work(spark, work, "stream-word-sum"), {
        "sums": "line_no bigint, word string, total bigint", "totals": "word string, held bigint",
    }, state=("totals",))

    def step(rows: DataFrame, before: Before, save: Save) -> None:
        summed = running(rows.select("word", "arrival_ts", "line_no", "n"), ["word"], ["arrival_ts", "line_no"], [Agg("sum", "n", "total")])
        total = F.col("total") + F.coalesce("held", F.lit(0))
        save("sums", summed.join(before("totals"), "word", "left").select("line_no", "word", total.alias("total")))
        added = rows.groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("held"))
        save("totals", before("totals").unionByName(added).groupBy("word").agg(F.sum("held").alias("held")))

    tables.run(_timed_word_stream(spark, data_dir, source), step)
    return tables.every("sums")


def _count_until_silent(ttl_ms: int) -> Fold:
    """Count rows, from one again after ``ttl_ms`` of silence. ``whole`` tells whether
    the count goes back to the stretch's first row, and so may continue an earlier one."""

    def merge(before: tuple, state: tuple) -> tuple:
        joined = state[3] and state[1] - before[2] < ttl_ms
        return state[0] + before[0] * joined, before[1], state[2], before[3] and joined

    return Fold(
        "count bigint, first_ms bigint, last_ms bigint, whole boolean", ("arrival_ms",),
        start=lambda now: (1, now, now, True),
        step=lambda state, now: (state[0] + 1, state[1], now, state[3]) if now - state[2] < ttl_ms else (1, state[1], now, False),
        merge=merge,
    )


def stream_ttl_word_count(spark: SparkSession, data_dir: str, source: str | None = None,
                          work: str | None = None, ttl_ms: int = 30_000) -> DataFrame:
    """Count timed-word rows per word on a live feed; a word's count expires ``ttl_ms``
    after its last row, by arrival time, and restarts from one.

    Returns (line_no, word, count). Counts are kept between micro-batches as a table,
    from which a word goes once the feed's clock has passed its expiry.
    """
    tables = BatchTables(spark, _work(spark, work, "stream-ttl-count"), {
        "counts": "line_no bigint, word string, count bigint, last_ms bigint",
        "live": "word string, held bigint, held_ms bigint",
    }, state=("live",))

    def step(rows: DataFrame, before: Before, save: Save) -> None:
        timed = rows.select("line_no", "word", "arrival_ts", ts_to_ms("arrival_ts").alias("arrival_ms"))
        counted = fold(timed, ["word"], ["arrival_ts", "line_no"], _count_until_silent(ttl_ms)).join(before("live"), "word", "left")
        continues = F.col("whole") & (F.col("first_ms") - F.col("held_ms") < ttl_ms)
        count = F.col("count") + F.when(continues, F.col("held")).otherwise(0)
        done = save("counts", counted.select("line_no", "word", count.alias("count"), "last_ms"))
        last = done.groupBy("word").agg(F.max_by(F.struct("count", "last_ms"), F.struct("last_ms", "count")).alias("last"))
        now = rows.agg(F.max(ts_to_ms("arrival_ts"))).first()[0]
        live = before("live").join(last, "word", "left_anti").unionByName(
            last.select("word", F.col("last.count").alias("held"), F.col("last.last_ms").alias("held_ms")))
        save("live", live if now is None else live.where(F.col("held_ms") > now - ttl_ms))

    tables.run(_timed_word_stream(spark, data_dir, source), step)
    return tables.every("counts").drop("last_ms")


def count_words_into(lines: DataFrame, store: UpsertTable | ClientStore, checkpoint: str, sep: str = ",") -> None:
    """Count the words of a stream of lines, split at ``sep``, and upsert changed counts into a store.

    ``lines`` is any stream with a text column ``value``: a message topic, a table or
    growing files. The store takes the columns word and count. Counts are streaming
    aggregation state, and writing a micro-batch again changes nothing, so a job started
    again with its ``checkpoint`` goes on without counting a line twice.
    """
    counts = tokens(lines.where(F.col("value").isNotNull()), sep).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_available_now(counts.writeStream.outputMode("update").foreachBatch(store.upsert), checkpoint)


def topic_word_count_upsert(spark: SparkSession, data_dir: str, source: str | None = None,
                            work: str | None = None, topic: str = "word-csv") -> DataFrame:
    """Word counts of a comma-separated topic read from its earliest records,
    upserted into the store hash ``WORD_COUNT`` after each micro-batch.

    Redelivered records are dropped by their position, which is state in the checkpoint.
    """
    work = _work(spark, work, "stream-topic-count")
    records = source_stream(spark, data_dir, "word_records", source).where(F.col("topic") == topic)
    store = UpsertTable(f"{work}/WORD_COUNT", "word", "count")
    count_words_into(decode_records(records.dropDuplicates(POSITION)), store, f"{work}/checkpoint")
    return store.read(spark)


def _divide_late(rows: DataFrame, folder: str, size_ms: int) -> None:
    """Write a stream's rows under ``folder``, late ones apart from those on time.

    A row is late if its window of ``size_ms`` ends no later than the largest
    event_ms of the rows before it, in (arrival_ts, event_ms) order. Each
    micro-batch leaves its largest event_ms for the next; a repeated one
    replaces its rows.
    """
    clock_schema = "batch_id bigint, clock_ms bigint"
    rows.sparkSession.createDataFrame([], clock_schema).write.mode("append").parquet(f"{folder}/clock")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        clock = session.read.schema(clock_schema).parquet(f"{folder}/clock")
        before = clock.where(F.col("batch_id") < batch_id).agg(F.max("clock_ms")).first()[0]
        latest = F.greatest("_before_ms", F.lit(before).cast("bigint"))
        late = F.coalesce(next_boundary("event_ms", size_ms) <= latest, F.lit(False))
        marked = with_max_before(batch, "event_ms", ["arrival_ts", "event_ms"], "_before_ms")
        path = f"{folder}/rows/batch-{batch_id}"
        marked.withColumn("late", late).drop("_before_ms").write.mode("overwrite").partitionBy("late").parquet(path)
        session.read.schema(batch.schema).parquet(path).agg(
            F.lit(batch_id).cast("bigint").alias("batch_id"), F.max("event_ms").alias("clock_ms")
        ).write.mode("append").parquet(f"{folder}/clock")

    run_available_now(rows.writeStream.foreachBatch(write), f"{folder}/checkpoint")


def _on_time(feeds: dict[str, DataFrame], folder: str, size_ms: int, key: str, end: bool) -> list[DataFrame]:
    """Streams of the feeds' rows that are on time, each with ``closes``, the end of its window, as watermark.

    Late rows are written apart first. With ``end`` a closing row follows in every feed,
    with the feed's name in column ``key``, later than all windows, so that they close.
    Rows whose time no timestamp can hold are left out.
    """
    streams = []
    for name, rows in feeds.items():
        _divide_late(rows.where(ms_to_ts("event_ms").isNotNull()), f"{folder}/{name}", size_ms)
    for name, rows in feeds.items():
        if end:
            clocks = rows.sparkSession.read.parquet(*[f"{folder}/{feed}/clock" for feed in feeds])
            fields = [F.lit(f"end of {name}").alias(f.name) if f.name == key else F.col("event_ms")
                      if f.name == "event_ms" else F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]
            last = clocks.agg((F.max("clock_ms") + 2 * size_ms).alias("event_ms")).where("event_ms is not null")
            last.select(*fields).write.mode("overwrite").parquet(f"{folder}/{name}/rows/end/late=false")
        given = parquet_stream(rows.sparkSession, f"{folder}/{name}/rows/*/late=false", rows.schema)
        # A row on time closes after every event before it, so this watermark never drops one.
        streams.append(given.withColumn("closes", ms_to_ts(next_boundary("event_ms", size_ms))).withWatermark(
            "closes", f"{size_ms} milliseconds"))
    return streams


def stream_order_detail_left_join(spark: SparkSession, data_dir: str, orders_source: str | None = None,
                                  lines_source: str | None = None, work: str | None = None,
                                  end: bool = True) -> DataFrame:
    """Order lines left-joined to status rows of the same order and 5 s event-time
    window, both read as streams; late rows of either table are left out.

    Late rows are first written apart (``late=true`` under ``work``). The join then
    keeps a window's rows as state until both tables have passed its end, and
    emits unmatched lines with a null status only then. With ``end`` the input is
    taken as complete and every window closes; pass false while more is to come.
    Rows whose time no timestamp can hold are left out.
    """
    size_ms = 5_000
    work = _work(spark, work, "stream-left-join")
    sides = {"order_lines": lines_source, "order_events": orders_source}
    feeds = {name: source_stream(spark, data_dir, name, source) for name, source in sides.items()}
    d, o = _on_time(feeds, work, size_ms, "order_id", end)
    d = d.withColumnRenamed("closes", "d_closes").select(
        "order_id", "category_id", "price", "quantity", floor_to("event_ms", size_ms).alias("window_start_ms"), "d_closes")
    o = o.select(F.col("order_id").alias("o_id"), "status", F.col("closes").alias("o_closes"))
    joined = d.join(o, (F.col("order_id") == F.col("o_id")) & (F.col("d_closes") == F.col("o_closes")), "leftOuter")
    out = joined.select("order_id", "status", "category_id", "price", "quantity", "window_start_ms")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", f"{work}/out")
    run_available_now(writer, f"{work}/checkpoint")
    return spark.read.schema(out.schema).parquet(f"{work}/out")


def _event_clock(batch: DataFrame, before: Before, save: Save) -> tuple[int | None, int | None]:
    """The largest event_ms of earlier micro-batches, and that with this one; kept as table ``clock``."""
    seen = before("clock").unionByName(batch.agg(F.max("event_ms").alias("clock_ms")))
    passed, now = before("clock").first(), save("clock", seen.agg(F.max("clock_ms").alias("clock_ms"))).first()
    return passed[0] if passed else None, now[0]


def stream_order_detail_interval_join(spark: SparkSession, data_dir: str, orders_source: str | None = None,
                                      lines_source: str | None = None, work: str | None = None,
                                      delay_ms: int = 7_200_000) -> DataFrame:
    """Order lines joined with status rows of their order from 1 s before to just under 1 s
    after, both streamed as one query.

    Returns (order_id, status, category_id, price, quantity, detail_ms, order_ms), each pair
    once, with the micro-batch that brings its second row. Between micro-batches only rows
    less than ``delay_ms`` behind the latest event time are kept, to meet partners still to
    come. Rows that come later than that find no partner; they go to the table ``late``
    under ``work``, so every row is either joined or kept aside.
    """
    row = "is_line boolean, order_id string, status string, category_id string, price double, quantity int, event_ms bigint"
    tables = BatchTables(spark, _work(spark, work, "stream-interval-join"), {
        "joined": "order_id string, status string, category_id string, price double, quantity int, detail_ms bigint, order_ms bigint",
        "late": row, "waiting": row, "clock": "clock_ms bigint",
    }, state=("waiting", "clock"))
    events = source_stream(spark, data_dir, "order_events", orders_source).select(
        F.lit(False).alias("is_line"), "order_id", "status", "event_ms")
    lines = source_stream(spark, data_dir, "order_lines", lines_source).select(
        F.lit(True).alias("is_line"), "order_id", "category_id", "price", "quantity", "event_ms")

    def step(batch: DataFrame, before: Before, save: Save) -> None:
        passed, now = _event_clock(batch, before, save)
        late = F.lit(False) if passed is None else F.col("event_ms") < passed - delay_ms
        save("late", batch.where(late))
        rows = before("waiting").withColumn("new", F.lit(False)).unionByName(batch.where(~late).withColumn("new", F.lit(True)))
        line = rows.where("is_line").select(
            "order_id", "category_id", "price", "quantity", F.col("event_ms").alias("detail_ms"), F.col("new").alias("new_line"))
        order = rows.where("not is_line").select("order_id", "status", F.col("event_ms").alias("order_ms"), "new")
        save("joined", interval_join(line, order, "order_id", "detail_ms", "order_ms", -1_000, 1_000).where("new or new_line").select(
            "order_id", "status", "category_id", "price", "quantity", "detail_ms", "order_ms"))
        # A partner may be up to a second older than the oldest row still to come.
        still = F.lit(False) if now is None else F.col("event_ms") >= now - delay_ms - 1_000
        save("waiting", rows.where(still).drop("new"))

    tables.run(events.unionByName(lines, allowMissingColumns=True), step)
    return tables.every("joined")


def stream_category_enrich(spark: SparkSession, data_dir: str, lines_source: str | None = None,
                           updates_source: str | None = None, work: str | None = None) -> DataFrame:
    """Streaming order lines with the category name in force when each arrived; output is
    never revised.

    Returns (order_id, category_id, name, arrival_ts). Both streams are one query. Names
    are kept between micro-batches with the times they take effect: those still to come,
    and of each category the latest one before. So a name announced early is right for
    the lines before and after it, wherever the job was stopped.
    """
    tables = BatchTables(spark, _work(spark, work, "stream-category-enrich"), {
        "enriched": "order_id string, category_id string, name string, arrival_ts timestamp",
        "names": "category_id string, name string, update_ms bigint",
    }, state=("names",))
    empty = lambda name, kind: F.lit(None).cast(kind).alias(name)
    lines = source_stream(spark, data_dir, "order_lines", lines_source).select(
        F.lit(True).alias("line"), "order_id", "category_id", "arrival_ts", empty("name", "string"), empty("update_ms", "bigint"))
    updates = source_stream(spark, data_dir, "category_updates", updates_source).select(
        F.lit(False).alias("line"), empty("order_id", "string"), "category_id", empty("arrival_ts", "timestamp"), "name", "update_ms")

    def step(batch: DataFrame, before: Before, save: Save) -> None:
        names = before("names").unionByName(batch.where("not line").select("category_id", "name", "update_ms")).distinct().persist()
        rows = batch.where("line").select("order_id", "category_id", "arrival_ts", ts_to_ms("arrival_ts").alias("arrival_ms"))
        save("enriched", as_of_join(rows, names, "category_id", "arrival_ms", "update_ms", "name", "name").drop("arrival_ms"))
        now = rows.agg(F.max("arrival_ms")).first()[0]
        if now is not None:
            past = F.col("update_ms") <= now
            latest = names.where(past).groupBy("category_id").agg(F.max(F.struct("update_ms", "name")).alias("last"))
            names = names.where(~past).unionByName(latest.select("category_id", "last.name", "last.update_ms"))
        save("names", names)

    tables.run(lines.unionByName(updates), step)
    return tables.every("enriched")


TAILED = "file string, offset bigint, line string"


def start_file_tail(spark: SparkSession, folder: str, work: str, every: str = "1 second") -> StreamingQuery:
    """Tail the growing text files in ``folder``, looking for new lines ``every`` interval.

    Every complete line is written once under ``work/out``, with its file and the byte
    position after it. Byte offsets are in the checkpoint: stop the returned query with
    ``stop()``, and start again with the same ``work`` to go on from there.
    """
    writer = tail_stream(prepare(spark), folder).writeStream.outputMode("append").format("parquet")
    return writer.option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint").trigger(processingTime=every).start()


def tail_word_count_upsert(spark: SparkSession, folder: str, work: str, sep: str = ",") -> DataFrame:
    """Tail growing files of ``sep``-separated words, count every word and upsert
    the changed counts into a keyed store after each micro-batch.

    File offsets and counts live in the checkpoint under ``work``, so a
    stopped job resumes without reading a line twice. Returns the store.
    """
    store = UpsertTable(f"{work}/store", "word", "count")
    count_words_into(tail_stream(prepare(spark), folder).select(F.col("line").alias("value")), store, f"{work}/checkpoint", sep)
    return store.read(spark)


def _line_writer(spark: SparkSession, folder: str, work: str):
    prepare(spark)
    lines = spark.readStream.format("text").option("lineSep", "\n").load(folder)
    return lines.writeStream.outputMode("append").format("parquet").option("path", f"{work}/out") \
        .option("checkpointLocation", f"{work}/checkpoint")


def start_line_stream(spark: SparkSession, folder: str, work: str, every: str = "1 second"):
    """Start the watched-folder job live: the folder is checked ``every`` interval
    and each new file's lines are appended under ``work/out``. Returns the
    running query; stop it with ``query.stop()`` and restart from ``work``."""
    return _line_writer(spark, folder, work).trigger(processingTime=every).start()


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Bounded text files as one row per line (``value``), line breaks removed."""
    prepare(spark)
    return spark.read.text(path, lineSep="\n")


def keyed_process_function(
    spark: SparkSession, data_dir: str, source: str | None = None, work: str | None = None, size_ms: int = 10_000, end: bool = True,
    processor: StatefulProcessor | None = None, schema: str = "line_no bigint, word string, n int, release_ms bigint",
) -> DataFrame:
    """Run the caller's logic per word over the timed-word stream, with state and event-time timers.

    ``processor`` is a Spark stateful processor that returns rows of ``schema``; its
    state may be values, lists and maps. It gets the rows with line_no, event_ms, word
    and n, and a timer set at a multiple of ``size_ms`` fires when event time passes it.
    By default rows are held and released at their next multiple. Rows that come after
    theirs are late: they don't reach the processor but are written to ``late`` rows
    under ``work`` (see ``late_rows``). With ``end`` the feed is taken as complete, and
    every timer fires. The word ``end of words`` marks the end; no row with it is returned.
    """
    work = _work(spark, work, "stream-keyed-process")
    feed = _timed_word_stream(spark, data_dir, source)
    rows, = _on_time({"words": feed}, work, size_ms, "word", end)
    out = rows.groupBy("word").transformWithStateInPandas(processor or BoundaryRelease(size_ms), schema, "append", "EventTime")
    run_available_now(out.writeStream.outputMode("append").format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    return spark.read.schema(schema).parquet(f"{work}/out").where("word <> 'end of words'")


def late_rows(spark: SparkSession, work: str) -> DataFrame:
    """The late rows of a ``keyed_process_function`` run with this ``work`` folder."""
    rows = spark.read.schema("line_no bigint, event_ms bigint, word string, n int").option("recursiveFileLookup", True).parquet(f"{work}/words/rows")
    return rows.where(F.col("_metadata.file_path").contains("/late=true/"))


def _release(spark: SparkSession, data_dir: str, source: str | None, work: str, release_ms: Column, end: bool) -> DataFrame:
    """Hold timed-word rows until the arrival clock has passed their release time."""
    row = "line_no bigint, word string, n int, release_ts timestamp"
    tables = BatchTables(spark, work, {"held": row, "released": row}, state=("held",))

    def step(rows: DataFrame, before: Before, save: Save) -> None:
        now = F.lit(rows.agg(F.max("arrival_ts")).first()[0]).cast("timestamp")
        held = before("held").unionByName(rows.select("line_no", "word", "n", ms_to_ts(release_ms).alias("release_ts")))
        due = F.coalesce(F.col("release_ts") <= now, F.lit(False))
        save("released", held.where(due))
        save("held", held.where(~due))

    tables.run(_timed_word_stream(spark, data_dir, source), step)
    released = tables.every("released")
    return released.unionByName(tables.latest("held")) if end else released


def delayed_row_release_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                               work: str | None = None, delay_ms: int = 10_000, end: bool = True) -> DataFrame:
    """Timed-word rows held back and released ``delay_ms`` after they arrived, by the
    arrival clock; a restart restores the held rows.

    Returns (line_no, word, n, release_ts) of the rows released so far. With ``end`` the
    feed is taken as complete and every row is released; pass false while more is to come.
    """
    work = _work(spark, work, "stream-delayed-release")
    return _release(spark, data_dir, source, work, ts_to_ms("arrival_ts") + delay_ms, end)


def processing_time_buffer_flush_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                                        work: str | None = None, size_ms: int = 10_000,
                                        end: bool = True) -> DataFrame:
    """Timed-word rows buffered and flushed at the next ``size_ms`` boundary of the
    arrival clock strictly after they arrived; a restart restores the buffers.

    Returns (line_no, word, n, release_ts) of the rows flushed so far. With ``end`` the
    feed is taken as complete and every row is released; pass false while more is to come.
    """
    work = _work(spark, work, "stream-processing-flush")
    return _release(spark, data_dir, source, work, next_boundary(ts_to_ms("arrival_ts"), size_ms), end)


def stream_late_window_sums(spark: SparkSession, data_dir: str, source: str | None = None,
                            work: str | None = None, size_ms: int = 5_000, delay_ms: int = 2_000) -> DataFrame:
    """The windowed word sum with a late-row output, on the timed-word stream.

    Returns (word, window_start_ms, window_end_ms, total). A row is late if its window
    ended ``delay_ms`` or more before the largest event time of earlier micro-batches; late
    rows go to the table ``late`` under ``work``. Between micro-batches only the sums of
    open windows are kept. Sums are formed in two steps, so a hot word is spread over tasks.
    """
    sums = "word string, window_start_ms bigint, total bigint"
    tables = BatchTables(spark, _work(spark, work, "stream-late-window-sums"), {
        "late": "line_no bigint, event_ms bigint, word string, n int, window_start_ms bigint",
        "closed": sums, "windows": sums, "clock": "clock_ms bigint",
    }, state=("windows", "clock"))
    rows = _timed_word_stream(spark, data_dir, source).withColumn("window_start_ms", floor_to("event_ms", size_ms))

    def ended(clock: int | None) -> Column:
        return F.lit(False) if clock is None else F.col("window_start_ms") + size_ms <= clock - delay_ms

    def step(batch: DataFrame, before: Before, save: Save) -> None:
        passed, now = _event_clock(batch, before, save)
        save("late", batch.where(ended(passed)).drop("arrival_ts"))
        window = ["word", "window_start_ms"]
        added = batch.where(~ended(passed)).groupBy(*window).agg(F.sum("n").alias("total"))
        known = before("windows").where(~ended(passed)).unionByName(added)
        save("closed", save("windows", known.groupBy(*window).agg(F.sum("total").alias("total"))).where(ended(now)))

    tables.run(rows, step)
    clock = tables.latest("clock").first()
    found = tables.every("closed").unionByName(tables.latest("windows").where(~ended(clock[0] if clock else None)))
    return found.select("word", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"), "total")


def keyed_upsert_sink(spark: SparkSession, data_dir: str, source: str | None = None,
                      work: str | None = None) -> DataFrame:
    """The latest status of each order, kept in a keyed store fed by the status stream.

    Each micro-batch writes only the orders it changed, reduced to their last
    status in (arrival_ts, event_ms, status) order together with that order
    as the value's version; the store keeps the greatest version per order,
    so replays, restarts and late files leave the same content.
    """
    work = _work(spark, work, "stream-status-store")
    rows = source_stream(spark, data_dir, "order_events", source).where(F.col("status").isNotNull())
    table = UpsertTable(f"{work}/store", "order_id", "status")
    order = [F.col("arrival_ts"), F.col("event_ms"), F.col("status")]
    run_available_now(rows.writeStream.foreachBatch(table.foreach_batch(order)), f"{work}/checkpoint")
    return table.read(spark)
