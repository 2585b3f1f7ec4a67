"""Streaming jobs: final results equal the batch reference, and a run that is
stopped and resumed from its checkpoint as new files arrive ends the same."""

from __future__ import annotations

import os
import sys
from collections import Counter, defaultdict
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from brook.plans import activity as ac
from brook.plans import live_activity
from brook.plans import orders as od
from brook.plans import streams as st
from brook.plans import timed_words as tw
from brook.session import new_work_dir
from brook.streaming.processors import BoundaryRelease
from tests.oracle import assert_same, duck


def split_by_arrival(spark, data_dir: str, table: str, parts: int, order_col: str) -> list[str]:
    """Write ``table`` as ``parts`` files of consecutive arrival ranges; returns their paths."""
    t = pq.read_table(f"{data_dir}/{table}.parquet")
    t = t.sort_by([(c, "ascending") for c in (order_col, "event_ms", "line_no") if c in t.column_names])
    folder = new_work_dir(spark, f"{table}-parts")
    step = (t.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


def feed_in_rounds(spark, paths: list[str], run) -> object:
    """Move files into a watched folder one at a time, resuming the job each time."""
    watched = new_work_dir(spark, "watched")
    work = new_work_dir(spark, "job")
    result = None
    for path in paths:
        os.link(path, os.path.join(watched, os.path.basename(path)))
        result = run(watched, work)
    return result


def test_hourly_counts_stream(spark, sf001):
    assert_same(st.stream_hourly_activity_counts(spark, sf001), ac.HOURLY_ACTIVITY_COUNTS_SQL, sf001)


def test_hourly_counts_stream_resumes(spark, sf001):
    paths = split_by_arrival(spark, sf001, "activity_logs", 3, "arrival_ts")
    out = feed_in_rounds(
        spark, paths, lambda src, work: st.stream_hourly_activity_counts(spark, sf001, source=src, work=work)
    )
    assert_same(out, ac.HOURLY_ACTIVITY_COUNTS_SQL, sf001)


def test_tables_of_several_part_files_are_streamed_whole(spark, sf001):
    folder = new_work_dir(spark, "tables")
    for table in ("activity_logs", "order_events"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    assert_same(st.stream_hourly_activity_counts(spark, folder), ac.HOURLY_ACTIVITY_COUNTS_SQL, sf001)
    assert_same(st.keyed_upsert_sink(spark, folder), od.KEYED_UPSERT_SINK_SQL, sf001)
    parts, whole = (sorted(live_activity.stream_user_sessions(spark, d).collect()) for d in (folder, sf001))
    assert parts == whole and parts


DISTINCT_SQL = ac.ACTIVITY_DISTINCT_COUNTS_SQL


def test_distinct_counts_stream_resumes(spark, sf001):
    paths = split_by_arrival(spark, sf001, "activity_logs", 3, "arrival_ts")
    out = feed_in_rounds(
        spark, paths, lambda src, work: st.stream_activity_distinct_counts(spark, sf001, source=src, work=work)
    )
    assert_same(out, DISTINCT_SQL, sf001)


def test_distinct_counts_stream_looks_up_each_user_once(spark, sf001, monkeypatch):
    """Counting the rows of the state would look up every new user again."""
    key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    seen, run = [], st.run_available_now
    monkeypatch.setattr(st, "run_available_now", lambda *args: seen.append(spark.conf.get(key, None)) or run(*args))
    assert_same(st.stream_activity_distinct_counts(spark, sf001), DISTINCT_SQL, sf001)
    assert seen == ["false"] and spark.conf.get(key, None) is None


def test_distinct_counts_stream_resumes_from_counted_state(spark, sf001, monkeypatch):
    paths, turns = split_by_arrival(spark, sf001, "activity_logs", 2, "arrival_ts"), []

    def run(src, work):
        with monkeypatch.context() as first:
            if not turns:
                first.setattr(st, "state_rows_uncounted", lambda spark: nullcontext())
            turns.append(work)
            return st.stream_activity_distinct_counts(spark, sf001, source=src, work=work)

    assert_same(feed_in_rounds(spark, paths, run), DISTINCT_SQL, sf001)


def test_word_sum_stream_resumes(spark, sf001):
    paths = split_by_arrival(spark, sf001, "feed_lines", 4, "arrival_ts")
    out = feed_in_rounds(
        spark, paths, lambda src, work: st.checkpointed_word_sum_stream(spark, sf001, source=src, work=work)
    )
    assert_same(out, tw.CHECKPOINTED_WORD_SUM_SQL, sf001)


def test_interval_join_stream(spark, sf001):
    assert_same(st.stream_order_detail_interval_join(spark, sf001), od.ORDER_DETAIL_INTERVAL_JOIN_SQL, sf001)


def test_interval_join_stream_resumes_and_keeps_late_rows(spark, sf001):
    """Every pair of rows that came in time is joined, once, also over a stop."""
    work, late_by, result = new_work_dir(spark, "interval-join"), 60_000, None
    folders = {t: new_work_dir(spark, f"{t}-watched") for t in ("order_events", "order_lines")}
    parts = {t: split_by_arrival(spark, sf001, t, 3, "arrival_ts") for t in folders}
    clock, kept, late = None, {t: [] for t in folders}, 0
    for turn in range(3):
        for table, folder in folders.items():
            os.link(parts[table][turn], f"{folder}/{turn}.parquet")
            rows = pq.read_table(parts[table][turn]).to_pylist()
            in_time = [r for r in rows if clock is None or r["event_ms"] >= clock - late_by]
            kept[table] += in_time
            late += len(rows) - len(in_time)
        clock = max(r["event_ms"] for t in folders for r in pq.read_table(parts[t][turn]).to_pylist() + [{"event_ms": clock or 0}])
        result = st.stream_order_detail_interval_join(
            spark, sf001, folders["order_events"], folders["order_lines"], work, delay_ms=late_by)
    by_order = defaultdict(list)
    for r in kept["order_events"]:
        by_order[r["order_id"]].append(r)
    pairs = Counter((d["order_id"], o["status"], d["category_id"], d["event_ms"], o["event_ms"]) for d in kept["order_lines"]
                    for o in by_order[d["order_id"]] if -1_000 <= o["event_ms"] - d["event_ms"] < 1_000)
    assert Counter(tuple(r) for r in result.drop("price", "quantity").collect()) == pairs
    assert late and spark.read.option("recursiveFileLookup", True).parquet(f"{work}/late").count() == late


def test_left_join_stream_leaves_out_late_rows(spark, sf001):
    assert_same(st.stream_order_detail_left_join(spark, sf001), od.STREAM_ORDER_DETAIL_LEFT_JOIN_SQL, sf001)


def test_left_join_stream_resumes(spark, sf001):
    work, result = new_work_dir(spark, "left-join"), None
    folders = {t: new_work_dir(spark, f"{t}-watched") for t in ("order_events", "order_lines")}
    parts = {t: split_by_arrival(spark, sf001, t, 3, "arrival_ts") for t in folders}
    for turn in range(3):
        for table, folder in folders.items():
            os.link(parts[table][turn], f"{folder}/{turn}.parquet")
        result = st.stream_order_detail_left_join(
            spark, sf001, folders["order_events"], folders["order_lines"], work, end=turn == 2)
    assert_same(result, od.STREAM_ORDER_DETAIL_LEFT_JOIN_SQL, sf001)


def test_category_enrich_stream(spark, sf001):
    assert_same(st.stream_category_enrich(spark, sf001), od.STREAM_CATEGORY_ENRICH_SQL, sf001)


def test_category_enrich_stream_resumes(spark, sf001):
    """All names are there from the start, also those that take effect between the parts."""
    paths = split_by_arrival(spark, sf001, "order_lines", 3, "arrival_ts")
    out = feed_in_rounds(spark, paths, lambda src, work: st.stream_category_enrich(spark, sf001, lines_source=src, work=work))
    assert_same(out, od.STREAM_CATEGORY_ENRICH_SQL, sf001)


def test_expired_counts_leave_the_state(spark):
    """Made-up words: four, of which three fall silent for 30 s."""
    tables, feed, work = (new_work_dir(spark, name) for name in ("tables", "feed", "work"))
    spark.createDataFrame([], "line_no long, arrival_ts timestamp, feed string, line string").write.parquet(f"{tables}/feed_lines.parquet")

    def run(*rows):
        made = spark.createDataFrame([(s, word) for word, s in rows], "line_no long, word string")
        made.selectExpr("line_no", "timestamp_seconds(line_no) AS arrival_ts", "'timed_words' AS feed", "'0,' || word || ',1' AS line").coalesce(
            1).write.mode("append").parquet(feed)
        out = st.stream_ttl_word_count(spark, tables, source=feed, work=work)
        version = max(int(name) for name in os.listdir(f"{work}/live"))
        return {r.line_no: r["count"] for r in out.collect()}, sorted(r.word for r in spark.read.parquet(f"{work}/live/{version}").collect())

    assert run(("a", 0), ("b", 1), ("c", 2), ("a", 3), ("d", 4)) == ({0: 1, 1: 1, 2: 1, 3: 2, 4: 1}, ["a", "b", "c", "d"])
    assert run(("a", 32), ("d", 34)) == ({0: 1, 1: 1, 2: 1, 3: 2, 4: 1, 32: 3, 34: 1}, ["a", "d"])


def test_ttl_count_stream_resumes(spark, sf001):
    paths = split_by_arrival(spark, sf001, "feed_lines", 3, "arrival_ts")
    out = feed_in_rounds(
        spark, paths, lambda src, work: st.stream_ttl_word_count(spark, sf001, source=src, work=work)
    )
    assert_same(out, tw.TTL_WORD_COUNT_SQL, sf001)


class Tally(StatefulProcessor):
    """User logic made for the test: rows so far per word, told at every 10-second mark with new rows."""

    def init(self, handle):
        self.handle, self.rows = handle, handle.getValueState("rows", "rows bigint")

    def handleInputRows(self, key, rows, timerValues):
        import pandas as pd

        times = pd.concat(list(rows))["event_ms"]
        self.rows.update(((self.rows.get()[0] if self.rows.exists() else 0) + len(times),))
        for mark in set((times // 10_000 + 1) * 10_000):
            self.handle.registerTimer(int(mark))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        import pandas as pd

        yield pd.DataFrame({"word": [key[0]], "rows": [self.rows.get()[0]]})

    def close(self):
        pass


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_keyed_process_loses_no_row(spark, sf001):
    paths, job = split_by_arrival(spark, sf001, "feed_lines", 4, "arrival_ts"), {}
    last = iter([False, False, False, True])

    def run(src, work):
        job["work"] = work
        return st.keyed_process_function(spark, sf001, source=src, work=work, end=next(last), processor=BoundaryRelease(10_000, chunk_rows=7))

    released = sorted((r.line_no, r.word, r.n, r.release_ms) for r in feed_in_rounds(spark, paths, run).collect())
    late = sorted(r.line_no for r in st.late_rows(spark, job["work"]).collect())
    valid = {r[0]: r for r in duck(sf001).execute(f"SELECT line_no, word, n, event_ms FROM ({tw.VALID_TIMED_WORDS_SQL})").fetchall()}
    assert late and sorted([*late, *[r[0] for r in released]]) == sorted(valid)
    assert released == [(i, word, n, (ms // 10_000 + 1) * 10_000) for i, word, n, ms in (valid[r[0]] for r in released)]


def test_keyed_process_runs_the_callers_logic(spark, sf001):
    work = new_work_dir(spark, "tally")
    out = st.keyed_process_function(spark, sf001, work=work, processor=Tally(), schema="word string, rows bigint")
    on_time = duck(sf001).execute(f"SELECT count(*) FROM ({tw.VALID_TIMED_WORDS_SQL})").fetchone()[0] - st.late_rows(spark, work).count()
    assert out.groupBy("word").agg({"rows": "max"}).agg({"max(rows)": "sum"}).first()[0] == on_time


def test_late_window_sums_stream(spark, sf001):
    # One file: a single micro-batch, so the watermark is unset and nothing is late.
    assert_same(st.stream_late_window_sums(spark, sf001),
                tw.EVENT_TUMBLING_WINDOW_KEYED_SQL.replace(", count(*) AS rows", ""), sf001)


def test_late_window_sums_stream_marks_late_rows_across_batches(spark, sf001):
    work, watched, clock = new_work_dir(spark, "job"), new_work_dir(spark, "watched"), None
    lines = duck(sf001).execute(f"SELECT line_no, event_ms, word, n FROM ({tw.VALID_TIMED_WORDS_SQL})").fetchall()
    by_line = {line[0]: line for line in lines}
    late, sums = set(), Counter()
    parts = split_by_arrival(spark, sf001, "feed_lines", 4, "arrival_ts")
    for path in (parts[0], parts[2], parts[1], parts[3]):  # the second quarter comes late
        os.link(path, os.path.join(watched, os.path.basename(path)))
        out = st.stream_late_window_sums(spark, sf001, source=watched, work=work)
        rows = [by_line[n] for n in pq.read_table(path)["line_no"].to_pylist() if n in by_line]
        for line_no, event_ms, word, n in rows:
            start = event_ms // 5_000 * 5_000
            if clock is not None and start + 5_000 <= clock - 2_000:
                late.add(line_no)
            else:
                sums[word, start] += n
        clock = max([clock or 0, *(row[1] for row in rows)])
    assert late and {r.line_no for r in spark.read.option("recursiveFileLookup", True).parquet(f"{work}/late").collect()} == late
    assert sorted((r.word, r.window_start_ms, r.total) for r in out.collect()) == sorted((*k, v) for k, v in sums.items())


def test_status_store_resumes_and_replays(spark, sf001):
    paths = split_by_arrival(spark, sf001, "order_events", 3, "arrival_ts")
    # Files delivered newest first: the versions must still keep the latest status.
    out = feed_in_rounds(
        spark, list(reversed(paths)), lambda src, work: st.keyed_upsert_sink(spark, sf001, source=src, work=work)
    )
    assert_same(out, od.KEYED_UPSERT_SINK_SQL, sf001)


@pytest.mark.parametrize(
    "job,sql",
    [
        (st.delayed_row_release_stream, tw.DELAYED_ROW_RELEASE_SQL),
        (st.processing_time_buffer_flush_stream, tw.PROCESSING_TIME_BUFFER_FLUSH_SQL),
    ],
    ids=["delayed", "flush"],
)
def test_timed_release_streams_release_rows_once_and_on_time(spark, sf001, job, sql):
    paths = split_by_arrival(spark, sf001, "feed_lines", 3, "arrival_ts")
    last = iter([False, False, True])
    out = feed_in_rounds(spark, paths, lambda src, work: job(spark, sf001, source=src, work=work, end=next(last)))
    got = {r.line_no: (r.word, r.n, r.release_ts) for r in out.collect()}
    expected = {r[0]: (r[1], r[2], r[3]) for r in duck(sf001).execute(
        f"SELECT line_no, word, n, release_ts FROM ({sql})").fetchall()}
    assert len(got) == out.count()
    assert got.keys() == expected.keys()
    for line_no, (word, n, release_ts) in got.items():
        e_word, e_n, e_ts = expected[line_no]
        assert (word, n) == (e_word, e_n)
        assert release_ts.replace(tzinfo=None) == e_ts.replace(tzinfo=None) or \
            release_ts.timestamp() == e_ts.timestamp()


def test_live_line_stream_picks_up_new_files(spark, tmp_path):
    watched = tmp_path / "watched"
    watched.mkdir()
    work = str(tmp_path / "job")
    (watched / "a.txt").write_text("one\ntwo\n", encoding="utf-8")
    query = st.start_line_stream(spark, str(watched), work, every="200 milliseconds")
    try:
        query.processAllAvailable()
        (watched / "b.txt").write_text("three\n", encoding="utf-8")
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(r.value for r in spark.read.parquet(f"{work}/out").collect())
    assert got == ["one", "three", "two"]
