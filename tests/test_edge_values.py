"""Values at the edges: odd numbers, times and line ends, and clients that never answer."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from brook.functions.text import parse_int
from brook.functions.time import floor_to, ms_to_ts, next_boundary
from brook.operators.iterate import iterate_until, subtract_until_nonpositive
from brook.operators.lookups import http_lookup
from brook.operators.resource import map_opened
from brook.plans import activity, orders, streams

LARGEST = 2**63 - 1


def test_numbers_before_a_line_break_are_no_numbers(spark):
    df = spark.createDataFrame([("4",), ("4\r",), ("4\n",), ("+4",)], "t string")
    assert [r[0] for r in df.select(parse_int("t")).collect()] == [4, None, None, 4]


def test_windows_of_very_large_times_are_exact(spark):
    values = [20260302302994999, 4999, 5000, -1, LARGEST, -LARGEST - 1]
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = [tuple(r) for r in df.select(floor_to("ms", 5000), next_boundary("ms", 5000)).collect()]
    want = [(v - v % 5000, v - v % 5000 + 5000) for v in values]
    assert got == [(a if a >= -(2**63) else None, b if a >= -(2**63) and b <= LARGEST else None) for a, b in want]
    assert [r[0] is None for r in df.select(ms_to_ts("ms").cast("string")).collect()] == [True, False, False, False, True, True]


def test_subtraction_of_the_largest_number(spark):
    df = spark.createDataFrame([(v,) for v in (LARGEST, 10, 3, 0, -2, -LARGEST - 1)], "v long")
    got = [(r["v"], r["result"], r["rounds"]) for r in subtract_until_nonpositive(df, "v", 3).collect()]
    assert got == [(LARGEST, -2, LARGEST // 3 + 1), (10, -2, 4), (3, 0, 1), (0, -3, 1), (-2, -5, 1)]


def test_unfinished_and_null_rows_stay_in_the_loop(spark):
    df = spark.createDataFrame([(1,), (100,), (None,)], "v long")
    out = iterate_until(df, lambda d: d.withColumn("v", F.col("v") - 3), F.col("v") <= 0, max_rounds=4)
    assert {(r["v"], r["finished"]) for r in out.collect()} == {(-2, True), (88, False), (None, False)}


def test_text_lines_keep_carriage_returns(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\rtwo\r\nthree\n")
    assert [r["value"] for r in streams.text_scan(spark, str(tmp_path)).collect()] == ["one\rtwo\r", "three"]


class SilentClient:
    """Made up for the test: never answers for one key and ignores the timeout."""

    def get(self, key, timeout_s):
        if key == "silent":
            time.sleep(60)
        return 200, key


def test_lookup_timeout_is_enforced(spark):
    df = spark.createDataFrame([("silent",), ("a",)], "uid string")
    began = time.time()
    assert dict(map(tuple, http_lookup(df, "uid", SilentClient, timeout_s=1).collect())) == {"silent": None, "a": "a"}
    assert time.time() - began < 30


def test_resource_opens_and_closes_once_a_task(spark, tmp_path):
    log = str(tmp_path)

    def opened():
        import tempfile

        return tempfile.NamedTemporaryFile("w", dir=log, delete=False, suffix=".opened")

    def use(file, batch):
        file.write(f"{len(batch)} ")
        return batch

    df = spark.range(0, 1000, 1, 3)
    assert map_opened(df, opened, use, df.schema, close=lambda file: (file.write("closed"), file.close())).count() == 1000
    files = [p.read_text() for p in tmp_path.iterdir()]
    assert len(files) == 3 and all(text.count("closed") == 1 and text.endswith("closed") for text in files)


def test_amounts_round_half_up(spark, sf001):
    got = orders.map_with_resource(spark, sf001).where("price is not null and quantity is not null")
    assert got.where("line_cents <> cast(round(cast(price as decimal(20,6)) * 100) as bigint) * quantity").count() == 0


@pytest.fixture(scope="module")
def repeats(spark, tmp_path_factory):
    """Made-up activity rows, each of them forty times."""
    folder = str(tmp_path_factory.mktemp("repeats"))
    rows = spark.range(0, 8000).selectExpr(
        "concat('u', (id div 40) % 100) as uid", "'a' as activity_id", "'pay' as event_type", "id div 40 as event_ms",
        "timestamp_millis(id div 40) as arrival_ts", "'p' as province", "concat('c', id div 40) as city", "cast((id div 40) % 150 as double) as amount",
    )
    rows.repartition(7).write.parquet(f"{folder}/activity_logs.parquet")
    return folder


def test_repeated_rows_are_counted_in_one_order(spark, repeats):
    got = sorted((r["events"], r["users"]) for r in activity.activity_user_event_counts(spark, repeats).collect())
    assert got == [(i + 1, min(i // 40 + 1, 100)) for i in range(8000)]


def test_repeated_rows_keep_the_holder(spark, repeats):
    for job, later in ((activity.running_max_by_earliest, False), (activity.running_max_by_latest, True)):
        want, best = [], (-1.0, "")
        for i in range(200):
            amount = float(i % 150)
            if amount > best[0] or later and amount == best[0]:
                best = (amount, f"c{i}")
            want += [best] * 40
        assert sorted((r["amount"], r["city"]) for r in job(spark, repeats).collect()) == sorted(want)


def test_distinct_users_do_not_depend_on_partitions(spark, repeats):
    found = activity.activity_distinct_users_approx(spark, repeats).collect()
    assert [(r["users"], r["events"]) for r in found] == [(100.0, 8000)]
