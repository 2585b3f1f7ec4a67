"""Sinks: the external hash store written from executors, and replays of the upsert table."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from brook.session import new_work_dir
from brook.sinks.writer import TaskLog, stream_writer, write_partitions


class FileHashClient:
    """Made up for the test: a hash store whose HSET calls land as JSON lines
    in a shared folder, one file per client."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.fh = open(self.path, "a", encoding="utf-8")

    def hset(self, name, key, value):
        self.fh.write(json.dumps([name, key, value]) + "\n")

    def close(self):
        self.fh.close()


def _store_content(folder: str) -> dict:
    content = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            for line in fh:
                hash_name, key, value = json.loads(line)
                content[(hash_name, key)] = value
    return content


class CallLog:
    """A writer that notes its calls in a file of its own; it fails on a row called "broken"."""

    def __init__(self, folder: str, task: int, attempt: int):
        self.path = os.path.join(folder, f"{task}-{attempt}-{uuid.uuid4().hex}")

    def note(self, call: str) -> None:
        with open(self.path, "a", encoding="utf-8") as file:
            file.write(call + "\n")

    def open(self, schema) -> None:
        self.note("open " + ",".join(schema.names))

    def write(self, batch) -> None:
        if (batch.iloc[:, 0] == "broken").any():
            raise ValueError("broken row")
        self.note("write")

    def close(self, error) -> None:
        self.note(f"close {type(error).__name__}")


def _calls(folder: str) -> list[list[str]]:
    return [open(os.path.join(folder, f), encoding="utf-8").read().splitlines() for f in os.listdir(folder)]


def test_writer_opens_and_closes_once_a_task(spark):
    log, out = new_work_dir(spark, "calls"), new_work_dir(spark, "received")
    rows = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "name string").repartition(2)
    write_partitions(rows, lambda task, attempt: CallLog(log, task, attempt), out)
    assert sorted(str(r["name"]) for r in spark.read.parquet(out).collect()) == ["None", "a", "a", "b"]
    assert {r["writer"] for r in spark.read.parquet(out).collect()} <= {0, 1}
    for calls in _calls(log):
        assert calls[0] == "open name" and calls[-1] == "close NoneType"
        assert set(calls[1:-1]) <= {"write"}


def test_writer_closes_on_failure(spark):
    log, out = new_work_dir(spark, "calls"), new_work_dir(spark, "received")
    rows = spark.createDataFrame([("broken",)], "name string").coalesce(1)
    with pytest.raises(Exception, match="broken row"):
        write_partitions(rows, lambda task, attempt: CallLog(log, task, attempt), out)
    assert all(calls[-1] == "close ValueError" for calls in _calls(log))


def test_writer_on_a_stream(spark, sf001):
    from brook.streaming.runner import run_available_now, table_stream

    out = new_work_dir(spark, "stream-writer")
    stream = table_stream(spark, sf001, "order_lines")
    run_available_now(stream_writer(stream, TaskLog, out), new_work_dir(spark, "stream-writer-checkpoint"))
    got = spark.read.parquet(out).drop("writer", "batch")
    src = spark.read.parquet(f"{sf001}/order_lines.parquet")
    assert sorted(map(repr, got.select(*src.columns).collect())) == sorted(map(repr, src.collect()))


def test_enrich_fixed_keeps_unmatched(spark):
    from brook.operators.joins import enrich_fixed

    facts = spark.createDataFrame([(1, "c1"), (2, "c2"), (3, None)], "id int, cid string")
    dims = spark.createDataFrame([("c1", "phones")], "cid string, name string")
    got = {r.id: r.name for r in enrich_fixed(facts, dims, "cid", ["name"]).collect()}
    assert got == {1: "phones", 2: None, 3: None}
