"""Periodic runs, conversation repair and the secret ledger on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brook.llm import jobs, periodic_runs, turn_repair
from brook.llm.blob_ledger import RULES, BlobLedger, Rule
from brook.session import new_work_dir


def plain_runs(symbols: list) -> list[tuple[int, int, int]]:
    n, found = len(symbols), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and symbols[end] == symbols[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=400, deadline=None)
@given(st.integers(1, 4).flatmap(lambda size: st.lists(st.integers(1, size), max_size=40)), st.integers(1, 4))
def test_runs_match_all_periods_tried(symbols, times):
    symbols = (symbols * times)[:60]
    assert symbols == [] or periodic_runs.runs_of(symbols) == plain_runs(symbols)
    words = [str(symbol) for symbol in symbols]
    assert periodic_runs.long_runs(words, 5) == [run for run in plain_runs(words) if run[1] >= 5]


def test_runs_of_texts(spark):
    phrase = "all work and no play "
    texts = [None, "", " \t\n", "one two three", phrase * 4 + "today", "la " * 20_000, "a b " * 12, phrase * 4 + "today"]
    rows = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, runs long")
    found = rows.select("doc_id", periodic_runs.find_runs(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert [([tuple(run) for run in r.found.runs], r.found.collapsed) for r in found] == [
        ([], ""), ([], ""), ([], ""), ([], "one two three"), ([(0, 20, 5)], "all work and no play today"),
        ([(0, 20_000, 1)], "la"), ([(0, 12, 1)], "a b"), ([(0, 20, 5)], "all work and no play today"),
    ]
    assert rows.where("false").select(periodic_runs.find_runs(F.col("text"))).count() == 0


# Made-up turns: (conv_id, turn, role, text).
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
    (2, 0, "user", "Hello."), (2, 1, "user", "Anyone?"), (2, 2, "assistant", "Yes, I am"),
    (3, 0, "assistant", " "), (3, 1, None, None),
    (4, None, "user", "Early."), (4, 3, "assistant", "Late."), (4, 3, "assistant", "Late."),
    (5, 0, "tool", "Ran."), (5, 9, "assistant", "Done."),
    (None, 0, "user", "Who am I?"),
]


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(*turn, 7) for turn in TURNS], "conv_id long, turn long, role string, text string, part long")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.summary(turn_repair.repair(turns)).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", "system:Be brief.\nuser:Why?\nassistant:So."),
        2: (0, 0, 0, 1, 1, 3, "KIKK", "user:Hello.\nassistant:\nuser:Anyone?\nassistant:Yes, I am"),
        3: (0, 2, 0, 0, 1, 6, "DD", ""),
        4: (0, 0, 1, 0, 1, 3, "KKD", "user:Early.\nassistant:Late."),
        5: (8, 0, 0, 0, 1, 2, "RK", "user:Ran.\nassistant:Done."),
        None: (0, 0, 0, 0, 0, 2, "KI", "user:Who am I?\nassistant:"),
    }
    assert turn_repair.repair(turns.where("false")).count() == 0


def test_repair_does_not_depend_on_the_parts(spark):
    random.seed(4)
    made = [(conv, turn, random.choice(["system", "user", "user", "assistant", "tool"]), random.choice(["", "Yes.", f"No {turn}.", f"cut {turn}"]))
            for conv in range(30) for turn in range(40)]
    turns = spark.createDataFrame(made, "conv_id long, turn long, role string, text string")
    whole, split = (sorted(turn_repair.summary(turn_repair.repair(turns, size)).collect()) for size in (4096, 7))
    assert whole == split and len(whole) == 30


def test_long_conversations_keep_little_undecided():
    found = turn_repair.Survivors(turn_repair.START)
    for _ in range(10_000):
        for kind in "uaUa-":
            found.take(kind)
    assert max(len(found._path(node)) for _, _, node in found.best.values()) < 10


# Credentials made up for the test.
KEY = "AKIA" + "X7" * 8
VERSIONS = [
    ("a.txt", 1, f"key {KEY}"), ("a.txt", 2, "clean"), ("b.txt", 1, f"key {KEY}"), ("b.txt", 1, f"key {KEY}"),
    ("c.txt", 1, None), ("d.txt", 1, ""), (None, None, 'é Token = "abcdef" ' + "0a" * 12), ("e.txt", 1, "passwd:token:abcdefgh"),
]


def test_ledger_scans_only_what_is_new(spark):
    versions = spark.createDataFrame([(*v, "x") for v in VERSIONS], "path string, commit int, text string, rules string")
    ledger = BlobLedger(spark, new_work_dir(spark, "ledger"))
    assert ledger.unseen(versions).count() == 5
    found = ledger.scan(versions)
    assert found.columns == ["path", "commit", "rules", "blob", "found"]
    spans = sorted(((r.path or "", r.commit or 0), [tuple(s) for s in r.found]) for r in found.collect())
    key = [("access", 4, 24)]
    assert spans == [(("", 0), [("assign", 2, 17), ("hex", 19, 43)]), (("a.txt", 1), key), (("a.txt", 2), []), (("b.txt", 1), key),
                     (("b.txt", 1), key), (("c.txt", 1), []), (("d.txt", 1), []), (("e.txt", 1), [])]
    assert ledger.unseen(versions).count() == 0
    moved = spark.createDataFrame([("new.txt", 3, f"key {KEY}"), ("new.txt", 4, "password=hunter22")], "path string, commit int, text string")
    assert [r.text for r in ledger.unseen(moved).collect()] == ["password=hunter22"]
    # A new version of a rule is one more pair for every blob, and its findings replace the old ones.
    changed = (*RULES[:1], Rule("access", "AKIA[A-Z0-9]+", least=30, version=2), *RULES[2:])
    assert {tuple(r.rules) for r in ledger.unseen(versions, changed).collect()} == {("access/2",)}
    assert ledger.scan(versions.where("commit = 1"), changed).where("size(found) > 0").count() == 0
    assert ledger.scan(moved.where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_secrets_of_documents(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    patterns = {
        "assign": (r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24),
    }
    want = []
    for row in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist():
        spans = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, value, least)) in enumerate(patterns.items())
                       for m in re.finditer(pattern, row["text"] or "") if len(m[value]) >= least)
        counts = [sum(i == kind for _, kind, _ in spans) for i in range(3)]
        want.append((row["doc_id"], *counts, hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest()))
    key = lambda row: (row[0] is None, row)
    assert sorted((tuple(r)[:5] for r in jobs.secret_spans(spark, folder).collect()), key=key) == sorted(want, key=key)
    assert sum(row[1] for row in want) > 0
