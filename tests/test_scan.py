"""The ordered running scan against a brute force, over random inputs and
partition counts (results must not depend on how the rows are split)."""

from __future__ import annotations

import heapq

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brook.operators.scan import Agg, running

AGGS = [
    Agg("sum", "v", "s"), Agg("count", None, "c"), Agg("max", "v", "mx"), Agg("min", "v", "mn"),
    Agg("first", "v", "f"), Agg("last", "v", "l"), Agg("max_before", "seq", "mb"), Agg("top", "v", "t", n=3),
]


def brute(rows, keyed):
    state = {}
    out = {}
    for k, v, seq in sorted(rows, key=lambda r: r[2]):
        key = k if keyed else None
        s = state.setdefault(key, {"s": 0, "c": 0, "mx": None, "mn": None, "f": v, "l": None, "mb": None, "t": []})
        mb = s["mb"]
        s["s"] += v or 0
        s["c"] += 1
        if v is not None:
            s["mx"] = v if s["mx"] is None else max(s["mx"], v)
            s["mn"] = v if s["mn"] is None else min(s["mn"], v)
            s["l"] = v
            s["t"] = heapq.nlargest(3, s["t"] + [v])
        out[seq] = (s["s"], s["c"], s["mx"], s["mn"], s["f"], s["l"], mb, list(s["t"]))
        s["mb"] = seq if s["mb"] is None else max(s["mb"], seq)
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=300,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, partitions=st.integers(1, 9), keyed=st.booleans())
def test_scan_matches_brute_force(spark, rows, partitions, keyed):
    data = [(k, v, i) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, v int, seq long")
    got = {
        r.seq: (r.s, r.c, r.mx, r.mn, r.f, r.l, r.mb, list(r.t))
        for r in running(df, ["k"] if keyed else [], ["seq"], AGGS, partitions=partitions).collect()
    }
    assert got == brute(data, keyed)


session_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "a", None]), st.integers(0, 400)), min_size=1, max_size=250,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=session_rows, partitions=st.integers(1, 9), keyed=st.booleans(), gap=st.integers(0, 12))
def test_session_starts_match_brute_force(spark, rows, partitions, keyed, gap):
    data = [(k, t, i) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, seq long")
    got = {
        r.seq: r.start
        for r in running(df, ["k"] if keyed else [], ["t", "seq"], [Agg("session", "t", "start", n=gap)],
                         partitions=partitions).collect()
    }
    expected, last = {}, {}
    for k, t, seq in sorted(data, key=lambda r: (r[1], r[2])):
        key = k if keyed else None
        prev = last.get(key)
        start = t if prev is None or t - prev[0] > gap else prev[1]
        last[key] = (t, start)
        expected[seq] = start
    assert got == expected
