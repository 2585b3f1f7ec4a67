"""Ordered folds: any function of the caller, cut anywhere, equals a plain loop."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brook.operators.fold import Fold, fold
from brook.operators.scan import partitions_for
from brook.plans import activity

SMOOTH = activity.smoothing(0.25)
# The last two words and the number of rows: it has no merge, so it can only go forward.
LAST_TWO = Fold("words array<string>, n int", ("word", "amount"), lambda w, a: ([w], 1), lambda s, w, a: ([*s[0], w][-2:], s[1] + 1))
ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", None]), st.sampled_from(["x", "y", None]), st.integers(0, 99)), max_size=120)


@pytest.mark.parametrize("how", [SMOOTH, LAST_TWO], ids=["mergeable", "forward only"])
@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, partitions=st.integers(1, 7), keyed=st.booleans())
def test_fold_matches_a_loop(spark, how, rows, partitions, keyed):
    made = [(key, word, float(amount), i) for i, (key, word, amount) in enumerate(rows)]
    table = spark.createDataFrame(made, "key string, word string, amount double, at long")
    states, want = {}, {}
    for key, word, amount, at in made:
        values = [{"word": word, "amount": amount}[name] for name in how.reads]
        key = key if keyed else 0
        states[key] = how.step(states[key], *values) if key in states else how.start(*values)
        want[at] = states[key]
    got = {r["at"]: tuple(r)[4:] for r in fold(table, ["key"] if keyed else [], ["at"], how, partitions).collect()}
    assert set(got) == set(want)
    for at in want:
        assert got[at] == (want[at] if how is LAST_TWO else pytest.approx(want[at]))


def test_job_takes_the_callers_function(spark, sf001):
    largest = Fold("smoothed double", ("amount",), lambda a: (a,), lambda s, a: (max(s[0], a),), merge=lambda b, s: (max(b[0], s[0]),))
    found = activity.province_smoothed_payments(spark, sf001, how=largest).select("province", "smoothed").collect()
    assert sorted(found) == sorted(activity.running_max(spark, sf001).select("province", "amount_max").collect())


def test_partitions_grow_slower_than_large_inputs():
    gigabyte, target = 1 << 30, 64 << 20
    assert [partitions_for(n * gigabyte, target) for n in (0, 1, 64, 1024, 100 * 1024)] == [0, 16, 1024, 4096, 40960]
