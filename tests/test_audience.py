"""Jobs on what activities lead to, against their reference SQL."""

from __future__ import annotations

import pytest

from brook.operators.scan import running
from brook.plans import audience
from tests.oracle import assert_same

CASES = [
    (audience.activity_sales_attribution, audience.ACTIVITY_SALES_ATTRIBUTION_SQL),
    (audience.activity_peak_audience, audience.ACTIVITY_PEAK_AUDIENCE_SQL),
    (audience.related_activities, audience.RELATED_ACTIVITIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, odd_dir, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001)
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_peak_takes_each_millisecond_as_a_whole(spark, tmp_path, monkeypatch):
    """One user leaves as another comes: no more than two are ever there, and the log is shuffled unsummed."""
    rows = [("A", "x", "view", 0), ("A", "x", None, 0), ("B", "x", "join", 1000), ("A", "x", " EXIT", 2000), ("A", "x", "view", 2000),
            ("C", "x", "join", 2000), ("D", "y", "exit", 5), ("D", "y", "view", 5), ("E", "z", "view", 7)]
    spark.createDataFrame(rows, "uid string, activity_id string, event_type string, event_ms long").write.parquet(f"{tmp_path}/activity_logs.parquet")
    scanned = []
    monkeypatch.setattr(audience, "running", lambda df, *rest: scanned.append(df) or running(df, *rest))
    assert sorted(map(tuple, audience.activity_peak_audience(spark, str(tmp_path)).collect())) == [("x", 2, 1000), ("z", 1, 7)]
    assert "Aggregate" not in scanned[0]._jdf.queryExecution().optimizedPlan().toString()
