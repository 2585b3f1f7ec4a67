"""The service lookup operator with a fake transport built in the test."""

from __future__ import annotations

import threading
import time
from concurrent.futures import ThreadPoolExecutor

from brook.operators.lookups import _Requests, http_lookup


class FakeClient:
    """Made up for the test: answers by key, fails, times out or returns 500,
    and reports how many of its requests were in flight at once."""

    def __init__(self):
        self.lock = threading.Lock()
        self.now = 0

    def get(self, key, timeout_s):
        with self.lock:
            self.now += 1
            seen = self.now
        try:
            time.sleep(0.02)
            if key == "boom":
                raise ConnectionError("refused")
            if key == "slow":
                raise TimeoutError("no answer within the timeout")
            if key == "broken":
                return 500, "error page"
            if key == "missing":
                return 404, None
            return 200, f"profile of {key}|{seen}"
        finally:
            with self.lock:
                self.now -= 1


def test_lookup_bodies_failures_and_bound(spark):
    keys = ["u1", "u2", "boom", "slow", "broken", "missing", None, "u1"] + [f"x{i}" for i in range(200)]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row long, uid string")
    out = {r.row: r.body for r in http_lookup(df, "uid", FakeClient, max_in_flight=4).collect()}
    assert len(out) == len(keys)
    peaks = []
    for i, k in enumerate(keys):
        if k is None or k in ("boom", "slow", "broken", "missing"):
            assert out[i] is None
        else:
            body, seen = out[i].split("|")
            assert body == f"profile of {k}"
            peaks.append(int(seen))
    assert max(peaks) <= 4


def test_client_that_ignores_the_timeout_never_has_more_requests():
    """Made up for the test: every answer takes five times the timeout."""

    class SlowClient(FakeClient):
        peak = 0

        def get(self, key, timeout_s):
            with self.lock:
                self.now += 1
                self.peak = max(self.peak, self.now)
            time.sleep(5 * timeout_s)
            with self.lock:
                self.now -= 1
            return 200, "too late"

    client = SlowClient()
    requests = _Requests(client, 3, 0.02)
    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(requests.body, range(40))) == [None] * 40
    assert client.peak == 3
