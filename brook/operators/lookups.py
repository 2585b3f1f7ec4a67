"""Lookups against external services, done from the executors.

``http_lookup`` calls a service once per distinct key: the keys are
deduplicated (a partial aggregate), each task opens one client and keeps at
most ``max_in_flight`` requests running on a thread pool, every request has
its own timeout, and the answers are joined back to the rows. Failures,
non-200 answers and timeouts give a null body; the rows are never dropped.

The transport is injected: ``client_factory()`` returns an object with
``get(key, timeout_s) -> (status, body)`` and optionally ``close()``, made
once per task.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Semaphore, Thread

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Requests:
    """A task's requests to one client: at most ``most`` are in flight, each given ``timeout_s``.

    A request that its client does not end in time counts as unanswered, but keeps its
    place until it really ends, so a slow service never gets more than ``most`` at once.
    Where no place comes free within the timeout, the service has not answered either.
    """

    def __init__(self, client: object, most: int, timeout_s: float):
        self.client, self.timeout_s, self.places = client, timeout_s, Semaphore(most)

    def body(self, key: object) -> str | None:
        """The body of a 200 answer that comes within the timeout, else null."""
        answers: list[tuple[int, str]] = []

        def request() -> None:
            try:
                answers.append(self.client.get(key, self.timeout_s))
            except Exception:
                return  # a failed request has no body
            finally:
                self.places.release()

        if not self.places.acquire(timeout=self.timeout_s):
            return None
        thread = Thread(target=request, daemon=True)
        thread.start()
        thread.join(self.timeout_s)
        return answers[0][1] if answers and answers[0][0] == 200 else None


def http_lookup(df: DataFrame, key: str, client_factory: Callable[[], object], out: str = "body",
                max_in_flight: int = 20, timeout_s: float = 5.0,
                route: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Attach ``out``, the body the service returns for each row's ``key``.

    ``route`` (with ``partitions``) places keys so that a task talks to one
    shard of a sharded service; by default keys are spread by hash.
    """
    keys = df.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    if route is not None:
        keys = keys.withColumn("_route", route).repartitionById(partitions, F.col("_route")).drop("_route")

    def call(batches):
        client = client_factory()
        try:
            requests = _Requests(client, max_in_flight, timeout_s)
            with ThreadPoolExecutor(max_workers=max_in_flight) as pool:
                for pdf in batches:
                    bodies = list(pool.map(requests.body, pdf["_key"]))
                    yield pd.DataFrame({"_key": pdf["_key"], "_body": bodies})
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    schema = T.StructType([T.StructField("_key", df.schema[key].dataType), T.StructField("_body", T.StringType())])
    answers = keys.mapInPandas(call, schema)
    joined = df.join(answers, df[key] == answers["_key"], "left")
    return joined.select(*[df[c] for c in df.columns], F.col("_body").alias(out))
