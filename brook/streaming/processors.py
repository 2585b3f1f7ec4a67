"""Keyed stateful processors for ``transformWithStateInPandas``.

Each keeps its state in the state store (RocksDB), so a restart from the checkpoint
restores it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Spark prepares stateful processors in a separate Python process that may
# not have this package on its path, so the processors travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BoundaryRelease(StatefulProcessor):
    """Per word: hold rows and release each when event time passes its next multiple of ``size_ms``.

    A list holds the rows. There is a timer for the earliest release time; when it fires,
    all rows that are due by then go, ``chunk_rows`` at a time, and the next one is set.
    """

    def __init__(self, size_ms: int, chunk_rows: int = 10_000):
        self.size_ms = size_ms
        self.chunk_rows = chunk_rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", "line_no bigint, n int, release_ms bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for pdf in rows:
            release = (pdf["event_ms"] // self.size_ms + 1) * self.size_ms
            self.held.appendList([
                (None if pd.isna(line_no) else int(line_no), None if pd.isna(n) else int(n), int(at))
                for line_no, n, at in zip(pdf["line_no"], pdf["n"], release)])
            first = min(int(release.min()), first or int(release.min()))
        if first is not None:
            self.handle.registerTimer(first)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now, due, rest, released = timerValues.getCurrentWatermarkInMs(), [], [], False

        def chunk() -> pd.DataFrame:
            lines, counts, release = zip(*due)
            return pd.DataFrame({"line_no": lines, "word": key[0], "n": counts, "release_ms": release})

        for row in self.held.get():
            (due if row[2] <= now else rest).append(tuple(row))
            if len(due) == self.chunk_rows:
                yield chunk()
                due, released = [], True
        if due:
            yield chunk()
        elif not released:
            return
        if rest:
            self.held.put(rest)
            self.handle.registerTimer(min(row[2] for row in rest))
        else:
            self.held.clear()

    def close(self) -> None:
        pass
