"""Watermarks and late rows, replayed over a table in arrival order.

A bounded-disorder watermark after a row is the largest event time seen so
far minus the allowed disorder. A row is late for a window operator when
its window had already closed before the row arrived: its window end is at
most the largest event time among strictly earlier rows minus the disorder.
A row behind the watermark whose window is still open is on time.

The running maximum over the whole table uses the range-partitioned scan,
so no step holds more than one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.operators.scan import Agg, running


def with_watermark(df: DataFrame, event_ms: str, order: list[Column | str], delay_ms: int,
                   out: str = "watermark_ms", keys: list[str] | None = None) -> DataFrame:
    """Watermark after each row: max event time up to and including it, minus
    ``delay_ms``, minus 1 (the last millisecond that is surely complete)."""
    scanned = running(df, keys or [], order, [Agg("max", event_ms, "_max_ms")])
    return scanned.withColumn(out, F.col("_max_ms") - delay_ms - 1).drop("_max_ms")


def with_max_before(df: DataFrame, event_ms: str, order: list[Column | str],
                    out: str = "max_before_ms", keys: list[str] | None = None) -> DataFrame:
    """Largest event time among strictly earlier rows (null for the first row)."""
    return running(df, keys or [], order, [Agg("max_before", event_ms, out)])


def mark_late(df: DataFrame, event_ms: str, order: list[Column | str], window_end_ms: Column,
              delay_ms: int, out: str = "late", keys: list[str] | None = None) -> DataFrame:
    """Add boolean ``late``: the row's window closed before it arrived.

    ``window_end_ms`` is the end of the window (or timer boundary) the row
    belongs to. With ``keys`` the event-time clock is per key, otherwise
    global as with a single watermark.
    """
    scanned = with_max_before(df, event_ms, order, "_max_before", keys)
    late = F.coalesce(window_end_ms <= F.col("_max_before") - delay_ms, F.lit(False))
    return scanned.withColumn(out, late).drop("_max_before")
