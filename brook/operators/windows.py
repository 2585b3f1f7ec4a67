"""Time and count windows.

Time windows are half-open and aligned to the epoch. Windows over epoch
milliseconds use integer arithmetic (exact, also before 1970); tumbling and
sliding windows over timestamps use Spark's ``window``; sessions use the
range-partitioned ordered scan so that hot keys are split. Aggregation after
windowing is a normal ``groupBy``, so partial aggregation runs before the
shuffle and a hot key costs one row per task, not all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.functions.time import floor_to, ms_to_ts, ts_to_ms
from brook.operators.scan import Agg, running


def _window_end(start: str, size_ms: int) -> Column:
    """A window's end; null where it passes the 64-bit maximum."""
    return F.try_add(F.col(start), F.lit(size_ms).cast("bigint"))


def tumbling_ms(df: DataFrame, ms_col: str, size_ms: int,
                start: str = "window_start_ms", end: str = "window_end_ms") -> DataFrame:
    """Assign each row its tumbling window [k*size, (k+1)*size) of ``ms_col``."""
    return df.withColumn(start, floor_to(ms_col, size_ms)).withColumn(end, _window_end(start, size_ms))


def sliding_ms(df: DataFrame, ms_col: str, size_ms: int, slide_ms: int,
               start: str = "window_start_ms", end: str = "window_end_ms") -> DataFrame:
    """One row per (row, window) for windows [k*slide, k*slide + size).

    ``size_ms`` must be a multiple of ``slide_ms``; each row lands in
    ``size / slide`` windows.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    copies = size_ms // slide_ms
    last_start = floor_to(ms_col, slide_ms)
    offsets = F.sequence(F.lit(0), F.lit(copies - 1))
    return (
        df.withColumn("_k", F.explode(offsets))
        .withColumn(start, F.try_subtract(last_start, (F.col("_k") * slide_ms).cast("bigint")))
        .withColumn(end, _window_end(start, size_ms))
        .drop("_k")
    )


def tumbling_ts(df: DataFrame, ts_col: str, size: str) -> DataFrame:
    """Add ``window_start`` / ``window_end`` timestamps of a tumbling window."""
    w = F.window(ts_col, size)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")) \
        .withColumn("window_end", F.col("_w.end")).drop("_w")


def sliding_ts(df: DataFrame, ts_col: str, size: str, slide: str) -> DataFrame:
    """One row per (row, window) for sliding windows of timestamps."""
    w = F.window(ts_col, size, slide)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")) \
        .withColumn("window_end", F.col("_w.end")).drop("_w")


def sessions_ms(df: DataFrame, keys: list[str], ms_col: str, gap_ms: int, aggs: list[Column],
                start: str = "session_start_ms", end: str = "session_end_ms") -> DataFrame:
    """Sessions per key over a millisecond time: consecutive rows (in time
    order) at most ``gap_ms`` apart share a session, which ends ``gap_ms``
    after its last row. With no keys, the whole table is one sequence.

    Spark's batch ``session_window`` sends all rows of a key to one task;
    here one range-partitioned scan marks each row's session start (a session
    crossing a partition boundary is joined through the carry), so a hot key
    is split across tasks, and the per-session aggregation is partial before
    its shuffle. ``ms_col`` must not be null.
    """
    marked = running(df, keys, [F.col(ms_col).asc()], [Agg("session", ms_col, start, n=gap_ms)])
    return (
        marked.groupBy(*keys, start)
        .agg(*aggs, F.max(ms_col).alias("_last_ms"))
        .withColumn(end, F.col("_last_ms") + gap_ms)
        .drop("_last_ms")
    )


def session_ts(df: DataFrame, keys: list[str], ts_col: str, gap_ms: int,
               aggs: list[Column]) -> DataFrame:
    """Sessions per key over a timestamp with a gap of ``gap_ms`` milliseconds,
    as ``sessions_ms`` with ``session_start`` / ``session_end`` timestamps."""
    with_ms = df.withColumn("_ts_ms", ts_to_ms(ts_col))
    out = sessions_ms(with_ms, keys, "_ts_ms", gap_ms, aggs, "_s_ms", "_e_ms")
    return out.withColumn("session_start", ms_to_ts("_s_ms")).withColumn(
        "session_end", ms_to_ts("_e_ms")).drop("_s_ms", "_e_ms")


def count_windows(df: DataFrame, keys: list[str], order: list[Column | str], size: int,
                  aggs: list[Column], index_col: str = "window_index") -> DataFrame:
    """Windows of ``size`` consecutive rows per key (all rows if ``keys`` is empty).

    Rows are numbered 0, 1, 2, ... per key in ``order``; rows with the same
    ``i // size`` form a window. Only complete windows are returned.
    """
    numbered = running(df, keys, order, [Agg("count", None, "_n")])
    grouped = numbered.withColumn(index_col, F.floor((F.col("_n") - 1) / size).cast("bigint"))
    return (
        grouped.groupBy(*keys, index_col)
        .agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        .where(F.col("_rows") == size)
        .drop("_rows")
    )
