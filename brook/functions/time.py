"""Time helpers on epoch milliseconds and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The years 1 to 9999 in UTC.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds (BIGINT) to a TIMESTAMP with millisecond precision.

    Times outside the years 1 to 9999, such as a date typed in place of
    milliseconds, give null.
    """
    col = _col(c)
    return F.when(col.between(FIRST_MS, LAST_MS), F.timestamp_millis(col))


def ts_to_ms(c: Column | str) -> Column:
    """TIMESTAMP to epoch milliseconds."""
    return F.unix_millis(_col(c))


def floor_to(c: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding a millisecond value.

    Floors toward minus infinity, so negative times land in the right interval.
    Null where the start passes the 64-bit minimum.
    """
    col = _col(c).cast("bigint")
    past = F.pmod(F.pmod(col, F.lit(size_ms)) - offset_ms % size_ms, F.lit(size_ms))
    return F.try_subtract(col, past)


def next_boundary(c: Column | str, size_ms: int) -> Column:
    """The first multiple of ``size_ms`` strictly after a millisecond value;
    null where it passes the 64-bit maximum."""
    return F.try_add(floor_to(c, size_ms), F.lit(size_ms).cast("bigint"))
