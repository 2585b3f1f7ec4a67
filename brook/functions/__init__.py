"""Column expressions shared by the operators and jobs."""

from brook.functions.text import (
    cents,
    decode_utf8,
    java_split,
    nfkc,
    normalize_label,
    parse_int,
    strip_space,
)
from brook.functions.time import floor_to, ms_to_ts, next_boundary, ts_to_ms

__all__ = [
    "cents",
    "decode_utf8",
    "floor_to",
    "java_split",
    "ms_to_ts",
    "next_boundary",
    "nfkc",
    "normalize_label",
    "parse_int",
    "strip_space",
    "ts_to_ms",
]
