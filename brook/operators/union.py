"""Merging streams of the same record type, and mapping two types into one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """All rows of frames with the same columns and types, repeats kept.

    Raises when a frame's schema differs from the first (by name and type),
    instead of letting a positional union mix columns up.
    """
    first = frames[0]
    want = [(f.name, f.dataType) for f in first.schema.fields]
    out = first
    for other in frames[1:]:
        got = [(f.name, f.dataType) for f in other.schema.fields]
        if sorted(got, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
            raise ValueError(f"cannot union {got} with {want}")
        out = out.unionByName(other)
    return out


def connect_map(left: DataFrame, right: DataFrame, left_fn: Callable[[DataFrame], DataFrame],
                right_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map each input with its own function into one output type, then merge."""
    return union_all(left_fn(left), right_fn(right))
