"""Items that occur together in sets, counted pair by pair.

A set of k items holds k * (k - 1) / 2 pairs, so a few large sets would become very
many rows. Here each task holds its sets as numbers and adds up an item's pairs at
once; only sums leave it, and Spark adds those of different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.operators.scan import partitions_for, table_bytes

# Bytes of input tables to a task, pairs looked at together, and rows given to Spark together.
TASK_BYTES, PAIRS, ROWS = 128 << 20, 1 << 22, 1 << 17


def _sums(items: np.ndarray, weights: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """The different items, numbered below ``kinds``, and the total weight of each."""
    if len(items) < kinds // 8:
        found, place = np.unique(items, return_inverse=True)
        return found, np.bincount(place, weights)
    totals = np.bincount(items, weights, kinds)
    found = np.flatnonzero(totals)
    return found, totals[found]


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes: dict = {}
    items, sizes, weights, kind = [], [], [], None
    for batch in batches:
        sets = batch.column(0)
        kind = sets.type.value_type
        coded = sets.flatten().dictionary_encode()
        numbers = np.array([codes.setdefault(x, len(codes)) for x in coded.dictionary.to_pylist()], dtype=np.int32)
        items.append(numbers[coded.indices.to_numpy()])
        sizes.append(sets.value_lengths().to_numpy())
        weights.append(batch.column(1).to_numpy())
    if not codes:
        return
    names = pa.array(list(codes), kind)
    item, size, weight = np.concatenate(items), np.concatenate(sizes), np.concatenate(weights).astype(np.float64)
    del items
    ends, owner = np.cumsum(size, dtype=np.int64), np.repeat(np.arange(len(size), dtype=np.int32), size)
    by_item = np.argsort(item, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(item, minlength=len(codes)))])

    def batch_of(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        first = np.repeat([code for code, _, _ in found], [len(others) for _, others, _ in found])
        second, total = (np.concatenate([f[i] for f in found]) for i in (1, 2))
        return pa.RecordBatch.from_arrays(
            [names.take(pa.array(first)), names.take(pa.array(second)), pa.array(total.astype(np.int64))], ["first", "second", "weight"])

    found, rows = [], 0
    for code in range(len(codes)):
        places = by_item[bounds[code]:bounds[code + 1]]
        later = ends[owner[places]] - places - 1  # items after this one in its set
        cuts = np.flatnonzero(np.diff(np.cumsum(later) // PAIRS)) + 1
        for at, count in zip(np.split(places, cuts), np.split(later, cuts)):
            starts = at + 1 - (np.cumsum(count) - count)
            others = item[np.repeat(starts, count) + np.arange(count.sum())]
            if len(others):
                found.append((code, *_sums(others, np.repeat(weight[owner[at]], count), len(codes))))
                rows += len(found[-1][1])
            if rows >= ROWS:
                yield batch_of(found)
                found, rows = [], 0
    if found:
        yield batch_of(found)


def pair_weights(sets: DataFrame, items: str, weight: str) -> DataFrame:
    """Every two items that share a set: (first, second, weight), the total weight of those sets.

    ``items`` is an array column without nulls or repeats, sorted, so each pair comes once, in
    that order; ``weight`` is a whole number above 0.
    """
    kind = sets.schema[items].dataType.elementType.simpleString()
    tasks = max(sets.sparkSession.sparkContext.defaultParallelism, partitions_for(table_bytes(sets) or 0, TASK_BYTES))
    dealt = sets.select(items, weight).repartition(tasks)
    sums = dealt.mapInArrow(_pair_sums, f"first {kind}, second {kind}, weight bigint")
    # A task gives a pair once or a few times, so nothing is gained by adding up before the shuffle.
    return sums.repartition("first", "second").groupBy("first", "second").agg(F.sum("weight").alias("weight"))
