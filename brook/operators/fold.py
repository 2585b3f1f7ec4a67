"""Ordered folds with the caller's own function.

``fold`` adds to every row the state that its key has after it: ``start`` makes it from
the key's first row, and ``step`` takes in each next one. A fold that can only go forward
reads each key as one stream, in one task. Where the caller also says how to ``merge``
the states of two stretches, the rows are cut evenly, whatever their keys: every task
folds its own stretch, and the stretches of a key are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from brook.operators.scan import scan_partitions, sort_exprs
from brook.session import new_work_dir, shuffle_partitions


@dataclass(frozen=True)
class Fold:
    """What to fold: ``reads`` names the columns whose values ``start(*values)`` and
    ``step(state, *values)`` get; both return the state as a tuple with the columns of
    ``schema``. Missing values are None.

    ``merge(before, state)`` is optional. It returns what a state would be, had its
    stretch of rows come after those that led to ``before``.
    """

    schema: str
    reads: tuple[str, ...]
    start: Callable[..., tuple]
    step: Callable[..., tuple]
    merge: Callable[[tuple, tuple], tuple] | None = None


def _scan(keys: list[str], how: Fold, fields: list[T.StructField]):
    """Fold sorted rows, carrying the state from batch to batch."""
    types = [to_arrow_type(f.dataType) for f in fields]

    def scan(batches):
        from pyspark import TaskContext

        part, row, first, open_key, state = TaskContext.get().partitionId(), 0, None, None, None
        for batch in batches:
            states, heads = [], []
            columns = [batch.column(name).to_pylist() for name in (*keys, *how.reads)]
            for values in zip(*columns) if columns else [()] * batch.num_rows:
                key, values = values[: len(keys)], values[len(keys):]
                state = how.step(state, *values) if key == open_key else how.start(*values)
                open_key, first = key, key if first is None else first
                states.append(state)
                heads.append(key == first)
            added = [pa.array(column, kind) for column, kind in zip(zip(*states), types)] if states else [pa.array([], t) for t in types]
            place = [pa.array([part] * len(states), pa.int32()), pa.array(range(row, row + len(states)), pa.int64()), pa.array(heads, pa.bool_())]
            row += len(states)
            names = [*batch.schema.names, *[f.name for f in fields], "_part", "_row", "_head"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added, *place], names=names)

    return scan


def _merger(how: Fold, fields: list[T.StructField]):
    """Join rows' states with ``_before``, the state of their key at the end of the stretch before."""
    names, types = [f.name for f in fields], [to_arrow_type(f.dataType) for f in fields]

    def merge(batches):
        for batch in batches:
            before = [tuple(state.values()) for state in batch.column("_before").to_pylist()]
            own = zip(*[batch.column(name).to_pylist() for name in names])
            merged = list(zip(*[how.merge(b, s) for b, s in zip(before, own)])) or [[]] * len(names)
            kept = [name for name in batch.schema.names if name not in (*names, "_before")]
            columns = [batch.column(name) for name in kept] + [pa.array(column, kind) for column, kind in zip(merged, types)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *names])

    return merge


def _carries(ends: list, how: Fold) -> list[tuple]:
    """For each stretch whose first key began earlier, that key's state before it.

    ``ends`` has a row a stretch: its number, its first and last key, and its last state.
    """
    found, key, state = [], None, None
    for end in sorted(ends, key=lambda end: end["_part"]):
        last = tuple(end["state"])
        if key is not None and key == end["first"]:
            found.append((end["_part"], state))
            if end["first"] == end["last"]:
                last = how.merge(state, last)
        key, state = end["last"], last
    return found


def fold(df: DataFrame, keys: list[str], order: list[Column | str], how: Fold, partitions: int | None = None) -> DataFrame:
    """``df`` with the columns of ``how.schema``: the state of the row's key after it.

    Null keys are a key like any other. Rows that tie in ``order`` should be alike.
    Column names that start with an underscore are reserved.
    """
    spark, fields = df.sparkSession, T.StructType.fromDDL(how.schema).fields
    place = T.StructType.fromDDL("_part int, _row bigint, _head boolean").fields
    schema = T.StructType([*df.schema.fields, *fields, *place])
    sort, scan = sort_exprs(keys, order), _scan(keys, how, fields)
    out = [*df.columns, *[f.name for f in fields]]
    if how.merge is None:
        dealt = df.repartition(partitions or shuffle_partitions(spark), *keys) if keys else df.coalesce(1)
        return dealt.sortWithinPartitions(*sort).mapInArrow(scan, schema).select(*out)
    ranged = df.repartitionByRange(partitions or scan_partitions(df), *sort).sortWithinPartitions(*sort)
    # Written once: run again, the same range exchange may cut the rows elsewhere.
    path = new_work_dir(spark, "ordered-fold")
    ranged.mapInArrow(scan, schema).write.mode("overwrite").parquet(path)
    local = spark.read.schema(schema).parquet(path)
    key, state = F.struct(F.lit(0), *keys), F.struct(*[f.name for f in fields])
    # One row for each partition comes to the driver.
    ends = local.groupBy("_part").agg(F.min_by(key, "_row").alias("first"), F.max_by(key, "_row").alias("last"), F.max_by(state, "_row").alias("state"))
    carry = T.StructType([T.StructField("_part", T.IntegerType()), T.StructField("_before", T.StructType(fields))])
    carries = spark.createDataFrame(_carries(ends.collect(), how), carry)
    joined = local.join(F.broadcast(carries), "_part", "left")
    continued = F.col("_before").isNotNull() & F.col("_head")
    merged_schema = T.StructType([*df.schema.fields, *fields])
    merged = joined.where(continued).select(*out, "_before").mapInArrow(_merger(how, fields), merged_schema)
    return joined.where(~continued).select(*out).unionByName(merged)
