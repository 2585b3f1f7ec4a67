"""Hand rows to a user writer that opens once per task and closes after its last row.

A writer is made by ``factory(task, attempt)`` and has ``open(schema)``,
``write(pandas_batch)`` and ``close(error)``; ``schema`` is the Spark schema of the
rows. ``close`` is called after the last batch and also when writing fails, with
the error. Rows arrive in Arrow batches, so the Python side stays vectorized.

Spark stores what the writers received as a table, so a retried task leaves its
rows there once, on any file system.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class TaskLog:
    """A writer that logs how many rows its task received."""

    def __init__(self, task: int, attempt: int):
        self.task, self.attempt, self.rows = task, attempt, 0

    def open(self, schema: T.StructType) -> None:
        self.rows = 0

    def write(self, batch: pd.DataFrame) -> None:
        self.rows += len(batch)

    def close(self, error: BaseException | None) -> None:
        logging.getLogger(__name__).info("task %d, attempt %d: %d rows, error %s", self.task, self.attempt, self.rows, error)


def write_partitions(df: DataFrame, factory: Callable[[int, int], object], path: str, task_col: str = "writer") -> None:
    """Run the user writer over every partition of ``df``.

    The rows received are stored as Parquet in ``path``, replacing what is there,
    with the index of their task in ``task_col``.
    """
    schema = df.schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        writer = factory(task.partitionId(), task.attemptNumber())
        writer.open(schema)
        error = None
        try:
            for batch in batches:
                writer.write(batch)
                yield batch.assign(**{task_col: task.partitionId()})
        except BaseException as err:
            error = err
            raise
        finally:
            writer.close(error)

    received = T.StructType([*schema.fields, T.StructField(task_col, T.IntegerType())])
    df.mapInPandas(run, received).write.mode("overwrite").parquet(path)


def stream_writer(stream: DataFrame, factory: Callable[[int, int], object], path: str, task_col: str = "writer"):
    """A ``DataStreamWriter`` handing each micro-batch to the user writer.

    The rows of a micro-batch are stored in a folder of its own under ``path``, so a
    repeated one replaces them.
    """
    return stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_partitions(batch, factory, f"{path}/batch={batch_id}", task_col)
    )
