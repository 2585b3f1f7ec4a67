"""A parallel range of numbers, both ends included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sequence(spark: SparkSession, first: int, last: int, partitions: int | None = None) -> DataFrame:
    """Rows ``value`` = first, first + 1, ..., last, generated on the executors."""
    return spark.range(first, last + 1, numPartitions=partitions).withColumnRenamed("id", "value")
