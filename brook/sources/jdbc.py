"""Reading a database table over JDBC, split into parallel range reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Read ``table`` from ``url``; with a numeric ``partition_column`` and bounds,
    ``partitions`` executors each read one range of it in parallel."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     mode: str = "overwrite") -> None:
    """Write ``df`` to ``table`` at ``url`` from the executors."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
