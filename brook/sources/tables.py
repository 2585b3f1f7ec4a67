"""Reading the platform's Parquet tables.

Each table is one Parquet dataset under a data folder. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "activity_logs",
    "word_records",
    "feed_lines",
    "order_events",
    "order_lines",
    "category_updates",
    "geo_areas",
    "user_info",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
