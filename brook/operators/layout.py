"""User control over data layout: by key, round-robin, random, by rule.

Each returns the rows with ``part``, the partition every row landed in, as
reported by ``spark_partition_id()`` after the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.operators.scan import Agg, running


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition on ``keys``: equal keys (nulls together) share a partition."""
    return df.repartition(n, *keys).withColumn("part", F.spark_partition_id())


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin over ``n`` partitions, whatever the content."""
    return df.repartition(n).withColumn("part", F.spark_partition_id())


def random_partition(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Scatter rows over ``n`` partitions in a seeded random order, evenly.

    Rows are ranked by a seeded hash of their content (ties by content, so
    identical rows are interchangeable) and dealt out by rank modulo ``n``.
    The ranking is the range-partitioned global scan, so no task sees all
    rows. Placement depends only on the rows and the seed: a retried task
    or a rerun reproduces it, input order does not matter, and partition
    sizes differ by at most one row.
    """
    cols = df.columns
    hashed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols], F.lit(seed)))
    order = [F.col("_h").asc()] + [F.col(c).asc_nulls_first() for c in cols]
    ranked = running(hashed, [], order, [Agg("count", None, "_rank")])
    target = F.pmod(F.col("_rank") - 1, F.lit(n)).cast("int")
    return ranked.withColumn("_target", target).repartitionById(n, F.col("_target")) \
        .withColumn("part", F.spark_partition_id()).drop("_target", "_h", "_rank")


def partition_by_rule(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Place each row in partition ``rule`` (an int column in [0, n)).

    Rows whose rule falls outside the range raise instead of wrapping.
    """
    target = F.when((rule >= 0) & (rule < n), rule).otherwise(
        F.raise_error(F.lit(f"partition rule outside 0..{n - 1}"))
    ).cast("int")
    return df.withColumn("_target", target).repartitionById(n, F.col("_target")) \
        .withColumn("part", F.spark_partition_id()).drop("_target")
