"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.session import new_work_dir


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Each edge with the lowest neighbour of its first node (or the node itself)."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(lowest, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _to_lowest(edges)
    pairs = F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
    return linked.select(F.explode(pairs).alias("e")).select("e.*").where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns a and b) with the lowest node of its component.

    Returns (node, component) for every node that has an edge to another one. Stars
    around the lowest neighbours are formed in turn until nothing moves, which takes
    a number of rounds that grows with the logarithm of the graph. Every round is
    written to the shared work folder, so it survives lost executors.
    """
    spark = edges.sparkSession
    path = new_work_dir(spark, "components")
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ordered.write.parquet(f"{path}/0")
    state, done, turn = None, False, 0
    while not done:
        turn += 1
        _small_star(_large_star(spark.read.parquet(f"{path}/{turn - 1}"))).write.parquet(f"{path}/{turn}")
        now = spark.read.parquet(f"{path}/{turn}").agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        done, state = now == state, now
    nodes = spark.read.parquet(f"{path}/{turn}").select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
