"""Stream-style joins expressed as Spark joins.

* window joins: equi-join on the key and the window both rows fall in;
* interval joins: equi-join on the key plus a time-range condition;
* as-of joins: each fact takes the dimension row in force at its time;
* box lookups: points matched to the non-overlapping box that holds them.

All are sort-merge or broadcast joins chosen by the planner from the sides'
sizes in bytes; AQE splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.operators.scan import Agg, running


def window_join(left: DataFrame, right: DataFrame, keys: list[str], window_cols: list[str],
                how: str = "inner") -> DataFrame:
    """Join rows with equal keys that fall in the same window."""
    return left.join(right, keys + window_cols, how)


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                  lower_ms: int, upper_ms: int, upper_inclusive: bool = False) -> DataFrame:
    """Pairs with equal ``key`` and ``left + lower <= right < left + upper``.

    ``left`` and ``right`` must not share column names besides ``key``.
    """
    lo = F.col(right_ms) >= F.col(left_ms) + lower_ms
    hi = (F.col(right_ms) <= F.col(left_ms) + upper_ms) if upper_inclusive else (
        F.col(right_ms) < F.col(left_ms) + upper_ms
    )
    return left.join(right, [key]).where(lo & hi)


def as_of_join(facts: DataFrame, dims: DataFrame, key: str, fact_time: str, dim_time: str,
               value: str, out: str, tie_break: str | None = None) -> DataFrame:
    """Attach to each fact the ``value`` of the dimension row in force at its time.

    The row in force is the one with the same ``key`` and the greatest
    ``dim_time`` not after ``fact_time`` (a dimension row at the same instant
    applies); among rows with that time the greatest ``tie_break`` wins.
    Facts with a null key, or no earlier dimension row, get null.

    Facts and dimension rows are merged into one sequence ordered by
    (key, time, dimension first) and the last value is carried forward by
    the range-partitioned scan, so a hot key is split across tasks and
    neither side is broadcast.
    """
    tie = tie_break or value
    fcols = facts.columns
    f = facts.select(
        *[F.col(c) for c in fcols],
        F.col(key).alias("_key"),
        F.col(fact_time).cast("bigint").alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(dims.schema[tie].dataType).alias("_tie"),
        F.lit(None).cast(dims.schema[value].dataType).alias("_val"),
    )
    d = dims.where(F.col(key).isNotNull()).select(
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fcols],
        F.col(key).alias("_key"),
        F.col(dim_time).cast("bigint").alias("_t"),
        F.lit(0).alias("_side"),
        F.col(tie).alias("_tie"),
        F.col(value).alias("_val"),
    )
    merged = f.unionByName(d)
    # Within a key: time, then dimension rows before facts, then ties by name
    # so the last dimension row before a fact is the one in force.
    order = [F.col("_t").asc(), F.col("_side").asc(), F.col("_tie").asc_nulls_first()]
    scanned = running(merged, ["_key"], order, [Agg("last", "_val", "_in_force")])
    return scanned.where(F.col("_side") == 1).select(
        *[F.col(c) for c in fcols],
        F.when(F.col("_key").isNotNull(), F.col("_in_force")).alias(out),
    )


def latest_per_key(df: DataFrame, key: str, version: str, cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (ties: any).

    ``max_by`` is a partial aggregate, so a key with many versions is
    reduced map-side before the shuffle.
    """
    return df.groupBy(key).agg(
        *[F.max_by(F.col(c), F.col(version)).alias(c) for c in cols]
    )


def box_lookup(points: DataFrame, boxes: DataFrame, x: str, y: str,
               box_cols: list[str], cell: float = 0.5) -> DataFrame:
    """Left-join each point to the box with ``min_x <= x < max_x`` and ``min_y <= y < max_y``.

    Boxes (``min_lon``, ``min_lat``, ``max_lon``, ``max_lat``) must not
    overlap. Each box is listed under every grid cell of side ``cell`` it
    touches, points are equi-joined on their cell and the exact containment
    test decides. The planner broadcasts the boxes while they are small.
    """
    def gx(c: str) -> Column:
        return F.floor(F.col(c) / cell).cast("bigint")

    cells = boxes.select(
        *box_cols, "min_lon", "min_lat", "max_lon", "max_lat",
        F.explode(F.sequence(gx("min_lon"), gx("max_lon"))).alias("_cx"),
    ).withColumn("_cy", F.explode(F.sequence(gx("min_lat"), gx("max_lat"))))
    pts = points.withColumn("_cx", gx(x)).withColumn("_cy", gx(y))
    joined = pts.join(
        cells,
        (pts["_cx"] == cells["_cx"]) & (pts["_cy"] == cells["_cy"])
        & (pts[x] >= cells["min_lon"]) & (pts[x] < cells["max_lon"])
        & (pts[y] >= cells["min_lat"]) & (pts[y] < cells["max_lat"]),
        "left",
    )
    return joined.select(*[pts[c] for c in points.columns], *[cells[c] for c in box_cols])


def enrich_fixed(facts: DataFrame, dims: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Attach ``cols`` of a fixed dimension (one row per ``key``) to every fact;
    facts without a match keep null. The planner broadcasts the dimension
    while it is small and shuffles both sides otherwise."""
    side = dims.select(key, *cols)
    return facts.join(side, key, "left")
