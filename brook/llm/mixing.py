"""Mixing sources to target weights by fitting each source's word budget.

A source's documents are counted by exact size in words. Its budget is first met
in proportion over all sizes; what rounding leaves is filled exactly by bounded
knapsack dynamic programming over the sizes still in stock. Which documents of a
size are taken follows from a seeded hash, so runs agree.

Only sizes and counts take part in the fitting. A document is then taken or not
by comparing its hash with its size's cut-off, so no group of documents, however
large, is gathered or sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brook.session import new_work_dir


def word_count(text: Column) -> Column:
    """Number of words: runs without space, tab, line feed, VT, FF or CR; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Each source's word target, from one row a source (``source``, ``source_size``).

    Sources in code point order (null last) take the weights in turn and split
    ``share`` times all words by weight. A target stops at ``most`` times its
    source's words; the excess is split again among the others.
    """
    row = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (row % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    # Sources reach their limit in the order of limit over weight.
    earlier = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    full = F.col("full")
    level = (F.col("total") - F.sum(F.when(full, F.col("limit")).otherwise(0.0)).over(every)) / F.sum(
        F.when(full, 0).otherwise(F.col("weight"))
    ).over(every)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("full", F.col("fill") <= (F.col("total") - spent) / (F.sum("weight").over(every) - used))
        .select("source", "source_size", F.when(full, F.col("limit")).otherwise(level * F.col("weight")).alias("target"))
    )


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come to ``budget``.

    No more than ``counts`` of a size are taken and the sum never exceeds the
    budget; it falls short only where no choice of the remaining sizes fits.
    """
    take = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    if budget <= 0 or total == 0:
        return take
    take = np.array([c * budget // total for c in counts.tolist()], np.int64)
    rest = budget - int((sizes * take).sum())
    # One more of some sizes, in a fixed random order so that no length is favoured.
    order = np.random.default_rng(len(sizes)).permutation(len(sizes))
    moved, spare = True, 4 * int(sizes.max())
    while moved and rest > spare:
        moved = False
        for i in order.tolist():
            if rest > spare and take[i] < counts[i] and sizes[i] > 0:
                take[i] += 1
                rest -= int(sizes[i])
                moved = True
    # Which step first made each sum up to ``rest``: a size and how many of it.
    made = np.full(rest + 1, -1, np.int64)
    made[0] = 0
    steps: list[tuple[int, int]] = [(0, 0)]
    for i in order.tolist():
        stock, chunk = int(counts[i] - take[i]), 1
        while stock > 0 and 0 < sizes[i] <= rest and made[rest] < 0:
            chunk = min(chunk, stock)
            shift = int(sizes[i]) * chunk
            if shift > rest:
                break
            fresh = (made[:-shift] >= 0) & (made[shift:] < 0)
            made[shift:][fresh] = len(steps)
            steps.append((i, chunk))
            stock, chunk = stock - chunk, 2 * chunk
    at = int(np.flatnonzero(made >= 0)[-1])
    while at > 0:
        i, chunk = steps[made[at]]
        take[i] += chunk
        at -= int(sizes[i]) * chunk
    return take


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    sizes, counts = rows["size"].to_numpy(), rows["docs"].to_numpy()
    total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = int(target // total) if total else 0
    return rows.assign(passes=passes, take=fit_budget(sizes, counts, round(target - passes * total)))


def _sized(df: DataFrame, doc_id: str, text: str, source: str, seed: int) -> DataFrame:
    draw = F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    return df.select(
        F.struct("*").alias("row"), F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"),
        word_count(F.col(f"`{text}`")).alias("size"), draw.alias("draw"),
    )


def plan_mix(
    df: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 42,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """How the mix treats every document: its plan by source and size, and the documents.

    The documents come as (doc_id, source, size, draw), the plan as (source, size,
    source_size, target, passes, last_draw): a document is taken ``passes`` times,
    and once more if its ``draw`` is not above ``last_draw``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "mix")
    _sized(df, doc_id, text, source, seed).drop("row").write.parquet(f"{path}/sizes")
    docs = spark.read.parquet(f"{path}/sizes")
    counts = docs.groupBy("source", "size").agg(F.count("*").alias("docs"))
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = source_targets(totals, weights, share, most)
    same_source = counts["source"].eqNullSafe(targets["source"])
    fitted = counts.join(targets, same_source).drop(targets["source"]).groupBy("source").applyInPandas(
        _fit_source,
        "source string, size long, docs long, source_size long, target double, passes int, take long",
    )
    fitted.write.parquet(f"{path}/fit")
    fitted = spark.read.parquet(f"{path}/fit")

    # The hash range is cut into parts; only the part in which a size's last taken
    # document lies is ranked, so a size with very many documents is no burden.
    part = F.shiftright("draw", 54)
    key = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"])
    by_part = docs.groupBy("source", "size", part.alias("part")).agg(F.count("*").alias("n"))
    upto = Window.partitionBy("source", "size").orderBy("part")
    by_part = by_part.withColumn("upto", F.sum("n").over(upto))
    partly = fitted.where((F.col("take") > 0) & (F.col("take") < F.col("docs"))).alias("f")
    last = by_part.join(partly, key(by_part, fitted)).where(
        (F.col("upto") >= F.col("take")) & (F.col("upto") - F.col("n") < F.col("take"))
    ).select(by_part["source"], by_part["size"], "part", (F.col("take") - F.col("upto") + F.col("n")).alias("nth"))
    drawn = docs.withColumn("part", part)
    nth = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw"))
    cuts = (
        drawn.join(last, key(drawn, last) & (drawn["part"] == last["part"]))
        .select(drawn["source"], drawn["size"], drawn["part"], "draw", "nth")
        .withColumn("rank", nth).where(F.col("rank") == F.col("nth"))
        .select("source", "size", F.col("draw").alias("cut"))
    )
    lowest, highest = -(1 << 63), (1 << 63) - 1
    plan = fitted.join(cuts, key(fitted, cuts), "left").select(
        fitted["source"], fitted["size"], "source_size", "target", "passes",
        F.when(F.col("take") == 0, F.lit(None).cast("long")).when(F.col("take") >= F.col("docs"), F.lit(highest))
        .otherwise(F.col("cut")).alias("last_draw"),
    )
    return plan, docs


def _copies(draw: Column) -> Column:
    extra = F.coalesce(draw <= F.col("last_draw"), F.lit(False)).cast("int")
    return F.col("passes") + extra


def mix_report(df: DataFrame, **options) -> DataFrame:
    """For every document its size, its source's size and target, and the words taken.

    Columns: doc_id, source, size, source_size, target, taken (repeats counted). A
    null text has size 0. Rows repeating an id and text are taken or left together.
    """
    plan, docs = plan_mix(df, **options)
    return docs.join(plan, docs["source"].eqNullSafe(plan["source"]) & (docs["size"] == plan["size"])).select(
        "doc_id", docs["source"], docs["size"], "source_size", "target",
        (docs["size"] * _copies(docs["draw"])).alias("taken"),
    )


def mix(
    df: DataFrame, seed: int = 42, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options,
) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it, columns unchanged."""
    plan, _ = plan_mix(df, seed=seed, doc_id=doc_id, text=text, source=source, **options)
    docs = _sized(df, doc_id, text, source, seed)
    matched = docs.join(plan, docs["source"].eqNullSafe(plan["source"]) & (docs["size"] == plan["size"]))
    times = F.when(_copies(F.col("draw")) > 0, F.sequence(F.lit(1), _copies(F.col("draw"))))
    return matched.select("row", F.explode(times)).select("row.*")
