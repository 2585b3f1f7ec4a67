"""Feedback loops: rows that go round a step until a condition holds.

``iterate_until`` runs a step on the rows still in the loop, a round at a
time, cutting the lineage every few rounds in the shared checkpoint folder,
until no row is left or ``max_rounds`` is reached. It suits steps with few
rounds. When a step has a closed form, such as repeated subtraction, the
closed form gives the same answer in one pass whatever the number of
rounds; ``subtract_until_nonpositive`` uses it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_MIN = -(2**63)


def iterate_until(df: DataFrame, step: Callable[[DataFrame], DataFrame], done: Column,
                  max_rounds: int, checkpoint_every: int = 5) -> DataFrame:
    """Apply ``step`` at least once, then again to rows not yet ``done``.

    Returns every row once, as it was when it left the loop, with a
    ``rounds`` column and ``finished``: false for rows still looping after
    ``max_rounds``. A null condition counts as not done.
    """
    done = F.coalesce(done, F.lit(False))
    active = step(df.withColumn("rounds", F.lit(1).cast("bigint")))
    finished = []
    for r in range(1, max_rounds):
        finished.append(active.where(done))
        active = active.where(~done)
        if r % checkpoint_every == 0:
            active = active.checkpoint(eager=True)
            if active.isEmpty():
                break
        active = step(active).withColumn("rounds", F.col("rounds") + 1)
    out = active
    for part in finished:
        out = part.unionByName(out)
    return out.withColumn("finished", done)


def subtract_until_nonpositive(df: DataFrame, value: str, amount: int) -> DataFrame:
    """Subtract ``amount`` from ``value`` at least once until it is at most 0.

    In closed form: ``rounds = max(1, ceil(v / amount))``; a positive value ends
    at its remainder less ``amount``, or at 0 where nothing remains. Rows whose result would pass the 64-bit
    minimum are skipped.
    """
    v = F.col(value)
    # ceil(v / amount) from the exact quotient and remainder, which cannot
    # overflow near the 64-bit maximum.
    ceil_div = F.expr(f"{value} div {amount}") + F.when(F.expr(f"{value} % {amount}") != 0, 1).otherwise(0)
    exact = F.when(v <= 0, F.lit(1)).otherwise(ceil_div).cast("bigint")
    safe = v >= F.lit(LONG_MIN + amount)
    return (
        df.where(safe)
        .withColumn("rounds", exact)
        .withColumn("result", F.when(v <= 0, F.greatest(v, F.lit(LONG_MIN + amount)) - amount)
                    .when(v % amount == 0, F.lit(0)).otherwise(v % amount - amount).cast("bigint"))
    )
