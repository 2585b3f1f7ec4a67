"""Pairs of items that share a set, against a brute force, however the pairs are cut up."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from brook.operators import pairs


def _sets(seed: int) -> list[tuple[list[str], int]]:
    rng = random.Random(seed)
    names = [f"i{n}" for n in range(60)]
    return [(sorted(rng.sample(names, rng.choice([1, 2, 5, 40]))), rng.randint(1, 9)) for _ in range(80)]


def _expected(sets: list[tuple[list[str], int]]) -> Counter:
    total = Counter()
    for items, weight in sets:
        for pair in itertools.combinations(items, 2):
            total[pair] += weight
    return total


def test_pairs_match_brute_force(spark):
    sets = _sets(1)
    rows = pairs.pair_weights(spark.createDataFrame(sets, "items array<string>, users long"), "items", "users").collect()
    assert len(rows) == len({(r.first, r.second) for r in rows})
    assert {(r.first, r.second): r.weight for r in rows} == _expected(sets)


@pytest.mark.parametrize("together,rows", [(1, 1), (50, 7), (1 << 22, 1 << 17)])
def test_sums_of_one_task_are_few_and_whole(monkeypatch, together, rows):
    monkeypatch.setattr(pairs, "PAIRS", together)
    monkeypatch.setattr(pairs, "ROWS", rows)
    sets = _sets(2)
    batches = [pa.record_batch({"items": [s for s, _ in part], "users": [w for _, w in part]}) for part in (sets[:30], sets[30:])]
    total, given = Counter(), 0
    for batch in pairs._pair_sums(iter(batches)):
        given += len(batch)
        for r in batch.to_pylist():
            total[r["first"], r["second"]] += r["weight"]
    assert total == _expected(sets)
    if together > 1000:
        assert given == len(total)
