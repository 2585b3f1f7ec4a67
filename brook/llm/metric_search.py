"""Exact top-k search by inner product with M-trees.

An M-tree is a tree of pages. An entry of an inner page has a routing object, the
covering radius of everything below it and its distance to the page's own routing
object; an entry of a leaf has a vector and that distance. A search opens the page
that could hold the nearest vector first. Stored distances and the triangle
inequality rule out most entries before any distance to them is computed, and the
search ends when no page can improve on the k-th result.

Inner products become distances through one more coordinate: with M the largest
squared length in a tree, a vector p gets sqrt(M - |p|^2) and a query gets zero, so
the squared distance is |q|^2 + M - 2 q.p and the nearest vector scores highest.

Vectors are dealt out to trees of bounded size by their nearest pivot, so each tree
covers a small ball, and every block of queries visits every tree.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIVOTS = 64
"""Routing objects at the top level, drawn by a hash of the vector's id."""
TREE_VECTORS = 4096
"""Mean number of vectors in a tree; a tree never holds more than PIVOTS times as many."""
QUERY_BLOCK = 4096
"""Mean number of queries that visit a tree together."""
PAGE_ENTRIES = 128


def quantised(vector: Column, levels: int = 256) -> Column:
    """Each component as floor(levels * x); null for vectors that are null or hold null, NaN or infinity."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.when(vector.isNotNull() & F.coalesce(finite, F.lit(False)), F.transform(wide, lambda x: F.floor(x * levels)))


class _Page:
    """Entries of one page: objects, distances to the page's routing object, and radii or ids."""

    __slots__ = ("objects", "to_parent", "radii", "below", "ids")

    def __init__(self, objects, to_parent, radii=None, below=None, ids=None):
        self.objects, self.to_parent, self.radii, self.below, self.ids = objects, to_parent, radii, below, ids


class MTree:
    """An M-tree over vectors with whole-number components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = (vectors * vectors).sum(axis=1)
        self.largest = float(squares.max(initial=0.0))
        points = np.column_stack([vectors, np.sqrt(self.largest - squares)])
        # Ample for rounding in distances; scores themselves are exact.
        self.slack = 1e-6 * (1 + math.sqrt(self.largest))
        order = np.argsort(ids, kind="stable")
        self.root = self._page(ids[order], points[order], None)

    def _page(self, ids: np.ndarray, points: np.ndarray, routing: np.ndarray | None) -> _Page:
        away = np.zeros(len(points)) if routing is None else np.linalg.norm(points - routing, axis=1)
        if len(points) <= PAGE_ENTRIES:
            return _Page(points, away, ids=ids)
        fan_out = min(PAGE_ENTRIES, -(-len(points) // (PAGE_ENTRIES // 2)))
        seeds = np.unique(points[np.linspace(0, len(points) - 1, fan_out).astype(int)], axis=0)
        if len(seeds) > 1:
            squared = (seeds * seeds).sum(axis=1) - 2 * points @ seeds.T
            nearest = squared.argmin(axis=1)
        else:  # many equal vectors: any division is as good
            nearest = np.arange(len(points)) * fan_out // len(points)
            seeds = np.repeat(seeds, fan_out, axis=0)
        if len(np.unique(nearest)) == 1:
            nearest = np.arange(len(points)) * len(seeds) // len(points)
        objects, to_parent, radii, below = [], [], [], []
        for i, seed in enumerate(seeds):
            members = np.flatnonzero(nearest == i)
            if len(members):
                objects.append(seed)
                to_parent.append(0.0 if routing is None else float(np.linalg.norm(seed - routing)))
                radii.append(float(np.linalg.norm(points[members] - seed, axis=1).max()))
                below.append(self._page(ids[members], points[members], seed))
        return _Page(np.array(objects), np.array(to_parent), np.array(radii), below)

    def search(self, query: np.ndarray, own_id: int | None, k: int, floor: float = -math.inf) -> list[tuple[int, int]]:
        """The k best (score, id) with score at least ``floor``, best first, ties to the lower id.

        The vector called ``own_id`` takes no part.
        """
        point = np.append(query, 0.0)
        length = float(query @ query)
        best: list[tuple[int, int]] = []

        def reach(score: float) -> float:
            return math.sqrt(max(length + self.largest - 2 * score, 0.0)) + self.slack if score > -math.inf else math.inf

        radius = reach(floor)
        queue: list[tuple[float, int, _Page, float | None]] = [(0.0, 0, self.root, None)]
        opened = 1
        while queue:
            bound, _, page, distance = heapq.heappop(queue)
            if bound > radius:
                break
            extent = 0.0 if page.radii is None else page.radii
            near = np.arange(len(page.objects))
            if distance is not None:
                near = np.flatnonzero(np.abs(distance - page.to_parent) - extent <= radius)
            if page.ids is None:
                away = np.linalg.norm(page.objects[near] - point, axis=1)
                bounds = np.maximum(away - page.radii[near], 0.0)
                for i in np.flatnonzero(bounds <= radius).tolist():
                    heapq.heappush(queue, (float(bounds[i]), opened, page.below[near[i]], float(away[i])))
                    opened += 1
                continue
            ids = page.ids[near]
            scores = page.objects[near, :-1] @ query
            good = scores >= (best[-1][0] if len(best) == k else floor)
            if own_id is not None:
                good &= ids != own_id
            if good.any():
                ids, scores = ids[good], scores[good]
                first = np.lexsort((ids, -scores))[:k]
                found = [(int(s), int(i)) for s, i in zip(scores[first], ids[first])]
                best = sorted(best + found, key=lambda pair: (-pair[0], pair[1]))[:k]
                if len(best) == k:
                    radius = min(radius, reach(best[-1][0]))
        return best


def _unpack(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    Both tables have columns (id long, vector array of whole numbers). Returns
    (query_id, rank from 1, vec_id, score), ties going to the lower id. A vector
    with the query's own id is no candidate, nor is one of another length. Rows
    with a null vector take no part; fewer than ``k`` rows come back where there are
    fewer candidates. Scores are exact while sums of products stay below 2^53.
    """
    clean = "id is not null and vector is not null"
    vectors, queries = (t.select("id", F.col("vector").cast("array<double>").alias("vector")).where(clean) for t in (vectors, queries))
    pivots = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    salts = max(1, -(-vectors.count() // (PIVOTS * TREE_VECTORS)))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size in {len(p["vector"]) for p in pivots}:
        some = [p for p in pivots if len(p["vector"]) == size]
        by_size[size] = np.array([p["id"] for p in some]), np.array([p["vector"] for p in some], float).reshape(-1, size)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each vector, with its nearest pivot and its k-th best score among the pivots."""
        for batch in batches:
            rows = []
            for own_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = np.array(vector.as_py(), float)
                nearest, floor = 0, None
                if len(value) in by_size:
                    ids, points = by_size[len(value)]
                    scores = points @ value
                    nearest = int(((points * points).sum(axis=1) - 2 * scores).argmin())
                    others = np.sort(scores[ids != own_id])
                    floor = float(others[-k]) if len(others) >= k else None
                rows.append((own_id, len(value), nearest, floor, value.tobytes()))
            ids, sizes, nearest, floors, packed = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(nearest, pa.int32()),
                 pa.array(floors, pa.float64()), pa.array(packed, pa.binary())],
                names=["id", "size", "pivot", "floor", "packed"],
            )

    schema = "id long, size int, pivot int, floor double, packed binary"

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    key = ["size", "pivot", "salt", "block"]
    trees = vectors.mapInArrow(route, schema).withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int"))
    trees = trees.withColumn("block", numbers(blocks))
    asked = queries.mapInArrow(route, schema).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("pivot", numbers(PIVOTS)).withColumn("salt", numbers(salts))

    def visit(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(held) and len(wanted):
            tree = MTree(held["id"].to_numpy(), _unpack(held["packed"]))
            floors = wanted["floor"].fillna(-math.inf)
            for own_id, query, floor in zip(wanted["id"], _unpack(wanted["packed"]), floors):
                rows += [(own_id, vec_id, score) for score, vec_id in tree.search(query, own_id, k, floor)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    found = trees.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(visit, "query_id long, vec_id long, score long")
    ranked = found.selectExpr(
        "*", "row_number() over (partition by query_id order by score desc, vec_id) as rank"
    )
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
