"""SimHash near-duplicates through a Gray-ordered hierarchical index.

Fingerprints that differ in at most d bits agree in at least one of d + 1 blocks
of bits, so each is dealt out once for every block, by the block's bits. A task
sorts what it gets by Gray rank, which puts fingerprints with common bits side by
side, and builds a tree over them: a node keeps the bits that all fingerprints
below it share and that its parent does not already hold. A search carries the
differences found so far from node to node and leaves out a whole group as soon
as they exceed d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.components import connected_components
from brook.session import new_work_dir

_FAN_OUT = 8
_FRONTIER = 1 << 20


def text_fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over the text's word shingles, as a signed integer.

    A-Z are lower-cased; words are runs without ASCII white space; a shorter text
    is one shingle; a text without words has fingerprint zero. A bit is set if it
    is set in more than half of the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 14):
        octets = hashes[begin:begin + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Trees over groups of fingerprints, one tree for each value of ``groups``."""

    def __init__(self, groups: np.ndarray, values: np.ndarray):
        order = np.lexsort((gray_rank(values), groups))
        self.order, self.values = order, values[order]
        groups = groups[order]
        # Levels from the leaves up: shared bits, which bits are shared, first child, end of leaves.
        common, mask = self.values, np.full(len(values), ~np.uint64(0))
        first, stop = np.arange(len(values)), np.arange(1, len(values) + 1)
        self.levels = [(common, mask, first, stop)]
        while len(groups) and (groups[1:] == groups[:-1]).any():
            new = np.concatenate([[True], groups[1:] != groups[:-1]])
            heads = np.flatnonzero(new)
            place = np.arange(len(groups)) - np.repeat(heads, np.diff(heads, append=len(groups)))
            first = np.flatnonzero(place % _FAN_OUT == 0)
            every = np.bitwise_and.reduceat(common, first)
            some = np.bitwise_or.reduceat(common, first)
            mask = np.bitwise_and.reduceat(mask, first) & ~(every ^ some)
            common = every & mask
            stop = stop[np.append(first[1:], len(groups)) - 1]
            groups = groups[first]
            self.levels.append((common, mask, first, stop))
        self.groups = groups

    def near(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions within a group that differ in at most ``most`` bits.

        Positions are in the order given; every pair comes once.
        """
        top = len(self.levels) - 1
        stop = self.levels[top][3]
        begin = np.concatenate([[0], stop[:-1]])
        query = np.arange(len(self.values))
        node = np.repeat(np.arange(len(stop)), stop - begin)
        for low in range(0, len(query), _FRONTIER // _FAN_OUT):
            part = slice(low, low + _FRONTIER // _FAN_OUT)
            none = np.zeros(len(query[part]), np.int64)
            for a, b in self._descend(top, query[part], node[part], none, np.zeros(len(none), np.uint64), most):
                yield self.order[a], self.order[b]

    def _descend(self, level, query, node, differ, held, most):
        common, mask, first, stop = self.levels[level]
        # Differences in the bits that the parent holds are counted already.
        own = mask[node] & ~held
        differ = differ + np.bitwise_count((self.values[query] ^ common[node]) & own)
        keep = (differ <= most) & (stop[node] > query + 1)
        query, node, differ = query[keep], node[keep], differ[keep]
        if level == 0:
            if len(query):
                yield query, node
            return
        held = mask[node]
        begin = first[node]
        count = np.append(first[1:], len(self.levels[level - 1][0]))[node] - begin
        step = _FRONTIER // _FAN_OUT
        for low in range(0, len(query), step):
            part = slice(low, low + step)
            n = count[part]
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield from self._descend(
                level - 1, np.repeat(query[part], n), np.repeat(begin[part], n) + inner,
                np.repeat(differ[part], n), np.repeat(held[part], n), most,
            )


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lowest position of each component after linking positions a and b."""
    while True:
        one, two = labels[a], labels[b]
        if (one == two).all():
            return labels
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _block_masks(blocks: int) -> list[int]:
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def near_fingerprints(fingerprints: DataFrame, most: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``most`` bits of each other.

    ``fingerprints`` has one distinct long a row. Within a task linked fingerprints
    all name one of them, so a dense group gives an edge a member, not all pairs.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in _block_masks(most + 1)]
    shares = [F.struct(F.lit(i).alias("block"), F.col("f").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]
    dealt = (
        fingerprints.toDF("f").select("f", F.explode(F.array(*shares)).alias("s"))
        .select("f", "s.*").repartition("block", "bits")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        values = table.column("f").to_numpy().view(np.uint64)
        keys = np.stack([table.column("block").to_numpy().astype(np.int64), table.column("bits").to_numpy()])
        order = np.lexsort(keys)
        new = np.concatenate([[False], (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)])
        groups = np.empty(len(values), np.int64)
        groups[order] = np.cumsum(new)
        labels = np.arange(len(values))
        for a, b in GrayIndex(groups, values).near(most):
            labels = _join_labels(labels, a, b)
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[moved].view(np.int64)), pa.array(values[labels[moved]].view(np.int64))], names=["a", "b"]
        )

    return dealt.mapInArrow(link, "a long, b long")


def near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, most: int = 2, seed: int = 42,
) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to.

    Returns (doc_id, fingerprint, component_id), a row for each row given:
    ``fingerprint`` as 16 hexadecimal digits, ``component_id`` the lowest id that
    can be reached over links of at most ``most`` differing bits. Null and empty
    texts have fingerprint zero and link like any other. Null ids are never lowest.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "simhash")

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words, seed) for t in texts], pa.int64())

    df.select(F.col(f"`{doc_id}`").alias("doc_id"), fingerprint(F.col(f"`{text}`")).alias("f")).write.parquet(path + "/all")
    docs = spark.read.parquet(path + "/all")
    lowest = docs.groupBy("f").agg(F.min("doc_id").alias("lowest"))
    near = connected_components(near_fingerprints(lowest.select("f"), most)).withColumnRenamed("node", "f")
    linked = lowest.join(near, "f", "left").withColumn("component", F.coalesce("component", "f"))
    groups = linked.groupBy("component").agg(F.min("lowest").alias("component_id"))
    ids = linked.join(groups, "component").select("f", "component_id")
    return docs.join(ids, "f").select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")
