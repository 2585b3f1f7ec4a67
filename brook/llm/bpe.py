"""Byte-level BPE: texts to token ids and back, from a file of merge ranks.

Each piece of text starts as single bytes. A segment tree over the byte
positions holds, in every node, the lowest rank of a mergeable pair below it and
the leftmost position that has it, so the root names the next merge. A merge
changes three leaves: the pair itself, the pair with the live neighbour before
it and the one with the neighbour after it; each change walks up one path of the
tree. Many pieces of similar length are merged side by side with numpy, a few long
ones one by one in plain Python.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.pieces import PieceEncoder
from brook.llm.shared import SharedFile

_NONE = np.int64(1) << 62
_CELLS = 1 << 21
_SIDE_BY_SIDE = 16
"""With fewer pieces of about one length, merging each by itself is faster."""


class RankTable:
    """Token bytes by id and the rank of every mergeable pair of ids."""

    def __init__(self, lines: bytes):
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines.splitlines() if line.strip())
        }
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        pairs: dict[int, int] = {}
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.byte_ids = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, or a very high number where none merges."""
        if not len(self.pair_keys):
            return np.full(len(left), _NONE)
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)


def _merge_all(table: RankTable, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge pieces of at most ``width`` bytes (a power of two) to the end.

    Returns their ids, end to end, and the number of ids of each piece.
    """
    count = len(pieces)
    sizes = np.fromiter(map(len, pieces), np.int64, count)
    live = np.arange(width) < sizes[:, None]
    ids = np.full((count, width), -1, np.int64)
    ids[live] = table.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.tile(np.arange(1, width + 1), (count, 1))
    before = np.tile(np.arange(-1, width - 1), (count, 1))
    tree = np.full((count, 2 * width), _NONE)

    def leaf(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        rank = table.pair_rank(left, right)
        return np.where(rank == _NONE, _NONE, rank * width + at)

    row, at = np.nonzero(live[:, 1:])
    tree[row, width + at] = leaf(ids[row, at], ids[row, at + 1], at)
    level = width
    while level > 1:
        half = level // 2
        tree[:, half:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level = half

    def put(row: np.ndarray, at: np.ndarray, value: np.ndarray | np.int64) -> None:
        node = at + width
        tree[row, node] = value
        while node.size and node[0] > 1:
            node = node >> 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    row = np.flatnonzero(tree[:, 1] < _NONE)
    while row.size:
        rank, at = np.divmod(tree[row, 1], width)
        gone = after[row, at]
        following = after[row, gone]
        ids[row, at] = rank
        ids[row, gone] = -1
        after[row, at] = following
        put(row, gone, _NONE)
        has = following < sizes[row]
        r, a, f = row[has], at[has], following[has]
        before[r, f] = a
        put(r, a, leaf(ids[r, a], ids[r, f], a))
        put(row[~has], at[~has], _NONE)
        previous = before[row, at]
        has = previous >= 0
        r, a, p = row[has], at[has], previous[has]
        put(r, p, leaf(ids[r, p], ids[r, a], p))
        row = row[tree[row, 1] < _NONE]
    left = ids >= 0
    return ids[left], left.sum(axis=1)


def _merge_one(table: RankTable, piece: bytes) -> np.ndarray:
    """Merge one piece to the end and return its ids. A change climbs the tree only as far as it alters a minimum."""
    size, none = len(piece), int(_NONE)
    width = 1 << max(size - 1, 1).bit_length()
    start = table.byte_ids[np.frombuffer(piece, np.uint8)]
    rank = table.pair_rank(start[:-1], start[1:])
    levels = [np.full(width, _NONE)]
    levels[0][:size - 1] = np.where(rank == _NONE, _NONE, rank * width + np.arange(size - 1))
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    tree = [none, *np.concatenate(levels[::-1]).tolist()]
    ids, pairs = start.tolist(), table.pairs
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))

    def put(at: int, value: int) -> None:
        node = at + width
        tree[node] = value
        while node > 1:
            value = min(value, tree[node ^ 1])
            node >>= 1
            if tree[node] == value:
                break
            tree[node] = value

    def join(at: int, following: int) -> None:
        rank = pairs.get(ids[at] << 32 | ids[following])
        put(at, none if rank is None else rank * width + at)

    while tree[1] < none:
        rank, at = divmod(tree[1], width)
        gone = after[at]
        following = after[at] = after[gone]
        ids[at], ids[gone] = rank, -1
        put(gone, none)
        if following < size:
            before[following] = at
            join(at, following)
        else:
            put(at, none)
        if before[at] >= 0:
            join(before[at], at)
    merged = np.array(ids, np.int64)
    return merged[merged >= 0]


def encode_pieces(table: RankTable, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct pieces, end to end, and the number of ids of each."""
    raw = [p.encode() for p in pieces]
    whole = np.array([table.ranks.get(b, -1) for b in raw], np.int64)
    sizes = np.ones(len(raw), np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    known = np.flatnonzero(whole >= 0)
    found.append((known, whole[known], sizes[known]))
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    width, low = 2, 0
    while low < lengths.max(initial=0):
        some = np.flatnonzero((whole < 0) & (lengths > low) & (lengths <= width))
        if len(some) < _SIDE_BY_SIDE:
            for i in some.tolist():
                own = _merge_one(table, raw[i])
                found.append((np.array([i]), own, np.array([len(own)])))
            some = some[:0]
        step = max(1, _CELLS // width)
        for begin in range(0, len(some), step):
            part = some[begin:begin + step]
            found.append((part, *_merge_all(table, [raw[i] for i in part.tolist()], width)))
        low, width = width, width * 2
    for part, _, each in found:
        sizes[part] = each
    begin = np.cumsum(sizes) - sizes
    ids = np.zeros(int(sizes.sum()), np.uint32)
    for part, own, each in found:
        inner = np.arange(len(own)) - np.repeat(np.cumsum(each) - each, each)
        ids[np.repeat(begin[part], each) + inner] = own
    return ids, sizes


def _ids_encoder(lines: bytes) -> PieceEncoder:
    table = RankTable(lines)
    return PieceEncoder(lambda pieces: encode_pieces(table, pieces))


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every text, as little-endian unsigned 32-bit integers.

    The ids are those of ordinary text (no special tokens) under the merge ranks
    in ``ranks_path``, one ``base64-token rank`` a line. A null or empty text has
    no ids; repeated rows are kept; a column already called ``ids`` is replaced.
    """
    ranks = SharedFile(df.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = ranks.built(_ids_encoder)
        return pa.array([part.tobytes() for part in encoder.encode(texts.to_pylist())], pa.binary())

    return df.withColumn(ids, token_ids(F.col(f"`{text}`")))


def decode(spark: SparkSession, ranks_path: str, ids: Column) -> Column:
    """The bytes that packed token ids stand for; no ids give no bytes, null gives null."""
    ranks = SharedFile(spark, ranks_path)

    @F.arrow_udf("binary")
    def token_bytes(packed: pa.Array) -> pa.Array:
        tokens = ranks.built(RankTable).tokens.__getitem__
        return pa.array(
            [None if p is None else b"".join(map(tokens, np.frombuffer(p, np.uint32).tolist()))
             for p in packed.to_pylist()],
            pa.binary(),
        )

    return token_bytes(ids)


def token_count(ids: Column) -> Column:
    """Number of packed token ids."""
    return (F.octet_length(ids) / 4).cast("long")
