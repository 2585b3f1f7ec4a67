"""Language-model scores from a Bloom filter of quantised n-gram counts.

An n-gram seen c times is stored with the levels 1 to 1 + floor(log2 c). To read a
count back, its levels are looked up one after the other until one is missing; the
last one found gives the count to within a factor of two. Two-word counts are
smoothed with the frequencies of single words.

The filter comes in blocks, each with the n-grams of one range of hashes and some
eight bits for every level stored. Every block is broadcast on its own and a task
holds one at a time, so memory does not grow with the corpus. N-grams are told apart
by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.session import new_work_dir, shuffle_partitions

_CHUNK_BYTES = 2_000_000
_SUMMED_TOKENS = 3_000_000
_BITS, _PROBES = 8, 4
_FREQUENT = 1 << 16
"""Words whose exact counts for the base score every task has: at most so many, the most frequent ones."""
_STEP, _TURN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_END = b" \xff "  # never part of UTF-8 text

_VALUE = np.zeros(256, np.uint64)
"""Value of each byte in a word's hash: A-Z count as a-z, white space as nothing."""
_VALUE[:] = np.arange(1, 257)
_VALUE[65:91] += np.uint64(32)
_VALUE[[9, 10, 11, 12, 13, 32]] = 0
_POWERS = np.multiply.accumulate(np.full(1 << 12, _STEP, np.uint64))


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(30))) * _TURN
    return value ^ (value >> np.uint64(31))


def tokens(texts: list[bytes]) -> np.ndarray:
    """Hashes of all texts' words in order, each text followed by its end token."""
    codes = np.frombuffer(_END.join([*texts, b""]), np.uint8)
    value = _VALUE[codes]
    word = value > 0
    starts = np.flatnonzero(word & np.concatenate([[True], ~word[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(codes))
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, lengths)
    powers = _POWERS
    if place.max() >= len(powers):
        powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _STEP, np.uint64))
    return _mixed(np.add.reduceat(value[starts[0]:] * powers[place], starts - starts[0]))


END_TOKEN = tokens([b""])[0]


def pairs(words: np.ndarray) -> np.ndarray:
    """Hash of every token with the one before it; the first follows an end token."""
    before = np.concatenate([[END_TOKEN], words[:-1]])
    return _mixed(before * _STEP + words + np.uint64(1))


def _chunks(texts: pa.Array, most: int = _CHUNK_BYTES) -> Iterator[list[bytes]]:
    part: list[bytes] = []
    size = 0
    for text in texts:
        part.append((text.as_py() or "").encode())
        size += len(part[-1])
        if size > most:
            yield part
            part, size = [], 0
    if part:
        yield part


def _counts(df: DataFrame, text: str, of_pairs: bool) -> DataFrame:
    """Partial counts (h, n) of the hashes of words or pairs, summed over some millions of tokens."""

    def summed(found: list[np.ndarray]) -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["h", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for words in (tokens(part) for batch in batches for part in _chunks(batch.column(0))):
            found.append(pairs(words) if of_pairs else words)
            if sum(map(len, found)) > _SUMMED_TOKENS:
                yield summed(found)
                found = []
        if found:
            yield summed(found)

    return df.select(F.col(f"`{text}`")).mapInArrow(count, "h long, n long")


def _positions(hashes: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    first = _mixed(hashes + np.uint64(level * int(_STEP) % 2**64))
    second = _mixed(first + _STEP) | np.uint64(1)
    for i in range(_PROBES):
        yield (first + np.uint64(i) * second) % np.uint64(bits)


def make_block(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter's bytes for these n-grams."""
    levels = 1 + np.floor(np.log2(counts)).astype(int)
    bits = max(64, 8 * -(-_BITS * int(levels.sum()) // 8))
    flags = np.zeros(bits, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for position in _positions(hashes[levels >= level], level, bits):
            flags[position] = True
    return np.packbits(flags, bitorder="little")


def read_levels(block: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The highest level up to which each n-gram is in the filter; 0 for one never stored."""
    levels = np.zeros(len(hashes), np.int64)
    active, level = np.arange(len(hashes)), 0
    while len(active):
        level += 1
        found = np.ones(len(active), bool)
        for position in _positions(hashes[active], level, 8 * len(block)):
            found &= (block[position >> np.uint64(3)] >> (position & np.uint64(7)).astype(np.uint8)) & 1 > 0
        active = active[found]
        levels[active] = level
    return levels


@dataclass
class BloomModel:
    """What tasks need to score texts. ``words`` is the path of the exact word counts."""

    blocks: list[Broadcast]
    frequent: Broadcast
    words: str
    train_tokens: int
    distinct: int
    pair_weight: float


def fit(df: DataFrame, text: str = "text", pair_weight: float = 0.05) -> BloomModel:
    """Learn from every whole text in ``df``; null texts count as empty.

    ``pair_weight`` is the share of two-word frequencies in the smoothed probability.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "bloom-lm")
    _counts(df, text, False).groupBy("h").agg(F.sum("n").alias("n")).write.parquet(f"{path}/words")
    words = spark.read.schema("h long, n long").parquet(f"{path}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "h").limit(_FREQUENT).toPandas()
    keys = top["h"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    frequent = spark.sparkContext.broadcast((keys[order], top["n"].to_numpy(float)[order]))

    count = 2 * shuffle_partitions(spark)  # smaller parts than usual, as each becomes one array
    block = F.shiftright(F.shiftrightunsigned("h", 32) * F.lit(count), 32).alias("block")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
        if not parts:
            return
        blocks, hashes, counts = map(np.concatenate, zip(*parts))
        for number in np.unique(blocks).tolist():
            own = blocks == number
            bits = make_block(hashes[own].view(np.uint64), counts[own]).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([bits], pa.binary())], names=["block", "bits"])

    (
        _counts(df, text, True).unionByName(words).select(block, "h", "n").repartition(count, "block")
        .groupBy("block", "h").agg(F.sum("n").alias("n"))
        .mapInArrow(build, "block long, bits binary").write.parquet(f"{path}/filter")
    )
    empty = spark.sparkContext.broadcast(bytes(8))
    blocks = [empty] * count
    for row in spark.read.schema("block long, bits binary").parquet(f"{path}/filter").toLocalIterator():
        blocks[row["block"]] = spark.sparkContext.broadcast(bytes(row["bits"]))
    return BloomModel(blocks, frequent, f"{path}/words", total, distinct, pair_weight)


def _filter_counts(model: BloomModel, hashes: np.ndarray) -> np.ndarray:
    """Approximate counts of sorted distinct n-grams, block by block."""
    blocks = len(model.blocks)
    own = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    edges = np.searchsorted(own, np.arange(blocks + 1, dtype=np.uint64))
    levels = np.zeros(len(hashes), np.int64)
    for block, low, high in zip(model.blocks, edges[:-1], edges[1:]):
        if high > low:
            levels[low:high] = read_levels(np.frombuffer(block.value, np.uint8), hashes[low:high])
            vars(block).pop("_value", None)  # read again from the executor's disk when next needed
    # Counts of one level spread over a factor of two; the lowest has only one.
    return np.where(levels > 1, 1.4 * np.exp2(levels - 1.0), levels)


def _score_chunk(model: BloomModel, texts: list[bytes]) -> Iterator[tuple]:
    """For each text: tokens, frequent ones, the sum of their base terms, the score, and the other tokens."""
    keys, exact = model.frequent.value
    words = tokens(texts)
    both = pairs(words)
    distinct, inverse = np.unique(np.concatenate([words, both]), return_inverse=True)
    counts = _filter_counts(model, distinct)[inverse]
    seen, pair_seen = counts[:len(words)], counts[len(words):]
    at = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
    known = keys[at] == words if len(keys) else np.zeros(len(words), bool)
    exact_seen = exact[at] if len(keys) else seen  # for the base score alone
    ends = np.flatnonzero(words == END_TOKEN) + 1
    starts = np.concatenate([[0], ends[:-1]])
    context = np.concatenate([[seen[ends[0] - 1]], seen[:-1]])
    single = (seen + 0.1) / (model.train_tokens + 0.1 * (model.distinct + 1))
    pair = np.minimum(pair_seen / np.maximum(context, 1), 1)
    chance = np.where(context > 0, model.pair_weight * pair + (1 - model.pair_weight) * single, single)
    score = np.add.reduceat(np.log10(chance), starts)
    term = np.add.reduceat(np.where(known, np.log10(exact_seen + 0.1), 0.0), starts)
    frequent = np.add.reduceat(known.astype(np.int64), starts)
    for i, (low, high) in enumerate(zip(starts.tolist(), ends.tolist())):
        yield high - low, frequent[i], term[i], score[i], words[low:high][~known[low:high]].view(np.int64)


def score_texts(df: DataFrame, model: BloomModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, beside that of a plain word-frequency model.

    Returns a row for each row given: doc_id, n_tokens (words and one end token),
    n_known (tokens seen in training), base_score (exact word frequencies with 0.1
    added to each count) and score (the filter's smoothed two-word model). A null
    text counts as empty and has its end token alone.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "lm-scores") + "/texts"
    schema = pa.schema([
        ("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("frequent", pa.int64()),
        ("term", pa.float64()), ("score", pa.float64()), ("others", pa.list_(pa.int64())),
    ])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            begin = 0
            for part in _chunks(batch.column(1), 2 * _CHUNK_BYTES):
                columns = list(zip(*_score_chunk(model, part)))
                ids = batch.column(0).slice(begin, len(part))
                rows = pa.array(range(row, row + len(part)), pa.int64())
                begin, row = begin + len(part), row + len(part)
                yield pa.RecordBatch.from_arrays(
                    [rows, ids, *[pa.array(c, f.type) for c, f in zip(columns, list(schema)[2:])]], schema=schema
                )

    texts = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    layout = "row long, doc_id long, n_tokens long, frequent long, term double, score double, others array<long>"
    texts.mapInArrow(score, layout).write.parquet(path)
    scored = spark.read.schema(layout).parquet(path)
    # The frequent words are dealt with; the others are spread over too many words for one to stand out.
    others = (
        scored.select("row", F.explode("others").alias("h")).join(spark.read.schema("h long, n long").parquet(model.words), "h")
        .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 0.1)).alias("found_term"))
    )
    found = F.coalesce("found", F.lit(0))
    unseen = F.col("n_tokens") - F.col("frequent") - found
    below = math.log10(model.train_tokens + 0.1 * (model.distinct + 1))
    base = F.col("term") + F.coalesce("found_term", F.lit(0.0)) + unseen * math.log10(0.1) - F.col("n_tokens") * below
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("frequent") + found).alias("n_known"), base.alias("base_score"), "score"
    )
