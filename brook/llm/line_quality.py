"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own make-up and that of the lines
before and after it; transition weights make neighbouring labels depend on each
other. Forward-backward passes give each line's probability of being good, and
the document's score is their mean, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_CHARS = 2_000_000
_OWN = 10
FEATURES = 3 * _OWN


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Bit set of every code point: 1 letter, 2 upper case, 4 digit, 8 symbol, 16 white space, 32 sentence end."""
    kinds = np.full(0x110000, 8, np.uint8)
    every = "".join("!" if 0xD800 <= c < 0xE000 else chr(c) for c in range(0x110000))
    for pattern, kind in ((r"[\p{L}\p{M}]+", 1), (r"\p{Lu}+", 3), (r"\p{N}+", 4), (r"\s+", 16)):
        for found in regex.finditer(pattern, every):
            kinds[found.start():found.end()] = kind
    for mark in ".!?。":
        kinds[ord(mark)] |= 32
    for mark in ",.;:'\"()-’、。":
        kinds[ord(mark)] &= ~np.uint8(8)  # ordinary punctuation is no symbol
    return kinds


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines (a row each), their lengths, and the number of lines of each text."""
    joined = "".join(text + "\n" for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _kinds()[codes]
    ends = np.flatnonzero(codes == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    chars = ends - starts

    def count(flags: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (upto[ends] - upto[starts]).astype(float)

    space = (kinds & 16) > 0
    symbol = (kinds & 8) > 0
    word = ~space & np.concatenate([[True], space[:-1]])
    alone = symbol & word & np.concatenate([space[1:], [True]])
    pair = symbol & np.concatenate([[False], symbol[:-1]])
    letters, words, size = count((kinds & 1) > 0), np.maximum(count(word), 1), np.maximum(chars, 1)
    last = kinds[np.maximum(ends - 1, starts)]
    own = np.column_stack([
        np.ones(len(ends)), np.log1p(chars) / 6, letters / size, count((kinds & 2) > 0) / np.maximum(letters, 1),
        count((kinds & 4) > 0) / size, np.minimum(count(symbol) / words, 3), np.minimum(count(pair) / words, 3),
        np.minimum(letters / words / 10, 3), count(alone) / words, (last & 32) > 0,
    ])
    lines = np.fromiter((text.count("\n") + 1 for text in texts), np.int64, len(texts))
    first = np.zeros(len(ends), bool)
    first[np.cumsum(lines) - lines] = True
    before = np.roll(own, 1, axis=0) * ~first[:, None]
    after = np.roll(own, -1, axis=0) * ~np.roll(first, -1)[:, None]
    return np.hstack([own, before, after]), chars, lines


@dataclass
class LineField:
    """Weights of the field: one per feature, and the logarithms of the transition factors."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each line being good, and the expected moves (bad or good to bad or good) of each text."""
        good = 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))
        local = np.column_stack([1 - good, good])
        factor = np.exp(self.moves)
        order = np.argsort(-lines, kind="stable")
        start, length = (np.cumsum(lines) - lines)[order], lines[order]
        forward, backward = local.copy(), np.ones_like(local)
        moves = np.zeros((len(lines), 2, 2))
        longest = int(length[0]) if len(length) else 0
        active = np.searchsorted(-length, -np.arange(1, longest + 1), side="right")
        for step in range(1, longest):
            at = start[:active[step]] + step
            value = local[at] * (forward[at - 1] @ factor)
            forward[at] = value / value.sum(axis=1, keepdims=True)
        for step in range(longest - 1, 0, -1):
            at = start[:active[step]] + step
            ahead = local[at] * backward[at]
            both = forward[at - 1][:, :, None] * factor * ahead[:, None, :]
            moves[order[:active[step]]] += both / both.sum(axis=(1, 2), keepdims=True)
            value = ahead @ factor.T
            backward[at - 1] = value / value.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), moves

    def scores(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean probability of a good line in each text."""
        features, chars, lines = line_features(texts)
        good, _ = self.marginals(features, lines)
        begin = np.cumsum(lines) - lines
        weight = chars + 1.0
        return np.clip(np.add.reduceat(good * weight, begin) / np.add.reduceat(weight, begin), 0, 1)


def train(features: np.ndarray, lines: np.ndarray, good: np.ndarray, rounds: int = 200, penalty: float = 1e-3) -> LineField:
    """Fit the field to texts whose lines all carry the text's label; every text counts the same."""
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    share = 1 / lines / max(len(lines), 1)
    line_share, label = np.repeat(share, lines), np.repeat(good.astype(float), lines)
    seen = np.zeros((2, 2))
    seen[0, 0] = ((lines - 1) * share)[good == 0].sum()
    seen[1, 1] = ((lines - 1) * share)[good == 1].sum()
    size = features.shape[1]
    mean, square = np.zeros(size + 4), np.zeros(size + 4)
    for turn in range(1, rounds + 1):
        chance, moves = field.marginals(features, lines)
        slope = np.concatenate([
            features.T @ ((label - chance) * line_share) - penalty * field.weights,
            (seen - np.tensordot(share, moves, 1) - penalty * field.moves).ravel(),
        ])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        step = 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        field = LineField(field.weights + step[:size], field.moves + step[size:].reshape(2, 2))
    return field


def fit(
    df: DataFrame, labels: DataFrame, max_docs: int = 4000, doc_id: str = "doc_id", text: str = "text",
    quality: str = "quality",
) -> LineField:
    """Learn from the documents that ``labels`` (doc_id and quality, 0 or 1) marks.

    At most ``max_docs`` labelled documents are used, drawn by a hash of their id;
    only their lines' features reach the driver. Null labels are left out. Without
    any labelled document every text scores one half.
    """
    drawn = (
        labels.where(F.col(quality).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(quality).cast("int").alias("good"))
        .orderBy(F.xxhash64("_id"), "_id", "good").limit(max_docs)
    )
    texts = df.select(F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{text}`").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(g, line_features([t or ""])[0].astype(np.float32).tobytes())
                    for g, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            good, features = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(good, pa.int32()), pa.array(features, pa.binary())], names=["good", "features"])

    rows = (
        texts.join(F.broadcast(drawn), "_id").select("good", "text")
        .mapInArrow(measure, "good int, features binary").collect()
    )
    if not rows:
        return LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    parts = [np.frombuffer(row["features"], np.float32).reshape(-1, FEATURES) for row in rows]
    return train(np.vstack(parts).astype(float), np.array([len(p) for p in parts]), np.array([row["good"] for row in rows]))


def quality_score(field: LineField, text: Column) -> Column:
    """Score from 0 (bad) to 1 (good) of each whole text; null and empty texts count as one empty line."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found: list[np.ndarray] = []
        part: list[str] = []
        chars = 0
        for value in texts:
            part.append(value.as_py() or "")
            chars += len(part[-1])
            if chars > _CHUNK_CHARS:
                found.append(field.scores(part))
                part, chars = [], 0
        if part:
            found.append(field.scores(part))
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return score(text)
