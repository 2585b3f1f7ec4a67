"""Periodic runs of words: stretches that repeat a phrase at least twice in a row.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal), at least 2q long, that no neighbouring word extends. Each run is found from
its Lyndon root. For every word, the longest Lyndon word that starts there is compared
with what follows it, and both are extended to the right and to the left. The lengths
come from suffix trees of the text and of its reversal: the longest common extension of
two positions is the depth of their lowest common ancestor, a minimum over an Euler tour
that a sparse table answers in constant time. Time and memory are O(n log n).
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_FOUND = T.StructType([T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])
_REPEATED = re.compile(b"\x01+")


class SuffixTree:
    """Ukkonen's tree of a sequence of integers from 1 up; an end mark, 0, is added."""

    def __init__(self, symbols: list[int]):
        text = [*symbols, 0]
        n, width = len(text), max(text) + 1
        begin, end, link, child = [0], [0], [0], {}
        node = length = edge = waiting = 0
        for i, symbol in enumerate(text):
            waiting, made = waiting + 1, 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    begin.append(i), end.append(n), link.append(0)
                    if made:
                        link[made], made = node, 0
                else:
                    size = end[below] - begin[below]
                    if length >= size:
                        node, length, edge = below, length - size, edge + size
                        continue
                    middle = begin[below] + length
                    if text[middle] == symbol:
                        if made:
                            link[made] = node
                        length += 1
                        break
                    split = child[key] = len(begin)
                    begin.append(begin[below]), end.append(middle), link.append(0)
                    child[split * width + symbol] = split + 1
                    begin.append(i), end.append(n), link.append(0)
                    begin[below] = middle
                    child[split * width + text[middle]] = below
                    if made:
                        link[made] = split
                    made = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - waiting + 1
        self._tour(n, width, begin, end, child)

    def _tour(self, n: int, width: int, begin: list[int], end: list[int], child: dict[int, int]) -> None:
        """Walk around the tree, children in order of their symbols, noting the depth at every step."""
        keys = sorted(child, reverse=True)
        below: list[list[int]] = [[] for _ in begin]
        for key in keys:
            below[key // width].append(child[key])
        depths, place = [0], [0] * n
        path, depth = [0], [0]
        while path:
            if below[path[-1]]:
                node = below[path[-1]].pop()
                deeper = depth[-1] + end[node] - begin[node]
                if end[node] == n and not below[node]:
                    place[n - deeper] = len(depths)
                    depths += deeper, depth[-1]
                    continue
                path.append(node), depth.append(deeper)
            else:
                path.pop(), depth.pop()
                if not path:
                    break
            depths.append(depth[-1])
        #: Where the walk met each suffix: suffixes sort by it.
        self.place = np.array(place)
        self._least = [np.array(depths, dtype=np.int32)]
        while 2 ** len(self._least) <= len(depths):
            last, half = self._least[-1], 2 ** (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``a`` and at ``b``, which differ."""
        first, last = np.minimum(self.place[a], self.place[b]), np.maximum(self.place[a], self.place[b])
        level = np.frexp(last - first + 1)[1] - 1
        found = np.zeros(len(first), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self._least[k][first[at]], self._least[k][last[at] - 2**k + 1])
        return found


def _next_smaller(rank: list[int]) -> list[int]:
    """For every place the next one with a smaller rank, or 0 if there is none."""
    found, open_ = [0] * len(rank), []
    for i, value in enumerate(rank):
        while open_ and rank[open_[-1]] > value:
            found[open_.pop()] = i
        open_.append(i)
    return found


def runs_of(symbols: list[int]) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, period), in this order."""
    n = len(symbols)
    forward, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    rank = forward.place[:n].tolist()
    # Under one of the two orders of the alphabet the root of a run is the longest Lyndon word at its place,
    # and a longest Lyndon word ends where the next smaller suffix starts.
    after = np.array([_next_smaller(rank), _next_smaller([-r for r in rank])])
    order, at = np.nonzero(after)
    then = after[order, at]
    left = back.common(n - at, n - then)
    length, period = left + then - at + forward.common(at, then), then - at
    whole = length >= 2 * period
    return sorted(set(zip((at - left)[whole].tolist(), length[whole].tolist(), period[whole].tolist())))


def _stretches(words: list, least: int) -> list[tuple[int, int]]:
    """Stretches of at least ``least`` words that hold all runs.

    Every word of a run is in it twice, so a word that is alone in its stretch ends it.
    """
    found = [(0, len(words))]
    for _ in range(4):
        parts = []
        for begin, end in found:
            count = Counter(words[begin:end])
            marks = bytes([count[word] > 1 for word in words[begin:end]])
            parts += [(begin + m.start(), begin + m.end()) for m in _REPEATED.finditer(marks) if m.end() - m.start() >= least]
        if parts == found:
            break
        found = parts
    return found


def long_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """The runs of a list of words with at least ``least`` of them, as (start, length, period)."""
    found = []
    for begin, end in _stretches(words, least):
        ids: dict = {}
        symbols = [ids.setdefault(word, len(ids) + 1) for word in words[begin:end]]
        found += [(begin + start, length, period) for start, length, period in runs_of(symbols) if length >= least]
    return found


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that repeat: of every run its first period stays, unless another run drops it."""
    kept, at = [], 0
    for begin, end in sorted((start + period, start + length) for start, length, period in runs):
        if begin > at:
            kept += words[at:begin]
        at = max(at, end)
    return kept + words[at:]


@F.pandas_udf(_FOUND)
def _find(texts: pd.Series, least: pd.Series) -> pd.DataFrame:
    runs, collapsed = [], []
    for text, shortest in zip(texts, least):
        # For bytes, split() takes the six ASCII characters of white space alone.
        words = (text or "").encode().split()
        found = long_runs(words, shortest)
        runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
        collapsed.append(b" ".join(collapse(words, found)).decode())
    return pd.DataFrame({"runs": runs, "collapsed": collapsed})


def find_runs(text: Column, least: int = 12) -> Column:
    """The periodic runs of a text's words, and the text without the repetitions.

    Words are separated by ASCII white space and numbered from 0. The struct holds
    ``runs`` (start, length, period; by start, then period), those of at least ``least``
    words, and ``collapsed``, the remaining words joined by single spaces. A null or
    empty text has no runs and collapses to an empty one.
    """
    return _find(text, F.lit(least))
