"""Splitting texts into the pieces that byte-level BPE encodes one by one.

The usual split pattern of byte-level BPE vocabularies is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every piece is encoded on its own, and most pieces repeat, so a task finds the
pieces of many texts at once with numpy, encodes each new one once and looks up
the rest. Pieces are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import regex

SPACE, LETTER, NUMBER, OTHER = range(4)
_CHUNK_CHARS = 2_000_000
_MAX_CACHED = 3_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _char_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    classes = np.full(0x110000, OTHER, np.uint8)
    # Surrogates never occur in texts; a stand-in keeps positions equal to code points.
    every = "".join("!" if 0xD800 <= c < 0xE000 else chr(c) for c in range(0x110000))
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            classes[found.start():found.end()] = kind
    return classes


@lru_cache(maxsize=1)
def _powers() -> np.ndarray:
    """Powers of the hash's multiplier, for positions within a piece."""
    return np.multiply.accumulate(np.full(1 << 16, _STEP, np.uint64))


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions where pieces begin in texts laid end to end.

    ``codes`` are code points, ``text_starts`` the position of every non-empty
    text's first character.
    """
    n = len(codes)
    kind = _char_classes()[codes]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word stands apart from the run before it ...
    before_word = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:n]
    start[:-1] |= before_word
    # ... and a plain space is part of the word.
    start[1:] &= ~(before_word & (codes[:-1] == 32))
    quotes = np.flatnonzero((codes == 39) & start)
    if len(quotes):
        padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
        inside = np.concatenate([first, np.ones(3, bool)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        same1 = ~inside[quotes + 1]
        same2 = same1 & ~inside[quotes + 2]
        short = same1 & np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= same2 & (one == ord(a)) & (two == ord(b))
        for where, size in ((quotes[short], 2), (quotes[long], 3)):
            start[where + 1] = False
            ends = where + size
            start[ends[ends < n]] = True
    return np.flatnonzero(start)


def piece_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every piece's characters."""
    lengths = np.diff(starts, append=len(codes))
    powers = _powers()
    if len(lengths) and lengths.max() > len(powers):
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, np.uint64))
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    terms = (codes.astype(np.uint64) + np.uint64(1)) * powers[place]
    sums = np.add.reduceat(terms, starts) if len(starts) else terms
    return (sums ^ (sums >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen.

    ``encode_new`` gets distinct pieces and returns all their ids, end to end,
    and the number of ids of each. The memory holds at most a few million
    pieces; when it is full it starts afresh.
    """

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode_new = encode_new
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._begin = np.zeros(0, np.int64)
        self._size = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, sizes = self._encode_new(pieces)
        if len(self._keys) > _MAX_CACHED:
            self._forget()
        begin = len(self._ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._begin = np.insert(self._begin, at, begin)
        self._size = np.insert(self._size, at, sizes)
        self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])

    def _chunk(self, texts: list[str]) -> Iterator[np.ndarray]:
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(lengths)
        if not len(codes):
            yield from (np.zeros(0, np.uint32) for _ in texts)
            return
        starts = piece_starts(codes, (ends - lengths)[lengths > 0])
        keys, where, each = np.unique(
            piece_hashes(codes, starts), return_index=True, return_inverse=True
        )
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        if len(self._keys) + np.count_nonzero(~known) > _MAX_CACHED:
            self._forget()
            known[:] = False
        if not known.all():
            stops = np.append(starts[1:], len(codes))
            fresh = where[~known]
            self._learn(
                keys[~known],
                [joined[a:b] for a, b in zip(starts[fresh].tolist(), stops[fresh].tolist())],
            )
        at = np.searchsorted(self._keys, keys)
        begin, size = self._begin[at][each], self._size[at][each]
        upto = np.cumsum(size)
        ids = self._ids[np.arange(upto[-1]) + np.repeat(begin - (upto - size), size)]
        # Ids before each text: those of all pieces that begin before it ends.
        total = np.concatenate([[0], upto])
        cut = total[np.searchsorted(starts, ends)]
        low = 0
        for high in cut.tolist():
            yield ids[low:high]
            low = high

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of every text in order; a null text counts as empty."""
        part: list[str] = []
        chars = 0
        for text in texts:
            part.append(text or "")
            chars += len(part[-1])
            if chars >= _CHUNK_CHARS:
                yield from self._chunk(part)
                part, chars = [], 0
        if part:
            yield from self._chunk(part)
