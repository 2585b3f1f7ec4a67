"""Document fingerprints: a Merkle tree over sections, paragraphs and phrases.

Sections are parted by blank lines, paragraphs by line ends. A paragraph is cut
into phrases of some thirty characters at places that its own characters decide,
so an edit changes the phrases around it and no others. Each node's digest is made
from those below it: equal roots mean equal texts, and following the digests that
differ from the root down leads to what was edited.

A fingerprint is text: the root's digest, then for every section its digest, then
for every paragraph its digest and number of phrases, and at last the phrases'
digests::

    root/section:paragraph*phrases,paragraph*phrases/section:...#phrases
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from brook.llm.pieces import piece_hashes

_CHUNK_CHARS = 1_000_000
_LONGEST_PHRASE = 64
_DIGITS = 8
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


def _phrase_starts(codes: np.ndarray, line_starts: np.ndarray) -> np.ndarray:
    """Positions where phrases begin: at line starts, after one character in 32, and after 64 without either."""
    window = np.zeros(len(codes), np.uint64)
    wide = codes.astype(np.uint64)
    for back, factor in enumerate(_MIX):
        window[back:] += wide[:len(wide) - back] * np.uint64(factor)
    window ^= window >> np.uint64(31)
    cut = np.zeros(len(codes), bool)
    cut[1:] = ((window * np.uint64(_MIX[0])) >> np.uint64(59))[:-1] == 0
    for early in range(1, len(_MIX)):  # where the window reaches back over the line's start
        cut[np.minimum(line_starts + early, len(codes) - 1)] = False
    cut[line_starts] = True
    starts = np.flatnonzero(cut)
    # Text that repeats itself may never give a cut of its own.
    extra = (np.diff(starts, append=len(codes)) - 1) // _LONGEST_PHRASE
    within = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    return np.sort(np.concatenate([starts, np.repeat(starts, extra) + within * _LONGEST_PHRASE]))


def _digest(parts: bytes, size: int = 8) -> bytes:
    return blake2b(parts, digest_size=size).digest()


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of every text."""
    joined = "".join(text + "\n" for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(codes == 10)
    line_starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    starts = _phrase_starts(codes, line_starts)
    hashes = piece_hashes(codes, starts).astype(">u8").tobytes()
    shown = np.frombuffer(hashes, np.uint8).reshape(-1, 8)[:, :_DIGITS // 2].tobytes().hex()
    edges = np.append(np.searchsorted(starts, line_starts), len(starts)).tolist()
    found, line = [], 0
    for text in texts:
        first, sections, paragraphs = edges[line], [], []
        for row in text.split("\n"):
            low, high = edges[line], edges[line + 1]
            paragraphs.append((_digest(hashes[8 * low:8 * high]), high - low))
            line += 1
            if not row.strip():
                sections.append(paragraphs)
                paragraphs = []
        sections.append(paragraphs)
        nodes = [(_digest(b"".join(d for d, _ in section)), section) for section in sections if section]
        tree = "/".join(
            d.hex() + ":" + ",".join(f"{p.hex()}*{n}" for p, n in section) for d, section in nodes
        )
        root = _digest(b"".join(d for d, _ in nodes), 16).hex()
        found.append(f"{root}/{tree}#{shown[_DIGITS * first:_DIGITS * edges[line]]}")
    return found


def likeness(one: str, other: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1; equal roots give 1."""
    if one[:32] == other[:32]:
        return 1.0
    a, b = (np.sort(np.array(re.findall("." * _DIGITS, f.partition("#")[2]), f"U{_DIGITS}")) for f in (one, other))
    names, counts = np.unique(a, return_counts=True)
    found = np.searchsorted(b, names, "right") - np.searchsorted(b, names, "left")
    # Unequal texts never count as equal, even where all their phrases are the same.
    return min(2 * int(np.minimum(counts, found).sum()) / (len(a) + len(b)), 1 - 1e-9)


def changed_paragraphs(one: str, other: str) -> list[dict[str, int]]:
    """Section and paragraph numbers (from 0) of the first text's paragraphs that the other lacks.

    Sections that both have are not looked into.
    """
    if one[:32] == other[:32]:
        return []
    theirs = other.partition("#")[0].split("/")[1:]
    sections = {s.partition(":")[0] for s in theirs}
    paragraphs = {p for s in theirs for p in s.partition(":")[2].split(",")}
    return [
        {"section": i, "paragraph": j} for i, section in enumerate(one.partition("#")[0].split("/")[1:])
        if section.partition(":")[0] not in sections
        for j, paragraph in enumerate(section.partition(":")[2].split(",")) if paragraph not in paragraphs
    ]


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text; a null text counts as empty."""

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        found: list[str] = []
        part: list[str] = []
        chars = 0
        for value in texts:
            part.append(value.as_py() or "")
            chars += len(part[-1])
            if chars > _CHUNK_CHARS:
                found += fingerprints(part)
                part, chars = [], 0
        return pa.array(found + fingerprints(part), pa.string())

    return prints(text)


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1; null where one of them is null."""

    @F.arrow_udf("double")
    def alike(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones.to_pylist(), others.to_pylist())
        return pa.array([None if a is None or b is None else likeness(a, b) for a, b in pairs], pa.float64())

    return alike(one, other)


def fingerprint_changes(one: Column, other: Column) -> Column:
    """Where the first text's paragraphs are missing from the other, as (section, paragraph) numbers from 0."""

    @F.arrow_udf("array<struct<section:int,paragraph:int>>")
    def changed(ones: pa.Array, others: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("section", pa.int32()), ("paragraph", pa.int32())]))
        pairs = zip(ones.to_pylist(), others.to_pylist())
        return pa.array([None if a is None or b is None else changed_paragraphs(a, b) for a, b in pairs], kind)

    return changed(one, other)
