"""Main text of web pages, found where a host's pages agree it lies.

Pages of one host share a template. Each page's containers are scored by the
running text directly in them. The path of the best one, or of the one around it that
holds nearly all running text (tags and classes from the
root, numbers left out) is the page's vote. The path with most votes on a host is
then where the text of all its pages is taken from.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|(?P<cut>\Z))"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_SURROUNDINGS = re.compile(r"(?<![a-z])(?:no|has|with|without)[-_]+[a-z]+")
"""Parts of names that tell what is beside an element, such as has-sidebar."""

_HOST_PARTS = 64

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("html body div section article main td th blockquote center details figure".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr caption pre address figcaption hgroup summary "
    "header footer nav aside form fieldset menu dialog hr".split()
)
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
"""Open elements that a start tag ends."""
NOT_TEXT = frozenset("head nav header footer aside button select menu dialog audio video canvas map".split())
NOT_TEXT_NAMES = frozenset(
    "ad ads adverts advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notification pagination pager "
    "popup promo promotion related replies reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget complementary contentinfo search".split()
)
"""Words in classes, ids and roles that mark an element as something else than the article."""
OFTEN_LONG = frozenset(
    "ad ads adverts advert advertisement advertising comment comments consent contentinfo cookie cookies disqus footer "
    "gdpr notice related replies reply respond".split()
)
"""Those of them whose elements may well hold more text than the article."""
RUNNING_TEXT, NEARLY_ALL = 25, 0.95
"""Characters from which a block counts as running text, and the share of it that an article's container has."""


class _Element:
    """An open element. ``marks`` has, for every reason to take it or an element around it
    for something else than the article, the names that give the reason.

    It keeps its own label and a checksum of its path, so that deep pages stay small. The
    nearest block, container and article, which may be the element itself, are at hand.
    """

    __slots__ = ("tag", "label", "parent", "hidden", "marks", "depth", "sum", "inside", "in_link", "block", "container", "article", "score", "running")

    def __init__(self, tag: str, label: str, parent: _Element | None, hidden: bool, marks: tuple[frozenset[str], ...]):
        self.tag, self.label, self.parent, self.hidden, self.marks = tag, label, parent, hidden, marks
        self.depth = parent.depth + 1 if parent else 0
        self.sum = parent.sum if parent else 0
        if tag not in ("", "html", "body"):
            self.sum = zlib.crc32(f"/{label}".encode(), self.sum)
        self.inside = parent is not None and parent.inside
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.block = self if parent is None or tag in BLOCKS else parent.block
        self.container = self if tag in CONTAINERS else parent.container if parent else None
        self.article = self if tag == "article" else parent.article if parent else None
        self.score = self.running = 0.0

    def path(self) -> str:
        """Labels from the body down; pages may leave out the html and body tags."""
        labels, element = [], self
        while element.parent is not None:
            if element.tag not in ("html", "body"):
                labels.append(element.label)
            element = element.parent
        return "/" + "/".join(reversed(labels))

    def root(self) -> _Element:
        element = self
        while element.parent is not None:
            element = element.parent
        return element

    def is_at(self, path: str, path_sum: int) -> bool:
        return self.sum == path_sum and self.path() == path


def _path_sum(path: str | None) -> int:
    return zlib.crc32(path.encode()) if path and path != "/" else 0


def _open(tag: str, attributes: str, parent: _Element, ignored: frozenset[str], path: str | None, path_sum: int) -> _Element:
    label, hidden = tag, tag in NOT_TEXT or parent.hidden
    reasons: dict[str, set[str]] = {"form": {"<form>"}} if tag == "form" else {}
    if attributes and tag in BLOCKS | {"span", "a"}:
        names: list[tuple[str, str]] = []
        for key, value in _ATTRIBUTE.findall(attributes):
            key = key.lower()
            if key not in ("class", "id", "role", "hidden", "style"):
                continue
            value = html.unescape(value.strip("\"'")).lower()
            if key == "hidden" or key == "style" and re.search(r"display\s*:\s*none", value):
                hidden = True
            elif key != "style":
                names += [({"id": "#", "role": "@"}.get(key, "."), name) for name in value.split()]
            if key == "class":
                label += "".join("." + re.sub(r"\d+", "#", name) for name in sorted(value.split()))
        if tag not in ("html", "body", "article", "main"):
            for kind, name in names:
                for word in NOT_TEXT_NAMES.intersection(re.split(r"[^a-z]+", _SURROUNDINGS.sub("", name))):
                    reasons.setdefault(word, set()).add(kind + re.sub(r"\d+", "#", name))
    own = tuple(frozenset(names) for names in reasons.values() if ignored.isdisjoint(names))
    element = _Element(tag, label, parent, hidden, parent.marks + own)
    if path and not element.inside and element.is_at(path, path_sum):
        element.inside = True
        # The path itself has tags and classes, so only ids and roles can still tell such elements apart.
        element.marks = tuple(mark for mark in element.marks if any(name[0] in "#@" for name in mark))
    return element


def _misleading(running: dict[tuple[frozenset[str], ...], int], headed: set[str]) -> frozenset[str]:
    """Names whose elements hold most of the running text, so that they must be around the article.

    ``running`` has the characters under each set of marks, ``headed`` the names around
    a main heading. Where a name's text may well be longer than the article, it must
    have such a heading too. What it marks otherwise is left out of the comparison.
    """
    found: set[str] = set()
    for long in (True, False):
        total, held = 0, Counter[str]()
        for marks, size in running.items():
            names = frozenset().union(*marks)
            lasting = {n for mark in marks if found.isdisjoint(mark) for n in mark if _often_long(n)}
            if long or not lasting:
                total += size
                held.update(dict.fromkeys(names, size))
        found |= {n for n, size in held.items() if 2 * size > total and _often_long(n) == long and (n in headed or not long)}
    return frozenset(found)


def _often_long(name: str) -> bool:
    return not OFTEN_LONG.isdisjoint(re.split(r"[^a-z]+", name))


def page_blocks(page: str, path: str | None = None) -> list[tuple[str, int, _Element]]:
    """The page's blocks of text in order: text, characters in links, innermost element.

    Elements that are no part of an article by their names, and forms, are left out
    unless they hold most of the running text: the page's or, where all text at ``path``
    would be left out, the text there. Tags and classes on the way to ``path`` don't count.
    """
    blocks, misleading = _blocks(page, path, frozenset())
    return _blocks(page, path, misleading)[0] if misleading else blocks


def _tokens(page: str) -> Iterator[re.Match[str]]:
    """The page's tags, comments and raw elements. What looks like a tag but never ends is text."""
    at, unended = 0, 0
    while (token := _TOKEN.search(page, at)) and unended < 16:
        if token["cut"] is None:
            at = token.end()
            yield token
        else:  # the search went to the end of the page
            at, unended = token.start() + 1, unended + 1


def _blocks(page: str, path: str | None, ignored: frozenset[str]) -> tuple[list[tuple[str, int, _Element]], frozenset[str]]:
    blocks: list[tuple[str, int, _Element]] = []
    root, path_sum = _Element("", "", None, False, ()), _path_sum(path)
    root.inside = path == "/"
    stack, open_tags = [root], Counter[str]()
    parts: list[str] = []
    linked = 0
    running: Counter[tuple[bool, tuple[frozenset[str], ...]]] = Counter()
    headed: set[str] = set()

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((text, min(linked, len(text)), stack[-1].block))
            parts.clear()
        linked = 0

    def close(depth: int) -> None:
        if any(element.tag in BLOCKS for element in stack[depth:]):
            flush()
        open_tags.subtract(element.tag for element in stack[depth:])
        del stack[depth:]

    at = 0
    for token in _tokens(page):
        if token.start() > at and not stack[-1].hidden:
            piece = page[at:token.start()]
            in_link = stack[-1].in_link
            if not in_link and (size := len(piece.strip())):
                running[stack[-1].inside, stack[-1].marks] += size
            if not stack[-1].marks:
                parts.append(piece)
                if in_link:
                    linked += len(piece.strip())
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if token["end"]:
            if not open_tags[tag]:
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if stack[depth].tag in ("article", "main", "body") and tag not in BLOCKS:
                    break
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in BLOCKS:
            ended = CLOSED_BY.get(tag, frozenset()) | {"p"}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ended:
                    close(depth)
                    break
                if stack[depth].tag in BLOCKS:
                    break
            flush()
        if tag not in VOID:
            stack.append(_open(tag, token["attributes"], stack[-1], ignored, path, path_sum))
            open_tags[tag] += 1
            if tag == "h1":
                headed.update(*stack[-1].marks)
    if at < len(page) and not stack[-1].hidden:
        running[stack[-1].inside, stack[-1].marks] += len(page[at:].strip())
        if not stack[-1].marks:
            parts.append(page[at:])
    flush()
    there = {marks: size for (inside, marks), size in running.items() if inside}
    if not there or () in there:
        there = Counter()
        for (_, marks), size in running.items():
            there[marks] += size
    return blocks, _misleading(there, headed) if any(there) else frozenset()


def best_container(blocks: list[tuple[str, int, _Element]]) -> tuple[_Element | None, float]:
    """The container that holds the article, and its score.

    A block counts in full for the container around it and by half for the next one out;
    text in links does not count. From the container with most such text the way goes up
    to the first one that holds nearly all of the page's running text, as an article may
    lie in several. Within an article element, the article wins.
    """
    best, most, total = None, -1.0, 0
    containers: dict[int, _Element] = {}
    for text, linked, element in blocks:
        container, share = element.container, 1.0
        running = len(text) if len(text) >= RUNNING_TEXT and 2 * linked < len(text) else 0
        total += running
        if container is not None:
            container.running += running
        while container is not None and share > 0.4:
            container.score += share * (len(text) - linked)
            if container.score > most:
                best, most = container, container.score
            container = container.parent.container if container.parent else None
            share /= 2
        container = element.container
        while container is not None and id(container) not in containers:
            containers[id(container)] = container
            container = container.parent.container if container.parent else None
    if best is None:
        return None, 0.0
    if best.article:
        return best.article, most
    for container in sorted(containers.values(), key=lambda container: -container.depth):
        if container.parent and container.parent.container:
            container.parent.container.running += container.running
    while best.running < NEARLY_ALL * total and best.parent and best.parent.container:
        best = best.parent.container
    # Without a common container, the page as a whole has the article.
    return (best if best.running >= NEARLY_ALL * total else blocks[0][2].root()), most


def main_text(page: str | None, path: str | None) -> str:
    """Text of the elements at ``path``, or of the page's own best container if it has none there."""
    blocks = page_blocks(page or "", path)
    chosen = [text for text, _, element in blocks if element.inside] if path else []
    if not chosen:
        best, _ = best_container(blocks)
        path = best.path() if best else "/"
        chosen = [text for text, _, element in page_blocks(page or "", path) if element.inside]
    return "\n".join(chosen)


def url_host(url: Column) -> Column:
    """The lower-case host name in a URL; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """For every host the path that most of its pages vote for: (host, path).

    Ties go to the higher total score, then to the first path in order. Pages
    without any text have no vote.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
                best, score = best_container(page_blocks(source.as_py() or ""))
                if best is not None:
                    found.append((host, best.path(), int(score)))
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
                names=["host", "path", "score"],
            )

    votes = pages.select(url_host(F.col(f"`{url}`")).alias("host"), F.col(f"`{page}`").alias("html"))
    counted = votes.mapInArrow(vote, "host string, path string, score long").groupBy("host", "path").agg(
        F.count("*").alias("votes"), F.sum("score").alias("score")
    )
    first = F.struct((-F.col("votes")).alias("v"), (-F.col("score")).alias("s"), "path")
    return counted.groupBy("host").agg(F.min(first)["path"].alias("path"))


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page: its blocks in order, one a line.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and scripts
    are left out, but not what only looks like one and holds the article; character references are
    decoded, white space in a block is made one space. A null, empty or text-free page has an empty text; repeated rows are
    kept; a column already called ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def taken(sources: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(s.as_py(), p.as_py()) for s, p in zip(sources, paths)], pa.string())

    # A host may have a large part of all pages: each is dealt to many tasks, and so is its path.
    paths = host_paths(pages, url, page).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_HOST_PARTS - 1))))
    rows = pages.select(
        F.struct("*").alias("row"), url_host(F.col(f"`{url}`")).alias("host"),
        F.pmod(F.xxhash64(F.col(f"`{page}`")), F.lit(_HOST_PARTS)).cast("int").alias("part"),
    )
    found = rows.join(paths, ["host", "part"], "left").withColumn("text", taken(F.col(f"row.`{page}`"), "path"))
    kept = [F.col(f"row.`{c}`") for c in pages.columns if c.lower() != text.lower()]
    return found.select(*kept, F.col("text").alias(text))
