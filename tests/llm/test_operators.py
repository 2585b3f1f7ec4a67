"""The corpus operators on small made-up rows: nulls, empty and long texts, ties,
repeated rows, empty tables and columns whose names clash with theirs."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from brook.llm import (
    bloom_lm, bpe, components, html_text, line_quality, merkle, metric_search, mixing, simhash, token_blocks, warc,
)
from brook.session import new_work_dir

DOCS = "doc_id long, text string, source string, size string, row int, draw int, h int"
LONG = "word " * 30_000
ROWS = [
    (1, "One two three four.\nFive six.", "a", "x", 1, 1, 1),
    (1, "One two three four.\nFive six.", "a", "x", 1, 1, 1),
    (2, None, None, None, None, None, None),
    (3, "", "b", "y", 2, 2, 2),
    (4, LONG, "b", "y", 2, 2, 2),
    (None, "nobody knows this one", None, "z", 3, 3, 3),
    (5, " \t\n", "a", "z", 3, 3, 3),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_bpe_round_trip(spark, docs, no_docs, vocabulary):
    ranks = f"{vocabulary}/byte_bpe_multi_50k.tiktoken"
    encoded = bpe.encode(docs, ranks)
    assert encoded.columns == [*docs.columns, "ids"]
    rows = encoded.select("text", bpe.decode(spark, ranks, F.col("ids")).alias("back")).collect()
    assert len(rows) == len(ROWS)
    assert all(bytes(r["back"]).decode() == (r["text"] or "") for r in rows)
    assert bpe.encode(no_docs, ranks).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab 's'tre'll\n\t\xa0　é漢½3,.!😀", max_size=40), max_size=8))
def test_bpe_equals_the_library_on_any_text(texts):
    import base64

    import tiktoken

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    if path not in _LIBRARY:
        with open(path, "rb") as file:
            table = bpe.RankTable(file.read())
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        own = bpe.PieceEncoder(lambda pieces: bpe.encode_pieces(table, pieces))
        _LIBRARY[path] = own, tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table.ranks, special_tokens={})
        assert base64.b64encode(table.tokens[0])
    own, library = _LIBRARY[path]
    assert [ids.tolist() for ids in own.encode(texts)] == [library.encode_ordinary(t) for t in texts]


_LIBRARY: dict = {}


def test_bpe_merges_long_pieces_and_many_pieces_alike(vocabulary):
    import tiktoken

    with open(f"{vocabulary}/byte_bpe_50k.tiktoken", "rb") as file:
        table = bpe.RankTable(file.read())
    library = tiktoken.Encoding("own", pat_str=r"[^\n]+", mergeable_ranks=table.ranks, special_tokens={})
    rng = random.Random(5)
    many = ["".join(rng.choices("aeinrst漢", k=rng.randint(1, 40))) for _ in range(400)]
    long = ["a" * 30_001, "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=30_000))]
    ids, sizes = bpe.encode_pieces(table, many + long)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode_ordinary(p) for p in many + long]


def test_token_blocks_round_trip(spark, docs, no_docs, vocabulary):
    path = new_work_dir(spark, "blocks") + "/a"
    token_blocks.write_blocks(docs, path, f"{vocabulary}/byte_bpe_50k.json", block_ids=1000)
    rows = sorted(token_blocks.read_blocks(spark, path).collect(), key=lambda r: r["start"])
    assert len(rows) == len(ROWS)
    start = 0
    for row in rows:
        assert row["start"] == start and len(row["ids"]) == 4 * row["n_tokens"]
        assert np.frombuffer(row["ids"], np.uint32)[-1] == 0
        start += row["n_tokens"]
    assert [r["doc_id"] for r in rows] == [None, 1, 1, 2, 3, 4, 5]
    empty = new_work_dir(spark, "blocks") + "/b"
    token_blocks.write_blocks(no_docs, empty, f"{vocabulary}/byte_bpe_50k.json")
    assert token_blocks.read_blocks(spark, empty).count() == 0


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 5000, dtype=np.uint32)
    assert (token_blocks.from_planes(token_blocks.to_planes(ids)) == ids).all()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(1, 9)), min_size=1, max_size=12, unique_by=lambda p: p[0]), st.floats(0, 1))
def test_budget_fit_never_exceeds(stock, share):
    sizes, counts = (np.array(c, np.int64) for c in zip(*stock))
    budget = int(share * (sizes * counts).sum())
    take = mixing.fit_budget(sizes, counts, budget)
    assert (take >= 0).all() and (take <= counts).all()
    total = int((sizes * take).sum())
    assert budget - max(sizes.max(), 1) < total <= budget or total == budget


def test_mix_of_odd_rows(docs, no_docs):
    report = mixing.mix_report(docs).collect()
    assert len(report) == len(ROWS)
    assert {r["doc_id"]: r["size"] for r in report} == {1: 6, 2: 0, 3: 0, 4: 30_000, None: 4, 5: 0}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = sum(r["taken"] for r in report)
    assert taken == sum(len((r["text"] or "").split()) for r in mixed.collect())
    assert mixing.mix_report(no_docs).count() == mixing.mix(no_docs).count() == 0


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 1000)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    # a stops at 20; b, c and the null source share the rest by 1, 2 and 3, of which the last stops at 2000.
    rest = 1.5 * 3010 - 20 - 2000
    assert found == pytest.approx({"a": 20, None: 2000, "b": rest / 3, "c": 2 * rest / 3})


def test_near_duplicates_of_odd_rows(docs, no_docs):
    found = [tuple(r) for r in simhash.near_duplicates(docs).collect()]
    assert len(found) == len(ROWS)
    empty = [r for r in found if r[1] == "0" * 16]
    assert sorted(r[0] for r in empty) == [2, 3, 5] and {r[2] for r in empty} == {2}
    assert [r[2] for r in found if r[0] == 1] == [1, 1]
    assert [r[2] for r in found if r[0] is None] == [None]
    assert simhash.near_duplicates(no_docs).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=5), st.integers(0, 4), st.integers(0, 10**6))
def test_gray_index_finds_every_near_pair(centres, most, seed):
    draw = random.Random(seed)
    values = {c ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(4))) & (2**64 - 1) for c in centres for _ in range(12)}
    values = np.array(sorted(values), np.uint64)
    groups = np.array([draw.randrange(2) for _ in values])
    found = [tuple(sorted(p)) for a, b in simhash.GrayIndex(groups, values).near(most) for p in zip(a.tolist(), b.tolist())]
    want = {
        (i, j) for i in range(len(values)) for j in range(i + 1, len(values))
        if groups[i] == groups[j] and int(values[i] ^ values[j]).bit_count() <= most
    }
    assert len(found) == len(set(found)) and set(found) == want


def test_components_of_a_long_chain(spark):
    chain = list(range(60))
    random.Random(3).shuffle(chain)
    edges = [*zip(chain, chain[1:]), (100, 101), (100, 101), (7, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_search_with_ties_repeats_and_odd_vectors(spark):
    rows = [(i, [1.0, 0.5]) for i in range(300)] + [
        (300, None), (301, [1.0, None]), (302, [float("nan"), 1.0]), (303, [float("inf"), 1.0]), (304, [9.0, 9.0]), (305, [1.0]),
    ]
    table = spark.createDataFrame(rows, "id long, embedding array<float>").select(
        "id", metric_search.quantised(F.col("embedding")).alias("vector")
    )
    found = {tuple(r) for r in metric_search.top_k(table, table.where("id in (0, 7, 300, 305)"), 3).collect()}
    best = 256 * 2304 + 128 * 2304
    tie = 256 * 256 + 128 * 128
    assert found == {(0, 1, 304, best), (0, 2, 1, tie), (0, 3, 2, tie), (7, 1, 304, best), (7, 2, 0, tie), (7, 3, 1, tie)}
    assert metric_search.top_k(table.where("false"), table, 3).count() == 0


def test_tree_search_equals_brute_force():
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.normal(0, 30, (3000, 8)))
    vectors[:500] = vectors[0]
    tree = metric_search.MTree(np.arange(3000), vectors)
    for query in [0, 600, 2999]:
        scores = vectors @ vectors[query]
        want = sorted(((-int(s), i) for i, s in enumerate(scores) if i != query))[:7]
        assert tree.search(vectors[query], query, 7) == [(-s, i) for s, i in want]


def test_merkle_fingerprints_locate_edits(spark):
    text = "First line.\nSecond line, a little longer.\n\nNew section here.\nIts last line."
    edited = text.replace("New section", "Other section")
    rows = spark.createDataFrame([(text, edited), (text, text), (None, ""), (LONG, LONG + "x")], "a string, b string")
    prints = rows.select(merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    found = prints.select(
        merkle.fingerprint_likeness(F.col("a"), F.col("b")).alias("like"), merkle.fingerprint_changes(F.col("a"), F.col("b")).alias("changes")
    ).collect()
    assert [[tuple(c) for c in r["changes"]] for r in found] == [[(1, 0)], [], [], [(0, 0)]]
    assert 0.5 < found[0]["like"] < 1 and found[1]["like"] == found[2]["like"] == 1 and 0.9 < found[3]["like"] < 1


# The pages below are made up for the tests.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><ul class="menu"><li>Home</ul>
<div class="post-%d"><h1>Head&amp;line</h1><p>Some <b>bold</b>\n text&nbsp;here.<p>More text, with a <a href="/">link</a>.
<div class="ad">Buy!</div><div id="comments"><p>I disagree at great length, and so does everybody else here.</p></div></div>
<script>var a = "<p>no</p>";</script><aside>Side</aside><form>Name</form><footer>End</footer></body></html>"""


def test_html_text_follows_the_host(spark):
    odd = '<body><div class="post-9"><p>Short.</p></div><div class="other"><p>A long teaser that is not the article at all.</p></div>'
    rows = [(i, f"https://one.example/{i}", PAGE % i, "kept") for i in range(3)]
    rows += [(3, "https://one.example/x", odd, "kept"), (4, None, odd, "kept"), (5, "no url", None, "kept"), (6, "https://two.example", "", "kept"),
             (7, "https://two.example", "plain &lt;text&gt;", "kept"), (7, "https://two.example", "plain &lt;text&gt;", "kept")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = html_text.extract_text(pages)
    assert found.columns == ["page_id", "url", "html", "host", "text"]
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert found.count() == len(rows)
    assert texts[0] == texts[2] == "Head&line\nSome bold text here.\nMore text, with a link."
    assert texts[3] == "Short."
    assert texts[4] == "A long teaser that is not the article at all."
    assert texts[5] == texts[6] == "" and texts[7] == "plain <text>"
    assert html_text.extract_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("around", [
    '<div class="content no-sidebar">%s</div>',
    '<div id="main" class="has-sidebar">%s</div>',
    '<div class="elementor-widget-container">%s</div>',
    '<article><div class="elementor-widget-container">%s</div></article>',
    '<form method="post" id="aspnetForm"><div class="page">%s</div></form>',
    '<div aria-hidden="false" data-class="menu">%s</div>',
    '<div title="a class=menu hidden">%s</div>',
])
def test_html_text_keeps_articles_in_elements_named_like_something_else(around):
    # The pages are made up for the test.
    lines = ["The bridge was closed on Monday.", "It will open again in spring, the town says."]
    article = "".join(f"<p>{line}</p>" for line in lines)
    comments = f'<div id="comments"><p>{"I disagree at great length. " * 20}</p></div>'
    page = f'<body><section>Our paper</section>{around % article}<div class="sidebar">Weather</div>{comments}</body>'
    best, _ = html_text.best_container(html_text.page_blocks(page))
    assert html_text.main_text(page, None) == html_text.main_text(page, best.path()) == "\n".join(lines)
    short = page.replace(article, "<p>Short.</p>")
    assert html_text.main_text(short, best.path()) == "Short."


def test_one_of_each_group_stays_whatever_its_id(spark):
    # The texts are made up for the test.
    bridge, harbour, mill = ("the old bridge over the river was closed on monday for repairs",
                             "ships wait outside the harbour until the storm has moved on", "a miller grinds corn")
    rows = [(1, bridge), (1, harbour), (1, harbour), (2, bridge), (None, mill), (None, mill), (None, harbour), (None, "quite another")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, bridge), (1, harbour), (None, mill), (None, "quite another")], key=str)


def test_archive_round_trip(spark):
    tricky = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>" + "é" * 100
    rows = [(1, "http://a.example/\r\nX: y", tricky, None), (2, None, tricky, "n: 2"), (3, "http://b.example", None, None), (4, "u", "short", None), (5, "u", "short", None)]
    # Pages without an id, two that share one, and a repeated row.
    rows += [(None, "p", "first", None), (None, "q", "second", "n: 3"), (6, "p", tricky, None), (6, "q", "other", None), (7, "r", "twice", None)] + [(7, "r", "twice", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, metadata string")
    path = new_work_dir(spark, "warc") + "/a"
    warc.write_captures(pages, path, metadata="metadata")
    captures = warc.assemble_captures(warc.read_records(spark, path)).withColumn("page", warc.page_of(F.col("record_id"))).collect()
    found = {r["page"]: r for r in captures}
    one, two = found[1], found[2]
    assert bytes(one["payload"]).decode() == tricky and one["record_type"] == "response"
    assert two["record_type"] == "revisit" and two["refers_to"] == one["record_id"] and two["payload_bytes"] == len(tricky.encode())
    assert [bytes(m["block"]) for m in two["metadata"]] == [b"n: 2"] and one["metadata"] == []
    assert found[5]["record_type"] == "response"
    assert sorted(bytes(r["payload"]) for r in captures if r["page"] is None) == [b"first", b"second"]
    assert sorted(r["record_type"] for r in captures if r["page"] == 6) == ["response", "revisit"]
    assert found[7]["copies"] == 2 and sum(r["copies"] for r in captures) == len(rows)
    empty = new_work_dir(spark, "warc") + "/b"
    warc.write_captures(pages.where("false"), empty)
    assert warc.read_records(spark, empty).count() == 0


def test_line_quality_of_odd_rows(spark, docs, no_docs):
    rows = [(i, ("fine words in a row. " if i % 2 else "BAD!! $$$ ### ") * 5 + "\nand so on", i % 2) for i in range(60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = known.select("doc_id", "quality").unionByName(spark.createDataFrame([(2, None), (None, 1)], "doc_id long, quality int"))
    field = line_quality.fit(known, labels)
    scores = known.select("quality", line_quality.quality_score(field, F.col("text")).alias("s")).collect()
    assert all((r["s"] >= 0.5) == (r["quality"] == 1) for r in scores)
    found = docs.select(line_quality.quality_score(field, F.col("text")).alias("s")).collect()
    assert len(found) == len(ROWS) and all(0 <= r["s"] <= 1 for r in found)
    blank = line_quality.fit(no_docs, labels)
    assert docs.select(line_quality.quality_score(blank, F.col("text")).alias("s")).distinct().collect()[0]["s"] == 0.5


def test_forward_backward_equals_enumeration():
    from itertools import product

    draw = np.random.default_rng(2)
    field = line_quality.LineField(draw.normal(size=3), draw.normal(size=(2, 2)))
    lines = np.array([4, 1, 3])
    features = draw.normal(size=(8, 3))
    chance, moves = field.marginals(features, lines)
    low = 0
    for text, size in enumerate(lines):
        own, total, good, pairs = features[low:low + size] @ field.weights, 0.0, np.zeros(size), np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(size)):
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(own @ np.array(labels) + sum(field.moves[s] for s in steps))
            total, good = total + weight, good + weight * np.array(labels)
            for s in steps:
                pairs[s] += weight
        assert chance[low:low + size] == pytest.approx(good / total)
        assert moves[text] == pytest.approx(pairs / total)
        low += size


def test_language_model_of_odd_rows(docs, no_docs):
    model = bloom_lm.fit(docs)
    found = bloom_lm.score_texts(docs, model).collect()
    assert len(found) == len(ROWS)
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {1: 7, 2: 1, 3: 1, 4: 30_001, None: 5, 5: 1}
    assert all(r["n_known"] == r["n_tokens"] and r["score"] < 0 for r in found)
    unknown = bloom_lm.score_texts(docs, bloom_lm.fit(no_docs)).collect()
    assert len(unknown) == len(ROWS) and all(r["n_known"] == 0 for r in unknown)
    assert bloom_lm.score_texts(no_docs, model).count() == 0


def test_filter_keeps_counts_to_a_factor_of_two():
    draw = np.random.default_rng(4)
    hashes = draw.integers(0, 1 << 63, 20_000, dtype=np.uint64)
    counts = draw.zipf(1.6, 20_000).clip(max=10**6)
    block = bloom_lm.make_block(hashes, counts)
    levels = bloom_lm.read_levels(block, hashes)
    assert (levels >= 1 + np.floor(np.log2(counts))).all()
    assert (levels == 1 + np.floor(np.log2(counts))).mean() > 0.95
    assert (bloom_lm.read_levels(block, hashes + np.uint64(1 << 63)) == 0).mean() > 0.95


@pytest.mark.parametrize("page,kept", [
    ('<div class="lead"><p>%s</p></div><div class="rest"><p>%s</p></div>', 2),
    ('<div class="c"><div class="one"><p>%s</p></div><div class="two"><p>%s</p><p>%s</p></div></div><div class="menu">A menu that is left out.</div>', 3),
    ('<div class="c"><p>%s</p><blockquote><p>%s</p><p>%s</p><p>%s</p></blockquote><p>%s</p></div>', 5),
    ('<p>%s</p><p>%s</p>', 2),
    ('<table><tr><td class="a w-1/2">%s</td><td class="b w-1/2">%s</td></tr></table>', 2),
])
def test_html_text_keeps_articles_in_several_containers(page, kept):
    lines = [f"Sentence number {i} of an article that goes on for a while." for i in range(kept)]
    page = f"<html><body>{page}<div class='x'>Imprint</div></body></html>" % tuple(lines)
    best, _ = html_text.best_container(html_text.page_blocks(page))
    for found in (html_text.main_text(page, None), html_text.main_text(page, best.path())):
        assert found.removesuffix("\nImprint") == "\n".join(lines)


@pytest.mark.parametrize("part", ["<div>", "<div class='c'>x", "<a ", "</p>", "<b>x</i>", "<", "<p title='"])
def test_html_text_takes_long_broken_pages_in_linear_time(part):
    def seconds(size: int) -> float:
        start = time.process_time()
        html_text.main_text("<p>Text.</p>" + part * (size // len(part)), "/div.c")
        return time.process_time() - start

    assert seconds(80_000) < 0.5 + 8 * seconds(20_000)


def test_language_model_reads_its_counts_from_the_filter(spark):
    """Texts made up for the test: scores stay within the filter's rounding of those from exact counts."""
    random.seed(5)
    made = [" ".join(random.choices("abcdefghij", range(10, 0, -1), k=60)) for _ in range(200)]
    texts = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    model = bloom_lm.fit(texts)
    sequences = [[*text.split(), None] for text in made]
    single, double = Counter(w for s in sequences for w in s), Counter(p for s in sequences for p in zip([None, *s], s))
    total, found = sum(single.values()), {r["doc_id"]: r for r in bloom_lm.score_texts(texts, model).collect()}
    for i, sequence in enumerate(sequences):
        exact = sum(math.log10(
            model.pair_weight * double[before, word] / single[before]
            + (1 - model.pair_weight) * (single[word] + 0.1) / (total + 0.1 * (len(single) + 1))
        ) for before, word in zip([None, *sequence], sequence))
        assert 0 < abs(found[i]["score"] - exact) < 0.16 * len(sequence)
