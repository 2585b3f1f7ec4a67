"""The corpus jobs over whole tables, against plain Python over the same rows."""

from __future__ import annotations

import binascii
import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash

from brook.llm import jobs

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def crc(doc_id) -> int:
    return binascii.crc32(str(int(doc_id)).encode())


def lower(text) -> bytes:
    return (text or "").encode().lower()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def table(folder: str, name: str) -> pd.DataFrame:
    import pyarrow.parquet as pq

    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def test_embedding_search_is_exact(spark, folder):
    rows = [
        (int(i), np.floor(np.array(v, np.float64) * 256))
        for i, v in zip(*(table(folder, "embeddings")[c] for c in ("vec_id", "embedding")))
        if v is not None and not any(x is None for x in v) and np.isfinite(np.array(v, float)).all()
    ]
    want = set()
    for query_id, query in rows:
        if query_id % 50 == 0:
            scores = sorted((-int(v @ query), i) for i, v in rows if i != query_id)
            want |= {(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in jobs.embedding_search(spark, folder).collect()} == want


def test_quality_on_held_out_documents(spark, folder):
    found = jobs.document_quality(spark, folder).toPandas().set_index("doc_id")
    assert len(found) == len(table(folder, "documents"))
    assert found["score"].between(0, 1).all()
    labels = table(folder, "labels").dropna(subset=["quality"]).set_index("doc_id")["quality"].astype(int)
    both = found.join(labels, how="inner")
    held = both[both["held_out"]]
    assert (held["held_out"].index.map(lambda i: crc(i) % 3 == 1)).all()
    assert (held["predicted"] == held["quality"]).mean() > 0.95


def test_source_mix_meets_targets(spark, folder):
    docs = table(folder, "documents")
    size = {i: len(WORD.findall((t or "").encode())) for i, t in zip(docs["doc_id"], docs["text"])}
    source = dict(zip(docs["doc_id"], docs["source"]))
    found = jobs.source_mix(spark, folder).toPandas()
    assert len(found) == len(docs)
    total, taken, target = Counter(), Counter(), {}
    for row in found.itertuples():
        assert row.size == size[row.doc_id]
        assert row.taken % max(row.size, 1) == 0 and row.taken <= 2 * row.size
        total[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
    names = sorted((s for s in total if s is not None), key=lambda s: s.encode()) + [None] * (None in total)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, budget, want = set(names), 1.5 * sum(total.values()), {}
    while True:
        level = budget / sum(weight[s] for s in left)
        over = {s for s in left if level * weight[s] > 2 * total[s]}
        if not over:
            break
        want |= {s: 2 * total[s] for s in over}
        budget, left = budget - sum(2 * total[s] for s in over), left - over
    want |= {s: level * weight[s] for s in left}
    for s in names:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 1 + 0.001 * target[s]
    again = jobs.source_mix(spark, folder).toPandas()
    columns = ["doc_id", "taken"]
    assert found[columns].sort_values("doc_id").values.tolist() == again[columns].sort_values("doc_id").values.tolist()


def test_token_files_hold_the_library_ids(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = table(folder, "documents").sort_values("doc_id")
    want, start = [], 0
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), binascii.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.token_files(spark, folder).collect())) == want


def test_token_round_trip_equals_the_library(spark, folder):
    import base64

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    docs = table(folder, "documents")
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        ids = library.encode_ordinary(text or "")
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        want.append((doc_id, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, jobs.token_round_trip(spark, folder).collect())) == sorted(want)


def test_likelihood_base_is_exact_and_the_model_beats_it(spark, folder):
    docs = table(folder, "documents")
    words = {i: [*WORD.findall(lower(t)), None] for i, t in zip(docs["doc_id"], docs["text"])}
    counts = Counter(w for i, own in words.items() if crc(i) % 10 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    found = jobs.text_likelihood(spark, folder).toPandas()
    assert len(found) == len(docs)
    for row in found.itertuples():
        own = words[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert row.held_out == (crc(row.doc_id) % 10 == 0)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
    held = found[found["held_out"]]
    assert held["score"].sum() > held["base_score"].sum()


def test_near_duplicate_groups_are_exact(spark, folder):
    docs = table(folder, "documents")
    prints = {}
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        words = WORD.findall(lower(text))
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    values = sorted(set(prints.values()))
    numbers = np.array(values, np.uint64)
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, value in enumerate(numbers):
        for j in np.flatnonzero(np.bitwise_count(numbers ^ value) <= 2).tolist():
            parent[root(i)] = root(j)
    place = {v: root(i) for i, v in enumerate(values)}
    groups = defaultdict(list)
    for doc_id, value in prints.items():
        groups[place[value]].append(doc_id)
    want = [(i, f"{v:016x}", min(groups[place[v]])) for i, v in sorted(prints.items())]
    assert sorted(map(tuple, jobs.near_duplicate_groups(spark, folder).collect())) == want


def test_page_texts_have_the_articles(spark, folder):
    import html

    found = {r["page_id"]: r for r in jobs.page_texts(spark, folder).collect()}
    pages = table(folder, "pages")
    assert len(found) == len(pages)
    for page_id, source in zip(pages["page_id"], pages["html"]):
        article = re.search(r"<article>(.*)</article>", source or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        lines = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in blocks]
        assert found[page_id]["text"] == "\n".join(line for line in lines if line)
        assert found[page_id]["n_chars"] == len(found[page_id]["text"])
