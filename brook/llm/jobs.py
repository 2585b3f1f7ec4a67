"""The corpus jobs over the platform tables; each is ``job(spark, data_dir)``.

Every job reads whole tables (``documents``, ``embeddings``, ``pages``, ``labels``)
and returns one row for each of their rows, or for each query and rank.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm import blob_ledger, bloom_lm, bpe, html_text, line_quality, metric_search, mixing, simhash, token_blocks
from brook.session import new_work_dir, prepare


def ready(spark: SparkSession) -> SparkSession:
    """The session with batches for Python bounded in bytes: some texts are thousands of times longer than others."""
    prepare(spark).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return spark


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ready(spark).read.parquet(f"{data_dir}/{name}.parquet")


def id_remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: a fixed division of the documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product with every fiftieth embedding.

    Components count as floor(256 x). Returns (query_id, rank, vec_id, score).
    """
    vectors = _table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), metric_search.quantised(F.col("embedding")).alias("vector")
    )
    return metric_search.top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars)."""
    pages = _table(spark, data_dir, "pages")
    found = html_text.extract_text(pages.select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def fit_quality(docs: DataFrame, data_dir: str) -> line_quality.LineField:
    """The line classifier, learnt from labelled documents outside the held-out third."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet").where(id_remainder(F.col("doc_id"), 3) != 1)
    return line_quality.fit(docs, labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: (doc_id, held_out, score, predicted)."""
    docs = _table(spark, data_dir, "documents")
    field = fit_quality(docs, data_dir)
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    return docs.select(
        "doc_id", held_out.alias("held_out"), line_quality.quality_score(field, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes.

    Sources weigh 3, 1 and 2 in turn. Returns (doc_id, source, size, source_size, target, taken).
    """
    return mixing.mix_report(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to a folder of id blocks and read it back.

    Returns (doc_id, start, n_tokens, ids_crc32). ``tokenizer_dir`` holds the
    vocabulary files and defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = _table(spark, data_dir, "documents")
    path = new_work_dir(spark, "token-files")
    token_blocks.write_blocks(docs, path, f"{folder}/byte_bpe_50k.json")
    read = token_blocks.read_blocks(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 10) == 0, F.lit(False))
    model = bloom_lm.fit(docs.where(~held_out))
    scored = bloom_lm.score_texts(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by merge ranks, decode the ids, and return digests of both.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256).
    """
    ranks = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, ranks).select("doc_id", "ids")
    return encoded.select(
        "doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(spark, ranks, F.col("ids")), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: (doc_id, fingerprint, component_id)."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, most=2)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a ledger of their distinct texts.

    Returns (doc_id, n_assign, n_access, n_hex, base_sha256, spans). Spans are written
    ``kind:start:end`` and joined by commas; the digest covers those of the counted kinds.
    """
    ledger = blob_ledger.BlobLedger(spark, new_work_dir(ready(spark), "secret-ledger"))
    found = ledger.scan(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counted = ("assign", "access", "hex")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*counted))
    return found.select(
        "doc_id", *[F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in counted],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
    )
