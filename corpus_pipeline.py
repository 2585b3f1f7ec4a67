"""From raw documents to token ids: the corpus pipeline.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame; its
result is written as Parquet and read again as the next stage's ``docs``. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm import bpe, jobs, line_quality, mixing, simhash
from brook.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines the quality classifier finds mostly good; empty ones go with the bad."""
    jobs.ready(spark)
    field = jobs.fit_quality(docs, data_dir)
    has_text = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return docs.where(has_text & (line_quality.quality_score(field, F.col("text")) >= 0.5))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the lowest id of every group of near-duplicates.

    Documents are told apart by id and text, so different texts may share an id or
    have none. Repeated rows count as one; one without an id stays only if its whole
    group has none.
    """
    jobs.ready(spark)
    digest = F.coalesce(F.sha2("text", 256), F.lit(""))
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest")))
    groups = simhash.near_duplicates(keyed, doc_id="_key", shingle_words=3, most=2)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken; sources weigh 3, 1 and 2 in turn."""
    jobs.ready(spark)
    return mixing.mix(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids, packed as little-endian unsigned 32-bit integers."""
    jobs.ready(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(docs, ranks)
    return encoded.withColumn("n_tokens", bpe.token_count(F.col("ids")))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take ``documents`` through all stages; returns the encoded documents of the mix."""
    path = new_work_dir(jobs.ready(spark), "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
