"""Secret scans of file versions through a ledger of their contents.

A text is known by its SHA-256, so a version that comes again, under any path or at any
time, is the same blob. The ledger keeps which rules have scanned a blob and what they
found. A scan looks only at pairs of blob and rule version that the ledger lacks, and
joins the findings back to all paths.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPAN = T.StructType([T.StructField("rule", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_SCANS = "blob string, rules array<string>, found array<struct<rule: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern``, left to right without overlap, whose
    group ``value`` has at least ``least`` characters. Letters match in their own case
    unless ``any_case``. Change ``version`` along with the others, so blobs are scanned again.
    """

    kind: str
    pattern: str
    least: int = 1
    value: int = 0
    any_case: bool = False
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 24),
    Rule("private-key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("web-token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("service-token", r"\b(?:gh[opsur]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,})"),
)


def _scanner(rules: Sequence[Rule]):
    """A UDF of (text, names of the rules to apply) that returns the spans found, by start."""
    known = {rule.name: (re.compile(rule.pattern, re.ASCII | re.IGNORECASE * rule.any_case), rule) for rule in rules}

    @F.pandas_udf(T.ArrayType(_SPAN))
    def scan(texts: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series([
            [{"rule": name, "start": match.start(), "end": match.end()} for name in wanted for match in known[name][0].finditer(text)
             if len(match[known[name][1].value]) >= known[name][1].least]
            for text, wanted in zip(texts, names)
        ], dtype=object)

    return scan


class BlobLedger:
    """The scans made so far, kept as a Parquet table in ``folder``.

    A scan is written whole or not at all, so one that fails can be run again. Let one
    job at a time write to a ledger.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        spark.createDataFrame([], _SCANS).write.mode("append").parquet(folder)

    def scans(self) -> DataFrame:
        """What each scan added: blob, the rules applied to it, and their findings."""
        return self.spark.read.schema(_SCANS).parquet(self.folder)

    def unseen(self, versions: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
        """The distinct texts of ``versions`` that some rule has not scanned yet: blob, text and those rules."""
        texts = versions.select(F.coalesce("text", F.lit("")).alias("text"))
        blobs = texts.groupBy(address(F.col("text")).alias("blob")).agg(F.first("text").alias("text"))
        done = self.scans().groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
        missing = F.array_except(F.array(*[F.lit(rule.name) for rule in rules]), F.coalesce("done", F.array().cast("array<string>")))
        return blobs.join(done, "blob", "left").select("blob", "text", missing.alias("rules")).where(F.size("rules") > 0)

    def scan(self, versions: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Scan what is new in ``versions`` and return all of them with their findings.

        ``versions`` has a column ``text`` (null counts as empty) and any others, such as
        path and commit. The result has these without the text, ``blob`` and ``found``:
        the spans (kind, start, end) in characters, end exclusive, by start and then in
        the order of ``rules``. Repeated rows stay.
        """
        scan = _scanner(rules)
        new = self.unseen(versions, rules)
        new.select("blob", "rules", scan("text", "rules").alias("found")).write.mode("append").parquet(self.folder)
        kinds = F.array(*[F.lit(rule.name) for rule in rules])
        place = F.array_position(kinds, F.col("span.rule"))
        spans = self.scans().where(F.size("found") > 0).select("blob", F.explode("found").alias("span")).where(place > 0)
        span = F.struct(F.col("span.start").alias("start"), place.alias("place"), F.col("span.end").alias("end"))
        found = spans.groupBy("blob").agg(F.sort_array(F.collect_set(span)).alias("_found"))
        named = F.array(*[F.lit(rule.kind) for rule in rules])
        listed = F.transform("_found", lambda s: F.struct(
            F.element_at(named, s["place"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        addressed = versions.withColumn("blob", address(F.coalesce("text", F.lit("")))).drop("text")
        return addressed.join(found, "blob", "left").select(
            *[F.col(name) for name in addressed.columns],
            F.coalesce(listed, F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")).alias("found"))


def address(text: Column) -> Column:
    """The name of a text in the ledger: its SHA-256 in hexadecimal."""
    return F.sha2(text, 256)
