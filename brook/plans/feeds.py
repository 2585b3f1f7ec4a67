"""Shared inputs of the feed jobs: the raw line feeds and the timed-word feed.

``feed_lines`` holds text lines typed into several feeds. The timed-word
feed carries ``event_ms,word,n`` lines; only lines whose first and third
fields are integers (optional sign, ASCII digits, 64 and 32 bits) are
valid, the word is kept exactly, and later fields are ignored. Arrival
order is (arrival_ts, line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators.records import classify_delimited, split_good_bad
from brook.session import new_work_dir, prepare
from brook.sources.tables import read_table

TIMED_WORD_FIELDS = [("event_ms", "bigint"), ("word", "string"), ("n", "int")]
ARRIVAL = ["arrival_ts", "line_no"]


def arrival_order() -> list[Column]:
    return [F.col("arrival_ts").asc(), F.col("line_no").asc()]


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The lines of one feed; the feed filter is pushed into the Parquet scan."""
    prepare(spark)
    return read_table(spark, data_dir, "feed_lines").where(F.col("feed") == name)


def classify_timed_words(lines: DataFrame) -> DataFrame:
    """Timed-word lines with typed ``event_ms``, ``word``, ``n`` and a bad-line reason."""
    return classify_delimited(lines.select("line_no", "arrival_ts", "line"), "line", TIMED_WORD_FIELDS)


def timed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid timed-word rows: line_no, arrival_ts, event_ms, word, n."""
    classified = classify_timed_words(feed(spark, data_dir, "timed_words"))
    good, _ = split_good_bad(classified, ["line_no", "arrival_ts", "event_ms", "word", "n"], [], "drop")
    return good


def write_side_output(df: DataFrame, name: str) -> str:
    """Write a side output (late rows, rejected lines) as a new Parquet table.

    The table goes to a fresh folder under the session's checkpoint folder;
    its path is returned.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return path


def write_split(df: DataFrame, flag: str, name: str) -> tuple[DataFrame, str]:
    """Write classified rows once, partitioned by the boolean ``flag``, and
    return the flagged-true rows read back (partition pruning reads only
    them) together with the table's path; the false rows stay in
    ``<path>/<flag>=false`` as the side output. One pass over the input
    gives both outputs."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").partitionBy(flag).parquet(path)
    kept = spark.read.schema(df.schema).parquet(path).where(F.col(flag))
    return kept.drop(flag), path
