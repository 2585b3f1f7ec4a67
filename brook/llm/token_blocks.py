"""Token-id files: fixed-size blocks of ids stored as compressed byte planes.

The texts' ids, in id order and each followed by an end id, form one long
sequence. It is cut into blocks of equal size; in a block the lowest bytes of
all ids come first, then the second bytes, and so on, and each such plane is
compressed with zstandard on its own. High planes of a small vocabulary are
nearly all zero and take almost no space.

A folder holds two Parquet tables. ``blocks`` has a row for each block: its
planes, and where the texts in it begin. ``index`` has each block's first
position in the whole sequence. Spark commits both, so a lost executor leaves no
half-written block, and any store that Spark reaches will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.llm.pieces import PieceEncoder
from brook.llm.shared import SharedFile

BLOCK_SCHEMA = (
    "part int, block int, n_ids int, planes array<binary>, "
    "doc_ids array<long>, doc_starts array<long>, doc_sizes array<long>"
)
"""``doc_starts`` are positions in the part; a text that began in an earlier block is listed again."""


def _library_encoder(vocabulary: bytes) -> PieceEncoder:
    """Encodes pieces with the tokenizers library, as ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.encode_special_tokens = True

    def encode_new(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[int] = []
        sizes = np.zeros(len(pieces), np.int64)
        for begin in range(0, len(pieces), 10_000):
            found = tokenizer.encode_batch_fast(pieces[begin:begin + 10_000], add_special_tokens=False)
            for i, encoding in enumerate(found, begin):
                own = encoding.ids
                sizes[i] = len(own)
                ids.extend(own)
        return np.array(ids, np.uint32), sizes

    return PieceEncoder(encode_new)


def to_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """The compressed byte planes of 32-bit ids, lowest byte first."""
    compress = zstandard.ZstdCompressor(level=level).compress
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids whose compressed byte planes are given."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(decompress(plane), np.uint8) for plane in planes])
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class _BlockCutter:
    """Cuts the id sequence of one part into blocks as texts arrive."""

    def __init__(self, part: int, block_ids: int):
        self.part, self.block_ids = part, block_ids
        self.block = self.position = self.held = 0
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[dict]:
        doc = (doc_id, self.position, len(ids))
        self.position += len(ids)
        while len(ids):
            room = self.block_ids - self.held
            self.docs.append(doc)
            self.ids.append(ids[:room])
            self.held += len(self.ids[-1])
            ids = ids[room:]
            if self.held == self.block_ids:
                yield self.close()

    def close(self) -> dict:
        names, starts, sizes = zip(*self.docs)
        row = {
            "part": self.part, "block": self.block, "n_ids": self.held,
            "planes": to_planes(np.concatenate(self.ids)),
            "doc_ids": names, "doc_starts": starts, "doc_sizes": sizes,
        }
        self.block += 1
        self.held, self.ids, self.docs = 0, [], []
        return row


def write_blocks(
    df: DataFrame, path: str, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text",
    end_id: int = 0, block_ids: int = 1 << 16,
) -> None:
    """Encode every whole text and write the ids in ascending ``doc_id`` order.

    ``vocabulary_path`` is a byte-level BPE vocabulary of the tokenizers library.
    A null or empty text has its end id alone. Null ids come first; rows that
    repeat an id are all written, in no set order among themselves. Other
    columns are left out. An empty table gives an empty folder of blocks.
    """
    spark = df.sparkSession
    vocabulary = SharedFile(spark, vocabulary_path)
    arrow_schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()),
        ("planes", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.built(_library_encoder)
        cutter = _BlockCutter(TaskContext.get().partitionId(), block_ids)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            ids = encoder.encode(batch.column(1).to_pylist())
            for name, own in zip(batch.column(0).to_pylist(), ids):
                for row in cutter.add(name, np.append(own, end)):
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)
        if cutter.held:
            yield pa.RecordBatch.from_pylist([cutter.close()], arrow_schema)

    ordered = (
        df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(cut, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").select("part", "block", "n_ids")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row a part: few enough for one task to add up.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before.orderBy("part")), F.lit(0)).alias("part_start")
    )
    within = before.partitionBy("part").orderBy("block")
    (
        blocks.withColumn("offset", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
        .join(parts, "part")
        .select("part", "block", "n_ids", "part_start", (F.col("part_start") + F.col("offset")).alias("start"))
        .write.parquet(f"{path}/index")
    )


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The texts' ids from a folder of blocks: doc_id, start, n_tokens and ids.

    ``start`` counts the ids before the text in the whole sequence; ``ids`` are
    little-endian unsigned 32-bit integers, the end id included.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    starts = spark.read.schema("part int, block int, part_start long, start long").parquet(f"{path}/index")
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
        ("begin", pa.int64()), ("ids", pa.binary()),
    ])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"])
                low = row["start"]
                rows = []
                for doc_id, start, size in zip(row["doc_ids"], row["doc_starts"], row["doc_sizes"]):
                    start += row["part_start"]
                    begin = max(start, low)
                    own = ids[begin - low:start + size - low]
                    rows.append((doc_id, start, size, begin, own.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind.type) for column, kind in zip(zip(*rows), schema)], schema=schema
                )

    pieces = blocks.join(starts, ["part", "block"]).mapInArrow(
        texts, "doc_id long, start long, n_tokens long, begin long, ids binary"
    )
    whole = F.octet_length("ids") == 4 * F.col("n_tokens")
    # Only texts that lie in several blocks are put together from their pieces.
    joined = (
        pieces.where(~whole).groupBy("doc_id", "start", "n_tokens")
        .agg(F.array_sort(F.collect_list(F.struct("begin", "ids"))).alias("pieces"))
        .withColumn("ids", F.aggregate("pieces", F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"])))
    )
    columns = ["doc_id", "start", "n_tokens", "ids"]
    return pieces.where(whole).select(*columns).unionByName(joined.select(*columns))
