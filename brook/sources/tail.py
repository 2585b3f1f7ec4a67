"""A resumable source that tails a folder of growing text files.

Each micro-batch reads, for every file, the bytes appended since the last
batch, up to the file's last complete line. The offset is a map from file
name to byte position, saved in the query checkpoint, so a restarted query
resumes exactly where it stopped: no line is lost or read twice. Lines are
decoded as UTF-8 (invalid bytes become U+FFFD); each row carries the file
name and the byte position just after the line's newline.

Executors read the new bytes themselves, large files in several ranges, so
only offsets pass through the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "file string, offset bigint, line string"
FORMAT = "brook_file_tail"
RANGE_BYTES = 64 << 20


def _complete_end(path: str, size: int, chunk: int = 1 << 16) -> int:
    """Byte position just after the last newline at or before ``size``."""
    with open(path, "rb") as fh:
        pos = size
        while pos > 0:
            start = max(0, pos - chunk)
            fh.seek(start)
            block = fh.read(pos - start)
            cut = block.rfind(b"\n")
            if cut >= 0:
                return start + cut + 1
            pos = start
    return 0


class FileRange(InputPartition):
    """The lines of a file that begin from ``start`` on and before ``end``. ``inner`` tells that
    ``start`` may lie within a line, which then belongs to the range before."""

    def __init__(self, folder: str, name: str, start: int, end: int, inner: bool = False):
        self.folder, self.name, self.start, self.end, self.inner = folder, name, start, end, inner


class TailReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.glob_suffix = options.get("suffix", ".txt")
        self.range_bytes = int(options.get("rangeBytes", RANGE_BYTES))

    def _files(self) -> list[str]:
        try:
            names = os.listdir(self.folder)
        except FileNotFoundError:
            return []
        return sorted(n for n in names if n.endswith(self.glob_suffix) and not n.startswith("."))

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        ends = {}
        for name in self._files():
            path = os.path.join(self.folder, name)
            ends[name] = _complete_end(path, os.path.getsize(path))
        return {"files": ends}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        begin = start.get("files", {})
        ranges = []
        for name, stop in sorted(end.get("files", {}).items()):
            first = begin.get(name, 0)
            for at in range(first, stop, self.range_bytes):
                ranges.append(FileRange(self.folder, name, at, min(at + self.range_bytes, stop), at > first))
        return ranges

    def read(self, partition: FileRange):
        with open(os.path.join(partition.folder, partition.name), "rb") as fh:
            fh.seek(partition.start)
            if partition.inner:
                fh.seek(partition.start - 1)
                fh.readline()
            pos = fh.tell()
            while pos < partition.end:
                raw = fh.readline()
                pos += len(raw)
                yield (partition.name, pos, raw[:-1].decode("utf-8", "replace"))

    def commit(self, end: dict) -> None:
        pass


class FileTailSource(DataSource):
    """``spark.readStream.format("brook_file_tail").option("path", folder)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return TailReader(self.options)


def tail_stream(spark: SparkSession, folder: str, suffix: str = ".txt", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Stream the complete new lines of the ``*.txt`` files in ``folder``, at most ``range_bytes`` in a task."""
    import sys

    from pyspark import cloudpickle

    # Spark plans Python stream sources in a separate process that may not
    # have this package on its path, so the source travels by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FileTailSource)
    return spark.readStream.format(FORMAT).option("path", folder).option("suffix", suffix).option(
        "rangeBytes", range_bytes).load()
