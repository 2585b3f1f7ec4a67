"""Small files that every task needs, such as tokenizer vocabularies."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

_BUILT: dict[tuple[str, str], Any] = {}


class SharedFile:
    """A vocabulary file of a few megabytes, read once by the driver and broadcast.

    ``built`` turns its bytes into an object, once in each Python worker.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self._key = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def built(self, build: Callable[[bytes], Any]) -> Any:
        key = (self._key, build.__qualname__)
        if key not in _BUILT:
            _BUILT[key] = build(self._content.value)
        return _BUILT[key]
