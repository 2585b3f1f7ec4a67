"""Mapping rows with a resource that each task opens once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Resource = TypeVar("Resource")


def map_opened(
    df: DataFrame, open_resource: Callable[[], Resource], use: Callable[[Resource, pd.DataFrame], pd.DataFrame],
    schema: StructType | str, close: Callable[[Resource], object] | None = None,
) -> DataFrame:
    """Map batches of rows with ``use(resource, batch)``.

    Every task calls ``open_resource`` before its first row and ``close`` after
    its last one, also when it fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield use(resource, batch)
        finally:
            if close is not None:
                close(resource)

    return df.mapInPandas(run, schema)
