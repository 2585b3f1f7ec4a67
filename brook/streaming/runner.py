"""Running Structured Streaming jobs to the end of their input, resumably.

``parquet_stream`` reads a folder of Parquet files as a stream (new files
are picked up as they appear). ``run_available_now`` starts a query with a
checkpoint location and ``availableNow``: it processes everything present,
in as many micro-batches as the rate limits allow, then stops. Run again
with the same checkpoint, it resumes where it stopped and reads only new
input, so a stopped and restarted run ends with the same result as one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from brook.session import prepare
from brook.sources.tables import read_table, table_path


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching ``glob``)."""
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream table ``name`` (``<data_dir>/<name>.parquet``, a file or a folder of part files) as it grows."""
    prepare(spark)
    schema = read_table(spark, data_dir, name).schema
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    if path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path).isDirectory():
        return parquet_stream(spark, table_path(data_dir, name), schema)
    # Spark streams folders only, so a single file is picked out of its folder by name.
    return parquet_stream(spark, data_dir, schema, glob=f"{name}.parquet")


def source_stream(spark: SparkSession, data_dir: str, name: str, source: str | None = None) -> DataFrame:
    """Stream table ``name``, or the files of folder ``source``, which have its columns."""
    if source:
        return parquet_stream(spark, source, read_table(spark, data_dir, name).schema)
    return table_stream(spark, data_dir, name)


def run_available_now(writer: DataStreamWriter, checkpoint: str, timeout_s: int | None = None) -> StreamingQuery:
    """Process all available input with the given checkpoint, then stop.

    Waits as long as the input takes, unless ``timeout_s`` is given; then it
    raises if the query does not finish in time. Raises if the query fails.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
