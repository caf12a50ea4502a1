"""Streaming sources and exactly-once batch sinks.

Input lines land as Parquet files in a folder; the file source records in
its checkpoint which files each micro-batch read, so a restarted query
replays an unfinished batch with exactly the same rows.  The sinks below
write each micro-batch into its own ``batch_id=N`` folder with overwrite
semantics: a replayed batch replaces its earlier, possibly partial, output
instead of adding to it.  Together that gives exactly-once results without
a transactional table format.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RATING_LINES_SCHEMA = ("line_id bigint, file_name string, line_no bigint, "
                       "loaded_at timestamp, line string")
REQUESTS_SCHEMA = "request_id bigint, user_id int, title_prefix string, requested_at timestamp"


def read_landing(spark: SparkSession, folder: str, schema: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_source(folder: str, name: str) -> str:
    """Where to stream a table of ``folder`` from, whether it is one file or a folder of part files.

    Streams take a plain path for a folder; as a pattern it also matches a file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` under ``path``, with their ``batch_id``.

    An empty result (no batch written yet) has the given schema.
    """
    try:
        return spark.read.schema(f"{schema}, batch_id int").parquet(path)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id int")
        raise


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint folder."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def keep_state(groups: DataFrame, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation for its state alone; :func:`read_state` gives the current groups."""
    writer = groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_state(spark: SparkSession, checkpoint: str, key: str, value: str, upto: int | None = None) -> DataFrame:
    """``(key, value)``: one row per group of the aggregation that runs on ``checkpoint``.

    ``key`` and ``value`` are the fields of each; before the first batch has
    ended there are no groups.
    """
    reader = spark.read.format("statestore")
    if upto is not None:
        reader = reader.option("batchId", upto)
    try:
        return reader.load(checkpoint).select("key", "value")
    except Exception as err:
        if "STDS_" in str(err) and "UNAVAILABLE" in str(err) or "STDS_NO_" in str(err):
            fields = lambda s: f"struct<{', '.join(f.replace(' ', ':', 1) for f in s.split(', '))}>"
            return spark.createDataFrame([], f"key {fields(key)}, value {fields(value)}")
        raise
