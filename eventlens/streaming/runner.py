"""Starting, finishing and writing streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.sinks.deltas import BATCH, newest, read_deltas, write_delta
from eventlens.sinks.versions import read_all_versions, read_before, read_latest, write_version

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Hold the state of new streams in RocksDB, so that it may outgrow memory; each batch stores only what it changed.

    A stream that already has a checkpoint goes on with the store it began with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def start(
    stream: DataFrame,
    checkpoint: str,
    batch_writer: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "update",
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    sink_format: str | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a checkpoint; ``batch_writer(batch_df, batch_id)`` handles each micro-batch.

    ``available_now`` processes everything present and stops, which is how
    scheduled catch-up runs and tests drive a stream; otherwise
    ``processing_time`` sets the trigger interval.
    """
    keep_state_on_disk(stream.sparkSession)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if batch_writer is not None:
        writer = writer.foreachBatch(batch_writer)
    elif sink_format:
        writer = writer.format(sink_format)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path) if path else writer.start()


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to end, however long it takes; a failed query raises its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def version_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest complete version of a store written by an earlier batch, if any."""
    return read_before(spark, root, batch_id)


def latest_table(spark: SparkSession, root: str) -> DataFrame | None:
    return read_latest(spark, root)


def upsert_writer(root: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A batch writer that replaces rows by key; read the table with :func:`read_upserts`.

    Update-mode aggregates emit the full new value of every changed key, so
    replacing by key keeps the table equal to the aggregate so far. Only the
    changed rows are written, and a repeated batch changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_delta(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), root, keys, newest(keys), batch_id)

    return write


def read_upserts(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """The rows that :func:`upsert_writer` keeps: the newest of each key."""
    rows = read_deltas(spark, root, newest(keys))
    return None if rows is None else rows.drop(BATCH)


def batch_partition_writer(root: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A batch writer that stores each batch's output as version ``batch_id``; a replay supersedes it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        write_version(out, root, batch_id)

    return write


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All per-batch outputs (the newest attempt of each batch) with their ``batch_id`` column."""
    return read_all_versions(spark, root, "batch_id")
