"""Topic and stream sources.

A topic is either a Kafka topic or a Parquet table with Kafka's row layout
(``key, value, topic, partition, offset, timestamp, timestampType``), so jobs
can replay landed topics and tests can run without a broker.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)


def _stream_path(path: str) -> str:
    """File streams need a directory or a glob; a single file is read through a glob."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return path[:-1] + "[t]"
    return path


def scan_topic(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole topic once: a file-backed copy at ``source``, or Kafka when options are given."""
    if kafka_options is not None:
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", source)
        if "assign" not in kafka_options:
            reader = reader.option("subscribe", ",".join(topics or []))
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return reader.load()
    df = spark.read.schema(TOPIC_SCHEMA).parquet(source)
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def scan_topic_range(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows whose offset lies in ``[from_offset, until_offset)`` of their topic partition.

    ``ranges`` has one row per ``(topic, partition)``; partitions without a
    range are skipped. The range table has one row per topic partition, so it
    is broadcast and the records stay where they are. When reading from Kafka,
    pass :func:`range_options` to :func:`scan_topic` to fetch nothing else.
    """
    joined = records.join(F.broadcast(ranges), ["topic", "partition"], "inner")
    return joined.where(
        (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    ).drop("from_offset", "until_offset")


def range_options(ranges: Sequence[tuple[str, int, int, int]]) -> dict[str, str]:
    """Kafka options that read just the half-open ranges ``(topic, partition, from_offset, until_offset)``."""
    parts, starts, ends = {}, {}, {}
    for topic, partition, start, end in ranges:
        parts.setdefault(topic, []).append(partition)
        starts.setdefault(topic, {})[str(partition)] = start
        ends.setdefault(topic, {})[str(partition)] = end
    return {"assign": json.dumps(parts), "startingOffsets": json.dumps(starts), "endingOffsets": json.dumps(ends)}


def stream_topic(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] | None = None,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to topics: Kafka when options are given, else a file-backed copy."""
    if kafka_options is not None:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", ",".join(topics or []))
            .option("startingOffsets", starting)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return reader.load()
    df = stream_table(spark, source, TOPIC_SCHEMA, max_files_per_trigger=max_per_trigger)
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet table (a file, folder or glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


def stream_text_dir(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in a folder (files already there are read first)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).withColumnRenamed("value", "line")


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """UTF-8 lines from a TCP socket, one string column ``line`` per line.

    The socket source keeps no offsets, so such a stream cannot be replayed
    after a failure; use it for interactive feeds only.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .load()
        .withColumnRenamed("value", "line")
    )
