"""Customer records on a binary topic: framing, unframing and partition routing.

A frame is a big-endian int32 id, an int32 byte length and the UTF-8 name.
Routing assigns each record a target partition the way the producer would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.frames import decode_frame, encode_frame
from eventlens.operators.layout import route_by_key, route_by_value
from eventlens.plans.common import read
from eventlens.sinks.stores import sink_topic

ROUTING_PARTITIONS = 4


def ingest_framed_records(records: DataFrame, column: str = "value") -> DataFrame:
    """``topic, partition, offset, id, name, error`` for each topic row."""
    decoded = decode_frame(F.col(column))
    return records.select(
        "topic", "partition", "offset",
        decoded["id"].alias("id"), decoded["name"].alias("name"), decoded["error"].alias("error"),
    )


def export_framed_records(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """``<id_col>, frame, frame_hex`` for publishing to the binary topic."""
    frame = encode_frame(F.col(id_col), F.col(name_col))
    return df.select(F.col(id_col), frame.alias("frame"), F.hex(frame).alias("frame_hex"))


def publish_frames(frames: DataFrame, target: str, topic: str, id_col: str = "c_custkey") -> None:
    """Publish frames to ``topic`` keyed by the id as text."""
    sink_topic(frames.withColumn("_key", F.col(id_col).cast("string")), target, topic, value="frame", key="_key")


def customer_key_routing(records: DataFrame, n: int = ROUTING_PARTITIONS) -> DataFrame:
    """``topic, partition, offset, key_text, target, error``: route by the record key."""
    key_text = F.col("key").cast("string")
    return records.select(
        "topic", "partition", "offset",
        key_text.alias("key_text"),
        route_by_key(key_text, n).alias("target"),
        F.when(F.col("key").isNull(), F.lit("null_key")).alias("error"),
    )


def customer_name_routing(decoded: DataFrame, n: int = ROUTING_PARTITIONS) -> DataFrame:
    """``topic, partition, offset, id, name, target, error``: route by the decoded name, hash by id."""
    return decoded.select(
        "topic", "partition", "offset", "id", "name",
        route_by_value(F.col("id"), F.col("name"), n).alias("target"),
        F.when(F.col("name").isNull(), F.lit("null_name")).alias("error"),
    )


# ---- table jobs ------------------------------------------------------------

def framed_customer_decode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_framed_records(read(spark, base_dir, "customer_frames"))


def framed_customer_encode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_framed_records(read(spark, base_dir, "customer"), "c_custkey", "c_name").select(
        "c_custkey", "frame_hex"
    )


def customer_key_routing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_key_routing(read(spark, base_dir, "customer_frames"))


def customer_name_routing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_name_routing(ingest_framed_records(read(spark, base_dir, "customer_frames")))


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

FRAMED_CUSTOMER_DECODE_SQL = """
WITH h AS (SELECT topic, partition, "offset", value, octet_length(value) AS size, hex(value) AS x FROM customer_frames),
p AS (SELECT *,
  CASE WHEN size >= 8 THEN ('0x' || substr(x, 9, 8))::BIGINT END AS ul,
  CASE WHEN size >= 4 THEN ('0x' || substr(x, 1, 8))::BIGINT END AS uid FROM h),
q AS (SELECT *, CASE WHEN ul >= 2147483648 THEN ul - 4294967296 ELSE ul END AS l,
             CASE WHEN uid >= 2147483648 THEN uid - 4294967296 ELSE uid END AS sid FROM p),
r AS (SELECT *, value IS NOT NULL AND (size < 8 OR l < 0 OR size < 8 + l) AS short FROM q)
SELECT topic, partition, "offset",
  CASE WHEN value IS NOT NULL AND NOT short THEN CAST(sid AS INTEGER) END AS id,
  CASE WHEN value IS NOT NULL AND NOT short THEN decode(unhex(substr(x, 17, 2 * l))) END AS name,
  CASE WHEN short THEN 'short_frame' END AS error
FROM r
"""

FRAMED_CUSTOMER_ENCODE_SQL = """
SELECT c_custkey,
  printf('%08X', c_custkey & 4294967295) || printf('%08X', octet_length(encode(coalesce(c_name, ''))))
    || hex(encode(coalesce(c_name, ''))) AS frame_hex
FROM customer
"""
