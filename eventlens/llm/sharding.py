"""Sharding by rendezvous hashing.

Every record key draws a number for each shard and goes to the shard with the
best draw. A new shard only takes the records whose draw for it beats all
others, so no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.plans.common import read

#: Records of a shard are numbered within so many buckets, so that a shard is never sorted in one task.
BUCKETS = 4096


def choose_shard(keys: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard of each key, from 0. A shard's share of all keys is in proportion to its weight.

    The key alone decides, so rows with equal keys, nulls included, share a
    shard. Weights must not be negative; a shard of weight 0 gets nothing.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11) + 0.5) / F.lit(2.0**53)
            draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def number_in_shards(rows: DataFrame, shard: str, keys: Sequence[str], slot: str = "slot") -> DataFrame:
    """Add ``slot``, which numbers the rows of each shard from 0 without gaps.

    Rows are counted by bucket first. The bucket totals, at most ``BUCKETS``
    rows a shard, say where each bucket's numbers start. Rows with equal keys
    have neighbouring slots in no set order.
    """
    placed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    starts = totals.select(shard, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_bucket").orderBy(*keys)
    numbered = placed.withColumn("_place", F.row_number().over(within) - 1)
    joined = numbered.join(F.broadcast(starts), [shard, "_bucket"])  # at most BUCKETS rows a shard
    return joined.withColumn(slot, F.col("_start") + F.col("_place")).drop("_bucket", "_start", "_place")


def document_shards_job(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """Where every document goes among equal shards, its place there, and its shard if there were one more."""
    docs = read(spark, base_dir, "documents")
    key = [F.col("doc_id")]
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1).cast("long")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        choose_shard(key, [1.0] * shards).alias("shard"),
        choose_shard(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    numbered = number_in_shards(placed, "shard", ["doc_id"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
