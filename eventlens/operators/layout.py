"""Physical layout: repartitioning, exact placement, partition profiles and routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_rows(df: DataFrame, how: str, keys: Sequence[str] = (), n: int | None = None) -> DataFrame:
    """``range``, ``hash``, ``round_robin`` or ``coalesce`` layout."""
    if how == "range":
        return df.repartitionByRange(n, *keys) if n else df.repartitionByRange(*keys)
    if how == "hash":
        return df.repartition(n, *keys) if n else df.repartition(*keys)
    if how == "round_robin":
        return df.repartition(n)
    if how == "coalesce":
        return df.coalesce(n)
    raise ValueError(f"unknown layout {how!r}")


def partition_by_rule(df: DataFrame, rule: Column, n: int) -> DataFrame:
    """Place each row in the partition numbered by ``rule`` (an int column in ``[0, n)``)."""
    return df.withColumn("_target", rule.cast("int")).repartitionById(n, "_target").drop("_target")


def partition_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows per physical partition with the smallest and largest ``key`` in it."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key")
    )


def default_hash(col: Column) -> Column:
    return F.xxhash64(col)


def route_by_key(key_text: Column, n: int, hash_fn=default_hash) -> Column:
    """Target partition for a text key: keys starting with ``1`` go to the last partition,
    others hash over the first ``n - 1``. Null keys give null. Needs ``n >= 2``."""
    if n < 2:
        raise ValueError("routing by key needs at least two partitions")
    return (
        F.when(key_text.isNull(), F.lit(None))
        .when(key_text.startswith("1"), F.lit(n - 1))
        .otherwise(F.pmod(hash_fn(key_text), F.lit(n - 1)))
        .cast("int")
    )


def route_by_value(key: Column, name: Column, n: int, hash_fn=default_hash) -> Column:
    """Target partition: names containing ``1`` go to the last partition; others hash ``key`` over all ``n``."""
    return (
        F.when(name.isNull(), F.lit(None))
        .when(name.contains("1"), F.lit(n - 1))
        .otherwise(F.pmod(hash_fn(key), F.lit(n)))
        .cast("int")
    )
