"""Written intermediate tables and links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from a new table in the shared checkpoint folder.

    Work behind the table isn't repeated when an executor is lost, or when
    several later steps read it. Joins on it can also split a hot key. Spark
    takes the size of its compressed files for that of its rows, so a join on
    a table that grows with the input should ask for a merge; otherwise rows
    of many times that size may be gathered in the driver for a broadcast.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint_of_table(df: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether two tables hold the same rows."""
    hashed = F.xxhash64(*df.columns)
    return tuple(df.agg(F.count(F.lit(1)), F.sum(hashed.cast("decimal(20,0)")), F.bit_xor(hashed)).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component_id``, the smallest node that links lead to, for every linked node.

    Links are undirected, may repeat, and hold whole numbers; a link with a
    null end or to itself counts for nothing. In each round every node sends
    its larger neighbours to its smallest one, then its smaller ones, until
    only stars around the smallest nodes remain; that takes a number of rounds
    that grows with the logarithm of the longest chain. Everything stays in
    tables, and minima are written before the join so that a node with very
    many neighbours can be split over tasks.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    state = fingerprint_of_table(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        lowest = written(both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("root")), "lowest")
        large = both.join(lowest.hint("merge"), "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct()
        large = written(large, "large-star")
        lowest = written(large.groupBy("hi").agg(F.min("lo").alias("root")), "lowest")
        small = large.join(lowest.hint("merge"), "hi").where("lo != root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        edges = written(small.unionByName(lowest.select("hi", F.col("root").alias("lo"))).distinct(), "small-star")
        before, state = state, fingerprint_of_table(edges)
        if before == state:
            break
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component_id")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component_id")).unionByName(roots)
