"""Sorting, first rows and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, order: Sequence[Column], within_partitions: bool = False) -> DataFrame:
    """Total order (range-partitioned sort) or a sort inside each partition."""
    return df.sortWithinPartitions(*order) if within_partitions else df.orderBy(*order)


def first_n(df: DataFrame, n: int, order: Sequence[Column], out: str | None = "rank") -> DataFrame:
    """First ``n`` rows in a total ``order``.

    ``orderBy(...).limit(n)`` becomes a per-task top-n followed by one merge of
    at most ``n`` rows per task, never a full sort.
    """
    top = df.orderBy(*order).limit(n)
    if out is None:
        return top
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, out: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    Spark plans a partial group limit before the shuffle, so a large group
    ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def first_n_per_group(df: DataFrame, keys: Sequence[str], n: int, arrival: Sequence[Column], out: str = "rank") -> DataFrame:
    """First ``n`` of each group by an explicit arrival order (never by physical order)."""
    return top_n_per_group(df, keys, arrival, n, out)


def top_k(df: DataFrame, order: Sequence[Column], k: int, out: str = "rank") -> DataFrame:
    """Global top ``k`` on several keys with mixed directions."""
    return first_n(df, k, order, out)
