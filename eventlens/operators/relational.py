"""Projections, filters, joins, unions and aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import tokens


def project(df: DataFrame, **expressions: Column | str) -> DataFrame:
    """Compute, cast or rename columns; existing columns with the same name are replaced."""
    return df.withColumns({k: (F.col(v) if isinstance(v, str) else v) for k, v in expressions.items()})


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    return df.where(predicate)


def filter_events(
    df: DataFrame,
    type_col: str,
    ts_col: str,
    types: Sequence | None = None,
    start: datetime | Column | None = None,
    end: datetime | Column | None = None,
) -> DataFrame:
    """Rows of any of ``types`` and/or with ``start <= ts < end`` (half-open; not ``between``)."""
    cond = F.lit(True)
    if types is not None:
        cond = cond & F.col(type_col).isin(list(types))
    if start is not None:
        cond = cond & (F.col(ts_col) >= (start if isinstance(start, Column) else F.lit(start)))
    if end is not None:
        cond = cond & (F.col(ts_col) < (end if isinstance(end, Column) else F.lit(end)))
    return df.where(cond)


def explode_tokens(df: DataFrame, column: str, dialect: str, out: str = "token", position: str | None = None) -> DataFrame:
    """One row per token of ``column`` under a tokenizing dialect, optionally with its 0-based position."""
    arr = tokens(F.col(column), dialect)
    if position:
        return df.select("*", F.posexplode(arr).alias(position, out)).withColumn(position, F.col(position).cast("int"))
    return df.select("*", F.explode(arr).alias(out))


def fill_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Turn null or blank text into the given default, then read the column as a number."""
    out = df
    for col, default in defaults.items():
        text = F.trim(F.col(col).cast("string"))
        out = out.withColumn(col, F.coalesce(F.nullif(text, F.lit("")).try_cast("double"), F.lit(default).cast("double")))
    return out


# ---- joins -----------------------------------------------------------------

def join_inner(left: DataFrame, right: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Equi-join; repeated keys multiply."""
    return left.join(right, on, "inner")


def _outer(left: DataFrame, right: DataFrame, on: Sequence[str] | str, how: str, fill: dict | None) -> DataFrame:
    keys = [on] if isinstance(on, str) else list(on)
    l_mark = left.withColumn("_left_match", F.lit(True))
    r_mark = right.withColumn("_right_match", F.lit(True))
    out = l_mark.join(r_mark, keys, how)
    if fill:
        for col, value in fill.items():
            side = "_right_match" if col in right.columns else "_left_match"
            out = out.withColumn(col, F.when(F.col(side).isNull(), F.lit(value)).otherwise(F.col(col)))
    return out.withColumn("left_matched", F.col("_left_match").isNotNull()).withColumn(
        "right_matched", F.col("_right_match").isNotNull()
    ).drop("_left_match", "_right_match")


def join_left(left: DataFrame, right: DataFrame, on, fill: dict | None = None) -> DataFrame:
    """Keep every left row; ``fill`` gives placeholders for right columns of unmatched rows only."""
    return _outer(left, right, on, "left", fill)


def join_right(left: DataFrame, right: DataFrame, on, fill: dict | None = None) -> DataFrame:
    return _outer(left, right, on, "right", fill)


def join_full(left: DataFrame, right: DataFrame, on, fill: dict | None = None) -> DataFrame:
    """Keep both sides; the join key comes from whichever side has it."""
    return _outer(left, right, on, "full", fill)


def join_cross(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cartesian product, for two bounded dimension sets only."""
    return left.crossJoin(right)


def join_lookup(df: DataFrame, dimension: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Enrich from a dimension with one row per key; a miss gives nulls.

    Adaptive execution broadcasts the dimension if its measured size allows.
    """
    return df.join(dimension, on, "left")


def join_anti(current: DataFrame, seen: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows of ``current`` whose key is not in ``seen``."""
    return current.join(seen, on, "left_anti")


def attach_side_file(df: DataFrame, spark: SparkSession, path: str, out: str = "side_lines") -> DataFrame:
    """Attach all lines of a small shared text file, as one array, to every row.

    The text is gathered into one row and broadcast, so each worker receives it
    once, like a distributed cache file. A folder counts as its files in the
    order of their names. Spark refuses to broadcast more than 8 GB.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"), F.split(F.regexp_replace("value", "\n$", ""), "\n", -1).alias("lines")
    )
    in_order = F.sort_array(F.collect_list(F.struct("file", "lines")))
    side = files.agg(F.flatten(F.transform(in_order, lambda f: f["lines"])).alias(out))
    return df.crossJoin(F.broadcast(side))


# ---- aggregates ------------------------------------------------------------

def word_count(df: DataFrame, column: str, dialect: str) -> DataFrame:
    """Token frequencies ``(word, n)``."""
    return explode_tokens(df.select(column), column, dialect, out="word").groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def group_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, sum and mean of ``value`` by key; with no keys, one overall row."""
    aggs = [F.count(F.lit(1)).alias("count"), F.sum(value).alias("sum"), F.avg(value).alias("mean")]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def sum_of_maxima(df: DataFrame, key: str, bucket: Column | str, value: str) -> DataFrame:
    """Per key: the maximum of ``value`` in each bucket, floored at 0, summed over buckets.

    The bucket is an explicit column, so the answer does not depend on how
    rows happen to be partitioned.
    """
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    per_bucket = df.groupBy(F.col(key), b.alias("_bucket")).agg(F.max(value).alias("_max"))
    floored = F.greatest(F.coalesce(F.col("_max"), F.lit(0.0)), F.lit(0.0))
    return per_bucket.groupBy(key).agg(F.sum(floored).alias("total"))


def distinct_set(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """Distinct values per key, sorted ascending and comma-joined, with their number.

    Pairs are made distinct by a shuffle on ``(key, value)`` before they are
    gathered per key, so only one copy of each value travels to the key.
    """
    pairs = df.select(key, value).where(F.col(value).isNotNull()).distinct()
    return pairs.groupBy(key).agg(
        F.array_join(F.sort_array(F.collect_list(F.col(value))), ",").alias(out),
        F.count(F.lit(1)).cast("int").alias(f"{out}_count"),
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).distinct()
