"""Topic, key-value, list and wide-row stores kept as Parquet.

The semantics are those of the services such jobs usually write to: a
key-value ``SET`` where the last write wins, a list ``LPUSH`` that keeps
duplicates newest first, and a wide-row store whose cells carry versions and
where writing a null leaves the stored cell alone. A write adds only its own
rows (see :mod:`eventlens.sinks.deltas`), and repeating it changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.windows import sequence_numbers
from eventlens.sinks.deltas import newest, read_deltas, write_delta
from eventlens.sinks.versions import read_all_versions, read_before, read_latest, write_version


def sink_topic(
    df: DataFrame,
    target: str,
    topic: str,
    value: str,
    key: str | None = None,
    partition: str | None = None,
    kafka_options: dict[str, str] | None = None,
    version: int | None = None,
) -> None:
    """Publish rows to ``topic``: to Kafka when options are given, else append to a file-backed topic.

    ``key`` and ``value`` are column names (cast to bytes); ``partition`` is an
    optional column with the target partition. A file-backed topic gets one
    folder a write, read with :func:`read_topic`. Offsets go on after the last
    ones of each partition, in an order drawn from the record itself, so a
    repeated write gives the same; a partition's records are numbered in many
    tasks.
    """
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    value_col = F.col(value).cast("binary")
    part_col = F.col(partition).cast("int") if partition else F.lit(0)
    out = df.select(key_col.alias("key"), value_col.alias("value"), part_col.alias("partition"))
    if kafka_options is not None:
        records = out if partition is not None else out.drop("partition")
        writer = records.withColumn("topic", F.lit(topic)).write.format("kafka").option("kafka.bootstrap.servers", target)
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    spark, ends_root = df.sparkSession, f"{target.rstrip('/')}/ends"
    ends = read_latest(spark, ends_root) if version is None else read_before(spark, ends_root, version)
    if ends is None:
        ends = spark.createDataFrame([], "topic string, partition int, next_offset long")
    counts = out.groupBy(F.lit(topic).alias("topic"), "partition").agg(F.count(F.lit(1)).alias("next_offset"))
    moved = ends.unionByName(counts).groupBy("topic", "partition").agg(F.sum("next_offset").alias("next_offset"))
    write_version(moved, ends_root, version)  # first, so that a write that breaks off leaves a gap, never an offset twice
    draw = F.xxhash64("key", "value")
    numbered = sequence_numbers(
        out.withColumn("_draw", draw), ["partition"], [F.col("_draw"), F.col("key"), F.col("value")], F.shiftright("_draw", 52), out="_n"
    )
    first = ends.where(F.col("topic") == topic).select("partition", "next_offset")
    published = numbered.join(first, "partition", "left").select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.col("partition"),
        (F.coalesce("next_offset", F.lit(0)) + F.col("_n") - 1).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    write_version(published, target, version)


def read_topic(spark: SparkSession, root: str) -> DataFrame | None:
    """All records of a file-backed topic."""
    records = read_all_versions(spark, root, "_write")
    return None if records is None else records.drop("_write")


def sink_kv_set(df: DataFrame, root: str, key: str, value: str, order: str, version: int | None = None) -> None:
    """Key-value ``SET``: per key, the value with the greatest ``order`` wins, across writes."""
    rows = df.select(F.col(key).alias("key"), F.col(value).alias("value"), F.col(order).alias("order"))
    write_delta(rows, root, ["key"], newest(["key"], "order"), version)


def read_kv_set(spark: SparkSession, root: str) -> DataFrame | None:
    return read_deltas(spark, root, newest(["key"], "order"))


def sink_kv_list(
    df: DataFrame, root: str, key: str, value: str, order: Sequence[str], version: int | None = None
) -> None:
    """List ``LPUSH`` in ``order``: the entries are added to each key's list, duplicates kept.

    The list is kept as one row per entry, never as one large array, so a key
    with a huge list is still spread over many tasks.
    """
    rows = df.select(F.col(key).alias("key"), F.col(value).alias("value"), F.struct(*order).alias("entry"))
    write_delta(rows, root, ["key"], lambda entries: entries, version)


def read_kv_list(spark: SparkSession, root: str) -> DataFrame | None:
    """``key, value, entry, pos``: every list with its positions from 1, the newest entry first."""
    entries = read_deltas(spark, root, lambda rows: rows)
    if entries is None:
        return None
    newest_first = F.col("entry").getField(entries.schema["entry"].dataType.fieldNames()[0])
    return sequence_numbers(entries, ["key"], [F.col("entry").desc(), F.col("value").asc_nulls_last()],
                            bucket=newest_first, bucket_descending=True, out="pos", null_safe=True)


def _newest_cells(cells: DataFrame) -> DataFrame:
    found = cells.groupBy("key", "column").agg(F.max_by(F.struct("value", "version"), F.struct("version", "value")).alias("c"))
    return found.select("key", "column", "c.value", "c.version")


def sink_versioned_upsert(
    df: DataFrame, root: str, key: str, version: str, columns: Sequence[str] | None = None, write_version: int | None = None
) -> None:
    """Upsert rows as versioned cells; a null value is skipped, so a cell keeps its newest non-null value.

    Cells are stored long-form as ``(key, column, value, version)`` text, one
    per key and column, so wide rows never have to fit one record.
    """
    cols = [c for c in (columns or df.columns) if c not in (key, version)]
    cells = df.select(
        F.col(key).alias("key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("cell"),
        F.col(version).alias("version"),
    ).select("key", "cell.column", "cell.value", "version").where(F.col("value").isNotNull())
    write_delta(cells, root, ["key"], _newest_cells, write_version)


def read_versioned_rows(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame | None:
    """Pivot stored cells back into one wide row per key, with ``version`` the newest cell version."""
    cells = read_deltas(spark, root, _newest_cells)
    if cells is None:
        return None
    return cells.groupBy("key").agg(
        *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns],
        F.max("version").alias("version"),
    )
