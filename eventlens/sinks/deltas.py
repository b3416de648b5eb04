"""Keyed tables that are written as small deltas.

A table is dealt into buckets by key, and a write adds only its own rows to the
buckets that they fall into. A reader folds the rows of each key together. Once
a bucket consists of many deltas, the write that finds it so folds it into one.
What makes up each bucket stands in a short list, kept as a version of its own:
it is the list that commits a write, and a repeated write builds on the list
before it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.sinks.versions import _fs, read_before, read_latest, write_version

#: Buckets of a table unless its first write says otherwise; one for every few hundred megabytes is enough.
BUCKETS = 16
#: Deltas of a bucket beyond which it is folded into one.
MOST_DELTAS = 8
BUCKET, BATCH = "_bucket", "_batch"
PARTS = pa.schema([("bucket", pa.int32()), ("path", pa.string()), ("buckets", pa.int32()), ("columns", pa.string())])
Fold = Callable[[DataFrame], DataFrame]


def newest(keys: Sequence[str], order: str = BATCH) -> Fold:
    """Keep the row with the greatest ``order`` for each key."""

    def fold(rows: DataFrame) -> DataFrame:
        found = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.col(order)).alias("_row"))
        return found.select("_row.*")

    return fold


def _parts(spark: SparkSession, root: str, version: int | None) -> list:
    listed = read_latest(spark, root) if version is None else read_before(spark, root, version)
    return [] if listed is None else listed.collect()  # at most so many deltas for each bucket


def _write_buckets(rows: DataFrame, root: str, keys: Sequence[str], buckets: int) -> dict[int, str]:
    """Write ``rows`` by bucket, and return the folder of each bucket that has any."""
    path = f"{root.rstrip('/')}/rows/{uuid.uuid4().hex}"
    placed = rows.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    placed.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(path)  # a bucket with a hot key is split
    folder, fs = _fs(rows.sparkSession, path)
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {int(name.partition("=")[2]): f"{path}/{name}" for name in names if name.startswith(BUCKET)}


def write_delta(
    rows: DataFrame, root: str, keys: Sequence[str], fold: Fold, version: int | None = None, buckets: int = BUCKETS, most: int = MOST_DELTAS
) -> None:
    """Add ``rows`` to the table at ``root``; ``fold`` merges rows of equal ``keys`` and is the same for every call.

    With a ``version``, such as the number of a micro-batch, the write builds
    on what came before that version, so it may be repeated. The number of
    buckets stays what the first write made it.
    """
    spark = rows.sparkSession
    before = _parts(spark, root, version)
    buckets = before[0].buckets if before else buckets
    parts: dict[int, list[str]] = {}
    for part in before:
        if part.path:
            parts.setdefault(part.bucket, []).append(part.path)
    added = _write_buckets(rows, root, keys, buckets)
    for bucket, path in added.items():
        parts.setdefault(bucket, []).append(path)
    full = [bucket for bucket in added if len(parts[bucket]) > most]
    if full:
        old = spark.read.schema(rows.schema).parquet(*[path for bucket in full for path in parts.pop(bucket)])
        parts |= {bucket: [path] for bucket, path in _write_buckets(fold(old), root, keys, buckets).items()}
    listed = [(-1, None, buckets, rows.schema.json())]
    listed += [(bucket, path, buckets, None) for bucket, paths in sorted(parts.items()) for path in paths]
    table = pa.table(dict(zip(PARTS.names, zip(*listed, strict=True), strict=True)), PARTS)
    write_version(spark.createDataFrame(table).coalesce(1), root, version)


def read_deltas(spark: SparkSession, root: str, fold: Fold, before: int | None = None, like: DataFrame | None = None, keys: Sequence[str] = ()) -> DataFrame | None:
    """The table at ``root``, or what it was before version ``before``; None if nothing was written.

    With ``like``, only the buckets of its ``keys`` are read: all rows with
    those keys, and some others.
    """
    parts = _parts(spark, root, before)
    if not parts:
        return None
    if like is not None:
        bucket = F.pmod(F.xxhash64(*keys), F.lit(parts[0].buckets)).alias("bucket")
        wanted = {row.bucket for row in like.select(bucket).distinct().collect()}  # at most all buckets
    schema = StructType.fromJson(json.loads(next(part.columns for part in parts if part.columns)))
    paths = [part.path for part in parts if part.path and (like is None or part.bucket in wanted)]
    return fold(spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema))
