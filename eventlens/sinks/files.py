"""File, catalog and database sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlens.sinks.versions import read_latest, write_version


def sink_text(
    df: DataFrame, path: str | None, columns: Sequence[str] | None = None, sep: str = "\t", mode: str = "errorifexists"
) -> None:
    """Write rows as text lines of tab-joined fields; print them when ``path`` is None.

    Files are written in parallel, one per partition. A sorted frame keeps its
    order across the part files, which are named in partition order.
    """
    cols = list(columns or df.columns)
    lines = df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value"))
    if path is None:
        lines.show(truncate=False)
        return
    lines.write.mode(mode).text(path)


def sink_parquet_snapshot(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write ``df`` as a new snapshot version under ``root`` and return its path.

    Existing versions are never touched: readers move to the new version
    only after its write has committed.
    """
    return write_version(df, root, version)


def read_latest_snapshot(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest complete snapshot under ``root``, or None when there is none yet."""
    return read_latest(spark, root, schema)


def sink_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None, mode: str = "overwrite") -> None:
    """Replace the contents of catalog table ``name`` with ``df`` (or append, with ``mode``)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def sink_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
    batch_size: int = 1000,
) -> int:
    """Append rows to a database table with batched, parameterised inserts.

    Returns the number of rows written. Values are bound as parameters by the
    JDBC writer, never pasted into SQL text.
    """
    observation = Observation("rows_written")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
    return int(observation.get["rows"])
