"""Batch readers: Parquet tables, catalog tables, text files and JDBC tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

LINE_SCHEMA = StructType([StructField("line", StringType(), True)])


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table; a column list becomes the scan's read schema."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def scan_lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table of landed text lines with its declared one-column schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(base_dir, name))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, in column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table, keeping only ``columns`` when given."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table, split into parallel range reads on a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()

