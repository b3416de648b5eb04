"""Small helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import pin_utc
from eventlens.sources.files import scan_lines, scan_parquet, table_path

WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return scan_parquet(spark, table_path(base_dir, name))


def read_lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return scan_lines(spark, base_dir, name)


def whole_number(text: Column, type_name: str = "bigint") -> Column:
    """Text read as a whole number; null unless it is an optionally signed run of digits."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(type_name))


def first_error(*checks: tuple[Column, str]) -> Column:
    """The label of the first failing check, or null when all pass."""
    expr = None
    for failed, label in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def observe_ingest(parsed: DataFrame, name: str) -> DataFrame:
    """Attach named ingest metrics (``lines``, ``bad_lines``) to a parsed table.

    Besides reporting how many lines were read and rejected (visible to query
    listeners and in streaming progress), the metrics node keeps later
    filters on ``error`` above the parsing projection, so each line is
    parsed once rather than once for the filter and again for the output.
    """
    return parsed.observe(name, F.count(F.lit(1)).alias("lines"), F.count("error").alias("bad_lines"))


def split_good_and_bad(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows without an ``error`` and the quarantined rows with one."""
    return parsed.where(F.col("error").isNull()), parsed.where(F.col("error").isNotNull())


def write_with_quarantine(parsed: DataFrame, good_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write typed rows and quarantined rows as two Parquet tables."""
    good, bad = split_good_and_bad(parsed)
    good.write.mode(mode).parquet(good_path)
    bad.write.mode(mode).parquet(quarantine_path)
