"""Versioned folders on any Hadoop-compatible file system.

A store at ``root`` keeps each complete state in ``root/v=<n>``. Writers add a
new folder and never touch existing ones: writing version ``n`` again (a
replayed micro-batch) goes to a fresh attempt folder ``root/v=<n>.<k>``, and
readers take, for each version, the newest attempt whose write finished
(``_SUCCESS`` is present). A failed write therefore leaves earlier state in
place, and nothing a previous run wrote is ever deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX = "v="
_NAME = re.compile(r"^v=(-?\d+)(?:\.(\d+))?$")


def _jvm_path(spark: SparkSession, *parts):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(*parts)


def _fs(spark: SparkSession, path: str):
    hpath = _jvm_path(spark, path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _attempts(spark: SparkSession, root: str) -> dict[int, list[tuple[int, bool, str]]]:
    """``version -> [(attempt, complete, path)]`` for every version folder under ``root``."""
    hpath, fs = _fs(spark, root)
    found: dict[int, list[tuple[int, bool, str]]] = {}
    if not fs.exists(hpath):
        return found
    for status in fs.listStatus(hpath):
        match = _NAME.match(status.getPath().getName())
        if status.isDirectory() and match:
            done = bool(fs.exists(_jvm_path(spark, status.getPath(), "_SUCCESS")))
            attempt = int(match.group(2) or 0)
            found.setdefault(int(match.group(1)), []).append((attempt, done, status.getPath().toString()))
    return found


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` with at least one finished write, ascending."""
    return sorted(v for v, attempts in _attempts(spark, root).items() if any(done for _, done, _ in attempts))


def version_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """For each complete version, the path of its newest finished attempt."""
    out = {}
    for version, attempts in _attempts(spark, root).items():
        finished = sorted((a, p) for a, done, p in attempts if done)
        if finished:
            out[version] = finished[-1][1]
    return out


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    paths = version_paths(spark, root)
    return paths[max(paths)] if paths else None


def path_before(spark: SparkSession, root: str, version: int) -> str | None:
    """Path of the newest complete version older than ``version``."""
    paths = {v: p for v, p in version_paths(spark, root).items() if v < version}
    return paths[max(paths)] if paths else None


def write_version(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write ``df`` as version ``version`` (default: one past the newest) in a folder of its own."""
    spark = df.sparkSession
    attempts = _attempts(spark, root)
    if version is None:
        version = max(attempts) + 1 if attempts else 0
    taken = {a for a, _, _ in attempts.get(version, [])}
    attempt = 0
    while attempt in taken:
        attempt += 1
    name = f"{PREFIX}{version}" if attempt == 0 else f"{PREFIX}{version}.{attempt}"
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    path = latest_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_before(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    path = path_before(spark, root, version)
    return spark.read.parquet(path) if path else None


def read_all_versions(spark: SparkSession, root: str, column: str = "version") -> DataFrame | None:
    """Every complete version in one read, with its version number in ``column``."""
    paths = version_paths(spark, root)
    if not paths:
        return None
    df = spark.read.parquet(*paths.values())
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/v=(-?[0-9]+)(\.[0-9]+)?/", 1).cast("long")
    return df.withColumn(column, number)


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))
