"""Rows that a small model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in so many is held out from every model, to measure it on.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training; a null id counts as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def sample_keys(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The keys of ``most`` rows, or of all if there are fewer; the same ones on each run."""
    return rows.select(key).orderBy(F.xxhash64(key), key).limit(most)


def sample_by_group(rows: DataFrame, key: str, group: str, most: int) -> DataFrame:
    """The keys of up to ``most`` rows from each group, the same ones on each run.

    The keys' hashes are dealt into ``most`` buckets, and the lowest of each
    bucket stays. So only minima are shuffled, whatever the size of a group.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(most)).alias("_bucket")
    return rows.groupBy(group, bucket).agg(F.min_by(key, F.xxhash64(key, F.lit(1))).alias(key)).select(key)
