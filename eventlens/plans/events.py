"""Windowed sums, first rows and exact placement over the generic event table.

``events`` has ``event_id, ts, user_id, event_type, value, props``; ``ts`` is
a zone-less wall-clock time read as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.layout import partition_by_rule
from eventlens.operators.ordering import first_n
from eventlens.plans.common import read


def utc_events(events: DataFrame) -> DataFrame:
    """Events with ``ts`` as a UTC instant (the session zone is pinned to UTC when reading)."""
    return events.withColumn("ts", F.col("ts").cast("timestamp"))


def stream_tumbling_sum(events: DataFrame, key: str | None, value: str, ts: str, size: str) -> DataFrame:
    """``[key,] window_start, window_end, n, total`` per tumbling window (and key)."""
    keys = [key] if key else []
    agg = events.groupBy(*keys, F.window(ts, size).alias("_w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("total")
    )
    return agg.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n", "total")


def user_window_value_sum(events: DataFrame, size: str = "5 seconds") -> DataFrame:
    rows = utc_events(events).where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    return stream_tumbling_sum(rows, "user_id", "value", "ts", size)


def global_window_value_sum(events: DataFrame, size: str = "2 seconds", event_type: str = "purchase") -> DataFrame:
    rows = utc_events(events).where((F.col("event_type") == event_type) & F.col("ts").isNotNull())
    return stream_tumbling_sum(rows, None, "value", "ts", size)


def first_n_events(events: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` events in a total time order (ties broken by every column)."""
    order = [F.col(c).asc_nulls_last() for c in ("ts", "event_id", "user_id", "event_type", "value", "props")]
    top = first_n(events, n, order)
    return top.select(F.col("rank").cast("int").alias("rank"), "event_id", "ts", "user_id", "event_type", "value", "props")


def partition_even_odd(events: DataFrame) -> DataFrame:
    """Events placed in exactly two partitions: even ids in 0, odd ids in 1, with the partition read back."""
    placed = partition_by_rule(events, F.pmod(F.col("event_id"), F.lit(2)), 2)
    return placed.withColumn("partition", F.spark_partition_id())


def event_partition_profile(events: DataFrame) -> DataFrame:
    """``partition, rows, min_key, max_key`` of the even/odd placement: how the rows actually landed."""
    from eventlens.operators.layout import partition_profile

    placed = partition_by_rule(events, F.pmod(F.col("event_id"), F.lit(2)), 2)
    return partition_profile(placed, "event_id").select(
        F.col("partition").cast("int").alias("partition"), "rows", "min_key", "max_key"
    )


# ---- table jobs ------------------------------------------------------------

def user_window_value_sum_job(spark, base_dir):
    return user_window_value_sum(read(spark, base_dir, "events"))


def global_window_value_sum_job(spark, base_dir):
    return global_window_value_sum(read(spark, base_dir, "events"))


def first_n_events_job(spark, base_dir):
    return first_n_events(read(spark, base_dir, "events"))


def partition_even_odd_job(spark, base_dir):
    return partition_even_odd(read(spark, base_dir, "events"))


def event_partition_profile_job(spark, base_dir):
    return event_partition_profile(read(spark, base_dir, "events"))


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

USER_WINDOW_VALUE_SUM_SQL = """
SELECT user_id, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, count(*) AS n,
       sum(value) AS total
FROM (SELECT *, epoch_us(ts) - epoch_us(ts) % 5000000 AS s FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL) e
GROUP BY user_id, s
"""

GLOBAL_WINDOW_VALUE_SUM_SQL = """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 2000000) AS window_end, count(*) AS n, sum(value) AS total
FROM (SELECT *, epoch_us(ts) - epoch_us(ts) % 2000000 AS s FROM events WHERE event_type = 'purchase' AND ts IS NOT NULL) e
GROUP BY s
"""

FIRST_N_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts NULLS LAST, event_id NULLS LAST, user_id NULLS LAST, event_type NULLS LAST,
                               value NULLS LAST, props NULLS LAST) AS INTEGER) AS rank,
       event_id, ts, user_id, event_type, value, props
FROM events
ORDER BY ts NULLS LAST, event_id NULLS LAST, user_id NULLS LAST, event_type NULLS LAST, value NULLS LAST, props NULLS LAST
LIMIT 100
"""

PARTITION_EVEN_ODD_SQL = """
SELECT *, CAST(((event_id % 2) + 2) % 2 AS INTEGER) AS partition FROM events
"""

EVENT_PARTITION_PROFILE_SQL = """
SELECT CAST(((event_id % 2) + 2) % 2 AS INTEGER) AS partition, count(*) AS rows, min(event_id) AS min_key,
       max(event_id) AS max_key
FROM events GROUP BY 1
"""
