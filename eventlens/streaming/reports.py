"""Stream jobs over the whole site: load per minute from four logs, and orders that break rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans import applog, gamelog, items, trade, weblog
from eventlens.session import pin_utc, scratch_path
from eventlens.sources.files import LINE_SCHEMA, table_path
from eventlens.sources.topics import stream_table, stream_topic
from eventlens.streaming.operators import stream_batch_sql
from eventlens.streaming.runner import finish, read_batches, read_upserts, start, upsert_writer

#: Each log's table, parser and time column.
LOGS = {
    "web": ("access_log", weblog.ingest_access_log, "ts"),
    "game": ("game_log", gamelog.ingest_game_log, "ts"),
    "item": ("item_events", items.ingest_item_events, "ts"),
    "app": ("app_log", applog.ingest_app_log, "time"),
}
#: Conditions that an order shouldn't meet, as SQL over the columns of an order change.
ORDER_RULES = {
    "no_buyer": "user_id IS NULL",
    "no_amount": "total_price IS NULL OR total_price <= 0",
    "large_order": "total_price >= 100000",
}


def site_load_stream(spark: SparkSession, sources: dict[str, str], out_root: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Events per minute over all logs in ``sources`` (a path for each name in ``LOGS``), merged before they are counted.

    Late lines count in their own minute, however late they come. Read the
    counts with :func:`read_site_load`.
    """
    pin_utc(spark)
    logs = []
    for name, path in sources.items():
        _, parse, time = LOGS[name]
        parsed = parse(stream_table(spark, path, LINE_SCHEMA, max_files))
        logs.append(parsed.where("error IS NULL").select(F.lit(name).alias("log"), F.date_trunc("minute", time).alias("minute")))
    merged = reduce(DataFrame.unionByName, logs)
    counts = [F.count_if(F.col("log") == name).alias(name) for name in LOGS]
    load = merged.groupBy("minute").agg(F.count(F.lit(1)).alias("total"), *counts)
    return finish(start(load, checkpoint, upsert_writer(out_root, ["minute"])))


def read_site_load(spark: SparkSession, out_root: str) -> DataFrame:
    """``minute, total, web, game, item, app``: a silent log has 0."""
    return read_upserts(spark, out_root, ["minute"])


def site_load_by_minute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live load of the whole site, from all four logs."""
    out = scratch_path(spark, "site-load")
    site_load_stream(spark, {name: table_path(base_dir, table) for name, (table, _, _) in LOGS.items()}, out, scratch_path(spark, "site-load-checkpoint"))
    return read_site_load(spark, out)


def order_rules_stream(
    spark: SparkSession, topic_source: str, rules: dict[str, str], out_root: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Query every micro-batch of order changes with ``rules``, SQL conditions by name, and keep the rows that meet one.

    A row gives one line for each rule that it meets. Read them with
    :func:`eventlens.streaming.runner.read_batches`.
    """
    pin_utc(spark)
    changes = trade.landed_changes(stream_topic(spark, topic_source, [trade.ORDER_TOPIC], max_per_trigger=max_files))
    orders = trade.ingest_after_image(changes, trade.ORDER_TOPIC).where("error IS NULL")
    names = {name: name.replace("\\", "\\\\").replace("'", "\\'") for name in rules}
    met = ", ".join(f"CASE WHEN {condition} THEN '{names[name]}' END" for name, condition in rules.items())
    sql = f"""
        SELECT rule, topic, partition, offset, op, id, user_id, total_price
        FROM order_changes LATERAL VIEW explode(array_compact(array({met}))) met AS rule"""
    return stream_batch_sql(orders, sql, "order_changes", out_root, checkpoint)


def order_rule_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order changes without a buyer or an amount, or with a very large one."""
    out = scratch_path(spark, "order-rules")
    order_rules_stream(spark, table_path(base_dir, "trade_topic"), ORDER_RULES, out, scratch_path(spark, "order-rules-checkpoint"))
    return read_batches(spark, out).drop("batch_id")


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

SITE_LOAD_BY_MINUTE_SQL = f"""
WITH e AS (
  SELECT 'web' AS log, ts FROM ({weblog.ACCESS_LOG_INGEST_SQL}) a WHERE error IS NULL
  UNION ALL SELECT 'game', ts FROM ({gamelog.GAME_LOG_INGEST_SQL}) g WHERE error IS NULL
  UNION ALL SELECT 'item', ts FROM ({items.ITEM_EVENT_INGEST_SQL}) i WHERE error IS NULL
  UNION ALL SELECT 'app', time FROM ({applog.APP_LOG_TO_TABLE_SQL}) l WHERE error IS NULL)
SELECT date_trunc('minute', ts) AS minute, count(*) AS total, count(*) FILTER (WHERE log = 'web') AS web,
  count(*) FILTER (WHERE log = 'game') AS game, count(*) FILTER (WHERE log = 'item') AS item, count(*) FILTER (WHERE log = 'app') AS app
FROM e GROUP BY 1
"""

ORDER_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS rule, topic, partition, "offset", op, id, user_id, total_price
FROM ({trade.TRADE_ORDER_INGEST_SQL}) o WHERE error IS NULL AND ({condition})"""
    for name, condition in ORDER_RULES.items()
)
