"""Streaming forms of the plans: each reads its table as a stream and writes replay-safe output.

Every function takes the session, the input table path (a Parquet file,
folder or glob; a topic copy for topic jobs), an output root and a
checkpoint folder, runs the stream to the end of the available input, and
returns the finished query. A later call with the same checkpoint resumes
where the previous one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.timeparse import parse_utc
from eventlens.plans import applog, events, items, trade
from eventlens.plans.common import read_lines
from eventlens.session import pin_utc, scratch_path
from eventlens.sinks.deltas import BATCH, newest, read_deltas, write_delta
from eventlens.sinks.stores import read_kv_set, sink_kv_set
from eventlens.sinks.versions import write_version
from eventlens.sources.files import LINE_SCHEMA, table_path
from eventlens.sources.topics import stream_table, stream_topic
from eventlens.streaming.keyed_state import live_counters, seeded_counts
from eventlens.streaming.operators import stream_new_keys
from eventlens.streaming.runner import (
    batch_partition_writer,
    finish,
    read_batches,
    read_upserts,
    start,
    upsert_writer,
)


def _lines(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    pin_utc(spark)
    return stream_table(spark, source, LINE_SCHEMA, max_files)


def item_sliding_counts_stream(spark, source, out_root, checkpoint, max_files=None) -> StreamingQuery:
    """Item-use counts per 2-second window sliding every second, upserted by ``(item, window_start)``."""
    counts = items.item_sliding_counts(items.ingest_item_events(_lines(spark, source, max_files)))
    return finish(start(counts, checkpoint, upsert_writer(out_root, ["item", "window_start"])))


def cheat_burst_alerts_stream(spark, source, store_root, checkpoint, max_files=None) -> StreamingQuery:
    """Burst alerts written to a key-value store keyed by account and window end; the last write wins.

    Windows are updated as uses arrive (however late); each update writes the
    window's current verdict, so the store always holds the answer for all
    uses seen so far.
    """
    uses = items.item_uses(items.ingest_item_events(_lines(spark, source, max_files))).where(
        F.col("item") == items.WATCHED_ITEM
    )
    windows = uses.groupBy("account", F.window("ts", "30 seconds", "20 seconds").alias("_w")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    span = F.unix_millis("_last") - F.unix_millis("_first")
    gap = F.floor(span / F.col("n")).cast("bigint")
    verdicts = windows.select(
        F.concat_ws("|", "account", F.date_format("_w.end", "yyyy-MM-dd HH:mm:ss")).alias("key"),
        F.to_json(F.struct("account", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                           "n", gap.alias("mean_gap_ms"),
                           ((F.col("n") >= 5) & (gap < 1000)).alias("alert"))).alias("value"),
        F.col("n").alias("order"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        sink_kv_set(batch, store_root, "key", "value", "order", version=batch_id)

    return finish(start(verdicts, checkpoint, write))


def read_alerts(spark: SparkSession, store_root: str) -> DataFrame:
    """Current alerts from the key-value store written by :func:`cheat_burst_alerts_stream`."""
    kv = read_kv_set(spark, store_root)
    schema = "account string, window_start timestamp, window_end timestamp, n long, mean_gap_ms long, alert boolean"
    rows = kv.select(F.from_json("value", schema).alias("a")).select("a.*")
    return rows.where("alert").drop("alert")


def account_session_counts_stream(spark, source, out_root, checkpoint, max_files=None) -> StreamingQuery:
    """The activity spans of each batch, one version per batch; read sessions with :func:`read_session_counts`."""
    rows = items.good(items.ingest_item_events(_lines(spark, source, max_files)))

    def spans(batch: DataFrame, _: int) -> DataFrame:
        return batch.groupBy("account", F.session_window("ts", f"{items.SESSION_GAP_SECONDS} seconds").alias("s")).agg(
            F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
            F.max(F.struct("ts", "seq", "code", "item")).alias("latest"),
        ).drop("s")

    return finish(start(rows, checkpoint, batch_partition_writer(out_root, spans), output_mode="append"))


def read_session_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Sessions over all batches so far: spans at most 20 s apart are one, in whatever order their events came."""
    by_start = Window.partitionBy("account").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    fresh = reach.isNull() | (F.col("session_start") > reach + F.make_dt_interval(secs=F.lit(items.SESSION_GAP_SECONDS)))
    spans = read_batches(spark, out_root).withColumn("_fresh", fresh.cast("int"))
    return spans.withColumn("_session", F.sum("_fresh").over(by_start)).groupBy("account", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.max("latest").alias("latest"),
    ).drop("_session")


def live_only(counters: DataFrame) -> DataFrame:
    """The newest state of each account's counter; expired ones go."""
    return newest(["account"])(counters).where(F.col("n").isNotNull())


def account_live_counters_stream(spark, source, store_root, checkpoint, max_files=None) -> StreamingQuery:
    """Keep every account's live counter in a key-value store; see :func:`eventlens.streaming.keyed_state.live_counters`.

    Each batch writes the counters that it changed and strikes out those that
    have expired; read them with :func:`read_live_counters`.
    """
    rows = items.good(items.ingest_item_events(_lines(spark, source, max_files)))
    changes = live_counters(rows, "account", "ts", items.SESSION_GAP_SECONDS).withColumnRenamed("key", "account")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_delta(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), store_root, ["account"], live_only, batch_id)

    return finish(start(changes, checkpoint, write))


def read_live_counters(spark: SparkSession, store_root: str) -> DataFrame:
    """``account, n, expires_at`` of the counters that live at the newest event.

    The newest event's own counter expires last, which tells its time. A
    counter that expired in the last batch is only struck out by the next.
    """
    counters = read_deltas(spark, store_root, live_only).drop(BATCH)
    now = counters.agg((F.max("expires_at") - F.make_dt_interval(secs=F.lit(items.SESSION_GAP_SECONDS))).alias("_now"))  # one row
    return counters.crossJoin(F.broadcast(now)).where("expires_at >= _now").drop("_now")


def account_live_counters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the live counters of all item events as a stream, and return the value that each event gave its counter.

    The values need the events in order of time, so they are worked out once
    all have been read.
    """
    source = table_path(base_dir, "item_events")
    account_live_counters_stream(spark, source, scratch_path(spark, "live-counters"), scratch_path(spark, "live-counters-checkpoint"))
    return items.account_live_counters(items.ingest_item_events(read_lines(spark, base_dir, "item_events")))


def unregistered_accounts_stream(spark, source, seen_root, out_root, checkpoint, max_files=None) -> StreamingQuery:
    """Emit each account once ever that is not in the stored seen set, and keep its earliest event time there."""
    rows = items.good(items.ingest_item_events(_lines(spark, source, max_files)))
    return stream_new_keys(rows, "account", "ts", seen_root, out_root, checkpoint)


def seeded_running_count_stream(spark, source, start_counts, out_root, checkpoint, since=None, max_files=None) -> StreamingQuery:
    """One running count ``item, n`` per item use, going on from ``start_counts`` (``item, n``).

    The totals live in the stream's state, which takes in the start table once.
    Uses before the time ``since`` are left out. Read the counts of all batches
    with :func:`eventlens.streaming.runner.read_batches`.
    """
    uses = items.item_uses(items.ingest_item_events(_lines(spark, source, max_files))).where(F.col("item").isNotNull())
    if since is not None:
        uses = uses.where(F.col("ts") >= since)
    return finish(start(seeded_counts(uses, "item", start_counts), checkpoint, batch_partition_writer(out_root), output_mode="append"))


def item_seeded_running_count_job(spark: SparkSession, base_dir: str, cut: str = items.SEED_CUT) -> DataFrame:
    """Count the uses of each item before ``cut``, then stream the rest, with one updated count for each use."""
    cut_ts = parse_utc(F.lit(cut), trade.TIME)
    uses = items.item_uses(items.ingest_item_events(read_lines(spark, base_dir, "item_events"))).where(F.col("item").isNotNull())
    counts = uses.where(F.col("ts") < cut_ts).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    start_counts = spark.read.parquet(write_version(counts, scratch_path(spark, "start-counts")))
    out = scratch_path(spark, "seeded-counts")
    source = table_path(base_dir, "item_events")
    seeded_running_count_stream(spark, source, start_counts, out, scratch_path(spark, "seeded-counts-checkpoint"), since=cut_ts)
    return read_batches(spark, out).select("item", "n")


def log_word_counts_stream(spark, source, out_root, checkpoint, max_files=None) -> StreamingQuery:
    """Word counts per 2-second bucket of log time, upserted by ``(batch_start, word)``."""
    counts = applog.log_word_counts_per_batch(applog.ingest_app_log(_lines(spark, source, max_files)))
    return finish(start(counts, checkpoint, upsert_writer(out_root, ["batch_start", "word"])))


def log_running_word_count_stream(spark, source, out_root, checkpoint, max_files=None) -> StreamingQuery:
    """Running word totals, updated each batch and kept across restarts by the checkpoint."""
    counts = applog.log_running_word_count(applog.ingest_app_log(_lines(spark, source, max_files)))
    return finish(start(counts, checkpoint, upsert_writer(out_root, ["word"])))


def app_log_to_table_stream(spark, source, good_root, quarantine_root, checkpoint, max_files=None,
                            write_good=None, counts_root=None) -> StreamingQuery:
    """Typed log rows appended per batch; rows with an error go to the quarantine table.

    ``write_good(df)`` replaces the default Parquet writer, e.g. with
    :func:`eventlens.sinks.files.sink_jdbc` for a database table. The rows
    written are counted during the write itself (an observed metric) and,
    with ``counts_root``, stored per batch as ``batch_id, rows_written,
    rows_quarantined``.
    """
    from eventlens.operators.udf import count_while_writing

    parsed = applog.ingest_app_log(_lines(spark, source, max_files))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        good = batch.where(F.col("error").isNull()).drop("error")
        if write_good is not None:
            written = count_while_writing(good, write_good)
        else:
            written = count_while_writing(good, lambda df: write_version(df, good_root, batch_id))
        bad = batch.where(F.col("error").isNotNull())
        quarantined = count_while_writing(bad, lambda df: write_version(df, quarantine_root, batch_id))
        if counts_root is not None:
            counts = batch.sparkSession.createDataFrame(
                [(batch_id, written, quarantined)], "batch_id long, rows_written long, rows_quarantined long"
            )
            write_version(counts, counts_root, batch_id)
        batch.unpersist()

    return finish(start(parsed, checkpoint, write, output_mode="append"))


def events_window_sum_stream(spark, source, out_root, checkpoint, keyed=True, max_files=None) -> StreamingQuery:
    """Per-user 5 s (or global 2 s purchase) value sums, upserted by window."""
    pin_utc(spark)
    rows = stream_table(spark, source, events_schema(), max_files)
    if keyed:
        sums, keys = events.user_window_value_sum(rows), ["user_id", "window_start"]
    else:
        sums, keys = events.global_window_value_sum(rows), ["window_start"]
    return finish(start(sums, checkpoint, upsert_writer(out_root, keys)))


def events_schema():
    from pyspark.sql.types import (
        DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
    )

    return StructType([
        StructField("event_id", LongType()), StructField("ts", TimestampNTZType()), StructField("user_id", LongType()),
        StructField("event_type", StringType()), StructField("value", DoubleType()), StructField("props", StringType()),
    ])


def trade_turnover_stream(spark, topic_source, buckets_root, checkpoint, max_files=None) -> StreamingQuery:
    """Hourly order sums from the order topic, upserted per hour; read cumulative totals with
    :func:`read_cumulative_turnover`.

    A re-delivered order is dropped by its id (streaming de-duplication keeps
    the ids seen so far in the state store).
    """
    pin_utc(spark)
    records = stream_topic(spark, topic_source, [trade.ORDER_TOPIC], max_per_trigger=max_files)
    typed = trade.ingest_after_image(trade.landed_changes(records), trade.ORDER_TOPIC).where(
        F.col("error").isNull() & (F.col("op") == "INSERT") & F.col("id").isNotNull() & F.col("order_time").isNotNull()
    ).dropDuplicates(["id"])
    hourly = typed.groupBy(F.date_trunc("hour", "order_time").alias("dt")).agg(F.sum("total_price").alias("bucket_price"))
    return finish(start(hourly, checkpoint, upsert_writer(buckets_root, ["dt"])))


def read_cumulative_turnover(spark: SparkSession, buckets_root: str) -> DataFrame:
    """Cumulative turnover at the end of each hour from the upserted hourly sums."""
    buckets = read_upserts(spark, buckets_root, ["dt"])
    running = F.sum("bucket_price").over(Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, 0))
    return buckets.select("dt", running.cast(trade.MONEY).alias("price"))


def account_threshold_counts_stream(spark, source, counts_root, checkpoint, max_files=None) -> StreamingQuery:
    """Rows per account and day, upserted as they arrive, however late.

    These daily counts are all that the evicting counters depend on; read
    the counters with :func:`read_threshold_counts`.
    """
    rows = items.good(items.ingest_item_events(_lines(spark, source, max_files)))
    daily = rows.groupBy("account", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("c"))
    return finish(start(daily, checkpoint, upsert_writer(counts_root, ["account", "day"])))


def read_threshold_counts(spark: SparkSession, counts_root: str, keep_at: int = 3) -> DataFrame:
    """The evicting counters of every day so far, replayed from the stored daily counts."""
    return items.threshold_counts(read_upserts(spark, counts_root, ["account", "day"]), "account", keep_at)


def binlog_row_images_stream(spark, source, out_root, checkpoint, max_files=None) -> StreamingQuery:
    """Unpack fetched change-log entries into row images, one output partition per micro-batch.

    The checkpoint commit that follows a batch's write is its acknowledgement:
    a batch whose write did not finish is fetched and written again, never
    skipped.
    """
    from eventlens.plans import binlog

    pin_utc(spark)
    schema = spark.read.parquet(source).schema
    entries = stream_table(spark, source, schema, max_files)
    return finish(start(entries, checkpoint, batch_partition_writer(out_root, lambda b, _: binlog.cdc_row_images(b)),
                        output_mode="append"))


def connect_user_and_order_stream(spark, topic_source, out_path, checkpoint, max_files=None) -> StreamingQuery:
    """The user and order change topics merged into one feed, appended to Parquet with exactly-once commits."""
    pin_utc(spark)
    users = trade.landed_changes(stream_topic(spark, topic_source, [trade.USER_TOPIC], max_per_trigger=max_files))
    orders = trade.landed_changes(stream_topic(spark, topic_source, [trade.ORDER_TOPIC], max_per_trigger=max_files))
    merged = trade.connect_user_and_order_streams(users.unionByName(orders))
    return finish(start(merged, checkpoint, output_mode="append", sink_format="parquet", path=out_path))
