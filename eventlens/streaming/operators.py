"""Generic stream operators: per-batch counts and SQL, windows, running and evicting counts, split and merge.

Functions returning a DataFrame work on batch and streaming input alike;
functions taking an output root and a checkpoint run a stream to the end of
its available input with replay-safe writes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sinks.versions import write_version
from eventlens.streaming.keyed_state import seeded_counts
from eventlens.streaming.runner import batch_partition_writer, finish, latest_table, start, version_before


def stream_batch_counts(stream: DataFrame, key: Column, out_root: str, checkpoint: str, **opts):
    """Counts by ``key`` within each micro-batch (not cumulative), one output partition per batch."""
    counts = batch_partition_writer(
        out_root, lambda batch, _: batch.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    )
    return finish(start(stream, checkpoint, counts, output_mode="append", **opts))


def stream_batch_sql(stream: DataFrame, sql: str, view: str, out_root: str, checkpoint: str, **opts):
    """Run ``sql`` over each micro-batch, registered as temporary view ``view``."""

    def run(batch: DataFrame, _: int) -> DataFrame:
        batch.createOrReplaceTempView(view)
        return batch.sparkSession.sql(sql)

    return finish(start(stream, checkpoint, batch_partition_writer(out_root, run), output_mode="append", **opts))


def stream_sliding_count(stream: DataFrame, key: str, ts: str, size: str, slide: str, lateness: str | None = None) -> DataFrame:
    """Keyed counts in sliding windows; ``lateness`` bounds how late rows may be (and the state kept)."""
    src = stream.withWatermark(ts, lateness) if lateness else stream
    return src.groupBy(key, F.window(ts, size, slide).alias("_w")).agg(F.count(F.lit(1)).alias("n")).select(
        key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n"
    )


def stream_tumbling_sum(stream: DataFrame, key: str | None, value: str, ts: str, size: str, lateness: str | None = None) -> DataFrame:
    """Sum and count of ``value`` per tumbling window (and key)."""
    src = stream.withWatermark(ts, lateness) if lateness else stream
    keys = [key] if key else []
    return src.groupBy(*keys, F.window(ts, size).alias("_w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("total")
    ).select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n", "total")


def stream_global_sum(stream: DataFrame, value: str, ts: str, size: str, predicate: Column | None = None,
                      lateness: str | None = None) -> DataFrame:
    """Unkeyed windowed sum, optionally after a filter."""
    src = stream.where(predicate) if predicate is not None else stream
    return stream_tumbling_sum(src, None, value, ts, size, lateness)


def stream_union_sum(streams: Sequence[DataFrame], value: str, ts: str, size: str, lateness: str | None = None) -> DataFrame:
    """Union several streams by column name, then sum per window."""
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    return stream_global_sum(merged, value, ts, size, lateness=lateness)


def stream_running_count(stream: DataFrame, key: str) -> DataFrame:
    """Unbounded count per key; in update mode each batch emits the keys it changed."""
    return stream.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def stream_split(stream: DataFrame, out: str = "branches", **rules: Column) -> DataFrame:
    """Tag rows with the sorted names of the rules they satisfy; rows in no branch are dropped."""
    names = sorted(rules)
    tags = F.filter(F.array(*[F.when(rules[n], F.lit(n)) for n in names]), lambda t: t.isNotNull())
    return stream.withColumn(out, tags).where(F.size(out) > 0)


def select_branch(tagged: DataFrame, name: str, col: str = "branches") -> DataFrame:
    return tagged.where(F.array_contains(col, name))


def stream_connect(a: DataFrame, b: DataFrame, map_a: Callable[[DataFrame], DataFrame],
                   map_b: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge two differently typed streams, each mapped to a common schema by its own rule; nothing is joined."""
    return map_a(a).unionByName(map_b(b))


def threshold_step(state: DataFrame | None, counts: DataFrame, keep_at: int) -> DataFrame:
    """One bucket of evicting counts: ``state`` (``key, total``) plus this bucket's ``counts`` (``key, c``).

    A key new to the state is always kept; a key already in the state, even
    with no rows in this bucket, is dropped when its new total is below
    ``keep_at``. Returns the new state, which is also the bucket's output.
    """
    if state is None:
        return counts.select("key", F.col("c").cast("bigint").alias("total"))
    joined = state.join(counts, "key", "full")
    total = F.coalesce(F.col("total"), F.lit(0)) + F.coalesce(F.col("c"), F.lit(0))
    keep = F.col("total").isNull() | (total >= keep_at)
    return joined.where(keep).select("key", total.cast("bigint").alias("total"))


def stream_threshold_count(stream: DataFrame, key: str, keep_at: int, state_root: str, out_root: str,
                           checkpoint: str, **opts):
    """Evicting keyed counts where each micro-batch is one bucket.

    Batch ``b`` reads the state version written before ``b`` (an initial
    state may be stored as version ``-1``), writes the new state as version
    ``b`` and its output to partition ``b``; empty batches still evict.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = version_before(spark, state_root, batch_id)
        counts = batch.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("c"))
        new_state = threshold_step(state, counts, keep_at).cache()
        write_version(new_state, state_root, batch_id)
        write_version(new_state, out_root, batch_id)
        new_state.unpersist()

    return finish(start(stream, checkpoint, write, output_mode="append", **opts))


def stream_expiring_count(stream: DataFrame, key: str, ts: str, ttl: str, lateness: str,
                          latest: Column | None = None) -> DataFrame:
    """Final counts of counters whose expiry ``ttl`` is renewed by every event (one row per activity burst).

    A gap of exactly ``ttl`` keeps the counter alive. Bursts are emitted once
    the watermark (newest time minus ``lateness``) passes their end.
    """
    aggs = [F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("events")]
    if latest is not None:
        aggs.append(F.max(latest).alias("latest"))
    return stream.withWatermark(ts, lateness).groupBy(key, F.session_window(ts, ttl).alias("_s")).agg(*aggs).drop("_s")


def stream_latest_with_ttl(stream: DataFrame, key: str, ts: str, order: Sequence[str], ttl: str, lateness: str) -> DataFrame:
    """The newest record per key while it stays active; a key idle for more than ``ttl`` starts a new span.

    ``order`` (time first) decides which record is newest; the result has the
    span start and the newest record's columns.
    """
    cols = list(dict.fromkeys([*order, *[c for c in stream.columns if c not in (key,)]]))
    spans = stream_expiring_count(stream, key, ts, ttl, lateness, latest=F.struct(*cols))
    return spans.select(key, F.col("session_start").alias("span_start"), *[F.col(f"latest.{c}").alias(c) for c in cols])


def stream_burst_detection(stream: DataFrame, key: str, ts: str, size: str, slide: str, min_count: int,
                           max_gap_ms: int) -> DataFrame:
    """Keys whose events in a sliding window are at least ``min_count`` and on average closer than ``max_gap_ms``.

    The mean gap is ``(last - first) div n`` in milliseconds; each window
    keeps only its count, first and last time.
    """
    windows = stream.groupBy(key, F.window(ts, size, slide).alias("_w")).agg(
        F.count(F.lit(1)).alias("n"), F.min(ts).alias("_first"), F.max(ts).alias("_last")
    )
    gap = F.floor((F.unix_millis("_last") - F.unix_millis("_first")) / F.col("n")).cast("bigint")
    return windows.where((F.col("n") >= min_count) & (gap < max_gap_ms)).select(
        key, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n", gap.alias("mean_gap_ms")
    )


def stream_new_keys(stream: DataFrame, key: str, ts: str, seen_root: str, out_root: str, checkpoint: str, **opts):
    """Emit each key once ever, starting from the stored seen set and adding to it.

    The seen set is a versioned table: batch ``b`` reads the version written
    before it (an initial set may be stored as version ``-1``) and writes
    version ``b``, so replays emit the same keys and nothing twice. It also
    keeps each emitted key's earliest time, which later batches may still move
    back; read it with :func:`read_first_times`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = batch.groupBy(key).agg(F.min(ts).alias("first_ts")).cache()
        seen = version_before(spark, seen_root, batch_id)
        if seen is None:
            seen = firsts.limit(0)
        elif "first_ts" not in seen.columns:  # an initial set: these keys are never emitted and have no time
            seen = seen.select(key, F.lit(None).cast("timestamp").alias("first_ts"))
        new = firsts.join(seen, key, "left_anti")
        write_version(new, out_root, batch_id)
        earlier = seen.join(firsts.withColumnRenamed("first_ts", "_ts"), key, "left").select(
            key, F.when(F.col("first_ts").isNotNull(), F.least("first_ts", "_ts")).alias("first_ts")
        )
        write_version(earlier.unionByName(new), seen_root, batch_id)
        firsts.unpersist()

    return finish(start(stream, checkpoint, write, output_mode="append", **opts))


def read_first_times(spark: SparkSession, seen_root: str) -> DataFrame:
    """Every key that :func:`stream_new_keys` has emitted, with its earliest time over all batches (``first_ts``)."""
    return latest_table(spark, seen_root).where("first_ts IS NOT NULL")


def stream_seeded_count(stream: DataFrame, key: str, start_counts: DataFrame, out_root: str, checkpoint: str, **opts):
    """One running count ``key, n`` per record, going on from the table ``start_counts`` (``key, n``)."""
    counts = seeded_counts(stream, key, start_counts)
    return finish(start(counts, checkpoint, batch_partition_writer(out_root), output_mode="append", **opts))


def stream_resume(stream: DataFrame, checkpoint: str, batch_writer: Callable[[DataFrame, int], None], **opts):
    """Run ``stream`` from where its checkpoint left off: offsets and state come back after a stop."""
    return finish(start(stream, checkpoint, batch_writer, **opts))


def stream_idempotent_write(out_root: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that stores each batch as version ``batch_id``; a replay supersedes it, adding nothing."""
    return batch_partition_writer(out_root)
