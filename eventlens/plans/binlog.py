"""Database change-log entries: row images, column changes, statements, markers, batches.

Each entry is one record fetched from a replication stream, with nested row
changes (``rows``: before and after images as arrays of columns). Jobs unpack
the nesting with ``posexplode`` and ``map_from_entries``; no entry is ever
grouped with others except by its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.windows import next_value
from eventlens.plans.common import read
from eventlens.session import scratch_path
from eventlens.sinks.files import read_latest_snapshot, sink_parquet_snapshot
from eventlens.sinks.versions import read_all_versions, write_version

ROW_ENTRY = "ROWDATA"
#: Log bytes whose changes to one row are ordered in one task.
LOG_STRETCH = 1 << 24
MARKERS = ("TRANSACTIONBEGIN", "TRANSACTIONEND")


def _row_changes(entries: DataFrame) -> DataFrame:
    """Row-change entries: not schema changes and not statements (an unknown event type counts)."""
    return entries.where(
        (F.col("entry_type") == ROW_ENTRY) & ~F.col("is_ddl") & ~F.col("event_type").eqNullSafe("QUERY")
    )


def _images(entries: DataFrame) -> DataFrame:
    """One row per row image with its column array ``cols``."""
    rows = _row_changes(entries).select(
        "log_file", "log_offset", "executed_at", "schema_name", "table_name", "event_type",
        F.posexplode("rows").alias("row_index", "r"),
    )
    before = F.struct(F.lit("before").alias("image"), F.col("r.before").alias("cols"))
    after = F.struct(F.lit("after").alias("image"), F.col("r.after").alias("cols"))
    images = (
        F.when(F.col("event_type") == "DELETE", F.array(before))
        .when(F.col("event_type") == "UPDATE", F.array(before, after))
        .otherwise(F.array(after))
    )
    return rows.select(
        "log_file", "log_offset", "executed_at", F.col("row_index").cast("int").alias("row_index"),
        "schema_name", "table_name", "event_type", F.explode(images).alias("img"),
    ).select("*", F.col("img.image").alias("image"), F.col("img.cols").alias("cols")).drop("img")


def cells(cols) -> "F.Column":
    """``name -> value`` map of an image's columns; a repeated name keeps its last value."""
    names = F.transform(cols, lambda c: c["name"])
    last = F.filter(cols, lambda c, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), c["name"]))
    return F.map_from_entries(F.transform(last, lambda c: F.struct(c["name"], c["value"])))


def cdc_row_images(entries: DataFrame) -> DataFrame:
    """Row images: before for deletes, before and after for updates, after otherwise."""
    return _images(entries).select(
        "log_file", "log_offset", "row_index", "image", "schema_name", "table_name", "event_type",
        cells(F.col("cols")).alias("cells"),
    )


def cdc_column_changes(entries: DataFrame) -> DataFrame:
    """One row per column of every image: name, value, SQL type and updated flag."""
    return _images(entries).select(
        "log_file", "log_offset", "row_index", "image", "table_name", F.posexplode("cols").alias("col_index", "c")
    ).select(
        "log_file", "log_offset", "row_index", "image", "table_name",
        F.col("col_index").cast("int").alias("col_index"),
        F.col("c.name").alias("name"), F.col("c.value").alias("value"),
        F.col("c.mysql_type").alias("mysql_type"), F.col("c.updated").alias("updated"),
    )


def cdc_statements(entries: DataFrame) -> DataFrame:
    """SQL text of schema changes and statement entries."""
    return entries.where(
        (F.col("entry_type") == ROW_ENTRY) & (F.col("is_ddl") | (F.col("event_type") == "QUERY"))
    ).select("log_file", "log_offset", "table_name", "event_type", "is_ddl", "sql")


def _last_prop(suffix: str):
    matches = F.filter("props", lambda p: F.upper(p["key"]).endswith(suffix))
    return F.try_element_at(matches, F.lit(-1))["value"]


def cdc_transaction_markers(entries: DataFrame) -> DataFrame:
    """Begin and end markers with thread id, transaction id and the distributed-transaction pair."""
    xa_type, xa_xid = _last_prop("XA_TYPE"), _last_prop("XA_XID")
    both = xa_type.isNotNull() & xa_xid.isNotNull()
    return entries.where(F.col("entry_type").isin(*MARKERS)).select(
        "log_file", "log_offset", "entry_type",
        F.when(F.col("entry_type") == "TRANSACTIONBEGIN", F.col("thread_id")).alias("thread_id"),
        F.when(F.col("entry_type") == "TRANSACTIONEND", F.col("transaction_id")).alias("transaction_id"),
        F.when(both, xa_type).alias("xa_type"),
        F.when(both, xa_xid).alias("xa_xid"),
    )


def cdc_batch_summary(entries: DataFrame) -> DataFrame:
    """Per batch: entries, bytes, and the first and last ``(log_file, log_offset)`` position."""
    pos = F.struct("log_file", "log_offset")
    return entries.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("event_length").alias("total_bytes"),
        F.min(pos).alias("_first"),
        F.max(pos).alias("_last"),
    ).select(
        "batch_id", "entries", "total_bytes",
        F.col("_first.log_file").alias("first_file"), F.col("_first.log_offset").alias("first_offset"),
        F.col("_last.log_file").alias("last_file"), F.col("_last.log_offset").alias("last_offset"),
    )


def cdc_replication_delay(entries: DataFrame) -> DataFrame:
    """Milliseconds from execution to observation; clock skew keeps its negative sign."""
    delay = F.floor((F.unix_micros("observed_at") - F.unix_micros("executed_at")) / F.lit(1000)).cast("bigint")
    return entries.select("log_file", "log_offset", "entry_type", delay.alias("delay_ms"))


def _keyed_changes(entries: DataFrame) -> DataFrame:
    """One change per row element, keyed by ``(table_name, id)`` from its governing image.

    Only inserts, updates and deletes change rows; entries of another or no
    type are left out.
    """
    images = _images(entries).where(
        (F.col("event_type").isin("INSERT", "UPDATE") & (F.col("image") == "after")) | (F.col("event_type") == "DELETE")
    )
    return images.select(
        "table_name", "log_file", "log_offset", "row_index", "event_type", "executed_at",
        cells(F.col("cols")).alias("cells"),
    ).withColumn("id", F.col("cells").getItem("id")).where(F.col("id").isNotNull())


def apply_changes(changes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Fold keyed changes into current rows: the last change per key wins; a delete removes the key.

    ``current`` is a previous result (``table_name, id, cells, last_file,
    last_offset``); changes at or before a key's recorded position are no-ops,
    so re-applying any prefix of the log gives the same table.
    """
    pos = F.struct("log_file", "log_offset", "row_index")
    latest = changes.select("table_name", "id", "event_type", "cells", pos.alias("pos"))
    if current is not None:
        latest = latest.unionByName(
            current.select(
                "table_name", "id", F.lit("UPSERT").alias("event_type"), "cells",
                F.struct(F.col("last_file").alias("log_file"), F.col("last_offset").alias("log_offset"),
                         F.lit(2**31 - 1).alias("row_index")).alias("pos"),
            )
        )
    final = latest.groupBy("table_name", "id").agg(
        F.max_by(F.struct("event_type", "cells", "pos"), F.col("pos")).alias("_w")
    )
    return final.where(F.col("_w.event_type") != "DELETE").select(
        "table_name", "id", F.col("_w.cells").alias("cells"),
        F.col("_w.pos.log_file").alias("last_file"), F.col("_w.pos.log_offset").alias("last_offset"),
    )


def cdc_apply_changes(entries: DataFrame) -> DataFrame:
    return apply_changes(_keyed_changes(entries))


def merge_changes_into(entries: DataFrame, target_root: str) -> str:
    """Merge change-log entries into the versioned target table and record how far it has applied.

    The target keeps two versioned tables: ``rows`` (current rows with the
    position that set each one) and ``applied`` (the greatest position
    merged so far). Entries at or before that position are skipped, so a
    restart continues after it; re-applying a change is harmless anyway,
    because every key keeps the newest position that touched it. The rows
    are committed before the position, so a crash between the two only
    repeats work.
    """
    spark = entries.sparkSession
    rows_root, applied_root = f"{target_root.rstrip('/')}/rows", f"{target_root.rstrip('/')}/applied"
    current = read_latest_snapshot(spark, rows_root)
    applied = read_latest_snapshot(spark, applied_root)
    position = F.struct("log_file", "log_offset")
    if applied is not None:
        cursor = applied.first()
        if cursor is not None and cursor["log_file"] is not None:
            f, o = F.lit(cursor["log_file"]), F.lit(cursor["log_offset"]).cast("bigint")
            entries = entries.where((F.col("log_file") > f) | ((F.col("log_file") == f) & (F.col("log_offset") > o)))
    entries = entries.cache()
    path = sink_parquet_snapshot(apply_changes(_keyed_changes(entries), current), rows_root)
    newest = entries.agg(F.max(position).alias("p")).select("p.log_file", "p.log_offset")
    if applied is not None:
        newest = newest.unionByName(applied).agg(F.max(F.struct("log_file", "log_offset")).alias("p")).select(
            "p.log_file", "p.log_offset"
        )
    sink_parquet_snapshot(newest, applied_root)
    entries.unpersist()
    return path


def read_target(spark: SparkSession, target_root: str) -> DataFrame | None:
    """Current rows of a target table maintained by :func:`merge_changes_into`."""
    return read_latest_snapshot(spark, f"{target_root.rstrip('/')}/rows")


def row_versions(changes: DataFrame) -> DataFrame:
    """Every version that a row has had, with the time span in which it held.

    The log's order decides which change ends a version, not the times. An
    update that changes no value starts a version too; a delete only ends one.
    """
    position = [F.col("log_file"), F.col("log_offset"), F.col("row_index")]
    stretch = F.struct("log_file", F.floor(F.col("log_offset") / LOG_STRETCH).alias("part"))
    ended = next_value(changes, ["table_name", "id"], "executed_at", position, stretch, "valid_to")
    return ended.where(F.col("event_type").isin("INSERT", "UPDATE")).select(
        "log_file", "log_offset", "row_index", "table_name", "id", "cells", F.col("executed_at").alias("valid_from"), "valid_to"
    )


def append_row_history(entries: DataFrame, root: str) -> None:
    """Add change-log entries to the history table below ``root``, going on after the last position in it.

    Each run writes one new part: the versions that it ended or started, and
    those still open. So a part holds all that the next run needs, and a run
    that broke off leaves no trace. Entries must come in log order over the runs.
    """
    spark = entries.sparkSession
    changes = _keyed_changes(entries).where(F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    parts = read_all_versions(spark, root, "part")
    if parts is not None:
        last = parts.agg(F.max(F.struct("log_file", "log_offset")).alias("p")).first()["p"]
        if last is not None:
            file, offset = F.lit(last["log_file"]), F.lit(last["log_offset"])
            changes = changes.where((F.col("log_file") > file) | ((F.col("log_file") == file) & (F.col("log_offset") > offset)))
        still_open = read_latest_snapshot(spark, root).where("valid_to IS NULL")
        changes = changes.unionByName(
            still_open.withColumn("event_type", F.lit("UPDATE")).withColumnRenamed("valid_from", "executed_at").drop("valid_to")
        )
    write_version(row_versions(changes), root)


def read_row_history(spark: SparkSession, root: str) -> DataFrame:
    """The history table that :func:`append_row_history` keeps: all ended versions, and the open ones of the newest part."""
    ended = read_all_versions(spark, root, "part").where("valid_to IS NOT NULL").drop("part")
    return ended.unionByName(read_latest_snapshot(spark, root).where("valid_to IS NULL"))


# ---- table jobs ------------------------------------------------------------

def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, "binlog_entries")


def binlog_row_images_job(spark, base_dir):
    return cdc_row_images(_entries(spark, base_dir))


def binlog_column_changes_job(spark, base_dir):
    return cdc_column_changes(_entries(spark, base_dir))


def binlog_statements_job(spark, base_dir):
    return cdc_statements(_entries(spark, base_dir))


def binlog_transaction_markers_job(spark, base_dir):
    return cdc_transaction_markers(_entries(spark, base_dir))


def binlog_batch_summary_job(spark, base_dir):
    return cdc_batch_summary(_entries(spark, base_dir))


def binlog_replication_delay_job(spark, base_dir):
    return cdc_replication_delay(_entries(spark, base_dir))


def binlog_apply_changes_job(spark, base_dir):
    return cdc_apply_changes(_entries(spark, base_dir))


def binlog_row_history_job(spark, base_dir):
    """Write the history table of the whole change log and read it back."""
    root = scratch_path(spark, "row-history")
    append_row_history(_entries(spark, base_dir), root)
    return read_row_history(spark, root)


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

_IMAGES_SQL = """(
  SELECT e.log_file, e.log_offset, CAST(u.i - 1 AS INTEGER) AS row_index, e.schema_name, e.table_name, e.event_type,
         img.image, img.cols
  FROM binlog_entries e,
       unnest(generate_series(1, len(e.rows))) AS u(i),
       unnest(CASE WHEN e.event_type = 'DELETE' THEN [{'image': 'before', 'cols': e.rows[u.i].before}]
                   WHEN e.event_type = 'UPDATE' THEN [{'image': 'before', 'cols': e.rows[u.i].before},
                                                      {'image': 'after', 'cols': e.rows[u.i].after}]
                   ELSE [{'image': 'after', 'cols': e.rows[u.i].after}] END) AS t(img)
  WHERE e.entry_type = 'ROWDATA' AND NOT e.is_ddl AND e.event_type IS DISTINCT FROM 'QUERY')"""

_CELLS = "map_from_entries(list_transform(cols, lambda c: {'k': c.name, 'v': c.value}))"

BINLOG_ROW_IMAGES_SQL = f"""
SELECT log_file, log_offset, row_index, image, schema_name, table_name, event_type, {_CELLS} AS cells
FROM {_IMAGES_SQL} i
"""

BINLOG_COLUMN_CHANGES_SQL = f"""
SELECT log_file, log_offset, row_index, image, table_name, CAST(j - 1 AS INTEGER) AS col_index,
  cols[j].name AS name, cols[j].value AS value, cols[j].mysql_type AS mysql_type, cols[j].updated AS updated
FROM {_IMAGES_SQL} i, unnest(generate_series(1, len(cols))) AS g(j)
"""

BINLOG_STATEMENTS_SQL = """
SELECT log_file, log_offset, table_name, event_type, is_ddl, sql FROM binlog_entries
WHERE entry_type = 'ROWDATA' AND (is_ddl OR event_type = 'QUERY')
"""

BINLOG_TRANSACTION_MARKERS_SQL = """
WITH m AS (
  SELECT *, list_filter(props, lambda p: ends_with(upper(p.key), 'XA_TYPE'))[-1].value AS t,
            list_filter(props, lambda p: ends_with(upper(p.key), 'XA_XID'))[-1].value AS x
  FROM binlog_entries WHERE entry_type IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND'))
SELECT log_file, log_offset, entry_type,
  CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN thread_id END AS thread_id,
  CASE WHEN entry_type = 'TRANSACTIONEND' THEN transaction_id END AS transaction_id,
  CASE WHEN t IS NOT NULL AND x IS NOT NULL THEN t END AS xa_type,
  CASE WHEN t IS NOT NULL AND x IS NOT NULL THEN x END AS xa_xid
FROM m
"""

BINLOG_BATCH_SUMMARY_SQL = """
SELECT batch_id, count(*) AS entries, sum(event_length) AS total_bytes,
  min({'f': log_file, 'o': log_offset}).f AS first_file, min({'f': log_file, 'o': log_offset}).o AS first_offset,
  max({'f': log_file, 'o': log_offset}).f AS last_file, max({'f': log_file, 'o': log_offset}).o AS last_offset
FROM binlog_entries GROUP BY batch_id
"""

BINLOG_REPLICATION_DELAY_SQL = """
SELECT log_file, log_offset, entry_type,
  CAST(floor((epoch_us(observed_at) - epoch_us(executed_at)) / 1000) AS BIGINT) AS delay_ms
FROM binlog_entries
"""

BINLOG_APPLY_CHANGES_SQL = f"""
WITH c AS (
  SELECT table_name, log_file, log_offset, row_index, event_type, {_CELLS} AS cells FROM {_IMAGES_SQL} i
  WHERE (event_type IN ('INSERT', 'UPDATE') AND image = 'after') OR event_type = 'DELETE'),
k AS (SELECT *, cells['id'] AS id FROM c),
l AS (SELECT * FROM k WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY log_file DESC, log_offset DESC, row_index DESC) = 1)
SELECT table_name, id, cells, log_file AS last_file, log_offset AS last_offset FROM l WHERE event_type <> 'DELETE'
"""

BINLOG_ROW_HISTORY_SQL = f"""
WITH c AS (
  SELECT i.*, e.executed_at, {_CELLS} AS cells FROM {_IMAGES_SQL} i JOIN binlog_entries e USING (log_file, log_offset)
  WHERE i.event_type IN ('INSERT', 'UPDATE', 'DELETE') AND (image = 'after' OR i.event_type = 'DELETE')),
k AS (SELECT *, cells['id'] AS id FROM c),
v AS (SELECT *, lead(executed_at) OVER (PARTITION BY table_name, id ORDER BY log_file, log_offset, row_index) AS valid_to
      FROM k WHERE id IS NOT NULL)
SELECT log_file, log_offset, row_index, table_name, id, cells, executed_at AS valid_from, valid_to
FROM v WHERE event_type <> 'DELETE'
"""
