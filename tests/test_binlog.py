import pytest
from pyspark.sql import functions as F

from eventlens.plans import binlog
from tests.oracle import assert_same, duck

JOBS = [
    (binlog.binlog_row_images_job, binlog.BINLOG_ROW_IMAGES_SQL),
    (binlog.binlog_column_changes_job, binlog.BINLOG_COLUMN_CHANGES_SQL),
    (binlog.binlog_statements_job, binlog.BINLOG_STATEMENTS_SQL),
    (binlog.binlog_transaction_markers_job, binlog.BINLOG_TRANSACTION_MARKERS_SQL),
    (binlog.binlog_batch_summary_job, binlog.BINLOG_BATCH_SUMMARY_SQL),
    (binlog.binlog_replication_delay_job, binlog.BINLOG_REPLICATION_DELAY_SQL),
    (binlog.binlog_apply_changes_job, binlog.BINLOG_APPLY_CHANGES_SQL),
    (binlog.binlog_row_history_job, binlog.BINLOG_ROW_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for base in (sf001, odd_dir):
        assert_same(job(spark, base), duck(base), sql)


def test_apply_prefix_is_idempotent(spark, sf001, scratch):
    entries = binlog._entries(spark, sf001)
    full = binlog.cdc_apply_changes(entries)
    root = scratch + "/target"
    prefix = entries.orderBy("log_file", "log_offset").limit(200)
    binlog.merge_changes_into(prefix, root)
    binlog.merge_changes_into(prefix, root)
    binlog.merge_changes_into(entries, root)
    merged = binlog.read_target(spark, root)
    key = ["table_name", "id", "last_file", "last_offset"]
    assert sorted(map(tuple, merged.select(*key).collect())) == sorted(map(tuple, full.select(*key).collect()))


def test_apply_continues_after_recorded_position(spark, sf001, scratch):
    entries = binlog._entries(spark, sf001)
    root = scratch + "/target2"
    ordered = entries.orderBy("log_file", "log_offset")
    first_half = ordered.limit(300)
    binlog.merge_changes_into(first_half, root)
    applied = spark.read.parquet(root + "/applied/v=0").first()
    last = first_half.agg(F.max(F.struct("log_file", "log_offset")).alias("p")).first()["p"]
    assert (applied.log_file, applied.log_offset) == (last.log_file, last.log_offset)
    binlog.merge_changes_into(entries, root)
    key = ["table_name", "id", "last_file", "last_offset"]
    full = binlog.cdc_apply_changes(entries)
    got = binlog.read_target(spark, root)
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, full.select(*key).collect()))


def test_history_continues_after_a_stop(spark, sf001, scratch):
    entries = binlog._entries(spark, sf001)
    root = scratch + "/history"
    for count in (150, 150, 400):
        binlog.append_row_history(entries.orderBy("log_file", "log_offset").limit(count), root)
    binlog.append_row_history(entries, root)
    assert_same(binlog.read_row_history(spark, root), duck(sf001), binlog.BINLOG_ROW_HISTORY_SQL)
