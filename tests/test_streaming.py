import os

from pyspark.sql import functions as F

from eventlens.plans import applog, events, gamelog, items, trade
from eventlens.plans.common import read_lines
from eventlens.sinks.stores import read_topic
from eventlens.sources.files import scan_lines, table_path
from eventlens.streaming import jobs, trade_monitor
from eventlens.streaming.health import stream_health_report_job
from eventlens.streaming.operators import read_first_times
from eventlens.streaming.runner import read_batches, read_upserts, upsert_writer
from tests.oracle import spark_rows
from tests.shop import SHOP, TOPIC_SCHEMA, change
from tests.streams import split_table, stage


def _staged(sf001, scratch, name, parts=3):
    files = split_table(table_path(sf001, name), os.path.join(scratch, "all"), parts)
    inbox = os.path.join(scratch, "inbox")
    return files, inbox


def test_sliding_counts_resume_equals_batch(spark, sf001, scratch):
    files, inbox = _staged(sf001, scratch, "item_events")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    stage(files, inbox, 2)
    jobs.item_sliding_counts_stream(spark, inbox, out, ck, max_files=1)
    stage(files, inbox, 3)
    jobs.item_sliding_counts_stream(spark, inbox, out, ck, max_files=1)
    got = read_upserts(spark, out, ["item", "window_start"])
    want = items.item_sliding_counts(items.ingest_item_events(scan_lines(spark, sf001, "item_events")))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_upsert_replay_is_idempotent(spark, scratch):
    root = os.path.join(scratch, "table")
    write = upsert_writer(root, ["k"])
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    batch = spark.createDataFrame([("a", 2)], "k string, n long")
    write(batch, 1)
    write(batch, 1)
    assert sorted(map(tuple, read_upserts(spark, root, ["k"]).collect())) == [("a", 2), ("b", 1)]


def test_cheat_alerts_stream(spark, sf001, scratch):
    files, inbox = _staged(sf001, scratch, "item_events")
    # made-up burst: five potion uses within four seconds for one account
    burst = [
        f"9{i}\ts01\t10.0.0.1\t11\t1\tch0\tios\tcheater_x\t龙血药剂\t1\t0\tmap_0\t2026-03-03 10:00:0{i}"
        for i in (0, 1, 2, 3, 4)
    ]
    extra = os.path.join(scratch, "extra")
    spark.createDataFrame([(b,) for b in burst], "line string").coalesce(1).write.parquet(extra)
    stage(files, inbox, 3)
    for f in os.listdir(extra):
        if f.endswith(".parquet"):
            os.link(os.path.join(extra, f), os.path.join(inbox, "zz-" + f))
    store, ck = os.path.join(scratch, "kv"), os.path.join(scratch, "ck")
    jobs.cheat_burst_alerts_stream(spark, inbox, store, ck, max_files=1)
    got = jobs.read_alerts(spark, store)
    lines = scan_lines(spark, sf001, "item_events").unionByName(spark.createDataFrame([(b,) for b in burst], "line string"))
    want = items.cheat_burst_alerts(items.ingest_item_events(lines))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)
    flagged = got.where("account = 'cheater_x'").collect()
    assert flagged and all(r.mean_gap_ms == 800 for r in flagged)


def test_session_counts_stream(spark, sf001, scratch):
    files, inbox = _staged(sf001, scratch, "item_events")
    stage(files, inbox, 3)
    # made-up late row: days older than what came before it
    late = os.path.join(scratch, "late")
    line = "1\ts01\t10.0.0.1\t4\t1\tch0\tios\tlatecomer\t\t1\t0\tmap_0\t2026-02-20 00:00:00"
    spark.createDataFrame([(line,)], "line string").coalesce(1).write.parquet(late)
    out, ck = os.path.join(scratch, "sessions"), os.path.join(scratch, "ck")
    jobs.account_session_counts_stream(spark, inbox, out, ck, max_files=1)
    for f in os.listdir(late):
        if f.endswith(".parquet"):
            os.link(os.path.join(late, f), os.path.join(inbox, "zz-" + f))
    jobs.account_session_counts_stream(spark, inbox, out, ck, max_files=1)
    got = jobs.read_session_counts(spark, out).select("account", "session_start", "session_end", "events")
    lines = scan_lines(spark, sf001, "item_events").unionByName(spark.createDataFrame([(line,)], "line string"))
    want = items.account_session_counts(items.ingest_item_events(lines))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_unregistered_accounts_once(spark, sf001, scratch):
    files, inbox = _staged(sf001, scratch, "item_events")
    seen_root, out, ck = (os.path.join(scratch, x) for x in ("seen", "out", "ck"))
    gamelog_seen = items.registered_accounts(gamelog.ingest_game_log(read_lines(spark, sf001, "game_log")))
    gamelog_seen.write.parquet(os.path.join(seen_root, "v=-1"))
    stage(files, inbox, 1)
    jobs.unregistered_accounts_stream(spark, inbox, seen_root, out, ck, max_files=1)
    stage(files, inbox, 3)
    jobs.unregistered_accounts_stream(spark, inbox, seen_root, out, ck, max_files=1)
    got = read_batches(spark, out)
    assert got.groupBy("account").count().where("count > 1").count() == 0
    want = items.unregistered_accounts_first_seen_job(spark, sf001)
    assert sorted(r.account for r in got.collect()) == sorted(r.account for r in want.collect())
    assert sorted(read_first_times(spark, seen_root).collect()) == sorted(want.collect())


def test_seeded_running_count_stream(spark, sf001, scratch):
    files, inbox = _staged(sf001, scratch, "item_events")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    start_counts = {"龙血药剂": 100, "never used": 5}
    table = spark.createDataFrame(list(start_counts.items()), "item string, n long")
    for upto in (1, 3, 3):  # the last run finds nothing new
        stage(files, inbox, upto)
        jobs.seeded_running_count_stream(spark, inbox, table, out, ck, max_files=1)
    uses = items.item_uses(items.ingest_item_events(scan_lines(spark, sf001, "item_events"))).where("item IS NOT NULL")
    expected = {
        (r.item, start_counts.get(r.item, 0) + i + 1) for r in uses.groupBy("item").count().collect() for i in range(r["count"])
    }
    got = [(r.item, r.n) for r in read_batches(spark, out).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_log_streams_equal_batch(spark, sf001, scratch):
    files, inbox = _staged(sf001, scratch, "app_log")
    stage(files, inbox, 3)
    parsed = applog.ingest_app_log(scan_lines(spark, sf001, "app_log"))
    wc, ck1 = os.path.join(scratch, "wc"), os.path.join(scratch, "ck1")
    jobs.log_word_counts_stream(spark, inbox, wc, ck1, max_files=1)
    want = applog.log_word_counts_per_batch(parsed)
    assert spark_rows(read_upserts(spark, wc, ["batch_start", "word"]).select(*want.columns)) == spark_rows(want)
    run, ck2 = os.path.join(scratch, "run"), os.path.join(scratch, "ck2")
    jobs.log_running_word_count_stream(spark, inbox, run, ck2, max_files=1)
    want = applog.log_running_word_count(parsed)
    assert spark_rows(read_upserts(spark, run, ["word"]).select(*want.columns)) == spark_rows(want)
    good, bad, ck3, counts = (os.path.join(scratch, x) for x in ("good", "bad", "ck3", "counts"))
    jobs.app_log_to_table_stream(spark, inbox, good, bad, ck3, max_files=1, counts_root=counts)
    reported = read_batches(spark, counts).agg(F.sum("rows_written"), F.sum("rows_quarantined")).first()
    assert tuple(reported) == (parsed.where("error IS NULL").count(), parsed.where("error IS NOT NULL").count())
    assert read_batches(spark, good).count() == parsed.where("error IS NULL").count()
    assert read_batches(spark, bad).count() == parsed.where("error IS NOT NULL").count()


def test_event_window_sums_stream(spark, sf001, scratch):
    files, inbox = _staged(sf001, scratch, "events")
    stage(files, inbox, 3)
    out, ck = os.path.join(scratch, "u"), os.path.join(scratch, "ck")
    jobs.events_window_sum_stream(spark, inbox, out, ck, keyed=True, max_files=1)
    want = events.user_window_value_sum_job(spark, sf001)
    assert spark_rows(read_upserts(spark, out, ["user_id", "window_start"]).select(*want.columns)) == spark_rows(want)


def test_turnover_stream(spark, sf001, scratch):
    files, inbox = _staged(sf001, scratch, "trade_topic")
    stage(files, inbox, 3)
    out, ck = os.path.join(scratch, "b"), os.path.join(scratch, "ck")
    jobs.trade_turnover_stream(spark, inbox, out, ck, max_files=1)
    want = trade.trade_cumulative_turnover_job(spark, sf001)
    assert spark_rows(jobs.read_cumulative_turnover(spark, out)) == spark_rows(want)


def test_health_report(spark, sf001):
    found = stream_health_report_job(spark, sf001)
    assert found.columns == ["job", "status", "batches", "records", "last_batch"]
    report = {r.job: r for r in found.collect()}
    assert set(report) == {"app_log_to_table", "app_error_summary"}
    for r in report.values():
        assert r.status == "finished" and r.batches >= 1
        assert r.records == scan_lines(spark, sf001, "app_log").count()


def test_trade_monitor_stream_equals_batch(spark, sf001, scratch):
    files, inbox = _staged(sf001, scratch, "trade_topic")
    state, store, topic, ck = (os.path.join(scratch, x) for x in ("state", "store", "topic", "ck"))
    stage(files[::-1], inbox, 2)  # later offsets first
    trade_monitor.trade_metric_feed_stream(spark, inbox, state, store, topic, ck, max_files=1)
    stage(files, inbox, 3)
    trade_monitor.trade_metric_feed_stream(spark, inbox, state, store, topic, ck, max_files=1)
    got = trade_monitor.read_feed(spark, state)
    want = trade.trade_metric_feed_job(spark, sf001)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)
    cells = trade_monitor.read_metric_store(spark, store)
    assert spark_rows(cells.drop("version")) == spark_rows(trade.metric_cells(want))


def test_monitor_takes_changes_one_by_one(spark, scratch):
    # made-up changes, the last ones first, with a rename, a move to another city and a copy of lower offset at the end
    changes = [*SHOP[::-1], change(20, "trade_product", op="UPDATE", ts=5, id="2", p_name="Mate"), change(21, "trade_user", id="7", city="x "),
               change(22, "trade_user", op="UPDATE", ts=9, id="7", city="y"), change(7, "trade_order_detail", id="3", p_id="1", p_name="z", total_price="50",
                                                                                    create_time="2026-03-02 08:00:00")]
    changes = [row[:3] + (i % 2,) + row[4:] if row[2] == "trade_order_detail" and row[4] == 7 else row for i, row in enumerate(changes)]
    inbox = os.path.join(scratch, "in")
    os.makedirs(inbox)
    state, store, topic, ck = (os.path.join(scratch, x) for x in ("state", "store", "topic", "ck"))
    for i, part in enumerate([changes[:4], changes[4:9], changes[9:11], changes[11:]]):
        spark.createDataFrame(part, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(scratch, f"part{i}"))
        name = next(n for n in os.listdir(os.path.join(scratch, f"part{i}")) if n.endswith(".parquet"))
        os.link(os.path.join(scratch, f"part{i}", name), os.path.join(inbox, f"{i}.parquet"))
        trade_monitor.trade_metric_feed_stream(spark, inbox, state, store, topic, ck)
        landed = trade.landed_changes(spark.read.parquet(inbox))
        orders, users = trade.orders(landed), trade.trade_users_by_city(trade.current_users(landed))
        products = trade.trade_price_by_product(trade.order_details(landed), trade.product_names(landed))
        want = trade.publish_metrics(trade.trade_total_price(orders), products, users, trade.trade_user_ratio(orders))
        assert spark_rows(trade_monitor.read_feed(spark, state).select(*want.columns)) == spark_rows(want), i
        assert spark_rows(trade_monitor.read_metric_store(spark, store).drop("version")) == spark_rows(trade.metric_cells(want)), i


def test_metric_store_takes_smaller_values_and_ignores_replays(spark, scratch):
    # made-up feed rows; 10 then 9 would stay 10 or turn back if versions came from values or times
    schema = "metric string, dt timestamp, label string, amount decimal(18,2), user_cnt long, payload string"
    store, topic = os.path.join(scratch, "store"), os.path.join(scratch, "topic")
    first = spark.createDataFrame([("RegisterUserCnt", None, "x", None, 9, "a"), ("RegisterUserCnt", None, "gone", None, 1, "b")], schema)
    second = spark.createDataFrame([("RegisterUserCnt", None, "x", None, 10, "c")], schema)
    third = spark.createDataFrame([("RegisterUserCnt", None, "x", None, 9, "d")], schema)
    for batch, feed in enumerate([first, second, second, third]):
        for _ in range(2):
            trade_monitor.store_and_publish_metrics(feed, first, store, topic, version=batch)
    stored = trade_monitor.read_metric_store(spark, store).collect()
    assert [(r.label, r.value, r.version) for r in stored] == [("x", "9", 3)]
    assert sorted(bytes(r.value) for r in read_topic(spark, topic).collect()) == [b"a", b"b", b"c", b"d"]


def test_threshold_counts_stream_equals_batch(spark, sf001, scratch):
    files, inbox = _staged(sf001, scratch, "item_events", parts=4)
    stage(files, inbox, 2)
    counts, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    jobs.account_threshold_counts_stream(spark, inbox, counts, ck, max_files=1)
    stage(files, inbox, 4)
    jobs.account_threshold_counts_stream(spark, inbox, counts, ck, max_files=1)
    want = items.account_threshold_counts(items.ingest_item_events(scan_lines(spark, sf001, "item_events")))
    assert spark_rows(jobs.read_threshold_counts(spark, counts).select(*want.columns)) == spark_rows(want)


def test_binlog_and_connect_streams(spark, sf001, scratch):
    from eventlens.plans import binlog

    files, inbox = _staged(sf001, scratch, "binlog_entries")
    stage(files, inbox, 3)
    out, ck = os.path.join(scratch, "images"), os.path.join(scratch, "ck")
    jobs.binlog_row_images_stream(spark, inbox, out, ck, max_files=1)
    want = binlog.binlog_row_images_job(spark, sf001)
    assert spark_rows(read_batches(spark, out).select(*want.columns)) == spark_rows(want)
    tfiles = split_table(table_path(sf001, "trade_topic"), os.path.join(scratch, "tall"), 3)
    tinbox = os.path.join(scratch, "tinbox")
    stage(tfiles, tinbox, 1)
    merged, ck2 = os.path.join(scratch, "merged"), os.path.join(scratch, "ck2")
    jobs.connect_user_and_order_stream(spark, tinbox, merged, ck2, max_files=1)
    stage(tfiles, tinbox, 3)
    jobs.connect_user_and_order_stream(spark, tinbox, merged, ck2, max_files=1)
    want = trade.connect_user_and_order_streams_job(spark, sf001)
    assert spark_rows(spark.read.parquet(merged).select(*want.columns)) == spark_rows(want)


def test_health_report_flags_failed_stream(spark, scratch):
    import pytest

    from eventlens.streaming.health import ProgressRecorder, stream_health_report
    from eventlens.streaming.runner import finish, start

    src = os.path.join(scratch, "in")
    spark.createDataFrame([(1,), (2,)], "x long").write.parquet(src)
    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    try:
        stream = spark.readStream.schema("x long").parquet(src)
        ok = finish(start(stream, os.path.join(scratch, "ck1"), output_mode="append", name="healthy", sink_format="noop"))

        def explode(batch, batch_id):
            raise ValueError("made-up failure for the test")

        with pytest.raises(Exception):
            finish(start(spark.readStream.schema("x long").parquet(src), os.path.join(scratch, "ck2"), explode,
                         output_mode="append", name="broken"))
        import time

        deadline = time.monotonic() + 30
        while time.monotonic() < deadline and sum(1 for e in recorder.events if e[2] == "terminated") < 2:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(recorder)
    report = {r.job: r for r in stream_health_report(recorder.table(spark)).collect()}
    assert report["healthy"].status == "finished" and report["healthy"].records == 2
    assert report["broken"].status == "failed"
    assert ok is not None
