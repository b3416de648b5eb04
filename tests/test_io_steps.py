"""Writes and reads that the jobs rely on: stores, topics, quarantine, ordered text and catalog tables."""

import glob
import os

from pyspark.sql import functions as F

from eventlens.plans import basket, customers, items, trade, weblog
from eventlens.plans.common import read, read_lines, write_with_quarantine
from eventlens.sinks.stores import read_kv_list, read_topic
from eventlens.sources.files import scan_table
from tests.oracle import spark_rows


def test_user_snapshot_via_store(spark, sf001, scratch):
    changes = trade.landed_changes(read(spark, sf001, "trade_topic"))
    root = os.path.join(scratch, "users")
    half_a = changes.where("offset % 2 = 0")
    half_b = changes.where("offset % 2 = 1")
    trade.user_snapshot_via_store(half_b, root)
    trade.user_snapshot_via_store(half_a, root)
    got = trade.user_snapshot_via_store(changes, root)
    want = trade.trade_user_snapshot(changes)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_publish_and_decode_frames(spark, sf001, scratch):
    frames = customers.export_framed_records(read(spark, sf001, "customer"), "c_custkey", "c_name")
    root = os.path.join(scratch, "topic")
    customers.publish_frames(frames, root, "customers")
    topic = read_topic(spark, root)
    decoded = customers.ingest_framed_records(topic)
    back = decoded.join(topic.select("topic", "partition", "offset", F.col("key").cast("string").alias("k")),
                        ["topic", "partition", "offset"])
    src = {r.c_custkey: r.c_name for r in read(spark, sf001, "customer").collect()}
    rows = back.collect()
    assert len(rows) == len(src)
    for r in rows:
        key = int(r.k)
        masked = key & 0xFFFFFFFF
        assert r.id == (masked - (1 << 32) if masked >= 1 << 31 else masked)
        assert r.name == (src[key] if src[key] is not None else "")


def test_quarantine_and_ordered_text(spark, sf001, scratch):
    parsed = weblog.ingest_access_log(read_lines(spark, sf001, "access_log"))
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    write_with_quarantine(parsed, good, bad)
    assert spark.read.parquet(good).count() + spark.read.parquet(bad).count() == parsed.count()
    assert spark.read.parquet(bad).where("error IS NULL").count() == 0
    out = os.path.join(scratch, "pv")
    report = weblog.product_page_views(weblog.product_hits(parsed))
    weblog.write_ranked_text(report, out)
    lines = []
    for f in sorted(glob.glob(os.path.join(out, "part-*"))):
        lines += open(f, encoding="utf-8").read().splitlines()
    pairs = [tuple(int(x) for x in line.split("\t")) for line in lines]
    assert pairs == sorted(pairs, key=lambda p: (-p[1], p[0]))
    assert len(pairs) == report.count()


def test_features_from_catalog_tables(spark, sf001):
    read(spark, sf001, "basket_orders").createOrReplaceTempView("basket_orders_catalog")
    read(spark, sf001, "basket_lines").createOrReplaceTempView("basket_lines_catalog")
    orders = scan_table(spark, "basket_orders_catalog")
    lines = scan_table(spark, "basket_lines_catalog", ["order_id", "product_id", "add_to_cart_order", "reordered"])
    got = basket.feature_table(orders, lines)
    want = basket.repurchase_feature_table_job(spark, sf001)
    assert spark_rows(got) == spark_rows(want)


def test_recent_items_list_store(spark, sf001, scratch):
    parsed = items.ingest_item_events(read_lines(spark, sf001, "item_events"))
    root = os.path.join(scratch, "lists")
    items.write_recent_items(parsed, root)
    stored = read_kv_list(spark, root).select(F.col("key").alias("account"), "pos", F.col("value").alias("item"))
    want = items.account_recent_items(parsed).select("account", "pos", "item")
    assert spark_rows(stored) == spark_rows(want)


def test_text_folder_stream_and_catalog_table(spark, sf001, scratch):
    from eventlens.plans import segmentation
    from eventlens.sources.topics import stream_text_dir
    from eventlens.streaming.runner import finish, start

    inbox = os.path.join(scratch, "texts")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "a.txt"), "w", encoding="utf-8") as f:
        f.write("hello you\nhello me\n")
    out = os.path.join(scratch, "lines")
    finish(start(stream_text_dir(spark, inbox), os.path.join(scratch, "ck"), output_mode="append",
                 sink_format="parquet", path=out))
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["hello me", "hello you"]
    seg = segmentation.news_segmentation_job(spark, sf001)
    segmentation.write_segmented(seg, "news_segmented")
    segmentation.write_segmented(seg, "news_segmented")
    assert spark.table("news_segmented").count() == seg.count()
