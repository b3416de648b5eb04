"""Worked examples with expected values computed by hand, on small made-up rows."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventlens.plans import binlog, gamelog, items, model, trade, weblog
from eventlens.streaming.operators import threshold_step
from tests.shop import SHOP, TOPIC_SCHEMA

BASE = datetime(2026, 3, 2, 8, 0, 0, tzinfo=timezone(timedelta(hours=8)))


def _access_line(uid, product, seconds, url=None, referer="-"):
    t = (BASE + timedelta(seconds=seconds)).strftime("%d/%b/%Y:%H:%M:%S +0800")
    url = url or f"http://shop.test/index.php?route=product/product&product_id={product}"
    cookie = f"uid={uid}" if uid is not None else "-"
    return f"10.0.0.1\t{url}\t{referer}\t{cookie}\t{t}"


def test_single_visitor_dwell(spark):
    # one made-up visitor with seven product hits, as product@seconds
    hits = [(3, 0), (5, 10), (3, 25), (3, 30), (8, 31), (5, 90), (8, 100)]
    lines = spark.createDataFrame([(_access_line("V1", p, s),) for p, s in hits], "line string")
    h = weblog.product_hits(weblog.ingest_access_log(lines))
    summary = {r.product_id: (r.pv, r.uv, round(r.avg_dwell_s, 2)) for r in weblog.product_traffic_summary(h).collect()}
    assert summary == {3: (3, 1, 5.33), 5: (2, 1, 12.5), 8: (2, 1, 59.0)}
    dwell = sorted((r.product_id, r.dwell_s) for r in weblog.page_dwell(h).collect())
    assert dwell == [(3, 1), (3, 5), (3, 10), (5, 10), (5, 15), (8, 59)]


def test_access_log_odd_lines(spark):
    lines = spark.createDataFrame([
        (_access_line("V2", 7, 0),),
        (_access_line("V3", 7, 5),),
        (_access_line("V3", 0, 9, url="http://shop.test/index.php?product_id=8&route=product/product"),),
        (_access_line("V3", 0, 12, url="http://shop.test/image/a.jpg", referer="http://shop.test/?product_id=9"),),
        (_access_line(None, 7, 15),),
        ("10.0.0.2\thttp://shop.test/?product_id=7\t-",),
        ("10.0.0.2\thttp://shop.test/?product_id=7\t-\tuid=V4\t31/Feb/2026:00:00:00 +0800",),
        (_access_line("", 7, 20).replace("\tuid=\t", "\tuid=\t"),),
    ], "line string")
    parsed = weblog.ingest_access_log(lines).collect()
    assert [r.error for r in parsed] == [None, None, None, None, None, "short_line", "bad_time", None]
    assert parsed[4].uid is None and parsed[7].uid is None
    assert parsed[2].product_id == 8 and parsed[3].product_id is None
    h = weblog.product_hits(weblog.ingest_access_log(lines))
    assert {r.product_id: r.pv for r in weblog.product_page_views(h).collect()} == {7: 4, 8: 1}
    assert {r.product_id: r.uv for r in weblog.product_unique_visitors(h).collect()} == {7: 2, 8: 1}


def _game_line(code, day, hhmmss, account):
    weekday = "星期一"
    return f"{code}|2026年03月{day:02d}日,{weekday},{hhmmss}|192.168.0.1|{account}|lv=1"


def test_game_kpis(spark):
    lines = spark.createDataFrame([
        (_game_line(1, 2, "10:00:00", "A"),), (_game_line(1, 2, "11:00:00", "B"),), (_game_line(2, 2, "12:00:00", "C"),),
        (_game_line(2, 3, "09:00:00", "A"),), (_game_line(2, 3, "10:00:00", "A"),),
        ("2|2026-03-03 10:00:00|x|D",), ("1|only",), ("x|2026年03月03日,星期二,10:00:00|s|E",),
    ], "line string")
    parsed = gamelog.ingest_game_log(lines)
    assert [r.error for r in parsed.collect()][-3:] == ["bad_time", "short_line", "bad_code"]
    k = {str(r.day): r for r in gamelog.daily_game_kpis(parsed).collect()}
    d1 = k["2026-03-02"]
    assert (d1.new_rows, d1.new_users, d1.active_users, d1.retained_rows, d1.retained_users) == (2, 2, 3, 1, 1)
    assert [(str(r.reg_day), r.account) for r in gamelog.retained_users(parsed).collect()] == [("2026-03-02", "A")]


def _topic_row(topic, offset, payload):
    return (None, payload.encode(), topic, 0, offset, datetime(2026, 3, 2), 0)


def test_trade_metrics_two_buckets(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    orders = [
        ("1", "A", "2026-03-02 10:05:00", "10"),
        ("2", "A", "2026-03-02 11:05:00", "5"),
        ("3", "B", "2026-03-02 11:10:00", "7"),
    ]
    rows = [
        _topic_row("trade_order", i, f'{{"op":"INSERT","ts":{i},"after":{{"id":"{oid}","user_id":"{ord(u)}",'
                                     f'"order_time":"{t}","total_price":"{p}"}}}}')
        for i, (oid, u, t, p) in enumerate(orders)
    ]
    # the same message delivered twice at a later offset, and a truncated one
    rows.append(_topic_row("trade_order", 10, rows[0][1].decode()))
    rows.append(_topic_row("trade_order", 11, '{"op":"INSERT","after":{"id":"4"'))
    changes = trade.landed_changes(spark.createDataFrame(rows, schema))
    o = trade.orders(changes)
    assert o.count() == 3
    totals = [(r.dt.hour, float(r.price)) for r in trade.trade_total_price(o).orderBy("dt").collect()]
    assert totals == [(10, 10.0), (11, 22.0)]
    ratio = {(r.dt.hour, r.user_type): (r.user_cnt, r.share) for r in trade.trade_user_ratio(o).collect()}
    assert ratio == {(10, "新客"): (1, 1.0), (11, "新客"): (1, 0.5), (11, "老客"): (1, 0.5)}
    bad = trade.ingest_after_image(changes, "trade_order").where("error IS NOT NULL").count()
    assert bad == 1


def _item_line(account, ts, item="龙血药剂", code=11, seq=1):
    return f"{seq}\ts01\t10.0.0.1\t{code}\t1\tch0\tios\t{account}\t{item}\t1\t0\tmap_0\t{ts}"


def test_expiring_counts_and_bursts(spark):
    t0 = datetime(2026, 3, 2, 0, 0, 0)
    fmt = lambda s: (t0 + timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")
    lines = [(_item_line("k", fmt(s)),) for s in (0, 15, 30, 60)]
    parsed = items.ingest_item_events(spark.createDataFrame(lines, "line string"))
    assert sorted(r.events for r in items.account_session_counts(parsed).collect()) == [1, 3]
    latest = items.account_latest_event_ttl(parsed).collect()
    assert sorted(r.ts.second for r in latest) == [0, 30]

    def alerts(seconds_ms, account="p"):
        rows = []
        for ms in seconds_ms:
            ts = t0 + timedelta(milliseconds=ms)
            rows.append((_item_line(account, ts.strftime("%Y-%m-%d %H:%M:%S")),))
        return items.cheat_burst_alerts(items.ingest_item_events(spark.createDataFrame(rows, "line string"))).collect()

    five_in_4s = alerts([40000, 41000, 42000, 43000, 44000])
    assert five_in_4s and all(r.mean_gap_ms == 800 for r in five_in_4s)
    assert alerts([40000, 41000, 42000, 43000, 45000]) == []
    assert alerts([40000, 40000, 40000, 41000]) == []


def test_threshold_steps(spark):
    def counts(keys):
        rows = {}
        for k in keys:
            rows[k] = rows.get(k, 0) + 1
        return spark.createDataFrame(list(rows.items()), "key string, c long")

    state = None
    expected = [{"a": 1, "b": 3}, {"b": 3}, {"a": 1, "b": 3}, {"b": 3}]
    for keys, want in zip([["a", "b", "b", "b"], ["a"], ["a"], []], expected):
        batch = counts(keys) if keys else spark.createDataFrame([], "key string, c long")
        state = threshold_step(state, batch, 3)
        state = spark.createDataFrame(state.collect(), "key string, total long")
        assert {r.key: r.total for r in state.collect()} == want


def test_threshold_counts_daily_fold(spark):
    daily = spark.createDataFrame(
        [("a", "2026-03-02", 1), ("b", "2026-03-02", 3), ("a", "2026-03-03", 1), ("a", "2026-03-04", 1), ("c", "2026-03-05", 1)],
        "account string, d string, c long",
    ).select("account", F.to_date("d").alias("day"), "c")
    got = {}
    for r in items.threshold_counts(daily, "account", 3).collect():
        got.setdefault(str(r.day), {})[r.account] = r.total
    assert got == {"2026-03-02": {"a": 1, "b": 3}, "2026-03-03": {"b": 3}, "2026-03-04": {"a": 1, "b": 3},
                   "2026-03-05": {"b": 3, "c": 1}}


SHOP_FEED = {
    ("TotalPrice", 9, None, "4.00", None), ("PriceByPrd", 8, "Tea", "15.00", None), ("PriceByPrd", 8, "Cup", "1.00", None),
    ("PriceByPrd", 9, "Cup", "2.00", None), ("PriceByPrd", 9, None, None, None), ("UserRatio", 9, "新客", None, 1),
}


def test_products_in_the_metric_feed(spark):
    changes = trade.landed_changes(spark.createDataFrame(SHOP, TOPIC_SCHEMA))
    orders, details, products = trade.orders(changes), trade.order_details(changes), trade.product_names(changes)
    by_product = trade.trade_price_by_product(details, products)
    names = {(r.p_id, r.p_name) for r in by_product.collect()}
    assert names == {(1, "Tea"), (2, "Tea"), (9, "Cup"), (8, None)}
    feed = trade.publish_metrics(
        trade.trade_total_price(orders), by_product, trade.trade_users_by_city(trade.current_users(changes)), trade.trade_user_ratio(orders)
    )
    rows = [(r.metric, r.dt.hour, r.label, r.amount and str(r.amount), r.user_cnt) for r in feed.collect()]
    assert sorted(rows, key=str) == sorted(SHOP_FEED, key=str)
    cells = trade.metric_cells(feed).collect()
    assert len(cells) == len({(r.metric, r.dt, r.label, r.cell) for r in cells}) == 5
    points = trade.latest_metric_points(feed).where("label = 'Cup'").orderBy("rank").collect()
    assert [(r.rank, r.dt.hour, str(r.amount)) for r in points] == [(1, 9, "2.00"), (2, 8, "1.00")]


def test_roc_with_one_label(spark):
    rows = spark.createDataFrame([(0.5, 1), (0.7, 1), (None, 0)], "score double, label int")
    assert sorted(map(tuple, model.roc_curve(rows, "score", "label").collect())) == [(0.5, None, 1.0), (0.7, None, 0.5)]
    assert tuple(model.area_under_roc(rows, "score", "label").first()) == (2, None)


def test_changes_of_unknown_type_change_nothing(spark):
    cells = "array<struct<name: string, value: string, mysql_type: string, updated: boolean>>"
    schema = f"log_file string, log_offset long, event_type string, rows array<struct<before: {cells}, after: {cells}>>"
    image = [("id", "1", "int", True)]
    entries = spark.createDataFrame([("f", 1, "INSERT", [([], image)]), ("f", 2, None, [([], image)]), ("f", 3, "ALTER", [([], image)])], schema)
    entries = entries.selectExpr("*", "'t' AS table_name", "'ROWDATA' AS entry_type", "false AS is_ddl", "'s' AS schema_name", "timestamp'2026-03-02' AS executed_at")
    assert [(r.id, r.last_offset) for r in binlog.cdc_apply_changes(entries).collect()] == [("1", 1)]
