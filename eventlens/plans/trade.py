"""Live trade monitor over shop database changes landed on four topics.

Each topic row carries a JSON change ``{op, table, database, ts, after, before}``
from one of the ``user``, ``product``, ``order`` and ``order_detail`` tables.
Jobs type the after images, derive the dashboard metrics (cumulative
turnover, turnover per product, users per city, new versus returning buyers),
merge them into one tagged feed, and answer order-level questions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.timeparse import parse_utc
from eventlens.operators.ordering import first_n_per_group, top_k, top_n_per_group
from eventlens.operators.relational import join_full
from eventlens.operators.windows import running_total, time_bucket
from eventlens.plans.common import read, whole_number
from eventlens.session import scratch_path
from eventlens.sinks.stores import sink_versioned_upsert
from eventlens.sinks.versions import write_version

USER_TOPIC = "trade_user"
PRODUCT_TOPIC = "trade_product"
ORDER_TOPIC = "trade_order"
DETAIL_TOPIC = "trade_order_detail"
TIME = "yyyy-MM-dd HH:mm:ss"
MONEY = "decimal(18,2)"
NEW_BUYER = "新客"
RETURNING_BUYER = "老客"
NOT_KNOWN = "无"
USER_COLUMNS = ["user_name", "mobile_num", "register_time", "city", "create_time", "update_time"]
CHANGE_SCHEMA = "op string, `table` string, database string, ts string, after map<string,string>"
BLANKS = "[ \\t\\n\\r\\f\\x0B]"


# ---- parsing ---------------------------------------------------------------

def landed_changes(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp, valid, op, ts, after`` from raw topic rows.

    ``valid`` is true when the value is valid UTF-8 holding a JSON object; ``ts`` is the
    execution time in epoch milliseconds; ``after`` maps column names to their
    text (numbers keep their JSON text).
    """
    raw = F.col("value").cast("string")
    text = F.make_valid_utf8(raw)
    valid = F.coalesce(F.is_valid_utf8(raw) & F.json_object_keys(text).isNotNull(), F.lit(False))
    parsed = F.from_json(text, CHANGE_SCHEMA)
    return records.select(
        "topic", "partition", "offset", "timestamp",
        valid.alias("valid"),
        F.when(valid, parsed["op"]).alias("op"),
        F.when(valid, whole_number(parsed["ts"])).alias("ts"),
        F.when(valid, parsed["after"]).alias("after"),
    )


def after(name: str) -> Column:
    return F.col("after").getItem(name)


def ingest_after_image(changes: DataFrame, topic: str) -> DataFrame:
    """Typed order rows of ``topic``: long ids, timestamp and decimal money; bad JSON is flagged."""
    rows = changes.where(F.col("topic") == topic)
    return rows.select(
        "topic", "partition", "offset", "op",
        whole_number(after("id")).alias("id"),
        whole_number(after("user_id")).alias("user_id"),
        after("order_status").alias("order_status"),
        parse_utc(after("order_time"), TIME).alias("order_time"),
        after("total_price").try_cast(MONEY).alias("total_price"),
        F.when(~F.col("valid"), F.lit("bad_json")).alias("error"),
    )


def first_delivery(df: DataFrame, key: str) -> DataFrame:
    """Keep, per ``key``, only the row with the lowest offset (a re-delivered message counts once).

    A grouped ``min_by`` combines partially before the shuffle, so a key
    delivered many times moves one row per task.
    """
    cols = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(
        F.min_by(F.struct(*cols), F.struct("offset", "partition")).alias("_first")
    )
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in cols]).select(*df.columns)


def orders(changes: DataFrame) -> DataFrame:
    """Inserted orders, once each: ``id, user_id, order_status, order_time, total_price, offset, partition``."""
    typed = ingest_after_image(changes, ORDER_TOPIC).where(
        F.col("error").isNull() & (F.col("op") == "INSERT") & F.col("id").isNotNull() & F.col("order_time").isNotNull()
    )
    return first_delivery(
        typed.select("id", "user_id", "order_status", "order_time", "total_price", "offset", "partition"), "id"
    )


def order_details(changes: DataFrame) -> DataFrame:
    """Inserted order lines, once each per line id, typed."""
    rows = changes.where((F.col("topic") == DETAIL_TOPIC) & F.col("valid") & (F.col("op") == "INSERT")).select(
        whole_number(after("id")).alias("detail_id"),
        whole_number(after("order_id")).alias("order_id"),
        whole_number(after("p_id")).alias("p_id"),
        after("p_name").alias("p_name"),
        whole_number(after("buy_count"), "int").alias("buy_count"),
        after("total_price").try_cast(MONEY).alias("detail_price"),
        parse_utc(after("create_time"), TIME).alias("create_time"),
        "offset", "partition",
    )
    return first_delivery(rows, "detail_id")


def newest_images(changes: DataFrame, topic: str, columns: list[str]) -> DataFrame:
    """Per row id of ``topic``, the listed after-image columns of its newest change (ts, then offset)."""
    rows = changes.where((F.col("topic") == topic) & F.col("valid")).select(
        whole_number(after("id")).alias("id"), "ts", "offset", *[after(c).alias(c) for c in columns]
    ).where(F.col("id").isNotNull())
    picked = rows.groupBy("id").agg(F.max_by(F.struct(*columns), F.struct("ts", "offset")).alias("_n"))
    return picked.select("id", *[F.col(f"_n.{c}").alias(c) for c in columns])


def strip_blanks(text: Column) -> Column:
    return F.regexp_replace(text, f"^{BLANKS}+|{BLANKS}+$", "")


# ---- dashboard metrics -----------------------------------------------------

def trade_total_price(order_rows: DataFrame) -> DataFrame:
    """``dt, price``: site-wide turnover accumulated up to the end of each hour.

    Orders are summed per hour first; the running sum then runs over the
    small table of hours, one row per hour with an order.
    """
    hourly = order_rows.groupBy(F.date_trunc("hour", "order_time").alias("dt")).agg(
        F.sum("total_price").alias("_p")
    )
    running = F.sum("_p").over(Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hourly.select("dt", running.cast(MONEY).alias("price"))


def product_names(changes: DataFrame) -> DataFrame:
    return newest_images(changes, PRODUCT_TOPIC, ["p_name", "p_category"])


def trade_price_by_product(details: DataFrame, products: DataFrame) -> DataFrame:
    """``dt, p_id, p_name, price``: turnover per product in each hourly slot (not cumulative).

    A product without a change of its own takes the smallest name of all its
    order lines, so it has one name in every slot.
    """
    lines = details.select(
        "p_id", "p_name", "detail_price", F.date_trunc("hour", "create_time").alias("dt")
    ).where(F.col("p_id").isNotNull() & F.col("dt").isNotNull())
    slots = lines.groupBy("dt", "p_id").agg(
        F.sum("detail_price").alias("price"), F.min(F.trim(F.col("p_name"))).alias("_slot_name")
    ).withColumn("_own_name", F.min("_slot_name").over(Window.partitionBy("p_id")))  # one row an hour
    named = slots.join(
        products.select(F.col("id").alias("p_id"), F.col("p_name").alias("_catalog_name"), F.lit(True).alias("_known")),
        "p_id",
        "left",
    )
    name = F.when(F.col("_known"), F.col("_catalog_name")).otherwise(F.col("_own_name"))
    return named.select("dt", "p_id", name.alias("p_name"), F.col("price").cast(MONEY).alias("price"))


def current_users(changes: DataFrame) -> DataFrame:
    return newest_images(changes, USER_TOPIC, USER_COLUMNS)


def trade_users_by_city(users: DataFrame) -> DataFrame:
    """``city, user_cnt``: users whose current city it is (trimmed; blank cities excluded)."""
    city = strip_blanks(F.col("city"))
    return (
        users.select("id", city.alias("city"))
        .where(F.col("city").isNotNull() & (F.col("city") != ""))
        .groupBy("city")
        .agg(F.count_distinct("id").alias("user_cnt"))
    )


def trade_user_ratio(order_rows: DataFrame) -> DataFrame:
    """``dt, user_type, user_cnt, share``: per hour, new buyers (first order that hour) and returning ones."""
    buys = order_rows.where(F.col("user_id").isNotNull()).select(
        "user_id", F.date_trunc("hour", "order_time").alias("dt")
    ).distinct()
    # each buyer's first hour, read off a window over that buyer's distinct order hours
    first = F.min("dt").over(Window.partitionBy("user_id"))
    typed = buys.withColumn("_first", first).select(
        "dt", F.when(F.col("dt") == F.col("_first"), F.lit(NEW_BUYER)).otherwise(F.lit(RETURNING_BUYER)).alias("user_type")
    )
    counts = typed.groupBy("dt", "user_type").agg(F.count(F.lit(1)).alias("user_cnt"))
    share = F.col("user_cnt") / F.sum("user_cnt").over(Window.partitionBy("dt"))
    return counts.select("dt", "user_type", "user_cnt", share.cast("double").alias("share"))


def _payload(metric: str, fields: list[tuple[str, Column]]) -> Column:
    parts = [F.lit(metric).alias("metric")] + [c.alias(n) for n, c in fields]
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "true"})


def publish_metrics(total: DataFrame, by_product: DataFrame, by_city: DataFrame, ratio: DataFrame) -> DataFrame:
    """One tagged feed ``metric, dt, label, amount, user_cnt, payload`` of the four metrics.

    Products are named only by name here, so those that share one have their
    prices of an hour added up.
    """
    by_product = by_product.groupBy("dt", "p_name").agg(F.sum("price").cast(MONEY).alias("price"))
    dt_text = F.date_format("dt", TIME)
    null_s, null_d, null_l = F.lit(None).cast("string"), F.lit(None).cast(MONEY), F.lit(None).cast("bigint")
    feeds = [
        total.select(
            F.lit("TotalPrice").alias("metric"), "dt", null_s.alias("label"), F.col("price").alias("amount"),
            null_l.alias("user_cnt"), _payload("TotalPrice", [("dt", dt_text), ("price", F.col("price"))]).alias("payload"),
        ),
        by_product.select(
            F.lit("PriceByPrd").alias("metric"), "dt", F.col("p_name").alias("label"), F.col("price").alias("amount"),
            null_l.alias("user_cnt"),
            _payload("PriceByPrd", [("dt", dt_text), ("pName", F.col("p_name")), ("price", F.col("price"))]).alias("payload"),
        ),
        by_city.select(
            F.lit("RegisterUserCnt").alias("metric"), F.lit(None).cast("timestamp").alias("dt"), F.col("city").alias("label"),
            null_d.alias("amount"), F.col("user_cnt"),
            _payload("RegisterUserCnt", [("city", F.col("city")), ("userCnt", F.col("user_cnt"))]).alias("payload"),
        ),
        ratio.select(
            F.lit("UserRatio").alias("metric"), "dt", F.col("user_type").alias("label"), null_d.alias("amount"),
            F.col("user_cnt"),
            _payload("UserRatio", [("dt", dt_text), ("userType", F.col("user_type")), ("userCnt", F.col("user_cnt"))]).alias("payload"),
        ),
    ]
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def metric_cells(feed: DataFrame) -> DataFrame:
    """``metric, dt, label, cell, value``: the one value of each feed row as text; rows without a value have no cell."""
    value = F.coalesce(F.col("amount").cast(MONEY).cast("string"), F.col("user_cnt").cast("string"))
    cell = F.when(F.col("metric").isin("TotalPrice", "PriceByPrd"), "price").otherwise("userCnt")
    return feed.select("metric", "dt", "label", cell.alias("cell"), value.alias("value")).where(F.col("value").isNotNull())


METRIC_TABLES = {
    "TotalPrice": "total_price",
    "PriceByPrd": "price_by_product",
    "RegisterUserCnt": "register_user_cnt",
    "UserRatio": "user_ratio",
}
PAYLOAD_SCHEMA = "metric string, dt string, price decimal(18,2), pName string, city string, userType string, userCnt bigint"


def dispatch_metrics(feed: DataFrame) -> DataFrame:
    """Parse published payloads back into typed columns and name each record's target table.

    Records whose tag is not a known metric go to table ``unknown`` with
    ``flagged`` true; :func:`dispatch_tables` splits the result per table.
    """
    p = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    mapping = F.create_map(*[x for kv in METRIC_TABLES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    table = F.coalesce(F.try_element_at(mapping, p["metric"]), F.lit("unknown"))
    return feed.select(
        p["metric"].alias("metric"),
        table.alias("table"),
        (table == "unknown").alias("flagged"),
        parse_utc(p["dt"], TIME).alias("dt"),
        p["price"].alias("price"),
        p["pName"].alias("p_name"),
        p["city"].alias("city"),
        p["userType"].alias("user_type"),
        p["userCnt"].alias("user_cnt"),
        "payload",
    )


def dispatch_tables(dispatched: DataFrame) -> dict[str, DataFrame]:
    """One typed DataFrame per target table, keeping only that metric's columns."""
    columns = {
        "total_price": ["dt", "price"],
        "price_by_product": ["dt", "p_name", "price"],
        "register_user_cnt": ["city", "user_cnt"],
        "user_ratio": ["dt", "user_type", "user_cnt"],
        "unknown": ["metric", "payload"],
    }
    return {t: dispatched.where(F.col("table") == t).select(*cols) for t, cols in columns.items()}


def latest_metric_points(feed: DataFrame) -> DataFrame:
    """Newest 21 points per line-chart series and the newest point per pie slice."""
    series = feed.where(F.col("metric").isin("TotalPrice", "PriceByPrd", "UserRatio"))
    n = F.when(F.col("metric") == "UserRatio", F.lit(1)).otherwise(F.lit(21))
    w = Window.partitionBy("metric", "label").orderBy(F.col("dt").desc(), F.col("amount").desc(), F.col("user_cnt").desc())
    ranked = series.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("metric", "label", "dt", F.col("rank").cast("int").alias("rank"), "amount", "user_cnt")


def city_leaderboard(counts: DataFrame, cities: DataFrame, n: int = 5) -> DataFrame:
    """``rank, city, lon, lat, user_cnt``: top cities of the reference table by registered users."""
    board = cities.select("city", "lon", "lat").join(counts, "city", "left").withColumn(
        "user_cnt", F.coalesce(F.col("user_cnt"), F.lit(0).cast("bigint"))
    )
    ranked = top_k(board, [F.col("user_cnt").desc(), F.col("city").asc()], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "city", "lon", "lat", "user_cnt")


# ---- order questions -------------------------------------------------------

def trade_user_snapshot(changes: DataFrame) -> DataFrame:
    """One row per user id; each column keeps the text of its newest non-null value.

    Versions order by ``ts``, then offset, so the same changes in any arrival
    order, or applied twice, give the same rows.
    """
    rows = changes.where((F.col("topic") == USER_TOPIC) & F.col("valid")).select(
        whole_number(after("id")).alias("id"), "ts", "offset", *[after(c).alias(c) for c in USER_COLUMNS]
    ).where(F.col("id").isNotNull())
    version = F.struct("ts", "offset")
    return rows.groupBy("id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), version)).alias(c) for c in USER_COLUMNS],
        F.max("ts").alias("version"),
    )


def user_snapshot_via_store(changes: DataFrame, store_root: str, version: int | None = None) -> DataFrame:
    """Upsert user changes into the versioned wide-row store (nulls skipped) and read the snapshot back.

    Cell versions are ``(ts, offset)``, so applying the same changes again or
    in another order leaves the store unchanged.
    """
    from eventlens.sinks.stores import read_versioned_rows

    rows = changes.where((F.col("topic") == USER_TOPIC) & F.col("valid")).select(
        whole_number(after("id")).alias("id"), F.struct("ts", "offset").alias("_v"), *[after(c).alias(c) for c in USER_COLUMNS]
    ).where(F.col("id").isNotNull())
    sink_versioned_upsert(rows, store_root, "id", "_v", USER_COLUMNS, write_version=version)
    back = read_versioned_rows(changes.sparkSession, store_root, USER_COLUMNS)
    return back.select(F.col("key").alias("id"), *USER_COLUMNS, F.col("version.ts").alias("version"))


def user_running_spend(order_rows: DataFrame) -> DataFrame:
    """Each order with its buyer's running total spend, in ``(order_time, id)`` order."""
    buys = order_rows.where(F.col("user_id").isNotNull()).select("user_id", "id", "order_time", "total_price")
    run = running_total(
        buys, ["user_id"], [F.col("order_time"), F.col("id")], time_bucket(F.col("order_time"), 86400),
        F.coalesce(F.col("total_price"), F.lit(0).cast(MONEY)), out="running_total",
    )
    return run.select("user_id", F.col("id").alias("order_id"), "order_time", "total_price",
                      F.col("running_total").cast(MONEY).alias("running_total"))


def orders_with_city(order_rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    users = snapshot.select(F.col("id").alias("user_id"), "city")
    return order_rows.join(users, "user_id", "left").select(
        F.col("id").alias("order_id"), "user_id", "total_price", "city"
    )


def orders_without_details(changes: DataFrame, order_rows: DataFrame) -> DataFrame:
    detail_orders = changes.where((F.col("topic") == DETAIL_TOPIC) & F.col("valid")).select(
        whole_number(after("order_id")).alias("id")
    )
    return order_rows.join(detail_orders, "id", "left_anti").select(
        F.col("id").alias("order_id"), "user_id", "order_time"
    )


def user_order_outer_match(snapshot: DataFrame, order_rows: DataFrame) -> DataFrame:
    known = snapshot.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    buyers = order_rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("order_cnt"))
    return known.join(buyers, "user_id", "full").select(
        "user_id", F.coalesce(F.col("_known"), F.lit(False)).alias("in_users"),
        F.coalesce(F.col("order_cnt"), F.lit(0).cast("bigint")).alias("order_cnt"),
    )


def top_orders_per_user(order_rows: DataFrame, n: int = 2) -> DataFrame:
    ranked = top_n_per_group(
        order_rows.where(F.col("user_id").isNotNull()), ["user_id"],
        [F.col("total_price").desc_nulls_last(), F.col("id").asc()], n,
    )
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("order_id"), "total_price")


def first_orders_per_user(order_rows: DataFrame, n: int = 3) -> DataFrame:
    ranked = first_n_per_group(
        order_rows.where(F.col("user_id").isNotNull()), ["user_id"], n, [F.col("order_time").asc(), F.col("id").asc()]
    )
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("order_id"), "order_time")


def top_k_orders(order_rows: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(order_rows, [F.col("total_price").desc_nulls_last(), F.col("order_time").asc(), F.col("id").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), F.col("id").alias("order_id"), "user_id", "order_time", "total_price")


def order_value_stats(order_rows: DataFrame) -> DataFrame:
    """Per buyer and overall (``user_id`` null): order count, total and mean value, in one aggregate."""
    stats = order_rows.rollup("user_id").agg(
        F.grouping("user_id").alias("_overall"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_price").cast(MONEY).alias("total"),
        F.avg("total_price").cast("double").alias("avg_price"),
    )
    return stats.where((F.col("_overall") == 1) | F.col("user_id").isNotNull()).select(
        F.when(F.col("_overall") == 0, F.col("user_id")).alias("user_id"), "orders", "total", "avg_price"
    )


def city_category_grid(cities: DataFrame, products: DataFrame) -> DataFrame:
    """Every listed city paired with every current product category.

    Both sides are small dimension lists (cities and distinct categories),
    so the product of the two is the intended output, not a join blow-up.
    """
    categories = products.select("p_category").where(F.col("p_category").isNotNull()).distinct()
    return cities.select("city").crossJoin(categories)


def city_category_sales(lines: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """``city, p_category, orders, units, turnover`` for every pair of listed city and category, sold or not.

    Lines whose buyer's city is missing or not listed, or whose product has no
    category, count under ``NOT_KNOWN``.
    """
    buyers = users.select(F.col("id").alias("user_id"), strip_blanks(F.col("city")).alias("_city"))
    listed = cities.select(F.col("city").alias("_city"), F.col("city"))
    categories = products.select(F.col("id").alias("p_id"), "p_category")
    placed = lines.join(buyers, "user_id", "left").join(listed, "_city", "left").join(categories, "p_id", "left")
    pair = [F.coalesce(c, F.lit(NOT_KNOWN)).alias(c) for c in ("city", "p_category")]
    sold = placed.groupBy(*pair).agg(
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("buy_count"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("detail_price"), F.lit(0)).cast(MONEY).alias("turnover"),
    )
    zero = {"orders": 0, "units": 0, "turnover": 0}
    report = join_full(sold, city_category_grid(cities, products), ["city", "p_category"], fill=zero)
    return report.select("city", "p_category", "orders", "units", F.col("turnover").cast(MONEY).alias("turnover"))


def trade_order_lines_joined(details: DataFrame, order_rows: DataFrame) -> DataFrame:
    o = order_rows.select(F.col("id").alias("order_id"), "user_id", "order_status")
    return details.join(o, "order_id").select(
        "detail_id", "order_id", "user_id", "p_id", "buy_count", "detail_price", "order_status"
    )


def connect_user_and_order_streams(changes: DataFrame) -> DataFrame:
    """Merge user and order changes into one feed, each mapped by its own rule; nothing is joined."""
    users = changes.where((F.col("topic") == USER_TOPIC) & F.col("valid")).select(
        "topic", "partition", "offset", F.lit("user").alias("kind"), whole_number(after("id")).alias("id"),
        F.concat(F.lit("user_"), after("user_name")).alias("text"),
    )
    order_rows = changes.where((F.col("topic") == ORDER_TOPIC) & F.col("valid")).select(
        "topic", "partition", "offset", F.lit("order").alias("kind"), whole_number(after("id")).alias("id"),
        after("total_price").alias("text"),
    )
    return users.unionByName(order_rows)


def topic_offset_replay(records: DataFrame, skip: int = 10, length: int = 100) -> DataFrame:
    """Replay ``[min + skip, min + skip + length)`` offsets of each topic partition, decoded as text."""
    from eventlens.sources.topics import scan_topic_range

    ranges = records.groupBy("topic", "partition").agg((F.min("offset") + skip).alias("from_offset")).withColumn(
        "until_offset", F.col("from_offset") + length
    )
    return scan_topic_range(records, ranges).select(
        "topic", "partition", "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "timestamp",
    )


# ---- table jobs ------------------------------------------------------------

def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_changes(read(spark, base_dir, "trade_topic"))


def trade_order_ingest_job(spark, base_dir):
    return ingest_after_image(_changes(spark, base_dir), ORDER_TOPIC)


def trade_cumulative_turnover_job(spark, base_dir):
    return trade_total_price(orders(_changes(spark, base_dir)))


def trade_turnover_by_product_job(spark, base_dir):
    c = _changes(spark, base_dir)
    return trade_price_by_product(order_details(c), product_names(c))


def trade_users_by_city_job(spark, base_dir):
    return trade_users_by_city(current_users(_changes(spark, base_dir)))


def trade_new_vs_returning_job(spark, base_dir):
    return trade_user_ratio(orders(_changes(spark, base_dir)))


def _feed(spark, base_dir):
    c = _changes(spark, base_dir)
    o = orders(c)
    return publish_metrics(
        trade_total_price(o), trade_price_by_product(order_details(c), product_names(c)),
        trade_users_by_city(current_users(c)), trade_user_ratio(o),
    )


def trade_metric_feed_job(spark, base_dir):
    return _feed(spark, base_dir)


def trade_metric_dispatch_job(spark, base_dir):
    return dispatch_metrics(_feed(spark, base_dir))


def latest_metric_points_job(spark, base_dir):
    return latest_metric_points(_feed(spark, base_dir))


def city_leaderboard_job(spark, base_dir):
    counts = trade_users_by_city(current_users(_changes(spark, base_dir)))
    return city_leaderboard(counts, read(spark, base_dir, "cities"))


def trade_user_snapshot_job(spark, base_dir):
    return trade_user_snapshot(_changes(spark, base_dir))


def user_running_spend_job(spark, base_dir):
    return user_running_spend(orders(_changes(spark, base_dir)))


def orders_with_city_job(spark, base_dir):
    c = _changes(spark, base_dir)
    return orders_with_city(orders(c), trade_user_snapshot(c))


def orders_without_details_job(spark, base_dir):
    c = _changes(spark, base_dir)
    return orders_without_details(c, orders(c))


def user_order_outer_match_job(spark, base_dir):
    c = _changes(spark, base_dir)
    return user_order_outer_match(trade_user_snapshot(c), orders(c))


def top_orders_per_user_job(spark, base_dir):
    return top_orders_per_user(orders(_changes(spark, base_dir)))


def first_orders_per_user_job(spark, base_dir):
    return first_orders_per_user(orders(_changes(spark, base_dir)))


def top_k_orders_job(spark, base_dir):
    return top_k_orders(orders(_changes(spark, base_dir)))


def order_value_stats_job(spark, base_dir):
    return order_value_stats(orders(_changes(spark, base_dir)))


def city_category_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the sales report by city and category as a table, and read it back."""
    c = _changes(spark, base_dir)
    lines = trade_order_lines_joined(order_details(c), orders(c))
    report = city_category_sales(lines, trade_user_snapshot(c), product_names(c), read(spark, base_dir, "cities"))
    return spark.read.parquet(write_version(report, scratch_path(spark, "city-category-sales")))


def city_category_grid_job(spark, base_dir):
    return city_category_grid(read(spark, base_dir, "cities"), product_names(_changes(spark, base_dir)))


def trade_order_lines_joined_job(spark, base_dir):
    c = _changes(spark, base_dir)
    return trade_order_lines_joined(order_details(c), orders(c))


def connect_user_and_order_streams_job(spark, base_dir):
    return connect_user_and_order_streams(_changes(spark, base_dir))


def topic_offset_replay_job(spark, base_dir):
    return topic_offset_replay(read(spark, base_dir, "trade_topic"))


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

def _a(field: str) -> str:
    return f"(CASE WHEN valid THEN json_extract_string(v, '$.after.{field}') END)"


def _whole(expr: str, type_name: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {type_name}) END)"


_CHANGES_SQL = f"""(SELECT topic, partition, "offset", v, valid,
    CASE WHEN valid THEN json_extract_string(v, '$.op') END AS op,
    {_whole("(CASE WHEN valid THEN json_extract_string(v, '$.ts') END)")} AS ts
  FROM (SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS valid
        FROM (SELECT *, decode(value) AS v FROM trade_topic) r0) r1)"""

TRADE_ORDER_INGEST_SQL = f"""
SELECT topic, partition, "offset", op, {_whole(_a("id"))} AS id, {_whole(_a("user_id"))} AS user_id,
  {_a("order_status")} AS order_status, try_strptime({_a("order_time")}, '%Y-%m-%d %H:%M:%S') AS order_time,
  TRY_CAST({_a("total_price")} AS DECIMAL(18,2)) AS total_price,
  CASE WHEN NOT valid THEN 'bad_json' END AS error
FROM {_CHANGES_SQL} c WHERE topic = 'trade_order'
"""

_ORDERS_SQL = f"""(SELECT * FROM ({TRADE_ORDER_INGEST_SQL}) o
  WHERE error IS NULL AND op = 'INSERT' AND id IS NOT NULL AND order_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset", partition) = 1)"""

_DETAILS_SQL = f"""(SELECT * FROM (
    SELECT {_whole(_a("id"))} AS detail_id, {_whole(_a("order_id"))} AS order_id, {_whole(_a("p_id"))} AS p_id,
      {_a("p_name")} AS p_name, {_whole(_a("buy_count"), "INTEGER")} AS buy_count,
      TRY_CAST({_a("total_price")} AS DECIMAL(18,2)) AS detail_price,
      try_strptime({_a("create_time")}, '%Y-%m-%d %H:%M:%S') AS create_time, "offset", partition
    FROM {_CHANGES_SQL} c WHERE topic = 'trade_order_detail' AND valid AND op = 'INSERT') d
  QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY "offset", partition) = 1)"""


def _newest_sql(topic: str, columns: list[str]) -> str:
    cols = ", ".join(f"{_a(c)} AS {c}" for c in columns)
    return f"""(SELECT * EXCLUDE (ts, "offset") FROM (
    SELECT {_whole(_a("id"))} AS id, ts, "offset", {cols} FROM {_CHANGES_SQL} c WHERE topic = '{topic}' AND valid) x
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, "offset" DESC) = 1)"""


_PRODUCTS_SQL = _newest_sql("trade_product", ["p_name", "p_category"])
_USERS_SQL = _newest_sql("trade_user", USER_COLUMNS)

TRADE_CUMULATIVE_TURNOVER_SQL = f"""
SELECT dt, CAST(sum(p) OVER (ORDER BY dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS price
FROM (SELECT date_trunc('hour', order_time) AS dt, sum(total_price) AS p FROM {_ORDERS_SQL} o GROUP BY 1) h
"""

TRADE_TURNOVER_BY_PRODUCT_SQL = f"""
SELECT s.dt, s.p_id, CASE WHEN pr.id IS NOT NULL THEN pr.p_name ELSE min(s.own) OVER (PARTITION BY s.p_id) END AS p_name,
  CAST(s.price AS DECIMAL(18,2)) AS price
FROM (SELECT date_trunc('hour', create_time) AS dt, p_id, sum(detail_price) AS price, min(trim(p_name)) AS own
      FROM {_DETAILS_SQL} d WHERE p_id IS NOT NULL AND create_time IS NOT NULL GROUP BY 1, 2) s
LEFT JOIN {_PRODUCTS_SQL} pr ON pr.id = s.p_id
"""

TRADE_USERS_BY_CITY_SQL = rf"""
SELECT city, count(DISTINCT id) AS user_cnt FROM (
  SELECT id, regexp_replace(city, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS city FROM {_USERS_SQL} u) c
WHERE city IS NOT NULL AND city <> '' GROUP BY city
"""

TRADE_NEW_VS_RETURNING_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, date_trunc('hour', order_time) AS dt FROM {_ORDERS_SQL} o WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(dt) AS first_dt FROM b GROUP BY 1),
c AS (SELECT b.dt, CASE WHEN b.dt = f.first_dt THEN '新客' ELSE '老客' END AS user_type, count(*) AS user_cnt
      FROM b JOIN f USING (user_id) GROUP BY 1, 2)
SELECT dt, user_type, user_cnt, user_cnt / sum(user_cnt) OVER (PARTITION BY dt) AS share FROM c
"""

_DT = "strftime(dt, '%Y-%m-%d %H:%M:%S')"

TRADE_METRIC_FEED_SQL = f"""
SELECT 'TotalPrice' AS metric, dt, CAST(NULL AS VARCHAR) AS label, price AS amount, CAST(NULL AS BIGINT) AS user_cnt,
  '{{"metric":"TotalPrice","dt":"' || {_DT} || '"' ||
  CASE WHEN price IS NULL THEN '' ELSE ',"price":' || CAST(price AS VARCHAR) END || '}}' AS payload
FROM ({TRADE_CUMULATIVE_TURNOVER_SQL}) t
UNION ALL
SELECT 'PriceByPrd', dt, p_name, price, NULL,
  '{{"metric":"PriceByPrd","dt":"' || {_DT} || '"' ||
  CASE WHEN p_name IS NULL THEN '' ELSE ',"pName":' || CAST(to_json(p_name) AS VARCHAR) END ||
  CASE WHEN price IS NULL THEN '' ELSE ',"price":' || CAST(price AS VARCHAR) END || '}}'
FROM (SELECT dt, p_name, CAST(sum(price) AS DECIMAL(18,2)) AS price FROM ({TRADE_TURNOVER_BY_PRODUCT_SQL}) t GROUP BY dt, p_name) p
UNION ALL
SELECT 'RegisterUserCnt', NULL, city, NULL, user_cnt,
  '{{"metric":"RegisterUserCnt","city":' || CAST(to_json(city) AS VARCHAR) || ',"userCnt":' || CAST(user_cnt AS VARCHAR) || '}}'
FROM ({TRADE_USERS_BY_CITY_SQL}) c
UNION ALL
SELECT 'UserRatio', dt, user_type, NULL, user_cnt,
  '{{"metric":"UserRatio","dt":"' || {_DT} || '","userType":' || CAST(to_json(user_type) AS VARCHAR) ||
  ',"userCnt":' || CAST(user_cnt AS VARCHAR) || '}}'
FROM ({TRADE_NEW_VS_RETURNING_SQL}) r
"""

LATEST_METRIC_POINTS_SQL = f"""
SELECT metric, label, dt, CAST(rank AS INTEGER) AS rank, amount, user_cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY metric, label
                               ORDER BY dt DESC NULLS LAST, amount DESC NULLS LAST, user_cnt DESC NULLS LAST) AS rank
  FROM ({TRADE_METRIC_FEED_SQL}) f WHERE metric IN ('TotalPrice', 'PriceByPrd', 'UserRatio')) x
WHERE rank <= CASE WHEN metric = 'UserRatio' THEN 1 ELSE 21 END
"""

CITY_LEADERBOARD_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY user_cnt DESC, city) AS INTEGER) AS rank, city, lon, lat, user_cnt
  FROM (SELECT c.city, c.lon, c.lat, coalesce(b.user_cnt, 0) AS user_cnt
        FROM cities c LEFT JOIN ({TRADE_USERS_BY_CITY_SQL}) b USING (city)) j) r
WHERE rank <= 5
"""

_SNAPSHOT_SQL = f"""(SELECT id,
  {", ".join(f'arg_max({c}, (ts, "offset")) FILTER (WHERE {c} IS NOT NULL) AS {c}' for c in USER_COLUMNS)},
  max(ts) AS version
  FROM (SELECT {_whole(_a("id"))} AS id, ts, "offset", {", ".join(f"{_a(c)} AS {c}" for c in USER_COLUMNS)}
        FROM {_CHANGES_SQL} c WHERE topic = 'trade_user' AND valid) x
  WHERE id IS NOT NULL GROUP BY id)"""

TRADE_USER_SNAPSHOT_SQL = f"SELECT * FROM {_SNAPSHOT_SQL} s"

USER_RUNNING_SPEND_SQL = f"""
SELECT user_id, id AS order_id, order_time, total_price,
  CAST(sum(coalesce(total_price, 0)) OVER (PARTITION BY user_id ORDER BY order_time, id ROWS UNBOUNDED PRECEDING)
       AS DECIMAL(18,2)) AS running_total
FROM {_ORDERS_SQL} o WHERE user_id IS NOT NULL
"""

ORDERS_WITH_CITY_SQL = f"""
SELECT o.id AS order_id, o.user_id, o.total_price, s.city FROM {_ORDERS_SQL} o LEFT JOIN {_SNAPSHOT_SQL} s ON s.id = o.user_id
"""

ORDERS_WITHOUT_DETAILS_SQL = f"""
SELECT id AS order_id, user_id, order_time FROM {_ORDERS_SQL} o
WHERE NOT EXISTS (SELECT 1 FROM (SELECT {_whole(_a("order_id"))} AS oid FROM {_CHANGES_SQL} c
                                 WHERE topic = 'trade_order_detail' AND valid) d WHERE d.oid = o.id)
"""

USER_ORDER_OUTER_MATCH_SQL = f"""
SELECT coalesce(k.id, b.user_id) AS user_id, k.id IS NOT NULL AS in_users, coalesce(b.n, 0) AS order_cnt
FROM (SELECT id FROM {_SNAPSHOT_SQL} s) k
FULL JOIN (SELECT user_id, count(*) AS n FROM {_ORDERS_SQL} o WHERE user_id IS NOT NULL GROUP BY 1) b ON k.id = b.user_id
"""

TOP_ORDERS_PER_USER_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, id AS order_id, total_price FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total_price DESC NULLS LAST, id ASC) AS rank
  FROM {_ORDERS_SQL} o WHERE user_id IS NOT NULL) r WHERE rank <= 2
"""

FIRST_ORDERS_PER_USER_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, id AS order_id, order_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_time ASC, id ASC) AS rank
  FROM {_ORDERS_SQL} o WHERE user_id IS NOT NULL) r WHERE rank <= 3
"""

TOP_K_ORDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_price DESC NULLS LAST, order_time ASC, id ASC) AS INTEGER) AS rank,
  id AS order_id, user_id, order_time, total_price
FROM {_ORDERS_SQL} o ORDER BY total_price DESC NULLS LAST, order_time ASC, id ASC LIMIT 10
"""

ORDER_VALUE_STATS_SQL = f"""
SELECT user_id, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(18,2)) AS total, CAST(avg(total_price) AS DOUBLE) AS avg_price
FROM {_ORDERS_SQL} o WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT NULL, count(*), CAST(sum(total_price) AS DECIMAL(18,2)), CAST(avg(total_price) AS DOUBLE) FROM {_ORDERS_SQL} o2
"""

CITY_CATEGORY_GRID_SQL = f"""
SELECT c.city, p.p_category FROM cities c
CROSS JOIN (SELECT DISTINCT p_category FROM {_PRODUCTS_SQL} p0 WHERE p_category IS NOT NULL) p
"""

TRADE_ORDER_LINES_JOINED_SQL = f"""
SELECT d.detail_id, d.order_id, o.user_id, d.p_id, d.buy_count, d.detail_price, o.order_status
FROM {_DETAILS_SQL} d JOIN {_ORDERS_SQL} o ON o.id = d.order_id
"""

CITY_CATEGORY_SALES_SQL = f"""
WITH s AS (
  SELECT coalesce(c.city, '无') AS city, coalesce(p.p_category, '无') AS p_category, count(DISTINCT l.order_id) AS orders,
    coalesce(sum(l.buy_count), 0) AS units, coalesce(sum(l.detail_price), 0) AS turnover
  FROM ({TRADE_ORDER_LINES_JOINED_SQL}) l LEFT JOIN {_SNAPSHOT_SQL} u ON u.id = l.user_id
  LEFT JOIN cities c ON c.city = regexp_replace(u.city, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')
  LEFT JOIN {_PRODUCTS_SQL} p ON p.id = l.p_id GROUP BY 1, 2)
SELECT city, p_category, coalesce(orders, 0) AS orders, CAST(coalesce(units, 0) AS BIGINT) AS units,
  CAST(coalesce(turnover, 0) AS DECIMAL(18,2)) AS turnover
FROM s FULL JOIN ({CITY_CATEGORY_GRID_SQL}) g USING (city, p_category)
"""

CONNECT_USER_AND_ORDER_STREAMS_SQL = f"""
SELECT topic, partition, "offset", 'user' AS kind, {_whole(_a("id"))} AS id, 'user_' || {_a("user_name")} AS text
FROM {_CHANGES_SQL} c WHERE topic = 'trade_user' AND valid
UNION ALL
SELECT topic, partition, "offset", 'order', {_whole(_a("id"))}, {_a("total_price")}
FROM {_CHANGES_SQL} c2 WHERE topic = 'trade_order' AND valid
"""

TOPIC_OFFSET_REPLAY_SQL = """
WITH r AS (SELECT topic, partition, min("offset") + 10 AS lo FROM trade_topic GROUP BY 1, 2)
SELECT t.topic, t.partition, t."offset", decode(t.key) AS key, decode(t.value) AS value,
       timezone('UTC', t.timestamp) AS timestamp
FROM trade_topic t JOIN r USING (topic, partition) WHERE t."offset" >= r.lo AND t."offset" < r.lo + 100
"""
