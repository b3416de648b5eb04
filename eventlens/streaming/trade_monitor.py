"""The live trade monitor as a stream: change topics in, the tagged metric feed out.

A micro-batch works out only what it changes. For the orders, buyers, products
and users that it touches, it compares what they gave to the metrics before and
what they give now, and adds the difference to the metric cells. What it has to
know of earlier batches lies in tables kept by key (see
:mod:`eventlens.sinks.deltas`), so a batch reads the buckets of its own keys and
writes its own rows. Each table is built on what came before the batch, and a
repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans import trade
from eventlens.session import pin_utc, scratch_path
from eventlens.sinks.deltas import newest, read_deltas, write_delta
from eventlens.sinks.stores import sink_topic
from eventlens.sinks.versions import write_version
from eventlens.sources.files import table_path
from eventlens.sources.topics import stream_topic
from eventlens.streaming.runner import finish, start

TOPICS = [trade.USER_TOPIC, trade.PRODUCT_TOPIC, trade.ORDER_TOPIC, trade.DETAIL_TOPIC]
#: Every table is kept by this text, which is never null.
KEY = "k"
SUMS = ["amount", "priced", "n"]


def named(kind: str, *parts: Column) -> Column:
    return F.to_json(F.struct(F.lit(kind).alias("kind"), *[part.alias(f"p{i}") for i, part in enumerate(parts)])).alias(KEY)


def first_copies(rows: DataFrame) -> DataFrame:
    """The copy of each inserted row with the lowest offset, in whatever order they arrive."""
    return rows.groupBy(KEY).agg(F.min_by(F.struct(*rows.columns), F.struct("offset", "partition")).alias("_row")).select("_row.*")


def newest_images(rows: DataFrame) -> DataFrame:
    return rows.groupBy(KEY).agg(F.max_by(F.struct(*rows.columns), F.struct("ts", "offset")).alias("_row")).select("_row.*")


def added_up(rows: DataFrame) -> DataFrame:
    """Amounts and counts of equal rows added up; what comes to nothing goes."""
    sums = [F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum("priced").alias("priced"), F.sum("n").alias("n")]
    return rows.groupBy(*[c for c in rows.columns if c not in SUMS]).agg(*sums).where("n != 0 OR priced != 0 OR amount != 0")


def inserted_rows(changes: DataFrame) -> DataFrame:
    """Inserted orders and order lines as ``k, kind, offset, partition, dt, owner, label, amount``; owners are buyers and products."""
    orders = trade.orders(changes).select(
        named("order", F.col("id")), F.lit("order").alias("kind"), "offset", "partition", F.date_trunc("hour", "order_time").alias("dt"),
        F.col("user_id").alias("owner"), F.lit(None).cast("string").alias("label"), F.col("total_price").alias("amount"),
    )
    lines = trade.order_details(changes).select(
        named("line", F.col("detail_id")), F.lit("line").alias("kind"), "offset", "partition", F.date_trunc("hour", "create_time").alias("dt"),
        F.col("p_id").alias("owner"), F.trim("p_name").alias("label"), F.col("detail_price").alias("amount"),
    )
    return orders.unionByName(lines)


def images(changes: DataFrame) -> DataFrame:
    """Product names and user cities as ``k, kind, ts, offset, label``."""
    image_id = trade.whole_number(trade.after("id"))
    product = F.col("topic") == trade.PRODUCT_TOPIC
    rows = changes.where(F.col("topic").isin(trade.PRODUCT_TOPIC, trade.USER_TOPIC) & F.col("valid") & image_id.isNotNull())
    return newest_images(rows.select(
        F.when(product, named("product", image_id)).otherwise(named("user", image_id)).alias(KEY),
        F.when(product, "product").otherwise("user").alias("kind"), "ts", "offset",
        F.when(product, trade.after("p_name")).otherwise(trade.after("city")).alias("label"),
    ))


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """What is new in ``after``, and with its sums turned round what it no longer has."""
    turned = before.select(*[(-F.col(c)).alias(c) if c in SUMS else F.col(c) for c in before.columns])
    return added_up(after.unionByName(turned))


def counted(rows: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of inserted rows with the sums that they stand for."""
    return rows.select(*columns, F.col("amount").cast("decimal(28,2)").alias("amount"), F.col("amount").isNotNull().cast("long").alias("priced"), F.lit(1).cast("long").alias("n"))


def activity(rows: DataFrame) -> DataFrame:
    """What inserted rows say of buyers and products: ``k, kind, dt, label`` with sums.

    A buyer has hours with orders; a product has hours with a turnover, and
    the names that its lines give it.
    """
    orders = rows.where("kind = 'order' AND owner IS NOT NULL")
    lines = rows.where("kind = 'line' AND owner IS NOT NULL AND dt IS NOT NULL")
    no_time, no_label = F.lit(None).cast("timestamp").alias("dt"), F.lit(None).cast("string").alias("label")
    buyer, product = named("buyer", F.col("owner")), named("product", F.col("owner"))
    parts = [
        counted(orders, buyer, F.lit("buyer").alias("kind"), F.col("dt"), no_label),
        counted(lines, product, F.lit("slot").alias("kind"), F.col("dt"), no_label),
        counted(lines, product, F.lit("name").alias("kind"), no_time, F.col("label")),
    ]
    return added_up(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def given_cells(known: DataFrame, pictures: DataFrame) -> DataFrame:
    """What buyers, products and users give to the metric cells: ``metric, dt, label`` with sums."""
    one, nothing = F.lit(1).cast("long").alias("n"), [F.lit(None).cast("decimal(28,2)").alias("amount"), F.lit(0).cast("long").alias("priced")]
    first_hour = F.min("dt").over(Window.partitionBy(KEY))  # one row for each hour of a buyer
    returning = F.when(F.col("dt") == first_hour, trade.NEW_BUYER).otherwise(trade.RETURNING_BUYER)
    buyers = known.where("kind = 'buyer'").select(F.lit("UserRatio").alias("metric"), "dt", returning.alias("label"), *nothing, one)
    own = known.where("kind = 'name'").groupBy(KEY).agg(F.min("label").alias("own"))
    listed = pictures.where("kind = 'product'").select(KEY, F.col("label").alias("listed"), F.lit(True).alias("is_listed"))
    name = F.when(F.col("is_listed"), F.col("listed")).otherwise(F.col("own")).alias("label")
    products = known.where("kind = 'slot'").drop("label").join(own, KEY, "left").join(listed, KEY, "left").select(
        F.lit("PriceByPrd").alias("metric"), "dt", name, *SUMS
    )
    city = trade.strip_blanks(F.col("label"))
    cities = pictures.where((F.col("kind") == "user") & (city != "")).select(
        F.lit("RegisterUserCnt").alias("metric"), F.lit(None).cast("timestamp").alias("dt"), city.alias("label"), *nothing, one
    )
    return buyers.unionByName(products).unionByName(cities)


def cell_key() -> Column:
    return named("cell", F.col("metric"), F.col("dt"), F.col("label"))


def feed_of(cells: DataFrame) -> DataFrame:
    """The tagged metric feed that the summed cells stand for."""
    price = F.when(F.col("priced") > 0, F.col("amount"))
    so_far = F.sum(price).over(Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow))  # one row an hour
    users = F.col("n").alias("user_cnt")
    return trade.publish_metrics(
        cells.where("metric = 'TotalPrice'").select("dt", so_far.cast(trade.MONEY).alias("price")),
        cells.where("metric = 'PriceByPrd'").select("dt", F.col("label").alias("p_name"), price.cast(trade.MONEY).alias("price")),
        cells.where("metric = 'RegisterUserCnt'").select(F.col("label").alias("city"), users),
        cells.where("metric = 'UserRatio'").select("dt", F.col("label").alias("user_type"), users),
    )


def kept(df: DataFrame, name: str) -> DataFrame:
    """The same rows from a table of their own, so that later steps neither repeat the work nor carry its plan."""
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, scratch_path(df.sparkSession, name)))


class BatchState:
    """The tables of a monitor as they were before one micro-batch, and what the batch adds to them."""

    def __init__(self, spark: SparkSession, root: str, batch_id: int) -> None:
        self.spark, self.root, self.batch_id = spark, root, batch_id

    def before(self, table: str, fold, touched: DataFrame, like: DataFrame) -> DataFrame:
        """The stored rows with the keys of ``touched``; none, with the columns of ``like``, in the first batch."""
        rows = read_deltas(self.spark, f"{self.root}/{table}", fold, self.batch_id, touched, [KEY])
        return like.limit(0) if rows is None else rows.join(touched.select(KEY).distinct(), KEY, "left_semi").select(*like.columns)

    def add(self, table: str, rows: DataFrame, fold) -> None:
        write_delta(rows, f"{self.root}/{table}", [KEY], fold, self.batch_id)


def changed_cells(changes: DataFrame, state: BatchState) -> DataFrame:
    """Fold one batch of landed changes into the state, and return the difference that it makes to the metric cells."""
    rows, pictures = kept(inserted_rows(changes), "inserts"), kept(images(changes), "images")
    old_rows = state.before("inserts", first_copies, rows, rows)
    new_rows = kept(first_copies(old_rows.unionByName(rows)), "new-inserts")
    hours = [
        counted(part.where("kind = 'order'"), F.lit("TotalPrice").alias("metric"), F.col("dt"), F.lit(None).cast("string").alias("label"))
        for part in (old_rows, new_rows)
    ]
    moved = kept(difference(activity(old_rows), activity(new_rows)), "activity")
    touched = moved.select(KEY).unionByName(pictures.select(KEY))
    old_known = state.before("activity", added_up, touched, moved)
    old_pictures = state.before("images", newest_images, touched, pictures)
    old_cells = given_cells(old_known, old_pictures)
    new_cells = given_cells(added_up(old_known.unionByName(moved)), newest_images(old_pictures.unionByName(pictures)))
    cells = difference(old_cells.unionByName(hours[0]), new_cells.unionByName(hours[1]))
    # the running total needs all hours, so these share a key
    key = F.when(F.col("metric") == "TotalPrice", F.col("metric")).otherwise(cell_key())
    cells = kept(cells.withColumn(KEY, key), "cells")
    state.add("cells", cells, added_up)
    state.add("inserts", rows, first_copies)
    state.add("activity", moved, added_up)
    state.add("images", pictures, newest_images)
    return cells


def newest_values(cells: DataFrame) -> DataFrame:
    return newest([KEY], "version")(cells).where(F.col("value").isNotNull())


def store_and_publish_metrics(feed: DataFrame, touched: DataFrame, store_root: str, topic_root: str, version: int) -> None:
    """Bring the metric store up to ``feed`` where it changed, and publish the payloads of the changed rows.

    ``feed`` has the present rows of all cells in ``touched`` (``metric, dt,
    label``) and may have more; a touched cell that it lacks is struck out.
    ``version`` is the number of the batch. A cell takes it when its value
    changes, be it up or down. Both writes build on the state before
    ``version``, so a repeated batch changes nothing.
    """
    rows = kept(feed.withColumn(KEY, cell_key()), "feed")
    cells = trade.metric_cells(rows.drop(KEY)).withColumn(KEY, cell_key())
    keys = rows.select(KEY).unionByName(touched.select(cell_key())).distinct()
    stored = read_deltas(feed.sparkSession, store_root, newest_values, version, keys, [KEY])
    if stored is None:
        stored = cells.withColumn("version", F.lit(version).cast("long")).limit(0)
    old = stored.join(keys, KEY, "left_semi").select(*cells.columns)
    same = cells.join(old.select(KEY, F.col("value").alias("_value")), KEY).where("value = _value").select(KEY)
    gone = old.join(cells, KEY, "left_anti").withColumn("value", F.lit(None).cast("string"))
    news = cells.join(same, KEY, "left_anti").unionByName(gone).withColumn("version", F.lit(version).cast("long"))
    write_delta(news, store_root, [KEY], newest_values, version)
    sink_topic(rows.join(same, KEY, "left_anti"), topic_root, "trade_metrics", value="payload", key=KEY, version=version)


def read_metric_store(spark: SparkSession, store_root: str) -> DataFrame:
    """``metric, dt, label, cell, value, version``: the present value of every metric cell."""
    return read_deltas(spark, store_root, newest_values).select("metric", "dt", "label", "cell", "value", "version")


def trade_metric_feed_stream(
    spark: SparkSession, topic_source: str, state_root: str, store_root: str, topic_root: str, checkpoint: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Run the live monitor over the four change topics until the available input is consumed.

    Of a row that is delivered several times the copy with the lowest offset
    counts, however late it comes.
    """
    pin_utc(spark)
    records = stream_topic(spark, topic_source, TOPICS, max_per_trigger=max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        state = BatchState(batch.sparkSession, state_root, batch_id)
        touched = changed_cells(kept(batch, "changes"), state)
        present = read_deltas(state.spark, f"{state_root}/cells", added_up, batch_id + 1, touched, [KEY])
        present = present.join(touched.select(KEY).distinct(), KEY, "left_semi")
        store_and_publish_metrics(feed_of(present), touched, store_root, topic_root, batch_id)

    return finish(start(trade.landed_changes(records), checkpoint, write, output_mode="append"))


def read_feed(spark: SparkSession, state_root: str) -> DataFrame:
    """The whole metric feed after the last batch."""
    return feed_of(read_deltas(spark, f"{state_root}/cells", added_up))


def trade_metric_store_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the monitor over all landed changes and read its metric store back, one row per cell."""
    state, store, topic, checkpoint = (scratch_path(spark, f"monitor-{part}") for part in ("state", "store", "topic", "checkpoint"))
    trade_metric_feed_stream(spark, table_path(base_dir, "trade_topic"), state, store, topic, checkpoint)
    return read_metric_store(spark, store)
