"""Repurchase features from basket orders: product, user and user-product statistics, and labels.

``basket_orders`` has one row per order with its user and evaluation set
(``prior``, ``train`` or ``test``); ``basket_lines`` has the products of each
prior or train order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.relational import distinct_set
from eventlens.plans.common import read
from eventlens.sinks.files import sink_table

FEATURES = ["user_avg_day_gap", "user_ord_cnt", "user_prod_dist_cnt", "user_avg_ord_prods",
            "prod_cnt", "prod_sum_rod", "prod_rod_rate"]
SALTS = 32


def prior_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of prior orders with user, order number and ``reordered`` read as 1, 0 or missing."""
    prior = orders.where(F.col("eval_set") == "prior").select("order_id", "user_id", "order_number")
    r = F.when(F.col("reordered") == "1", 1).when(F.col("reordered") == "0", 0)
    return lines.join(prior, "order_id").select(
        "order_id", "user_id", "order_number", "product_id", "add_to_cart_order", r.alias("reordered")
    )


def product_features(priors: DataFrame) -> DataFrame:
    """``product_id, prod_cnt, prod_sum_rod, prod_rod_rate`` in one aggregate."""
    return priors.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("prod_cnt"),
        F.sum("reordered").cast("bigint").alias("prod_sum_rod"),
        F.avg("reordered").cast("double").alias("prod_rod_rate"),
    )


def day_gap(text):
    """Days since the prior order as a whole number: blank is 0, null stays null, text is cut to its integer part."""
    blank = F.trim(text) == ""
    return F.when(blank, F.lit(0).cast("bigint")).otherwise(text.try_cast("double").cast("bigint"))


def user_order_features(orders: DataFrame) -> DataFrame:
    """``user_id, user_avg_day_gap, user_ord_cnt`` over all of a user's orders."""
    return orders.groupBy("user_id").agg(
        F.avg(day_gap(F.col("days_since_prior_order"))).cast("double").alias("user_avg_day_gap"),
        F.count(F.lit(1)).alias("user_ord_cnt"),
    )


def user_prior_features(priors: DataFrame) -> DataFrame:
    """``user_id, user_prod_dist_cnt, user_prod_records, user_avg_ord_prods`` over prior lines."""
    products = distinct_set(priors, "user_id", "product_id", out="user_prod_records").withColumnRenamed(
        "user_prod_records_count", "user_prod_dist_cnt"
    )
    per_order = priors.groupBy("user_id", "order_id").agg(F.count(F.lit(1)).alias("_lines"))
    sizes = per_order.groupBy("user_id").agg(F.avg("_lines").cast("double").alias("user_avg_ord_prods"))
    return products.join(sizes, "user_id")


def user_features(orders: DataFrame, priors: DataFrame) -> DataFrame:
    """All user features; users with no prior line drop out."""
    return user_prior_features(priors).join(user_order_features(orders), "user_id")


def feature_table(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Product and user features joined onto every prior order line (pairs repeat).

    A product can be on a large share of all lines. They are spread by their
    order over ``SALTS`` parts, each of which meets its own copy of the
    product's features.
    """
    priors = prior_lines(orders, lines)
    salted = priors.select("user_id", "product_id", F.pmod(F.xxhash64("order_id"), F.lit(SALTS)).alias("_salt"))
    copies = product_features(priors).withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    joined = salted.join(copies, ["product_id", "_salt"]).join(
        user_features(orders, priors), "user_id"
    )
    return joined.select(
        "user_id", "product_id", "prod_cnt", "prod_sum_rod", "prod_rod_rate", "user_avg_day_gap",
        "user_ord_cnt", "user_prod_dist_cnt", "user_prod_records", "user_avg_ord_prods",
    )


def user_product_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user and product: orders containing it, mean cart position, last order, share of the user's lines."""
    priors = prior_lines(orders, lines)
    pairs = priors.groupBy("user_id", "product_id").agg(
        F.count_distinct("order_id").alias("up_orders"),
        F.avg("add_to_cart_order").cast("double").alias("up_avg_cart"),
        F.max_by("order_id", "order_number").alias("up_last_order_id"),
        F.count(F.lit(1)).alias("_lines"),
    )
    per_user = priors.groupBy("user_id").agg(F.count(F.lit(1)).alias("_user_lines"))
    return pairs.join(per_user, "user_id").select(
        "user_id", "product_id", "up_orders", "up_avg_cart", "up_last_order_id",
        (F.col("_lines") / F.col("_user_lines")).cast("double").alias("up_share"),
    )


def label_examples(features: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Feature rows labelled 1 when the user buys the product in their train order."""
    train = orders.where(F.col("eval_set") == "train").select("order_id", "user_id")
    bought = lines.join(train, "order_id").select("user_id", "product_id").distinct().withColumn("_bought", F.lit(1))
    labelled = features.join(bought, ["user_id", "product_id"], "left")
    return labelled.select(
        "user_id", "product_id", F.coalesce(F.col("_bought"), F.lit(0)).cast("int").alias("label"),
        "prod_cnt", "prod_sum_rod", "prod_rod_rate", "user_avg_day_gap", "user_ord_cnt",
        "user_prod_dist_cnt", "user_avg_ord_prods",
    )


def product_feature_table(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``product_id, prod_cnt, prod_sum_rod, prod_rod_rate``: one row per product with prior lines."""
    return product_features(prior_lines(orders, lines))


def user_feature_table(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per user with prior lines: order count, mean day gap, distinct products and their list,
    mean lines per prior order."""
    priors = prior_lines(orders, lines)
    return user_features(orders, priors).select(
        "user_id", "user_avg_day_gap", "user_ord_cnt", "user_prod_dist_cnt", "user_prod_records", "user_avg_ord_prods"
    )


def write_feature_table(features: DataFrame, name: str) -> None:
    sink_table(features, name)


# ---- table jobs ------------------------------------------------------------

def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share a basket: how many do, each product's share of them, and the lift.

    ``lift`` is how much more often the two meet than if baskets were filled
    by chance. A product counts once per basket. Pairs are counted before they
    are shuffled, so a product in very many baskets doesn't gather in one task.
    """
    items = lines.select("order_id", "product_id").distinct()
    a = items.select("order_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("both"))
    baskets = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = lines.select("order_id").distinct().agg(F.count(F.lit(1)).alias("total"))  # one row
    counted = pairs.join(baskets.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
    counted = counted.join(baskets.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
    both, n_a, n_b = (F.col(c).cast("double") for c in ("both", "n_a", "n_b"))
    return counted.crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "both", (both / n_a).alias("share_a"), (both / n_b).alias("share_b"),
        (both * F.col("total") / (n_a * n_b)).alias("lift"),
    )


def _tables(spark: SparkSession, base_dir: str):
    return read(spark, base_dir, "basket_orders"), read(spark, base_dir, "basket_lines")


def repurchase_feature_table_job(spark, base_dir):
    return feature_table(*_tables(spark, base_dir))


def user_product_features_job(spark, base_dir):
    return user_product_features(*_tables(spark, base_dir))


def product_features_job(spark, base_dir):
    return product_feature_table(*_tables(spark, base_dir))


def user_features_job(spark, base_dir):
    return user_feature_table(*_tables(spark, base_dir))


def products_bought_together_job(spark, base_dir):
    return products_bought_together(read(spark, base_dir, "basket_lines"))


def repurchase_examples_job(spark, base_dir):
    orders, lines = _tables(spark, base_dir)
    return label_examples(feature_table(orders, lines), orders, lines)


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

_PRIORS_SQL = """(SELECT l.order_id, o.user_id, o.order_number, l.product_id, l.add_to_cart_order,
    CASE WHEN l.reordered = '1' THEN 1 WHEN l.reordered = '0' THEN 0 END AS reordered
  FROM basket_lines l JOIN basket_orders o ON o.order_id = l.order_id WHERE o.eval_set = 'prior')"""

REPURCHASE_FEATURE_TABLE_SQL = f"""
WITH p AS {_PRIORS_SQL},
pf AS (SELECT product_id, count(*) AS prod_cnt, CAST(sum(reordered) AS BIGINT) AS prod_sum_rod,
              avg(reordered) AS prod_rod_rate FROM p GROUP BY product_id),
uo AS (SELECT user_id, count(*) AS user_ord_cnt,
              avg(CASE WHEN trim(days_since_prior_order) = '' THEN 0
                       ELSE CAST(trunc(TRY_CAST(days_since_prior_order AS DOUBLE)) AS BIGINT) END) AS user_avg_day_gap
       FROM basket_orders GROUP BY user_id),
up AS (SELECT user_id, CAST(count(DISTINCT product_id) AS INTEGER) AS user_prod_dist_cnt,
              array_to_string(list_sort(list(DISTINCT product_id)), ',') AS user_prod_records
       FROM p GROUP BY user_id),
us AS (SELECT user_id, avg(n) AS user_avg_ord_prods FROM (SELECT user_id, order_id, count(*) AS n FROM p GROUP BY 1, 2) x
       GROUP BY user_id)
SELECT p.user_id, p.product_id, pf.prod_cnt, pf.prod_sum_rod, pf.prod_rod_rate, uo.user_avg_day_gap, uo.user_ord_cnt,
       up.user_prod_dist_cnt, up.user_prod_records, us.user_avg_ord_prods
FROM p JOIN pf USING (product_id) JOIN up USING (user_id) JOIN us USING (user_id) JOIN uo USING (user_id)
"""

PRODUCT_FEATURES_SQL = f"""
SELECT product_id, count(*) AS prod_cnt, CAST(sum(reordered) AS BIGINT) AS prod_sum_rod, avg(reordered) AS prod_rod_rate
FROM {_PRIORS_SQL} p GROUP BY product_id
"""

USER_FEATURES_SQL = f"""
SELECT DISTINCT user_id, user_avg_day_gap, user_ord_cnt, user_prod_dist_cnt, user_prod_records, user_avg_ord_prods
FROM ({REPURCHASE_FEATURE_TABLE_SQL}) f
"""

USER_PRODUCT_FEATURES_SQL = f"""
WITH p AS {_PRIORS_SQL},
u AS (SELECT user_id, count(*) AS n FROM p GROUP BY user_id)
SELECT p.user_id, p.product_id, count(DISTINCT p.order_id) AS up_orders, avg(p.add_to_cart_order) AS up_avg_cart,
       arg_max(p.order_id, p.order_number) AS up_last_order_id, count(*) / any_value(u.n) AS up_share
FROM p JOIN u USING (user_id) GROUP BY p.user_id, p.product_id
"""

REPURCHASE_EXAMPLES_SQL = f"""
WITH f AS ({REPURCHASE_FEATURE_TABLE_SQL}),
t AS (SELECT DISTINCT o.user_id, l.product_id FROM basket_lines l JOIN basket_orders o ON o.order_id = l.order_id
      WHERE o.eval_set = 'train')
SELECT f.user_id, f.product_id, CAST(CASE WHEN t.user_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label,
  f.prod_cnt, f.prod_sum_rod, f.prod_rod_rate, f.user_avg_day_gap, f.user_ord_cnt, f.user_prod_dist_cnt,
  f.user_avg_ord_prods
FROM f LEFT JOIN t ON t.user_id = f.user_id AND t.product_id = f.product_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM basket_lines),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_n
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, both_n, both_n / a.n AS share_a, both_n / b.n AS share_b,
  both_n * (SELECT count(DISTINCT order_id) FROM i) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
"""
