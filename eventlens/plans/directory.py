"""Reports over the customer, supplier and basket reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.relational import attach_side_file, sum_of_maxima, union_all
from eventlens.plans.common import read
from eventlens.session import scratch_path


def party_directory(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Customers and suppliers stacked into one directory, duplicates kept."""
    return union_all(
        customers.select(F.lit("customer").alias("party_type"), F.col("c_custkey").alias("party_key"),
                         F.col("c_name").alias("name"), F.col("c_nationkey").alias("nation_key")),
        suppliers.select(F.lit("supplier").alias("party_type"), F.col("s_suppkey").alias("party_key"),
                         F.col("s_name").alias("name"), F.col("s_nationkey").alias("nation_key")),
    )


def sum_of_bucket_maxima(customers: DataFrame, buckets: int = 4) -> DataFrame:
    """Per nation: the largest balance in each key bucket, floored at 0, summed over buckets."""
    bucket = F.pmod(F.col("c_custkey"), F.lit(buckets))
    return sum_of_maxima(customers, "c_nationkey", bucket, "c_acctbal").select(
        "c_nationkey", F.col("total").cast("double").alias("total")
    )


def write_side_file(lines: DataFrame, column: str, path: str) -> None:
    """Write one text line per value, in ascending code-point order, as a single small file."""
    lines.select(F.col(column).alias("value")).orderBy("value").coalesce(1).write.text(path)


def train_orders_with_side_file(orders: DataFrame, spark: SparkSession, side_path: str) -> DataFrame:
    train = orders.where(F.col("eval_set") == "train").select("order_id", "user_id")
    return attach_side_file(train, spark, side_path)


# ---- table jobs ------------------------------------------------------------

def party_directory_job(spark, base_dir):
    return party_directory(read(spark, base_dir, "customer"), read(spark, base_dir, "supplier"))


def sum_of_bucket_maxima_job(spark, base_dir):
    return sum_of_bucket_maxima(read(spark, base_dir, "customer"))


def attach_side_file_job(spark, base_dir):
    side = scratch_path(spark, "city-side-file")
    write_side_file(read(spark, base_dir, "cities"), "city", side)
    return train_orders_with_side_file(read(spark, base_dir, "basket_orders"), spark, side)


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

PARTY_DIRECTORY_SQL = """
SELECT 'customer' AS party_type, c_custkey AS party_key, c_name AS name, c_nationkey AS nation_key FROM customer
UNION ALL
SELECT 'supplier', s_suppkey, s_name, s_nationkey FROM supplier
"""

SUM_OF_BUCKET_MAXIMA_SQL = """
SELECT c_nationkey, CAST(sum(greatest(coalesce(m, 0), 0)) AS DOUBLE) AS total FROM (
  SELECT c_nationkey, ((c_custkey % 4) + 4) % 4 AS b, max(c_acctbal) AS m FROM customer GROUP BY 1, 2) x
GROUP BY c_nationkey
"""

ATTACH_SIDE_FILE_SQL = """
SELECT order_id, user_id, (SELECT list(city ORDER BY city) FROM cities) AS side_lines
FROM basket_orders WHERE eval_set = 'train'
"""
