"""Web analytics over access logs: page views, unique visitors and dwell time.

An access-log line has five tab-separated fields: client ip, request url,
referer, the cookie ``uid=<id>`` and the time ``dd/MMM/yyyy:HH:mm:ss Z``. A
hit is a well-formed line whose request URL names a product in its query
string; the referer never counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import field, split_fields
from eventlens.functions.timeparse import parse_with_offset, whole_seconds_between
from eventlens.functions.urls import query_param
from eventlens.operators.windows import next_time
from eventlens.plans.common import first_error, observe_ingest, read_lines, whole_number
from eventlens.sinks.files import sink_text

ACCESS_TIME = "dd/MMM/yyyy:HH:mm:ss Z"
DWELL_BUCKET_SECONDS = 3600


def ingest_access_log(lines: DataFrame) -> DataFrame:
    """Typed hit rows ``ip, url, referer, uid, ts, product_id, error``, one per line.

    Lines with fewer than five fields get error ``short_line``; an unreadable
    time gives ``bad_time``. A missing cookie is not an error. The line is
    split once into its own column, so the fields read from one array
    instead of repeating the split in every expression.
    """
    f = F.col("_f")
    short = F.size(f) < 5
    cookie = field(f, 3)
    uid = F.when(cookie.startswith("uid=") & (F.length(cookie) > 4), F.substring(cookie, 5, 1 << 30))
    ts = parse_with_offset(field(f, 4), ACCESS_TIME)
    product = whole_number(query_param(field(f, 1), "product_id"))
    parsed = lines.select(split_fields(F.col("line"), "\t").alias("_f")).select(
        field(f, 0).alias("ip"),
        field(f, 1).alias("url"),
        field(f, 2).alias("referer"),
        F.when(~short, uid).alias("uid"),
        F.when(~short, ts).alias("ts"),
        F.when(~short, product).alias("product_id"),
        first_error((short, "short_line"), (ts.isNull(), "bad_time")).alias("error"),
    )
    return observe_ingest(parsed, "access_log_ingest")


def product_hits(parsed: DataFrame) -> DataFrame:
    """Good lines that request a product page."""
    return parsed.where(F.col("error").isNull() & F.col("product_id").isNotNull())


def product_page_views(hits: DataFrame) -> DataFrame:
    """``product_id, pv``: hits per product, most viewed first."""
    return hits.groupBy("product_id").agg(F.count(F.lit(1)).alias("pv")).orderBy(
        F.col("pv").desc(), F.col("product_id").asc()
    )


def product_unique_visitors(hits: DataFrame) -> DataFrame:
    """``product_id, uv``: distinct cookie values per product, fewest first."""
    return (
        hits.where(F.col("uid").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("uid").alias("uv"))
        .orderBy(F.col("uv").asc(), F.col("product_id").asc())
    )


def approx_product_unique_visitors(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``product_id, uv_est``: HyperLogLog++ estimate of distinct visitors per product.

    Keeps a fixed-size sketch per product instead of the set of visitors, so
    the aggregation never holds a product's visitors in memory.
    """
    return (
        hits.where(F.col("uid").isNotNull())
        .groupBy("product_id")
        .agg(F.approx_count_distinct("uid", rsd).cast("double").alias("uv_est"))
    )


def page_dwell(hits: DataFrame, bucket_seconds: int = DWELL_BUCKET_SECONDS) -> DataFrame:
    """``uid, product_id, ts, dwell_s``: seconds until the visitor's next product hit.

    Hits are ordered per visitor by time, then product. The last hit of a
    visitor gives no row and there is no session cut-off. The successor is
    found per ``(visitor, hour)`` and stitched across hours, so one very busy
    visitor is spread over many tasks.
    """
    eligible = hits.where(F.col("uid").isNotNull() & F.col("ts").isNotNull()).select("uid", "product_id", "ts")
    nexted = next_time(eligible, ["uid"], "ts", ["product_id"], bucket_seconds)
    return nexted.where(F.col("next_ts").isNotNull()).select(
        "uid", "product_id", "ts", whole_seconds_between(F.col("ts"), F.col("next_ts")).alias("dwell_s")
    )


def product_avg_dwell(dwell: DataFrame) -> DataFrame:
    """``product_id, avg_dwell_s``: mean dwell per product."""
    return dwell.groupBy("product_id").agg(F.avg("dwell_s").cast("double").alias("avg_dwell_s"))


def dwell_time_quantiles(dwell: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``product_id, n, p50, p90``: approximate median and 90th percentile of dwell.

    ``percentile_approx`` keeps a bounded summary per product; with the given
    accuracy the rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("dwell_s", [0.5, 0.9], accuracy)
    return dwell.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "product_id", "n", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")
    )


def product_traffic_summary(hits: DataFrame, bucket_seconds: int = DWELL_BUCKET_SECONDS) -> DataFrame:
    """``product_id, pv, uv, avg_dwell_s`` from one read of the hits.

    Every hit flows through the dwell step: visitors' hits get their dwell,
    cookie-less hits get none. One aggregate then yields all three measures.
    """
    with_dwell = next_time(
        hits.withColumn("_eligible", F.col("uid").isNotNull())
        .withColumn("_seq_key", F.when(F.col("_eligible"), F.col("uid")).otherwise(F.col("ip")))
        .select("_eligible", "_seq_key", "product_id", "ts")
        # hits always have an ip and a time; saying so lets the row and per-hour branches share one shuffle
        .where(F.col("_seq_key").isNotNull() & F.col("ts").isNotNull()),
        ["_eligible", "_seq_key"],
        "ts",
        ["product_id"],
        bucket_seconds,
    )
    # for visitors the sequence key is the cookie value itself, so no other column is carried
    visitor = F.when(F.col("_eligible"), F.col("_seq_key"))
    dwell = F.when(F.col("_eligible") & F.col("next_ts").isNotNull(), whole_seconds_between(F.col("ts"), F.col("next_ts")))
    return with_dwell.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct(visitor).alias("uv"),
        F.avg(dwell).cast("double").alias("avg_dwell_s"),
    )


def write_ranked_text(report: DataFrame, path: str) -> None:
    """Write a sorted report as ``key<TAB>value`` lines, keeping its order across files."""
    sink_text(report, path)


# ---- table jobs ------------------------------------------------------------

def _hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_hits(ingest_access_log(read_lines(spark, base_dir, "access_log")))


def access_log_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_access_log(read_lines(spark, base_dir, "access_log"))


def product_page_views_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_page_views(_hits(spark, base_dir))


def product_unique_visitors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_unique_visitors(_hits(spark, base_dir))


def approx_product_unique_visitors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_product_unique_visitors(_hits(spark, base_dir))


def page_dwell_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_dwell(_hits(spark, base_dir))


def product_avg_dwell_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_avg_dwell(page_dwell(_hits(spark, base_dir)))


def dwell_time_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dwell_time_quantiles(page_dwell(_hits(spark, base_dir)))


def product_traffic_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_traffic_summary(_hits(spark, base_dir))


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

ACCESS_LOG_INGEST_SQL = r"""
WITH s AS (SELECT string_split(line, chr(9)) AS f FROM access_log),
p AS (
  SELECT f, len(f) < 5 AS short,
         timezone('UTC', try_strptime(f[5], '%d/%b/%Y:%H:%M:%S %z')) AS t,
         regexp_extract(f[2], '^[^?#]*\?([^#]*)', 1) AS q
  FROM s)
SELECT f[1] AS ip, f[2] AS url, f[3] AS referer,
  CASE WHEN NOT short AND starts_with(f[4], 'uid=') AND length(f[4]) > 4 THEN substr(f[4], 5) END AS uid,
  CASE WHEN NOT short THEN t END AS ts,
  CASE WHEN NOT short AND regexp_matches(q, '(^|&)product_id=')
        AND regexp_matches(url_decode(regexp_extract(q, '(^|&)product_id=([^&]*)', 2)), '^[+-]?[0-9]+$')
       THEN TRY_CAST(url_decode(regexp_extract(q, '(^|&)product_id=([^&]*)', 2)) AS BIGINT) END AS product_id,
  CASE WHEN short THEN 'short_line' WHEN t IS NULL THEN 'bad_time' END AS error
FROM p
"""

_HITS_SQL = "(SELECT * FROM (" + ACCESS_LOG_INGEST_SQL + ") WHERE error IS NULL AND product_id IS NOT NULL)"

PRODUCT_PAGE_VIEWS_SQL = f"""
SELECT product_id, count(*) AS pv FROM {_HITS_SQL} h GROUP BY product_id ORDER BY pv DESC, product_id
"""

PRODUCT_UNIQUE_VISITORS_SQL = f"""
SELECT product_id, count(DISTINCT uid) AS uv FROM {_HITS_SQL} h WHERE uid IS NOT NULL
GROUP BY product_id ORDER BY uv, product_id
"""

PAGE_DWELL_SQL = f"""
SELECT uid, product_id, ts, CAST((epoch_us(next_ts) - epoch_us(ts)) // 1000000 AS BIGINT) AS dwell_s FROM (
  SELECT uid, product_id, ts, lead(ts) OVER (PARTITION BY uid ORDER BY ts, product_id) AS next_ts
  FROM {_HITS_SQL} h WHERE uid IS NOT NULL AND ts IS NOT NULL) d
WHERE next_ts IS NOT NULL
"""

PRODUCT_AVG_DWELL_SQL = f"""
SELECT product_id, avg(dwell_s) AS avg_dwell_s FROM ({PAGE_DWELL_SQL}) d GROUP BY product_id
"""

PRODUCT_TRAFFIC_SUMMARY_SQL = f"""
SELECT v.product_id, v.pv, coalesce(u.uv, 0) AS uv, a.avg_dwell_s
FROM ({PRODUCT_PAGE_VIEWS_SQL}) v
LEFT JOIN ({PRODUCT_UNIQUE_VISITORS_SQL}) u USING (product_id)
LEFT JOIN ({PRODUCT_AVG_DWELL_SQL}) a USING (product_id)
"""
