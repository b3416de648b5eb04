"""Application-log ingestion and text analytics.

A log record is ``time|LEVEL|thread|logger|message`` with the time as
``yyyy-MM-dd HH:mm:ss.SSS``. The message keeps any further pipes. Reports
count errors per logger, tag records with branches and count words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import field, split_fields, tokens
from eventlens.functions.timeparse import bucket_start, parse_utc
from eventlens.operators.relational import explode_tokens
from eventlens.plans.common import first_error, observe_ingest, read_lines

LOG_TIME = "yyyy-MM-dd HH:mm:ss.SSS"


def log_branches() -> dict:
    """Branch rules: ``alert`` for errors and warnings, ``order`` for the order service's loggers."""
    return {
        "alert": F.col("level").isin("ERROR", "WARN"),
        "order": F.col("method_name").contains(".order."),
    }


def ingest_app_log(lines: DataFrame) -> DataFrame:
    """``time, level, thread_name, method_name, error_msg, error`` per record.

    The line is cut into at most five fields, so the message is never cut at
    an embedded pipe. Continuation lines of stack traces have fewer fields and
    are flagged ``short_line``.
    """
    f = F.col("_f")
    short = F.size(f) < 5
    ts = parse_utc(field(f, 0), LOG_TIME)
    cols = ["level", "thread_name", "method_name", "error_msg"]
    parsed = lines.select(split_fields(F.col("line"), r"\|", 5).alias("_f")).select(
        F.when(~short, ts).alias("time"),
        *[F.when(~short, field(f, i + 1)).alias(c) for i, c in enumerate(cols)],
        first_error((short, "short_line"), (ts.isNull(), "bad_time")).alias("error"),
    )
    return observe_ingest(parsed, "app_log_ingest")


def good(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull())


def app_error_summary(parsed: DataFrame) -> DataFrame:
    """``hour, method_name, errors, warnings, total`` per hour and logger."""
    return good(parsed).groupBy(F.date_trunc("hour", "time").alias("hour"), "method_name").agg(
        F.count(F.when(F.col("level") == "ERROR", 1)).alias("errors"),
        F.count(F.when(F.col("level") == "WARN", 1)).alias("warnings"),
        F.count(F.lit(1)).alias("total"),
    )


def split_branches(df: DataFrame, rules: dict, out: str = "branches") -> DataFrame:
    """Tag rows with the sorted names of the rules they satisfy; rows in no branch are dropped."""
    names = sorted(rules)
    tags = F.filter(F.array(*[F.when(rules[n], F.lit(n)) for n in names]), lambda t: t.isNotNull())
    return df.withColumn(out, tags).where(F.size(out) > 0)


def app_log_level_split(parsed: DataFrame) -> DataFrame:
    """``time, level, method_name, branches`` for records that are alerts or order-service logs."""
    return split_branches(good(parsed), log_branches()).select("time", "level", "method_name", "branches")


def log_word_counts_per_batch(parsed: DataFrame, seconds: int = 2) -> DataFrame:
    """``batch_start, word, n``: space-split word counts inside each ``seconds``-wide batch."""
    words = good(parsed).select(bucket_start(F.col("time"), seconds).alias("batch_start"), "error_msg")
    return explode_tokens(words, "error_msg", "space", out="word").groupBy("batch_start", "word").agg(
        F.count(F.lit(1)).alias("n")
    )


def log_running_word_count(parsed: DataFrame) -> DataFrame:
    """``word, n``: totals over the whole stream of space-split tokens."""
    return explode_tokens(good(parsed).select("error_msg"), "error_msg", "space", out="word").groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )


def word_count(parsed: DataFrame) -> DataFrame:
    """``word, n``: lower-cased words split on non-word runs, empty tokens dropped."""
    return explode_tokens(good(parsed).select("error_msg"), "error_msg", "nonword_lower", out="word").groupBy(
        "word"
    ).agg(F.count(F.lit(1)).alias("n"))


def distinct_tokens(parsed: DataFrame) -> DataFrame:
    """``token``: distinct whitespace-separated tokens of all messages."""
    toks = F.filter(F.split(F.col("error_msg"), "[ \\t\\n\\r\\f\\x0B]", -1), lambda t: t != "")
    return good(parsed).select(F.explode(toks).alias("token")).distinct()


def tokenize_lines(parsed: DataFrame) -> DataFrame:
    """``msg, dialect, pos, token`` for the four tokenizing dialects."""
    msgs = good(parsed).select(F.col("error_msg").alias("msg"))
    per_dialect = F.array(
        *[F.struct(F.lit(d).alias("dialect"), tokens(F.col("msg"), d).alias("toks")) for d in ("space", "whitespace", "nonword", "nonword_lower")]
    )
    return (
        msgs.select("msg", F.explode(per_dialect).alias("d"))
        .select("msg", F.col("d.dialect").alias("dialect"), F.posexplode("d.toks").alias("pos", "token"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


# ---- table jobs ------------------------------------------------------------

def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_app_log(read_lines(spark, base_dir, "app_log"))


def app_log_to_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir)


def app_error_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return app_error_summary(_parsed(spark, base_dir))


def app_log_level_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return app_log_level_split(_parsed(spark, base_dir))


def log_word_counts_per_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_word_counts_per_batch(_parsed(spark, base_dir))


def log_running_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_running_word_count(_parsed(spark, base_dir))


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(_parsed(spark, base_dir))


def distinct_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_tokens(_parsed(spark, base_dir))


def tokenize_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokenize_lines(_parsed(spark, base_dir))


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

APP_LOG_TO_TABLE_SQL = r"""
WITH p AS (
  SELECT line, NOT regexp_matches(line, '^([^|]*\|){4}') AS short,
         regexp_extract(line, '(?s)^([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)\|(.*)$', ['t', 'l', 'th', 'm', 'msg']) AS x
  FROM app_log),
q AS (SELECT *, try_strptime(x.t, '%Y-%m-%d %H:%M:%S.%g') AS ts FROM p)
SELECT CASE WHEN NOT short THEN ts END AS time,
  CASE WHEN NOT short THEN x.l END AS level, CASE WHEN NOT short THEN x.th END AS thread_name,
  CASE WHEN NOT short THEN x.m END AS method_name, CASE WHEN NOT short THEN x.msg END AS error_msg,
  CASE WHEN short THEN 'short_line' WHEN ts IS NULL THEN 'bad_time' END AS error
FROM q
"""

_GOOD_SQL = f"(SELECT * FROM ({APP_LOG_TO_TABLE_SQL}) a WHERE error IS NULL)"


def _split_sql(text: str, pattern: str) -> str:
    """SQL form of :func:`eventlens.functions.text.split_keep_leading`."""
    stripped = f"regexp_replace({text}, '({pattern})+$', '')"
    return (
        f"(CASE WHEN {text} = '' THEN [''] WHEN {stripped} = '' THEN CAST([] AS VARCHAR[]) "
        f"ELSE string_split_regex({stripped}, '{pattern}') END)"
    )


_SPACE = _split_sql("error_msg", " ")
_WS = r"[ \t\n\r\f\x0B]"
_NONWORD = "[^A-Za-z0-9_]+"

APP_ERROR_SUMMARY_SQL = f"""
SELECT date_trunc('hour', time) AS hour, method_name,
  count(*) FILTER (WHERE level = 'ERROR') AS errors, count(*) FILTER (WHERE level = 'WARN') AS warnings,
  count(*) AS total
FROM {_GOOD_SQL} g GROUP BY ALL
"""

APP_LOG_LEVEL_SPLIT_SQL = f"""
SELECT time, level, method_name, b AS branches FROM (
  SELECT *, list_filter([CASE WHEN level IN ('ERROR', 'WARN') THEN 'alert' END,
                         CASE WHEN contains(method_name, '.order.') THEN 'order' END], lambda x: x IS NOT NULL) AS b
  FROM {_GOOD_SQL} g) t
WHERE len(b) > 0
"""

LOG_WORD_COUNTS_PER_BATCH_SQL = f"""
SELECT make_timestamp(epoch_us(time) - epoch_us(time) % 2000000) AS batch_start, word, count(*) AS n
FROM (SELECT time, unnest({_SPACE}) AS word FROM {_GOOD_SQL} g) t GROUP BY ALL
"""

LOG_RUNNING_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_SPACE}) AS word FROM {_GOOD_SQL} g) t GROUP BY word
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split_regex(lower(error_msg), '{_NONWORD}')) AS word FROM {_GOOD_SQL} g) t
WHERE word <> '' GROUP BY word
"""

DISTINCT_TOKENS_SQL = f"""
SELECT DISTINCT token FROM (SELECT unnest(string_split_regex(error_msg, '{_WS}')) AS token FROM {_GOOD_SQL} g) t
WHERE token <> ''
"""

TOKENIZE_LINES_SQL = f"""
WITH m AS (SELECT error_msg AS msg FROM {_GOOD_SQL} g),
d AS (
  SELECT msg, 'space' AS dialect, {_split_sql("msg", " ")} AS toks FROM m
  UNION ALL SELECT msg, 'whitespace', {_split_sql("msg", _WS)} FROM m
  UNION ALL SELECT msg, 'nonword', {_split_sql("msg", _NONWORD)} FROM m
  UNION ALL SELECT msg, 'nonword_lower', list_filter(string_split_regex(lower(msg), '{_NONWORD}'), lambda x: x <> '') FROM m)
SELECT msg, dialect, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos, unnest(toks) AS token FROM d
"""
