"""Game KPIs over pipe-separated game logs: new users, active users, next-day retention.

A game-log line is ``code|yyyy年MM月dd日,<weekday>,HH:mm:ss|server|account|...``.
Code 1 is a registration and code 2 a login.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import field, split_fields
from eventlens.functions.timeparse import parse_utc
from eventlens.operators.relational import filter_events
from eventlens.plans.common import first_error, observe_ingest, read_lines, whole_number

REGISTER = 1
LOGIN = 2
CHINESE_TIME = r"^(\d{4})年(\d{2})月(\d{2})日,[^,]*,(\d{2}:\d{2}:\d{2})$"


def parse_game_time(text):
    """Read ``yyyy年MM月dd日,<weekday>,HH:mm:ss`` as UTC wall clock; the weekday is ignored."""
    iso = F.regexp_replace(text, CHINESE_TIME, "$1-$2-$3 $4")
    return F.when(text.rlike(CHINESE_TIME), parse_utc(iso, "yyyy-MM-dd HH:mm:ss"))


def ingest_game_log(lines: DataFrame) -> DataFrame:
    """``code, ts, account, error`` per line; errors ``short_line``, ``bad_code``, ``bad_time`` in that order."""
    f = F.col("_f")
    short = F.size(f) < 4
    code = whole_number(field(f, 0), "int")
    ts = parse_game_time(field(f, 1))
    parsed = lines.select(split_fields(F.col("line"), r"\|").alias("_f")).select(
        F.when(~short, code).alias("code"),
        F.when(~short, ts).alias("ts"),
        F.when(~short, field(f, 3)).alias("account"),
        first_error((short, "short_line"), (code.isNull(), "bad_code"), (ts.isNull(), "bad_time")).alias("error"),
    )
    return observe_ingest(parsed, "game_log_ingest")


def account_days(parsed: DataFrame, days: int = 1) -> DataFrame:
    """One row per account and day with a registration or login.

    ``reg_rows`` counts the day's registration rows, ``active`` is always
    true, and ``returns`` tells whether the account logs in ``days`` later.
    The input is read once: rows are combined per ``(account, day)`` (with
    map-side combining), and a window per account, ordered by day, looks
    ahead to the next active days. That window holds one row per active day
    of an account, however many events the account has.
    """
    events = parsed.where(F.col("error").isNull() & F.col("code").isin(REGISTER, LOGIN))
    per_day = events.groupBy("account", F.to_date("ts").alias("day")).agg(
        F.count(F.when(F.col("code") == REGISTER, 1)).alias("reg_rows"),
        F.max((F.col("code") == LOGIN).cast("int")).alias("_login"),
    )
    ahead = Window.partitionBy("account").orderBy("day").rowsBetween(1, days)
    later_logins = F.filter(
        F.collect_list(F.struct("day", "_login")).over(ahead),
        lambda x: (x["day"] == F.date_add(F.col("day"), days)) & (x["_login"] == 1),
    )
    return per_day.select("account", "day", "reg_rows", (F.size(later_logins) > 0).alias("returns"))


def daily_game_kpis(parsed: DataFrame, days: int = 1) -> DataFrame:
    """Per day: registration rows and users, active users, and registrations retained ``days`` later.

    All days come from one read of the log: every measure is a plain count
    or sum over the per-account-day rows of :func:`account_days`, so no
    distinct counts or self-joins are needed.
    """
    a = account_days(parsed, days)
    registered = F.col("reg_rows") > 0
    kept = registered & F.col("returns")
    return a.groupBy("day").agg(
        F.sum("reg_rows").cast("bigint").alias("new_rows"),
        F.count(F.when(registered, 1)).alias("new_users"),
        F.count(F.lit(1)).alias("active_users"),
        F.sum(F.when(kept, F.col("reg_rows")).otherwise(0)).cast("bigint").alias("retained_rows"),
        F.count(F.when(kept, 1)).alias("retained_users"),
    )


def daily_new_users(parsed: DataFrame) -> DataFrame:
    """``day, new_rows, new_users``: registration rows and distinct registering accounts per day."""
    return daily_game_kpis(parsed).select("day", "new_rows", "new_users")


def daily_active_users(parsed: DataFrame) -> DataFrame:
    """``day, active_users``: distinct accounts that registered or logged in per day."""
    return daily_game_kpis(parsed).select("day", "active_users")


def next_day_retention(parsed: DataFrame, days: int = 1) -> DataFrame:
    """``day, retained_rows, retained_users``: registrations whose account logs in ``days`` later."""
    return daily_game_kpis(parsed, days).select("day", "retained_rows", "retained_users")


def retained_users(parsed: DataFrame, days: int = 1) -> DataFrame:
    """``reg_day, account``: accounts registered on a day that log in ``days`` later."""
    a = account_days(parsed, days)
    return a.where((F.col("reg_rows") > 0) & F.col("returns")).select(F.col("day").alias("reg_day"), "account")


def filter_game_events(parsed: DataFrame, types, start: str, end: str) -> DataFrame:
    """Good rows of the given codes with ``start <= ts < end`` (UTC wall-clock text)."""
    good = parsed.where(F.col("error").isNull())
    return filter_events(
        good, "code", "ts", types, parse_utc(F.lit(start), "yyyy-MM-dd HH:mm:ss"), parse_utc(F.lit(end), "yyyy-MM-dd HH:mm:ss")
    ).select("code", "ts", "account")


# ---- table jobs ------------------------------------------------------------

def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_game_log(read_lines(spark, base_dir, "game_log"))


def game_log_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir)


def daily_game_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_game_kpis(_parsed(spark, base_dir))


def retained_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return retained_users(_parsed(spark, base_dir))


def filter_game_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_game_events(_parsed(spark, base_dir), [REGISTER, LOGIN], "2026-03-05 00:00:00", "2026-03-08 00:00:00")


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

GAME_LOG_INGEST_SQL = r"""
WITH s AS (SELECT string_split(line, '|') AS f FROM game_log),
p AS (
  SELECT f, len(f) < 4 AS short,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS c,
    CASE WHEN regexp_full_match(f[2], '\d{4}年\d{2}月\d{2}日,[^,]*,\d{2}:\d{2}:\d{2}')
         THEN try_strptime(regexp_replace(f[2], '^(\d{4})年(\d{2})月(\d{2})日,[^,]*,(.*)$', '\1-\2-\3 \4'), '%Y-%m-%d %H:%M:%S') END AS t
  FROM s)
SELECT CASE WHEN NOT short THEN c END AS code, CASE WHEN NOT short THEN t END AS ts,
  CASE WHEN NOT short THEN f[4] END AS account,
  CASE WHEN short THEN 'short_line' WHEN c IS NULL THEN 'bad_code' WHEN t IS NULL THEN 'bad_time' END AS error
FROM p
"""

_SIGN_INS_SQL = f"""(SELECT code, account, CAST(ts AS DATE) AS day FROM ({GAME_LOG_INGEST_SQL}) i
  WHERE error IS NULL AND code IN (1, 2))"""

DAILY_GAME_KPIS_SQL = f"""
WITH g AS {_SIGN_INS_SQL},
l AS (SELECT DISTINCT account, CAST(day - INTERVAL 1 DAY AS DATE) AS day FROM g WHERE code = 2),
r AS (SELECT g.*, l.account IS NOT NULL AS ret FROM g LEFT JOIN l ON g.account = l.account AND g.day = l.day)
SELECT day,
  count(*) FILTER (WHERE code = 1) AS new_rows,
  count(DISTINCT account) FILTER (WHERE code = 1) AS new_users,
  count(DISTINCT account) AS active_users,
  count(*) FILTER (WHERE code = 1 AND ret) AS retained_rows,
  count(DISTINCT account) FILTER (WHERE code = 1 AND ret) AS retained_users
FROM r GROUP BY day
"""

RETAINED_USERS_SQL = f"""
WITH g AS {_SIGN_INS_SQL}
SELECT DISTINCT a.day AS reg_day, a.account FROM g a JOIN g b
  ON a.account = b.account AND b.day = CAST(a.day + INTERVAL 1 DAY AS DATE)
WHERE a.code = 1 AND b.code = 2
"""

FILTER_GAME_EVENTS_SQL = f"""
SELECT code, ts, account FROM ({GAME_LOG_INGEST_SQL}) i
WHERE error IS NULL AND code IN (1, 2)
  AND ts >= TIMESTAMP '2026-03-05 00:00:00' AND ts < TIMESTAMP '2026-03-08 00:00:00'
"""
