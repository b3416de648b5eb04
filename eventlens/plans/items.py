"""Item-use analytics over tab-separated item event logs.

An item event line has at least 13 tab-separated fields: 0 sequence, 3 event
code, 7 account, 8 item name and 12 time ``yyyy-MM-dd HH:mm:ss``. Code 11 is
an item use. These jobs detect bursts of potion use, keep per-account lists,
sessions, evicting counters and first sightings, and count uses in windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import field, split_fields
from eventlens.functions.timeparse import parse_utc
from eventlens.operators.windows import expiring_counter, sequence_numbers, sessionize, time_bucket
from eventlens.plans.common import first_error, observe_ingest, read_lines, whole_number
from eventlens.plans.gamelog import GAME_LOG_INGEST_SQL, REGISTER, ingest_game_log

ITEM_USE = 11
WATCHED_ITEM = "龙血药剂"
SESSION_GAP_SECONDS = 20
SEED_CUT = "2026-03-09 00:00:00"


def ingest_item_events(lines: DataFrame) -> DataFrame:
    """``seq, code, account, item, ts, error`` per line; short lines and bad times are flagged."""
    f = F.col("_f")
    short = F.size(f) < 13
    ts = parse_utc(field(f, 12), "yyyy-MM-dd HH:mm:ss")
    parsed = lines.select(split_fields(F.col("line"), "\t").alias("_f")).select(
        F.when(~short, whole_number(field(f, 0))).alias("seq"),
        F.when(~short, whole_number(field(f, 3), "int")).alias("code"),
        F.when(~short, field(f, 7)).alias("account"),
        F.when(~short, F.nullif(field(f, 8), F.lit(""))).alias("item"),
        F.when(~short, ts).alias("ts"),
        first_error((short, "short_line"), (ts.isNull(), "bad_time")).alias("error"),
    )
    return observe_ingest(parsed, "item_event_ingest")


def good(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull())


def item_uses(parsed: DataFrame) -> DataFrame:
    return good(parsed).where(F.col("code") == ITEM_USE)


def cheat_burst_alerts(
    parsed: DataFrame,
    item: str = WATCHED_ITEM,
    size: str = "30 seconds",
    slide: str = "20 seconds",
    min_count: int = 5,
    max_gap_ms: int = 1000,
) -> DataFrame:
    """Accounts whose uses of ``item`` in a sliding window are many and close together.

    Flags a window when ``n >= min_count`` and ``span_ms div n < max_gap_ms``,
    where ``span_ms`` is the time from first to last use. Each window keeps
    only count, first and last time, never the list of uses. Works on batch
    and streaming input alike.
    """
    uses = item_uses(parsed).where(F.col("item") == item)
    windows = uses.groupBy("account", F.window("ts", size, slide).alias("_w")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    span = F.unix_millis(F.col("_last")) - F.unix_millis(F.col("_first"))
    gap = F.floor(span / F.col("n")).cast("bigint")
    return windows.where((F.col("n") >= min_count) & (gap < max_gap_ms)).select(
        "account",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "n",
        gap.alias("mean_gap_ms"),
    )


def account_recent_items(parsed: DataFrame) -> DataFrame:
    """``account, pos, item, ts``: each account's item uses, newest first, numbered from 1.

    Positions are computed per ``(account, hour)`` and offset by the uses in
    newer hours, so an account with a huge history is still spread out.
    """
    # good rows always carry an account and a time; saying so lets the row and per-hour branches share one shuffle
    uses = item_uses(parsed).where(F.col("account").isNotNull() & F.col("ts").isNotNull()).select("account", "item", "ts")
    return sequence_numbers(
        uses,
        ["account"],
        [F.col("ts").desc(), F.col("item").asc_nulls_last()],
        bucket=time_bucket(F.col("ts"), 3600),
        bucket_descending=True,
    ).select("account", "pos", "item", "ts")


def write_recent_items(parsed: DataFrame, root: str, version: int | None = None) -> None:
    """Push every account's item uses to the list store, newest first, duplicates kept."""
    from eventlens.sinks.stores import sink_kv_list

    uses = item_uses(parsed).select("account", "item", "ts")
    sink_kv_list(uses, root, "account", "item", ["ts"], version=version)


def account_session_counts(parsed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``account, session_start, session_end, events``: counters that expire after ``gap_seconds`` idle."""
    return sessionize(good(parsed), ["account"], "ts", gap_seconds)


def account_live_counters(parsed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``account, ts, n, expires_at``: the account's counter after each event; it restarts after ``gap_seconds`` idle."""
    counted = expiring_counter(good(parsed).select("account", "ts"), ["account"], "ts", gap_seconds)
    return counted.withColumn("expires_at", F.col("ts") + F.make_dt_interval(secs=F.lit(gap_seconds)))


def account_latest_event_ttl(parsed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per account and activity span, the newest event (greatest time, then sequence)."""
    latest = F.struct("ts", "seq", "code", "item")
    spans = sessionize(good(parsed), ["account"], "ts", gap_seconds, latest=latest)
    return spans.select(
        "account",
        F.col("session_start").alias("span_start"),
        F.col("latest.seq").alias("seq"),
        F.col("latest.code").alias("code"),
        F.col("latest.item").alias("item"),
        F.col("latest.ts").alias("ts"),
    )


def threshold_counts(
    daily: DataFrame,
    key: str,
    keep_at: int,
    initial: DataFrame | None = None,
    first_day=None,
    last_day=None,
) -> DataFrame:
    """Replay keyed running counts with eviction over consecutive days.

    ``daily`` has ``key, day, c`` (rows per key and day). Each day every key's
    total grows by its rows; a key new to the state always survives its first
    day, while a key already in the state, even one idle that day, is evicted
    when its total is below ``keep_at`` and later restarts from zero. The
    state of one key depends only on its own days, so keys are replayed in
    parallel: each key's days form one short array that a higher-order
    ``aggregate`` folds through the rule. The array length is the number of
    days, not of rows.

    ``initial`` (``key, total``) is the state before ``first_day``; days run
    from ``first_day`` (default: each key's first day) to ``last_day``
    (default: the last day of ``daily``). Returns ``day, key, total`` for
    every kept key on every day.
    """
    per_key = daily.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("day", "c"))).alias("_m"), F.min("day").alias("_start")
    )
    if initial is not None:
        per_key = per_key.join(initial.select(key, F.col("total").alias("_init")), key, "full")
    else:
        per_key = per_key.withColumn("_init", F.lit(None).cast("bigint"))
    if last_day is None:
        per_key = per_key.crossJoin(F.broadcast(daily.agg(F.max("day").alias("_last_day"))))
    else:
        per_key = per_key.withColumn("_last_day", F.lit(last_day).cast("date"))
    if first_day is not None:
        per_key = per_key.withColumn("_start", F.lit(first_day).cast("date"))
    per_key = per_key.withColumn("_m", F.coalesce("_m", F.create_map().cast("map<date,bigint>")))
    step = f"""CASE WHEN acc.total IS NULL THEN (CASE WHEN x.c > 0 THEN x.c END)
                    WHEN acc.total + x.c < {int(keep_at)} THEN NULL
                    ELSE acc.total + x.c END"""
    fold = F.expr(
        f"""
        aggregate(
          transform(sequence(_start, _last_day, interval 1 day),
                    d -> named_struct('d', d, 'c', coalesce(try_element_at(_m, d), 0L))),
          named_struct('total', CAST(_init AS BIGINT), 'out', CAST(array() AS array<struct<day: date, total: bigint>>)),
          (acc, x) -> named_struct(
            'total', {step},
            'out', CASE WHEN ({step}) IS NULL THEN acc.out
                        ELSE concat(acc.out, array(named_struct('day', x.d, 'total', {step}))) END),
          acc -> acc.out)
        """
    )
    return per_key.where(F.col("_start") <= F.col("_last_day")).select(key, F.explode(fold).alias("_o")).select(
        F.col("_o.day").alias("day"), key, F.col("_o.total").alias("total")
    )


def account_threshold_counts(parsed: DataFrame, keep_at: int = 3) -> DataFrame:
    """``day, account, total``: daily running counts where weak accounts are evicted each day."""
    daily = (
        good(parsed)
        .groupBy("account", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return threshold_counts(daily, "account", keep_at)


def registered_accounts(game_parsed: DataFrame) -> DataFrame:
    return game_parsed.where(F.col("error").isNull() & (F.col("code") == REGISTER)).select("account").distinct()


def unregistered_accounts_first_seen(parsed: DataFrame, seen: DataFrame) -> DataFrame:
    """``account, first_ts``: accounts with item events that are not in ``seen``, once each."""
    firsts = good(parsed).groupBy("account").agg(F.min("ts").alias("first_ts"))
    return firsts.join(seen, "account", "left_anti")


def item_sliding_counts(parsed: DataFrame, size: str = "2 seconds", slide: str = "1 second") -> DataFrame:
    """``item, window_start, window_end, n``: uses per item in sliding windows."""
    uses = item_uses(parsed).where(F.col("item").isNotNull())
    return uses.groupBy("item", F.window("ts", size, slide).alias("_w")).agg(F.count(F.lit(1)).alias("n")).select(
        "item", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n"
    )


# ---- table jobs ------------------------------------------------------------

def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_item_events(read_lines(spark, base_dir, "item_events"))


def item_event_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir)


def cheat_burst_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cheat_burst_alerts(_parsed(spark, base_dir))


def account_recent_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_recent_items(_parsed(spark, base_dir))


def account_session_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_session_counts(_parsed(spark, base_dir))


def account_latest_event_ttl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_latest_event_ttl(_parsed(spark, base_dir))


def account_threshold_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_threshold_counts(_parsed(spark, base_dir))


def unregistered_accounts_first_seen_job(spark: SparkSession, base_dir: str) -> DataFrame:
    seen = registered_accounts(ingest_game_log(read_lines(spark, base_dir, "game_log")))
    return unregistered_accounts_first_seen(_parsed(spark, base_dir), seen)


def item_sliding_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_sliding_counts(_parsed(spark, base_dir))


# ---- equivalent SQL, run by the tests in an embedded engine ---------------

ITEM_EVENT_INGEST_SQL = r"""
WITH s AS (SELECT string_split(line, chr(9)) AS f FROM item_events),
p AS (SELECT f, len(f) < 13 AS short, try_strptime(f[13], '%Y-%m-%d %H:%M:%S') AS t FROM s)
SELECT
  CASE WHEN NOT short AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS seq,
  CASE WHEN NOT short AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS code,
  CASE WHEN NOT short THEN f[8] END AS account,
  CASE WHEN NOT short THEN nullif(f[9], '') END AS item,
  CASE WHEN NOT short THEN t END AS ts,
  CASE WHEN short THEN 'short_line' WHEN t IS NULL THEN 'bad_time' END AS error
FROM p
"""

_GOOD_SQL = f"(SELECT * FROM ({ITEM_EVENT_INGEST_SQL}) i WHERE error IS NULL)"

CHEAT_BURST_ALERTS_SQL = f"""
WITH u AS (SELECT account, ts, epoch_us(ts) AS e FROM {_GOOD_SQL} g WHERE code = 11 AND item = '龙血药剂'),
w AS (SELECT account, ts, e, unnest([e - e % 20000000, e - e % 20000000 - 20000000]) AS s FROM u),
a AS (SELECT account, s, count(*) AS n, epoch_ms(max(ts)) - epoch_ms(min(ts)) AS span
      FROM w WHERE e < s + 30000000 GROUP BY account, s)
SELECT account, make_timestamp(s) AS window_start, make_timestamp(s + 30000000) AS window_end, n,
       span // n AS mean_gap_ms
FROM a WHERE n >= 5 AND span // n < 1000
"""

ACCOUNT_RECENT_ITEMS_SQL = f"""
SELECT account, row_number() OVER (PARTITION BY account ORDER BY ts DESC, item ASC NULLS LAST) AS pos, item, ts
FROM {_GOOD_SQL} g WHERE code = 11
"""

_SESSIONS_SQL = f"""
WITH r AS (SELECT * FROM {_GOOD_SQL} g),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 20000000
                     THEN 1 ELSE 0 END AS nw
      FROM r WINDOW w AS (PARTITION BY account ORDER BY ts)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY account ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sid FROM f)
"""

ACCOUNT_SESSION_COUNTS_SQL = _SESSIONS_SQL + """
SELECT account, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM s GROUP BY account, sid
"""

ACCOUNT_LIVE_COUNTERS_SQL = _SESSIONS_SQL + """
SELECT account, ts, row_number() OVER (PARTITION BY account, sid ORDER BY ts) AS n, ts + INTERVAL 20 SECOND AS expires_at FROM s
"""

ACCOUNT_LATEST_EVENT_TTL_SQL = _SESSIONS_SQL + """
SELECT account, span_start, l.s AS seq, l.c AS code, l.i AS item, l.t AS ts FROM (
  SELECT account, min(ts) AS span_start, max({'t': ts, 's': seq, 'c': code, 'i': item}) AS l
  FROM s GROUP BY account, sid) x
"""

ACCOUNT_THRESHOLD_COUNTS_SQL = f"""
WITH RECURSIVE r AS (SELECT account, CAST(ts AS DATE) AS day FROM {_GOOD_SQL} g),
d AS (SELECT account, day, count(*) AS c FROM r GROUP BY account, day),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM r),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
acc AS (SELECT account, min(day) AS start FROM d GROUP BY account),
grid AS (
  SELECT a.account, days.day, coalesce(d.c, 0) AS c,
         row_number() OVER (PARTITION BY a.account ORDER BY days.day) AS i
  FROM acc a JOIN days ON days.day >= a.start
  LEFT JOIN d ON d.account = a.account AND d.day = days.day),
st(account, i, day, total) AS (
  SELECT account, i, day, CASE WHEN c > 0 THEN c END FROM grid WHERE i = 1
  UNION ALL
  SELECT g.account, g.i, g.day,
    CASE WHEN st.total IS NULL THEN (CASE WHEN g.c > 0 THEN g.c END)
         WHEN st.total + g.c < 3 THEN NULL ELSE st.total + g.c END
  FROM st JOIN grid g ON g.account = st.account AND g.i = st.i + 1)
SELECT day, account, total FROM st WHERE total IS NOT NULL
"""

ITEM_SLIDING_COUNTS_SQL = f"""
WITH u AS (SELECT item, epoch_us(ts) AS e FROM {_GOOD_SQL} g WHERE code = 11 AND item IS NOT NULL),
w AS (SELECT item, unnest([e - e % 1000000, e - e % 1000000 - 1000000]) AS s FROM u)
SELECT item, make_timestamp(s) AS window_start, make_timestamp(s + 2000000) AS window_end, count(*) AS n
FROM w GROUP BY item, s
"""

ITEM_SEEDED_RUNNING_COUNT_SQL = f"""
WITH u AS (SELECT item, ts, seq FROM {_GOOD_SQL} g WHERE code = 11 AND item IS NOT NULL),
seed AS (SELECT item, count(*) AS seed_count FROM u WHERE ts < TIMESTAMP '{SEED_CUT}' GROUP BY item)
SELECT u.item, coalesce(seed.seed_count, 0) + row_number() OVER (PARTITION BY u.item ORDER BY u.ts, u.seq) AS n
FROM u LEFT JOIN seed USING (item) WHERE u.ts >= TIMESTAMP '{SEED_CUT}'
"""

UNREGISTERED_ACCOUNTS_FIRST_SEEN_SQL = f"""
WITH seen AS (SELECT DISTINCT account FROM ({GAME_LOG_INGEST_SQL}) gl WHERE error IS NULL AND code = 1)
SELECT account, min(ts) AS first_ts FROM {_GOOD_SQL} g
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.account = g.account)
GROUP BY account
"""
