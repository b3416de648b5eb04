import pytest

from eventlens.operators.windows import expiring_counter
from eventlens.plans import gamelog, items
from eventlens.streaming import jobs
from tests.oracle import assert_same, duck

JOBS = [
    (gamelog.game_log_ingest_job, gamelog.GAME_LOG_INGEST_SQL),
    (gamelog.daily_game_kpis_job, gamelog.DAILY_GAME_KPIS_SQL),
    (gamelog.retained_users_job, gamelog.RETAINED_USERS_SQL),
    (gamelog.filter_game_events_job, gamelog.FILTER_GAME_EVENTS_SQL),
    (items.item_event_ingest_job, items.ITEM_EVENT_INGEST_SQL),
    (items.cheat_burst_alerts_job, items.CHEAT_BURST_ALERTS_SQL),
    (items.account_recent_items_job, items.ACCOUNT_RECENT_ITEMS_SQL),
    (items.account_session_counts_job, items.ACCOUNT_SESSION_COUNTS_SQL),
    (jobs.account_live_counters_job, items.ACCOUNT_LIVE_COUNTERS_SQL),
    (items.account_latest_event_ttl_job, items.ACCOUNT_LATEST_EVENT_TTL_SQL),
    (items.account_threshold_counts_job, items.ACCOUNT_THRESHOLD_COUNTS_SQL),
    (items.unregistered_accounts_first_seen_job, items.UNREGISTERED_ACCOUNTS_FIRST_SEEN_SQL),
    (items.item_sliding_counts_job, items.ITEM_SLIDING_COUNTS_SQL),
    (jobs.item_seeded_running_count_job, items.ITEM_SEEDED_RUNNING_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for base in (sf001, odd_dir):
        assert_same(job(spark, base), duck(base), sql)


def test_counters_run_on_over_several_hours(spark):
    seconds = [0, 15, 30, 60, *range(3590, 11000, 20), 11001, 14400, 14420, 14441]
    rows = spark.createDataFrame([("a", s) for s in seconds] + [("b", 7205), ("b", 7205)], "account string, s long")
    counted = expiring_counter(rows.selectExpr("account", "timestamp_seconds(s) AS ts", "s"), ["account"], "ts", 20)
    expected, before = [], None
    for s in seconds:
        expected.append((s, expected[-1][1] + 1 if before is not None and s - before <= 20 else 1))
        before = s
    found = sorted((r.account, r.s, r.n) for r in counted.collect())
    assert found == [("a", *e) for e in expected] + [("b", 7205, 1), ("b", 7205, 2)]


@pytest.mark.parametrize("gap", [20, 5000])
def test_counters_of_sparse_accounts_at_the_borders_of_hours(spark, gap):
    # runs that end at, cross or just miss an hour's border, with quiet hours between them; 5000 s is longer than an hour
    seconds = {
        "crosses": [3580, 3600, 3620, 9000, 14399, 14400, 14421],
        "misses": [3579, 3600, 7000, 7199, 7220, 7240],
        "quiet": [100, 5000, 9500, 12000, 20000],
        "ties": [3599, 3599, 3601, 3601, 7205, 10799, 10800],
    }
    rows = spark.createDataFrame([(a, s) for a, times in seconds.items() for s in times], "account string, s long")
    counted = expiring_counter(rows.selectExpr("account", "timestamp_seconds(s) AS ts", "s"), ["account"], "ts", gap)
    expected = []
    for account, times in seconds.items():
        n, before = 0, None
        for s in times:
            n = n + 1 if before is not None and s - before <= gap else 1
            expected.append((account, s, n))
            before = s
    assert sorted((r.account, r.s, r.n) for r in counted.collect()) == sorted(expected)
