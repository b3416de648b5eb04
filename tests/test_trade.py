import pytest

from eventlens.plans import trade
from tests.oracle import assert_same, duck

JOBS = [
    (trade.trade_order_ingest_job, trade.TRADE_ORDER_INGEST_SQL),
    (trade.trade_cumulative_turnover_job, trade.TRADE_CUMULATIVE_TURNOVER_SQL),
    (trade.trade_turnover_by_product_job, trade.TRADE_TURNOVER_BY_PRODUCT_SQL),
    (trade.trade_users_by_city_job, trade.TRADE_USERS_BY_CITY_SQL),
    (trade.trade_new_vs_returning_job, trade.TRADE_NEW_VS_RETURNING_SQL),
    (trade.trade_metric_feed_job, trade.TRADE_METRIC_FEED_SQL),
    (trade.latest_metric_points_job, trade.LATEST_METRIC_POINTS_SQL),
    (trade.city_leaderboard_job, trade.CITY_LEADERBOARD_SQL),
    (trade.trade_user_snapshot_job, trade.TRADE_USER_SNAPSHOT_SQL),
    (trade.user_running_spend_job, trade.USER_RUNNING_SPEND_SQL),
    (trade.orders_with_city_job, trade.ORDERS_WITH_CITY_SQL),
    (trade.orders_without_details_job, trade.ORDERS_WITHOUT_DETAILS_SQL),
    (trade.user_order_outer_match_job, trade.USER_ORDER_OUTER_MATCH_SQL),
    (trade.top_orders_per_user_job, trade.TOP_ORDERS_PER_USER_SQL),
    (trade.first_orders_per_user_job, trade.FIRST_ORDERS_PER_USER_SQL),
    (trade.top_k_orders_job, trade.TOP_K_ORDERS_SQL),
    (trade.order_value_stats_job, trade.ORDER_VALUE_STATS_SQL),
    (trade.city_category_grid_job, trade.CITY_CATEGORY_GRID_SQL),
    (trade.city_category_sales_job, trade.CITY_CATEGORY_SALES_SQL),
    (trade.trade_order_lines_joined_job, trade.TRADE_ORDER_LINES_JOINED_SQL),
    (trade.connect_user_and_order_streams_job, trade.CONNECT_USER_AND_ORDER_STREAMS_SQL),
    (trade.topic_offset_replay_job, trade.TOPIC_OFFSET_REPLAY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for base in (sf001, odd_dir):
        assert_same(job(spark, base), duck(base), sql)


def test_dispatch_round_trip(spark, sf001):
    feed = trade.trade_metric_feed_job(spark, sf001)
    dispatched = trade.dispatch_metrics(feed)
    assert dispatched.where("flagged").count() == 0
    tables = trade.dispatch_tables(dispatched)
    assert sum(t.count() for t in tables.values()) == feed.count()
    total = {(r.dt, r.price) for r in tables["total_price"].collect()}
    want = {(r.dt, r.amount) for r in feed.where("metric = 'TotalPrice'").collect()}
    assert total == want
    bad = spark.createDataFrame([('{"metric":"Nope","dt":"2026-03-02 00:00:00"}',)], "payload string")
    assert trade.dispatch_metrics(bad).first().flagged
