import pytest

from eventlens.plans import weblog
from tests.oracle import assert_same, duck

JOBS = [
    (weblog.access_log_ingest_job, weblog.ACCESS_LOG_INGEST_SQL),
    (weblog.product_page_views_job, weblog.PRODUCT_PAGE_VIEWS_SQL),
    (weblog.product_unique_visitors_job, weblog.PRODUCT_UNIQUE_VISITORS_SQL),
    (weblog.page_dwell_job, weblog.PAGE_DWELL_SQL),
    (weblog.product_avg_dwell_job, weblog.PRODUCT_AVG_DWELL_SQL),
    (weblog.product_traffic_summary_job, weblog.PRODUCT_TRAFFIC_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for base in (sf001, odd_dir):
        assert_same(job(spark, base), duck(base), sql)


def test_approx_unique_visitors_within_error(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        exact = {r.product_id: r.uv for r in weblog.product_unique_visitors_job(spark, base).collect()}
        approx = {r.product_id: r.uv_est for r in weblog.approx_product_unique_visitors_job(spark, base).collect()}
        assert set(exact) == set(approx)
        for pid, uv in exact.items():
            allowed = 1 if uv < 20 else 0.05 * uv
            assert abs(approx[pid] - uv) <= allowed, (pid, uv, approx[pid])


def test_dwell_quantiles_within_rank_error(spark, sf001, odd_dir):
    import math

    for base in (sf001, odd_dir):
        values = {}
        for r in weblog.page_dwell_job(spark, base).collect():
            values.setdefault(r.product_id, []).append(r.dwell_s)
        got = {r.product_id: r for r in weblog.dwell_time_quantiles_job(spark, base).collect()}
        assert set(got) == set(values)
        for pid, vals in values.items():
            vals.sort()
            n = len(vals)
            assert got[pid].n == n
            for q, v in ((0.5, got[pid].p50), (0.9, got[pid].p90)):
                lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
                positions = [i + 1 for i, x in enumerate(vals) if x == v]
                assert positions and any(lo <= p <= hi for p in positions), (pid, q, v, lo, hi)
