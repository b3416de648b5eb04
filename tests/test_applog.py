import pytest

from eventlens.plans import applog
from tests.oracle import assert_same, duck

JOBS = [
    (applog.app_log_to_table_job, applog.APP_LOG_TO_TABLE_SQL),
    (applog.app_error_summary_job, applog.APP_ERROR_SUMMARY_SQL),
    (applog.app_log_level_split_job, applog.APP_LOG_LEVEL_SPLIT_SQL),
    (applog.log_word_counts_per_batch_job, applog.LOG_WORD_COUNTS_PER_BATCH_SQL),
    (applog.log_running_word_count_job, applog.LOG_RUNNING_WORD_COUNT_SQL),
    (applog.word_count_job, applog.WORD_COUNT_SQL),
    (applog.distinct_tokens_job, applog.DISTINCT_TOKENS_SQL),
    (applog.tokenize_lines_job, applog.TOKENIZE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for base in (sf001, odd_dir):
        assert_same(job(spark, base), duck(base), sql)
