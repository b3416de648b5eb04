import pytest

from eventlens.plans import directory, events, segmentation
from tests.oracle import assert_same, duck

JOBS = [
    (segmentation.news_segmentation_job, segmentation.NEWS_SEGMENTATION_SQL),
    (directory.party_directory_job, directory.PARTY_DIRECTORY_SQL),
    (directory.sum_of_bucket_maxima_job, directory.SUM_OF_BUCKET_MAXIMA_SQL),
    (directory.attach_side_file_job, directory.ATTACH_SIDE_FILE_SQL),
    (events.user_window_value_sum_job, events.USER_WINDOW_VALUE_SUM_SQL),
    (events.global_window_value_sum_job, events.GLOBAL_WINDOW_VALUE_SUM_SQL),
    (events.first_n_events_job, events.FIRST_N_EVENTS_SQL),
    (events.partition_even_odd_job, events.PARTITION_EVEN_ODD_SQL),
    (events.event_partition_profile_job, events.EVENT_PARTITION_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for base in (sf001, odd_dir):
        assert_same(job(spark, base), duck(base), sql)


def test_segmentation_small(spark):
    # made-up dictionary and texts for the test
    lexicon = spark.createDataFrame([("中国",), ("中国人",), ("国人",), ("人",), ("ＡＢ",)], "word string")
    news = spark.createDataFrame([("我是中国人",), ("",), (None,), ("ＡＢab",), ("中国人中国人",)], "content string")
    out = {r.content: r.seg for r in segmentation.segment_corpus(news, "content", lexicon).collect()}
    assert out["我是中国人"] == ["中国", "中国人", "国人"]
    assert out[""] == []
    assert out[None] is None
    assert out["ＡＢab"] == ["ＡＢ"]
    assert out["中国人中国人"] == ["中国", "中国人", "国人", "中国", "中国人", "国人"]


def test_bucket_maxima_golden(spark):
    rows = [(0, 1, 1.0), (4, 1, 2.0), (1, 1, 3.0), (2, 1, -5.0), (0, 2, None)]
    df = spark.createDataFrame([(k, n, b) for k, n, b in rows], "c_custkey long, c_nationkey int, c_acctbal double")
    got = {r.c_nationkey: r.total for r in directory.sum_of_bucket_maxima(df).collect()}
    assert got == {1: 5.0, 2: 0.0}
