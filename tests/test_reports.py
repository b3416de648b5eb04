"""Site load and order rules as streams that stop and go on, against SQL over the whole tables."""

import os

import pytest

from eventlens.sources.files import table_path
from eventlens.streaming import reports
from eventlens.streaming.runner import read_batches
from tests.oracle import assert_same, duck
from tests.streams import split_table, stage

JOBS = [
    (reports.site_load_by_minute_job, reports.SITE_LOAD_BY_MINUTE_SQL),
    (reports.order_rule_violations_job, reports.ORDER_RULE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_reports_go_on_after_a_stop(spark, sf001, scratch):
    boxes, files = {}, {}
    for name, (table, _, _) in reports.LOGS.items():
        files[name] = split_table(table_path(sf001, table), os.path.join(scratch, "all", name), 3)
        boxes[name] = os.path.join(scratch, "in", name)
    out, ck = os.path.join(scratch, "load"), os.path.join(scratch, "ck")
    for upto in ({"web": 1, "game": 3, "item": 2, "app": 1}, {"web": 3, "game": 3, "item": 3, "app": 3}):
        for name, count in upto.items():
            stage(files[name], boxes[name], count)
        reports.site_load_stream(spark, boxes, out, ck)
    assert_same(reports.read_site_load(spark, out), duck(sf001), reports.SITE_LOAD_BY_MINUTE_SQL)

    parts, inbox = split_table(table_path(sf001, "trade_topic"), os.path.join(scratch, "topic"), 3), os.path.join(scratch, "orders")
    out, ck = os.path.join(scratch, "broken"), os.path.join(scratch, "ck2")
    for upto in (1, 3):
        stage(parts, inbox, upto)
        reports.order_rules_stream(spark, inbox, {"it's odd": "id % 2 = 1", **reports.ORDER_RULES}, out, ck, max_files=1)
    found = read_batches(spark, out).drop("batch_id")
    assert found.where("rule = \"it's odd\"").count() > 0
    assert_same(found.where("rule != \"it's odd\""), duck(sf001), reports.ORDER_RULE_VIOLATIONS_SQL)
