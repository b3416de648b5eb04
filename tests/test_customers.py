import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from eventlens.functions.frames import decode_frame, encode_frame
from eventlens.plans import customers
from tests.oracle import assert_same, duck

JOBS = [
    (customers.framed_customer_decode_job, customers.FRAMED_CUSTOMER_DECODE_SQL),
    (customers.framed_customer_encode_job, customers.FRAMED_CUSTOMER_ENCODE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for base in (sf001, odd_dir):
        assert_same(job(spark, base), duck(base), sql)


def test_golden_frame(spark):
    df = spark.createDataFrame([(-2, "né")], "id long, name string")
    row = df.select(F.hex(encode_frame(F.col("id"), F.col("name"))).alias("h")).first()
    assert row.h == "FFFFFFFE000000036EC3A9"


def test_decode_edge_cases(spark):
    schema = StructType([StructField("value", BinaryType())])
    rows = [
        (None,),
        (bytearray(b"\x00\x00\x00\x01"),),  # shorter than the header
        (bytearray(struct.pack(">ii", 5, 10) + b"abc"),),  # shorter than its length
        (bytearray(struct.pack(">ii", 7, -1)),),  # negative length
        (bytearray(struct.pack(">ii", -7, 0)),),  # empty name
        (bytearray(struct.pack(">ii", 9, 2) + b"\xff\xfe" + b"tail"),),  # invalid UTF-8 and trailing bytes
    ]
    out = spark.createDataFrame(rows, schema).select(decode_frame(F.col("value")).alias("d")).collect()
    got = [(r.d.id, r.d.name, r.d.error) for r in out]
    assert got == [
        (None, None, None),
        (None, None, "short_frame"),
        (None, None, "short_frame"),
        (None, None, "short_frame"),
        (-7, "", None),
        (9, "��", None),
    ]


def test_round_trip_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=30, deadline=None)
    @given(st.lists(st.tuples(st.integers(-(2**40), 2**40), st.one_of(st.none(), st.text(max_size=20))), min_size=1, max_size=20))
    def check(rows):
        schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
        df = spark.createDataFrame(rows, schema)
        back = df.select(decode_frame(encode_frame(F.col("id"), F.col("name"))).alias("d"), "id", "name").collect()
        for r in back:
            masked = r.id & 0xFFFFFFFF
            signed = masked - (1 << 32) if masked >= 1 << 31 else masked
            assert r.d.id == signed
            assert r.d.name == (r.name if r.name is not None else "")
            assert r.d.error is None

    check()


def test_routing_rules(spark, sf001):
    keyed = customers.customer_key_routing_job(spark, sf001)
    rows = keyed.collect()
    for r in rows:
        if r.key_text is None:
            assert r.target is None and r.error == "null_key"
        elif r.key_text.startswith("1"):
            assert r.target == 3
        else:
            assert 0 <= r.target <= 2
    by_key = {}
    for r in rows:
        if r.key_text is not None:
            assert by_key.setdefault(r.key_text, r.target) == r.target
    named = customers.customer_name_routing_job(spark, sf001).collect()
    by_id = {}
    for r in named:
        if r.name is None:
            assert r.target is None and r.error == "null_name"
        elif "1" in r.name:
            assert r.target == 3
        else:
            assert 0 <= r.target <= 3
            assert by_id.setdefault(r.id, r.target) == r.target
    assert len(named) == len(rows)


def test_key_routing_needs_two_partitions(spark):
    from eventlens.operators.layout import route_by_key

    with pytest.raises(ValueError):
        route_by_key(F.col("k"), 1)
