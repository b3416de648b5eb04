"""Tables kept as deltas: what a write touches, repeated writes, and merging of many deltas."""

import os

from eventlens.sinks import deltas
from eventlens.sinks.versions import complete_versions


def _rows(spark, pairs, batch):
    return spark.createDataFrame([(k, v, batch) for k, v in pairs], "k string, v long, _batch long")


def _files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(os.path.join(root, "rows")) for f in names if f.endswith(".parquet")}


def test_small_write_leaves_other_buckets_alone(spark, scratch):
    root, fold = os.path.join(scratch, "t"), deltas.newest(["k"])
    everything = {f"k{i}": i for i in range(5000)} | {None: -1}
    deltas.write_delta(_rows(spark, everything.items(), 0), root, ["k"], fold, 0, buckets=100)
    before = _files(root)
    size = sum(map(os.path.getsize, before))
    deltas.write_delta(_rows(spark, [("k7", 70)], 1), root, ["k"], fold, 1)
    added = _files(root) - before
    assert len(added) == 1 and sum(map(os.path.getsize, added)) < size / 50
    assert before <= _files(root)
    everything["k7"] = 70
    assert {r.k: r.v for r in deltas.read_deltas(spark, root, fold).collect()} == everything
    assert {r.k: r.v for r in deltas.read_deltas(spark, root, fold, before=1).where("k = 'k7'").collect()} == {"k7": 7}
    wanted = _rows(spark, [("k7", 0), (None, 0)], 0)
    some = {r.k: r.v for r in deltas.read_deltas(spark, root, fold, like=wanted, keys=["k"]).collect()}
    assert some["k7"] == 70 and some[None] == -1 and len(some) < 300


def test_many_and_repeated_writes(spark, scratch):
    root, expected = os.path.join(scratch, "t"), {}

    def fold(rows):
        return deltas.newest(["k"])(rows).where("v >= 0")  # a negative value deletes

    for batch in range(7):
        pairs = {f"k{i % 5}": batch * 10 + i for i in range(batch, batch + 3)} | {f"k{batch}": -1 if batch % 2 else batch}
        for _ in range(1 + batch % 2):
            deltas.write_delta(_rows(spark, pairs.items(), batch), root, ["k"], fold, batch, buckets=2, most=2)
        expected |= pairs
        assert {r.k: r.v for r in deltas.read_deltas(spark, root, fold).collect()} == {k: v for k, v in expected.items() if v >= 0}
    parts = deltas._parts(spark, root, None)
    assert max(sum(p.bucket == b for p in parts) for b in (0, 1)) <= 2
    assert complete_versions(spark, root) == list(range(7))
    deltas.write_delta(_rows(spark, [(k, -1) for k in expected], 7), root, ["k"], fold, 7)
    gone = deltas.read_deltas(spark, root, fold)
    assert gone.count() == 0 and gone.columns == ["k", "v", "_batch"]
    assert deltas.read_deltas(spark, os.path.join(scratch, "none"), fold) is None
