"""Golden cases for the generic operators, sinks and stream operators, on small made-up rows."""

import os

from pyspark.sql import functions as F

from eventlens.functions.text import tokens
from eventlens.operators import layout, ordering, relational, udf, windows
from eventlens.sinks import files as file_sinks
from eventlens.sinks import stores
from eventlens.streaming import operators as sops
from eventlens.streaming.runner import read_batches
from tests.streams import stage


def test_inner_and_outer_joins(spark):
    left = spark.createDataFrame([(k, f"l{k}") for k in "abcdef"], "k string, lv string")
    right = spark.createDataFrame([(k, f"r{k}") for k in "abcg"], "k string, rv string")
    assert sorted(r.k for r in relational.join_inner(left, right, "k").collect()) == ["a", "b", "c"]
    l2 = spark.createDataFrame([(10, "mila"), (20, "otto"), (30, "pia")], "id int, name string")
    r2 = spark.createDataFrame([(20, "delft"), (30, "gent"), (50, "metz")], "id int, city string")
    lj = {r.id: r.city for r in relational.join_left(l2, r2, "id", fill={"city": "none"}).collect()}
    assert lj == {10: "none", 20: "delft", 30: "gent"}
    rj = {r.id: r.name for r in relational.join_right(l2, r2, "id", fill={"name": "unknown"}).collect()}
    assert rj == {20: "otto", 30: "pia", 50: "unknown"}
    fj = relational.join_full(l2, r2, "id").collect()
    assert sorted(r.id for r in fj) == [10, 20, 30, 50]
    assert len(relational.join_cross(l2.limit(2), r2.limit(2)).collect()) == 4
    assert sorted(r.id for r in relational.join_anti(l2, r2, "id").collect()) == [10]
    lk = {r.id: r.city for r in relational.join_lookup(l2, r2, "id").collect()}
    assert lk == {10: None, 20: "delft", 30: "gent"}


def test_distinct_and_aggregates(spark):
    docs = spark.createDataFrame([("hello you",), ("hello me",)], "line string")
    toks = relational.explode_tokens(docs, "line", "space")
    assert sorted(r.token for r in relational.distinct_rows(toks, ["token"]).collect()) == ["hello", "me", "you"]
    wc = {r.word: r.n for r in relational.word_count(docs, "line", "space").collect()}
    assert wc == {"hello": 2, "you": 1, "me": 1}
    vals = spark.createDataFrame([("a", 0, v) for v in (1, 2, 3)] + [("b", 0, v) for v in (4, 5, 6)], "k string, b int, v int")
    assert {r.k: r.total for r in relational.sum_of_maxima(vals, "k", "b", "v").collect()} == {"a": 3, "b": 6}
    buckets = spark.createDataFrame([("a", 0, 1), ("a", 0, 2), ("a", 1, 3), ("a", 2, -5)], "k string, b int, v int")
    assert relational.sum_of_maxima(buckets, "k", "b", "v").first().total == 5
    stats = relational.group_stats(vals, ["k"], "v").where("k = 'a'").first()
    assert (stats["count"], stats["sum"], stats["mean"]) == (3, 6, 2.0)
    sets = relational.distinct_set(spark.createDataFrame([(1, 30), (1, 4), (1, 30)], "u int, p int"), "u", "p").first()
    assert (sets["values"], sets["values_count"]) == ("4,30", 2)
    assert relational.union_distinct(vals, vals).count() == 6 and relational.union_all(vals, vals).count() == 12


def test_first_and_top(spark):
    rows = spark.createDataFrame([(7, "fig"), (5, "kiwi"), (7, "date"), (9, "lime"), (7, "plum"), (5, "pear")], "id int, name string")
    top2 = ordering.top_n_per_group(rows, ["id"], [F.col("name").asc()], 2)
    assert sorted((r.id, r.name) for r in top2.collect()) == [(5, "kiwi"), (5, "pear"), (7, "date"), (7, "fig"), (9, "lime")]
    k3 = ordering.top_k(rows, [F.col("id").asc(), F.col("name").desc()], 3)
    assert [(r.id, r.name) for r in k3.orderBy("rank").collect()] == [(5, "pear"), (5, "kiwi"), (7, "plum")]
    sorted_rows = ordering.sort_rows(rows, [F.col("id").desc(), F.col("name")]).collect()
    assert [r.id for r in sorted_rows] == [9, 7, 7, 7, 5, 5]


def test_java_style_split(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("   ",), (" x",)], "s string")
    got = [r.t for r in df.select(tokens(F.col("s"), "space").alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "x"]]


def test_fill_missing(spark):
    df = spark.createDataFrame([("",), (None,), ("7.0",)], "d string")
    assert [r.d for r in relational.fill_missing(df, {"d": 0}).collect()] == [0.0, 0.0, 7.0]


def test_layout(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    ranged = layout.repartition_rows(df, "range", ["k"], 4)
    prof = sorted((r.min_key, r.max_key) for r in layout.partition_profile(ranged, "k").collect())
    assert sum(r.rows for r in layout.partition_profile(ranged, "k").collect()) == 100
    assert all(a[1] < b[0] for a, b in zip(prof, prof[1:]))
    placed = layout.partition_by_rule(df, F.pmod("k", F.lit(2)), 2)
    for r in layout.partition_profile(placed.withColumn("par", F.pmod("k", F.lit(2))), "par").collect():
        assert r.min_key == r.max_key == r.partition


def test_skew_safe_sequences_match_plain_windows(spark):
    from pyspark.sql import Window

    # made-up rows: one very hot key spread over many hours, plus a few small keys
    rows = [("hot", i * 600 + (i % 3), i % 5) for i in range(400)] + [(f"k{j}", j * 50, 1) for j in range(20)]
    df = spark.createDataFrame(rows, "k string, sec long, v long").withColumn("ts", F.timestamp_seconds("sec"))
    pos = windows.sequence_numbers(df, ["k"], [F.col("ts").desc(), F.col("v")], windows.time_bucket(F.col("ts"), 3600), True)
    plain = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(F.col("ts").desc(), F.col("v"))))
    key = lambda d: sorted((r.k, r.sec, r.v, r.pos) for r in d.collect())
    assert key(pos) == key(plain)
    run = windows.running_total(df, ["k"], [F.col("ts"), F.col("v")], windows.time_bucket(F.col("ts"), 3600), F.col("v"), "rt")
    plain = df.withColumn("rt", F.sum("v").over(Window.partitionBy("k").orderBy("ts", "v").rowsBetween(Window.unboundedPreceding, 0)))
    key = lambda d: sorted((r.k, r.sec, r.v, r.rt) for r in d.collect())
    assert key(run) == key(plain)


def test_sessions_golden(spark):
    df = spark.createDataFrame([("a", s) for s in (0, 15, 30, 60)] + [("b", 0), ("b", 20), ("b", 3599), ("b", 3619)],
                               "k string, sec long").withColumn("ts", F.timestamp_seconds("sec"))
    got = sorted((r.k, r.events) for r in windows.sessionize(df, ["k"], "ts", 20).collect())
    assert got == [("a", 1), ("a", 3), ("b", 2), ("b", 2)]


def test_kv_and_wide_row_stores(spark, scratch):
    root = os.path.join(scratch, "kv")
    stores.sink_kv_set(spark.createDataFrame([("a", "1", 1), ("a", "2", 2)], "k string, v string, o long"), root, "k", "v", "o")
    stores.sink_kv_set(spark.createDataFrame([("a", "0", 0), ("b", "9", 1)], "k string, v string, o long"), root, "k", "v", "o")
    assert sorted((r.key, r.value) for r in stores.read_kv_set(spark, root).collect()) == [("a", "2"), ("b", "9")]
    wide = os.path.join(scratch, "wide")
    for order in ([(2, "3", None), (1, "1", "2")], [(1, "1", "2"), (2, "3", None)]):
        path = wide + str(order[0][0])
        for version, a, b in order:
            df = spark.createDataFrame([("row", version, a, b)], "id string, version long, a string, b string")
            stores.sink_versioned_upsert(df, path, "id", "version")
        row = stores.read_versioned_rows(spark, path, ["a", "b"]).first()
        assert (row.a, row.b, row.version) == ("3", "2", 2)
    lst = os.path.join(scratch, "list")
    events = spark.createDataFrame([("u", "x", 1), ("u", "y", 2), ("u", "x", 2)], "k string, item string, t long")
    stores.sink_kv_list(events, lst, "k", "item", ["t"])
    got = [(r.pos, r.value) for r in stores.read_kv_list(spark, lst).orderBy("pos").collect()]
    assert got == [(1, "x"), (2, "y"), (3, "x")]


def test_snapshot_text_and_counting_sinks(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    root = os.path.join(scratch, "snap")
    file_sinks.sink_parquet_snapshot(df, root)
    file_sinks.sink_parquet_snapshot(df.limit(1), root)
    assert file_sinks.read_latest_snapshot(spark, root).count() == 1
    text = os.path.join(scratch, "text")
    file_sinks.sink_text(df.orderBy("id"), text)
    assert sorted(r.value for r in spark.read.text(text).collect()) == ["1\ta", "2\tb"]
    counted = udf.count_while_writing(df, lambda d: d.write.mode("overwrite").parquet(os.path.join(scratch, "c")))
    assert counted == 2
    out = udf.map_partitions(df, lambda pdf, res: pdf.assign(v=pdf.v + res), "id int, v string", setup=lambda: "!")
    assert sorted(r.v for r in out.collect()) == ["a!", "b!"]


def test_topic_sink_and_range_scan(spark, scratch):
    from eventlens.sources.topics import scan_topic, scan_topic_range

    root = os.path.join(scratch, "topic")
    df = spark.createDataFrame([(str(i), f"v{i}", i % 2) for i in range(10)], "k string, v string, p int")
    stores.sink_topic(df, root, "t", value="v", key="k", partition="p")
    stores.sink_topic(df, root, "t", value="v", key="k", partition="p")
    topic = stores.read_topic(spark, root)
    assert topic.count() == 20 == topic.select("partition", "offset").distinct().count()
    assert topic.groupBy("partition").agg(F.max("offset").alias("m")).where("m = 9").count() == 2
    ranges = spark.createDataFrame([("t", 0, 2, 5)], "topic string, partition int, from_offset long, until_offset long")
    assert sorted(r.offset for r in scan_topic_range(topic, ranges).collect()) == [2, 3, 4]
    assert scan_topic(spark, topic.inputFiles()[0], ["t"]).count() > 0


def test_stream_operators(spark, scratch):
    src = os.path.join(scratch, "src")
    parts = []
    # three micro-batches of keys: 1..1000 keyed by x % 10, then "a b b b", "a"
    for i, rows in enumerate([[(x,) for x in range(1, 1001)], [(x,) for x in (1, 2, 2, 2)], [(1,)]]):
        p = os.path.join(scratch, f"batch{i}")
        spark.createDataFrame(rows, "x long").coalesce(1).write.parquet(p)
        parts += [os.path.join(p, f) for f in sorted(os.listdir(p)) if f.endswith(".parquet")]
    renamed = []
    for i, p in enumerate(parts):
        target = os.path.join(scratch, "files", f"part-{i:03d}.parquet")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.link(p, target)
        os.utime(target, (1000 + i, 1000 + i))
        renamed.append(target)
    stage(renamed, src, 1)

    def stream():
        return spark.readStream.schema("x long").option("maxFilesPerTrigger", "1").parquet(src)

    out = os.path.join(scratch, "counts")
    sops.stream_batch_counts(stream(), F.col("x") % 10, out, os.path.join(scratch, "ck1"))
    counts = read_batches(spark, out).collect()
    assert len(counts) == 10 and all(r.n == 100 for r in counts)
    sql_out = os.path.join(scratch, "sql")
    sops.stream_batch_sql(stream(), "SELECT count(*) AS n FROM batch", "batch", sql_out, os.path.join(scratch, "ck2"))
    assert read_batches(spark, sql_out).first().n == 1000
    stage(renamed, src, 3)
    state, res = os.path.join(scratch, "state"), os.path.join(scratch, "res")
    sops.stream_threshold_count(stream().where("x < 10"), "x", 3, state, res, os.path.join(scratch, "ck3"))
    by_batch = {}
    for r in read_batches(spark, res).collect():
        by_batch.setdefault(r.batch_id, {})[r.key] = r.total
    assert by_batch[0] == {x: 1 for x in range(1, 10)}
    assert by_batch[1] == {2: 4}
    assert by_batch[2] == {1: 1, 2: 4}


def test_split_and_connect(spark):
    df = spark.createDataFrame([(1, "ERROR"), (2, "INFO"), (3, "WARN")], "id int, level string")
    tagged = sops.stream_split(df, alert=F.col("level").isin("ERROR", "WARN"), even=(F.col("id") % 2 == 0))
    assert sorted((r.id, tuple(r.branches)) for r in tagged.collect()) == [(1, ("alert",)), (2, ("even",)), (3, ("alert",))]
    assert [r.id for r in sops.select_branch(tagged, "even").collect()] == [2]
    other = spark.createDataFrame([("x", 9.5)], "name string, amount double")
    merged = sops.stream_connect(
        df, other,
        lambda a: a.select(F.lit("log").alias("kind"), F.col("level").alias("text")),
        lambda b: b.select(F.lit("order").alias("kind"), F.col("amount").cast("string").alias("text")),
    )
    assert sorted((r.kind, r.text) for r in merged.collect()) == [("log", "ERROR"), ("log", "INFO"), ("log", "WARN"), ("order", "9.5")]


def test_generic_stream_state_operators(spark, scratch):
    from datetime import datetime

    src = os.path.join(scratch, "words")
    # made-up words arriving in three files: "hello hello x", "world", "hello"
    batches = [[("hello", 1), ("hello", 2), ("x", 3)], [("world", 4)], [("hello", 5)]]
    for i, rows in enumerate(batches):
        p = os.path.join(scratch, f"b{i}")
        spark.createDataFrame([(w, s, datetime(2026, 3, 2, 0, 0, s)) for w, s in rows], "w string, s long, ts timestamp") \
            .coalesce(1).write.parquet(p)
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.makedirs(src, exist_ok=True)
        os.link(os.path.join(p, f), os.path.join(src, f"part-{i}.parquet"))
        os.utime(os.path.join(src, f"part-{i}.parquet"), (1000 + i, 1000 + i))

    def stream():
        return spark.readStream.schema("w string, s long, ts timestamp").option("maxFilesPerTrigger", "1").parquet(src)

    out = os.path.join(scratch, "out")
    start_counts = spark.createDataFrame([("hello", 1), ("world", 1)], "w string, n long")
    sops.stream_seeded_count(stream(), "w", start_counts, out, os.path.join(scratch, "ck1"))
    got = sorted((r.w, r.n) for r in read_batches(spark, out).collect())
    assert got == [("hello", 2), ("hello", 3), ("hello", 4), ("world", 2), ("x", 1)]
    seen, emitted = os.path.join(scratch, "seen"), os.path.join(scratch, "emitted")
    spark.createDataFrame([("world",)], "w string").write.parquet(os.path.join(seen, "v=-1"))
    sops.stream_new_keys(stream(), "w", "ts", seen, emitted, os.path.join(scratch, "ck2"))
    assert sorted(r.w for r in read_batches(spark, emitted).collect()) == ["hello", "x"]
    bursts = sops.stream_burst_detection(stream(), "w", "ts", "30 seconds", "20 seconds", 2, 2000)
    q = bursts.writeStream.format("memory").queryName("bursts").outputMode("complete").trigger(availableNow=True) \
        .option("checkpointLocation", os.path.join(scratch, "ck3")).start()
    q.awaitTermination(120)
    assert {r.w for r in spark.table("bursts").collect()} == {"hello"}


def test_versions_never_delete(spark, scratch):
    from eventlens.sinks.versions import read_all_versions, read_before, read_latest, version_paths, write_version

    root = os.path.join(scratch, "store")
    write_version(spark.createDataFrame([(1,)], "x int"), root, 0)
    write_version(spark.createDataFrame([(2,)], "x int"), root, 1)
    first = version_paths(spark, root)[1]
    write_version(spark.createDataFrame([(3,)], "x int"), root, 1)
    assert os.path.exists(first.replace("file:", "", 1)) and version_paths(spark, root)[1] != first
    assert [r.x for r in read_latest(spark, root).collect()] == [3]
    assert [r.x for r in read_before(spark, root, 1).collect()] == [1]
    assert sorted((r.version, r.x) for r in read_all_versions(spark, root).collect()) == [(0, 1), (1, 3)]


def test_kafka_range_options():
    from eventlens.sources.topics import range_options

    options = range_options([("a", 0, 5, 9), ("a", 1, 0, 2), ("b", 0, 1, 1)])
    assert options == {
        "assign": '{"a": [0, 1], "b": [0]}',
        "startingOffsets": '{"a": {"0": 5, "1": 0}, "b": {"0": 1}}',
        "endingOffsets": '{"a": {"0": 9, "1": 2}, "b": {"0": 1}}',
    }


def test_tokenizing_a_long_run_of_delimiters(spark):
    df = spark.createDataFrame([("龙" * 200_000 + "a",), ("x" + "龙" * 200_000,)], "s string")
    assert [r.t for r in df.select(tokens(F.col("s"), "nonword").alias("t")).collect()] == [["", "a"], ["x"]]
