"""Mixing: targets against a plain water-filling, and what the mix takes from each document."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.llm import mixing


def filled(sizes, weights, total, most):
    """Targets by hand: clamp what is too much, share the rest, and start over."""
    clamped = {}
    while True:
        rest = {s for s in sizes if s not in clamped}
        level = (total - sum(clamped.values())) / (sum(weights[s] for s in rest) or 1)
        over = {s for s in rest if weights[s] * level >= sizes[s] * most}
        if not over:
            return clamped | {s: weights[s] * level for s in rest}
        clamped |= {s: sizes[s] * most for s in over}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "B", "é", None, "hot", "hot", "hot"]), rng.choice([0, 1, 7, 40, 300]), "x") for i in range(600)]
    rows += [(1000, "one", 9000, "x"), (1001, "empty", 0, "x"), (1002, "none", None, "x"), (None, "a", 5, "x"), (3, "a", 5, "x"), (3, "a", 5, "x")]
    return spark.createDataFrame(rows, "doc_id long, source string, size long, target string")


@pytest.mark.parametrize("share, most", [(1.5, 2.0), (0.3, 1.0), (5.0, 2.0), (2.9, 3.5)])
def test_mix_fills_targets(spark, docs, share, most):
    weights = {"a": 5.0, "b": 2.0, "B": 1.0, "é": 0.0, None: 9.0, "hot": 2.0, "one": 1.0, "empty": 4.0}  # "none" weighs nothing
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    rows = mixing.mix(docs, table, "doc_id", "source", "size", share, most).collect()
    assert len(rows) == docs.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= -(-most // 1) * r.size
    targets = filled(sizes, defaultdict(float, weights), share * sum(sizes.values()), most)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.5 + 1e-6
    again = mixing.mix(docs.repartition(5), table, "doc_id", "source", "size", share, most).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mix_of_nothing(spark, docs):
    table = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert mixing.mix(docs.limit(0), table, "doc_id", "source", "size", 1.5, 2.0).count() == 0


def test_words_and_mixed_texts(spark):
    texts = [None, "", " \t ", "one", " two\x0bwords ", "x\x1cy z", "é " * 5000, "a b c d e f", "g h i j"]
    docs = spark.createDataFrame([(i, "s", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    sized = docs.withColumn("size", mixing.count_words(F.col("text")))
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert [r.size for r in sized.orderBy("doc_id").collect()] == [len(w) for w in words]
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    mixed = mixing.mix(sized, weights, "doc_id", "source", "size", 1.5, 2.0)
    taken = {r.doc_id: r.taken for r in mixed.collect()}
    found = defaultdict(list)
    for r in mixing.mixed_texts(docs, mixed, "doc_id", "text", "size").orderBy("doc_id", "repeat").collect():
        found[r.doc_id] += re.findall(r"[^\x20\x09-\x0D]+", r.text)
    assert found == {i: (words[i] * 2)[:n] for i, n in taken.items() if n}


def test_document_mix(spark, odd_dir):
    rows = mixing.document_mix_job(spark, odd_dir)
    assert rows.columns == ["doc_id", "size", "source_size", "target", "taken"]
    total = rows.agg(F.sum("size"), F.sum("taken")).first()
    assert total[1] == pytest.approx(1.5 * total[0], abs=30)
    assert rows.where("taken > 2 * size").count() == 0
